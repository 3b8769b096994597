"""Generate small test tables with a high density of edge cases. All data is synthetic."""

from __future__ import annotations

import datetime as dt
import random
import shutil
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from halfpast.frames import create_local_df
from halfpast.settings import LAGS
from halfpast.sources.tables import SCHEMAS
from tests.support import day

# The last two IDs sort differently by code point than by UTF-16 code unit.
_STOCKS = [
    "007",
    "7",
    "A",
    "a",
    "A ",
    " ",
    'x,"y"',
    "#",
    "NA",
    "_MEAN",
    "all",
    "Ａ",
    "\U0001d400",
]
_FEED_DAYS = [
    day(day_number)
    for day_number in (2, 3, 8, 9, 30, 31, 32, 33, 36, 37, 44, 45, 58, 60)
]
_STORED_DAYS = [dt.date(2023, 10, 27) + dt.timedelta(days=4 * i) for i in range(13)]
_TIMES = [
    *[
        "00:00:00",
        "09:30:00",
        "09:45:00",
        "10:30:00",
        "12:30:00.5",
        "15:15:00",
        "15:30:00",
    ],
    *["15:30:00.000", "15:30:00.000001", "16:00:00", "17:10:00", "23:59:59.9"],
    *["24:00:00", "", None],
]


def write_edge_case_tables(
    spark: SparkSession, output_dir: Path, model_dir: str, seed: int = 1
) -> str:
    """Write edge-case feeds, features and predictions, and copy the model tables from ``model_dir``."""
    chance = random.Random(seed)
    generators = {
        "intraday_bars": _generate_bars,
        "daily_attrs": _generate_daily_attrs,
        "stored_features": _generate_features,
        "prior_predictions": _generate_predictions,
    }
    for name, schema in SCHEMAS.items():
        if name in generators:
            rows = list(generators[name](chance))
            chance.shuffle(rows)
            pq.write_table(
                create_local_df(spark, rows, schema).toArrow(),
                output_dir / f"{name}.parquet",
            )
        else:
            shutil.copy(f"{model_dir}/{name}.parquet", output_dir)
    return str(output_dir)


def _maybe_edge_case(chance: random.Random, value, *edge_cases):
    return chance.choice(edge_cases) if chance.random() < 0.15 else value


def _measure(chance: random.Random, value: float, *edge_cases: float):
    return _maybe_edge_case(chance, value, None, nan, inf, -inf, *edge_cases)


def _generate_feed_keys(chance: random.Random):
    """Return (stock, date) keys with random gaps, plus a few invalid keys."""
    keys = [
        (stock, date)
        for stock in _STOCKS
        for date in _FEED_DAYS
        if chance.random() < 0.85
    ]
    return [*keys, (None, day(2)), ("", day(33)), ("A", None)]


def _random_file_date(chance: random.Random, date: dt.date | None) -> str:
    """Return the row's date as YYYYMMDD, occasionally substituting an earlier or later feed date."""
    return f"{_maybe_edge_case(chance, date or day(2), *_FEED_DAYS):%Y%m%d}"


def _generate_bars(chance: random.Random):
    for stock, date in _generate_feed_keys(chance):
        for time in chance.choices(_TIMES, k=chance.choice([1, 12, 20, 20])):
            ret = _measure(chance, chance.gauss(0, 0.01), -1.0, -1.5, 0.0)
            volume = _measure(chance, 100.0 * chance.randrange(50), -100.0)
            remark = _maybe_edge_case(chance, None, 'a, "b" \\', "")
            row = (
                stock,
                date,
                time,
                ret,
                volume,
                remark,
                f"{_random_file_date(chance, date)}.csv",
            )
            yield from [row] * _maybe_edge_case(chance, 1, 3)


def _generate_daily_attrs(chance: random.Random):
    for stock, date in [*_generate_feed_keys(chance), ("DAILY ONLY", day(4))]:
        for _ in range(_maybe_edge_case(chance, 1, 2, 4)):
            volatility = _measure(chance, chance.uniform(0.005, 0.03), 0.0, -0.01)
            liquidity = _measure(chance, chance.uniform(1e3, 1e6), 0.0, -1.0)
            venue = _maybe_edge_case(chance, "V", None, "", " ")
            file = f"day_{_random_file_date(chance, date)}.csv"
            yield stock, date, volatility, liquidity, venue, None, file


def _generate_features(chance: random.Random):
    dates_by_stock = {
        "007": _STORED_DAYS[9:],
        "7": _STORED_DAYS[8:],
        "#": _STORED_DAYS[:1],
    }
    fixed_targets = {"A": 0.1, "a": None}
    for stock in _STOCKS:
        for date in dates_by_stock.get(stock, _STORED_DAYS):
            lags = {name: float(round(chance.gauss(0, 5_000))) for name in LAGS.columns}
            if chance.random() < 0.5:
                lags = {
                    name: _measure(chance, value, 0.0, -0.0)
                    for name, value in lags.items()
                }
            lags |= {
                "ret_d_20": None,
                "ret_d_19": 0.3,
                "volume_t_9": float(chance.randrange(2)),
            }
            valid_regime = chance.choice(["0", "1.0", "2"])
            regime = _maybe_edge_case(
                chance, valid_regime, None, "nan", "-1", "1.5", "07"
            )
            weight = _measure(chance, chance.random(), 0.0, -0.5)
            target = fixed_targets.get(
                stock, _measure(chance, chance.gauss(0, 9_000), 0.0, -0.0)
            )
            yield stock, date, *lags.values(), regime, weight, target, f"{date}.csv"


def _generate_predictions(chance: random.Random):
    yield -5, day(2), "15:30:00", "UNMATCHED", 0.0
    for stock in _STOCKS:
        for date in _STORED_DAYS:
            predictions_by_run = {
                1: chance.gauss(0, 1),
                2: chance.choice([0.0, -0.0, 1.0]),
                2**40: 0.25,
            }
            for run_id, pred in predictions_by_run.items():
                if chance.random() < 0.9:
                    yield run_id, date, "15:30:00", stock, pred
