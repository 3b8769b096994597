"""Shared test helpers for test data, DuckDB queries and order-independent table comparison."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from halfpast.frames import create_local_df
from halfpast.operators.cleaning import clean_bar_reports
from halfpast.settings import LAGS
from halfpast.sources.tables import SCHEMAS


def data_folder(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(day_number: int) -> dt.date:
    """Return the date for a day number, where 1 is 2024-01-01. Values above 31 fall in later months."""
    return dt.date(2024, 1, 1) + dt.timedelta(days=day_number - 1)


def make_bar(stock, day_number, time, ret=None, volume=None, file=None) -> tuple:
    """Build a vendor bar row for ``day(day_number)``, delivered on day ``file`` (default: the same day)."""
    file_name = f"{day(file or day_number):%Y%m%d}.csv"
    return stock, day_number and day(day_number), time, ret, volume, None, file_name


def make_raw_bars(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a raw bar feed DataFrame from :func:`make_bar` rows."""
    return create_local_df(spark, rows, SCHEMAS["intraday_bars"])


def make_valid_bars(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a cleaned DataFrame from :func:`make_bar` rows, keeping only valid bars."""
    return clean_bar_reports(make_raw_bars(spark, rows))


def make_dataset(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a typed dataset. Each row defaults to a unique stock ID, day 2 and weight 1."""
    columns = ["stock_id", "trade_date", *LAGS.features, "sample_weight", "target"]
    types = {"stock_id": "string", "trade_date": "date", "market_regime": "int"}
    records = [
        {"stock_id": f"S{i:04}", "trade_date": day(2), "sample_weight": 1.0, **row}
        for i, row in enumerate(rows)
    ]
    schema = ", ".join(f"{name} {types.get(name, 'double')}" for name in columns)
    return create_local_df(
        spark, [[row.get(name) for name in columns] for row in records], schema
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column of a small DataFrame, sorted by the ``order_by`` columns."""
    return [row[name] for row in df.orderBy(*order_by).collect()]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_values, expected_values = (
            table[name].combine_chunks() for table in (actual, expected)
        )
        _assert_same_values(name, actual_values, expected_values, tolerance)


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = {field.name: table[field.name] for field in fields_floats_last}
    for field in table.schema:
        if field.type == pa.list_(pa.string()):
            sort_keys[field.name] = pc.binary_join(table[field.name], ",")
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null on other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        values = (array.drop_null().to_numpy() for array in (actual, expected))
        np.testing.assert_allclose(
            *values, rtol=tolerance / 100, atol=tolerance, err_msg=name
        )
    else:
        assert actual.equals(expected), f"{name} differs: {actual.diff(expected)[:500]}"
