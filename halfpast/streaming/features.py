"""Incrementally update model features (lags at the cutoff) and labels (forward returns)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from halfpast.frames import union_all
from halfpast.functions.clock import parse_file_name_date, is_after, is_at
from halfpast.operators.cleaning import clean_bar_reports
from halfpast.operators.lags import increments_in_lookback
from halfpast.operators.returns import RETURN_COLUMNS, with_forward_return
from halfpast.operators.sessions import (
    SESSION_STATE_FIELDS,
    mark_columns,
    merge_session_states,
    session_states,
)
from halfpast.settings import CUTOFF, LAGS, STOCK_DAY, lag_names
from halfpast.sources.partitioned import (
    DEFAULT_BUCKETS,
    BucketedTable,
    PartitionedTable,
    read_partitions,
)
from halfpast.storage import FileSystem, scratch_tables
from halfpast.streaming.runner import (
    QueryChain,
    Stream,
    Trigger,
    for_each_batch,
    resumable,
)

_DAY_SUMMARY_FIELDS = (
    "stock_id string, trade_date date, early array<double>, late array<double>, "
    "has_cutoff_bar boolean"
)

# Each state store key costs milliseconds per batch, so stocks are hashed into shared keys.
# Changing this number invalidates existing checkpoints.
_STATE_GROUPS = 2_048


@dataclass(frozen=True)
class CutoffFeatureStream:
    """Compute intraday lags from bars delivered on their trade date, emitting each row once.

    Files must arrive complete and in file name order. The first query reduces each stock-day to its
    last few increments on either side of the cutoff, which bounds the input per state key. The
    second keeps each stock's latest increments in Spark's state store. A batch therefore reads and
    writes only the state groups of its own stocks, and a stock can be inactive indefinitely.
    """

    folder: str
    count: int = LAGS.intraday
    cutoff: dt.time = CUTOFF

    def start(self, raw_bars: Stream, trigger: Trigger = None) -> QueryChain:
        """Start or resume both queries on a stream of vendor bar rows."""
        is_on_time = parse_file_name_date(col("file_name")) == col("trade_date")
        reports = raw_bars.transform(lambda df: clean_bar_reports(df.where(is_on_time)))
        summary_query = for_each_batch(reports, self.folder, trigger, self.apply_batch)
        start_lag_query = partial(self.start_lags, raw_bars.sparkSession, trigger)
        return QueryChain.start(summary_query, start_lag_query, trigger)

    def apply_batch(self, reports: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's stock-day summaries for the lag query. Idempotent on replay."""
        target = f"{self.folder}/day_ends/{batch_id}"
        fs = FileSystem(reports.sparkSession, target)
        if fs.exists(target):
            return

        def collect_latest_increments(condition: Column) -> Column:
            bar = when(
                condition, struct("ts", array("bar_ret", "bar_volume").alias("own"))
            )
            bars = sort_array(collect_list(bar), asc=False)
            return flatten(F.slice(bars["own"], 1, self.count))

        daily = (
            increments_in_lookback(reports, self.count, self.cutoff)
            .groupBy(*STOCK_DAY)
            .agg(
                collect_latest_increments(~is_after(self.cutoff)).alias("early"),
                collect_latest_increments(is_after(self.cutoff)).alias("late"),
                bool_or(is_at(self.cutoff)).alias("has_cutoff_bar"),
            )
        )
        with fs.staged(target) as staging_path:
            daily.write.parquet(staging_path)

    def start_lags(
        self, spark: SparkSession, trigger: Trigger = None
    ) -> StreamingQuery:
        """Start or resume only the stateful lag query."""
        path = f"{self.folder}/day_ends"
        FileSystem(spark, path).make_folder(path)
        daily = spark.readStream.schema(_DAY_SUMMARY_FIELDS).parquet(
            path, recursiveFileLookup=True
        )
        grouped = daily.withColumn(
            "group", pmod(xxhash64("stock_id"), lit(_STATE_GROUPS))
        )
        lags_df = grouped.groupBy("group").applyInPandasWithState(
            _make_stock_state_updater(2 * self.count),
            outputStructType="stock_id string, trade_date date, lags array<double>",
            stateStructType="stocks array<string>, latest array<array<double>>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        exprs = [
            f"nanvl(get(lags, {2 * (lag - 1) + offset}), NULL) AS {prefix}_{lag}"
            for offset, prefix in enumerate(("ret_t", "volume_t"))
            for lag in range(self.count, 0, -1)
        ]
        writer = resumable(
            lags_df.selectExpr(*STOCK_DAY, *exprs), f"{self.folder}/lags", trigger
        )
        return writer.partitionBy("trade_date").start(
            f"{self.folder}/features", "parquet"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all features emitted so far."""
        lags = lag_names("ret_t", self.count) + lag_names("volume_t", self.count)
        schema = "stock_id string, trade_date date, " + ", ".join(
            f"{n} double" for n in lags
        )
        return read_partitions(spark, f"{self.folder}/features", schema)


def _make_stock_state_updater(max_values: int) -> Callable:
    """Build a state update function that emits lags and keeps ``max_values`` values per stock."""

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        latest_by_stock = dict(zip(*state.getOption or (), strict=True))
        output_rows = []
        columns = [*STOCK_DAY, "early", "late", "has_cutoff_bar"]
        summaries = [
            row for pdf in pdfs for row in zip(*[pdf[c] for c in columns], strict=True)
        ]
        for stock, date, early, late, has_cutoff_bar in sorted(
            summaries, key=lambda row: row[1]
        ):
            lags = (early.tolist() + latest_by_stock.get(stock, []))[:max_values]
            latest_by_stock[stock] = (late.tolist() + lags)[:max_values]
            if has_cutoff_bar:
                output_rows.append((stock, date, lags))
        state.update((list(latest_by_stock), list(latest_by_stock.values())))
        if output_rows:
            yield pd.DataFrame(output_rows, columns=[*STOCK_DAY, "lags"])

    return update_state


@dataclass(frozen=True)
class ForwardReturnStream:
    """Upsert forward returns whenever one of their legs arrives.

    The table stores a small mergeable state per stock-day instead of the bars. A calendar with one
    row per stock identifies the days adjacent to each incoming day, so a batch reads no others.
    """

    folder: str
    cutoff: dt.time = CUTOFF
    n_buckets: int = DEFAULT_BUCKETS

    def start(self, raw_bars: Stream, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the job on a stream of vendor bar rows."""
        reports = raw_bars.transform(clean_bar_reports)
        return for_each_batch(
            reports, self.folder, trigger, self.apply_batch, cache=False
        )

    def apply_batch(self, reports: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch and recompute the returns that start or end on its stock-days."""
        table = self._table(reports.sparkSession)
        with scratch_tables(reports.sparkSession) as stage:
            incoming = stage(session_states(reports, self.cutoff))
            adjacent = stage(
                _get_adjacent_days(incoming, self._calendars(incoming, table.bucket()))
            )
            states = merge_session_states(
                union_all([table.rows_of(adjacent), incoming])
            )
            returns = with_forward_return(
                states.select("*", *mark_columns(self.cutoff))
            )
            affected_days = adjacent.where("is_revised")
            table.update(
                affected_days, lambda _: returns.join(affected_days, STOCK_DAY, "semi")
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current forward returns."""
        return (
            self._table(spark)
            .read()
            .where("is_complete")
            .select(*STOCK_DAY, *RETURN_COLUMNS)
        )

    def _calendars(self, incoming: DataFrame, bucket: Column) -> DataFrame:
        """Record incoming days on which a return can end; return the affected buckets' calendars."""
        schema = "stock_id string, days array<date>, bucket int"
        table = PartitionedTable(
            incoming.sparkSession, f"{self.folder}/calendars", schema, ("bucket",)
        )
        marks = incoming.select(
            *STOCK_DAY, bucket.alias("bucket"), *mark_columns(self.cutoff)
        )
        buckets = marks.agg(collect_set("bucket")).first()[0]
        table.recover()
        new = marks.where("has_early").withColumn("days", array("trade_date"))
        days = array_distinct(flatten(collect_list("days"))).alias("days")
        table.revise(
            union_all([table.read(buckets), new])
            .groupBy("stock_id", "bucket")
            .agg(days)
        )
        return table.read(buckets)

    def _table(self, spark: SparkSession) -> BucketedTable:
        schema = (
            f"stock_id string, trade_date date, {SESSION_STATE_FIELDS}, is_complete boolean, "
            "close_ret double, next_cutoff double, fwd double"
        )
        return BucketedTable(spark, f"{self.folder}/returns", schema, self.n_buckets)


def _get_adjacent_days(incoming: DataFrame, calendars: DataFrame) -> DataFrame:
    """Return each incoming stock-day along with the stock's previous and next trading days.

    ``is_revised`` flags the incoming and previous days, whose returns need recomputing.
    """
    return incoming.join(calendars, "stock_id", "left").selectExpr(
        "stock_id",
        """stack(3,
            array_max(filter(days, day -> day < trade_date)), true,
            trade_date, true,
            array_min(filter(days, day -> day > trade_date)), false
        ) AS (trade_date, is_revised)""",
    )
