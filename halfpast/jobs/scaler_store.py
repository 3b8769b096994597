"""Persistent standardizer state that is updated incrementally with new days, without refitting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from halfpast.frames import MAX_DAYS, collect_bounded, create_local_df
from halfpast.operators.scaling import (
    MOMENTS_SCHEMA,
    Standardizer,
    merge_moments,
    stock_moments,
)
from halfpast.storage import FileSystem

_DAYS_SCHEMA = "trade_date date, n_rows bigint, digest decimal(38, 0)"


class ScalerStore:
    """Versioned per-stock moments. Each version stores a checksum for every day it includes.

    A version is visible only after its commit marker is written, so an interrupted update leaves
    the previous version active.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]) -> None:
        self._spark = spark
        self._path = path
        self._columns = tuple(columns)
        self._files = FileSystem(spark, path)

    def update(self, panel: DataFrame) -> None:
        """Merge the panel into the stored moments. Each day in the panel must be complete.

        Previously merged days are skipped if their rows are unchanged. If any differ, the entire
        update is rejected, because merging moments is irreversible.
        """
        current_path = self._current()
        existing = (
            _collect_by_day(self._read(f"{current_path}/days", _DAYS_SCHEMA))
            if current_path
            else {}
        )
        values = [col(name).cast("double") for name in self._columns]
        row_hash = xxhash64("stock_id", *values, *map(isnull, values)).cast(
            "decimal(38, 0)"
        )
        incoming = _collect_by_day(
            panel.groupBy("trade_date").agg(count("*"), F.sum(row_hash))
        )
        if changed_days := sorted(
            str(day) for day, row in incoming.items() if existing.get(day, row) != row
        ):
            raise ValueError(
                f"{', '.join(changed_days)} went into {self._path} with other rows"
            )
        new_days = sorted(incoming.keys() - existing.keys())
        if current_path and not new_days:
            return
        moments = stock_moments(
            panel.filter(col("trade_date").isin(new_days)), self._columns
        )
        if current_path:
            moments = merge_moments(
                self._read(f"{current_path}/moments", MOMENTS_SCHEMA), moments
            )

        version_path = f"{self._path}/{max(self._numbers(), default=0) + 1}"
        moments.write.parquet(f"{version_path}/moments")
        checksums = create_local_df(
            self._spark, (existing | incoming).values(), _DAYS_SCHEMA
        )
        checksums.coalesce(1).write.parquet(f"{version_path}/days")
        self._files.touch(f"{version_path}/complete")

    def standardizer(self) -> Standardizer:
        """Return the standardizer fitted on all days merged so far."""
        current_path = self._current()
        if current_path is None:
            raise FileNotFoundError(f"no standardizer state is stored in {self._path}")
        return Standardizer(
            self._columns, self._read(f"{current_path}/moments", MOMENTS_SCHEMA)
        )

    def _numbers(self) -> list[int]:
        return [int(entry.name) for entry in self._files.entries(self._path)]

    def _current(self) -> str | None:
        paths = (
            f"{self._path}/{version}"
            for version in sorted(self._numbers(), reverse=True)
        )
        return next(
            (path for path in paths if self._files.exists(f"{path}/complete")), None
        )

    def _read(self, path: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(path)


def _collect_by_day(df: DataFrame) -> dict[dt.date, Row]:
    return {row.trade_date: row for row in collect_bounded(df, MAX_DAYS, "days")}
