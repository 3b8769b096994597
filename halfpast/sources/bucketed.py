"""Bucketed Parquet directories that preserve Spark's partitioning so readers can avoid a shuffle.

Spark only tracks bucketing metadata in its catalog, so each directory is registered as an external
table just long enough to write it or plan its scan. The catalog entry is then dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfpast.storage import FileSystem

# Spark's default bucket limit, which a session can raise.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``key`` into ``n_buckets`` buckets, with each file sorted by ``order``."""

    key: str
    n_buckets: int
    order: tuple[str, ...] = ()

    def write(self, df: DataFrame, path: str, **options: str) -> None:
        """Write to a new directory. Each task writes one file per bucket it has rows for."""
        writer = df.write.options(path=path, **options).bucketBy(
            self.n_buckets, self.key
        )
        if self.order:
            writer = writer.sortBy(*self.order)
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet")

    def read(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> DataFrame:
        """Recursively read all data under ``path``, which must have been written with this spec."""
        schema_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        sort_clause = f"SORTED BY ({', '.join(self.order)})" if self.order else ""
        location = (
            FileSystem(spark, path)
            .qualified(path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet OPTIONS (recursiveFileLookup true) "
                f"CLUSTERED BY ({self.key}) {sort_clause} INTO {self.n_buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return spark.table(table_name)

    def store(self, df: DataFrame, path: str, **options: str) -> DataFrame:
        """Truncate lineage by writing the DataFrame and reading it back."""
        self.write(df, path, **options)
        return self.read(df.sparkSession, path, df.schema)


@contextmanager
def bucketing_optimizations(spark: SparkSession) -> Iterator[None]:
    """Let queries planned in this context make full use of a table's bucketing and sort order.

    By default, Spark re-sorts already sorted files and shuffles joins that have keys in addition
    to the bucket key. Neither setting affects query results.
    """
    conf_overrides = {
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"halfpast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
