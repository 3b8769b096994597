"""Store token ids as Parquet list columns, with a layout optimized for selective reads.

A token folder contains two tables. ``tokens`` has one row per document, range-partitioned into
shards by document id, with the document's offsets within its shard. ``shards`` has each shard's
offsets in the global token stream. It is written last, so an incomplete folder cannot be read.

Writes and bulk reads go through Arrow because Spark's Parquet code processes one token at a time
and would cost more than tokenization. The folder must be on a file system that PyArrow supports.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, xxhash64

from halfpast.frames import collect_bounded, create_local_df
from halfpast.llm.columns import (
    broadcast_model,
    chunk_slices,
    quoted_col,
    text_or_empty,
)
from halfpast.llm.tokens import TextEncoder
from halfpast.storage import FileSystem

MAX_SHARDS = 1_000_000

_METADATA_COLUMNS = ["doc_id", "start_in_shard", "end_in_shard", "n_tokens", "shard"]
_ROW_FIELDS = (
    ", ".join(f"{name} long" for name in _METADATA_COLUMNS) + ", ids array<int>"
)
_SHARD_FIELDS = "shard long, shard_start long, shard_end long"
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class TokenLayout:
    """Parquet encoding, row group and page settings. Page indexes are always written.

    ``encoding`` applies to the token ids: dictionary encoding suits natural text, and delta
    encoding suits vocabularies too large for a dictionary. Document ids and offsets are sorted,
    so they are always delta-encoded. A row group is flushed shortly after reaching
    ``row_group_tokens`` and never exceeds ``row_group_rows``.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_tokens: int = 1 << 22
    row_group_rows: int = 16_384
    page_bytes: int = 256 << 10
    page_rows: int = 128
    compression: str = "snappy"

    def writer_options(self) -> dict:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown token encoding {self.encoding!r}")
        token_cols = ["ids.list.element"]
        dict_cols, delta_cols = (
            (token_cols, []) if self.encoding == "dictionary" else ([], token_cols)
        )
        return {
            "use_dictionary": dict_cols,
            "column_encoding": dict.fromkeys(
                _METADATA_COLUMNS + delta_cols, "DELTA_BINARY_PACKED"
            ),
            "compression": self.compression,
            "data_page_size": self.page_bytes,
            "max_rows_per_page": self.page_rows,
            "write_statistics": _METADATA_COLUMNS,
            "write_page_index": True,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    *,
    tokenizer_path: str | None = None,
    layout: TokenLayout = TokenLayout(),
    id_column: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each full text, append ``end_id`` and write a new token folder sorted by document id.

    A null or empty text produces only ``end_id``. Null document ids sort first. Rows with
    duplicate ids are all written, with a hash of the text as the tiebreaker. Other columns are not
    read, and empty input produces an empty dataset. The shard count is at most the number of
    shuffle partitions.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    encoder = broadcast_model(spark, TextEncoder(tokenizer_path))
    filesystem = FileSystem(spark, folder)
    if any(filesystem.entries(folder)):
        raise FileExistsError(f"{folder} already holds files")
    filesystem.make_folder(f"{folder}/tokens")
    uri = filesystem.uri(f"{folder}/tokens")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        row_groups = _iter_row_groups(
            _encode_batches(batches, encoder.value, end_id, shard), layout
        )
        if size := _write_shard(row_groups, uri, shard, layout.row_group_rows, options):
            yield pa.record_batch({"shard": [shard], "size": [size]})

    # Sort before tokenizing: texts are smaller, and range partitioning samples its input.
    texts_df = docs.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        quoted_col(text).alias("text"),
    )
    keyed_df = texts_df.withColumn("tie", xxhash64("text"))
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    cleaned_df = sorted_df.select("doc_id", text_or_empty("text").alias("text"))
    shard_sizes_df = cleaned_df.mapInArrow(write_partition, "shard long, size long")
    if int(spark.conf.get("spark.sql.shuffle.partitions")) > MAX_SHARDS:
        raise ValueError(f"a token folder holds at most {MAX_SHARDS} shards")
    sizes = dict(sorted(shard_sizes_df.collect()))
    shard_ends = dict(zip(sizes, accumulate(sizes.values()), strict=True))
    shards = [
        (shard, shard_ends[shard] - size, shard_ends[shard])
        for shard, size in sizes.items()
    ]
    create_local_df(spark, shards, _SHARD_FIELDS).coalesce(1).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` prune row groups and pages. Queries that omit ``ids`` read no token data.
    """
    return _join_shard_offsets(
        _read_token_rows(spark, folder), _read_shard_index(spark, folder)
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Like :func:`read_token_files`, but sliced to the global token range ``[start, end)``.

    Only pages that overlap the range are read.
    """
    shards_df = _read_shard_index(spark, folder).filter(
        (col("shard_end") > start) & (col("shard_start") < end)
    )
    overlapping_shards = sorted(collect_bounded(shards_df, MAX_SHARDS, "token shards"))
    in_range = lit(False)
    if overlapping_shards and start < end:
        first = overlapping_shards[0]
        last = overlapping_shards[-1]
        shard = col("shard")
        in_range = (
            shard.between(first.shard, last.shard)
            & (
                (shard > first.shard)
                | (col("end_in_shard") > start - first.shard_start)
            )
            & ((shard < last.shard) | (col("start_in_shard") < end - last.shard_start))
        )
    slice_start = greatest("start", lit(start))
    slice_length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
    ids = F.slice(
        "ids", (slice_start - col("start") + 1).cast("int"), slice_length.cast("int")
    )
    docs_df = _join_shard_offsets(
        _read_token_rows(spark, folder).filter(in_range), shards_df
    )
    return docs_df.select(
        "doc_id",
        slice_start.alias("start"),
        slice_length.alias("n_tokens"),
        ids.alias("ids"),
    )


def map_token_files(
    spark: SparkSession,
    folder: str,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to all :func:`read_token_files` rows in batches, one task per shard."""
    uri = FileSystem(spark, folder).uri(f"{folder}/tokens")
    shards_df = _read_shard_index(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, directory = _resolve_filesystem(uri)
            with pq.ParquetFile(
                _shard_path(directory, shard["shard"]), filesystem=filesystem
            ) as file:
                for rows in file.iter_batches(_ROWS_PER_BATCH, use_threads=False):
                    start = rows["start_in_shard"].to_numpy() + shard["shard_start"]
                    projected = rows.select(["doc_id", "n_tokens", "ids"])
                    yield batch_fn(projected.add_column(1, "start", pa.array(start)))

    return shards_df.repartition(max(shards_df.count(), 1)).mapInArrow(
        read_shards, schema
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int, shard: int
) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
    ):
        ids, offsets = encoder.encode(rows["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "start_in_shard": base_offset + offsets[:-1],
                "end_in_shard": base_offset + offsets[1:],
                "n_tokens": np.diff(offsets),
                "shard": np.full(len(rows), shard),
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }
        )
        base_offset += offsets[-1]


def _iter_row_groups(
    batches: Iterable[pa.RecordBatch], layout: TokenLayout
) -> Iterator[pa.Table]:
    buffered, n_tokens = [], 0
    for batch in batches:
        buffered.append(batch)
        n_tokens += len(batch["ids"].values)
        if n_tokens >= layout.row_group_tokens:
            yield pa.Table.from_batches(buffered)
            buffered, n_tokens = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _write_shard(
    row_groups: Iterator[pa.Table], uri: str, shard: int, max_rows: int, options: dict
) -> int:
    """Write a shard and return its token count. Empty shards are skipped.

    The data goes to a hidden temporary file that is renamed once complete. A retried task
    overwrites the same shard file.
    """
    if (first_group := next(row_groups, None)) is None:
        return 0
    filesystem, directory = _resolve_filesystem(uri)
    temp_path = f"{directory}/_{uuid.uuid4().hex}"
    with pq.ParquetWriter(
        temp_path, first_group.schema, filesystem, **options
    ) as writer:
        for row_group in chain([first_group], row_groups):
            writer.write_table(row_group, max_rows)
    filesystem.move(temp_path, _shard_path(directory, shard))
    return row_group["end_in_shard"][-1].as_py()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _shard_path(directory: str, shard: int) -> str:
    return f"{directory}/part-{shard:06}.parquet"


def _read_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_ROW_FIELDS).parquet(f"{folder}/tokens")


def _read_shard_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_FIELDS).parquet(f"{folder}/shards")


def _join_shard_offsets(tokens_df: DataFrame, shards_df: DataFrame) -> DataFrame:
    """Add global offsets. The shard index is capped at :data:`MAX_SHARDS`, so it is broadcast."""
    start = (col("shard_start") + col("start_in_shard")).alias("start")
    return tokens_df.join(broadcast(shards_df), "shard").select(
        "doc_id", start, "n_tokens", "ids"
    )
