"""Pairwise L1 distances between the sources of a language, using run-length encoded columns.

A source's column has one value per term in the language's vocabulary. In a small source most terms
are absent or equally rare, so sorting terms with similar counts together compresses a column to a
few long runs. The difference between two columns is constant between adjacent run boundaries, so
it is computed once and weighted by the interval length. The vocabulary is partitioned into segments
and the sources into blocks, so no task holds a whole column or all sources.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from halfpast.llm.term_counts import GROUP_KEYS

_SEGMENT_KEY = ["lang", "segment"]


def assign_term_positions(counts: DataFrame, langs: DataFrame) -> DataFrame:
    """Return each term's total ``n``, vocabulary ``segment`` and position in it (``place``).

    Terms are sorted by a bitmask of the sources containing them, then by total count, then by a
    hash of their per-source counts. This clusters each source's zeros and terms with equal counts.
    """
    source_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash("source"), lit(64))
    )
    terms = counts.groupBy("lang", "term").agg(
        bit_or(source_bit).alias("holders"),
        F.sum("n").alias("n"),
        bit_xor(xxhash64("source", "n")).alias("profile"),
    )
    segment = pmod(xxhash64("term"), "n_segments")
    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy(
        "holders", "n", "profile", "term"
    )
    segmented_terms = terms.join(langs, "lang").withColumn("segment", segment)
    return segmented_terms.withColumn("place", row_number().over(segment_window) - 1)


def run_length_encode_columns(
    cells: DataFrame, terms: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return one row per group and segment, with its ``width`` and ``runs`` of (``start``, ``p``).

    ``cells`` is sparse: it provides ``p`` only for the terms present in a group. All other
    positions default to the group's ``p_absent``.
    """
    keys = [*GROUP_KEYS, "segment"]
    position = col("place")
    window = Window.partitionBy(*keys).orderBy("place")
    continues_run = (lag(position).over(window) == position - 1) & (
        lag("p").over(window) == col("p")
    )
    next_is_adjacent = lead(position).over(window).eqNullSafe(position + 1)
    new_runs = array(
        when(~continues_run.eqNullSafe(True), _run_struct(position, "p")),
        when(~next_is_adjacent, _run_struct(position + 1, "p_absent")),
    )
    runs = (
        cells.select(*keys, array_compact(new_runs).alias("runs"))
        .groupBy(*keys)
        .agg(sort_array(flatten(collect_list("runs"))).alias("runs"))
    )
    widths = terms.groupBy(*_SEGMENT_KEY).agg(count("*").alias("width"))
    group_segments = groups.withColumn(
        "segment", explode(sequence(lit(0), col("n_segments") - 1))
    )
    columns = group_segments.join(widths, _SEGMENT_KEY, "left").join(runs, keys, "left")
    padded_runs = array_prepend(
        coalesce("runs", array()), _run_struct(lit(0), "p_absent")
    )
    complete_runs = when(get("runs.start", 0) == 0, col("runs")).otherwise(padded_runs)
    width = zeroifnull("width").alias("width")
    return columns.select(*keys, "n_blocks", width, complete_runs.alias("runs"))


def _run_struct(start: Column, value_column: str) -> Column:
    return struct(start.alias("start"), col(value_column).alias("p"))


def pair_distances(columns: DataFrame) -> DataFrame:
    """Return the L1 distance (``value``) from each source to every other source in its language."""
    block = pmod(xxhash64("source"), "n_blocks")
    paired_block = explode(sequence(lit(0), col("n_blocks") - 1))
    replicated = columns.withColumn("block", block).withColumn("met", paired_block)
    tile_keys = {"low": least("block", "met"), "high": greatest("block", "met")}
    partial_distances = (
        replicated.withColumns(tile_keys)
        .groupBy(*_SEGMENT_KEY, *tile_keys)
        .applyInArrow(
            _tile_distances, "lang string, source string, item string, value long"
        )
    )
    distances = partial_distances.groupBy(*GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )
    symmetric_pairs_expr = "stack(2, source, item, item, source) AS (source, item)"
    return distances.selectExpr("lang", symmetric_pairs_expr, "value")


def _tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one segment's partial distances between two blocks of sources, or within one."""
    tile = tile.sort_by([("block", "ascending"), ("source", "ascending")])
    blocks = tile["block"].to_numpy()
    runs = tile["runs"].combine_chunks()
    low, high, width = (tile[name][0].as_py() for name in ("low", "high", "width"))
    n_low = int((blocks == low).sum())
    results = [np.zeros((3, 0), np.int64)]
    for row in range(n_low):
        other_rows = np.arange(row + 1 if low == high else n_low, len(tile))
        if len(other_rows):
            distances = rle_l1_distances(runs[row].values, runs[other_rows[0] :], width)
            results.append(
                np.stack([np.full(len(other_rows), row), other_rows, distances])
            )
    left_rows, right_rows, values = np.concatenate(results, axis=1)
    pairs = (
        tile.select(GROUP_KEYS)
        .take(left_rows)
        .append_column("item", tile["source"].take(right_rows))
    )
    return pairs.append_column("value", pa.array(values))


def rle_l1_distances(
    left_runs: pa.StructArray, right_columns: pa.ListArray, width: int
) -> np.ndarray:
    """Return the L1 distance from one run-length encoded column to each of ``right_columns``.

    The right columns are concatenated with one padding position between them, and the left column
    is repeated at the same offsets, so a single merge of the run boundaries covers every pair.
    """
    offsets = np.arange(len(right_columns)) * (width + 1)
    right_runs = right_columns.flatten()
    left_starts = (offsets[:, None] + left_runs.field("start").to_numpy()).ravel()
    right_offsets = np.repeat(offsets, right_columns.value_lengths().to_numpy())
    right_starts = right_offsets + right_runs.field("start").to_numpy()

    # The low bit marks a boundary's side. Both sides are presorted, so the sort is just a merge.
    merged = np.sort(
        np.concatenate([2 * left_starts, 2 * right_starts + 1]), kind="stable"
    )
    right_idx = np.cumsum(merged & 1) - 1
    left_idx = (np.arange(len(merged)) - right_idx - 1) % len(left_runs)
    abs_diffs = np.abs(
        left_runs.field("p").to_numpy()[left_idx]
        - right_runs.field("p").to_numpy()[right_idx]
    )
    lengths = np.diff(merged >> 1, append=offsets[-1] + width + 1)
    pair_starts = np.searchsorted(merged, 2 * offsets)
    lengths[pair_starts - 1] -= 1
    return np.add.reduceat(abs_diffs * lengths, pair_starts)
