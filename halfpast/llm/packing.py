"""Best-fit bin packing of documents into training sequences, keeping related documents apart.

Documents are split into pieces only if they exceed the sequence length (Ding et al., 2024). Pieces
are hash-partitioned into groups of bounded size, so each group reflects the corpus's distribution
of sources and lengths and no source or cluster causes task skew. Groups are packed independently.
"""

from __future__ import annotations

import math
import statistics
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    raise_error,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from halfpast.llm.columns import map_texts, quoted_col, text_or_empty
from halfpast.llm.shingles import SimilarityConfig
from halfpast.storage import materialize

CAPACITY = 2048

# Shallow trees suffice here: a false positive only puts two texts in separate bins.
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=2, threshold=0.8, depth=3)

_PIECE_COLUMNS = ["doc_id", "source", "cluster", "copy", "piece_start", "n_tokens"]


@dataclass
class _Bin:
    """Bit ``s`` of ``sources[n]`` is set once the bin holds more than ``n`` pieces of source s."""

    sources: list[int]
    clusters: int = 0

    def admits(self, source: int, cluster: int) -> bool:
        return not (self.sources[-1] & source or self.clusters & cluster)

    def add(self, source: int, cluster: int) -> None:
        self.clusters |= cluster
        level = next(
            level for level, bitmap in enumerate(self.sources) if not bitmap & source
        )
        self.sources[level] |= source


def best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int = 1
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and position of each piece, given its size, source bit and cluster bits.

    Bins are sorted by remaining capacity. The scan starts at the first bin with enough space and
    stops at the first that meets the source and cluster constraints. Ties go to the oldest bin.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size, source, cluster in pieces:
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            if bins[open_bins[i][1]].admits(source, cluster):
                remaining, bin_index = open_bins.pop(i)
                break
        else:
            remaining, bin_index = capacity, len(bins)
            bins.append(_Bin([0] * max_per_source))
        bins[bin_index].add(source, cluster)
        if remaining > size:
            insort(open_bins, (remaining - size, bin_index))
        yield bin_index, capacity - remaining


def assign_duplicate_clusters(
    similarity: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY, text: str = "text"
) -> Column:
    """Compute a text's duplicate ``cluster`` and ``near`` clusters, ignoring case and spacing.

    Duplicates have identical shingles. Near-duplicate clusters are the text's leaves in chosen-path
    trees. Two texts that match under ``similarity`` share a leaf with probability at least its
    ``recall``, and no join is needed. Null is treated as the empty string, which has no leaves.
    """

    def compute_clusters(body: str) -> tuple:
        shingles = similarity.shingles(body.lower())
        leaves = similarity.paths(shingles) if len(shingles) else []
        return xxhash.xxh3_64_intdigest(shingles) >> 1, leaves

    return map_texts(
        compute_clusters, "cluster long, near array<long>", text_or_empty(text)
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    *,
    max_per_source: int = 1,
    group_pieces: int = 4096,
    id_column: str = "doc_id",
    length: str = "n_tokens",
    source: str | None = "source",
    cluster: str | None = "cluster",
    more_clusters: str | None = None,
) -> DataFrame:
    """Assign every token of every document to a bin of ``capacity`` tokens.

    A bin holds at most one piece per duplicate ``cluster`` and ``max_per_source`` pieces per
    ``source``. Null sources and clusters never conflict; pass None for a column to disable its
    constraint. ``more_clusters`` names an integer array column for documents in several clusters,
    as produced by :func:`assign_duplicate_clusters`. The one-piece limit applies to those too.
    Each task packs about ``group_pieces`` pieces, ordering those of equal length by id.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster``, ``copy``, its ``piece_start`` in
    the document, ``n_tokens``, ``bin_id`` and its ``position`` in the bin. Bin ids are unique but
    not consecutive. Duplicate rows are all packed, and ``copy`` numbers them from 0. Null ids are
    packed like any other. A document with a null or non-positive length yields one row with zero
    tokens and a null bin. Ids must be integers, and other columns are not read.
    """
    if min(capacity, max_per_source, group_pieces) < 1:
        raise ValueError("capacity, max_per_source and group_pieces must be positive")
    doc_lengths = docs.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        (quoted_col(source) if source else lit(None)).cast("string").alias("source"),
        (quoted_col(cluster) if cluster else lit(None)).cast("string").alias("cluster"),
        (quoted_col(more_clusters) if more_clusters else lit(None))
        .cast("array<long>")
        .alias("more"),
        greatest(quoted_col(length).cast("long"), lit(0)).alias("length"),
    )
    pieces = materialize(_pieces(doc_lengths, capacity))
    n_groups = max(math.ceil(pieces.count() / group_pieces), 1)
    null_long = lit(None).cast("long")
    empty_pieces = pieces.filter("n_tokens = 0").select(*_PIECE_COLUMNS)
    empty_pieces = empty_pieces.withColumns(
        {"bin_id": null_long, "position": null_long}
    )

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = _sort_for_packing(group)
        bitmaps = _assign_bits(group["source"]), _build_cluster_bitmaps(
            group["cluster"], group["more"]
        )
        group = group.select(_PIECE_COLUMNS)
        piece_specs = zip(group["n_tokens"].to_pylist(), *bitmaps, strict=True)
        bin_indices, positions = zip(
            *best_fit(piece_specs, capacity, max_per_source), strict=True
        )
        bin_ids = [bin_index * n_groups + key[0].as_py() for bin_index in bin_indices]
        return group.append_column("bin_id", [bin_ids]).append_column(
            "position", [positions]
        )

    hashed = pieces.filter("n_tokens > 0").withColumn("draw", xxhash64(*pieces.columns))
    grouped = hashed.withColumn("group", pmod("draw", lit(n_groups))).groupBy("group")
    return grouped.applyInArrow(pack_group, empty_pieces.schema).unionByName(
        empty_pieces
    )


def fill_sequences(
    pieces: DataFrame, tokens: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Build token sequences from the output of :func:`pack_documents` at the same ``capacity``.

    ``tokens`` has each ``doc_id`` with its token ``ids``, as in token files. Returns one row per
    ``bin_id`` with its unpadded ``ids``, and the ``doc_ids`` and ``positions`` of its pieces for
    building attention masks. Documents are split before the shuffle, so no shuffled row is longer
    than a sequence.

    Each id, including null, identifies one text even if repeated. If an id has several texts, the
    minimum piece for each offset and length is used. Zero-token pieces are skipped. A piece whose
    tokens are missing fails the job instead of leaving a gap in the sequence.
    """
    join_key = struct("doc_id", "piece_start", "n_tokens").alias("piece")
    starts = sequence(lit(0), F.size("ids") - 1, lit(capacity))
    slices = transform(starts, lambda start: F.slice("ids", start + 1, capacity))
    non_empty = tokens.select("doc_id", "ids").filter(F.size("ids") > 0)
    exploded = non_empty.select(
        "doc_id", posexplode(slices).alias("number", "ids")
    ).select(
        col("doc_id").cast("long"),
        (col("number").cast("long") * capacity).alias("piece_start"),
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
    )
    piece_tokens = exploded.groupBy(join_key).agg(F.min("ids").alias("ids"))

    # AQE can only split a partition skewed by duplicate pieces if the other side is reshuffled.
    assignments = pieces.filter("n_tokens > 0").select(join_key, "bin_id", "position")
    joined = assignments.join(piece_tokens.hint("rebalance"), "piece", "left")
    missing_error = raise_error(
        concat(lit("no tokens for the piece "), to_json("piece"))
    )
    bin_entry = struct(
        "position", "piece.doc_id", coalesce("ids", missing_error).alias("ids")
    )
    bins = joined.groupBy("bin_id").agg(
        sort_array(collect_list(bin_entry)).alias("held")
    )
    return bins.selectExpr(
        "bin_id",
        "flatten(held.ids) AS ids",
        "held.doc_id AS doc_ids",
        "held.position AS positions",
    )


def _pieces(doc_lengths: DataFrame, capacity: int) -> DataFrame:
    """Number duplicate rows so they spread across groups, and split long documents into pieces."""
    counted = doc_lengths.groupBy(*doc_lengths.columns).count()
    copies = counted.withColumn("copy", explode(sequence(lit(0), col("count") - 1)))
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    size = least(col("length") - col("piece_start"), lit(capacity))
    pieces = copies.withColumn("piece_start", explode(starts)).withColumn(
        "n_tokens", size
    )
    return pieces.select(*_PIECE_COLUMNS, "more")


def _sort_for_packing(group: pa.Table) -> pa.Table:
    """Sort pieces with the most common source first, then by descending length.

    That source's pieces need separate bins anyway. If packed last, its short pieces would find
    every existing bin full.
    """
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in _PIECE_COLUMNS),
    ]
    group = group.sort_by([*sort_keys, ("draw", "ascending")])
    sources = group["source"].to_pylist()
    top_source = statistics.mode(
        [source for source in sources if source is not None] or [None]
    )
    return group.take(sorted(range(len(group)), key=lambda i: sources[i] != top_source))


def _assign_bits(values: pa.ChunkedArray) -> Iterator[int]:
    """Encode each distinct value as a unique bit, and null as 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return (0 if code is None else 1 << code for code in codes)


def _build_cluster_bitmaps(
    clusters: pa.ChunkedArray, more_clusters: pa.ChunkedArray
) -> list[int]:
    """Build each piece's cluster bitmap, omitting clusters with only one piece in the group."""
    rows = zip(clusters.to_pylist(), more_clusters.to_pylist(), strict=True)
    memberships = [
        {primary, *(additional or ())} - {None} for primary, additional in rows
    ]
    sizes = Counter(cluster for membership in memberships for cluster in membership)
    shared_clusters = (cluster for cluster, size in sizes.items() if size > 1)
    bits = {cluster: 1 << i for i, cluster in enumerate(shared_clusters)}
    return [
        sum(bits.get(cluster, 0) for cluster in membership)
        for membership in memberships
    ]
