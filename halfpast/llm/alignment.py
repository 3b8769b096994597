"""Align two tokenizers over a corpus to learn a mapping between their tokens.

Documents are shuffled by their full text, so each distinct text is tokenized and aligned once. Its
token ID pairs are then counted once per copy, and its metrics are joined back to the document IDs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    shiftright,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from halfpast.frames import MAX_BROADCAST_ROWS, broadcast_if_small
from halfpast.llm.buffers import iter_chunks, batch_by_size, segment_sums
from halfpast.llm.columns import broadcast_model, quoted_col, text_or_empty
from halfpast.llm.tokenizer_pair import (
    ID_BITS,
    Alignments,
    TokenizerPair,
    build_id_strings,
)
from halfpast.storage import materialize

METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

# Supported output formats for alignment groups, mapped to their Spark types.
_GROUP_TYPES = {
    "lists": "array<struct<a: array<int>, b: array<int>>>",
    "text": "string",
}

_TEXT_FIELDS = (
    "digest binary, n_copies long, n_a long, n_b long, n_groups long, n_links long"
)
_PAIR_BITS = 2 * ID_BITS
_PAIR_BATCH_SIZE = 1 << 20
_COPIES_PER_TASK = 256


class _PairCountLookup:
    """Executor-side lookup table of counts for a subset of token pairs."""

    def __init__(self, counted: pa.Table) -> None:
        sorted_counts = counted.sort_by("pair")
        self._pairs = np.append(sorted_counts["pair"].to_numpy(), 1 << _PAIR_BITS)
        self._n_docs = np.append(sorted_counts["n_docs"].to_numpy(), 0)
        self._is_best = np.append(sorted_counts["is_best"].to_numpy(), False)

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's count and ``is_best`` flag, or 0 and False for missing pairs."""
        encoded = pa.array(pairs).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = np.searchsorted(self._pairs, distinct)
        indices = np.where(self._pairs[indices] == distinct, indices, -1)[
            encoded.indices.to_numpy()
        ]
        return self._n_docs[indices], self._is_best[indices]


@dataclass(frozen=True)
class CorpusAlignment:
    """Materialized alignments and token pair counts for the distinct texts in a corpus.

    A text is split into *groups* at the byte offsets where tokenizers A and B share a token
    boundary. A *link* pairs an A token with a B token in the same group. An ID pair's *count* is
    the number of documents in which it is linked. A pair is *best* if it has the highest count for
    its A token ID, including ties.
    """

    _documents: DataFrame
    _texts: DataFrame
    _pairs: DataFrame
    _n_ids: int
    _max_broadcast_pairs: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        tokenizers: TokenizerPair,
        *,
        id_column: str = "doc_id",
        text: str = "text",
        max_broadcast_pairs: int = MAX_BROADCAST_ROWS,
    ) -> CorpusAlignment:
        """Align every text without truncation, after prepending a space.

        A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it.
        Every row counts as a document, including duplicates and rows with null IDs. Other columns
        are ignored, and empty input gives empty results. Up to ``max_broadcast_pairs`` of the most
        frequent pairs are broadcast; links for the remaining pairs are counted with a join.
        """
        df = docs.select(
            quoted_col(id_column).alias("doc_id"), text_or_empty(text).alias("text")
        )
        digest = unhex(sha2("text", 256)).alias("digest")
        distinct = df.groupBy("text").agg(F.count("*").alias("n_copies"))
        aligned = _align_texts(distinct.select(digest, "n_copies", "text"), tokenizers)
        texts = materialize(aligned, compression="zstd")
        pairs = materialize(_count_pairs(texts))
        documents = df.select("doc_id", digest)
        return cls(documents, texts, pairs, tokenizers.n_ids, max_broadcast_pairs)

    def pair_counts(self) -> DataFrame:
        """Return ``id_a``, ``id_b``, the count ``n_docs`` and ``is_best`` for each linked pair."""
        id_cols = {
            "id_a": shiftright("pair", ID_BITS),
            "id_b": col("pair") % (1 << ID_BITS),
        }
        return self._pairs.withColumns(id_cols).select(*id_cols, "n_docs", "is_best")

    def by_document(
        self,
        groups: str | None = None,
        summary: Callable[[Column], Column] | None = None,
    ) -> DataFrame:
        """Return ``doc_id`` and :data:`METRIC_COLUMNS` per document (all 0 if it has no tokens).

        ``n_best`` counts the links whose pair is best, and ``count_sum`` sums the pair counts of
        all links. ``groups`` adds a column of that name, either as ``lists`` of the IDs ``a`` and
        ``b`` or as ``text`` like ``a1,a2|b1;a3|b2,b3``. ``summary`` optionally replaces that column
        with a smaller value, computed once per distinct text before the join.
        """
        if groups not in (None, *_GROUP_TYPES):
            raise ValueError(
                f"groups come as one of {list(_GROUP_TYPES)}, got {groups!r}"
            )
        metrics = self._measured(groups)
        if groups and summary:
            metrics = metrics.select("digest", *METRIC_COLUMNS, summary(col("groups")))
        if self._least_frequent > 1:
            sums = {
                name: col(name) + zeroifnull(f"rare_{name}")
                for name in METRIC_COLUMNS[-2:]
            }
            joined = metrics.join(self._rare_sums(), "digest", "left").withColumns(sums)
            metrics = joined.select(*map(quoted_col, metrics.columns))
        return self._for_each_copy(metrics.drop("n_copies"))

    @cached_property
    def _least_frequent(self) -> int:
        """Smallest power-of-two count threshold that keeps the pairs within the broadcast limit."""
        histogram = self._pairs.groupBy(length(F.bin("n_docs"))).count().collect()
        histogram.sort(reverse=True)
        cumulative = zip(
            histogram, accumulate(count for _, count in histogram), strict=True
        )
        return next(
            (1 << bits for (bits, _), n in cumulative if n > self._max_broadcast_pairs),
            1,
        )

    @cached_property
    def _frequent(self) -> Broadcast:
        frequent_pairs = self._pairs.filter(
            col("n_docs") >= self._least_frequent
        ).toArrow()
        return broadcast_model(
            self._pairs.sparkSession, _PairCountLookup(frequent_pairs)
        )

    def _measured(self, group_format: str | None) -> DataFrame:
        """Compute metrics per distinct text; ``n_best`` and ``count_sum`` exclude rare pairs."""
        frequent_pairs_bc = self._frequent
        id_strings = build_id_strings(self._n_ids if group_format == "text" else 0)
        id_strings_bc = broadcast_model(self._texts.sparkSession, id_strings)

        def compute_metrics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(batches, "alignment"):
                alignments = Alignments(batch["alignment"])
                links = alignments.links()
                n_docs, is_best = frequent_pairs_bc.value.look_up(links.pairs)
                new_cols = {
                    "n_best": segment_sums(links.times * is_best, links.bounds),
                    "count_sum": segment_sums(links.times * n_docs, links.bounds),
                }
                if group_format:
                    is_text = group_format == "text"
                    new_cols["groups"] = (
                        alignments.spelt(id_strings_bc.value)
                        if is_text
                        else alignments.groups()
                    )
                yield _append_columns(batch.drop_columns("alignment"), new_cols)

        new_fields = "n_best long, count_sum long" + (
            f", groups {_GROUP_TYPES[group_format]}" if group_format else ""
        )
        return self._texts.mapInArrow(compute_metrics, f"{_TEXT_FIELDS}, {new_fields}")

    def _rare_sums(self) -> DataFrame:
        """Sum the metrics of non-broadcast pairs. These are rare, so the join has no hot keys."""
        frequent_pairs_bc = self._frequent

        def extract_rare_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(batches, "alignment"):
                links = Alignments(batch["alignment"]).links()
                rare_idx = np.flatnonzero(
                    frequent_pairs_bc.value.look_up(links.pairs)[0] == 0
                )
                keys = {
                    "digest": batch["digest"].take(links.texts[rare_idx]),
                    "pair": links.pairs[rare_idx],
                }
                yield from _sum_by_keys(
                    pa.table({**keys, "times": links.times[rare_idx]})
                ).to_batches()

        aligned = self._texts.select("digest", "alignment")
        links = aligned.mapInArrow(
            extract_rare_links, "digest binary, pair long, times long"
        )
        joined = links.join(
            self._pairs.filter(col("n_docs") < self._least_frequent), "pair"
        )
        return joined.groupBy("digest").agg(
            F.sum(when(col("is_best"), col("times"))).alias("rare_n_best"),
            F.sum(col("times") * col("n_docs")).alias("rare_count_sum"),
        )

    def _for_each_copy(self, metrics: DataFrame) -> DataFrame:
        """Join per-text metrics to documents, salting heavily duplicated texts to avoid skew."""
        n_partitions = int(
            metrics.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_salts = least(ceil(col("n_copies") / _COPIES_PER_TASK), lit(n_partitions))
        skewed_texts = self._texts.filter(col("n_copies") > _COPIES_PER_TASK)
        hot_keys = broadcast_if_small(
            skewed_texts.select("digest", n_salts.alias("n_salts"))
        )

        def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
            salt = salt_fn(coalesce("n_salts", lit(1)))
            return (
                df.join(hot_keys, "digest", "left")
                .withColumn("salt", salt)
                .drop("n_salts")
            )

        documents = add_salt(
            self._documents, lambda count: pmod(xxhash64("doc_id"), count)
        )
        texts = add_salt(metrics, lambda count: explode(sequence(lit(0), count - 1)))
        return documents.join(texts, ["digest", "salt"]).drop("digest", "salt")


def _align_texts(distinct_texts: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    tokenizers_bc = broadcast_model(distinct_texts.sparkSession, tokenizers)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text"):
            serialized = tokenizers_bc.value.align(batch["text"])
            new_cols = {**Alignments(serialized).sizes(), "alignment": serialized}
            yield _append_columns(batch.drop_columns("text"), new_cols)

    return distinct_texts.mapInArrow(align_batches, f"{_TEXT_FIELDS}, alignment binary")


def _count_pairs(texts: DataFrame) -> DataFrame:
    """Count documents per pair using map-side aggregation, and flag the best pairs.

    Each window partition is bounded by the vocabulary size of tokenizer B.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        links = Alignments(batch["alignment"]).links()
        keys = np.sort(links.texts << _PAIR_BITS | links.pairs)
        keys = keys[np.diff(keys, prepend=-1) > 0]
        n_copies = batch["n_copies"].to_numpy()[keys >> _PAIR_BITS]
        return _sum_by_keys(
            pa.table({"pair": keys & (1 << _PAIR_BITS) - 1, "n_docs": n_copies})
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in batch_by_size(
            map(count_batch, iter_chunks(batches, "alignment")), len, _PAIR_BATCH_SIZE
        ):
            yield from _sum_by_keys(pa.concat_tables(tables)).to_batches()

    partial_counts = texts.select("n_copies", "alignment").mapInArrow(
        count_partition, "pair long, n_docs long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    max_count = F.max("n_docs").over(Window.partitionBy(shiftright("pair", ID_BITS)))
    return counts.withColumn("is_best", col("n_docs") == max_count)


def _sum_by_keys(table: pa.Table) -> pa.Table:
    """Sum the last column, grouping by all other columns."""
    *key_cols, value_col = table.column_names
    sums = table.group_by(key_cols, use_threads=False).aggregate([(value_col, "sum")])
    return sums.rename_columns(table.column_names)


def _append_columns(batch: pa.RecordBatch, new_cols: dict) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name] for name in batch.column_names}, **new_cols}
    )
