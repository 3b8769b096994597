"""Measure term distribution divergence between a language's sources and find the terms driving it.

Each source gets a smoothed distribution over its language's vocabulary. Probabilities are stored
as fixed-point integers, so all sums are exact and reproducible on any cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    count,
    desc,
    greatest,
    lit,
    octet_length,
    row_number,
)

from halfpast.frames import union_all
from halfpast.llm.columns import text_or_empty
from halfpast.llm.run_columns import (
    run_length_encode_columns,
    pair_distances,
    assign_term_positions,
)
from halfpast.llm.term_counts import GROUP_KEYS, partial_term_counts
from halfpast.storage import materialize, scratch_tables

# Broadcast threshold for tables with unbounded strings, and the estimated overhead per row.
_MAX_BROADCAST_BYTES, _ROW_BYTES = 64 << 20, 64


@dataclass(frozen=True)
class AuditSettings:
    """Scoring and partitioning settings for the divergence audit.

    A language's vocabulary is the V terms with a document frequency of at least ``min_docs``. Among
    N in-vocabulary occurrences, a term that occurs n times has
    ``p = 1 + scale * (n + smoothing) // (N + smoothing * V)``. The last two settings affect only
    partitioning, not results: a task compares two blocks of about ``block_sources`` sources each,
    over about ``segment_terms`` terms.
    """

    min_docs: int = 30
    smoothing: int = 5
    scale: int = 1_000_000_000
    top_terms: int = 50
    segment_terms: int = 4096
    block_sources: int = 64

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("every setting of an audit is a positive whole number")

    def share(self, n: Column, total: str) -> Column:
        """Compute the smoothed probability ``p``, using decimals to avoid 64-bit overflow."""
        numerator = (n + self.smoothing).cast("decimal(19, 0)") * self.scale
        denominator = greatest(col(total) + self.smoothing * col("n_terms"), lit(1))
        return 1 + call_function("div", numerator, denominator)


def audit_sources(
    docs: DataFrame,
    settings: AuditSettings = AuditSettings(),
    *,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Rank source distances and overrepresented terms for each ``lang`` and ``source``.

    Each row also has ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` ranks every other
    source of the language by L1 distance, the sum of ``abs(p - q)`` over the vocabulary. Part
    ``term`` ranks the ``top_terms`` terms that occur in the source and whose ``p`` most exceeds
    the language-wide probability. Ranks start at 1 in descending order of value, with ties broken
    by the UTF-8 order of the items.

    A null text, language or source is treated as an empty string. Texts are not truncated and rows
    are not deduplicated. A source with no vocabulary terms still gets its pairs, which are all 0 if
    the language's vocabulary is empty. Other columns are not read. Empty input gives empty output.
    """
    column_mapping = {"lang": lang, "source": source, "text": text}
    corpus = docs.select(
        *[
            text_or_empty(input_col).alias(name)
            for name, input_col in column_mapping.items()
        ]
    )
    with scratch_tables(docs.sparkSession) as store:
        counts, vocabulary = _count_frequent_terms(corpus, settings.min_docs, store)
        lang_stats, group_stats = _compute_totals(
            corpus, counts, vocabulary, settings, store
        )
        lang_prob = settings.share(col("n"), "lang_total").alias("q")
        term_positions = assign_term_positions(counts, lang_stats).select(
            "lang", "term", "segment", "place", lang_prob
        )
        terms = store(term_positions)
        term_probs = store(
            counts.join(_broadcast_if_small(group_stats, *GROUP_KEYS), GROUP_KEYS)
            .select(
                *GROUP_KEYS,
                "term",
                settings.share(col("n"), "total").alias("p"),
                "p_absent",
            )
            .join(_broadcast_if_small(terms, "lang", "term"), ["lang", "term"])
        )
        pairs = pair_distances(
            run_length_encode_columns(term_probs, terms, group_stats)
        )
        overrepresented = term_probs.filter("p > q").selectExpr(
            *GROUP_KEYS, "term AS item", "p - q AS value"
        )
        top_terms = _rank_items(overrepresented, "term").filter(
            col("rank") <= settings.top_terms
        )
        return materialize(union_all([_rank_items(pairs, "pair"), top_terms]))


def _count_frequent_terms(
    docs: DataFrame, min_docs: int, store: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return per-group counts ``n`` of terms meeting ``min_docs``, and the resulting vocabulary."""
    partial_counts = store(partial_term_counts(docs))
    doc_frequencies = partial_counts.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs")
    )
    vocabulary = store(doc_frequencies.filter(col("n_docs") >= min_docs).drop("n_docs"))
    counts = partial_counts.groupBy(*GROUP_KEYS, "term").agg(F.sum("n").alias("n"))
    # Spark pushes the semi join below this aggregate only if the vocabulary is broadcast.
    frequent_counts = counts.join(
        _broadcast_if_small(vocabulary, "lang", "term"), ["lang", "term"], "semi"
    )
    return store(frequent_counts), vocabulary


def _compute_totals(
    docs: DataFrame,
    counts: DataFrame,
    vocabulary: DataFrame,
    settings: AuditSettings,
    store: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return size statistics per language and per group, even for groups with no counted terms."""
    zero_counts = docs.select(*GROUP_KEYS, lit(0).alias("n"))
    totals = store(
        union_all([zero_counts, counts])
        .groupBy(*GROUP_KEYS)
        .agg(F.sum("n").alias("total"))
    )
    sizes = (
        union_all([totals, vocabulary])
        .groupBy("lang")
        .agg(
            F.sum("total").alias("lang_total"),
            count("term").alias("n_terms"),
            greatest(ceil(count("term") / settings.segment_terms), lit(1)).alias(
                "n_segments"
            ),
            ceil(count("source") / settings.block_sources).alias("n_blocks"),
        )
    )
    lang_stats = _broadcast_if_small(store(sizes), "lang")
    p_absent = settings.share(lit(0), "total")
    return lang_stats, totals.join(lang_stats, "lang").withColumn("p_absent", p_absent)


def _broadcast_if_small(materialized: DataFrame, *string_cols: str) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; otherwise joins shuffle."""
    (size_bytes,) = materialized.agg(
        F.sum(sum(map(octet_length, string_cols), lit(_ROW_BYTES)))
    ).first()
    return (
        broadcast(materialized)
        if (size_bytes or 0) <= _MAX_BROADCAST_BYTES
        else materialized
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return items.select(
        *GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
