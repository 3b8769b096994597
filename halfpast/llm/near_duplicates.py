"""Cluster near-duplicate documents by word-shingle similarity and keep one per cluster.

Identical shingle sets are deduplicated first, so exact copies cost one row each however many there
are. The distinct sets pass through the chosen-path trees as fingerprints of a few hundred bytes.
Only the candidates are shingled again, so that their matches can be verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from halfpast.frames import broadcast_if_small
from halfpast.llm.chosen_path import find_candidate_groups
from halfpast.llm.columns import (
    map_texts,
    quoted_col,
    text_or_empty,
    unique_column_name,
    expand_struct,
)
from halfpast.llm.set_links import find_verified_components
from halfpast.llm.shingles import SimilarityConfig, compute_minhash_sketch
from halfpast.storage import materialize, scratch_tables


@dataclass(frozen=True)
class TaskSizes:
    """Sizes that control how the work is partitioned. The recall guarantee holds for any values.

    Tree nodes of up to ``leaf_size`` sets are compared exhaustively, and each search handles about
    ``task_rows`` tree entries. Full sets are compared in blocks of about ``block_shingles``.
    """

    leaf_size: int = 24
    task_rows: int = 20_000
    block_shingles: int = 400_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    sizes: TaskSizes = TaskSizes(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that id. Text
    that is null or has no words has no shingles and matches nothing. Each row is matched on its own
    text, so duplicate rows get identical results. Rows with null ids are matched as usual, but
    ``component_id`` is null only if the component has no other id. Other columns are not read.
    """
    assignments = _assign_components(docs, similarity, sizes, id_column, text)
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return assignments.select("origin.doc_id", "n_shingles", "component_id").withColumn(
        "kept", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    sizes: TaskSizes = TaskSizes(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`find_near_duplicates` group, unchanged.

    Rows with the same id and text are also deduplicated, even if the text has no words.
    """
    assignments = _assign_components(docs, similarity, sizes, id_column, text)
    duplicates = (
        assignments.groupBy("origin", "stays").count().filter("count > 1 OR NOT stays")
    )
    join_key = unique_column_name(docs, "origin")
    duplicate_keys = materialize(
        duplicates.select(col("origin").alias(join_key), "stays")
    )

    keyed_docs = docs.withColumn(join_key, _row_key(id_column, text))
    result = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(join_key)), join_key, "anti"
    )
    retained_keys = duplicate_keys.filter("stays").select(join_key)
    if not retained_keys.isEmpty():
        deduplicated = keyed_docs.join(
            broadcast_if_small(retained_keys), join_key, "semi"
        ).dropDuplicates([join_key])
        result = result.unionByName(deduplicated)
    return result.drop(join_key)


def _row_key(id_column: str, text: str) -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return struct(
        quoted_col(id_column).alias("doc_id"),
        xxhash64(quoted_col(text)).alias("text_hash"),
    )


def _assign_components(
    docs: DataFrame,
    similarity: SimilarityConfig,
    sizes: TaskSizes,
    id_column: str,
    text: str,
) -> DataFrame:
    """Return each row's ``origin`` key, ``n_shingles``, ``component_id`` and ``stays`` flag."""
    texts = docs.select(
        _row_key(id_column, text).alias("origin"), text_or_empty(text).alias("text")
    )
    with scratch_tables(docs.sparkSession) as store:
        fingerprints = store(_compute_fingerprints(texts, similarity))
        sets = store(_deduplicate_sets(fingerprints))
        candidates = store(
            find_candidate_groups(
                sets, similarity, store, sizes.leaf_size, sizes.task_rows
            )
        )
        full_sets = store(
            _recompute_shingle_sets(
                texts, sets.join(candidates, "node", "semi"), similarity, store
            )
        )
        labels = find_verified_components(
            candidates, full_sets, similarity, store, sizes.block_shingles
        )

        labelled = sets.join(labels, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
        leaders = store(
            labelled.groupBy("label").agg(F.min("first")["origin"].alias("leader"))
        )
        leaders_by_digest = labelled.select("digest", "label").join(leaders, "label")
        leader = coalesce("leader", "origin")
        result_cols = leader["doc_id"].alias("component_id"), (
            leader == col("origin")
        ).alias("stays")
        return materialize(
            fingerprints.join(leaders_by_digest, "digest", "left").select(
                "origin", "n_shingles", *result_cols
            )
        )


def _compute_fingerprints(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def fingerprint_text(text: str) -> tuple:
        shingles = similarity.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        digest = xxhash.xxh3_128_digest(shingles)
        return (
            len(shingles),
            digest,
            compute_minhash_sketch(shingles),
            similarity.paths(shingles),
        )

    schema = "n_shingles long, digest binary, sketch binary, paths array<long>"
    return expand_struct(texts, map_texts(fingerprint_text, schema, col("text"))).drop(
        "text"
    )


def _deduplicate_sets(fingerprints: DataFrame) -> DataFrame:
    """Return one ``node`` id per distinct set, with its ``first`` row key (null ids sort last)."""
    first_row = F.min(struct(isnull("origin.doc_id").alias("unnamed"), "origin")).alias(
        "first"
    )
    shared_cols = [first(name).alias(name) for name in ("sketch", "paths")]
    sets = (
        fingerprints.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_row, *shared_cols)
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _recompute_shingle_sets(
    texts: DataFrame,
    candidate_sets: DataFrame,
    similarity: SimilarityConfig,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Recompute shingles from one text per candidate set, which is cheaper than storing all sets."""

    def shingle_text(text: str) -> tuple:
        shingles = similarity.shingles(text)
        return len(shingles), shingles.view(np.int64)

    candidate_keys = broadcast_if_small(
        store(candidate_sets.select("first.origin", "node"))
    )
    candidate_texts = (
        texts.join(candidate_keys, "origin").select("node", "text").distinct()
    )
    shingles_col = map_texts(
        shingle_text, "n_shingles long, shingles array<long>", col("text")
    )
    return expand_struct(candidate_texts, shingles_col).drop("text")
