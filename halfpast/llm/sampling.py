"""Deterministic, size-bounded training samples, independent of row order and partitioning."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    crc32,
    create_map,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from halfpast.frames import collect_bounded
from halfpast.llm.columns import quoted_col, text_or_empty

MAX_LABELS = 2_000
_HASH_BUCKETS = 1 << 40


def is_in_fold(id_column: str, n_folds: int, fold: int) -> Column:
    """Test fold membership using the CRC-32 of the id cast to string. Null ids yield null."""
    return crc32(quoted_col(id_column).cast("string")) % n_folds == fold


def sample_balanced_by_label(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample about ``max_rows`` distinct rows, with an equal quota for each non-null ``label``.

    Rows are selected by hash, which avoids sorting or collecting the rows of any label. The added
    ``draw`` column estimates the row's rank within its label.
    """
    row_hash = xxhash64(*map(quoted_col, df.columns))
    labelled = df.filter(isnotnull("label"))
    counts_df = labelled.groupBy("label").agg(approx_count_distinct(row_hash))
    label_counts = collect_bounded(counts_df, MAX_LABELS, "different labels")
    if not label_counts:
        return labelled.withColumn("draw", lit(0.0))
    label_count = create_map(*[lit(value) for pair in label_counts for value in pair])[
        col("label")
    ]
    ranked = labelled.withColumn(
        "draw", pmod(row_hash, lit(_HASH_BUCKETS)) / _HASH_BUCKETS * label_count
    )
    return ranked.filter(col("draw") < max_rows / len(label_counts)).distinct()


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample up to ``max_rows`` documents as distinct (``text``, ``label``) rows with a ``draw``.

    Null ids and labels other than 0 and 1 are ignored. A document with both labels counts towards
    both classes. Sampling is done on the ids to avoid shuffling the corpus.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    int_labels = labels.select(
        quoted_col(id_column).alias("id"),
        quoted_col(label_column).try_cast("int").alias("label"),
    )
    valid_labels = int_labels.filter(col("label").isin(0, 1)).join(
        texts.select("id"), "id", "semi"
    )
    sampled = (
        sample_balanced_by_label(valid_labels, max_rows)
        .orderBy("draw", "id", "label")
        .limit(max_rows)
    )
    examples = texts.join(broadcast(sampled), "id").select("text", "label").distinct()
    return examples.withColumn("draw", xxhash64("text", "label"))


def collect_sample(examples: DataFrame, max_rows: int) -> pa.Table:
    """Collect the ``max_rows`` examples with the lowest ``draw``, in ascending order."""
    return examples.orderBy("draw").limit(max_rows).toArrow()
