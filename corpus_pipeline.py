"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the other
tables. Its output is materialized as Parquet in shared storage, so losing an executor only requires
rerunning its in-flight tasks.

Every stage processes texts of any length without truncation and returns no rows for empty input.
All stages except the last pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from halfpast.llm.decontamination import drop_contaminated
from halfpast.llm.near_duplicates import drop_near_duplicates
from halfpast.llm.pii import PiiDetector
from halfpast.llm.queries import fit_quality_rules, pack_texts, read_corpus_table
from halfpast.llm.shingles import SimilarityConfig
from halfpast.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using rules fitted on the quality labels.

    Null text is treated as empty, and duplicate rows get the same result. A score of exactly 0.5
    passes. Raises an error if the documents have fewer than two distinct labels.
    """
    return fit_quality_rules(docs, sf_dir).keep_good(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the smallest ID.

    Null and empty texts never match. Duplicate rows collapse to one, and null IDs sort last.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Shorter items must match in full. Null and empty texts are kept, and duplicate rows are kept or
    dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders like ``[EMAIL]`` and recompute ``n_chars``.

    All rows are kept. Null text stays null, and overlapping matches merge into one placeholder.
    """
    redacted = PiiDetector.fit(docs).redact(docs)
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences with no repeated sources or near-duplicates.

    Null or empty text yields only an end-of-text token, and long texts are split into chunks.
    Duplicate rows are each packed, and extra columns are dropped.
    """
    return pack_texts(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
