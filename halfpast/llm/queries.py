"""Predefined corpus queries, each taking a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
    when,
)

from halfpast.llm.alignment import CorpusAlignment
from halfpast.llm.byte_bpe import encode_texts
from halfpast.llm.decontamination import find_contamination
from halfpast.llm.divergence import audit_sources
from halfpast.llm.language import LanguageIdentifier
from halfpast.llm.main_text import MainTextExtractor
from halfpast.llm.merge_replay import Vocabulary
from halfpast.llm.near_duplicates import find_near_duplicates
from halfpast.llm.neighbours import find_neighbours
from halfpast.llm.packing import assign_duplicate_clusters, pack_documents
from halfpast.llm.pii import PiiDetector
from halfpast.llm.pii_patterns import KINDS
from halfpast.llm.quality import RuleEnsemble
from halfpast.llm.sampling import is_in_fold
from halfpast.llm.shingles import SimilarityConfig
from halfpast.llm.token_files import map_token_files, write_token_files
from halfpast.llm.tokenizer_pair import TokenizerPair
from halfpast.llm.tokens import with_token_counts
from halfpast.llm.toxicity import ToxicityScorer
from halfpast.sources.tables import table_path
from halfpast.storage import new_shared_path

EOS_TOKEN_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a Parquet table in ``data_dir``, or all columns by default."""
    return spark.read.parquet(table_path(data_dir, name)).select(*columns or "*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    is_holdout = is_in_fold("doc_id", 5, 0)
    predictions_df = LanguageIdentifier.fit(docs.filter(~is_holdout)).identify(docs)
    output_cols = "lang_pred", "score", "runner_up", "ambiguous"
    return predictions_df.select("doc_id", is_holdout.alias("held_out"), *output_cols)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a hash of the pattern matches."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    pattern_spans = F.filter(
        "spans", lambda span: span.by_pattern & span.kind.isin(*KINDS)
    )
    spans_df = PiiDetector.fit(docs).find(docs)
    return spans_df.select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in KINDS],
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_corpus_table(spark, data_dir, "pages", "page_id", "url", "html")
    extracted_df = MainTextExtractor.for_common_layouts().extract(pages)
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents by token count, keeping exact and near-duplicates in separate sequences."""
    clustered_df = docs.select(
        "doc_id", "source", "text", assign_duplicate_clusters().alias("clusters")
    )
    token_counts_df = with_token_counts(clustered_df).select("*", "clusters.*")
    return pack_documents(token_counts_df, more_clusters="near")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, with no near-duplicates in a sequence."""
    return pack_texts(read_corpus_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one of five folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    is_holdout = is_in_fold("doc_id", 5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    scored_df = ToxicityScorer.fit(docs, labels).score(docs)
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted", "n_clauses"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new token files and read back each document's offset, token count and checksum."""

    def with_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = np.asarray(batch["ids"].values, "<i4")
        offsets = batch["ids"].offsets.to_pylist()
        checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
        return batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )

    output_dir = new_shared_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, EOS_TOKEN_ID
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_token_files(spark, output_dir, with_checksums, schema)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours (excluding self) of each vector with an id divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    neighbours_df = find_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0), k=10
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def fit_quality_rules(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Fit quality rules on the labels in ``data_dir``, holding out one of three folds."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return RuleEnsemble.fit(docs, labels.filter(~_is_quality_holdout()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    scored_df = fit_quality_rules(docs, data_dir).score(docs)
    return scored_df.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a word-bigram similarity threshold of 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=2, threshold=0.8))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score how typical the links are."""

    def hash_groups(groups: Column) -> Column:
        return (
            when(groups != "", sha2(groups, 256)).otherwise("").alias("groups_sha256")
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    return CorpusAlignment.of(docs, TokenizerPair()).by_document("text", hash_groups)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise divergence between sources per language, with their distinctive terms."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(docs, Vocabulary.load(), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_quality_holdout() -> Column:
    return is_in_fold("doc_id", 3, 1)
