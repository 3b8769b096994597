"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string

import duckdb

from halfpast.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"


def random_words(count, seed=0, letters=string.ascii_lowercase):
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(count)]


def random_sentence(count, seed=0, letters=string.ascii_lowercase):
    return " ".join(random_words(count, seed, letters)).capitalize() + "."


# Covers null, empty, whitespace-only and very long texts, a duplicate row and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, random_sentence(170_000, seed=4)),
    (5, "Twice the same 株 😀 row."),
    (5, "Twice the same 株 😀 row."),
    (None, "A row without an id."),
]


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_local_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def make_edge_case_documents(spark, *extra_columns):
    """Create a DataFrame of :data:`EDGE_CASE_ROWS` plus ``extra_columns`` and a dotted column."""
    extra_exprs = [f"'extra' AS `{name}`" for name in (*extra_columns, "a.b")]
    return create_local_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).selectExpr(
        "*", *extra_exprs
    )


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def run_corpus_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
