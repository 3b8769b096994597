"""Tests for the source divergence audit against SQL and Python references. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from halfpast.frames import create_local_df
from halfpast.llm import divergence, queries, queries_sql
from halfpast.llm.divergence import AuditSettings, audit_sources
from halfpast.llm.run_columns import rle_l1_distances
from tests.llm.support import run_corpus_sql, random_words
from tests.support import assert_same_rows

SCHEMA = "lang string, source string, text string"


def reference_audit(rows, config):
    """Compute the audit from dense columns using Python's arbitrary-precision integers."""
    rows = [[value or "" for value in row] for row in rows]
    for lang in {row[0] for row in rows}:
        docs = [
            (source, re.findall(rb"[a-z\x80-\xff]+", text.encode().lower()))
            for doc_lang, source, text in rows
            if doc_lang == lang
        ]
        doc_freqs = Counter(term for _, terms in docs for term in set(terms))
        vocabulary = [
            term for term, n_docs in doc_freqs.items() if n_docs >= config.min_docs
        ]
        counts = {source: Counter() for source, _ in docs}
        for source, terms in docs:
            counts[source].update(terms)
        q = reference_term_probabilities(
            sum(counts.values(), Counter()), vocabulary, config
        )
        source_probs = {
            source: reference_term_probabilities(term_counts, vocabulary, config)
            for source, term_counts in counts.items()
        }
        for source, p in source_probs.items():
            pairs = [
                (sum(abs(p[t] - other_p[t]) for t in vocabulary), other.encode())
                for other, other_p in source_probs.items()
            ]
            pairs.remove((0, source.encode()))
            terms = [
                (p[t] - q[t], t)
                for t in vocabulary
                if counts[source][t] and p[t] > q[t]
            ]
            for part, items, limit in (
                ("pair", pairs, None),
                ("term", terms, config.top_terms),
            ):
                items.sort(key=lambda item: (-item[0], item[1]))
                for rank, (value, item) in enumerate(items[:limit], 1):
                    yield lang, source, part, item.decode(), value, rank


def reference_term_probabilities(counts, vocabulary, config):
    total = sum(counts[term] + config.smoothing for term in vocabulary)
    return {
        term: 1 + config.scale * (counts[term] + config.smoothing) // total
        for term in vocabulary
    }


def make_edge_case_corpus():
    rng = random.Random(3)
    terms = [*random_words(60), "Éa", "éA", "株", "Ａ", "\U0001d400", "x1y", "it's"]
    weights = [1 / rank for rank in range(len(terms), 0, -1)]
    sources = ["hot"] * 6 + [*"abcdefg", "Ａ", "\U0001d400", "", None]
    rows = [
        (lang, rng.choice(sources), " ".join(rng.choices(terms, weights, k=length)))
        for lang in ("en", "de", "", None)
        for length in range(40)
    ]
    return [
        *rows,
        *rows[:20],
        ("en", "silent", None),
        ("en", "mute", ""),
        ("en", "long", " ".join(rng.choices(terms, k=200_000))),
        ("no terms", "a", "once"),
        ("no terms", "b", "123"),
        *[("one source", "a", "all alone")] * 3,
    ]


@settings(max_examples=200, deadline=None)
@given(
    arrays(
        int,
        array_shapes(min_dims=2, max_dims=2, min_side=2),
        elements=st.integers(1, 3),
    )
)
def test_rle_l1_distances_match_dense_distances(columns):
    def run_length_encode(column):
        runs = groupby(enumerate(column), key=lambda cell: cell[1])
        return [{"start": next(cells)[0], "p": p} for p, cells in runs]

    runs = pa.array([run_length_encode(column) for column in columns.tolist()])
    distances = rle_l1_distances(runs[0].values, runs[1:], columns.shape[1])
    assert distances.tolist() == np.abs(columns[1:] - columns[0]).sum(axis=1).tolist()


@pytest.mark.parametrize("is_large", [False, True])
def test_edge_case_corpus_matches_reference_regardless_of_partitioning(
    spark, monkeypatch, is_large
):
    config = AuditSettings(min_docs=3, top_terms=7)
    if is_large:
        # This scale pushes the numerators past 64 bits, as a very large corpus would.
        config = AuditSettings(
            3, 2, 10**17, top_terms=7, segment_terms=5, block_sources=2
        )
        monkeypatch.setattr(divergence, "_MAX_BROADCAST_BYTES", 0)
    rows = make_edge_case_corpus()
    docs = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS term", "2 AS p", "3 AS `a.b`"
    )
    expected = sorted(reference_audit(rows, config))
    assert sorted(audit_sources(docs, config).collect()) == expected
    assert ("no terms", "a", "pair", "b", 0, 1) in expected
    assert max(Counter((*row[:3], row[4]) for row in expected).values()) > 1


def test_empty_input_returns_no_rows(spark):
    result = audit_sources(create_local_df(spark, [], SCHEMA))
    assert result.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert result.isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(queries_sql.SOURCE_DIVERGENCE, data_dir)
    assert set(expected["part"].to_pylist()) == {"pair", "term"}
    assert_same_rows(queries.source_divergence(spark, data_dir), expected)
