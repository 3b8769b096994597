"""Tests for conflict-constrained best-fit packing against a brute-force reference, and on DataFrames."""

import os
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from halfpast.frames import create_local_df
from halfpast.llm import queries
from halfpast.llm.packing import (
    CAPACITY,
    NEAR_DUPLICATE_SIMILARITY,
    best_fit,
    fill_sequences,
    pack_documents,
)
from halfpast.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.support import random_words
from tests.support import assert_same_rows

BITS = st.sampled_from([0, 1, 2, 4, 8])
BITMAPS = st.integers(0, 15)
DOC_LENGTH_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


@given(
    st.lists(st.tuples(st.integers(1, 10), BITS, BITMAPS), max_size=40),
    st.integers(1, 3),
)
def test_best_fit_selects_tightest_compatible_bin(pieces, max_per_source):
    bins, expected = [], []
    for size, source, cluster in pieces:
        candidates = [
            (-sum(piece[0] for piece in bin_pieces), bin_id)
            for bin_id, bin_pieces in enumerate(bins)
            if sum(piece[0] for piece in bin_pieces) + size <= 10
            and sum(0 < piece[1] == source for piece in bin_pieces) < max_per_source
            and not any(piece[2] & cluster for piece in bin_pieces)
        ]
        neg_used_tokens, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (not candidates)
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -neg_used_tokens))
    assert list(best_fit(pieces, 10, max_per_source)) == expected


def test_spreads_skewed_sources_and_clusters_without_losing_tokens(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id",
        "1 + pmod(hash(id), 150) AS n_tokens",
        "if(id % 3 = 0, 0, id % 20) AS source",
        "if(id % 7 = 0, -1, id) AS cluster",
    )
    packed = pack_documents(docs, 100, group_pieces=500).toArrow()
    pieces = packed.to_pandas().sort_values(["bin_id", "position"])
    assert (
        pieces.groupby("doc_id").n_tokens.sum().tolist()
        == docs.toPandas().n_tokens.tolist()
    )
    end_offsets = pieces.groupby("bin_id").n_tokens.cumsum()
    assert (
        end_offsets == pieces.position + pieces.n_tokens
    ).all() and end_offsets.max() == 100
    assert not any(
        pieces.duplicated(["bin_id", name]).any() for name in ("source", "cluster")
    )
    assert pieces.n_tokens.sum() / pieces.bin_id.nunique() > 96
    assert_same_rows(packed, pack_documents(docs.repartition(3), 100, group_pieces=500))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, "a", 1),
        (2, 0, "a", 2),
        (None, 3, None, None),
        (None, 3, None, None),
    ]
    rows += [(5, 4, "b", 5), (5, 4, "b", 5), (6, 1_000_000, "c", 6)]
    docs = create_local_df(spark, rows, DOC_LENGTH_SCHEMA).selectExpr(
        "*", "0 AS bin_id", "0 AS count"
    )
    pieces = pack_documents(docs, 1_000).toPandas()
    assert pieces[pieces.doc_id < 3].bin_id.isna().tolist() == [True, True]
    assert pieces[pieces.doc_id.isna()].bin_id.value_counts().tolist() == [2]
    assert pieces[pieces.doc_id == 5].bin_id.nunique() == 2
    assert sorted(pieces[pieces.doc_id == 6].piece_start) == list(
        range(0, 1_000_000, 1_000)
    )
    assert pack_documents(docs.limit(0), source=None, cluster=None).isEmpty()


def test_case_and_whitespace_variants_never_share_a_sequence(spark):
    rows = [(1, "a", "Same  text\n"), (2, "b", "same TEXT"), (3, None, None)]
    pieces = queries.pack_texts(
        create_local_df(spark, rows, "doc_id long, source string, text string")
    )
    first, second, empty = pieces.orderBy("doc_id").collect()
    assert first.bin_id != second.bin_id
    assert empty.n_tokens == 1


def test_separates_near_duplicates_and_packs_unrelated_texts_together(spark):
    # The ten texts in each family share 40 of 50 bigrams, which is exactly the similarity threshold.
    rows = [
        (n, None, " ".join(random_words(41, n // 10) + random_words(5, 100 + n)))
        for n in range(80)
    ]
    docs = create_local_df(spark, rows, "doc_id long, source string, text string")
    pieces = (
        queries.pack_texts(docs)
        .selectExpr("bin_id", "doc_id DIV 10 AS family")
        .toPandas()
    )
    assert not pieces.duplicated().any()
    assert pieces.bin_id.nunique() == 10


def test_pieces_conflict_on_any_shared_non_null_cluster(spark):
    rows = [
        (1, [1, 2, 2]),
        (2, [3, 2]),
        (3, [None, 4]),
        (4, [None]),
        (5, []),
        (6, None),
    ]
    docs = create_local_df(spark, rows, "doc_id long, more array<int>").selectExpr(
        "*", "1 AS n_tokens"
    )
    pieces = pack_documents(docs, source=None, cluster=None, more_clusters="more")
    assert [row.bin_id for row in pieces.orderBy("doc_id").collect()] == [
        0,
        1,
        0,
        0,
        0,
        0,
    ]


def test_fill_sequences_places_pieces_at_assigned_positions(spark):
    ids = {n: [n * 1_000 + k for k in range(n * n % 47)] for n in range(40)}
    ids |= {None: [7, 8], 40: None, 41: list(range(5_000))}
    rows = [*ids.items(), (3, ids[3]), (None, ids[None])]
    tokens = create_local_df(spark, rows, "doc_id long, ids array<int>").selectExpr(
        "*",
        "size(ids) AS n_tokens",
        "doc_id % 5 AS source",
        "0 AS piece",
        "0 AS number",
    )
    pieces = pack_documents(tokens, 16, cluster="doc_id")
    expected = {}
    for piece in pieces.where("n_tokens > 0").orderBy("position").collect():
        token_ids, doc_ids, positions = expected.setdefault(piece.bin_id, ([], [], []))
        positions.append(len(token_ids))
        doc_ids.append(piece.doc_id)
        token_ids += ids[piece.doc_id][piece.piece_start :][: piece.n_tokens]

    sequences = fill_sequences(pieces, tokens, 16).collect()
    assert {row.bin_id: row[1:] for row in sequences} == expected
    all_tokens = sorted(token for _, token_ids in rows for token in token_ids or [])
    assert sorted(token for row in sequences for token in row.ids) == all_tokens
    assert fill_sequences(pieces.limit(0), tokens.limit(0), 16).isEmpty()
    with pytest.raises(PySparkException, match="no tokens for the piece"):
        fill_sequences(pieces, tokens.where("doc_id <> 5"), 16).collect()


def test_packed_sequences_matches_reference_tokenizer_and_brute_force_packing(
    spark, data_dir
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    pieces = []
    for doc in queries.read_corpus_table(spark, data_dir, "documents").collect():
        length = len(tokenizer.encode(doc.text, add_special_tokens=False)) + 1
        leaves = NEAR_DUPLICATE_SIMILARITY.paths(
            NEAR_DUPLICATE_SIMILARITY.shingles(doc.text.lower())
        ).tolist()
        conflict_keys = doc.source, tuple(doc.text.lower().encode().split()), *leaves
        starts = range(0, length, CAPACITY)
        pieces += [
            (min(length - start, CAPACITY), doc.doc_id, start, *conflict_keys)
            for start in starts
        ]
    pieces.sort(key=lambda piece: (-piece[0], *piece[1:3]))
    ((top_source, _),) = Counter(piece[3] for piece in pieces).most_common(1)

    bin_sizes, bin_keys, expected = Counter(), {}, []
    for size, doc_id, start, *conflict_keys in sorted(
        pieces, key=lambda piece: piece[3] != top_source
    ):
        candidates = (
            n
            for n in bin_sizes
            if bin_sizes[n] + size <= CAPACITY and bin_keys[n].isdisjoint(conflict_keys)
        )
        bin_id = max(candidates, key=bin_sizes.get, default=len(bin_sizes))
        expected.append((doc_id, start, size, bin_id, bin_sizes[bin_id]))
        bin_sizes[bin_id] += size
        bin_keys.setdefault(bin_id, set()).update(conflict_keys)
    columns = "doc_id", "piece_start", "n_tokens", "bin_id", "position"
    actual = queries.packed_sequences(spark, data_dir).select(*columns).collect()
    assert sorted(actual) == sorted(expected)
