"""Tests for byte-level BPE, using tiktoken as the reference. All texts are synthetic."""

import base64
import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from halfpast.frames import create_local_df
from halfpast.llm import queries
from halfpast.llm.byte_bpe import EncodingSizes, decode_ids, encode_texts
from halfpast.llm.merge_replay import DEFAULT_RANKS, Vocabulary
from halfpast.llm.word_split import PATTERN, split_words
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_sentence,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    "I'm sure they've 'll it's's IT'S ''d\n'd",
    "a  b   \n\n c  d　 \x1c\x85e \t ",
    "٣٤½ x² 株式会社 é́ 😀😀 \x00 <|endoftext|>",
    "a" * 50_001,
    " " * 333 + "=" * 4_097 + "ab" * 999,
]


def make_tiktoken_encoding(ranks, pattern=PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_words(vocabulary, words):
    ids, counts = vocabulary.replay(pa.array(words, pa.large_binary()))
    return [word_ids.tolist() for word_ids in np.split(ids, counts.cumsum()[:-1])]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def ranks():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def expected(ranks):
    encoding = make_tiktoken_encoding(ranks)
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("'' \n \xa0\x1cstrevmldS1½é!😀", max_size=12), min_size=1, max_size=4
    )
)
def test_split_words_matches_regex(texts):
    words, counts = split_words(pa.array(texts))
    matches = [regex.findall(PATTERN, text) for text in texts]
    assert words.to_pylist() == [
        word.encode() for text_matches in matches for word in text_matches
    ]
    assert counts.tolist() == [len(text_matches) for text_matches in matches]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=14), min_size=1, max_size=6))
def test_overlapping_pairs_merge_left_to_right(words):
    # No merge produces the last token, so it can only match a whole word.
    tokens = [b"aa", b"ab", b"aaaa", b"aaa", b"abab", b"bab", b"aab", b"bbb"]
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    assert encode_words(Vocabulary(ranks), words) == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, words)
    )


def test_vocabulary_rejects_invalid_merge_ranks():
    with pytest.raises(ValueError, match="ranks before"):
        Vocabulary(BYTE_RANKS | {b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError, match="needs a token"):
        Vocabulary({b"a": 0})


def test_token_ids_are_independent_of_partitioning_and_batch_sizes(
    spark, vocabulary, expected
):
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        *(random_sentence(40, seed % 7) for seed in range(30)),
    ]
    sizes = EncodingSizes(block_bytes=1, replay_bytes=9_000, pooled_blocks=3)
    encoded_df = encode_texts(
        make_documents(spark, texts).repartition(6), vocabulary, sizes=sizes
    )
    assert dict(encoded_df.collect()) == dict(enumerate(map(expected, texts)))


@pytest.mark.parametrize(
    "pattern",
    [
        r"(?i:'s|'ll)|[^\n\p{L}\p{N}]?\p{L}+|\p{N}{1,3}|\s*\n|\s+|[^\s\p{L}\p{N}]+",
        r"(a|b)\p{L}",
    ],
    ids=["short numbers", "groups and gaps"],
)
def test_custom_split_patterns_match_tiktoken(spark, vocabulary, ranks, pattern):
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        None,
        "In 1234567 (days) IT'LL be 2024.\n\n",
        random_sentence(200),
    ]
    encoded_df = encode_texts(make_documents(spark, texts), vocabulary, pattern=pattern)
    expected_ids = make_tiktoken_encoding(ranks, pattern).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert dict(encoded_df.collect()) == dict(enumerate(expected_ids))


def test_edge_case_rows_round_trip(spark, vocabulary, expected):
    encoded_df = encode_texts(
        make_edge_case_documents(spark, "ids", "block", "layout"), vocabulary
    )
    rows = decode_ids(encoded_df.selectExpr("*", "1 AS decoded"), vocabulary).collect()
    expected_rows = [
        (doc_id, expected(text), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(map(tuple, rows), key=str) == sorted(expected_rows, key=str)


def test_handles_empty_input_null_text_and_string_ids(spark, vocabulary):
    assert (
        encode_texts(create_local_df(spark, [], DOCUMENT_SCHEMA), vocabulary).collect()
        == []
    )
    pages = create_local_df(spark, [("one", None)], "`page.url` string, body string")
    encoded_df = encode_texts(pages, vocabulary, id_column="page.url", text="body")
    assert encoded_df.collect() == [("one", [])]


def test_out_of_vocabulary_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [-1], [256], [257], [258], [0xC3]]
    ids_df = create_local_df(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    decoded = (
        decode_ids(ids_df, Vocabulary(BYTE_RANKS | {b"ab": 257}))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in decoded] == [
        b"hi",
        b"",
        *[None] * 4,
        b"ab",
        None,
        b"\xc3",
    ]


def test_query_matches_tiktoken_and_shuffles_only_words(spark, data_dir, expected):
    def build_expected_row(doc_id, text):
        ids = expected(text)
        hash_inputs = ",".join(map(str, ids)), text or ""
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    result = queries.byte_bpe_round_trip(spark, data_dir)
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    )
    docs = queries.read_corpus_table(
        spark, data_dir, "documents", "doc_id", "text"
    ).collect()
    assert sorted(result.collect()) == sorted(build_expected_row(*doc) for doc in docs)
