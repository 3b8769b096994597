"""Tests for token IDs against the reference tokenizer, and for the token file layout."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfpast.llm import queries
from halfpast.llm.token_files import (
    TokenLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from halfpast.llm.tokens import DEFAULT_TOKENIZER, TextEncoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_sentence,
)

FRAGMENTS = [*" \n\t\x1c\x85\xa0　'.7é×株😀\0", "it", "s", "ll", "The", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=12
)


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_reference_tokenizer(name):
    path = tokenizer_path(name)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(TEXTS, max_size=5))
    def assert_same_ids(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == expected

    assert_same_ids()


def test_small_cache_produces_same_token_ids(ids_of, monkeypatch):
    monkeypatch.setattr("halfpast.llm.piece_cache._SLOT_BITS", 3)
    monkeypatch.setattr("halfpast.llm.piece_cache._MAX_IDS", 300)
    encoder = TextEncoder(tokenizer_path())
    for seed in range(12):
        text = " ".join(
            [random_sentence(30, seed // 3), *("a" * size for size in range(12, 19))]
        )
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)[:-1]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_and_range_reads(
    spark, tmp_path, ids_of, many_partitions, encoding, stored_as
):
    texts = [random_sentence(5, i % 3) * 20 for i in range(400)]
    layout = TokenLayout(encoding, row_group_rows=20, page_rows=5)
    write_token_files(make_documents(spark, texts), str(tmp_path), 2, layout=layout)

    footers = [
        pq.read_metadata(path) for path in (tmp_path / "tokens").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert (
        len(footers) > 1 and max(row_group.num_rows for row_group in row_groups) == 20
    )
    doc_id_column = row_groups[0].column(0)
    token_column = row_groups[0].column(5)
    assert (
        "DELTA_BINARY_PACKED" in doc_id_column.encodings
        and stored_as in token_column.encodings
    )
    assert doc_id_column.has_column_index and token_column.has_offset_index

    stream = [token for text in texts for token in ids_of(text)]
    for start, end in ((3, 5), (1_234, 50_000), (len(stream) - 1, 10**12), (7, 7)):
        rows = (
            read_token_range(spark, str(tmp_path), start, end)
            .orderBy("start")
            .collect()
        )
        assert [token for row in rows for token in row.ids] == stream[start:end]


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, ids_of):
    docs = make_edge_case_documents(spark, "ids", "shard", "tie")
    write_token_files(docs, str(tmp_path / "odd"), 2)
    stored = read_token_files(spark, str(tmp_path / "odd")).orderBy("start").collect()
    expected = [
        (doc_id, ids_of(text))
        for doc_id, text in EDGE_CASE_ROWS[-1:] + EDGE_CASE_ROWS[:-1]
    ]
    assert [(row.doc_id, row.ids) for row in stored] == expected
    write_token_files(docs.limit(0), str(tmp_path / "empty"), 2)
    assert read_token_files(spark, str(tmp_path / "empty")).isEmpty()


def test_stored_tokens_query_round_trips_every_document(
    spark, data_dir, ids_of, many_partitions
):
    expected, start = [], 0
    for row in (
        queries.read_corpus_table(spark, data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array(ids_of(row.text), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(queries.stored_tokens(spark, data_dir).collect()) == expected


def test_duplicate_doc_ids_are_all_written_in_text_hash_order(spark, tmp_path, ids_of):
    docs = make_documents(
        spark, [random_sentence(5, seed) for seed in range(9)]
    ).selectExpr("7 AS doc_id", "text")
    write_token_files(docs, str(tmp_path / "tokens"), end_id=2)
    stored = (
        read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    )
    sorted_by_hash = sorted(docs.selectExpr("xxhash64(text)", "text").collect())
    assert [row.ids for row in stored] == [ids_of(text) for _, text in sorted_by_hash]
