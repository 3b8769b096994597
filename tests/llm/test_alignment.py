"""Test tokenizer alignment against a reference implementation. All texts are synthetic."""

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfpast.frames import create_local_df
from halfpast.llm import queries
from halfpast.llm.alignment import CorpusAlignment
from halfpast.llm.tokenizer_pair import (
    DEFAULT_SENTENCEPIECE_MODEL,
    Alignments,
    TokenizerPair,
)
from halfpast.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_sentence,
)

EDGE_CASE_TEXTS = [
    " ",
    "ends in a blank ",
    "  two  blanks   and;\r\n\n\tmore" + " " * 40 + "x",
    "plain <|endoftext|> <s> </s> <unk> <0x41>",
    "a literal ▁ is not spelt back",
    "株式会社 😀 ﬁ \x00 it's",
    "x" + "-" * 3_000,
    "nr" * 2_000,
]


@cache
def load_reference_tokenizers():
    a = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_MODEL)
    )


@cache
def load_tokenizer_pair():
    return TokenizerPair()


@cache
def reference_groups(text):
    """Return the alignment groups obtained by encoding the full text with both tokenizers."""
    if not text:
        return []
    a, b = load_reference_tokenizers()
    encoding_a = a.encode(" " + text, add_special_tokens=False)
    ids_b = b.encode(text)
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in zip(ids_b, b.id_to_piece(ids_b), strict=True)
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    end_offsets = [
        list(accumulate(map(len, tokens))) for tokens in (encoding_a.tokens, pieces)
    ]
    shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
    sides = []
    for ids, offsets in zip((encoding_a.ids, ids_b), end_offsets, strict=True):
        stops = [
            index + 1 for index, end in enumerate(offsets) if end in shared_offsets
        ]
        sides.append(
            [ids[start:stop] for start, stop in zip([0, *stops], stops, strict=False)]
        )
    return list(zip(*sides, strict=True))


def reference_links(text):
    links = Counter()
    for ids_a, ids_b in reference_groups(text):
        for a, count_a in Counter(ids_a).items():
            for b, count_b in Counter(ids_b).items():
                links[a, b] += count_a * count_b
    return links


def reference_metrics(rows):
    """Return each document's id and metrics, and each token pair's count and best-match flag."""
    doc_links = [reference_links(text) for _, text in rows]
    counts = Counter(pair for links in doc_links for pair in links)
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    metrics = [
        (
            doc_id,
            *(
                sum(len(group[side]) for group in reference_groups(text))
                for side in (0, 1)
            ),
            len(reference_groups(text)),
            links.total(),
            sum(n for pair, n in links.items() if counts[pair] == max_counts[pair[0]]),
            sum(n * counts[pair] for pair, n in links.items()),
        )
        for (doc_id, text), links in zip(rows, doc_links, strict=True)
    ]
    return metrics, [(a, b, n, n == max_counts[a]) for (a, b), n in counts.items()]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("  \n\r\xa0 'sthe1.;é株😀", max_size=14), min_size=1, max_size=4)
)
def test_per_word_alignment_matches_full_text_alignment(texts):
    groups = (
        Alignments(load_tokenizer_pair().align(pa.array(texts))).groups().to_pylist()
    )
    assert [[(g["a"], g["b"]) for g in row] for row in groups] == list(
        map(reference_groups, texts)
    )


@pytest.mark.parametrize("max_broadcast_pairs", [0, 300, 10**6])
def test_counts_duplicates_and_joins_pairs_over_broadcast_limit(
    spark, max_broadcast_pairs
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_sentence(30, seed % 9) for seed in range(14)),
        *["So many copies."] * 600,
    ]
    assert (
        max(len(a) * len(b) for a, b in reference_groups(EDGE_CASE_TEXTS[-1])) > 10**6
    )
    docs = make_documents(spark, texts)
    aligned = CorpusAlignment.of(
        docs, load_tokenizer_pair(), max_broadcast_pairs=max_broadcast_pairs
    )
    metrics, pairs = reference_metrics(list(enumerate(texts)))
    expected = [
        (*row, reference_groups(text)) for row, text in zip(metrics, texts, strict=True)
    ]
    assert sorted(aligned.by_document("lists").collect()) == expected
    assert sorted(aligned.pair_counts().collect()) == sorted(pairs)
    assert max(Counter(a for a, _, _, is_best in pairs if is_best).values()) > 1


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "digest", "n_copies", "salt", "n_a")
    rows = CorpusAlignment.of(docs, load_tokenizer_pair()).by_document().collect()
    assert Counter(map(tuple, rows)) == Counter(reference_metrics(EDGE_CASE_ROWS)[0])
    empty = CorpusAlignment.of(
        create_local_df(spark, [], DOCUMENT_SCHEMA), load_tokenizer_pair()
    )
    assert empty.by_document("text").collect() == empty.pair_counts().collect() == []


def test_query_matches_reference_implementation(spark, data_dir):
    def hash_groups(text):
        sides = (
            [",".join(map(str, ids)) for ids in group]
            for group in reference_groups(text)
        )
        serialized = ";".join(map("|".join, sides))
        return serialized and hashlib.sha256(serialized.encode()).hexdigest()

    docs = queries.read_corpus_table(
        spark, data_dir, "documents", "doc_id", "text"
    ).collect()
    metrics, _ = reference_metrics(docs)
    expected = [
        (*row, hash_groups(doc.text)) for row, doc in zip(metrics, docs, strict=True)
    ]
    assert sorted(queries.tokenizer_alignment(spark, data_dir).collect()) == sorted(
        expected
    )
