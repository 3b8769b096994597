"""Tests for PII patterns, tagging and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfpast.frames import create_local_df
from halfpast.llm import queries
from halfpast.llm.pii import PiiDetector
from halfpast.llm.pii_examples import (
    EXAMPLE_CHARS,
    extract_excerpts,
    generate_synthetic_examples,
)
from halfpast.llm.pii_patterns import CARD, IP, KINDS, PHONE, find_pattern_spans
from halfpast.llm.tagger import (
    STRIDE,
    Span,
    Tagger,
    find_candidate_segments,
    compute_span_gains,
    viterbi,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_sentence,
)

REFERENCE_PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
FRAGMENTS = [
    "a@b.c",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "é",
    "1.2.",
    "256",
    "0",
    "4111111111111111",
]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        if kind == IP:
            return max(map(int, value.split("."))) <= 255
        if kind == CARD:
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind != PHONE or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(make_documents(spark, []))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_character_runs_take_linear_time():
    assert find_pattern_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    tagger = Tagger(
        *(rng.normal(0, 0.5, array.shape) for array in Tagger.untrained(1, 3, 2))
    )
    symbols = rng.integers(4, size=(6, 2))
    tags = rng.integers(3, size=(6, 2))
    loss, gradients = tagger.loss_and_gradients(symbols, tags)
    for name, gradient in gradients._asdict().items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        perturbed = tagger._replace(**{name: getattr(tagger, name) + perturbation})
        loss_delta = perturbed.loss_and_gradients(symbols, tags)[0] - loss
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


@pytest.mark.parametrize("seed", range(12))
def test_decoding_candidate_segments_finds_optimal_path(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, (7, 3))
    transitions = rng.normal(0, 1, (3, 3))
    scores[:, 0] += rng.choice([0, 12], 7)

    def score_path(path):
        return scores[range(7), path].sum() + sum(
            transitions[step] for step in pairwise((0, *path, 0))
        )

    decoded = [0] * 7
    for start, end in find_candidate_segments(
        compute_span_gains(scores, transitions), transitions
    ):
        decoded[start:end] = viterbi(scores[start:end], transitions)
    assert tuple(decoded) == max(product(range(3), repeat=7), key=score_path)


def test_tagger_finds_held_out_spans_without_patterns(detector):
    texts, spans = zip(
        *list(generate_synthetic_examples([], 6_500))[6_000:], strict=True
    )
    predicted = list(detector.tagger.find(texts))
    n_correct = sum(
        len(set(actual) & set(expected))
        for actual, expected in zip(predicted, spans, strict=True)
    )
    assert n_correct / max(sum(map(len, spans)), sum(map(len, predicted))) > 0.93


def test_detects_spans_across_window_boundaries(detector):
    starts = range(STRIDE - 16, STRIDE + 3)
    texts = [
        f"{random_sentence(200)[: start - 1]} (415) 555-0134 {random_sentence(90)}"
        for start in starts
    ]
    assert list(detector.scan(texts)) == [
        [((PHONE, start, start + 14), False)] for start in starts
    ]


def test_redaction_covers_alternate_formats_and_ignores_lookalikes(spark, detector):
    cases = {
        "😀 mail ann.lee@example.org, or ann [at] example [dot] org now": (
            "😀 mail [EMAIL], or [EMAIL] now"
        ),
        "from 192.0.2.134 4111111111111111 call 415-555-0134.": "from [IP] [CARD] call [PHONE].",
        "on 2024-01-02 at 10:30 v1.20.3 cost $1,299.00": None,
        "not 999.1.1.1 and not 4111111111111112 either": None,
        # These are fake test credentials.
        f'TOKEN = "{"9A" * 20}", api_key: {"k3" * 9}': 'TOKEN = "[SECRET]", api_key: [SECRET]',
        f"use AKIA{'Q' * 16} or Bearer {'z' * 30}": "use [SECRET] or Bearer [SECRET]",
        f'commit = "{"9a" * 20}" and the token: extraordinarily-long-word': None,
    }
    redacted = detector.redact(make_documents(spark, cases)).orderBy("doc_id").collect()
    assert [row.text for row in redacted] == [
        after or before for before, after in cases.items()
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 150), st.integers(1, 250)), min_size=1, max_size=20
    )
)
def test_training_excerpts_cover_every_labelled_span(gaps_and_sizes):
    text, spans = "", []
    for gap, size in gaps_and_sizes:
        text += "." * gap + "x" * size
        spans.append(Span(0, len(text) - size, len(text)))
    excerpts = list(extract_excerpts(text, spans))
    span_texts = [
        excerpt[start:end]
        for excerpt, excerpt_spans in excerpts
        for _, start, end in excerpt_spans
    ]
    training_text = "".join(excerpt for excerpt, _ in excerpts)
    assert (
        "".join(span_texts) == text.replace(".", "") == training_text.replace(".", "")
    )
    assert max(len(excerpt) for excerpt, _ in excerpts) <= EXAMPLE_CHARS
    assert {size for _, size in gaps_and_sizes if size <= EXAMPLE_CHARS} <= set(
        map(len, span_texts)
    )


def test_tagger_learns_from_labelled_spans(spark):
    rows = [
        (
            f"ring {n:04} now",
            [{"kind": "phone", "start": 5, "end": 9}, None, {"kind": "other"}],
        )
        for n in range(20)
    ]
    schema = "text string, marks array<struct<kind: string, start: int, end: int>>"
    labelled = create_local_df(spark, [*rows, (None, None)], schema)
    fitted = PiiDetector.fit(labelled, "marks", n_invented=0, n_steps=80)
    assert (PHONE, 5, 9) in next(fitted.tagger.find(["ring 7777 now"]))


def test_kinds_without_a_pattern_are_learned_and_redacted_in_held_out_texts(spark):
    def make_example(n):
        kind, prefix, value = [
            ("name", "signed by Dr", random_sentence(2, n)[:-1].title()),
            (
                "address",
                "lives at",
                f"{n % 97 + 1} {random_sentence(1, n)[:-1]} Street",
            ),
        ][n % 2]
        before = f"{random_sentence(6, n + 1_000)} {prefix} "
        after = f", {random_sentence(6, n + 2_000)}"
        annotation = {"kind": kind, "start": len(before), "end": len(before + value)}
        return before + value + after, [annotation], f"{before}[{kind.upper()}]{after}"

    schema = "text string, marks array<struct<kind: string, start: int, end: int>>, wanted string"
    train, held_out = (
        create_local_df(spark, map(make_example, ids), schema)
        for ids in (range(400), range(400, 500))
    )
    fitted = PiiDetector.fit(train, "marks", n_invented=200, units=16)
    assert fitted.kinds == (*KINDS, "address", "name")
    assert fitted.redact(held_out).filter("text = wanted").count() >= 95
    (row,) = fitted.find(
        make_documents(spark, [make_example(500)[0] + " Mail ann@example.org"])
    ).collect()
    detected = [(span.kind, span.by_pattern) for span in row.spans]
    assert detected == [("email", True), ("name", False)]


def test_handles_edge_case_rows_and_empty_input(spark, detector):
    docs = make_edge_case_documents(spark, "spans")
    assert [row.spans for row in detector.find(docs).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert collect_by_id(detector.redact(docs)) == collect_by_id(docs)
    assert detector.find(docs.limit(0)).isEmpty()


def test_personal_data_query_includes_and_hashes_every_pattern_match(spark, data_dir):
    docs = collect_by_id(queries.read_corpus_table(spark, data_dir, "documents"))
    results = queries.personal_data(spark, data_dir).collect()
    assert len(results) == len(docs) and any(row.spans for row in results)
    for row in results:
        matches = reference_spans(docs[row.doc_id].text)
        spans = [f"{KINDS[kind]}:{start}:{end}" for kind, start, end in matches]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in KINDS
        ]
        assert set(spans) <= set(row.spans.split(","))
