"""Tests for language identification: error-correcting codes, held-out accuracy and edge cases."""

import numpy as np
import pytest

from halfpast.frames import create_local_df
from halfpast.llm import queries
from halfpast.llm.language import (
    LanguageIdentifier,
    build_codewords,
    min_hamming_distance,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_sentence,
)
from tests.support import data_folder

# Eight synthetic languages with disjoint alphabets.
ALPHABETS = dict(
    zip(
        "pqrstuvw",
        ["abc", "def", "ghi", "jkl", "mno", "pqr", "äöü", "жшю"],
        strict=True,
    )
)
LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (random_sentence(20, seed, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(6)
    ]
    rows += [(None, "x"), ("123", "y"), ("no label", None)] + rows[:1] * 300
    return LanguageIdentifier.fit(create_local_df(spark, rows, LABELLED_TEXT_SCHEMA))


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (6, 16), (40, 15)]
)
def test_codewords_meet_min_hamming_distance(n_languages, distance):
    assert min_hamming_distance(build_codewords(n_languages)) >= distance


def test_decode_corrects_bit_errors(identifier):
    assert identifier.languages == tuple(ALPHABETS)
    for lang_index, codeword in enumerate(identifier.code):
        margins = 3 * codeword
        margins[: (min_hamming_distance(identifier.code) - 1) // 2] *= -1
        assert np.argmax(identifier.decode(margins)) == lang_index


def test_uses_full_text_and_flags_mixed_languages_as_ambiguous(spark, identifier):
    texts = [
        random_sentence(300, 50, "abc") + random_sentence(30_000, 51, "жшю"),
        random_sentence(200, 52, "abc") + random_sentence(200, 52, "def"),
    ]
    rows_by_id = collect_by_id(
        identifier.identify(make_documents(spark, texts), min_lead=0.9)
    )
    assert (rows_by_id[0].lang_pred, rows_by_id[0].ambiguous) == ("w", False)
    assert (
        {rows_by_id[1].lang_pred, rows_by_id[1].runner_up},
        rows_by_id[1].ambiguous,
    ) == ({"p", "q"}, True)


def test_handles_edge_case_rows_and_empty_input(spark, identifier):
    docs = make_edge_case_documents(spark, "SCORE", "label")
    result = identifier.identify(docs)
    rows_by_id = collect_by_id(result)
    assert result.count() == len(EDGE_CASE_ROWS)
    assert {
        (rows_by_id[doc_id].lang_pred, rows_by_id[doc_id].score) for doc_id in (1, 2, 3)
    } == {("und", 0)}
    assert all(
        0 <= row.score <= 1 and row["a.b"] == "extra" for row in rows_by_id.values()
    )
    assert identifier.identify(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("rows", "language"), [([], "und"), ([("only one", "en")], "en")]
)
def test_fit_with_fewer_than_two_languages(spark, rows, language):
    model = LanguageIdentifier.fit(create_local_df(spark, rows, LABELLED_TEXT_SCHEMA))
    assert model.identify(make_documents(spark, ["text"])).first().lang_pred == language


def test_held_out_accuracy(spark):
    data_dir = data_folder("sf0.01")
    docs = queries.read_corpus_table(spark, data_dir, "documents", "doc_id", "lang")
    held_out_df = queries.document_languages(spark, data_dir).where("held_out")
    predictions = held_out_df.join(docs, "doc_id").toPandas()
    assert len(predictions) > 150
    assert (predictions.lang == predictions.lang_pred).mean() > 0.98
