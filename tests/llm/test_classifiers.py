"""Tests for the three text classifiers: Python reference checks, chaining and label leakage.

All abusive sentences are synthetic test data.
"""

import math
import re
import unicodedata
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from halfpast.frames import run_concurrently
from halfpast.llm import queries
from halfpast.llm.language import LanguageIdentifier
from halfpast.llm.toxicity import ToxicityScorer
from tests.llm.support import collect_by_id, make_documents
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return queries.read_corpus_table(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def identifier(docs):
    return LanguageIdentifier.fit(docs)


@pytest.fixture(scope="module")
def rules(docs, data_dir):
    return queries.fit_quality_rules(docs, data_dir)


def reference_language_probabilities(model, text):
    normalized = re.sub(r"[^a-z\x80-\U0010ffff]+", " ", f" {text.lower()} ")
    counts = Counter()
    for start in range(len(normalized)):
        ngram_hash = 0
        for char in normalized[start : start + 3]:
            ngram_hash = (ngram_hash + ord(char)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 32 - model.hash_bits] += 1
    total = counts.total()
    margins = sum(
        math.sqrt(n / total) * model.weights[bucket] for bucket, n in counts.items()
    )
    likelihoods = {}
    for language, codeword, bit_weights in zip(
        model.languages, model.code, model.trust, strict=True
    ):
        likelihoods[language] = math.exp(
            -sum(bit_weights * np.log1p(np.exp(-codeword * margins)))
        )
    return {
        language: likelihood / sum(likelihoods.values())
        for language, likelihood in likelihoods.items()
    }


def reference_text_statistics(text):
    words = text.encode().split()
    lines = list(filter(None, text.split("\n")))
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)

    def char_fraction(categories=(), chars=""):
        matches = (
            char in chars or unicodedata.category(char).startswith(categories)
            for char in text
        )
        return sum(matches) / max(len(text), 1)

    return {
        "log_words": math.log1p(len(words)),
        "chars_per_word": len(text) / n_words,
        "words_per_line": len(words) / n_lines,
        "capital_share": char_fraction("Lu"),
        "digit_share": char_fraction("N"),
        "stop_share": char_fraction(chars=".,;:?"),
        "symbol_share": char_fraction("S", "!#%&*/@\\_"),
        "repeated_word_share": (len(words) - len(set(words))) / n_words,
        "echoed_word_share": sum(
            previous == current for previous, current in pairwise(words)
        )
        / n_words,
        "repeated_line_share": (len(lines) - len(set(lines))) / n_lines,
        "finished_line_share": sum(line[-1] in '.?!"。' for line in lines) / n_lines,
    }


def test_language_predictions_match_reference(docs, identifier):
    for row in identifier.identify(docs).filter("lang_pred <> 'und'").collect():
        probabilities = reference_language_probabilities(identifier, row.text)
        assert row.lang_pred == max(probabilities, key=probabilities.get)
        assert row.score == pytest.approx(probabilities[row.lang_pred], abs=1e-4)


def test_quality_scores_match_reference(docs, rules):
    for row in rules.score(docs).collect():
        values = list(map(reference_text_statistics(row.text).get, rules.statistics))
        log_odds = rules.intercept + sum(
            weight
            for rule, weight in rules.weights.items()
            if all(
                (values[feature] > threshold) == above
                for feature, above, threshold in rule
            )
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_ties_resolve_to_first_language_and_first_clause(spark, identifier):
    neutral_params = {
        "weights": 0 * identifier.weights,
        "trust": np.ones_like(identifier.trust),
    }
    input_df = make_documents(spark, ["One oaf. Two oaf.", "Two oaf. One oaf."])
    identified_df = replace(identifier, **neutral_params).identify(input_df)
    rows_by_id = collect_by_id(ToxicityScorer({"oaf": 1.0}).score(identified_df))
    assert (rows_by_id[0].lang_pred, rows_by_id[0].ambiguous) == (
        min(identifier.languages),
        True,
    )
    assert (rows_by_id[0].worst_clause, rows_by_id[1].worst_clause) == (
        "one oaf",
        "two oaf",
    )


def test_prefixes_prevent_score_column_collisions(docs, identifier, rules):
    steps = {
        "lang.": identifier.identify,
        "good.": rules.score,
        "bad ": ToxicityScorer().score,
    }
    chained_df = docs.selectExpr("*", "'mine' AS score")
    for prefix, step in steps.items():
        chained_df = step(chained_df, prefix=prefix)
    rows_by_id = collect_by_id(chained_df)
    assert {row.score for row in rows_by_id.values()} == {"mine"}
    for prefix, step in steps.items():
        assert all(
            rows_by_id[row.doc_id][f"{prefix}score"] == row.score
            for row in step(docs).collect()
        )


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold"),
    [
        (queries.document_languages, "lang", 5, 0),
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_dir, tmp_path, query, label, n_folds, fold
):
    for name in ("documents", "labels"):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        if label in table.column_names:
            ids, original_labels = table["doc_id"].to_pylist(), table[label]
            is_held_out = pa.array(
                zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in ids
            )
            wrong_labels = (
                pc.utf8_upper(original_labels)
                if label == "lang"
                else pc.subtract(1, original_labels)
            )
            modified_labels = pc.if_else(
                is_held_out, wrong_labels.cast(original_labels.type), original_labels
            )
            assert modified_labels != original_labels
            table = table.set_column(
                table.column_names.index(label), label, modified_labels
            )
        pq.write_table(table, tmp_path / f"{name}.parquet")
    jobs = [
        lambda path=path: query(spark, path).toArrow()
        for path in (data_dir, str(tmp_path))
    ]
    assert_same_rows(*run_concurrently(spark, jobs), tolerance=0)
