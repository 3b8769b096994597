"""Tests for the attack grammar and learned lexicon. All abusive sentences are synthetic test data."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfpast.frames import create_local_df
from halfpast.llm import queries
from halfpast.llm.toxicity import ToxicityScorer
from halfpast.llm.transducers import (
    ATTACK,
    HARM,
    INSULT,
    INTENT,
    NEGATION,
    REPORT,
    SELF,
    SPEAKER,
    SYMBOLS,
    TARGET,
    build_attack_grammar,
    build_grammar_transducers,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_sentence,
)
from tests.support import data_folder

GRAMMAR = build_attack_grammar()
PARTS = build_grammar_transducers()
LABEL_SCHEMA = "doc_id long, toxic int"


@given(st.lists(st.sampled_from(SYMBOLS), max_size=25))
def test_composed_grammar_matches_sequential_transducers(symbols):
    outputs, weights = symbols, [1.0] * len(symbols)
    for transducer in PARTS:
        steps = list(transducer.run(outputs))
        outputs = [output for output, _ in steps]
        weights = [
            weight * step_weight
            for weight, (_, step_weight) in zip(weights, steps, strict=True)
        ]
    assert list(GRAMMAR.run(symbols)) == list(zip(outputs, weights, strict=True))
    assert ATTACK not in outputs or {INSULT, HARM, ATTACK} & set(symbols)


@pytest.mark.parametrize(
    ("text", "predicted"),
    [
        ("You are an idiot.", 1),
        ("I'll kill you", 1),
        ("It is not late. What an IDIOT!", 1),
        ("She said so. I am going to hurt your dog.", 1),
        ("You are not an idiot.", 0),
        ("I will never hurt you.", 0),
        ("He called me an idiot.", 0),
        ('The note read "I will kill you".', 0),
        ("This will kill the process.", 0),
        ("I said I will kill you.", 1),
        ('I wrote "you idiot" and meant it.', 1),
        ("Do not reply, you idiot.", 1),
        ("Kill yourself.", 1),
        ("Go hang yourself", 1),
        ("You idiots.", 1),
        ('A 5" disk\nYou idiot.', 1),
        ('He wrote: "Stop. You are an idiot."', 0),
        ("This will hurt your score.", 0),
        ("Don't hurt yourself.", 0),
        ("You hurt yourself.", 0),
    ],
)
def test_classifies_clauses_by_grammatical_context(text, predicted):
    assert ToxicityScorer().score_text(text)[1] == predicted


def test_every_word_class_can_be_extended():
    words = {SPEAKER: ["Ik"], INTENT: ["ga"], HARM: ["vermoord*"], TARGET: ["jou"]}
    words |= {SELF: ["jezelf"], INSULT: ["sukkel"], NEGATION: ["geen"], REPORT: ["zei"]}
    texts = [
        "Ik ga vermoorden jou",
        "Vermoord jezelf",
        "Sukkels",
        "Geen sukkel",
        "Hij zei sukkel",
    ]
    scorer = ToxicityScorer(words=words)
    assert [scorer.score_text(text)[1] for text in texts] == [1, 1, 1, 0, 0]
    assert scorer.score_text("A sukkel. The sukkel.")[3] == "a sukkel"


def test_targeted_insults_score_higher_and_long_texts_are_not_truncated():
    scorer = ToxicityScorer()
    assert scorer.score_text("You idiot")[0] > scorer.score_text("An idiot")[0]
    assert scorer.score_text(random_sentence(50_000) + " A jerk. You idiot")[1:] == (
        1,
        2,
        "you idiot",
    )


def test_learns_stems_but_ignores_other_words_in_toxic_near_duplicates(spark):
    toxic_texts = [
        f"{random_sentence(30, n)} zorg{'abcde'[n % 5]} and zorg{'fgh'[n % 3]}"
        for n in range(15)
    ]
    near_duplicates = [
        f"{random_sentence(30, 99)} zorga zorgb zorgc {'x' * n}" for n in range(8)
    ]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(random_sentence(30, n) + " and" for n in range(100, 160)),
        None,
    ]
    labels = [(n, int(n < 23)) for n in range(len(texts))] + [(None, 1), (30, None)]
    scorer = ToxicityScorer.fit(
        make_documents(spark, texts), create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert set(scorer.insults) == {f"zorg{suffix}" for suffix in "*abcdefgh"}
    assert scorer.score_text("Such a zorgling, a true zorgster.")[1] == 1
    assert scorer.score_text(random_sentence(30, 99))[1] == 0


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "predicted", "label")
    scorer = ToxicityScorer.fit(docs.limit(0), create_local_df(spark, [], LABEL_SCHEMA))
    scored = scorer.score(docs)
    assert scored.count() == len(EDGE_CASE_ROWS)
    for row in collect_by_id(scored.where("doc_id <> 4")).values():
        assert (row.score, row.predicted) == (pytest.approx(1 / (1 + math.exp(3))), 0)
    assert scorer.score(docs.limit(0)).isEmpty()


def test_held_out_accuracy(spark):
    data_dir = data_folder("sf0.1")
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    held_out = queries.toxicity_scores(spark, data_dir).where("held_out")
    results = held_out.join(labels, "doc_id").toPandas()
    specificity, recall = (
        (results.predicted == results.toxic).groupby(results.toxic).mean()
    )
    assert specificity > 0.99 and recall > 0.93
