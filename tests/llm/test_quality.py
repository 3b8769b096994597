"""Tests for the quality rule ensemble and its underlying models."""

import numpy as np
import pytest

from halfpast.frames import create_local_df
from halfpast.llm import queries
from halfpast.llm.boosting import BoostedTrees
from halfpast.llm.logistic import fit_lasso, sigmoid
from halfpast.llm.quality import RuleEnsemble, with_statistics
from halfpast.llm.sampling import sample_balanced_by_label
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_sentence,
)
from tests.support import data_folder

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def rules(spark):
    texts = [
        (
            random_sentence(30 + n, n)
            if n % 2
            else random_sentence(30 + n, n).replace(" ", "$$$ ")
        )
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    return RuleEnsemble.fit(
        make_documents(spark, texts), create_local_df(spark, labels, LABEL_SCHEMA)
    )


def test_statistics_match_hand_computed_values(spark):
    stats = (
        with_statistics(make_documents(spark, ["Go go go 42!\nEnd.\nEnd."]), "s")
        .first()
        .s
    )
    assert stats.asDict() == pytest.approx(
        {
            "log_words": np.log(7),
            "chars_per_word": 22 / 6,
            "words_per_line": 2,
            "capital_share": 3 / 22,
            "digit_share": 2 / 22,
            "stop_share": 2 / 22,
            "symbol_share": 1 / 22,
            "repeated_word_share": 2 / 6,
            "echoed_word_share": 2 / 6,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 1,
        }
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(500, 8))
    labels = (rng.random(500) < sigmoid(2 * features[:, 0] - features[:, 1])).astype(
        int
    )
    intercept, weights = fit_lasso(features, labels, 0.05)
    gradient = features.T @ (labels - sigmoid(intercept + features @ weights)) / 500
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([0.05, -0.05], abs=1e-3)
    assert np.abs(gradient[2:]).max() < 0.05


def test_boosted_trees_learn_a_conjunction():
    features = np.random.default_rng(2).random((2_000, 4))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    trees = BoostedTrees.fit(features[:1_000], labels[:1_000], n_trees=20, depth=2)
    assert ((trees.log_odds(features[1_000:]) > 0) == labels[1_000:]).mean() > 0.97


def test_filter_uses_few_rules_and_no_python_udf_or_shuffle(spark, rules, capsys):
    text_with_noisy_suffix = random_sentence(50, 70) + random_sentence(
        5_000, 71
    ).replace(" ", "$$$ ")
    filtered = rules.keep_good(
        make_documents(spark, [random_sentence(50, 70), text_with_noisy_suffix])
    )
    assert [row.doc_id for row in filtered.collect()] == [0]
    assert filtered.columns == ["doc_id", "text"]
    assert 1 <= len(rules.describe()) <= 3
    filtered.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_handles_edge_case_rows_and_empty_input(spark, rules):
    docs = make_edge_case_documents(spark, "score", "statistics", "statistics__parts")
    scored = rules.score(docs)
    rows_by_id = collect_by_id(scored)
    assert scored.count() == len(EDGE_CASE_ROWS)
    assert rows_by_id[1].score == rows_by_id[2].score
    assert all(
        0 <= row.score <= 1 and row.statistics == "extra" for row in rows_by_id.values()
    )
    untrained = RuleEnsemble.fit(
        docs.limit(0), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert untrained.score(docs.limit(1)).first().score == 0.5
    assert untrained.score(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="both values"):
        RuleEnsemble.fit(docs, create_local_df(spark, [(5, 0)], LABEL_SCHEMA))


def test_sample_is_bounded_keeps_rare_labels_and_is_partition_independent(spark):
    labelled = spark.range(20_000).selectExpr("id", "int(id < 30) AS label")
    sample, repartitioned_sample = (
        sample_balanced_by_label(df, 400).toPandas()
        for df in (labelled, labelled.repartition(3))
    )
    assert sample.label.sum() == 30
    assert 150 < (sample.label == 0).sum() < 250
    assert set(sample.id) == set(repartitioned_sample.id)


def test_held_out_accuracy(spark):
    data_dir = data_folder("sf0.01")
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    held_out = queries.quality_scores(spark, data_dir).where("held_out")
    results = held_out.join(labels, "doc_id").toPandas()
    assert (results.predicted == results.quality).groupby(
        results.quality
    ).mean().min() > 0.9
