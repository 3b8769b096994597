"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from halfpast.frames import create_local_df
from halfpast.llm import queries, queries_sql, set_links
from halfpast.llm.components import connected_components
from halfpast.llm.near_duplicates import (
    TaskSizes,
    drop_near_duplicates,
    find_near_duplicates,
)
from halfpast.llm.shingles import (
    SimilarityConfig,
    count_sketch_matches,
    compute_minhash_sketch,
)
from halfpast.storage import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    run_corpus_sql,
    random_words,
)
from tests.support import assert_same_rows, column

UNIGRAM_SIMILARITY = SimilarityConfig(shingle_words=1)


def brute_force_components(texts):
    word_sets, labels = [set(text.split()) for text in texts], list(range(len(texts)))
    for i, left in enumerate(word_sets):
        for j, right in enumerate(word_sets[:i]):
            if labels[i] != labels[j] and 5 * len(left & right) >= 4 * len(
                left | right
            ):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def make_edge_case_corpus():
    """Build near-duplicates with outliers, a transitive chain, a shared passage and borderline pairs."""
    rng = random.Random(5)
    base = random_words(50, 1)
    chain = random_words(200, 2)
    corpus = [
        rng.sample(base, 49 - n % 9) + random_words(1 + n % 9, 100 + n)
        for n in range(300)
    ]
    corpus += [base] * 200 + [chain[start : start + 45] for start in range(0, 155, 5)]
    corpus += [
        random_words(40, 3) + random_words(6 + n % 5, 500 + n // 2) for n in range(80)
    ]
    corpus += [
        random_words(40, 700 + n // 2) + random_words(5 + (n % 4 == 0), 900 + n)
        for n in range(120)
    ]
    rng.shuffle(corpus)
    return [" ".join(words) for words in corpus]


def test_path_collision_rate_at_threshold_matches_recall_assumption():
    collision_counts = []
    for seed in range(400):
        words = random_words(100, seed)
        left, right = (
            UNIGRAM_SIMILARITY.shingles(" ".join(part))
            for part in (words[:90], words[10:])
        )
        collision_counts.append(
            (UNIGRAM_SIMILARITY.paths(left) == UNIGRAM_SIMILARITY.paths(right)).sum()
        )
        sketches = (
            np.frombuffer(compute_minhash_sketch(shingles), np.uint64)[None]
            for shingles in (left, right)
        )
        assert count_sketch_matches(*sketches)[0] >= UNIGRAM_SIMILARITY.min_agreement
    assert min(collision_counts) > 0
    assert np.mean(collision_counts) / UNIGRAM_SIMILARITY.n_trees == pytest.approx(
        0.8**5, abs=0.02
    )


@pytest.mark.parametrize(
    "sizes", [TaskSizes(), TaskSizes(4, 60, 20_000)], ids=["roomy", "crowded"]
)
def test_components_match_brute_force(spark, sizes):
    texts = make_edge_case_corpus()
    result = find_near_duplicates(
        make_documents(spark, texts), UNIGRAM_SIMILARITY, sizes=sizes
    )
    assert column(result, "component_id", "doc_id") == brute_force_components(texts)


def test_connected_components_converges_quickly_on_long_chain(spark):
    nodes = random.Random(1).sample(range(300), 300)
    checkpoints = []

    def checkpoint(df):
        checkpoints.append(materialize(df))
        return checkpoints[-1]

    edges_df = create_local_df(
        spark, zip(nodes, nodes[1:], strict=False), "a long, b long"
    )
    assert sorted(connected_components(edges_df, checkpoint).collect()) == [
        (n, 0) for n in range(1, 300)
    ]
    assert len(checkpoints) < 14


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (6, EDGE_CASE_ROWS[3][1] + " more"),
        (7, "A ROW\twithout an id."),
        (7, "other"),
        (1, None),
    ]
    docs = make_edge_case_documents(spark, "origin", "kept")
    docs = docs.unionByName(
        create_local_df(spark, extra_rows, DOCUMENT_SCHEMA), allowMissingColumns=True
    )
    assert find_near_duplicates(docs).orderBy("doc_id").collect() == [
        (None, 1, 7, False),
        *[(1, 0, 1, True)] * 2,
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 169_996, 4, True),
        *[(5, 2, 5, True)] * 2,
        (6, 169_997, 4, False),
        *[(7, 1, 7, True)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert column(deduplicated_df, "doc_id", "doc_id") == [1, 2, 3, 4, 5, 7, 7]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(queries_sql.DUPLICATE_GROUPS, data_dir)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.duplicate_groups(spark, data_dir), expected)


# Shingle Jaccard similarity is 85/109 between pages and 85/97 between a page and the template.
TEMPLATE = " ".join(random_words(86, seed=10_000))
PAGES = [" ".join([TEMPLATE, *random_words(12, seed)]) for seed in range(400)]


def find_components_in_small_blocks(spark, texts):
    sizes = TaskSizes(block_shingles=10_000)
    result = find_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(shingle_words=2), sizes=sizes
    )
    return column(result, "component_id", "doc_id")


@pytest.fixture
def sets_sent(monkeypatch):
    """Record how many full shingle sets each search sends for blockwise comparison."""

    def tiles_spy(members, plans):
        tiles_df = original_tiles(members, plans)
        counts.append(tiles_df.count())
        return tiles_df

    counts, original_tiles = [], set_links._tiles
    monkeypatch.setattr(set_links, "_tiles", tiles_spy)
    return counts


def test_templated_pages_avoid_all_pairs_comparison(spark, sets_sent):
    assert find_components_in_small_blocks(spark, [*PAGES, PAGES[0] + " again"]) == [
        *range(400),
        0,
    ]
    assert sets_sent[0] < len(PAGES) / 2


def test_oversized_bucket_is_split_on_shared_variable_passages(spark, sets_sent):
    """Three trees give the same bucket but no candidate pairs, so all edges must come from sub-buckets."""
    rng = random.Random(2)
    template = random_words(85, seed=10_000)
    passages = [random_words(rng.randint(6, 9), seed) for seed in range(600)]
    texts = [" ".join(sum(rng.sample(passages, 2), template)) for _ in range(500)]
    shingle_sets = [
        UNIGRAM_SIMILARITY.shingles(text).view(np.int64).tolist() for text in texts
    ]
    shingles_df = create_local_df(
        spark, enumerate(shingle_sets), "node long, shingles array<long>"
    )
    shingles_df = materialize(
        shingles_df.selectExpr("*", "bigint(size(shingles)) AS n_shingles")
    )
    candidates_df = shingles_df.selectExpr(
        "node",
        "explode(array(1L, 2L, 3L)) AS group",
        "bigint(NULL) AS partner",
        "0 AS agreement",
    )
    result = set_links.find_verified_components(
        candidates_df, shingles_df, UNIGRAM_SIMILARITY, materialize, 10_000
    )
    labels = dict(result.collect())
    expected = brute_force_components(texts)
    assert [labels.get(node, node) for node in range(500)] == expected
    assert 20 < len(set(expected)) < 400
    assert sets_sent[0] < 4 * len(texts)


def test_template_only_document_connects_all_pages(spark):
    assert find_components_in_small_blocks(spark, [*PAGES, TEMPLATE]) == [0] * 401
