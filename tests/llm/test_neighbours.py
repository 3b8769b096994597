"""Tests for nearest-neighbour graph construction and search against brute-force distances."""

from math import inf, nan

import numpy as np
import pytest

from halfpast.frames import create_local_df
from halfpast.llm import queries
from halfpast.llm.neighbour_kernels import QuantizationGrid
from halfpast.llm.neighbour_pages import CellTree, Paging
from halfpast.llm.neighbours import GraphSettings, NeighbourGraph, find_neighbours
from tests.support import data_folder

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours, vectors, n_queries):
    """Return recall@10, asserting that the reported distances and ranks are exact."""
    hits = 0
    for query_id, rows in neighbours.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = inf
        assert rows["rank"].tolist() == list(range(1, 11))
        assert rows.iloc[:, -1].tolist() == pytest.approx(
            sorted(distances[rows.vec_id]), rel=1e-12
        )
        hits += len(set(rows.vec_id) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * n_queries)


def test_search_handles_clusters_and_many_duplicates_across_pages(spark):
    rng = np.random.default_rng(4)
    vectors = (
        rng.normal(size=(1_500, 6)) + 30 * rng.normal(size=(5, 6))[np.arange(1_500) % 5]
    )
    vectors[::3] = vectors[0]
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    graph = NeighbourGraph.build(vectors_df, GraphSettings(degree=12, page_nodes=300))
    assert graph.n_pages > 2 and graph.members.count() == 1_500

    neighbours = graph.search(vectors_df.where("vec_id % 29 = 0"), width=44).toPandas()
    assert recall(neighbours, vectors, 52) > 0.97
    assert sorted(neighbours[neighbours.query_id == 0].vec_id) == list(range(3, 33, 3))


def test_more_nn_descent_iterations_improve_recall(spark):
    vectors = np.random.default_rng(6).normal(size=(1_200, 10))
    true_neighbours = np.linalg.norm(vectors[:, None] - vectors, axis=2).argsort()[
        :, 1:11
    ]
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    recalls = []
    for min_gain in (1, 0.01):
        graph = NeighbourGraph.build(
            vectors_df, GraphSettings(10, 0, min_gain, page_nodes=40)
        )
        ids = dict(graph.members.collect())
        adjacency = {
            ids[node]: [ids[link] for link in links]
            for node, links in graph.links.collect()
        }
        recalls.append(
            np.mean(
                [
                    np.isin(expected, adjacency[vec_id])
                    for vec_id, expected in enumerate(true_neighbours)
                ]
            )
        )
    assert recalls[0] < recalls[1] > 0.9


def test_search_widens_to_reach_min_recall_on_low_quality_graph(spark):
    vectors = np.random.default_rng(5).normal(size=(500, 32))
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    graph = NeighbourGraph.build(vectors_df, GraphSettings(2, 2, min_gain=1))
    queries_df = vectors_df.limit(20)
    assert (
        recall(graph.search(queries_df, width=1, min_recall=0).toPandas(), vectors, 20)
        < 0.9
    )
    assert recall(graph.search(queries_df, width=1).toPandas(), vectors, 20) > 0.94


@pytest.mark.parametrize("n_cells", [1, 2, 7])
def test_cells_are_balanced_and_preserve_locality(n_cells):
    vectors = np.linspace([0, 5], [3, 9], 700)
    cells = CellTree.fit(vectors, n_cells).locate(vectors)
    assert np.bincount(cells).tolist() == [700 // n_cells] * n_cells
    assert np.count_nonzero(np.diff(cells)) == n_cells - 1


def test_page_sizes_stay_bounded_with_unrepresentative_sample(spark):
    vectors_df = spark.range(2_000).selectExpr("array(100d + id) AS vector")
    paging = Paging.fit(
        vectors_df, np.linspace([0], [1], 64), n_cells=8, page_nodes=250
    )
    sizes = (
        vectors_df.select(paging.page("vector").alias("page"))
        .toPandas()
        .page.value_counts()
    )
    assert sizes.sum() == 2_000 and sizes.max() < 375


@pytest.mark.parametrize(
    "distance, number", [(1, "tinyint"), (0.1, "smallint"), (1e-4, "float")]
)
def test_quantization_error_is_far_below_neighbour_distance(distance, number):
    vectors = np.linspace([-1, 1], [1, -1], 999)
    grid = QuantizationGrid.coarsest(1, distance)
    assert grid.number == number
    assert np.abs(grid.decode(grid.encode(vectors)) - vectors).max() < distance / 100


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (None, [1.0, 1.0]),
    ]
    rows += enumerate(invalid_vectors, 10)
    rows = create_local_df(spark, rows, VECTOR_SCHEMA).selectExpr("*", "0 AS node")
    neighbours = NeighbourGraph.build(rows).search(rows.where("vec_id NOT IN (2, 3)"))
    assert sorted(neighbours.collect()) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]


def test_duplicate_queries_share_search_but_exclude_self_matches(spark):
    vectors_df = create_local_df(
        spark, [(1, [1.0, 0.0]), (2, [1.0, -0.0]), (3, [4.0, 4.0])], VECTOR_SCHEMA
    )
    neighbours = find_neighbours(vectors_df, vectors_df.where("vec_id < 3")).collect()
    assert sorted(neighbours) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 5.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 5.0),
    ]


def test_queries_with_rare_dimension_match_vectors_of_same_dimension(spark):
    rows = [(1, [1.0]), (2, [3.0]), (3, [4.0]), (4, [1.0, 1.0]), (5, [1.0, 2.0])]
    vectors_df = create_local_df(spark, rows, VECTOR_SCHEMA)
    neighbours = find_neighbours(vectors_df, vectors_df.where("vec_id IN (1, 4)"))
    assert sorted(neighbours.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 3.0),
        (4, 1, 5, 1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    vectors_df = create_local_df(spark, rows, VECTOR_SCHEMA)
    assert find_neighbours(vectors_df, vectors_df).isEmpty()


def test_query_meets_recall_target(spark):
    data_dir = data_folder("sf0.1")
    embeddings = (
        queries.read_corpus_table(spark, data_dir, "embeddings")
        .orderBy("vec_id")
        .toPandas()
    )
    neighbours = queries.nearest_neighbours(spark, data_dir).toPandas()
    assert (
        recall(
            neighbours,
            np.stack(embeddings.embedding).astype(float),
            len(embeddings) // 100,
        )
        >= 0.95
    )
