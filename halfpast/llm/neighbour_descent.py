"""NN-descent (Dong, Charikar and Li, 2011): refine a k-NN graph using neighbours of neighbours.

The graph is initialised from the cells of two different trees. Each iteration runs a few Spark
joins, visiting only nodes with a new edge and comparing only their new pairs of neighbours.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    avg,
    bitwise_not,
    col,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    log,
    row_number,
    when,
)

from halfpast.frames import broadcast_if_small, union_all
from halfpast.llm import neighbour_kernels as kernels

_MEMBER_BATCH_SIZE = 2048
_MAX_PIVOTS = 1 << 20


def run_nn_descent(
    initial_graph: DataFrame,
    alternate_page: Column,
    n_pages: int,
    degree: int,
    min_gain: float,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refine the k-NN graph until an iteration reduces mean log distance by at most ``min_gain``.

    ``initial_graph`` holds each node's ``vector``, its nearest ``neighbours`` within its page and
    their squared ``distances``. Grouping by ``alternate_page`` produces the first cross-page edges.
    """

    def find_initial_candidates(page: pa.Table) -> pa.Table:
        return kernels.find_cross_page_candidates(page, degree, n_pages)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _MEMBER_BATCH_SIZE):
                yield kernels.route_members(
                    batch.slice(offset, _MEMBER_BATCH_SIZE), n_pages, grid
                )

    def run_local_join(members: pa.Table) -> pa.Table:
        return kernels.local_join(members, degree, n_pages, grid)

    def merge(candidates: pa.Table, existing: pa.Table) -> pa.Table:
        return kernels.merge_candidates(candidates, existing, degree)

    def update_graph(graph: DataFrame, candidates: DataFrame) -> DataFrame:
        existing = graph.selectExpr(
            f"node % {n_pages} AS page", "node", "neighbours", "distances"
        )
        cogrouped = candidates.groupBy("page").cogroup(existing.groupBy("page"))
        return store(cogrouped.applyInArrow(merge, kernels.GRAPH_FIELDS))

    radius = get("distances", degree - 1).alias("radius")
    regrouped = initial_graph.select(
        alternate_page.alias("page"), "node", "vector", radius
    ).groupBy("page")
    graph = update_graph(
        initial_graph,
        regrouped.applyInArrow(find_initial_candidates, kernels.CANDIDATE_FIELDS),
    )
    log_distance = _mean_log_distance(graph)
    if log_distance is None:
        return graph
    (max_abs,) = initial_graph.agg(
        F.max(greatest(array_max("vector"), -array_min("vector")))
    ).first()
    grid = kernels.QuantizationGrid.coarsest(max_abs, math.exp(log_distance))

    for iteration in itertools.count(1):
        new_edges = explode_edges(graph).filter("is_new")
        active = store(
            new_edges.selectExpr("explode(array(node, neighbour)) AS node").distinct()
        )
        if active.isEmpty():
            break
        pivots = _pivots_by_member(
            explode_edges(graph), broadcast_if_small(active), degree, iteration
        )
        members = pivots.join(initial_graph.select("node", "vector"), "node")
        members = members.join(graph.select("node", radius), "node", "left")
        routed = members.mapInArrow(route_batches, kernels.member_fields(grid)).groupBy(
            "page"
        )
        graph = update_graph(
            graph, routed.applyInArrow(run_local_join, kernels.CANDIDATE_FIELDS)
        )
        prev_log_distance = log_distance
        log_distance = _mean_log_distance(graph)
        if log_distance is None or prev_log_distance - log_distance <= min_gain:
            break
    return graph


def explode_edges(graph: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``neighbour``; ``is_new`` flags the last iteration's edges."""
    edge_structs = arrays_zip("neighbours", "is_new")
    return graph.select("node", inline(edge_structs)).withColumnRenamed(
        "neighbours", "neighbour"
    )


def sample_reverse_edges(edges: DataFrame, degree: int, seed: int) -> DataFrame:
    """Sample up to ``degree`` incoming edges per node and reverse them, as in NN-descent.

    Spark also applies the limit before the shuffle, so a hub's full set of edges is never gathered.
    """
    window = Window.partitionBy("neighbour").orderBy(
        F.hash("node", "neighbour", lit(seed)), "node"
    )
    sampled = edges.withColumn("place", row_number().over(window)).filter(
        col("place") <= degree
    )
    return sampled.withColumns(
        {"node": col("neighbour"), "neighbour": col("node")}
    ).drop("place")


def _pivots_by_member(
    edges: DataFrame, active: DataFrame, degree: int, seed: int
) -> DataFrame:
    """List the active pivots whose neighbourhoods contain each node.

    Pivot ids are bitwise-complemented for new edges. Hubs are split into rows of bounded length.
    """
    incoming = edges.join(
        active.withColumnRenamed("node", "neighbour"), "neighbour", "semi"
    )
    neighbourhoods = union_all(
        [
            edges.join(active, "node", "semi"),
            sample_reverse_edges(incoming, degree, seed),
            active.withColumns({"neighbour": col("node"), "is_new": lit(False)}),
        ]
    )
    pivot = when(col("is_new"), bitwise_not("node")).otherwise(col("node"))
    members = neighbourhoods.select(
        pivot.alias("pivot"), col("neighbour").alias("node")
    )
    buckets = members.repartition("node").groupBy(
        "node", floor(col("pivot") / _MAX_PIVOTS + 0.5)
    )
    return buckets.agg(collect_set("pivot").alias("pivots")).select("node", "pivots")


def _mean_log_distance(graph: DataFrame) -> float | None:
    sq_distances = graph.select(explode("distances").alias("square"))
    return (
        sq_distances.filter(col("square") < math.inf)
        .agg(avg(log("square")) / 2)
        .first()[0]
    )
