"""Approximate nearest neighbours using greedy beam search over a graph built by NN-descent.

Each NN-descent iteration and each search step takes a few Spark joins. Nearby vectors are
partitioned into pages of bounded size, which are the units of NumPy work, and a search starts on
its query's page. Duplicate vectors share one node and duplicate queries share one search, so
neither dense clusters nor heavy duplication cause task skew.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    array_distinct,
    array_except,
    array_repeat,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    exists,
    first,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import FloatType

from halfpast.frames import collect_bounded, union_all
from halfpast.llm import neighbour_kernels as kernels
from halfpast.llm.columns import quoted_col
from halfpast.llm.neighbour_descent import (
    run_nn_descent,
    explode_edges,
    sample_reverse_edges,
)
from halfpast.llm.neighbour_pages import Paging
from halfpast.llm.sampling import collect_sample
from halfpast.storage import materialize, scratch_tables

MAX_LENGTHS = 64

_MIN_CELLS, _SAMPLE_PER_CELL = 4, 256
_DIGEST_TYPE = "struct<high: long, low: long>"


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building a neighbour graph.

    Each node keeps ``degree`` neighbours, plus ``far_links`` random links that connect separate
    clusters. NN-descent stops when an iteration reduces the geometric mean of the neighbour
    distances by a fraction below ``min_gain``. The partitioning trees are fitted on a sample of at
    most ``max_sample_values`` scalar values; every vector is indexed regardless of sample size.
    """

    degree: int = 32
    far_links: int = 2
    min_gain: float = 0.01
    page_nodes: int = 4096
    max_sample_values: int = 8_000_000


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialized tables mapping each ``node`` to its ``vector``, ``links`` and ``vec_id`` values."""

    nodes: DataFrame
    links: DataFrame
    members: DataFrame
    dimension: int
    paging: Paging

    @classmethod
    def build(
        cls,
        df: DataFrame,
        settings: GraphSettings = GraphSettings(),
        *,
        id_column: str = "vec_id",
        vector: str = "embedding",
    ) -> NeighbourGraph:
        """Build an index over all valid rows.

        A row is skipped if its id is null, or if its vector is null, is all zeros, contains a null
        or non-finite value, or does not have the most common dimension. Duplicate rows count once.
        Use :func:`find_neighbours` for tables with mixed dimensions.
        """
        valid_df = _filter_valid_vectors(df, id_column, vector)
        counts = count("*").alias("n"), approx_count_distinct(xxhash64("vector"))
        dim_counts = valid_df.groupBy(size("vector").alias("dimension")).agg(*counts)
        dimension, _, n_vectors = dim_counts.orderBy(
            desc("n"), "dimension"
        ).first() or (0, 0, 1)
        valid_df = valid_df.filter(size("vector") == dimension)

        n_cells = max(math.ceil(n_vectors / settings.page_nodes), _MIN_CELLS)
        n_sampled = min(
            n_cells * _SAMPLE_PER_CELL, settings.max_sample_values // max(dimension, 1)
        )
        sample = _sample_vectors(valid_df, n_vectors, n_sampled)
        # Cell counts differ by one, so the two trees share no boundary even for collinear vectors.
        cross_paging = Paging.fit(valid_df, sample, n_cells + 1, settings.page_nodes)
        paging = Paging.fit(
            valid_df, sample, cross_paging.n_cells - 1, settings.page_nodes
        )

        initial_graph = materialize(_init_page_graphs(valid_df, paging, settings))
        degree = settings.degree
        digests = valid_df.select(_digest("vector"), "vec_id")
        members = materialize(
            digests.join(initial_graph, "digest").select("node", "vec_id")
        )
        with scratch_tables(df.sparkSession) as store:
            cross_page = cross_paging.page("vector")
            graph = run_nn_descent(
                initial_graph,
                cross_page,
                paging.n_pages,
                degree,
                settings.min_gain,
                store,
            )
            links = materialize(_links(initial_graph, graph, degree))
        return cls(
            initial_graph.select("node", "vector"), links, members, dimension, paging
        )

    @property
    def n_pages(self) -> int:
        return self.paging.n_pages

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        width: int = 192,
        min_recall: float = 0.95,
        n_probes: int = 200,
        exclude_own: bool = True,
        id_column: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return the ``k`` nearest rows found as ``query_id``, ``rank``, ``vec_id``, ``distance``.

        Each query keeps a beam of the ``width`` nearest nodes seen and expands all their links,
        until a step adds no new node to the top quarter of the beam. Recall is then measured
        against brute force on ``n_probes`` queries. If it is below ``min_recall``, the whole search
        is retried with double the width and start pages, so the recall target holds at any scale.

        Distances are Euclidean, in double precision, and ties are broken by the smaller id. With
        ``exclude_own``, rows with the query's id are excluded. Queries that would be invalid for
        indexing return no rows, as do all queries on an empty graph. If a query id has several
        vectors, the minimum is used. Other columns are not read.
        """
        if k < 1 or min_recall > 1:
            raise ValueError("k must be positive, and no recall exceeds 1")
        valid_df = _filter_valid_vectors(queries, id_column, vector).filter(
            size("vector") == self.dimension
        )
        by_query = valid_df.groupBy(col("vec_id").alias("query_id"))
        with scratch_tables(queries.sparkSession) as store:
            queries_by_id = store(by_query.agg(F.min("vector").alias("query")))
            distinct_queries = store(
                queries_by_id.groupBy("query").agg(F.min("query_id").alias("query_id"))
            )
            for scale in (1 << attempt for attempt in itertools.count()):
                beams = self._walk(
                    distinct_queries, max(width, 4 * (k + 1)) * scale, scale, store
                )
                if self._recall(beams, k + exclude_own, n_probes) >= min_recall:
                    break
            # A query needs at most k + 1 rows per vector: k results plus a possible self-match.
            row_number = F.row_number().over(
                Window.partitionBy("node").orderBy("vec_id")
            )
            ranked_members = self.members.distinct().withColumn("place", row_number)
            top_members = ranked_members.filter(col("place") <= k + 1)
            query_digests = queries_by_id.select("query_id", _digest("query"))
            query_beams = query_digests.join(
                beams.select(_digest("query"), "beam"), "digest"
            )
            matches = query_beams.select("query_id", inline("beam")).join(
                top_members, "node"
            )
            if exclude_own:
                matches = matches.filter("vec_id <> query_id")
            rank = F.row_number().over(
                Window.partitionBy("query_id").orderBy("distance", "vec_id")
            )
            ranked = matches.select(
                "query_id", rank.alias("rank"), "vec_id", "distance"
            )
            return materialize(ranked.filter(col("rank") <= k))

    def _walk(
        self,
        queries: DataFrame,
        width: int,
        n_starts: int,
        store: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Run beam search from ``n_starts`` consecutive pages, beginning with the query's page.

        Returns the final beams. Node ids within a page follow hash order, so its first nodes serve
        as random entry points.
        """
        n_pages, beam = self.n_pages, col("beam")

        @arrow_udf("array<struct<page: long, wanted: array<long>>>")
        def split_by_page(node_lists: pa.Array) -> pa.Array:
            return kernels.split_by_page(node_lists, n_pages)

        def score_page(requests: pa.Table, page: pa.Table) -> pa.Table:
            return kernels.score_candidates(requests, page, width)

        def build_beam(distances: Column, nodes: Column, is_new: bool) -> Column:
            flags = array_repeat(lit(is_new), size(nodes)).alias("is_new")
            fields = distances.alias("distance"), nodes.alias("node"), flags
            return arrays_zip(*fields).alias("beam")

        def get_entry_nodes(page: Column) -> Column:
            return sequence(page % n_pages, lit(width * n_pages - 1), lit(n_pages))

        pages = (
            self.nodes.withColumn("page", col("node") % n_pages)
            .repartition("page")
            .persist()
        )
        start_pages = sequence("home", col("home") + min(n_starts, n_pages) - 1)
        initial_columns = {
            "links": flatten(transform(start_pages, get_entry_nodes)),
            "bound": lit(math.inf),
        }
        steps = queries.withColumn("home", self.paging.page("query")).withColumns(
            initial_columns
        )
        previous_beams = queries
        nearest = F.slice(sort_array(flatten(collect_list(beam))), 1, width).alias(
            "beam"
        )
        try:
            while True:
                requests = steps.select(
                    "query_id", "query", "bound", inline(split_by_page("links"))
                )
                cogrouped = requests.groupBy("page").cogroup(pages.groupBy("page"))
                scored = cogrouped.applyInArrow(score_page, kernels.SCORE_FIELDS)
                candidates = scored.select(
                    "query_id", build_beam(col("distance"), col("node"), True)
                )
                merged = union_all([previous_beams, candidates]).groupBy("query_id")
                beams = store(
                    merged.agg(first("query", ignorenulls=True).alias("query"), nearest)
                )

                active = beams.filter(
                    array_contains(F.slice(beam["is_new"], 1, width // 4), True)
                )
                if active.isEmpty():
                    return beams
                steps = self._next_steps(active, width)
                previous_beams = beams.withColumn(
                    "beam", build_beam(beam["distance"], beam["node"], False)
                )
        finally:
            pages.unpersist()

    def _recall(self, beams: DataFrame, k: int, n_probes: int) -> float:
        """Estimate recall@k against brute force on a sample of ``n_probes`` beams."""
        sampled = beams.orderBy(xxhash64("query_id")).limit(n_probes)
        probes = sampled.select(
            "query", F.slice("beam.distance", 1, k).alias("found")
        ).collect()
        if not probes:
            return 1.0
        queries = np.array([probe.query for probe in probes])

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                kernels.exact_top_k_distances(batch, queries, k) for batch in batches
            )

        rank = F.row_number().over(Window.partitionBy("probe").orderBy("distance"))
        exact = self.nodes.mapInArrow(score_batches, "probe long, distance double")
        nearest = exact.withColumn("rank", rank).filter(col("rank") <= k)
        radii = nearest.groupBy("probe").agg(F.max("distance"), count("*")).collect()
        hits = [
            distance <= radius * (1 + 1e-9)
            for i, radius, _ in radii
            for distance in probes[i].found
        ]
        return sum(hits) / sum(n_true for _, _, n_true in radii)

    def _next_steps(self, beams: DataFrame, width: int) -> DataFrame:
        """Return the ``links`` leaving each beam from its new nodes, and its ``bound`` if full."""
        frontier = beams.select("query_id", inline("beam")).filter("is_new")
        links = flatten(collect_list("links")).alias("links")
        expanded = frontier.join(self.links, "node").groupBy("query_id").agg(links)
        candidates = array_except("links", "beam.node")
        bound = get("beam.distance", width - 1)
        return expanded.join(beams, "query_id").withColumns(
            {"links": candidates, "bound": bound}
        )


def find_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: GraphSettings = GraphSettings(),
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Run :meth:`NeighbourGraph.search` on mixed-dimension vectors, with one graph per dimension.

    Distance is only defined between vectors of equal dimension, so each query is matched within its
    own. Ids must be integers. Raises if the queries have more than :data:`MAX_LENGTHS` distinct
    dimensions.
    """
    column_args = {"id_column": id_column, "vector": vector}
    dimension = size(quoted_col(vector))
    query_dims = (
        _filter_valid_vectors(queries, **column_args).select(size("vector")).distinct()
    )
    graphs = (
        NeighbourGraph.build(df.filter(dimension == query_dim), settings, **column_args)
        for (query_dim,) in collect_bounded(
            query_dims, MAX_LENGTHS, "lengths of vectors"
        )
        or [(0,)]
    )
    return union_all(graph.search(queries, k, **column_args) for graph in graphs)


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    is_float32 = (
        df.select(quoted_col(vector)).schema[0].dataType.elementType == FloatType()
    )
    values = quoted_col(vector).cast("array<float>" if is_float32 else "array<double>")
    typed = df.select(
        quoted_col(id_column).cast("long").alias("vec_id"), values.alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return typed.filter(
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _digest(vector: str) -> Column:
    """Return a 128-bit hash of a vector for use as a join key."""
    hashes = xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    return struct(*hashes).cast(_DIGEST_TYPE).alias("digest")


def _sample_vectors(
    valid_df: DataFrame, n_vectors: int, sample_size: int
) -> np.ndarray:
    """Sample at most ``sample_size`` of roughly ``n_vectors`` distinct vectors by hash."""
    hashed = valid_df.select("vector", xxhash64("vector").alias("draw"))
    sampled = hashed.filter(pmod("draw", lit(n_vectors)) < sample_size).distinct()
    return kernels.as_matrix(collect_sample(sampled, sample_size)["vector"]).astype(
        np.float64
    )


def _init_page_graphs(
    valid_df: DataFrame, paging: Paging, settings: GraphSettings
) -> DataFrame:
    """Create one ``node`` per distinct vector, with k-NN and ``far`` links within its page."""
    n_pages = paging.n_pages
    degree = settings.degree
    n_far = settings.far_links

    def init_page(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return kernels.init_page_graph(rows, key[0].as_py(), n_pages, degree, n_far)

    vectors = valid_df.select("vector").distinct()
    paged = vectors.select(
        paging.page("vector").alias("page"), _digest("vector"), "vector"
    )
    base_fields = f"digest {_DIGEST_TYPE}, vector {valid_df.schema['vector'].dataType.simpleString()}"
    return paged.groupBy("page").applyInArrow(
        init_page, f"{base_fields}, {kernels.START_FIELDS}"
    )


def _links(initial_graph: DataFrame, graph: DataFrame, degree: int) -> DataFrame:
    """Combine each ``node``'s forward edges, sampled reverse edges and far links for search."""
    reverse_edges = sample_reverse_edges(explode_edges(graph), degree, seed=0).groupBy(
        "node"
    )
    adjacency_lists = [
        graph.select("node", col("neighbours").alias("links")),
        reverse_edges.agg(collect_list("neighbour").alias("links")),
        initial_graph.select("node", col("far").alias("links")),
    ]
    links = array_distinct(flatten(collect_list("links"))).alias("links")
    return union_all(adjacency_lists).groupBy("node").agg(links)
