"""NumPy and Arrow kernels for a neighbour graph: routing, local joins, merging and scoring.

The graph is partitioned into pages by ``node % n_pages``. Each task batches its output for one
page into a single row of list columns before the shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NEIGHBOUR_FIELDS = "node long, neighbours array<long>, distances array<float>"
START_FIELDS = f"{_NEIGHBOUR_FIELDS}, far array<long>"
GRAPH_FIELDS = f"{_NEIGHBOUR_FIELDS}, is_new array<boolean>"
CANDIDATE_FIELDS = (
    "page long, takers array<long>, neighbours array<long>, distances array<float>"
)
SCORE_FIELDS = "query_id long, distance array<double>, node array<long>"

_PIVOTS_AT_ONCE, _ROWS_AT_ONCE = 32, 256
_MAX_UNRANKED_CANDIDATES = 1_500_000

# Maximum quantization step, as a fraction of the typical distance between neighbours.
_QUANTIZATION_TOLERANCE = 0.01
_QUANTIZED_DTYPES = {"tinyint": np.int8, "smallint": np.int16, "float": np.float32}


class QuantizationGrid(NamedTuple):
    """Quantizes vectors for NN-descent to multiples of ``step``, in the Spark type ``number``."""

    number: str
    step: float

    @classmethod
    def coarsest(cls, extent: float, distance: float) -> QuantizationGrid:
        """Pick the narrowest type that covers ``extent`` and ranks neighbours at ``distance``."""
        for spark_type in ("tinyint", "smallint"):
            step = extent / np.iinfo(_QUANTIZED_DTYPES[spark_type]).max
            if step <= _QUANTIZATION_TOLERANCE * distance:
                return cls(spark_type, step)
        return cls("float", 1.0)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        quantized = vectors if self.number == "float" else np.rint(vectors / self.step)
        return quantized.astype(_QUANTIZED_DTYPES[self.number])

    def decode(self, quantized: np.ndarray) -> np.ndarray:
        return quantized * np.float32(self.step)


def init_page_graph(
    rows: pa.Table, page: int, n_pages: int, degree: int, n_far: int
) -> pa.Table:
    """Assign a page's node ids in ``digest`` order, and add nearest-neighbour and random links."""
    rows = rows.drop_columns("page").sort_by("digest")
    nodes = np.arange(len(rows)) * n_pages + page
    indices, distances = _brute_force_knn(as_matrix(rows["vector"]), degree)
    far = np.random.default_rng(page).choice(nodes, (len(nodes), n_far))
    rows = rows.append_column("node", pa.array(nodes))
    for name, values in {
        "neighbours": nodes[indices],
        "distances": distances,
        "far": far,
    }.items():
        offsets = np.arange(len(nodes) + 1) * values.shape[1]
        rows = rows.append_column(
            name, pa.ListArray.from_arrays(offsets, values.ravel())
        )
    return rows


def find_cross_page_candidates(cell: pa.Table, degree: int, n_pages: int) -> pa.Table:
    """Find each node's k-NN in a cell, keeping those on other pages and within its ``radius``."""
    cell = cell.sort_by("node")
    nodes = cell["node"].to_numpy()
    radii = cell["radius"].fill_null(np.inf).to_numpy()
    indices, distances = _brute_force_knn(as_matrix(cell["vector"]), degree)
    pages = nodes % n_pages
    selected = np.nonzero(
        (distances < radii[:, None]) & (pages[indices] != pages[:, None])
    )
    return _group_candidates_by_page(
        nodes[selected[0]], nodes[indices[selected]], distances[selected], n_pages
    )


def member_fields(grid: QuantizationGrid) -> str:
    """Return the output schema of :func:`route_members`."""
    list_fields = "nodes array<long>, radii array<float>, n_pivots array<long>, pivots array<long>"
    return f"page long, {list_fields}, vectors array<{grid.number}>"


def route_members(
    members: pa.RecordBatch, n_pages: int, grid: QuantizationGrid
) -> pa.RecordBatch:
    """Route one copy of each node to every page that contains one of its pivots.

    Each row of ``members`` has a ``node``, its ``vector``, the ``pivots`` whose neighbourhoods it
    belongs to, and the squared distance to its farthest neighbour as ``radius``. A pivot is encoded
    as its bitwise complement if the node is new to that neighbourhood.
    """
    pivots, rows = _flatten_with_row_indices(members["pivots"])
    keys = np.maximum(pivots, ~pivots) % n_pages * len(members) + rows
    unique_keys, n_pivots = np.unique(keys, return_counts=True)
    pages, rows = np.divmod(unique_keys, len(members))
    offsets = _run_offsets(pages)
    vectors = grid.encode(as_matrix(members["vector"]))
    radii = members["radius"].fill_null(np.inf).to_numpy()
    list_columns = {
        "nodes": (offsets, members["node"].to_numpy()[rows]),
        "radii": (offsets, radii[rows]),
        "n_pivots": (offsets, n_pivots),
        "pivots": (np.append(0, n_pivots.cumsum())[offsets], pivots[np.argsort(keys)]),
        "vectors": (offsets * vectors.shape[1], vectors[rows].ravel()),
    }
    return pa.record_batch(
        {"page": pages[offsets[:-1]], **_to_list_arrays(list_columns)}
    )


def local_join(
    members: pa.Table, degree: int, n_pages: int, grid: QuantizationGrid
) -> pa.Table:
    """Compare pairs within each neighbourhood of a page and return the top candidates per node."""
    nodes, radii, n_pivots, pivots, vectors = (
        _flatten_values(members[name])
        for name in ("nodes", "radii", "n_pivots", "pivots", "vectors")
    )
    nodes, first_indices, inverse = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    radii = radii[first_indices]
    vectors = grid.decode(vectors.reshape(len(inverse), -1)[first_indices])
    neighbourhoods, is_new = _build_neighbourhoods(pivots, np.repeat(inverse, n_pivots))
    sizes = (neighbourhoods >= 0).sum(axis=1)
    pages = (nodes % n_pages).astype(np.int32)
    by_size = np.argsort(sizes, kind="stable")
    batches = np.split(by_size, range(_PIVOTS_AT_ONCE, len(by_size), _PIVOTS_AT_ONCE))
    candidates, n_unranked = [], 0
    for batch in batches:
        block = batch, slice(sizes[batch[-1]])
        pair_mask = _uncompared_pair_mask(pages[neighbourhoods[block]], is_new[block])
        candidates.append(
            _generate_candidates(neighbourhoods[block], pair_mask, vectors, radii)
        )
        n_unranked += len(candidates[-1][0])
        if n_unranked > _MAX_UNRANKED_CANDIDATES or batch is batches[-1]:
            columns = map(np.concatenate, zip(*candidates, strict=True))
            candidates = [_top_k_candidates(*columns, degree)]
            n_unranked = 0
    ((targets, neighbours, distances),) = candidates
    return _group_candidates_by_page(
        nodes[targets], nodes[neighbours], distances, n_pages
    )


def merge_candidates(candidates: pa.Table, graph: pa.Table, degree: int) -> pa.Table:
    """Merge candidates into a page, keeping the nearest distinct neighbours and flagging new ones."""
    current_neighbours, rows = _flatten_with_row_indices(graph["neighbours"])
    endpoints = [
        np.append(
            graph["node"].to_numpy()[rows], _flatten_values(candidates["takers"])
        ),
        np.append(current_neighbours, _flatten_values(candidates["neighbours"])),
    ]
    nodes, inverse = np.unique(endpoints, return_inverse=True)
    distances = np.append(
        _flatten_values(graph["distances"]), _flatten_values(candidates["distances"])
    )
    targets, neighbours, distances = _top_k_candidates(*inverse, distances, degree)
    is_new = ~np.isin(
        targets << 32 | neighbours, (inverse[0] << 32 | inverse[1])[: len(rows)], True
    )
    list_columns = {
        "neighbours": nodes[neighbours],
        "distances": distances,
        "is_new": is_new,
    }
    return _collect_lists_by_key("node", nodes[targets], **list_columns)


def split_by_page(node_lists: pa.Array, n_pages: int) -> pa.Array:
    """Group each list of nodes into structs of a ``page`` and its ``wanted`` nodes."""
    nodes, rows = _flatten_with_row_indices(node_lists)
    keys = rows * n_pages + nodes % n_pages
    order = np.argsort(keys, kind="stable")
    offsets = _run_offsets(keys[order])
    rows, pages = np.divmod(keys[order[offsets[:-1]]], n_pages)
    fields = [pages, pa.ListArray.from_arrays(offsets, nodes[order])]
    requests = pa.StructArray.from_arrays(fields, ["page", "wanted"])
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(node_lists) + 1)), requests
    )


def score_candidates(requests: pa.Table, page: pa.Table, width: int) -> pa.Table:
    """Return the ``wanted`` nodes that could enter each query's beam, with their distances.

    Keeps the ``width`` nearest nodes whose distance does not exceed the beam's ``bound``.
    """
    query_ids = []
    result_distances = []
    result_nodes = []
    if len(requests) and len(page):
        page = page.sort_by("node")
        nodes = page["node"].to_numpy()
        vectors = as_matrix(page["vector"]).astype(np.float64)
        query_ids = requests["query_id"].to_numpy()
        bounds = requests["bound"].fill_null(np.inf)
        request_columns = (
            as_matrix(requests["query"]),
            requests["wanted"],
            bounds.to_numpy(),
        )
        for query, candidates, bound in zip(*request_columns, strict=True):
            candidates = np.sort(candidates.values.to_numpy())
            indices = np.minimum(np.searchsorted(nodes, candidates), len(nodes) - 1)
            indices = indices[nodes[indices] == candidates]
            diffs = vectors.take(indices, axis=0) - query
            distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            nearest = np.argsort(distances, kind="stable")[:width]
            nearest = nearest[distances[nearest] <= bound]
            result_distances.append(distances[nearest])
            result_nodes.append(nodes[indices[nearest]])
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "distance": pa.array(result_distances, pa.list_(pa.float64())),
            "node": pa.array(result_nodes, pa.list_(pa.int64())),
        }
    )


def exact_top_k_distances(
    nodes: pa.RecordBatch, queries: np.ndarray, k: int
) -> pa.RecordBatch:
    """Compute each query's ``k`` smallest distances to a batch of nodes by brute force."""
    vectors = as_matrix(nodes["vector"]).astype(np.float64)
    partial_distances = (
        np.einsum("ij,ij->i", vectors, vectors) - 2 * queries @ vectors.T
    )
    nearest = np.argpartition(partial_distances, min(k, len(vectors)) - 1)[:, :k]
    distances = np.linalg.norm(vectors[nearest] - queries[:, None], axis=2)
    probes = np.repeat(np.arange(len(queries)), nearest.shape[1])
    return pa.record_batch({"probe": probes, "distance": distances.ravel()})


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return _flatten_values(vectors).reshape(len(vectors), -1 if len(vectors) else 0)


def _flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _flatten_with_row_indices(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the row index of each value."""
    return _flatten_values(lists), np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists)
    )


def _run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start of each run of equal keys, plus the end offset. Keys must be nonnegative."""
    return np.flatnonzero(np.diff(keys, prepend=-1, append=-2))


def _to_list_arrays(
    columns: dict[str, tuple[np.ndarray, np.ndarray]],
) -> dict[str, pa.Array]:
    return {name: pa.ListArray.from_arrays(*arrays) for name, arrays in columns.items()}


def _collect_lists_by_key(
    key: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per run of equal keys, collecting each column's values into a list."""
    offsets = _run_offsets(keys)
    list_columns = _to_list_arrays(
        {name: (offsets, values) for name, values in columns.items()}
    )
    return pa.table({key: keys[offsets[:-1]], **list_columns})


def _rank_within_key(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based row number within its key. Keys must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def _group_candidates_by_page(
    targets: np.ndarray, neighbours: np.ndarray, distances: np.ndarray, n_pages: int
) -> pa.Table:
    """Group candidate edges into one row per target page."""
    order = np.argsort(targets % n_pages, kind="stable")
    columns = {"neighbours": neighbours[order], "distances": distances[order]}
    return _collect_lists_by_key(
        "page", targets[order] % n_pages, takers=targets[order], **columns
    )


def _brute_force_knn(vectors: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and squared distances of each vector's neighbours, nearest first."""
    points = vectors - vectors[0].astype(np.float64)
    k = min(degree, len(vectors) - 1)
    sq_norms = np.einsum("ij,ij->i", points, points)
    results = []
    for rows in np.array_split(
        np.arange(len(points)), len(points) // _ROWS_AT_ONCE + 1
    ):
        partial_distances = sq_norms - 2 * points[rows] @ points.T
        partial_distances[np.arange(len(rows)), rows] = np.inf
        indices = np.argpartition(partial_distances, k)[:, :k]
        sq_distances = np.abs(
            np.take_along_axis(partial_distances, indices, 1) + sq_norms[rows, None]
        )
        results.append(
            (
                np.take_along_axis(indices, sq_distances.argsort(), 1),
                np.sort(sq_distances),
            )
        )
    indices, sq_distances = map(np.concatenate, zip(*results, strict=True))
    return indices, sq_distances.astype(np.float32)


def _build_neighbourhoods(
    pivots: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pivot's member row indices, padded with -1, and a mask of the new members."""
    pivot_ids = np.maximum(pivots, ~pivots)
    order = np.argsort(pivot_ids * (rows.max() + 1) + rows)
    ranks = _rank_within_key(pivot_ids[order])
    group_ids = np.cumsum(ranks == 0) - 1
    neighbourhoods = np.full((group_ids[-1] + 1, ranks.max() + 1), -1, np.int32)
    is_new = np.zeros(neighbourhoods.shape, bool)
    neighbourhoods[group_ids, ranks], is_new[group_ids, ranks] = (
        rows[order],
        pivots[order] < 0,
    )
    return neighbourhoods, is_new


def _uncompared_pair_mask(pages: np.ndarray, is_new: np.ndarray) -> np.ndarray:
    """Flag the pairs not already compared in their neighbourhood or on a shared page."""
    return (is_new[:, :, None] | is_new[:, None, :]) & (
        pages[:, :, None] != pages[:, None, :]
    )


def _generate_candidates(
    neighbourhoods: np.ndarray,
    pair_mask: np.ndarray,
    vectors: np.ndarray,
    radii: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return (target, neighbour, squared distance) for flagged pairs within the target's radius."""
    width = neighbourhoods.shape[1]
    points = vectors.take(neighbourhoods, axis=0)
    # Centre on the first member to preserve precision in tight clusters far from the origin.
    points -= points[:, :1].copy()
    sq_norms = np.where(
        neighbourhoods < 0, np.inf, np.einsum("cmd,cmd->cm", points, points)
    )
    distances = points @ (-2 * points).mT
    distances += sq_norms[:, :, None]
    distances += sq_norms[:, None, :]

    member_radii = np.where(neighbourhoods < 0, 0, radii[neighbourhoods])
    selected = np.flatnonzero(pair_mask & (distances < member_radii[:, :, None]))
    target_idx, neighbour_idx = np.divmod(selected, width)
    return (
        neighbourhoods.ravel()[target_idx],
        neighbourhoods[target_idx // width, neighbour_idx],
        distances.ravel()[selected],
    )


def _top_k_candidates(
    targets: np.ndarray, neighbours: np.ndarray, distances: np.ndarray, degree: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep each target's ``degree`` nearest distinct candidates, sorted by target and distance."""
    pairs = targets.astype(np.int64) << 32 | neighbours
    order = np.argsort(pairs)
    run_starts = _run_offsets(pairs[order])[:-1]
    targets, neighbours = np.divmod(pairs[order[run_starts]], 1 << 32)
    distances = np.minimum.reduceat(
        np.abs(distances[order]).astype(np.float32), run_starts
    )

    # Nonnegative floats sort in the same order as their integer bit patterns.
    order = np.argsort(targets << 32 | distances.view(np.int32))
    order = order[_rank_within_key(targets[order]) < degree]
    return targets[order], neighbours[order], distances[order]
