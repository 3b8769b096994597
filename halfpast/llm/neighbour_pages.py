"""Partition nearby vectors into pages with a random-projection tree (Dasgupta and Freund, 2008).

The tree is fitted on a sample, then cell sizes are estimated over all vectors. Oversized cells are
hash-partitioned into several pages, so page sizes stay bounded even with an unrepresentative sample.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, xxhash64

from halfpast.llm.neighbour_kernels import as_matrix

_MIN_CELL_SAMPLE = 8


class CellTree(NamedTuple):
    """A random-projection tree with one row per split. Negative children are leaves: ``~cell``."""

    normals: np.ndarray
    cuts: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int) -> CellTree:
        """Split the sample into equal-sized cells along random, variance-weighted directions."""
        rng = np.random.default_rng(n_cells)
        n_splits = n_cells - 1
        normals = np.zeros((n_splits, sample.shape[1]))
        tree = cls(normals, np.zeros(n_splits), np.zeros((n_splits, 2), np.intp))

        def split(points: np.ndarray, cells: range, node: int) -> int:
            if len(cells) == 1:
                return ~cells[0]
            normals[node] = rng.normal(size=len(points)) @ (
                points - points.mean(axis=0)
            )
            projections = points @ normals[node]
            half = len(cells) // 2
            left, right = np.split(
                np.argsort(projections), [len(points) * half // len(cells)]
            )
            tree.cuts[node] = (projections[left[-1]] + projections[right[0]]) / 2
            tree.children[node] = (
                split(points[left], cells[:half], node + 1),
                split(points[right], cells[half:], node + half),
            )
            return node

        split(sample, range(n_cells), 0)
        return tree

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        nodes = np.full(len(vectors), 0 if len(self.cuts) else ~0)
        while len(rows := np.flatnonzero(nodes >= 0)):
            splits = nodes[rows]
            is_right = (
                np.einsum("ij,ij->i", vectors[rows], self.normals[splits])
                > self.cuts[splits]
            )
            nodes[rows] = self.children[splits, is_right.astype(np.intp)]
        return ~nodes


class Paging(NamedTuple):
    """Maps vectors to pages. ``first_pages`` holds each cell's first page, then the page count."""

    tree: CellTree
    first_pages: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, sample: np.ndarray, n_cells: int, page_nodes: int
    ) -> Paging:
        """Fit up to ``n_cells`` cells and allocate pages for their distinct ``vector`` values."""
        n_cells = max(min(n_cells, len(sample) // _MIN_CELL_SAMPLE), 1)
        cell_paging = cls(CellTree.fit(sample, n_cells), np.arange(n_cells + 1))
        by_cell = df.withColumn("cell", cell_paging.page("vector")).groupBy("cell")
        pages_per_cell = np.ones(n_cells, np.int64)
        for cell, size in by_cell.agg(
            approx_count_distinct(xxhash64("vector"))
        ).collect():
            pages_per_cell[cell] = max(round(size / page_nodes), 1)
        return cls(cell_paging.tree, np.append(0, pages_per_cell.cumsum()))

    @property
    def n_cells(self) -> int:
        return len(self.first_pages) - 1

    @property
    def n_pages(self) -> int:
        return int(self.first_pages[-1])

    def page(self, vector: str) -> Column:
        """Return the page id of each vector, whether or not it is indexed."""

        @arrow_udf("long")
        def assign_page(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
            cells = self.tree.locate(as_matrix(vectors))
            buckets = hashes.to_numpy() % np.diff(self.first_pages)[cells]
            return pa.array(self.first_pages[cells] + buckets)

        return assign_page(vector, xxhash64(vector))
