"""Approximate nearest neighbours in a low-dimensional projection.

Gaussian projections are 2-stable: the squared distance of two projected vectors is their true squared
distance times a chi-square variable. Each block of rows keeps a kd-tree over its projections. A query
visits the rows in order of projected distance and verifies their true distance, until the chi-square
law makes it unlikely that an unseen row is closer than the k-th found.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.vectors import block_pairs, same_width, search_rows, unpacked, usable

PROJECTED = 8
CONFIDENCE = 0.97
LEAF_ROWS = 1_024
ROUNDING = 1e-9
SEED = 11


def chi_square_below(value: float, freedom: int = PROJECTED) -> float:
    """Probability that a chi-square variable with an even number of degrees of freedom is below ``value``."""
    half = value / 2
    term = total = 1.0
    for i in range(1, freedom // 2):
        term *= half / i
        total += term
    return 1 - math.exp(-half) * total if half < 700 else 1.0


class ProjectionTree:
    """A kd-tree over projected rows; every node knows the box around its rows."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.points = points
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray | slice] = []
        waiting = [(np.arange(len(points)), -1)] if len(points) else []
        while waiting:
            rows, parent = waiting.pop()
            node, here = len(self.rows), points[rows]
            self.low.append(here.min(axis=0))
            self.high.append(here.max(axis=0))
            self.children.append(None)
            self.rows.append(rows)
            if parent >= 0:
                self.children[parent] = (*(self.children[parent] or ()), node)
            spread = self.high[node] - self.low[node]
            if len(rows) > leaf_rows and spread.max() > 0:
                halves = np.argpartition(here[:, spread.argmax()], len(rows) // 2)
                waiting += [(rows[halves[: len(rows) // 2]], node), (rows[halves[len(rows) // 2 :]], node)]

    def by_distance(self, point: np.ndarray) -> Iterator[tuple[float, np.ndarray | slice]]:
        """(smallest squared distance of what is left, rows) leaf by leaf, nearest box first."""
        waiting = [(0.0, 0)] if self.rows else []
        while waiting:
            distance, node = heapq.heappop(waiting)
            if self.children[node] is None:
                yield distance, self.rows[node]
                continue
            for child in self.children[node]:
                beyond = np.maximum(0, np.maximum(self.low[child] - point, point - self.high[child]))
                heapq.heappush(waiting, (float(beyond @ beyond), child))


class IndexedBlock:
    """Rows of one block in the order of their tree's leaves, so that a leaf is read in one stretch."""

    def __init__(self, names: np.ndarray, vectors: np.ndarray, projection: np.ndarray):
        self.tree = ProjectionTree(vectors @ projection)
        leaves = [node for node, children in enumerate(self.tree.children) if children is None]
        order = np.concatenate([self.tree.rows[leaf] for leaf in leaves]) if leaves else np.zeros(0, dtype=np.int64)
        ends = np.cumsum([len(self.tree.rows[leaf]) for leaf in leaves]).tolist()
        for leaf, start, end in zip(leaves, [0, *ends], ends, strict=False):
            self.tree.rows[leaf] = slice(start, end)
        self.names, self.vectors = names[order], vectors[order]
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)

    def nearest(self, query: np.ndarray, own: int, point: np.ndarray, k: int, confidence: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest rows found; ``point`` is the projected query."""
        ids, distances, square = np.zeros(0, dtype=np.int64), np.zeros(0), query @ query
        for beyond, leaf in self.tree.by_distance(point):
            if len(ids) == k and (distances[-1] == 0 or chi_square_below(beyond / distances[-1] ** 2) >= confidence) and beyond > 0:
                break
            possible = self.names[leaf] != own
            if len(ids) == k:
                # Products give each distance up to rounding; only rows that may rank need the precise one.
                sizes = self.squares[leaf] + square
                possible &= ~(sizes * (1 - ROUNDING) - 2 * (self.vectors[leaf] @ query) > distances[-1] ** 2)
            rows = leaf.start + np.flatnonzero(possible)
            if len(rows):
                ids = np.concatenate([ids, self.names[rows]])
                distances = np.concatenate([distances, np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))])
                order = np.lexsort((ids, distances))[:k]
                ids, distances = ids[order], distances[order]
        return ids, distances


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", confidence: float = CONFIDENCE
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, the k nearest rows found, by Euclidean distance.

    Every row is indexed and can be found. Vectors that are null, zero, or hold a null or non-finite
    component take no part, nor do rows without an id; shorter vectors count as ending in zeros. Rows
    with the query's own id are not its candidates. Ties go to the smaller id.
    """
    vector = F.col(vector_col)
    keep = usable(vector) & F.exists(vector, lambda x: x != 0)
    clean = search_rows(vectors, keep, vector.cast("array<double>"), is_query, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names, data = unpacked(row["ids"], row["data"], row["width"])
                asked, queries = unpacked(row["query_ids"], row["query_data"], row["query_width"])
                queries, data = same_width(queries, data)
                projection = np.random.default_rng(SEED).standard_normal((data.shape[1], PROJECTED))
                block, points = IndexedBlock(names, data, projection), queries @ projection
                found = [block.nearest(queries[i], own, points[i], k, confidence) for i, own in enumerate(asked.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(asked, [len(ids) for ids, _ in found])),
                        pa.array(np.concatenate([ids for ids, _ in found])),
                        pa.array(np.concatenate([distances for _, distances in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    queries = clean.where("asked").select("id", "vector")
    pairs = block_pairs(queries, clean.select("id", "vector"), copies=k + 1)
    found = pairs.mapInArrow(run, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
