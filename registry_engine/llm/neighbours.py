"""Approximate nearest neighbours by few stable projections and a k-d tree.

Vectors are projected onto ``PROJECTIONS`` random Gaussian directions and the
projections of every block of rows are kept in a k-d tree.  A query visits the
tree's leaves from the nearest on and measures the vectors it meets exactly.
The squared projected distance of a vector is its true squared distance times
a chi-square variable, so the search stops at the leaf beyond which a vector
nearer than those found would have been met with probability ``CONFIDENCE``
(Sun et al., "SRS", 2014).  Nearness is the cosine; vectors are scaled to
length one for the search, and the score is taken from the original ones.

Every row is indexed and every row of the query set is searched against all.
Queries go to the tasks in blocks of at most ``QUERY_BLOCK`` vectors; a task
holds one block of rows at a time.

Defined results: null and zero vectors, and those with null or non-finite
components, take no part; vectors are compared with those of their own length; equal scores go to the smaller id; fewer candidates
than wanted are all returned; an empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_engine.session import read_table

PROJECTIONS = 8
CONFIDENCE = 0.95
LEAF = 32
QUERY_BLOCK = 8_192


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees stays below with chance ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


def usable_vectors(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per length of vector: ids and a matrix of the rows that can be compared, in order of their ids."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.asarray(pc.fill_null(pc.list_value_length(vectors), 0))
    out = {}
    for width in np.unique(sizes[sizes > 0]).tolist():
        whole = np.flatnonzero(sizes == width)
        chosen = vectors.take(pa.array(whole))
        matrix = chosen.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), width)
        fine = np.isfinite(matrix).all(1) & (matrix != 0).any(1)
        found = np.asarray(ids)[whole][fine]
        order = np.argsort(found, kind="stable")
        if len(order):
            out[width] = found[order], matrix[fine][order]
    return out


class ProjectedTree:
    """Distinct vectors of a block of rows, in the leaves of a k-d tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int):
        rows = np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
        order = np.argsort(rows, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], rows[order][1:] != rows[order][:-1]]))
        self.vectors = vectors[order[first]]
        # Of equal vectors no more than the smallest ids can be among a query's nearest.
        self.ids = [ids[group[:keep]] for group in np.split(order, first[1:])]
        self.length = np.linalg.norm(self.vectors, axis=1)
        points = project(self.vectors / self.length[:, None])
        leaves, open_nodes = [], [np.arange(len(points))]
        while open_nodes:
            node = open_nodes.pop()
            if len(node) <= LEAF:
                leaves.append(node)
                continue
            axis = int(np.ptp(points[node], axis=0).argmax())
            node = node[np.argpartition(points[node, axis], len(node) // 2)]
            open_nodes += [node[:len(node) // 2], node[len(node) // 2:]]
        self.leaves = np.full((len(leaves), LEAF), -1)
        for k, leaf in enumerate(leaves):
            self.leaves[k, :len(leaf)] = leaf
        self.low = np.array([points[leaf].min(0) for leaf in leaves])
        self.high = np.array([points[leaf].max(0) for leaf in leaves])

    def search(self, queries: np.ndarray, count: int, stop: float) -> tuple[np.ndarray, np.ndarray]:
        """``(place, score)`` matrices: for every query the ``count`` best vectors it met."""
        length = np.linalg.norm(queries, axis=1)
        points = project(queries / length[:, None])
        gap = np.zeros((len(queries), len(self.leaves)))
        for d in range(points.shape[1]):
            gap += np.maximum(0, np.maximum(self.low[:, d] - points[:, d:d + 1],
                                            points[:, d:d + 1] - self.high[:, d])) ** 2
        order = np.argsort(gap, axis=1)
        place = np.full((len(queries), count), -1)
        score = np.full((len(queries), count), -np.inf)
        going = np.arange(len(queries))
        for step in range(len(self.leaves)):
            leaf = order[going, step]
            # Squared distance of unit vectors from their cosine; the worst of those found so far.
            worst = 2 - 2 * score[going, -1]
            going = going[gap[going, leaf] < stop * worst]
            if not len(going):
                break
            for part in np.array_split(going, len(going) // 2_048 + 1):
                met = self.leaves[order[part, step]]
                found = np.einsum("qpd,qd->qp", self.vectors[met], queries[part])
                found /= self.length[met] * length[part, None]
                found[met < 0] = -np.inf
                both, where = np.hstack([score[part], found]), np.hstack([place[part], met])
                best = np.argsort(-both, axis=1, kind="stable")[:, :count]
                score[part] = np.take_along_axis(both, best, 1)
                place[part] = np.take_along_axis(where, best, 1)
        return place, score


def project(vectors: np.ndarray) -> np.ndarray:
    """Coordinates along the same random Gaussian directions in every task."""
    return vectors @ np.random.default_rng(17).standard_normal((vectors.shape[1], PROJECTIONS))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, confidence: float = CONFIDENCE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` nearest rows of ``vectors`` to each query.

    Both tables have ``vec_id`` and ``embedding``; a query's own row does not count.
    """
    stop = chi_square_quantile(confidence, PROJECTIONS)
    blocks = queries.count() // QUERY_BLOCK + 1
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        wanted = usable_vectors(part.column("vec_id").combine_chunks(), part.column("embedding"))
        part = _search(vectors, wanted, count, stop)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def _search(vectors: DataFrame, wanted: dict[int, tuple[np.ndarray, np.ndarray]], count: int,
            stop: float) -> DataFrame:
    def rows(batches):
        for batch in batches:
            held = usable_vectors(batch.column("vec_id"), batch.column("embedding"))
            for width in held.keys() & wanted.keys():
                query_ids, queries = wanted[width]
                tree = ProjectedTree(*held[width], count + 1)
                place, score = tree.search(queries, count + 1, stop)
                out = []
                for q, own in enumerate(query_ids.tolist()):
                    near = [(-s, i) for p, s in zip(place[q].tolist(), score[q].tolist()) if p >= 0
                            for i in tree.ids[p].tolist() if i != own]
                    out += [(own, i, -s) for s, i in sorted(near)[:count]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.int64()),
                     pa.array([o[2] for o in out], pa.float64())], ["query_id", "vec_id", "score"])

    return vectors.select("vec_id", "embedding").mapInArrow(rows, "query_id long, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` to each row whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
