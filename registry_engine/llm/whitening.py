"""Whitening of embeddings: components without correlation and of equal variance.

Entries are whole steps of 1/1024, so that sums are exact.  One pass over the
vectors gives the mean, a second one the covariance of the centred vectors, whose
eigenvectors come from ``spectral``.  The driver holds one matrix of the vectors'
own width, never vectors.  Every task then projects its vectors, and a last pass
measures how far the result is from white.

Defined results: vectors that are null or empty or hold a null, an infinite or
undefined entry, or one beyond 2**50, give no rows.  Vectors of different lengths
are whitened apart.  Components without variance (equal vectors, fewer vectors
than entries) are left out.  ``deviation`` is null where it does not fit a long.
Repeated rows count each time.  Extra columns take no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_engine.llm.spectral import eigen_components
from registry_engine.session import read_table

STEPS = 1024
OFFSET = 100_000
LARGEST = float(1 << 50)
COMPONENTS = 8


@dataclass
class Centre:
    """The mean of ``n`` vectors: ``whole`` steps and a rest, ``over`` / n."""

    n: int
    whole: np.ndarray
    over: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.over / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Per vector the sum of (n * x - sum of all x) ** 2, exactly."""
        rough = ((self.n * self.centred(x)) ** 2).sum(axis=1)
        exact = self.n * (x - self.whole) - self.over
        return [int(e) if r < 2.0 ** 62 else None for r, e in zip(rough, (exact * exact).sum(axis=1))]


@dataclass
class Whitening:
    """The projection of vectors of one length."""

    centre: Centre
    projection: np.ndarray      # a column for each component, over the root of its eigenvalue
    explained: np.ndarray

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centre.centred(x) @ self.projection


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors that can be whitened."""
    fine = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return vectors.where(F.coalesce(fine, F.lit(False)) & (F.size("embedding") > 0)).select("vec_id", "embedding")


def _matrices(batch: pa.RecordBatch):
    """``(vec_ids, x)`` for every length of vector in a batch."""
    lengths = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = batch.filter(pa.array(lengths == length))
        entries = rows.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield rows.column("vec_id"), np.floor(STEPS * entries).astype(np.int64).reshape(-1, length) + OFFSET


def fit_centres(vectors: DataFrame) -> dict[int, Centre]:
    """The mean of the vectors of each length."""
    def sums(batches):
        for batch in batches:
            found = [(x.shape[1], len(x), x.sum(axis=0)) for _, x in _matrices(batch)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.list_(pa.int64()))], ["length", "n", "sums"])

    total = (vectors.mapInArrow(sums, "length int, n long, sums array<long>")
             .select("length", "n", F.posexplode("sums").alias("at", "sum")).groupBy("length", "at")
             .agg(F.sum("n").alias("n"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect())
    centres = {}
    for length in {r["length"] for r in total}:
        mine = sorted((r["at"], r["n"], int(r["sum"])) for r in total if r["length"] == length)
        n = mine[0][1]
        whole = [(2 * s + n) // (2 * n) for _, _, s in mine]
        centres[length] = Centre(n, np.array(whole), np.array([s - n * w for (_, _, s), w in zip(mine, whole)]))
    return centres


def covariances(vectors: DataFrame, centres: dict[int, Centre], values) -> dict[int, np.ndarray]:
    """Per length the mean product of every two columns of ``values(length, x)``, whose means are 0."""
    def products(batches):
        held = {}
        for batch in batches:
            for _, x in _matrices(batch):
                y = values(x.shape[1], x)
                held[x.shape[1]] = held.get(x.shape[1], 0) + y.T @ y
        for length, matrix in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * len(matrix), pa.int32()), pa.array(range(len(matrix)), pa.int32()),
                 pa.array(list(matrix), pa.list_(pa.float64()))], ["length", "row", "products"])

    total = (vectors.mapInArrow(products, "length int, row int, products array<double>")
             .select("length", "row", F.posexplode("products").alias("col", "product"))
             .groupBy("length", "row", "col").agg(F.sum("product").alias("product")).toPandas())
    found = {}
    for length, mine in total.groupby("length"):
        matrix = np.zeros((mine["row"].max() + 1,) * 2)
        matrix[mine["row"], mine["col"]] = mine["product"] / centres[length].n
        found[length] = matrix
    return found


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of the vectors of each length."""
    centres = fit_centres(vectors)
    found = {}
    for length, matrix in covariances(vectors, centres, lambda d, x: centres[d].centred(x)).items():
        value, vector = eigen_components((matrix + matrix.T) / 2)
        kept = np.flatnonzero(value > 1e-12 * max(value[0], 1e-300))[:components]
        found[length] = Whitening(centres[length], vector[:, kept] / np.sqrt(value[kept]), value[kept] / value.sum())
    return found


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for every vector and component."""
    vectors = usable(vectors)
    models = fit_whitening(vectors, components)
    measured = covariances(vectors, {d: m.centre for d, m in models.items()}, lambda d, x: models[d].whitened(x))
    error = {d: float(np.abs(m - np.eye(len(m))).max()) for d, m in measured.items()}

    def rows(batches):
        for batch in batches:
            for ids, x in _matrices(batch):
                model = models[x.shape[1]]
                width = model.projection.shape[1]
                each = np.repeat(np.arange(len(x)), width)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(each), model.centre.n)),
                     pa.array(model.centre.deviations(x), pa.int64()).take(pa.array(each)),
                     pa.array(model.whitened(x).ravel()), pa.array(np.tile(model.explained, len(x))),
                     pa.array(np.full(len(each), error.get(x.shape[1], 0.0)))], names)

    schema = vectors.select("vec_id").schema.add("component", "integer").add("n", "long").add("deviation", "long")
    for name in ("whitened", "explained", "identity_error"):
        schema = schema.add(name, "double")
    names = schema.names
    return vectors.mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight white components of all stored embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings"))
