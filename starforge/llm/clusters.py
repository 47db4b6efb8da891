"""Centroid clustering in whole numbers, with most distances ruled out by a PCA rotation.

Vectors are scaled to whole numbers, so sums, means and distances are exact and don't depend on
how the rows are spread.  Beside each vector lie its leading coordinates along the principal axes and the
length of what they leave out.  The distance in these coordinates plus the squared difference of
the two lengths is never more than the true distance, so it rules out most centroids; the
others are compared in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize

AXES = 16
# Squared distances of larger components don't fit in 64 bits.
LARGEST = 1 << 27


def whole_numbers(vector: str, size: int, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for a vector that can't take part."""
    fits = lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))
    usable = (F.size(vector) == size) & F.forall(vector, fits)
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), size)


def principal_axes(vectors: DataFrame, size: int, axes: int = AXES) -> tuple[np.ndarray, np.ndarray]:
    """Mean of all vectors and their ``axes`` leading principal axes, one a column.

    Tasks add up products of components; one row per component reaches the driver.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            x = np.concatenate([_matrix(batch["whole"], size), np.ones((len(batch), 1))], axis=1)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(size + 1)), pa.array(total.tolist())], ["row", "products"])

    parts = vectors.select("whole").mapInArrow(products, "row long, products array<double>")
    sums = parts.groupBy("row").agg(F.array(*(F.sum(F.col("products")[i]) for i in range(size + 1))).alias("products"))
    total = np.array([r["products"] for r in sorted(sums.collect())]).reshape(-1, size + 1)
    if not len(total) or not total[-1, -1]:
        return np.zeros(size), np.eye(size, axes)
    mean = total[-1, :-1] / total[-1, -1]
    _, found = np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))
    return mean, found[:, ::-1][:, :axes]


def rotate(x: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates of each vector and the length of the rest."""
    centred = x - mean
    lead = centred @ axes
    return lead, np.sqrt(np.maximum((centred ** 2).sum(axis=1) - (lead ** 2).sum(axis=1), 0))


def nearest_centroids(x: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
                      centre_lead: np.ndarray, centre_rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector and its squared distance, exactly, and how many were compared.

    Ties go to the smaller number.
    """
    bound = ((lead[:, None] - centre_lead) ** 2).sum(axis=2) + (rest[:, None] - centre_rest) ** 2
    # Room for rounding: far more than a product of 64-bit floats can be off.
    size = (lead ** 2).sum(axis=1) + rest ** 2
    bound -= 1e-9 * (1 + size[:, None] + (centre_lead ** 2).sum(axis=1) + centre_rest ** 2)
    distance = lambda rows, numbers: ((x[rows].astype(np.int64) - centroids[numbers]) ** 2).sum(axis=1)
    rows, first = np.arange(len(x)), bound.argmin(axis=1)
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    exact[rows, first] = distance(rows, first)
    left, numbers = np.nonzero((bound <= exact[rows, first][:, None]) & (exact == np.iinfo(np.int64).max))
    exact[left, numbers] = distance(left, numbers)
    best = exact.argmin(axis=1)
    return best, exact[rows, best], len(x) + len(left)


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
            seed: int = 1, axes: int = AXES) -> DataFrame:
    """Every usable vector with ``cluster`` and ``distance`` (squared), and figures of its cluster.

    ``vectors`` needs vec_id and embedding; other columns are kept, except those named like the new
    ones.  A vector takes part if it has ``size`` components, none null or not finite, and none
    that exceeds 64-bit distances once scaled (two million at the defaults).  The first centroids are the vectors
    with the smallest hash of ``seed`` and vec_id; rows without an id come last.  Repeated rows
    count each time.  With fewer vectors than ``clusters`` each starts its own cluster; an empty
    table gives an empty result.  A cluster that loses all its vectors keeps its centroid.

    Also returned: ``cluster_inertia`` and ``inertia``, the distances added up over the cluster and
    over all, and ``centroid``, its whole numbers.  A round sends the driver one row per cluster.
    """
    new = ("cluster", "distance", "cluster_inertia", "inertia", "centroid")
    rows = vectors.select(F.struct(*(c for c in vectors.columns if c not in new)).alias("row"),
                          F.col("vec_id").alias("id"), whole_numbers("embedding", size, scale).alias("whole"))
    usable = rows.where("whole is not null")
    starts = (usable.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "whole")
              .limit(clusters).select("whole").collect())
    centroids = np.array([r["whole"] for r in starts], np.int64).reshape(-1, size)
    mean, turn = principal_axes(usable, size, axes)

    def add_rotated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotate(_matrix(batch["whole"], size), mean, turn)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lead.tolist(), pa.list_(pa.float64())), pa.array(rest)],
                [*batch.schema.names, "lead", "rest"])

    kept = usable.withColumn("lead", F.array().cast("array<double>")).withColumn("rest", F.lit(0.0))
    rotated = materialize(usable.mapInArrow(add_rotated, kept.schema), "rotated-vectors")

    def assigned(batch: pa.RecordBatch, now: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _matrix(batch["whole"], size)
        number, distance, _ = nearest_centroids(x, _matrix(batch["lead"], turn.shape[1]), np.asarray(batch["rest"]),
                                                now, *rotate(now, mean, turn))
        return x, number, distance

    for _ in range(rounds if len(centroids) else 0):
        def add_up(batches: Iterator[pa.RecordBatch], now: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(now.shape, np.int64), np.zeros(len(now), np.int64)
            for batch in batches:
                x, number, _ = assigned(batch, now)
                np.add.at(sums, number, x)
                counts += np.bincount(number, minlength=len(now))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(now))), pa.array(counts), pa.array(sums.tolist())],
                                             ["number", "n", "sums"])

        totals = (rotated.select("whole", "lead", "rest").mapInArrow(add_up, "number long, n long, sums array<long>")
                  .groupBy("number").agg(F.sum("n").alias("n"), F.array(*(
                      F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(size))).alias("sums")))
        for r in totals.where("n > 0").collect():
            centroids[r["number"]] = [int(s) // r["n"] for s in r["sums"]]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, number, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(number, pa.int32()), pa.array(distance)],
                                             ["row", "cluster", "distance"])

    shape = rotated.select("row", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    placed = materialize(rotated.select("row", "whole", "lead", "rest").mapInArrow(place, shape), "clustered-vectors")
    inertia = {r["cluster"]: r["sum"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    figures = placed.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), c.tolist()) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(figures), "cluster").select(
        "row.*", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
