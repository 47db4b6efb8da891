"""Approximate nearest neighbours over learned partitions.

The neighbour graph of a sample is cut into balanced partitions with few edges between them,
and a small classifier learns which partition a vector belongs to.  Every vector is stored under
its most probable partition; a query is compared, exactly, with all vectors of its several most
probable ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITIONS = 16
ROWS_PER_PARTITION = 256
BLOCK = 8192


def usable(vector: str = "embedding") -> Column:
    """Whether a vector can be compared: not null or zero, all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def neighbour_graph(vectors: np.ndarray, k: int = 16, rows: int = 256) -> np.ndarray:
    """The ``k`` rows with the largest inner product with each row."""
    k = min(k, len(vectors) - 1)
    near = []
    for first in range(0, len(vectors), rows):
        likeness = vectors[first:first + rows] @ vectors.T
        likeness[np.arange(len(likeness)), np.arange(first, first + len(likeness))] = -np.inf
        near.append(np.argpartition(-likeness, k - 1, axis=1)[:, :k])
    return np.concatenate(near)


def balanced_partitions(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 20,
                        slack: float = 1.1, seed: int = 11) -> np.ndarray:
    """A partition for each row, none over ``slack`` times the average, cutting few edges.

    Rows start at the nearest of some random rows.  In each round they move to the partition
    that most of their neighbours are in, the surest first, as long as it has room.
    """
    random = np.random.default_rng(seed)
    room = int(np.ceil(slack * len(vectors) / parts))
    wish = vectors @ vectors[random.choice(len(vectors), parts, replace=False)].T
    part = np.zeros(len(vectors), np.int64)
    for _ in range(rounds):
        free = np.full(parts, room)
        order = np.argsort(-wish, axis=1)
        lead = np.take_along_axis(wish, order[:, :1], 1)[:, 0]
        for i in np.argsort(-lead, kind="stable"):
            part[i] = next(p for p in order[i] if free[p])
            free[part[i]] -= 1
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        centres = np.stack([vectors[part == p].mean(axis=0) for p in range(parts)])
        wish = votes + vectors @ centres.T
    return part


def train_router(vectors: np.ndarray, part: np.ndarray, parts: int, epochs: int = 60, rate: float = 2.0,
                 seed: int = 7) -> np.ndarray:
    """Weights (with a last row of offsets) of a softmax classifier from vector to partition."""
    random = np.random.default_rng(seed)
    x = np.concatenate([vectors, np.ones((len(vectors), 1))], axis=1)
    weights = np.zeros((x.shape[1], parts))
    target = np.eye(parts)[part]
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 256)):
            score = x[rows] @ weights
            likely = np.exp(score - score.max(axis=1, keepdims=True))
            likely /= likely.sum(axis=1, keepdims=True)
            weights += rate * (1 - epoch / epochs) * x[rows].T @ (target[rows] - likely) / len(rows)
    return weights


def learn_router(vectors: DataFrame, sample: int = 8192, partitions: int = PARTITIONS) -> np.ndarray:
    """Fit the router on at most ``sample`` vectors, drawn by a hash of their id."""
    rows = (vectors.orderBy(F.xxhash64(F.lit(3), "vec_id"), "vec_id").limit(sample)
            .select("embedding").toPandas()["embedding"])
    if not len(rows):
        return np.zeros((1, 1))
    x = np.stack(rows.to_list()).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    parts = max(1, min(partitions, len(x) // ROWS_PER_PARTITION))
    if parts == 1:
        return np.zeros((x.shape[1] + 1, 1))
    return train_router(x, balanced_partitions(x, neighbour_graph(x), parts), parts)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def route(vectors: DataFrame, router: np.ndarray, probes: int) -> DataFrame:
    """vec_id and embedding, once for each of the ``probes`` most probable partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["embedding"])
            score = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ router[:-1] + router[-1]
            best = np.argsort(-score, axis=1, kind="stable")[:, :probes]
            rows = pa.array(np.repeat(np.arange(len(x)), best.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(rows), batch["embedding"].take(rows), pa.array(best.ravel().astype(np.int32))],
                ["vec_id", "embedding", "part"])

    kinds = dict(vectors.dtypes)
    return vectors.select("vec_id", "embedding").mapInArrow(
        run, f"vec_id {kinds['vec_id']}, embedding {kinds['embedding']}, part int")


def nearest_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` candidates with the largest inner product with each query, itself left out."""
    q_ids, ids = np.asarray(queries["vec_id"]), np.asarray(candidates["vec_id"])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(q_ids) and len(ids):
        q, x = _matrix(queries["embedding"]), _matrix(candidates["embedding"])
        for first in range(0, len(q), 256):
            score = q[first:first + 256] @ x.T
            score[q_ids[first:first + 256, None] == ids] = -np.inf
            # Matrix products round by position; near the limit, equal vectors must tie exactly.
            limit = -np.partition(-score, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            limit -= 1e-9 * np.maximum(1, np.abs(limit))
            row, col = np.nonzero((score >= limit[:, None]) & (score > -np.inf))
            exact = (q[first + row] * x[col]).sum(axis=1)
            order = np.lexsort((ids[col], -exact, row))
            row, col, exact = row[order], col[order], exact[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            found.append((q_ids[first + row[rank < k]], ids[col[rank < k]], exact[rank < k]))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: int = 12,
                       sample: int = 8192, partitions: int = PARTITIONS) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    Both tables need vec_id (long) and embedding.  Nearness is the inner product in double
    precision; ties go to the smaller vec_id; a query is never its own neighbour.  Vectors that
    are null, zero or hold a null or non-finite component take no part, nor do those without an id
    or of another length than most.  With fewer candidates
    all are returned; an empty table gives an empty result.  Repeated rows of one vec_id count
    as one.

    Every vector is indexed.  Partitions are dealt to blocks of about ``BLOCK`` vectors by a hash
    of the id, so one that holds a large share of all vectors is searched by many tasks.
    """
    known = usable() & F.col("vec_id").isNotNull()
    sizes = vectors.where(known).groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    known = known & (F.size("embedding") == (common["size"] if common else 0))
    base = vectors.where(known).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    asked = queries.where(known).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    router = learn_router(base, sample, partitions)
    parts = router.shape[1]
    blocks = max(1, -(-base.count() // (parts * BLOCK)))
    groups = max(1, -(-asked.count() // BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    stored = route(base, router, 1).withColumn("block", block(blocks)).withColumn("ask", everywhere(groups))
    sent = route(asked, router, probes).withColumn("ask", block(groups)).withColumn("block", everywhere(blocks))
    keys = ["part", "block", "ask"]

    def search(q: pa.Table, c: pa.Table) -> pa.Table:
        return nearest_in_block(q, c, k)

    found = sent.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
