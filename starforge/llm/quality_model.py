"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word has a fixed sparse random index vector.  A word's vector is the sum of the index
vectors of the words found next to it anywhere in the corpus, so words used alike get like
vectors without any training.  A document is the average of its words' vectors, with how alike
neighbouring words are; a two-layer network turns that into a probability, and a temperature
fitted on held-back rows makes the probability honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import mix, sums_by_text, word_hashes

BUCKETS = 1 << 13
SIZE = 32
NONZERO = 4


@dataclass(frozen=True)
class QualityModel:
    """Word vectors by hash bucket, feature scaling, network weights and temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def buckets(hashes: np.ndarray) -> np.ndarray:
    """The row of the vector table that a word shares with the words of like hash."""
    return (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS


def index_vectors() -> np.ndarray:
    """Sparse random vectors of +1 and -1, one for each bucket, the same in every process."""
    draws = mix(np.arange(1, BUCKETS * NONZERO + 1, dtype=np.uint64)).reshape(BUCKETS, NONZERO)
    table = np.zeros((BUCKETS, SIZE), np.float32)
    sign = np.where(draws & np.uint64(1), 1, -1)
    np.add.at(table, (np.arange(BUCKETS)[:, None], (draws >> np.uint64(8)).astype(np.int64) % SIZE), sign)
    return table


def learn_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors from all texts: what stands beside each word, over the whole corpus.

    A task adds up its texts in a table of fixed size and sends that on once.
    """
    names = [f"v{i}" for i in range(SIZE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_vectors().astype(np.float64)
        table = np.zeros((BUCKETS, SIZE))
        for batch in batches:
            for _, _, hashes, bounds in word_hashes(batch["text"]):
                at = buckets(hashes)
                same = np.ones(max(len(at) - 1, 0), bool)
                inner = bounds[1:-1]
                same[inner[(inner > 0) & (inner < len(at))] - 1] = False
                left, right = at[:-1][same], at[1:][same]
                for d in range(SIZE):
                    column = index[:, d]
                    table[:, d] += np.bincount(left, column[right], BUCKETS)
                    table[:, d] += np.bincount(right, column[left], BUCKETS)
        used = np.flatnonzero(np.abs(table).sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, d]) for d in range(SIZE))],
                                         ["bucket", *names])

    schema = "bucket long, " + ", ".join(f"{n} double" for n in names)
    rows = (docs.select("text").mapInArrow(run, schema).groupBy("bucket")
            .agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    table = index_vectors()
    table[rows["bucket"].to_numpy(int)] += rows[names].to_numpy(np.float32)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-6)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: mean word vector, likeness and sameness of neighbours, and log length."""
    out = np.zeros((len(column), SIZE + 3), np.float32)
    for first, last, hashes, bounds in word_hashes(column):
        n = np.diff(bounds)
        if not len(hashes):
            continue
        words = vectors[buckets(hashes)]
        beside = np.zeros((len(hashes), 2), np.float32)
        beside[1:, 0] = np.einsum("ij,ij->i", words[1:], words[:-1])
        beside[1:, 1] = hashes[1:] == hashes[:-1]
        beside[bounds[:-1][bounds[:-1] < len(hashes)]] = 0
        rows = out[first:last]
        rows[:, :SIZE] = sums_by_text(words, bounds) / np.maximum(n, 1)[:, None]
        rows[:, SIZE:SIZE + 2] = sums_by_text(beside, bounds) / np.maximum(n - 1, 1)[:, None]
        rows[:, -1] = np.log1p(n)
    return out


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, (hidden @ w2 + b2)[:, 0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, rate: float = 0.005,
                  seed: int = 5) -> tuple[np.ndarray, ...]:
    """Weights of a two-layer network for a binary label (Adam on mini-batches)."""
    random = np.random.default_rng(seed)
    layers = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, hidden ** -0.5, (hidden, 1)), np.zeros(1)]
    mean, square, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(x)), max(1, len(x) // 256)):
            h, z = _forward(x[part], layers)
            error = (_sigmoid(z) - y[part])[:, None] / len(part)
            back = (error @ layers[2].T) * (h > 0)
            slopes = [x[part].T @ back, back.sum(axis=0), h.T @ error, error.sum(axis=0)]
            step += 1
            for i, g in enumerate(slopes):
                g = g + 1e-4 * layers[i]
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                layers[i] -= rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def fit_temperature(z: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the network's output that makes held-back labels likeliest."""
    def loss(t: float) -> float:
        p = np.clip(_sigmoid(z / t), 1e-9, 1 - 1e-9)
        return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())

    return min(np.geomspace(0.25, 10, 60).tolist(), key=loss) if len(z) else 1.0


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> QualityModel:
    """Word vectors from every document, the network from at most ``rows`` labelled ones.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1; null rows are left
    out).  The labelled rows are drawn by a hash of their id; a fifth of them only sets the
    temperature.  Without labels every score is one half.
    """
    vectors = learn_vectors(docs)
    drawn = (labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64(F.lit(2), "doc_id")).limit(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pooled(batch["text"], vectors)
            yield pa.RecordBatch.from_arrays([pa.array(list(features), pa.list_(pa.float32())), batch["quality"]],
                                             ["features", "quality"])

    found = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("doc_id")
             .select("text", "quality").mapInArrow(run, "features array<float>, quality int").toPandas())
    if found.empty:
        zero = np.zeros(SIZE + 3)
        return QualityModel(vectors, zero, zero + 1, (np.zeros((SIZE + 3, 1)), np.zeros(1), np.zeros((1, 1)),
                                                      np.zeros(1)), 1.0)
    x, y = np.stack(found["features"]).astype(float), found["quality"].to_numpy(float)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - centre) / spread
    aside = np.random.default_rng(3).random(len(x)) < 0.2
    layers = train_network(x[~aside], y[~aside]) if (~aside).any() else train_network(x, y)
    return QualityModel(vectors, centre, spread, layers, fit_temperature(_forward(x[aside], layers)[1], y[aside]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and the probability ``quality`` that a document is good.

    Null and empty texts get the score of a text without words; every row is scored on its
    own text alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            x = (pooled(batch["text"], m.vectors) - m.centre) / m.spread
            score = _sigmoid(_forward(x, m.layers)[1] / m.temperature)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "quality"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, quality double")
