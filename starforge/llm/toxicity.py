"""Toxicity by two class-conditional Kneser-Ney word models.

One bigram model is estimated from toxic documents, one from ordinary ones.  A document's
score compares its log-likelihoods under both, per word.  Where a class has seen too
little of an expression, both models fall back to counts that they share, so a rare word
speaks for neither class by itself; it takes the counts of all words that begin alike.

The model is a stored table that grows with the corpus.  An entry holds what its expression
adds to the shorter one it falls back to (a pair to its second word, a word to its stem), so
a text's score is the plain sum of the entries found in it.  That lets the few frequent ones
be added up where the text is read, while only the rare ones are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import mix, word_hashes
from starforge.operators.relational import bounded_broadcast
from starforge.session import materialize

MERGE_AT = 3_000_000
STEM_BYTES = 5
# What stands in the place of the first word in the key of a single word or stem.
WORD, STEM = 1, 2
# Each key sets one of 2 ** 27 bits; a key whose bit is not set is surely not in the table.
SLOT_BITS = 27
BUCKET = 1 << 15


@dataclass(frozen=True)
class ToxicityModel:
    """Table of all entries (key, gain), its frequent ones as arrays, a filter of its keys, and the calibration."""

    entries: DataFrame
    keys: np.ndarray
    gains: np.ndarray
    slots: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


def expression_keys(first: np.ndarray | int, second: np.ndarray) -> np.ndarray:
    """A key for each pair of words, or for single ones with WORD or STEM as ``first``."""
    return mix(np.asarray(first, np.uint64) * np.uint64(3) + second)


def inner_words(bounds: np.ndarray, n: int) -> np.ndarray:
    """Places of the words that have another one before them in their text."""
    inside = np.ones(n, bool)
    inside[bounds[:-1][bounds[:-1] < n]] = False
    return np.flatnonzero(inside)


Picked = tuple[np.ndarray, np.ndarray, np.ndarray]


def _counts(docs: DataFrame, pick: Callable[[np.ndarray, np.ndarray, np.ndarray], Picked],
            names: list[str]) -> DataFrame:
    """Occurrences per class of what ``pick`` takes from words, stems and bounds: two values and their places.

    They are added up within the task as far as memory allows.
    """
    def flush(waiting: list[tuple]) -> pa.RecordBatch:
        first, second, toxic = (np.concatenate(c) for c in zip(*waiting))
        _, at, place = np.unique(expression_keys(first, second), return_index=True, return_inverse=True)
        n, of_toxic = np.bincount(place, minlength=len(at)), np.bincount(place, toxic, len(at)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (first[at].view(np.int64), second[at].view(np.int64), of_toxic, n - of_toxic)],
            [*names, "toxic", "ordinary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            toxic = np.asarray(batch["toxic"].to_numpy(zero_copy_only=False), bool)
            for (start, end, hashes, bounds), (*_, stems, _) in zip(
                    word_hashes(batch["text"]), word_hashes(batch["text"], STEM_BYTES), strict=True):
                first, second, at = pick(hashes, stems, bounds)
                waiting.append((first, second, np.repeat(toxic[start:end], np.diff(bounds))[at]))
                n += len(at)
                if n > MERGE_AT:
                    yield flush(waiting)
                    waiting, n = [], 0
        if waiting:
            yield flush(waiting)

    return (docs.select("text", "toxic").mapInArrow(run, ", ".join(f"{c} long" for c in (*names, "toxic", "ordinary")))
            .groupBy(*names).agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word in toxic and ordinary documents: word, stem, toxic, ordinary."""
    return _counts(docs, lambda words, stems, bounds: (words, stems, np.arange(len(words))), ["word", "stem"])


def count_pairs(docs: DataFrame) -> DataFrame:
    """Occurrences of every pair of neighbouring words: first, second, toxic, ordinary."""
    def pick(words: np.ndarray, stems: np.ndarray, bounds: np.ndarray) -> Picked:
        at = inner_words(bounds, len(words))
        return words[at - 1], words[at], at

    return _counts(docs, pick, ["first", "second"])


def _discounts(table: DataFrame) -> np.ndarray:
    """Kneser-Ney's absolute discount of each class from how many events were seen once and twice."""
    seen = table.agg(*[F.count_if(F.col(c) == n) for c in ("toxic", "ordinary") for n in (1, 2)]).first()
    return np.array([once / (once + 2 * twice) if once and twice else 0.5 for once, twice in (seen[:2], seen[2:])])


def _gains(counts: np.ndarray, contexts: np.ndarray, backoff: np.ndarray, sizes: np.ndarray, cut: np.ndarray,
           shared_weight: float, deviations: float, least_ratio: float) -> np.ndarray:
    """Log of toxic over ordinary probability of each expression, 0 where the classes don't differ.

    ``counts`` and ``contexts`` hold, per class, how often the expression and what it is seen
    after occurred.  Each class's estimate, discounted by ``cut``, is joined with the ``backoff``
    and, with ``shared_weight``, with the estimate of both classes together.
    """
    own = np.maximum(counts - cut, 0) / np.maximum(contexts, 1)
    both = counts.sum(axis=1) / np.maximum(contexts.sum(axis=1), 1)
    freed = cut / np.maximum(contexts, 1)
    likely = ((1 - shared_weight) * (own + freed * backoff[:, None])
              + shared_weight * both[:, None])
    gain = np.log(likely[:, 0] / likely[:, 1])
    share = sizes[0] / sizes.sum()
    total = counts.sum(axis=1)
    chance = deviations * np.maximum(np.sqrt(total * share * (1 - share)), 0.5)
    differs = (np.abs(counts[:, 0] - total * share) > chance) & (np.abs(gain) > np.log(least_ratio))
    return np.where(differs, gain, 0)


def fit_language_models(docs: DataFrame, min_share: float = 1e-5, shared_weight: float = 0.05,
                        deviations: float = 4.0, least_ratio: float = 2.0, least: int = 2) -> ToxicityModel:
    """Estimate both models from every row of ``docs`` (text, toxic 0 or 1).

    An expression (a stem, a word, or a pair of words) is left to the shared counts if it was
    seen fewer than ``least`` times, at any size of the corpus, or if its probabilities differ by
    less than the factor ``least_ratio`` or by fewer than ``deviations`` standard deviations.
    Entries with at least ``min_share`` of all occurrences, of which there are at most
    3 / ``min_share``, are also kept as arrays; that only saves work.  The backoff counts are
    Kneser-Ney's: in how many different places a word turns up in either class, not how often.
    """
    seen = F.col("toxic") + F.col("ordinary")
    words = materialize(count_words(docs), "toxicity-words")
    # Of a pair seen too rarely only its second word matters, as a place where that turned up.
    pairs = materialize(count_pairs(docs).withColumn("first", F.when(seen >= least, F.col("first"))), "toxicity-pairs")
    whole = words.agg(F.sum("toxic"), F.sum("ordinary"), F.count(F.lit(1)), F.count_distinct("stem")).first()
    sizes = np.maximum(np.array([whole[0] or 0, whole[1] or 0], float), 1)
    n_places = pairs.count() + 0.5 * whole[2]

    def entries(table: DataFrame, first: Column, second: str, context: list[Column], backoff: Column, lower: Column,
                cut: np.ndarray) -> DataFrame:
        """Key, ``value`` (the log ratio) and ``gain`` (what it adds to ``lower``) of every row."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                a, b = (np.asarray(batch[c]).view(np.uint64) for c in ("first", "second"))
                counts, contexts = (np.stack([np.asarray(batch[c], float) for c in names], axis=1)
                                    for names in (("toxic", "ordinary"), ("in_toxic", "in_ordinary")))
                own = _gains(counts, contexts, np.asarray(batch["backoff"]), sizes, cut, shared_weight, deviations,
                             least_ratio)
                below = np.asarray(batch["lower"])
                value = np.where(own != 0, own, below)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(expression_keys(a, b).view(np.int64)), batch["second"], batch["toxic"], batch["ordinary"],
                     batch["backoff"], pa.array(value), pa.array(value - below)],
                    ["key", "second", "toxic", "ordinary", "backoff", "value", "gain"])

        return table.select(
            first.cast("long").alias("first"), F.col(second).alias("second"), "toxic", "ordinary",
            *[c.cast("double").alias(n) for c, n in zip(context, ("in_toxic", "in_ordinary"))],
            backoff.cast("double").alias("backoff"), F.coalesce(lower, F.lit(0.0)).alias("lower")).mapInArrow(
                run, "key long, second long, toxic long, ordinary long, backoff double, value double, gain double")

    everywhere = [F.lit(float(n)) for n in sizes]
    by_stem = words.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    stems = materialize(entries(by_stem.where(seen >= least), F.lit(STEM), "stem", everywhere,
                                F.lit(1 / max(whole[3], 1)), F.lit(0.0), _discounts(by_stem)), "toxicity-stems")
    places = pairs.groupBy(F.col("second").alias("word")).agg(F.count(F.lit(1)).alias("places"))
    below = stems.select(F.col("second").alias("stem"), F.col("value").alias("below"))
    known = materialize(entries(
        words.where(seen >= least).join(places, "word", "left").join(below, "stem", "left"), F.lit(WORD), "word",
        everywhere, (F.coalesce("places", F.lit(0)) + 0.5) / max(n_places, 1), F.col("below"), _discounts(words)),
        "toxicity-known")
    before = known.select(F.col("second").alias("first"), F.col("toxic").alias("n_toxic"),
                          F.col("ordinary").alias("n_ordinary"))
    both = (pairs.where("first is not null").join(before, "first")
            .join(known.select("second", "backoff", F.col("value").alias("below")), "second"))
    of_pairs = entries(both, F.col("first"), "second", [F.col("n_toxic"), F.col("n_ordinary")], F.col("backoff"),
                       F.col("below"), _discounts(pairs))
    table = materialize(stems.union(known).union(of_pairs).where("gain <> 0")
                        .select("key", "gain", seen.alias("seen")), "toxicity-model")

    often = table.where(F.col("seen") >= min_share * float(sizes.sum())).toPandas()
    keys = often["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS)
    slots = np.zeros(((1 << SLOT_BITS) // BUCKET, BUCKET // 8), np.uint8)
    for bucket, bits in (table.groupBy(F.floor(slot / BUCKET).alias("bucket"))
                         .agg(F.bitmap_construct_agg(slot % BUCKET)).toLocalIterator()):
        slots[bucket] = np.frombuffer(bits, np.uint8)
    return ToxicityModel(table.select("key", "gain"), keys[order], often["gain"].to_numpy(float)[order], slots.ravel())


def sum_frequent(column: pa.Array, keys: np.ndarray, gains: np.ndarray,
                 slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each text its number of words, the sum of its frequent entries, and the keys left to look up."""
    n_words, ends = np.zeros((2, len(column)), np.int64)
    total, rare = np.zeros(len(column)), []
    for (first, last, words, bounds), (*_, stems, _) in zip(
            word_hashes(column), word_hashes(column, STEM_BYTES), strict=True):
        n_words[first:last] = np.diff(bounds)
        inner = inner_words(bounds, len(words))
        wanted = np.concatenate((expression_keys(STEM, stems), expression_keys(WORD, words),
                                 expression_keys(words[inner - 1], words[inner])))
        text = np.repeat(np.arange(last - first), np.diff(bounds))
        slot = wanted >> np.uint64(64 - SLOT_BITS)
        maybe = np.flatnonzero(slots[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
        wanted, text = wanted[maybe], np.concatenate((text, text, text[inner]))[maybe]
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        listed = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
        total[first:last] = np.bincount(text[listed], gains[at[listed]], last - first)
        order = np.argsort(text[~listed], kind="stable")
        rare.append(wanted[~listed][order])
        ends[first:last] = np.bincount(text[~listed], minlength=last - first)
    values = np.concatenate(rare).view(np.int64) if rare else np.zeros(0, np.int64)
    offsets = np.concatenate(([0], np.cumsum(ends))).astype(np.int32)
    return n_words, total, pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def calibrate(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that maps log ratios to probabilities (Newton steps).

    A weak pull towards a rising curve decides when there are few rows; it never falls.
    """
    scale = np.abs(values).mean() if len(values) and np.abs(values).any() else 0.1
    x = np.stack([values / scale, np.ones(len(values))], axis=1)
    prior = np.array([1.0, -2.0])
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2)
        w = w + np.clip(np.linalg.solve(hessian, x.T @ (toxic - p) - (w - prior)), -2, 2)
    return float(max(w[0], 0.01) / scale), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, min_share: float = 1e-5,
                   calibration_rows: int = 20_000) -> ToxicityModel:
    """Fit the models on labelled documents and calibrate them on others.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic; rows with a null label are
    left out.  One in eight labelled documents, at most ``calibration_rows``, is kept from
    the counts and sets the calibration.
    """
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0
    texts = docs.select("doc_id", "text")
    model = fit_language_models(texts.join(bounded_broadcast(labels.where(~aside)), "doc_id"), min_share)
    held = labels.where(aside).orderBy(F.xxhash64(F.lit(1), "doc_id")).limit(calibration_rows)
    rows = score_texts(texts.join(F.broadcast(held), "doc_id"), model).select("log_ratio", "toxic").toPandas()
    slope, offset = calibrate(rows["log_ratio"].to_numpy(float), rows["toxic"].to_numpy(float))
    return replace(model, slope=slope, offset=offset)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without text, with ``log_ratio`` and the probability ``toxicity``.

    Null and empty texts have ratio 0 and the probability that goes with it.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.keys, model.gains, model.slots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sum_frequent(batch["text"], *sent.value)
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *map(pa.array, found[:2]), found[2]],
                                             [*rest.schema.names, "__words", "__sum", "__rare"])

    docs = docs.drop("log_ratio", "toxicity")
    schema = docs.drop("text").withColumns({"__words": F.lit(0).cast("long"), "__sum": F.lit(0.0),
                                            "__rare": F.array().cast("array<long>")}).schema
    # Stored, so that the number given to each row stays the same; ids may repeat or be null.
    read = materialize(docs.mapInArrow(run, schema).withColumn("__row", F.monotonically_increasing_id()),
                       "toxicity-texts")
    rare = (read.select("__row", F.explode("__rare").alias("key")).join(model.entries, "key")
            .groupBy("__row").agg(F.sum("gain").alias("__more")))
    ratio = (F.col("__sum") + F.coalesce("__more", F.lit(0.0))) / F.greatest("__words", F.lit(1))
    scaled = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("log_ratio") * model.slope + model.offset))
    return (read.drop("__rare").join(rare, "__row", "left").withColumn("log_ratio", ratio)
            .withColumn("toxicity", 1 / (1 + F.exp(-scaled))).drop("__row", "__words", "__sum", "__more"))
