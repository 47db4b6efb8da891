"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams (one to three letters,
words padded by a space) in order of frequency.  A document gets such a list too, and
the language whose profile has its n-grams nearest to the same ranks wins: the
out-of-place distance sums, over the document's n-grams, how far each is from its rank
in the profile, or the profile's length if it is missing there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
MERGE_AT = 2_000_000


@dataclass(frozen=True)
class Profiles:
    """Ranks of the n-grams that occur in any profile; ``size`` stands for a missing one."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of a text's letters and their counts.

    An n-gram is coded as its code points, 21 bits each.
    """
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not letters.replace(" ", "").isalpha():
        # Superscripts, fractions and Roman numerals count as word characters, but aren't letters.
        letters = " ".join("".join(c if c.isalpha() else " " for c in letters).split())
    if not letters:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    one = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    three = two[:-1] << 21 | one[2:]
    return np.unique(np.concatenate((one[one != 32], two, three)), return_counts=True)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def learn_profiles(docs: DataFrame, size: int = 400) -> Profiles:
    """The ``size`` most frequent n-grams of every language in ``docs`` (text and lang).

    All documents with a text and a language count.  Tasks add up their documents
    before the shuffle; ties rank by code point.  What reaches the driver is ``size``
    rows per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        waiting = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                part = ngram_counts(text.as_py())
                found.setdefault(lang, []).append(part)
                waiting += len(part[0])
                if waiting > MERGE_AT:
                    found = {k: [_merged(v)] for k, v in found.items()}
                    waiting = 0
        for lang, parts in found.items():
            grams, n = _merged(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    counts = (docs.where("text is not null and lang is not null").select("lang", "text")
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(by_count) - 1).where(F.col("rank") < size)
    rows = top.select("lang", "gram", "rank").collect()
    languages = sorted({r["lang"] for r in rows})
    grams = np.unique(np.array([r["gram"] for r in rows], np.int64))
    ranks = np.full((len(grams) + 1, len(languages)), size, np.int64)
    for r in rows:
        ranks[np.searchsorted(grams, r["gram"]), languages.index(r["lang"])] = r["rank"]
    return Profiles(languages, grams, ranks, size)


def nearest_language(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The nearest language and how near it is: 1 for equal ranks, 0 for no common n-gram."""
    grams, n = ngram_counts(text)
    if not len(grams) or not profiles.languages:
        return UNKNOWN, 0.0
    grams = grams[np.lexsort((grams, -n))[:profiles.size]]
    place = np.searchsorted(profiles.grams, grams)
    known = profiles.grams[np.minimum(place, len(profiles.grams) - 1)] == grams
    ranks = profiles.ranks[np.where(known, place, len(profiles.grams))]
    away = np.where(ranks == profiles.size, profiles.size, np.abs(ranks - np.arange(len(grams))[:, None]))
    distance = away.sum(axis=0)
    best = int(distance.argmin())
    return profiles.languages[best], float(1 - distance[best] / (profiles.size * len(grams)))


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (in place of columns of these names).

    Only ``text`` is looked at.  A null text, or one without letters, is ``und`` with
    score 0, and so is every text if no profile was learned.  Equal distances go to the
    language that sorts first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_language(t.as_py(), profiles) for t in batch["text"]]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "lang_score"])

    rest = docs.drop("lang_pred", "lang_score")
    schema = rest.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return rest.mapInArrow(run, schema)
