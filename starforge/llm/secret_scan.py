"""Find secrets in texts: known forms by pattern, others because they look random.

Two character Markov models, one of random strings and one of ordinary words and identifiers, are
counted from labelled samples.  A long token is a secret if its mean log-likelihood ratio a character
says so.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize

# Kinds of secrets with a known form.  A keyword's value counts from 12 characters on.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
KEYWORD_VALUE = 12
RANDOM = "random"
TOKEN = "[A-Za-z0-9+/_=-]{12,}"
# Characters of tokens by code: "+" is the first, "z" the last.
FIRST, CODES = ord("+"), ord("z") - ord("+") + 1
SPAN = "array<struct<start:int,end:int,value:string>>"


def _running_sums(values: Column) -> Column:
    """Sum of every element and all before it, by doubling steps: no step per element copies the array."""
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int")),
                        lambda i: F.pow(F.lit(2), i).cast("int"))
    return F.aggregate(steps, values, lambda sums, step: F.transform(
        sums, lambda x, i: x + F.when(i >= step, F.get(sums, i - step)).otherwise(0)))


def match_spans(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``docs`` with a column per pattern: start, end and value of all matches, from left to right.

    Offsets count code points.  A null text has no matches.
    """
    text = F.coalesce("text", F.lit(""))
    for name, pattern in patterns.items():
        docs = docs.withColumn(name, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    for name, pattern in patterns.items():
        # What lies before each match; texts without one aren't split.
        docs = docs.withColumn(f"{name}_gaps", F.when(F.size(name) > 0, F.transform(
            F.split(text, pattern), lambda gap: F.length(gap))).otherwise(F.array().cast("array<int>")))
    for name in patterns:
        length = F.zip_with(F.slice(f"{name}_gaps", 1, F.size(name)), name, lambda gap, found: gap + F.length(found))
        docs = docs.withColumn(f"{name}_gaps", length)
    for name in patterns:
        docs = docs.withColumn(name, F.when(F.size(name) > 0, F.zip_with(
            name, _running_sums(F.col(f"{name}_gaps")), lambda found, end: F.struct(
                (end - F.length(found)).alias("start"), end.alias("end"), found.alias("value"))))
            .otherwise(F.array().cast(SPAN)))
    return docs.drop(*(f"{name}_gaps" for name in patterns))


def _named(spans: str | Column, rank: int, kind: str | None = None) -> Column:
    """Spans with their kind; they sort by start, then by the rank of the kind."""
    return F.transform(spans, lambda s: F.struct(
        s["start"], F.lit(rank).alias("rank"), F.lit(kind or spans).alias("kind"), s["end"], s["value"]))


def known_forms(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` with ``known``, the secrets of known form, and ``tokens``, long tokens outside them."""
    found = match_spans(docs.select(F.struct(*columns).alias("row"), "text"), PATTERNS | {"tokens": TOKEN})
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= KEYWORD_VALUE
    found = found.withColumn("assign", F.filter("assign", long_enough))
    kinds = [_named(kind, rank) for rank, kind in enumerate(PATTERNS)]
    found = found.select("row", "tokens", F.array_sort(F.concat(*kinds)).alias("known"))
    apart = lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
    return found.select("row", "known", F.filter("tokens", apart).alias("tokens"))


def _steps(value: str | Column) -> Column:
    """Number of every pair of neighbouring characters of a token."""
    codes = F.transform(F.regexp_extract_all(value, F.lit("[+-z]"), F.lit(0)), lambda c: F.ascii(c) - FIRST)
    return F.transform(F.array(codes), lambda c: F.zip_with(
        F.slice(c, 1, F.greatest(F.size(c) - 1, F.lit(0))), F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))),
        lambda a, b: a * CODES + b))[0]


def learn_characters(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of each character after each other one.

    ``samples`` needs ``value`` and the label ``secret``; rows without either are left out.  All samples
    are counted where they lie; one row per label and pair of characters reaches the driver.
    """
    counts = (samples.where("value is not null and secret is not null")
              .select("secret", F.explode(_steps("value")).alias("step")).groupBy("secret", "step").count().collect())
    n = {label: [0] * CODES ** 2 for label in (True, False)}
    for r in counts:
        n[r["secret"]][r["step"]] = r["count"]
    ratios = []
    for first in range(0, CODES ** 2, CODES):
        rows = [n[label][first:first + CODES] for label in (True, False)]
        random, ordinary = (sum(row) + smoothing * CODES for row in rows)
        ratios += [log((a + smoothing) / random) - log((b + smoothing) / ordinary) for a, b in zip(*rows)]
    return ratios


def randomness(value: str | Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio a character; 0 for a token of one character."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    return F.transform(F.array(_steps(value)), lambda steps: F.when(F.size(steps) > 0, F.aggregate(
        steps, F.lit(0.0), lambda total, step: total + F.get(table, step)) / F.size(steps)).otherwise(0.0))[0]


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, columns: Sequence[str] = ("doc_id",),
                 least: float = 1.0) -> DataFrame:
    """``columns`` of every document and ``secrets``: start, kind and end of each, by start, in code points.

    ``docs`` needs text; null and empty texts have no secrets, repeated rows are scanned each by
    itself, and an empty table gives an empty result.  Of ``columns``, one named ``secrets`` is
    replaced.  Kinds are those of ``PATTERNS``, whose matches of one kind never overlap, and ``random``
    for tokens that lie outside them and score ``least`` or more.

    ``samples`` (value, secret) labels strings to learn from.  Without it the documents provide
    them: what has a known form is random, other long tokens are ordinary.
    """
    columns = [c for c in columns if c != "secrets"]
    found = materialize(known_forms(docs, columns), "secret-candidates")
    if samples is None:
        value = F.when(F.col("s.kind") == "assign", F.regexp_extract("s.value", ASSIGN, 1)).otherwise(F.col("s.value"))
        samples = found.select(F.explode("known").alias("s")).select(value.alias("value"), F.lit(True).alias("secret")).union(
            found.select(F.explode("tokens").alias("s")).select("s.value", F.lit(False)))
    ratios = learn_characters(samples)
    random = _named(F.filter("tokens", lambda t: randomness(t["value"], ratios) >= least), len(PATTERNS), RANDOM)
    every = F.array_sort(F.concat("known", random))
    return found.select("row.*", F.transform(every, lambda s: F.struct(s["start"], s["kind"], s["end"])).alias("secrets"))
