"""Rule-based quality filter whose cut-offs follow the corpus.

Fixed cut-offs fit one language and one kind of source.  Here every language
and source gets its own fences, read from mergeable quantile sketches of the
documents themselves; the documents are then filtered by a join with the fences.
Everything runs as DataFrame functions inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8


@dataclass(frozen=True)
class Fence:
    """How far a measure may lie outside the middle half of its group.

    ``reach`` counts interquartile ranges; ``least`` is the smallest margin, for
    groups whose middle half is a single value.
    """

    measure: str
    reach: float
    least: float
    lower: bool = False


FENCES = (
    Fence("symbols_per_word", reach=6.0, least=0.25),
    Fence("duplicate_line_share", reach=6.0, least=0.5),
    Fence("mean_word_chars", reach=8.0, least=3.0, lower=True),
)


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every text.

    Returns doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words (words inside an 8-word window that occurs at least twice in
    the text) and n_lines (lines holding a word).  A null text counts as empty:
    all its counts are 0.  Windows are compared by 64-bit hash within one text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id", "lang", "source",
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
    )
    n_words = F.size("words")
    windows = F.when(n_words > WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(n_words - WINDOW + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    hashed = split.select(
        "doc_id", "lang", "source", "n_symbols",
        n_words.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Sorting (hash, position) pairs puts equal windows side by side; only texts
    # that repeat a window pay for it.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn("ordered", F.when(repeats, F.array_sort(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    twin = lambda i, step: F.get("ordered", i + step)["h"]
    found = ordered.withColumn("found", F.array_sort(F.transform(
        F.filter("ordered", lambda w, i: (F.coalesce(twin(i, -1) == w["h"], F.lit(False))
                                          | F.coalesce(twin(i, 1) == w["h"], F.lit(False)))),
        lambda w: w["i"]))).drop("ordered")
    covered = F.aggregate(
        F.transform("found", lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get("found", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    return found.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "n_lines")


def base_failed(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """The fixed part of the rules: too short, or mostly repeated passages."""
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))


def fence_table(measures: DataFrame, fences: tuple[Fence, ...] = FENCES,
                min_group: int = 200) -> DataFrame:
    """Lower and upper fence of each measure per language and source.

    One sketch is built per language and source.  Sketches merge, so those of a
    language are combined too, and a source with under ``min_group`` documents in
    a language takes the fences of the whole language.
    """
    keys = ["lang_key", "source_key"]
    per_source = measures.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(f.measure).alias(f.measure) for f in fences])
    per_source = materialize(per_source, "quality-sketches")
    per_lang = per_source.groupBy("lang_key").agg(
        *[F.kll_merge_agg_double(f.measure).alias(f"{f.measure}_lang") for f in fences])

    def bounds(fence: Fence) -> list[Column]:
        sketch = F.when(F.col("n") >= min_group, F.col(fence.measure)).otherwise(
            F.col(f"{fence.measure}_lang"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        margin = F.greatest(fence.reach * (high - low), F.lit(fence.least))
        floor = low - margin if fence.lower else F.lit(float("-inf"))
        return [floor.alias(f"{fence.measure}_min"), (high + margin).alias(f"{fence.measure}_max")]

    return per_source.join(per_lang, "lang_key").select(*keys, *[b for f in fences for b in bounds(f)])


def apply_quality_rules(docs: DataFrame, fences: tuple[Fence, ...] = FENCES,
                        min_words: int = 20, max_repeat_percent: int = 30,
                        min_group: int = 200) -> DataFrame:
    """Measure every document and decide whether it is kept.

    ``docs`` needs doc_id, text, lang and source.  A document is dropped if it
    fails the base rules, or if a measure lies outside the fences of its language
    and source; fences are learned from the documents that pass the base rules.
    Null languages and sources form groups of their own.  Null and empty texts
    fail the base rules.  Repeated rows are judged alike, each on its own row; an
    empty table gives an empty result.
    """
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    measured = materialize(
        text_measures(docs).withColumn("base_failed", base_failed(min_words, max_repeat_percent)),
        "quality-measures",
    ).withColumns({
        "lang_key": F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")),
        "source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "symbols_per_word": per_word("n_symbols"),
        "mean_word_chars": per_word("word_chars"),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    })
    table = fence_table(measured.where(~F.col("base_failed")), fences, min_group)
    inside = F.lit(True)
    for f in fences:
        inside = inside & F.col(f.measure).between(F.col(f"{f.measure}_min"), F.col(f"{f.measure}_max"))
    return measured.join(table, ["lang_key", "source_key"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))
