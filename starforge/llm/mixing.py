"""Mix sources to target weights by temperature.

Each source's share of the corpus tokens is raised to an exponent between 0
(all sources equal) and 1 (the corpus as it is).  The exponent is found by
narrowing an interval until the mix reaches a target entropy, unless that would
repeat some source more often than allowed.  The weights are then realised in
blocks: a source's documents are dealt into a fixed number of blocks, each pass
over the source takes its blocks in a new random order, and the last pass stops
where the source's token budget is spent.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.relational import bounded_broadcast
from starforge.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 1024
SECTIONS = 64
PASSES = 4


@dataclass(frozen=True)
class Mixture:
    """The exponent found and the blocks chosen: source, block, pass_no, position, weight."""

    exponent: float
    blocks: DataFrame


def text_tokens(text: str = "text") -> Column:
    """Words of a text plus one end mark, so that empty and null texts count too."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long") + 1


def block_of(blocks: int = BLOCKS) -> Column:
    """The block of its source that a document belongs to, from its id alone."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")


def _measure(totals: DataFrame, all_tokens: float, largest: float, exponents: list[float]) -> dict:
    """Entropy and highest repetition of the mix at each exponent, in one pass."""
    share = F.col("tokens") / F.lit(all_tokens)
    raised = F.pow("share", "exponent")
    rows = (totals.select(share.alias("share"),
                          F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
            .groupBy("exponent")
            .agg(F.sum(raised).alias("z"), F.sum(raised * F.log("share")).alias("s"),
                 F.max(F.pow(F.lit(largest / all_tokens) / F.col("share"),
                             1 - F.col("exponent"))).alias("repeats"))
            .collect())
    return {r["exponent"]: (math.log(r["z"]) - r["exponent"] * r["s"] / r["z"], r["repeats"])
            for r in rows}


def find_exponent(totals: DataFrame, entropy_share: float, max_repeats: float) -> float:
    """The exponent nearest 1 that reaches the entropy target within the repetition limit.

    ``totals`` holds one row per source with its tokens.  Entropy and repetition
    both fall as the exponent grows, so an interval that holds the answer can be
    cut into sections again and again; each round is one small Spark job and
    returns ``SECTIONS`` numbers, however many sources there are.  The limit on
    repetition wins over the entropy target.
    """
    whole = totals.agg(F.sum("tokens"), F.max("tokens"), F.count(F.lit(1))).first()
    all_tokens, largest, n = float(whole[0] or 1), float(whole[1] or 1), whole[2]
    if n < 2:
        return 1.0
    target = entropy_share * math.log(n)
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        steps = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        found = _measure(totals, all_tokens, largest, steps)
        wants_less = [found[a][0] < target and found[a][1] <= max_repeats for a in steps]
        # The steps that still want a smaller exponent form the upper end.
        first = next((i for i in range(len(steps)) if all(wants_less[i:])), None)
        if first == 0:
            return low
        if first is None:
            low_enough = [a for a in steps if found[a][1] <= max_repeats and found[a][0] >= target]
            return max(low_enough, default=high)
        low, high = steps[first - 1], steps[first]
    return high


def plan_mixture(docs: DataFrame, entropy_share: float = 0.98, max_repeats: float = 1.5,
                 budget: int | None = None, seed: int = 17, blocks: int = BLOCKS) -> Mixture:
    """Choose the blocks of each source that make up the mix.

    ``entropy_share`` is the target entropy as a share of the highest possible
    one.  ``budget`` is the number of tokens wanted; by default the largest source
    is used exactly once, so every document appears at least once and none more
    than ``max_repeats`` times, rounded up.  The budget of a source is met to
    within one block, 1/``blocks`` of the source where its documents are many.

    The table of blocks has at most ``blocks`` rows per source and pass, however
    many documents there are.  ``position`` runs from 0 to 1 for every source, so
    documents read in its order show the target weights all along.
    """
    sized = docs.select("source", block_of(blocks).alias("block"), text_tokens().alias("tokens"))
    dealt = materialize(sized.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")),
                        "mixing-blocks")
    totals = dealt.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = find_exponent(totals, entropy_share, max_repeats)
    raised = totals.agg(F.sum("tokens").alias("all"), F.max("tokens").alias("largest"),
                        F.sum(F.pow(F.col("tokens").cast("double"), F.lit(exponent))).alias("z")).first()
    if not raised["all"]:
        return Mixture(exponent, dealt.select(
            "source", "block", F.lit(0).alias("pass_no"), F.lit(0.0).alias("position"),
            F.lit(0.0).alias("weight")))
    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent)) / F.lit(raised["z"])
    wanted = budget or raised["largest"] / (raised["largest"] ** exponent / raised["z"])
    quotas = totals.select(
        F.col("source").alias("of"), F.col("tokens").alias("whole"), weight.alias("weight"),
        (weight * F.lit(float(wanted)) / F.col("tokens")).alias("repeats"))
    order = Window.partitionBy("source", "pass_no").orderBy(
        F.xxhash64(F.lit(seed), "source", "pass_no", "block"), "block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A hair above a whole number of passes is rounding, not another pass.
    passes = F.ceil(F.col("repeats") - F.lit(1e-9)).cast("int")
    progress = F.col("pass_no") + (F.col("before") + F.col("tokens") / 2) / F.col("whole")
    chosen = (dealt.join(quotas, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("pass_no", F.explode(F.sequence(F.lit(0), passes - 1)))
              .withColumn("before", before)
              .where((F.col("pass_no") < passes - 1) | (progress <= F.col("repeats"))
                     | (F.abs(F.col("repeats") - passes) < 1e-9))
              .select("source", "block", "pass_no", (progress / F.col("repeats")).alias("position"),
                      "weight"))
    return Mixture(exponent, materialize(chosen, "mixing-plan"))


def mix_sources(docs: DataFrame, entropy_share: float = 0.98, max_repeats: float = 1.5,
                budget: int | None = None, seed: int = 17, columns: list[str] | None = None) -> DataFrame:
    """The mixed corpus: every chosen document, once per pass over its source.

    ``docs`` needs doc_id, text and source; ``columns`` names those to return
    (default: all).  ``mix_pass``, ``mix_position`` and ``mix_weight`` are added, in
    place of columns of these names.  A null source is a source of its own; null
    and empty texts weigh one token; rows without an id share one block; repeated
    rows stay together; an empty table gives an empty mix.

    The plan joins on source and block.  A source holding a third of the corpus is
    therefore spread over a thousand join keys.
    """
    own = ["mix_pass", "mix_position", "mix_weight"]
    keep = [c for c in (columns or docs.columns) if c not in own]
    plan = plan_mixture(docs, entropy_share, max_repeats, budget, seed).blocks.select(
        F.col("source").alias("__source"), F.col("block").alias("__block"),
        F.col("pass_no").alias("mix_pass"), F.col("position").alias("mix_position"),
        F.col("weight").alias("mix_weight"))
    rows = docs.select(*keep, F.col("source").alias("__of"), block_of().alias("__in"))
    on = F.col("__of").eqNullSafe(F.col("__source")) & (F.col("__in") == F.col("__block"))
    return rows.join(bounded_broadcast(plan, 200_000), on).select(*keep, *own)
