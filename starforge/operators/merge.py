"""Key-based merges of a new batch into an existing table.

Parquet has no in-place update, so each merge computes the complete new state
as one aggregate (no join fan-out, partial aggregation absorbs hot keys); the
caller writes it to a new location and switches to it only when complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.profile import dedup_by_key

_SRC = "__src"


def _q(name: str):
    return F.col(f"`{name}`")


def insert_ignore(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Insert incoming keys the target lacks; an existing row never changes.

    Among incoming rows sharing a key the first in ``order`` is inserted.
    Merging the same batch twice changes nothing.
    """
    cols = target.columns
    firsts = dedup_by_key(incoming.select(*cols, *[o for o in order if o not in cols]),
                          keys, order=order, keep="first").select(*cols)
    fresh = firsts.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh)


def upsert_columns(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                   update: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Insert new keys; on an existing key only ``update`` columns take the latest value.

    Other columns keep the first value seen (the target's, else the first
    incoming row in ``order``); update columns take the last incoming row in
    ``order``.  One grouped aggregate does the whole merge.
    """
    cols = target.columns
    keep = [c for c in cols if c not in keys and c not in update]
    tgt = target.select(*cols, F.lit(0).alias(_SRC),
                        *[F.lit(None).cast(incoming.schema[o].dataType).alias(o) for o in order])
    inc = incoming.select(*cols, F.lit(1).alias(_SRC), *[_q(o) for o in order])
    both = tgt.unionByName(inc)
    rank = [F.col(_SRC), *[_q(o) for o in order]]
    first = F.min(F.struct(*rank, *[_q(c) for c in keep])).alias("__first")
    last = F.max(F.struct(*rank, *[_q(c) for c in update])).alias("__last")
    merged = both.groupBy(*keys).agg(first, last)
    return merged.select(*[
        _q(c) if c in keys else
        (F.col("__last")[c] if c in update else F.col("__first")[c]).alias(c)
        for c in cols])


def upsert_rows(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                order: Sequence[str]) -> DataFrame:
    """A key written again replaces the whole row: the last incoming row in ``order`` wins."""
    cols = target.columns
    tgt = target.select(*cols, F.lit(0).alias(_SRC),
                        *[F.lit(None).cast(incoming.schema[o].dataType).alias(o) for o in order])
    inc = incoming.select(*cols, F.lit(1).alias(_SRC), *[_q(o) for o in order])
    both = tgt.unionByName(inc)
    rest = [c for c in cols if c not in keys]
    last = F.max(F.struct(F.col(_SRC), *[_q(o) for o in order], *[_q(c) for c in rest]))
    merged = both.groupBy(*keys).agg(last.alias("__last"))
    return merged.select(*[_q(c) if c in keys else F.col("__last")[c].alias(c) for c in cols])
