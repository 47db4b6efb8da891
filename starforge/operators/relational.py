"""Projections, filters, equi-joins, ordering and set operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
)

from starforge.functions.columns import is_missing, try_cast
from starforge.operators.profile import dedup_by_key

# Broadcast a lookup only when it holds at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000


def project(df: DataFrame, columns: Sequence[str | int]) -> DataFrame:
    """Select columns by name or by 0-based position."""
    names = [df.columns[c] if isinstance(c, int) else c for c in columns]
    return df.select(*[F.col(f"`{n}`") for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in bulk; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns."""
    return df.drop(*names)


def conform(df: DataFrame, schema: StructType, by: str = "name") -> DataFrame:
    """Cast to a target schema, matching columns by name or by position.

    Empty text becomes NULL before a cast to a number, a double cast to a
    whole decimal rounds half away from zero, and a value that does not parse
    becomes NULL rather than failing the load.
    """
    if by == "position":
        sources = [F.col(f"`{c}`") for c in df.columns[: len(schema.fields)]]
        source_types = [f.dataType for f in df.schema.fields[: len(schema.fields)]]
    else:
        sources = [F.col(f"`{f.name}`") for f in schema.fields]
        source_types = [df.schema[f.name].dataType for f in schema.fields]
    out = []
    for src, src_type, field in zip(sources, source_types, schema.fields):
        target = field.dataType
        col = src
        numeric = isinstance(target, (IntegralType, DecimalType, DoubleType, FloatType))
        if isinstance(src_type, StringType) and numeric:
            col = F.when(F.trim(col) == "", F.lit(None)).otherwise(F.trim(col))
        if isinstance(target, DecimalType) and target.scale == 0 and isinstance(
                src_type, (DoubleType, FloatType)):
            col = F.round(col, 0)
        if isinstance(src_type, (DoubleType, FloatType)) and not isinstance(
                target, (DoubleType, FloatType, StringType)):
            col = F.when(F.isnan(col), F.lit(None)).otherwise(col)
        out.append(try_cast(col, target.simpleString()).alias(field.name)
                   if target != src_type else col.alias(field.name))
    return df.select(*out)


def filter_plays(events: DataFrame) -> DataFrame:
    """Song plays: rows whose page is exactly 'NextSong'."""
    return events.where(F.col("page") == "NextSong")


def filter_sentinel(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Drop rows holding a placeholder value; NULLs are dropped too."""
    return df.where(F.col(column) != F.lit(sentinel))


def drop_missing_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key is NULL, or NaN in a float column."""
    cond = reduce(lambda a, b: a | b, [is_missing(df, k) for k in keys])
    return df.where(~cond)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any NULL, or NaN in a float column."""
    return drop_missing_keys(df, df.columns)


def lookup_by_key(df: DataFrame, key_values: Mapping[str, object]) -> DataFrame:
    """Rows equal to every given key value (a full key or a partition key)."""
    cond = reduce(lambda a, b: a & b,
                  [F.col(k) == F.lit(v) for k, v in key_values.items()])
    return df.where(cond)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The count is a cheap action on a small lookup.  A larger input is returned
    unmarked, so the join falls back to a shuffle join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


# Catalog sides of at most this many bytes, uncompressed, are broadcast to the fact.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def row_bytes(df: DataFrame) -> Column:
    """Uncompressed bytes of a row: 16 for each column, and the length of every text."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, t in df.dtypes if t == "string"]
    return sum(texts, F.lit(16 * len(df.columns))).cast("long")


def stored_side(df: DataFrame, name: str, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Write the smaller side of a join once; broadcast it if its measured size is within bound.

    The size is summed over the stored rows, uncompressed, so a table that merely
    compresses well is never taken for a small one.  A side that fits is shipped to
    every executor and the fact is joined where it lies, without a shuffle; a larger
    one stays a shuffle join.
    """
    from starforge.session import materialize
    stored = materialize(df, name)
    size = stored.agg(F.sum(row_bytes(stored))).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored


def dedup_few_copies(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """``dedup_by_key`` for tables in which few keys occur twice: the same rows survive.

    Only the keys are shuffled to find the repeated ones; whole rows are compared for these alone.
    All other rows stay where they lie, so a later step reads only the columns it uses.
    Keys must not be NULL.  The repeated keys are stored, so Spark knows their size when it chooses
    the join.
    """
    from starforge.session import materialize
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    repeated = materialize(counted.select(*keys), "repeated-keys")
    copies = dedup_by_key(df.join(repeated, list(keys), "left_semi"), keys, order)
    return df.join(repeated, list(keys), "left_anti").select(*df.columns).unionByName(copies)


def join_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each song with its artist's name (inner join on ``artist_id``)."""
    return songs.join(artists.select("artist_id", "name"), "artist_id")


def join_lookup_first(events: DataFrame, catalog: DataFrame,
                      on: Mapping[str, str], order: Sequence[str],
                      take: Sequence[str]) -> DataFrame:
    """Left join that takes at most one catalog row per event.

    ``on`` maps event columns to catalog columns.  Among catalog rows sharing
    the join key the first in ``order`` wins; its ``take`` columns are added
    and are NULL when nothing matches.  The catalog is reduced to one row per
    key first, so each event keeps exactly one row.
    """
    keys = list(on.values())
    firsts = (catalog.groupBy(*keys)
              .agg(F.min(F.struct(*order, *[c for c in take if c not in order])).alias("__first")))
    renamed = {k: f"__key_{i}" for i, k in enumerate(keys)}
    lookup = firsts.select(*[F.col(k).alias(renamed[k]) for k in keys],
                           *[F.col(f"__first.{c}").alias(c) for c in take])
    cond = reduce(lambda a, b: a & b,
                  [events[e] == lookup[renamed[c]] for e, c in on.items()])
    return events.join(lookup, cond, "left").drop(*renamed.values())


def join_equal(events: DataFrame, catalog: DataFrame, on: Mapping[str, str],
               how: str = "inner") -> DataFrame:
    """Equi-join on exact values; every matching catalog row gives a row."""
    renamed = {c: f"__key_{i}" for i, c in enumerate(on.values())}
    right = catalog.withColumnsRenamed(renamed)
    cond = reduce(lambda a, b: a & b,
                  [events[e] == right[renamed[c]] for e, c in on.items()])
    return events.join(right, cond, how).drop(*renamed.values())


def join_title_artist(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join on song title and artist name; misses drop, several matches repeat."""
    return join_equal(events, catalog, {"song": "title", "artist": "artist_name"})


def join_title(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join on song title alone."""
    return join_equal(events, catalog, {"song": "title"})


def join_title_artist_duration(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join on title, artist name and whole-second duration; misses are kept."""
    left = events.withColumn("__len", try_cast(F.round("length", 0), "decimal(18,0)"))
    right = catalog.withColumn("__dur", try_cast(F.round("duration", 0), "decimal(18,0)"))
    return join_equal(left, right, {"song": "title", "artist": "artist_name",
                                    "__len": "__dur"}, "left").drop("__len", "__dur")


def attach_surrogate(fact: DataFrame, dim: DataFrame, natural: str, surrogate: str,
                     dim_natural: str | None = None) -> DataFrame:
    """Swap a natural key for the dimension's id; a NULL key gets a NULL id.

    The dimension is broadcast when its size is within the checked bound, so
    the fact is not shuffled on a key that may have few, heavy values.
    """
    dim_natural = dim_natural or natural
    lookup = dim.select(F.col(dim_natural).alias("__natural"), F.col(surrogate))
    lookup = bounded_broadcast(lookup)
    return (fact.join(lookup, fact[natural] == lookup["__natural"], "left")
            .drop("__natural").drop(natural))


def preview(df: DataFrame, n: int, order: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; ordered (a top-n per partition, then merged) when given."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def sort_bounded(df: DataFrame, *by: str | Column) -> DataFrame:
    """Order a result known to hold few rows (a top-k, one row per column).

    The rows are gathered into one partition by a shuffle and sorted there,
    which skips the sampling job a range-partitioned sort needs.  Only for
    results whose size is bounded by construction.
    """
    return df.repartition(1).sortWithinPartitions(*by)


def sort_rows(df: DataFrame, by: Sequence[str | Column], ascending: bool = True) -> DataFrame:
    """Order the rows."""
    return df.orderBy(*by, ascending=ascending)


def concat_batches(*dfs: DataFrame) -> DataFrame:
    """All rows of every input, duplicates kept, matched by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
