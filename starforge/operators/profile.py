"""Counting, deduplication and column profiles.

Every profile is a single aggregate pass; column-wise results are unpivoted
inside Spark, and only decisions that shape the next plan (which columns to
drop) bring one row of counts back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from starforge.functions.columns import is_missing


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """One row, ``rows``: all rows, or those matching ``where``."""
    agg = F.count_if(where) if where is not None else F.count(F.lit(1))
    return df.agg(agg.cast("long").alias("rows"))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Whole-row distinct over a projection; NULLs compare equal."""
    return (df.select(*[_q(c) for c in columns]) if columns else df).distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
                 keep: str = "first") -> DataFrame:
    """One whole row per key; NULL keys form one group.

    With ``order`` the first (or last) row in that order survives.  Without it
    the survivor is still deterministic (the greatest row), so a cleaned table
    recomputed for a second output keeps the same rows.  This is an aggregate
    with a map-side partial step, so a key holding a third of the rows never
    lands whole in one task.
    """
    ordered = [c for c in (order or []) if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in ordered]
    if not rest and not ordered:
        return df.select(*[_q(k) for k in keys]).distinct()
    packed = F.struct(*[_q(c).alias(c) for c in ordered], *[_q(c).alias(c) for c in rest])
    pick = F.min(packed) if (order and keep == "first") else F.max(packed)
    out = df.groupBy(*[_q(k) for k in keys]).agg(pick.alias("__row"))
    return out.select(*[_q(c) if c in keys else F.col("__row")[c].alias(c) for c in df.columns])


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> Column:
    """Distinct value tuples of ``columns`` with NULL counting as one value."""
    return F.count_distinct(F.struct(*[_q(c) for c in columns]))


def _unpivot(one_row: DataFrame, entries: list[tuple[int, str, dict[str, Column]]]) -> DataFrame:
    structs = [F.struct(F.lit(i).cast("int").alias("ordinal"), F.lit(name).alias("column_name"),
                        *[v.alias(k) for k, v in values.items()])
               for i, name, values in entries]
    return one_row.select(F.inline(F.array(*structs)))


def missing_counts(df: DataFrame) -> DataFrame:
    """(ordinal, column_name, missing, rows) for every column, in one pass.

    Missing is NULL, or NaN in a float or double column; empty text is a value.
    """
    aggs = [F.count_if(is_missing(df, c)).cast("long").alias(f"__m{i}")
            for i, c in enumerate(df.columns)]
    one = df.agg(*aggs, F.count(F.lit(1)).cast("long").alias("__rows"))
    return _unpivot(one, [(i + 1, c, {"missing": F.col(f"__m{i}"), "rows": F.col("__rows")})
                          for i, c in enumerate(df.columns)])


def missing_report(df: DataFrame, above_percent: float) -> DataFrame:
    """(column_name, percent_missing) strictly above ``above_percent``, worst first."""
    counts = missing_counts(df)
    pct = (F.col("missing").cast("double") * 100.0) / F.col("rows").cast("double")
    report = (counts.select("column_name", pct.alias("percent_missing"))
              .where(F.col("percent_missing") > F.lit(float(above_percent))))
    return report.repartition(1).sortWithinPartitions(F.desc("percent_missing"),
                                                      F.asc("column_name"))


def missing_profile(df: DataFrame) -> tuple[int, dict[str, int]]:
    """(row count, missing count per column) from one aggregate pass; one row reaches the driver."""
    aggs = [F.count_if(is_missing(df, c)).cast("long").alias(f"__m{i}")
            for i, c in enumerate(df.columns)]
    row = df.agg(*aggs, F.count(F.lit(1)).cast("long").alias("__rows")).first()
    return row["__rows"], {c: row[f"__m{i}"] for i, c in enumerate(df.columns)}


def sparse_columns(df: DataFrame, threshold: float = 0.7,
                   profile: tuple[int, dict[str, int]] | None = None) -> list[str]:
    """Columns whose missing count is strictly above ``threshold`` times the rows.

    The comparison is exact (63 of 90 is kept at 0.7, 64 of 90 is not).  A
    profile already computed by ``missing_profile`` can be passed in.
    """
    rows, missing = profile or missing_profile(df)
    share = Fraction(str(threshold))
    return [c for c in df.columns if missing[c] * share.denominator > share.numerator * rows]


def drop_sparse_columns(df: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Drop columns whose share of missing values is strictly above ``threshold``."""
    return df.drop(*sparse_columns(df, threshold))


def cleaning_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows and columns before and after cleaning, counted in one job."""
    tagged = (before.select(F.lit(1).alias("b"), F.lit(0).alias("a"))
              .unionByName(after.select(F.lit(0).alias("b"), F.lit(1).alias("a"))))
    return tagged.agg(
        F.sum("b").cast("long").alias("rows_before"),
        F.sum("a").cast("long").alias("rows_after"),
        F.lit(len(before.columns)).cast("long").alias("columns_before"),
        F.lit(len(after.columns)).cast("long").alias("columns_after"),
    )


def describe_columns(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, ordinal, column_name, data_type) of a dataset, type names in lower case."""
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString().lower())
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string")


def distinct_value_counts(df: DataFrame, approximate: bool = False,
                          rsd: float = 0.03) -> DataFrame:
    """(ordinal, column_name, distinct_values) for every column, in one pass.

    NULL counts as one value when present and NaN, in a float column, as one
    more.  The exact form shares one expanded aggregation across all columns;
    the approximate form uses HyperLogLog++ sketches with relative error ``rsd``.
    """
    entries = []
    aggs = []
    for i, c in enumerate(df.columns):
        counted = F.approx_count_distinct(_q(c), rsd) if approximate else F.count_distinct(_q(c))
        aggs.append(counted.cast("long").alias(f"__d{i}"))
        aggs.append(F.max(F.when(_q(c).isNull(), 1).otherwise(0)).alias(f"__n{i}"))
        entries.append((i + 1, c, {"distinct_values": (F.col(f"__d{i}") + F.col(f"__n{i}")).cast("long")}))
    one = df.agg(*aggs)
    return _unpivot(one, entries)


def duplicate_keys(df: DataFrame, keys: Sequence[str],
                   key_filter: Column | None = None) -> DataFrame:
    """Keys found in more than one row: ``rows`` and ``versions`` (distinct whole rows).

    NULLs compare equal and so do NaNs.  Only the key columns are shuffled to
    find repeated keys; the whole rows of those keys alone (usually a small
    share) are then semi-joined back and counted per distinct row.
    """
    src = df.where(key_filter) if key_filter is not None else df
    repeated = (src.groupBy(*[_q(k) for k in keys]).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select(*[_q(k).alias(f"__k{i}") for i, k in enumerate(keys)]))
    cond = None
    for i, k in enumerate(keys):
        term = src[f"`{k}`"].eqNullSafe(repeated[f"__k{i}"])
        cond = term if cond is None else cond & term
    rows = src.join(repeated, cond, "left_semi")
    per_row = rows.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return (per_row.groupBy(*[_q(k) for k in keys])
            .agg(F.sum("__n").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("versions")))


def is_float_column(df: DataFrame, name: str) -> bool:
    """Whether a column holds floating-point values (and so may hold NaN)."""
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))
