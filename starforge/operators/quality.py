"""Data-quality checks.

A check is one row of (check, expected, actual, passed).  Checks over the same
tables are unioned so they run as one job, and only their few result rows
come back to the driver.  With ``strict`` a failure raises ``ValueError``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.profile import count_distinct_values

CHECK_SCHEMA = "check string, expected bigint, actual bigint, passed boolean"


class CheckFailed(ValueError):
    """A data-quality check did not pass; names the check, its expected and its actual value."""

    def __init__(self, check: str, expected: int, actual: int | None):
        got = "no row or value" if actual is None else actual
        super().__init__(f"check {check} failed: expected {expected}, got {got}")
        self.check, self.expected, self.actual = check, expected, actual


def _check_row(df: DataFrame, name: str, expected: Column, actual: Column,
               passed_when: str = "equal") -> DataFrame:
    row = df.agg(expected.cast("long").alias("expected"), actual.cast("long").alias("actual"))
    if passed_when == "equal":
        passed = F.col("actual") == F.col("expected")
    else:
        passed = F.col("actual") <= F.col("expected")
    return row.select(F.lit(name).alias("check"), "expected", "actual",
                      F.coalesce(passed, F.lit(False)).alias("passed"))


def null_count_check(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Rows where ``column`` is NULL; expected 0."""
    return _check_row(df, name or column, F.lit(0), F.count_if(F.col(column).isNull()))


def check_not_null(df: DataFrame, columns: Sequence[str], table: str | None = None) -> DataFrame:
    """One check row per column: NULL count, expected 0, in a single pass."""
    prefix = f"{table}." if table else ""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(f"__n{i}")
                      for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(f"{prefix}{c}").alias("check"), F.lit(0).cast("long").alias("expected"),
                     F.col(f"__n{i}").alias("actual"), (F.col(f"__n{i}") == 0).alias("passed"))
            for i, c in enumerate(columns)]
    return counts.select(F.inline(F.array(*rows)))


def check_min_rows(df: DataFrame, more_than: int) -> int:
    """Fail unless ``df`` has strictly more than ``more_than`` rows; returns the count."""
    n = df.count()
    if n <= more_than:
        raise CheckFailed("min_rows", more_than, n)
    return n


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur in more than one row, with their row counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .where(F.col("rows") > 1))


def orphan_counts(fact: DataFrame, column: str, dim: DataFrame, dim_column: str,
                  name: str) -> DataFrame:
    """(fk, orphan_rows, orphan_values): non-NULL fact values with no parent row.

    The fact is first reduced to one row per value, so the anti join moves
    distinct values only, however skewed the fact is.
    """
    per_value = (fact.where(F.col(column).isNotNull())
                 .groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("__n")))
    parents = dim.select(F.col(dim_column).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    orphans = per_value.join(parents, "__v", "left_anti")
    return orphans.agg(F.lit(name).alias("fk"),
                       F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("orphan_rows"),
                       F.count(F.lit(1)).cast("long").alias("orphan_values"))


def check_foreign_key(fact: DataFrame, dim: DataFrame, on: str,
                      dim_on: str | None = None) -> DataFrame:
    """Check row: non-NULL fact values with no parent; expected 0."""
    counts = orphan_counts(fact, on, dim, dim_on or on, on)
    return counts.select(F.concat(F.lit("foreign_key:"), F.col("fk")).alias("check"),
                         F.lit(0).cast("long").alias("expected"),
                         F.col("orphan_rows").alias("actual"),
                         (F.col("orphan_rows") == 0).alias("passed"))


def _distinct_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.agg(count_distinct_values(df, columns).cast("long").alias("n"))


def check_cardinality_equal(fact: DataFrame, column: str, dim: DataFrame,
                            name: str | None = None) -> DataFrame:
    """Distinct fact values (NULL as one) equal the dimension's distinct rows."""
    return _cardinality(fact, column, dim, name or f"{column}_cardinality", "equal")


def check_cardinality_covered(fact: DataFrame, column: str, dim: DataFrame,
                              name: str | None = None) -> DataFrame:
    """Distinct fact values (NULL as one) do not exceed the dimension's distinct rows."""
    return _cardinality(fact, column, dim, name or f"{column}_coverage", "at_most")


def _cardinality(fact: DataFrame, column: str, dim: DataFrame, name: str, rule: str) -> DataFrame:
    actual = _distinct_count(fact, [column]).select(
        F.col("n").alias("actual"), F.lit(None).cast("long").alias("expected"))
    expected = _distinct_count(dim, dim.columns).select(
        F.lit(None).cast("long").alias("actual"), F.col("n").alias("expected"))
    both = actual.unionByName(expected).agg(F.max("expected").alias("expected"),
                                            F.max("actual").alias("actual"))
    passed = (F.col("actual") == F.col("expected")) if rule == "equal" else (
        F.col("actual") <= F.col("expected"))
    return both.select(F.lit(name).alias("check"), "expected", "actual", passed.alias("passed"))


def check_tables(tables: Mapping[str, DataFrame], nulls: Mapping[str, tuple[str, str]],
                 cardinality: Mapping[str, tuple[str, str, str, str]]) -> DataFrame:
    """Many checks over several tables, each table read once, as check rows.

    ``nulls`` names (table, column) pairs that may not hold a NULL.  ``cardinality`` names
    (table, column, rule, dimension): the column's distinct values, NULL as one, must be ``equal`` to the
    dimension's distinct rows or ``at_most`` as many.
    """
    measures: dict[str, dict[str, Column]] = {}

    def measure(table: str, name: str, value: Column) -> Column:
        measures.setdefault(table, {})[f"{table}.{name}"] = value.cast("long")
        return F.col(f"`{table}.{name}`")

    rows = [(name, F.lit(0).cast("long"), measure(table, f"{column}:nulls", F.count_if(F.col(column).isNull())), "equal")
            for name, (table, column) in nulls.items()]
    rows += [(name, measure(dim, "rows", count_distinct_values(tables[dim], tables[dim].columns)),
              measure(table, f"{column}:values", count_distinct_values(tables[table], [column])), rule)
             for name, (table, column, rule, dim) in cardinality.items()]
    counted = reduce(lambda a, b: a.unionByName(b), (
        tables[t].agg(*(v.alias(m) for m, v in found.items())).select(F.inline(F.array(*(
            F.struct(F.lit(m).alias("measure"), F.col(f"`{m}`").alias("value")) for m in found))))
        for t, found in measures.items()))
    one = counted.agg(*(F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m)
                        for found in measures.values() for m in found))
    return one.select(F.inline(F.array(*(F.struct(
        F.lit(name).alias("check"), expected.alias("expected"), actual.alias("actual"),
        (actual == expected if rule == "equal" else actual <= expected).alias("passed"))
        for name, expected, actual, rule in rows))))


def union_checks(*checks: DataFrame) -> DataFrame:
    """All check rows as one DataFrame (one job when collected)."""
    return reduce(lambda a, b: a.unionByName(b), checks)


def enforce(checks: DataFrame, strict: bool = True) -> list:
    """Collect the (few) check rows; with ``strict`` raise on the first failure."""
    rows = checks.collect()
    if strict:
        for r in rows:
            if not r["passed"]:
                raise CheckFailed(r["check"], r["expected"], r["actual"])
    return rows


def run_checks(spark: SparkSession, checks: Sequence[tuple[str, str, int]],
               strict: bool = True) -> DataFrame:
    """Run (name, SQL query, expected number) checks in order, up to the first failure.

    A check passes if the first value of its query's result equals the expected number; a result
    without rows fails.  With ``strict`` a failure raises.  Returns one row per check: its number
    from 1, name, expected and actual value, status (``passed``, ``failed`` or ``not run``) and whether
    it passed.
    """
    rows, status = [], "passed"
    for number, (name, sql, expected) in enumerate(checks, 1):
        actual = None
        if status == "passed":
            first = spark.sql(sql).first()
            actual = None if first is None or first[0] is None else int(first[0])
            status = "passed" if first is not None and first[0] == expected else "failed"
            if strict and status == "failed":
                raise CheckFailed(name, expected, actual)
        else:
            status = "not run"
        rows.append((number, name, expected, actual, status, status == "passed"))
    return spark.createDataFrame(
        rows, "check_no int, check string, expected bigint, actual bigint, status string, passed boolean")
