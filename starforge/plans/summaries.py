"""Distinct values over time from small monthly summaries instead of all records.

Each month of a table is summed up once: a HyperLogLog sketch per column, and whether NULL or NaN
occurs.  Sketches merge, so counts over any choice of months need the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.profile import is_float_column
from starforge.sinks.versions import read_newest_partitions
from starforge.sinks.writers import write_partitioned

MONTH = ["year", "month"]
# A sketch of 2 ** 12 registers takes 4 kB at most and is off by 1.6 % on average.
REGISTERS_LOG2 = 12


def summarise_months(records: DataFrame, out: str, year: str, month: str) -> None:
    """Store a summary of every month and column of ``records``, replacing those of the same months.

    ``year`` and ``month`` name the columns that hold them; records without either are left out.
    All columns are summed up in one pass, and only sketches are shuffled.
    """
    present = lambda c: F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    nan = lambda c: F.isnan(F.col(f"`{c}`")) if is_float_column(records, c) else F.lit(False)
    value = lambda c: F.when(~nan(c) & F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`")))
    sums = [F.struct(F.lit(c).alias("column_name"),
                     F.hll_sketch_agg(value(c), F.lit(REGISTERS_LOG2)).alias("sketch"),
                     F.max(F.col(f"`{c}`").isNull()).cast("int").alias("has_null"),
                     F.max(F.coalesce(nan(c), F.lit(False))).cast("int").alias("has_nan")) for c in records.columns]
    monthly = (records.where(present(year) & present(month))
               .groupBy(F.col(year).cast("int").alias("year"), F.col(month).cast("int").alias("month"))
               .agg(F.array(*sums).alias("columns")))
    write_partitioned(monthly.select(*MONTH, F.inline("columns")), f"{out}/column_summaries", MONTH)


def distinct_to_date(spark: SparkSession, out: str) -> DataFrame:
    """Distinct values of each column from the first stored month up to every month.

    NULL counts as one value when present, and NaN as one more.
    """
    stored = read_newest_partitions(spark, f"{out}/column_summaries", depth=len(MONTH))
    so_far = Window.partitionBy("column_name").orderBy(*MONTH).rowsBetween(Window.unboundedPreceding, 0)
    distinct = (F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far))
                + F.max("has_null").over(so_far) + F.max("has_nan").over(so_far))
    return stored.select(*(F.col(c).cast("double").alias(c) for c in MONTH), "column_name",
                         distinct.cast("long").alias("approx_distinct"))
