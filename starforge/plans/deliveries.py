"""An arrivals star that grows by monthly deliveries instead of being rebuilt.

The fact is stored by year and month, and a delivery writes only the months it brings.  Ids of
visa types and arrival dates never change: values not seen before get the next free ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import arrivals as arr
from starforge.session import materialize
from starforge.sinks.versions import BATCH, SNAPSHOT, committed, read_batches, read_newest_partitions
from starforge.sinks.writers import load_append, write_partitioned


def _extend(values: DataFrame, table: str, build: Callable[[DataFrame], DataFrame], key: str,
            id_column: str) -> DataFrame:
    """Append rows for values that the stored dimension lacks; returns the whole dimension."""
    spark, (column,) = values.sparkSession, values.columns
    if not committed(spark, table, BATCH):
        load_append(table, build(values))
        return read_batches(spark, table)
    stored = read_batches(spark, table)
    known = stored.select(F.col(key).alias("__known"))
    fresh = materialize(build(values.join(known, F.col(column).eqNullSafe(F.col("__known")), "left_anti")), "new-keys")
    if not fresh.isEmpty():
        last = stored.agg(F.max(id_column)).first()[0]
        first = fresh.agg(F.min(id_column)).first()[0]
        moved = (F.col(id_column) + F.lit(last + 1 - first)).cast(fresh.schema[id_column].dataType)
        load_append(table, fresh.withColumn(id_column, moved))
    return read_batches(spark, table)


def read_fact(spark: SparkSession, out: str) -> DataFrame:
    """The stored fact: of each month, the rows of its latest delivery."""
    return read_newest_partitions(spark, f"{out}/fact_arrivals", depth=2)


def deliver_arrivals(records: DataFrame, out: str, threshold: float = 0.7) -> None:
    """Clean the records of one or more months and put those months into the star under ``out``.

    A month delivered again replaces itself.  A record id found in several months belongs to the
    earliest, so months have to come in order: stored months later than a delivered one must be
    delivered with it, or the delivery is refused.  So is one with a record that lacks its year or
    month.  A delivery without records changes nothing.
    """
    spark = records.sparkSession
    months = {(r[0], r[1]) for r in records.select("i94yr", "i94mon").distinct().collect()}
    if not months:
        return
    if any(part is None or part != part for month in months for part in month):
        raise ValueError("some records have no year or month (i94yr, i94mon)")
    cleaned = arr.clean_arrivals(records, threshold=threshold, order=["i94yr", "i94mon"])
    if committed(spark, f"{out}/fact_arrivals", SNAPSHOT):
        stored, first = read_fact(spark, out), min(months)
        known = {(r[0], r[1]) for r in stored.select("year", "month").distinct().collect()}
        if later := {m for m in known if m > first} - months:
            raise ValueError(f"deliver these later months too: {sorted(later)}")
        earlier = (F.col("year") < first[0]) | ((F.col("year") == first[0]) & (F.col("month") < first[1]))
        cleaned = cleaned.join(stored.where(earlier).select(F.col("id").alias("cicid")), "cicid", "left_anti")
    cleaned = materialize(cleaned, "delivered-arrivals")
    visa = _extend(cleaned.select("visatype").distinct(), f"{out}/dim_visa_type", arr.dim_visa_type,
                   "visa_type", "visa_type_id")
    _extend(cleaned.select("arrdate").distinct(), f"{out}/dim_arrival_date", arr.dim_arrival_date, "arrdate", "id")
    fact = arr.fact_arrivals(cleaned, visa)
    path = write_partitioned(fact, f"{out}/fact_arrivals", ["year", "month"])
    # A month left without rows makes no folder, and its earlier delivery would stay current.
    filled = {(r[0], r[1]) for r in cleaned.select("i94yr", "i94mon").distinct().collect()}
    for year, month in months - filled:
        fact.drop("year", "month").limit(0).write.parquet(f"{path}/year={year}/month={month}")


def delivered_months(spark: SparkSession, out: str) -> DataFrame:
    """Fact rows per stored month, and how many of them lack their visa type or arrival date."""
    counts = read_fact(spark, out).groupBy("year", "month", "visa_type_id", "arrdate").agg(F.count(F.lit(1)).alias("n"))
    visa = read_batches(spark, f"{out}/dim_visa_type").select("visa_type_id", F.lit(True).alias("has_visa"))
    dates = read_batches(spark, f"{out}/dim_arrival_date").select("arrdate", F.lit(True).alias("has_date"))
    linked = counts.join(visa, "visa_type_id", "left").join(dates, "arrdate", "left")
    missing = F.col("has_visa").isNull() | F.col("has_date").isNull()
    return linked.groupBy("year", "month").agg(
        F.sum("n").alias("arrivals"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("unlinked"))
