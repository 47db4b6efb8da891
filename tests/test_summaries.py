"""Distinct counts from monthly summaries against exact counts."""

from __future__ import annotations

import pytest

from starforge.jobs import arrivals
from starforge.plans import summaries


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_to_date_are_within_a_tenth_of_the_exact_ones(spark, data_dir, folder):
    root = data_dir / folder
    frame = spark.read.parquet(str(root / "immigration_records.parquet")).toPandas()
    found = {(r["year"], r["month"], r["column_name"]): r["approx_distinct"]
             for r in arrivals.arrivals_distinct_to_date(spark, str(root)).collect()}
    months = sorted({(y, m) for y, m in zip(frame["i94yr"], frame["i94mon"]) if y == y and m == m})
    assert len(found) == len(months) * len(frame.columns)
    rows = spark.read.parquet(str(root / "immigration_records.parquet")).collect()
    for year, month in months:
        until = [r for r in rows if r["i94yr"] is not None and r["i94mon"] is not None and (r["i94yr"], r["i94mon"]) <= (year, month)
                 and r["i94yr"] == r["i94yr"] and r["i94mon"] == r["i94mon"]]
        for column in frame.columns:
            exact = len({"NaN" if r[column] != r[column] else (r[column],) for r in until})
            assert abs(found[year, month, column] - exact) <= 0.1 * exact, (year, month, column)


def test_a_month_delivered_again_replaces_its_own_summary(spark, scratch):
    def deliver(*rows):
        table = spark.createDataFrame(list(rows), "y double, m double, v double, t string")
        summaries.summarise_months(table, scratch, "y", "m")
        return {(r["month"], r["column_name"]): r["approx_distinct"] for r in summaries.distinct_to_date(spark, scratch).collect()}

    nan = float("nan")
    first = deliver((2016.0, 1.0, 1.0, "a"), (2016.0, 1.0, nan, "a"), (2016.0, 2.0, None, "A"), (2016.0, nan, 7.0, "x"))
    assert (first[1, "v"], first[1, "t"], first[2, "v"], first[2, "t"]) == (2, 1, 3, 2)
    again = deliver((2016.0, 2.0, 1.0, None), (2016.0, 2.0, 1.0, None))
    assert (again[1, "v"], again[1, "t"], again[2, "v"], again[2, "t"]) == (2, 1, 2, 2)
