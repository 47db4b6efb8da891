"""The arrivals star on small made-up records and demographics."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starforge.jobs import arrivals as jobs
from starforge.operators.quality import CheckFailed, enforce
from starforge.plans import analytics, arrivals

DEMO = ("city string, state string, median_age double, male_population bigint, "
        "female_population bigint, total_population bigint, number_of_veterans bigint, "
        "foreign_born bigint, average_household_size double, state_code string, race string, "
        "count bigint")
RECORDS = "cicid double, i94addr string, i94port string, arrdate double, visatype string, occup string"


def _demo_row(city, state, median, race="Asian", count=10, total=100, hh=2.5):
    return (city, state, median, 40, 60, total, 5, 20, hh, "ST", race, count)


def test_dedup_runs_before_dropping_incomplete_rows(spark):
    # The kept copy of Here/Asian is incomplete, so the key disappears.
    rows = [_demo_row("Here", "Zed", None), _demo_row("Here", "Alpha", 31.0),
            _demo_row("There", "Alpha", 40.0), _demo_row("There", "Alpha", 40.0)]
    cleaned = arrivals.clean_demographics(spark.createDataFrame(rows, DEMO))
    assert [r.city for r in cleaned.collect()] == ["There"]


def test_sparse_columns_dropped_then_one_row_per_id(spark):
    rows = [(1.0, "NY", "NYC", 20545.0, "B2", None), (1.0, "NY", "NYC", 20545.0, "B2", None),
            (2.0, None, "LOS", 0.0, None, None), (None, "CA", "SFR", 20546.0, "F1", "x"),
            (float("nan"), "CA", "SFR", 20546.0, "F1", None)]
    records = spark.createDataFrame(rows, RECORDS)
    cleaned = arrivals.clean_arrivals(records, min_rows=4, threshold=0.7)
    assert "occup" not in cleaned.columns
    assert sorted(r.cicid for r in cleaned.collect()) == [1.0, 2.0]
    with pytest.raises(CheckFailed):
        arrivals.clean_arrivals(records, min_rows=5)


def test_null_visa_type_gets_a_row_but_the_fact_gets_no_id(spark):
    rows = [(1.0, "NY", "NYC", 20545.0, "B2", None), (2.0, "ZZ", "LOS", 0.0, None, None),
            (3.0, "ny", "XXX", 20574.0, "B2", None)]
    cleaned = arrivals.clean_arrivals(spark.createDataFrame(rows, RECORDS))
    visa = arrivals.dim_visa_type(cleaned)
    assert sorted((r.visa_type or "", r.visa_type_id) for r in visa.collect()) == [("", 0), ("B2", 1)]
    fact = {r.id: r for r in arrivals.fact_arrivals(cleaned, visa).collect()}
    assert fact[2.0].visa_type_id is None and fact[1.0].visa_type_id == 1
    assert fact[1.0].arr_date == dt.date(2016, 4, 1) and fact[2.0].arr_date is None
    dates = {r.arrdate: r for r in arrivals.dim_arrival_date(cleaned).collect()}
    assert dates[20574.0].arr_weekday == 7 and dates[0.0].arr_date is None
    ports = spark.createDataFrame([("NYC", "NEW YORK", " NY"), ("LOS", "LA", None)],
                                  "port_code string, city string, state string")
    demo = arrivals.dim_demographics(arrivals.clean_demographics(
        spark.createDataFrame([_demo_row("Here", "New York", 30.0)], DEMO)))
    rows = enforce(arrivals.arrivals_quality_checks(
        arrivals.fact_arrivals(cleaned, visa), arrivals.dim_port(ports),
        arrivals.dim_arrival_date(cleaned), visa, demo), strict=False)
    checks = {r.check: r.passed for r in rows}
    assert checks["visa_type_null"] is False and checks["fact_id_null"] is True
    assert checks["arr_date_null"] is False
    with pytest.raises(CheckFailed, match="arr_date_null"):
        enforce(arrivals.arrivals_quality_checks(
            arrivals.fact_arrivals(cleaned, visa), arrivals.dim_port(ports),
            arrivals.dim_arrival_date(cleaned), visa, demo), strict=True)


def test_trimmed_ports_strip_unicode_spaces(spark):
    # Made-up port rows with a no-break space, a trailing space and an empty state.
    ports = spark.createDataFrame([("ABC ", "TOWN", " WA "), ("ABC", "TOWN", "WA"),
                                   ("DEF", "CITY", " ")], "port_code string, city string, state string")
    assert sorted(map(tuple, arrivals.dim_port_trimmed(ports).collect()), key=str) == [
        ("ABC", "TOWN", "WA"), ("DEF", "CITY", None)]
    assert arrivals.dim_port(ports).count() == 3


def test_decoding_labels_and_other_states(spark):
    fact = spark.createDataFrame(
        [(1.0, 438.0, 438.0, "NYC", 1.0, "NY", 2.0), (2.0, None, float("nan"), "QQQ", 9.0, "99", 3.0),
         (3.0, 111.0, 438.0, None, None, None, None)],
        "id double, birth_country_code double, residence_code double, port_code string, "
        "arr_mode double, state string, visa_code double")
    labels = spark.createDataFrame(
        [("country", "438", " AUSTRALIA "), ("port", "NYC", "NEW YORK, NY   "), ("mode", "1", "Air"),
         ("state", "NY", "NEW YORK"), ("visa", "2", "Pleasure")], "code_set string, code string, label string")
    got = {r.id: r for r in analytics.decode_arrivals(fact, labels).collect()}
    assert tuple(got[1.0])[1:] == ("AUSTRALIA", "AUSTRALIA", "NEW YORK, NY", "Air", "NEW YORK", "Pleasure")
    assert got[2.0].state_name == "other" and got[2.0].birth_country is None and got[2.0].port is None
    assert got[3.0].state_name is None and got[3.0].residence_country == "AUSTRALIA"


def test_state_rollup_counts_each_city_once(spark):
    demo = spark.createDataFrame([_demo_row("A", "S", 30.0, race="x", total=100),
                                  _demo_row("A", "S", 30.0, race="y", total=100),
                                  _demo_row("B", "S", 30.0, race="x", total=50, hh=3.5)], DEMO)
    fact = spark.createDataFrame([("ST",), ("ST",), ("XX",), (None,)], "state string")
    got = {r.state: r for r in analytics.arrivals_by_state(fact, demo).collect()}
    assert (got["ST"].arrivals, got["ST"].cities, got["ST"].total_population) == (2, 2, 150)
    assert got["ST"].average_household_size == pytest.approx(3.0)
    assert (got["XX"].cities, got["XX"].total_population) == (0, None)
    corr = {r.measure: r for r in analytics.arrival_correlations(
        analytics.arrivals_by_state(fact, demo)).collect()}
    assert corr["total_population"].n_states == 1 and corr["total_population"].correlation is None


def test_cleaning_reports_sizes_before_and_after(spark, data_dir, scratch):
    from starforge.sinks.versions import read_latest
    cleaned = jobs.clean_arrivals(spark, str(data_dir / "sf0.001"), min_rows=100, out=scratch)
    report = read_latest(spark, f"{scratch}/report").first()
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "immigration_records.parquet"))
    assert (report.rows_before, report.columns_before) == (raw.count(), len(raw.columns))
    assert (report.rows_after, report.columns_after) == (cleaned.count(), len(cleaned.columns))


def test_a_truncated_delivery_is_refused_by_default(spark, data_dir, scratch):
    for job in (jobs.clean_arrivals, jobs.arrivals_star_load):
        with pytest.raises(CheckFailed, match="min_rows"):
            job(spark, str(data_dir / "sf0.001"), out=scratch)
    assert not os.listdir(scratch)
