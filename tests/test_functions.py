"""Scalar functions against golden values, including NULL, NaN and zero inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starforge.functions import (
    calendar_parts,
    datetime_text,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    epoch_seconds_text,
    hash_key,
    parse_int,
    round_whole,
    sas_date,
    utc_date,
)
from starforge.functions.time import WEEKDAY_MONDAY_0, WEEKDAY_SUNDAY_0, WEEKDAY_SUNDAY_1


def test_epoch_millis_keeps_fraction_and_parts(spark):
    row = (spark.createDataFrame([(1543537327796,)], "ts bigint")
           .select(epoch_ms_to_timestamp("ts").alias("t"))
           .select("t", *calendar_parts("t", WEEKDAY_MONDAY_0)).first())
    assert row.t == dt.datetime(2018, 11, 30, 0, 22, 7, 796000)
    assert (row.hour, row.day, row.week, row.month, row.year, row.weekday) == (0, 30, 48, 11, 2018, 4)


def test_weekday_numberings_for_a_sunday(spark):
    t = F.to_timestamp(F.lit("2018-11-25 12:00:00"))
    row = spark.range(1).select(
        calendar_parts(t, WEEKDAY_MONDAY_0)[-1].alias("m0"),
        calendar_parts(t, WEEKDAY_SUNDAY_0)[-1].alias("s0"),
        calendar_parts(t, WEEKDAY_SUNDAY_1)[-1].alias("s1")).first()
    assert (row.m0, row.s0, row.s1) == (6, 0, 1)


def test_friday_in_each_numbering(spark):
    t = F.to_timestamp(F.lit("2018-11-30 00:22:07"))
    row = spark.range(1).select(
        calendar_parts(t, WEEKDAY_MONDAY_0)[-1].alias("m0"),
        calendar_parts(t, WEEKDAY_SUNDAY_0)[-1].alias("s0"),
        calendar_parts(t, WEEKDAY_SUNDAY_1)[-1].alias("s1")).first()
    assert (row.m0, row.s0, row.s1) == (4, 5, 6)


def test_iso_week_keeps_calendar_year(spark):
    parts = calendar_parts(F.to_timestamp(F.lit("2018-12-31 10:00:00")))
    row = spark.range(1).select(*parts).first()
    assert (row.week, row.year) == (1, 2018)


def test_whole_seconds_and_text_forms(spark):
    df = spark.createDataFrame([(1542837407796,), (1542837407000,), (None,)], "ts bigint")
    rows = df.select(epoch_ms_to_second("ts").alias("s"), epoch_seconds_text("ts").alias("e"),
                     datetime_text("ts").alias("d"), utc_date("ts").alias("day")).collect()
    assert rows[0].s == dt.datetime(2018, 11, 21, 21, 56, 47)
    assert rows[0].e == "1542837407"
    assert rows[0].d == "2018-11-21 21:56:47.796000"
    assert rows[1].d == "2018-11-21 21:56:47"
    assert rows[0].day == dt.date(2018, 11, 21)
    assert rows[2].s is None and rows[2].e is None and rows[2].d is None


def test_text_form_ignores_session_zone(spark):
    df = spark.createDataFrame([(1543537327796,)], "ts bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        text = df.select(datetime_text("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert text == "2018-11-30 00:22:07.796000"


def test_sas_dates_with_missing_and_zero(spark):
    df = spark.createDataFrame([(20545.0,), (20574.0,), (0.0,), (None,), (float("nan"),)], "d double")
    got = [r[0] for r in df.select(sas_date("d")).collect()]
    assert got == [dt.date(2016, 4, 1), dt.date(2016, 4, 30), None, None, None]


def test_hash_key_of_session_and_second(spark):
    df = spark.createDataFrame([(818, 1542837407796), (None, 1542837407796)], "s bigint, ts bigint")
    got = [r[0] for r in df.select(hash_key("s", epoch_ms_to_second("ts"))).collect()]
    assert got == ["53a6da35b5fb2e5373d4492a592e11c9", None]


def test_user_ids_parse_or_become_null(spark):
    # Made-up ids for the test: digits, padded digits, empty, text and a fraction.
    df = spark.createDataFrame([("15",), (" 15 ",), ("",), ("abc",), ("1.5",), (None,)], "u string")
    assert [r[0] for r in df.select(parse_int("u")).collect()] == [15, 15, None, None, None, None]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(152.5,), (152.49,), (-33.5,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(round_whole("x")).collect()]
    assert [None if v is None else int(v) for v in got] == [153, 152, -34, None, None]


def test_text_form_in_another_zone(spark):
    df = spark.createDataFrame([(1543537327796,)], "ts bigint")
    assert df.select(datetime_text("ts", "America/New_York")).first()[0] == "2018-11-29 19:22:07.796000"


def test_text_times_agree_with_python_for_any_instant(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    seen = []

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.integers(min_value=-2_000_000_000_000, max_value=4_000_000_000_000),
                    min_size=200, max_size=400))
    def check(values):
        seen.append(values)

    check()
    values = [v for batch in seen for v in batch] + [0, 999, 1000, -1, 1543537327796, 1543537327000]
    df = spark.createDataFrame([(v,) for v in values], "ts bigint")
    rows = df.select("ts", datetime_text("ts").alias("d"), epoch_seconds_text("ts").alias("e"),
                     utc_date("ts").alias("day")).collect()
    epoch = dt.datetime(1970, 1, 1)
    for r in rows:
        when = epoch + dt.timedelta(milliseconds=r.ts)
        text = when.strftime("%Y-%m-%d %H:%M:%S")
        if r.ts % 1000:
            text += f".{r.ts % 1000:03d}000"
        assert r.d == text
        assert r.e == str(r.ts // 1000)
        assert r.day == when.date()
