"""Operators against brute-force results on small hand-built rows with odd values."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators import merge, profile, quality
from starforge.operators.keys import sequence_key
from starforge.operators.relational import (
    conform,
    drop_incomplete,
    drop_missing_keys,
    join_lookup_first,
    rename_columns,
)


def test_sequence_key_equals_a_global_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), rng.randint(0, 5), i % 3) for i in range(3000)]
    rows += rows[:40]  # identical repeats may swap numbers but keep the multiset
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(5)
    got = sequence_key(df, ["a", "b", "c"], "id", start=1)
    brute = df.withColumn("id", F.row_number().over(Window.orderBy("a", "b", "c")).cast("long"))
    assert sorted(got.collect()) == sorted(brute.collect())
    assert sequence_key(df, ["a", "b", "c"], "id", start=0).agg(F.min("id")).first()[0] == 0


def test_sequence_key_on_nulls_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "v string")
    got = sequence_key(df, [F.asc_nulls_first("v")], "id", start=0).orderBy("id").collect()
    assert [(r.v, r.id) for r in got] == [(None, 0), ("a", 1), ("b", 2)]


def test_dedup_keeps_one_whole_row_per_key(spark):
    df = spark.createDataFrame(
        [(1.0, "x", 1), (1.0, "y", 2), (None, "z", 3), (None, "w", 4), (2.0, "q", 5)],
        "k double, s string, n int")
    got = profile.dedup_by_key(df, ["k"]).collect()
    assert len(got) == 3
    source = {tuple(r) for r in df.collect()}
    assert all(tuple(r) in source for r in got)
    first = profile.dedup_by_key(df, ["k"], order=["n"], keep="first").orderBy("n").collect()
    assert [r.n for r in first] == [1, 3, 5]


def test_missing_counts_treat_nan_only_in_float_columns(spark):
    df = spark.createDataFrame(
        [(float("nan"), "", None), (None, None, "2016-01-01"), (1.0, "a", "2016-01-02")],
        "d double, s string, t string").withColumn("t", F.to_date("t"))
    got = {r.column_name: r.missing for r in profile.missing_counts(df).collect()}
    assert got == {"d": 2, "s": 1, "t": 1}


def test_sparse_column_threshold_is_exact(spark):
    rows = [(None if i < 63 else 1, None if i < 64 else 1) for i in range(90)]
    df = spark.createDataFrame(rows, "keep int, gone int")
    assert profile.drop_sparse_columns(df, 0.7).columns == ["keep"]


def test_distinct_counts_count_null_and_nan_once(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "a"), (float("nan"), None),
                                (None, None), (1.0, "b")], "d double, s string")
    exact = {r.column_name: r.distinct_values for r in profile.distinct_value_counts(df).collect()}
    approx = {r.column_name: r.distinct_values
              for r in profile.distinct_value_counts(df, approximate=True).collect()}
    assert exact == {"d": 3, "s": 3} == approx


def test_duplicate_keys_count_rows_and_versions(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "x"), (None, "x")],
                               "k int, v string")
    got = {r.k: (r.rows, r.versions) for r in profile.duplicate_keys(df, ["k"]).collect()}
    assert got == {1: (3, 2), None: (2, 1)}


def test_cleaning_audit_counts_both_sides(spark):
    before = spark.createDataFrame([(1, 2), (3, None)], "a int, b int")
    after = drop_incomplete(before).drop("b")
    row = profile.cleaning_audit(before, after).first()
    assert tuple(row) == (2, 1, 2, 1)


def test_drop_missing_keys_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "k double")
    assert drop_missing_keys(df, ["k"]).count() == 1


def test_conform_by_position_casts_and_rounds(spark):
    from pyspark.sql.types import DecimalType, IntegerType, StructField, StructType
    df = spark.createDataFrame([(" 7", 152.5), ("", -33.5), ("x", None)], "a string, b double")
    schema = StructType([StructField("n", IntegerType()), StructField("w", DecimalType(18, 0))])
    got = [(r.n, None if r.w is None else int(r.w)) for r in conform(df, schema, "position").collect()]
    assert got == [(7, 153), (None, -34), (None, None)]


def test_rename_ignores_absent_names(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert rename_columns(df, {"a": "b", "zz": "y"}).columns == ["b"]


def test_lookup_first_keeps_one_row_per_event(spark):
    events = spark.createDataFrame([("t", 1.0), ("t", 1.0), ("u", 2.0)], "song string, length double")
    catalog = spark.createDataFrame([("t", 1.0, "S2"), ("t", 1.0, "S1")], "title string, duration double, song_id string")
    got = join_lookup_first(events, catalog, {"song": "title", "length": "duration"},
                            order=["song_id"], take=["song_id"]).collect()
    assert sorted((r.song, r.song_id or "") for r in got) == [("t", "S1"), ("t", "S1"), ("u", "")]


def test_insert_ignore_keeps_existing_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 9, 1), ("b", 2, 2), ("b", 3, 1)], "k string, v int, o int")
    once = merge.insert_ignore(target, batch, ["k"], ["o"])
    twice = merge.insert_ignore(once, batch, ["k"], ["o"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", 1), ("b", 3)]


def test_upsert_columns_updates_only_listed_columns(spark):
    target = spark.createDataFrame([(1, "Ann", "free")], "id int, name string, level string")
    batch = spark.createDataFrame([(1, "Anne", "paid", 5), (2, "Bo", "free", 1), (2, "Bob", "paid", 2)],
                                  "id int, name string, level string, ts int")
    got = sorted(merge.upsert_columns(target, batch, ["id"], ["level"], ["ts"]).collect())
    assert got == [(1, "Ann", "paid"), (2, "Bo", "paid")]


def test_upsert_rows_replaces_whole_rows(spark):
    target = spark.createDataFrame([(1, "old", "x")], "k int, a string, b string")
    batch = spark.createDataFrame([(1, "new", None, 1), (1, "newer", "y", 2)], "k int, a string, b string, o int")
    got = merge.upsert_rows(target, batch, ["k"], ["o"]).collect()
    assert [tuple(r) for r in got] == [(1, "newer", "y")]


def test_checks_fail_on_demand(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "id int, name string")
    rows = quality.enforce(quality.check_not_null(df, ["id", "name"], "t"), strict=False)
    assert {(r.check, r.actual, r.passed) for r in rows} == {("t.id", 0, True), ("t.name", 1, False)}
    with pytest.raises(quality.CheckFailed):
        quality.enforce(quality.check_not_null(df, ["name"]), strict=True)
    with pytest.raises(quality.CheckFailed):
        quality.check_min_rows(df, 2)
    assert quality.check_min_rows(df, 1) == 2


def test_run_checks_fails_on_empty_result_and_mismatch(spark):
    spark.createDataFrame([(1,)], "a int").createOrReplaceTempView("one_row")
    ok = quality.run_checks(spark, [("rows", "SELECT count(*) FROM one_row", 1)]).collect()
    assert ok[0].passed
    with pytest.raises(quality.CheckFailed, match="no row"):
        quality.run_checks(spark, [("empty", "SELECT a FROM one_row WHERE a > 5", 0)])
    with pytest.raises(quality.CheckFailed, match="expected 3"):
        quality.run_checks(spark, [("rows", "SELECT count(*) FROM one_row", 3)])


def test_orphans_and_cardinality(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("z",), (None,)], "k string")
    dim = spark.createDataFrame([("a",), ("b",)], "k string")
    row = quality.orphan_counts(fact, "k", dim, "k", "k").first()
    assert (row.orphan_rows, row.orphan_values) == (1, 1)
    eq = quality.check_cardinality_equal(fact, "k", dim).first()
    assert (eq.actual, eq.expected, eq.passed) == (3, 2, False)
    cov = quality.check_cardinality_covered(dim, "k", fact.where("k is not null").distinct()).first()
    assert cov.passed
    dupes = quality.check_unique(fact, ["k"]).collect()
    assert [(r.k, r.rows) for r in dupes] == [("a", 2)]
