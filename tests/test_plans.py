"""Physical plans: no Python in the hot path, filters and pruning reach the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.jobs import arrivals, music, serving
from starforge.operators import keys

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")

JOBS = [getattr(m, n) for m in (music, serving, arrivals) for n in dir(m)
        if not n.startswith("_") and callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
        and n not in {"serving_tables_load", "arrivals_star_load", "clean_arrivals"}]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udfs(spark, data_dir, job):
    plan = _plan(job(spark, str(data_dir / "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_play_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(music.plays_by_hour(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<page:string,ts:bigint,userId:string>" in plan


def test_top_played_counts_before_the_catalog_join(spark, data_dir):
    plan = _plan(music.top_played_artists(spark, str(data_dir / "sf0.001")))
    assert "partial_count(1)" in plan and "partial_sum" in plan


def test_numbering_matches_a_global_row_number(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("w"))
    got = keys.sequence_key(df, ["v", "w"], "id", start=1)
    brute = df.withColumn("id", F.row_number().over(Window.orderBy("v", "w")).cast("long"))
    assert sorted(got.collect()) == sorted(brute.collect())


def test_a_compressible_side_is_not_taken_for_a_small_one(spark):
    from starforge.operators import relational
    same = spark.range(400_000).select(F.lit("x" * 300).alias("title"))
    large = relational.stored_side(same, "compressible-test")
    assert "broadcast" not in large._jdf.queryExecution().analyzed().toString().lower()


def test_catalog_side_is_broadcast_only_under_its_bound(spark, data_dir, monkeypatch):
    from starforge.operators import relational
    catalog = spark.read.parquet(str(data_dir / "sf0.001" / "song_files.parquet")).select("title", "song_id")
    small = relational.stored_side(catalog, "catalog-test")
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    monkeypatch.setattr(relational, "BROADCAST_MAX_BYTES", 0)
    large = relational.stored_side(catalog, "catalog-test", max_bytes=0)
    assert "broadcast" not in large._jdf.queryExecution().analyzed().toString().lower()
    assert large.count() == catalog.count()


def test_row_fact_joins_the_catalog_without_shuffling_plays(spark, data_dir):
    from starforge.plans import music as music_plans
    root = data_dir / "sf0.001"
    fact = music_plans.songplays_row(spark.read.parquet(str(root / "play_log.parquet")),
                                     spark.read.parquet(str(root / "song_files.parquet")),
                                     with_id=False)
    plan = _plan(fact)
    plays_side = plan.split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in plays_side and "play_log" in plays_side
    assert "Exchange hashpartitioning" not in plays_side


@pytest.mark.parametrize("column", ["visatype", "arrdate"])
def test_cleaned_records_are_deduplicated_where_they_lie(spark, data_dir, column):
    """Unique records: only the columns in use are read, and no record is shuffled."""
    from starforge.plans import arrivals as plans
    cleaned = plans.clean_arrivals(spark.read.parquet(str(data_dir / "sf0.01" / "immigration_records.parquet")))
    plan = _plan(cleaned.select(column))
    unique = plan.split("Union")[1].split("LeftSemi")[0]
    assert "LeftAnti" in unique and "hashpartitioning" not in unique.split("LeftAnti")[0]
    assert f"ReadSchema: struct<cicid:double,{column}:" in unique


def test_few_copies_leave_the_same_rows_as_a_full_comparison(spark, data_dir):
    from starforge.operators import profile, relational
    raw = spark.read.parquet(str(data_dir / "odd" / "immigration_records.parquet")).where("cicid is not null")
    few, full = relational.dedup_few_copies(raw, ["cicid"]), profile.dedup_by_key(raw, ["cicid"])
    assert few.columns == full.columns and few.count() == full.count()
    assert sorted(map(str, few.collect())) == sorted(map(str, full.collect()))


def test_the_arrivals_checks_read_the_fact_once(spark, data_dir):
    plan = _plan(arrivals.arrivals_quality_checks(spark, str(data_dir / "sf0.001")))
    # Of the steps that read the cleaned records, only the fact's checks need the id.
    assert plan.count("ReadSchema: struct<cicid:double") == 1
