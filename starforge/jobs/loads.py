"""Whole-load jobs: each writes its tables and returns the main one.

Without an ``out`` folder a job writes under a fresh folder inside the
shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starforge import schemas
from starforge.plans import loads
from starforge.session import scratch_dir, use_utc
from starforge.sinks.versions import read_batches
from starforge.sinks.writers import query_views
from starforge.sources.tables import read_table

# The month the scheduled backfill rebuilds when none is given.
BACKFILL_DATE = dt.date(2018, 11, 1)

# Caller-supplied SQL of ``sql_over_tables`` when none is given: a row
# count and a distinct-key count per named table.
DEFAULT_SQL = """
SELECT 'play_log' AS table_name, COUNT(*) AS row_count,
       COUNT(DISTINCT log_file) AS distinct_keys FROM play_log
UNION ALL
SELECT 'song_files', COUNT(*), COUNT(DISTINCT song_id) FROM song_files
UNION ALL
SELECT 'immigration_records', COUNT(*), COUNT(DISTINCT cicid) FROM immigration_records
"""

# Checks of a music star before it is published: name, query, expected number.
STAR_CHECKS = [
    ("hours", "SELECT COUNT(DISTINCT hour) FROM time", 24),
    ("orphan_users", "SELECT COUNT(*) FROM songplays p LEFT ANTI JOIN users u ON p.user_id = u.user_id "
                     "WHERE p.user_id IS NOT NULL", 0),
    ("orphan_songs", "SELECT COUNT(*) FROM songplays p LEFT ANTI JOIN songs s ON p.song_id = s.song_id "
                     "WHERE p.song_id IS NOT NULL", 0),
    ("repeated_plays", "SELECT COUNT(*) - COUNT(DISTINCT struct(session_id, start_time)) FROM songplays", 0),
    ("unmatched_plays", "SELECT COUNT(*) FROM songplays WHERE song_id IS NULL", 0),
]


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, root, "play_log"), read_table(spark, root, "song_files")


def star_row_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Row-variant load of the five star tables; returns the written songplays."""
    log, catalog = _inputs(spark, root)
    return loads.load_star_row(log, catalog, out or scratch_dir(spark, "star-row"))


def warehouse_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Warehouse-variant load through typed staging tables; returns the written songplays."""
    log, catalog = _inputs(spark, root)
    return loads.load_warehouse(log, catalog, out or scratch_dir(spark, "warehouse"))


def lake_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lake-variant load of five Parquet tables; returns the written songplays."""
    log, catalog = _inputs(spark, root)
    return loads.load_lake(log, catalog, out or scratch_dir(spark, "lake"))


def scheduled_hourly_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One scheduled run: restage, append the fact, replace dimensions, five NULL checks."""
    log, catalog = _inputs(spark, root)
    return loads.load_scheduled(log, catalog, out or scratch_dir(spark, "scheduled"))


def scheduled_month_backfill(spark: SparkSession, root: str, out: str | None = None,
                             execution_date: dt.date = BACKFILL_DATE) -> DataFrame:
    """A scheduled run staging only one month's log folder; returns the fresh fact."""
    log, catalog = _inputs(spark, root)
    target = out or scratch_dir(spark, "scheduled-backfill")
    loads.load_scheduled(log, catalog, target, execution_date=execution_date, backfill=True)
    return read_batches(spark, f"{target}/songplays", schemas.SONGPLAYS_HASHED)


def songplays_after_two_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The scheduled fact after two runs on unchanged input: every row twice."""
    log, catalog = _inputs(spark, root)
    target = out or scratch_dir(spark, "scheduled-twice")
    loads.load_scheduled(log, catalog, target)
    loads.load_scheduled(log, catalog, target)
    return read_batches(spark, f"{target}/songplays", schemas.SONGPLAYS_HASHED)


def sql_over_tables(spark: SparkSession, root: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Name the raw tables as views and run caller-supplied SQL over them."""
    names = ["play_log", "song_files", "immigration_records"]
    return query_views(spark, {n: read_table(spark, root, n) for n in names}, sql)


def star_load_with_sql_checks(spark: SparkSession, root: str, out: str | None = None,
                              checks: Sequence[tuple[str, str, int]] = STAR_CHECKS) -> DataFrame:
    """Load the music star and publish it only if all of the caller's SQL checks pass."""
    log, catalog = _inputs(spark, root)
    return loads.load_checked_star(log, catalog, out or scratch_dir(spark, "checked-star"), checks)
