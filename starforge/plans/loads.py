"""Whole loads: raw inputs in, checked tables written under ``out``.

Each load returns its main table read back from storage, so the result is
exactly what was written (ids included).  Every write is a new version folder
(see ``starforge.sinks.versions``): replaced tables switch only when their
new version is complete, appended facts gain a batch, and nothing earlier is
removed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.operators.quality import (
    CHECK_SCHEMA,
    CheckFailed,
    enforce,
    null_count_check,
    run_checks,
    union_checks,
)
from starforge.plans import arrivals as arr
from starforge.plans import music, serving
from starforge.sinks.versions import latest, new_stamp, read_batches, read_latest
from starforge.sinks.writers import (
    load_append,
    load_replace,
    reset_tables,
    run_concurrently,
    write_clustered,
    write_csv_quoted,
    write_parquet,
    write_partitioned,
)
from starforge.session import materialize
from starforge.sources.files import month_folder_filter


def _t(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def load_star_row(log: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Row-variant load: reset the star, load songs and artists, then users, time and plays.

    Plays are matched against the songs and artists as loaded, so the fact
    agrees with the stored dimensions.
    """
    spark = log.sparkSession
    reset_tables(spark, out, schemas.STAR)
    run_concurrently(
        lambda: write_parquet(music.dim_songs_first(catalog), _t(out, "songs")),
        lambda: write_parquet(music.dim_artists_first(catalog), _t(out, "artists")))
    songs = read_latest(spark, _t(out, "songs"))
    artists = read_latest(spark, _t(out, "artists"))
    run_concurrently(
        lambda: write_parquet(music.dim_users_current(log), _t(out, "users")),
        lambda: write_parquet(music.dim_time_row(log), _t(out, "time")),
        lambda: write_parquet(music.songplays_row_from_dims(log, songs, artists),
                              _t(out, "songplays")))
    return read_latest(spark, _t(out, "songplays"))


# Each serving table's builder, and the columns it is bucketed and sorted by.
SERVING_LAYOUT = {
    "session_item_table": (serving.session_item_table, ["session_id"], ["item_in_session"]),
    "user_session_playlist": (serving.user_session_playlist, ["user_id", "session_id"], ["item_in_session"]),
    "song_listeners": (serving.song_listeners, ["song"], ["user_id"]),
}


def store_serving_table(events: DataFrame, name: str, out: str, buckets: int = 16) -> DataFrame:
    """Build one serving table, write it laid out for its lookup and read it back.

    The catalog name is ``serving.<name>``; a filter on the bucket columns reads one bucket.
    """
    spark = events.sparkSession
    build, keys, order = SERVING_LAYOUT[name]
    spark.sql("CREATE DATABASE IF NOT EXISTS serving")
    write_clustered(build(events), f"serving.{name}", _t(out, name), keys, order, buckets)
    return spark.table(f"serving.{name}")


def load_serving_tables(events: DataFrame, out: str, buckets: int = 16) -> DataFrame:
    """Serving load: the quoted CSV extract and three tables laid out for their lookups."""
    extract = serving.event_extract(events)
    run_concurrently(
        lambda: write_csv_quoted(extract, _t(out, "event_extract")),
        *[lambda name=name: store_serving_table(events, name, out, buckets) for name in SERVING_LAYOUT])
    return extract


def upsert_serving_tables(events: DataFrame, out: str, buckets: int = 16) -> None:
    """Bring the stored serving tables up to date with a batch of new event rows.

    A new key is added; a known key takes the row of its newest play, by ts, session and item, so
    late rows never overwrite newer ones and a repeated batch changes nothing.  Only the batch and
    the stored tables are read, never earlier event files.  Each table is written as a new version
    in its lookup layout, under the catalog name ``serving.current_<name>``.
    """
    spark = events.sparkSession
    spark.sql("CREATE DATABASE IF NOT EXISTS serving")

    def upsert(name: str) -> None:
        build, keys, order = SERVING_LAYOUT[name]
        rows, stored = build(events, played=True), latest(spark, _t(out, name))
        if stored:
            rows = serving.newest_rows(spark.read.parquet(stored).unionByName(rows), [*keys, *order])
        write_clustered(rows, f"serving.current_{name}", _t(out, name), keys, order, buckets)

    run_concurrently(*[lambda name=name: upsert(name) for name in SERVING_LAYOUT])


def read_serving_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table that ``upsert_serving_tables`` keeps, without the times of the plays behind its rows."""
    return read_latest(spark, _t(out, name)).drop(*serving.PLAYED)


def load_checked_star(log: DataFrame, catalog: DataFrame, out: str,
                      checks: Sequence[tuple[str, str, int]]) -> DataFrame:
    """Build the row-variant star, run the caller's SQL checks on it, publish it if all pass.

    The five tables are written under a new ``<out>/candidates`` folder and named as temporary
    views for the checks, which are (name, query, expected number).  Publishing stores the
    candidate's folder in ``<out>/published``, so readers change over to all five tables at once and
    a failed run leaves the star published before as it was.  Returns one row per check.
    """
    spark = log.sparkSession
    candidate = _t(out, f"candidates/{new_stamp()}")
    load_star_row(log, catalog, candidate)
    for name in schemas.STAR:
        read_latest(spark, _t(candidate, name)).createOrReplaceTempView(name)
    report = run_checks(spark, checks, strict=False)
    if all(row["passed"] for row in report.collect()):
        load_replace(_t(out, "published"), spark.createDataFrame([(candidate,)], "folder string"))
    return report.drop("passed")


def read_published_star(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The five tables of the star that last passed its checks."""
    folder = read_latest(spark, _t(out, "published")).first()["folder"]
    return {name: read_latest(spark, _t(folder, name)) for name in schemas.STAR}


def load_warehouse(log: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Warehouse-variant load: reset, stage both inputs typed, insert the fact and dimensions, time last."""
    spark = log.sparkSession
    reset_tables(spark, out, {"staging_events": schemas.STAGE_EVENTS_TYPED,
                              "staging_songs": schemas.STAGE_SONGS_TYPED, **schemas.STAR})
    run_concurrently(
        lambda: load_replace(_t(out, "staging_events"), music.stage_events_typed(log)),
        lambda: load_replace(_t(out, "staging_songs"), music.stage_songs_typed(catalog)))
    events = read_latest(spark, _t(out, "staging_events"))
    songs = read_latest(spark, _t(out, "staging_songs"))
    load_replace(_t(out, "songplays"), music.songplays_warehouse(events, songs), schemas.SONGPLAYS)
    load_replace(_t(out, "users"), music.dim_users_warehouse(events), schemas.USERS)
    load_replace(_t(out, "songs"), music.dim_songs_distinct(songs), schemas.SONGS)
    load_replace(_t(out, "artists"), music.dim_artists_distinct(songs), schemas.ARTISTS)
    fact = read_latest(spark, _t(out, "songplays"))
    load_replace(_t(out, "time"), music.dim_time_fact(fact), schemas.TIME)
    return fact


def load_lake(log: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Lake-variant load: five Parquet tables, songs, time and songplays partitioned.

    Each run writes a complete new version of every table, so a rerun leaves
    the same tables.
    """
    spark = log.sparkSession
    run_concurrently(
        lambda: write_partitioned(music.dim_songs_distinct(catalog), _t(out, "songs"),
                                  ["year", "artist_id"], layout="hash"),
        lambda: write_parquet(music.dim_artists_distinct(catalog), _t(out, "artists")),
        lambda: write_parquet(music.dim_users_distinct(log), _t(out, "users")),
        lambda: write_partitioned(music.dim_time_lake(log), _t(out, "time"), ["year", "month"]),
        lambda: write_partitioned(music.songplays_lake(log, catalog), _t(out, "songplays"),
                                  ["year", "month"]))
    return read_latest(spark, _t(out, "songplays")).select(*music.FACT_COLUMNS, "year", "month")


def _staged_as_log(staged: DataFrame) -> DataFrame:
    """Scheduled staging rows under the raw log's names."""
    return staged.select(F.col("userid").alias("userId"), F.col("firstname").alias("firstName"),
                         F.col("lastname").alias("lastName"), "gender", "level", "page",
                         "ts", F.col("sessionid").alias("sessionId"),
                         F.col("iteminsession").alias("itemInSession"))


SCHEDULED_CHECKS = [("songplays", "user_id"), ("artists", "name"), ("songs", "title"),
                    ("users", "first_name"), ("time", "weekday")]


def load_scheduled(log: DataFrame, catalog: DataFrame, out: str,
                   execution_date: dt.date | None = None, backfill: bool = False,
                   log_prefix: str = "log_data", strict: bool = True) -> DataFrame:
    """One scheduled run: restage, append the fact, bring the dimensions up to date, check.

    The four dimensions are replaced; time has one row per row of the whole
    appended fact.  In backfill mode only
    log lines whose file lies directly in the execution month's folder are
    staged.  The five NULL checks run on the written
    tables; with ``strict`` the first failure raises and names the check.
    Returns the check rows.
    """
    spark = log.sparkSession
    if backfill:
        if execution_date is None:
            raise ValueError("backfill needs an execution date")
        log = log.where(month_folder_filter("log_file", log_prefix, execution_date.year,
                                            execution_date.month))
    run_concurrently(
        lambda: load_replace(_t(out, "staging_events"), music.stage_events_scheduled(log)),
        lambda: load_replace(_t(out, "staging_songs"), music.stage_songs_scheduled(catalog)))
    events = read_latest(spark, _t(out, "staging_events"))
    songs = read_latest(spark, _t(out, "staging_songs"))
    load_append(_t(out, "songplays"), music.songplays_scheduled_staged(events, songs),
                schemas.SONGPLAYS_HASHED)
    plays_log = _staged_as_log(events)
    fact = read_batches(spark, _t(out, "songplays"), schemas.SONGPLAYS_HASHED)
    run_concurrently(
        lambda: load_replace(_t(out, "users"), music.dim_users_distinct(plays_log)),
        lambda: load_replace(_t(out, "songs"), music.dim_songs_distinct(catalog)),
        lambda: load_replace(_t(out, "artists"), music.dim_artists_distinct(catalog)),
        lambda: load_replace(_t(out, "time"), music.dim_time_fact(fact), schemas.TIME))
    return scheduled_checks({"songplays": fact, **{
        table: read_latest(spark, _t(out, table)) for table in ("users", "songs", "artists", "time")}}, strict)


def scheduled_checks(star: Mapping[str, DataFrame], strict: bool = True) -> DataFrame:
    """The five NULL checks of a scheduled star as rows; with ``strict`` the first failure raises."""
    rows = enforce(union_checks(*[null_count_check(star[table], column, f"{table}.{column}")
                                  for table, column in SCHEDULED_CHECKS]), strict)
    return star["songplays"].sparkSession.createDataFrame([tuple(r) for r in rows], CHECK_SCHEMA)


def load_arrivals_star(records: DataFrame, ports: DataFrame, demographics: DataFrame,
                       out: str, min_rows: int, threshold: float = 0.7,
                       strict: bool = True) -> DataFrame:
    """Arrivals load: clean, build the star, check it, and only then write.

    The cleaned records are written once to the shared checkpoint folder, so
    the dimensions and the fact are built from the same rows and the cleaning
    scan is not repeated per output.  Nothing is written when the size check
    or any quality check fails.
    """
    spark = records.sparkSession
    cleaned = materialize(arr.clean_arrivals(records, min_rows, threshold), "cleaned-arrivals")
    demo = arr.clean_demographics(demographics, threshold)
    visa = materialize(arr.dim_visa_type(cleaned), "visa-types")
    date = arr.dim_arrival_date(cleaned)
    port = arr.dim_port(ports)
    fact = arr.fact_arrivals(cleaned, visa)
    demo_dim = arr.dim_demographics(demo)
    enforce(arr.arrivals_quality_checks(fact, port, date, visa, demo_dim), strict)
    run_concurrently(
        lambda: write_partitioned(fact, _t(out, "fact_arrivals"), ["year", "month"]),
        lambda: write_partitioned(date, _t(out, "dim_arrival_date"),
                                  ["arr_year", "arr_month", "arr_week"]),
        lambda: write_parquet(visa, _t(out, "dim_visa_type")),
        lambda: write_parquet(port, _t(out, "dim_port")),
        lambda: write_parquet(demo_dim, _t(out, "dim_demographics")))
    return read_latest(spark, _t(out, "fact_arrivals")).select(*fact.columns)


def try_arrivals_load(records: DataFrame, ports: DataFrame, demographics: DataFrame, out: str,
                      min_rows: int) -> tuple[str, str | None, int | None, int | None, int]:
    """Run a strict arrivals load and tell how it ended.

    Returns ``written`` or ``failed``, the failed check with its expected and actual value, and the
    rows of the stored fact afterwards.
    """
    failed = None
    try:
        load_arrivals_star(records, ports, demographics, out, min_rows)
    except CheckFailed as error:
        failed = error
    fact = _t(out, "fact_arrivals")
    rows = read_latest(records.sparkSession, fact).count() if latest(records.sparkSession, fact) else 0
    if failed is None:
        return "written", None, None, None, rows
    return "failed", failed.check, failed.expected, failed.actual, rows
