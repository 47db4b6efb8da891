"""The scheduled star loaded from raw JSON folders, one log month at a time.

Fact, time and the users seen are stored by the month folder that their log lines lie in, whatever
their time stamps say.  A corrected month is loaded again from its own folder: no other month's
files are opened, and the stored files of other months stay as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import schemas
from starforge.plans import loads, music
from starforge.sinks.versions import read_latest, read_newest_partitions
from starforge.sinks.writers import load_replace, replace_partition, run_concurrently, write_partitioned
from starforge.sources.files import scan_log_period, scan_song_files

MONTH = ["log_year", "log_month"]


def _fact_and_users(log: DataFrame, songs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fact and users seen of some log lines, with the month folder of each row."""
    # A file outside the month folders belongs to month 0 of year 0.
    folder = [F.coalesce(F.regexp_extract("log_file", r"/(\d+)/(\d+)/[^/]*$", group).try_cast("int"), F.lit(0))
              for group in (1, 2)]
    events = music.stage_events_scheduled(log, keep_log_file=True).withColumns(dict(zip(MONTH, folder)))
    fact = music.songplays_scheduled_staged(events, songs, keep=MONTH)
    plays = events.where(F.col("page") == "NextSong")
    users = plays.select(F.col("userid").alias("user_id"), F.col("firstname").alias("first_name"),
                         F.col("lastname").alias("last_name"), "gender", "level", *MONTH).distinct()
    return fact, users


def _store_months(fact: DataFrame, users: DataFrame, out: str, write: Callable[[DataFrame, str], str]) -> None:
    """Store fact, time and users seen with ``write``; time is taken from the fact as stored.

    Log files hold few months each, so every task writes its rows where they are, without a shuffle.
    """
    def store_plays() -> None:
        stored = fact.sparkSession.read.schema(fact.schema).parquet(write(fact, f"{out}/songplays"))
        write(music.dim_time_fact(stored, keep=MONTH), f"{out}/time")

    run_concurrently(store_plays, lambda: write(users, f"{out}/users_seen"))


def read_star(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The current tables of a star loaded from folders."""
    monthly = {t: read_newest_partitions(spark, f"{out}/{t}", depth=len(MONTH)).drop(*MONTH) for t in ("songplays", "time")}
    return monthly | {t: read_latest(spark, f"{out}/{t}") for t in ("users", "songs", "artists")}


def _replace_users(spark: SparkSession, out: str) -> None:
    seen = read_newest_partitions(spark, f"{out}/users_seen", depth=len(MONTH))
    load_replace(f"{out}/users", seen.drop(*MONTH).distinct(), schemas.USERS)


def load_folders(spark: SparkSession, log_root: str, song_root: str, out: str, strict: bool = True) -> DataFrame:
    """Load the star from all JSON files under ``log_root`` and ``song_root``, at any depth.

    Returns the rows of the five NULL checks on the stored tables; with ``strict`` the first failure
    raises.  Loading the same folders again gives the same tables.
    """
    catalog = scan_song_files(spark, song_root)
    load_replace(f"{out}/staging_songs", music.stage_songs_scheduled(catalog))
    fact, users = _fact_and_users(scan_log_period(spark, log_root, dt.date.min), read_latest(spark, f"{out}/staging_songs"))
    run_concurrently(
        lambda: _store_months(fact, users, out, lambda rows, table: write_partitioned(rows, table, MONTH, layout="in place")),
        lambda: load_replace(f"{out}/songs", music.dim_songs_distinct(catalog), schemas.SONGS),
        lambda: load_replace(f"{out}/artists", music.dim_artists_distinct(catalog), schemas.ARTISTS))
    _replace_users(spark, out)
    return loads.scheduled_checks(read_star(spark, out), strict)


def reload_month(spark: SparkSession, log_root: str, out: str, year: int, month: int, strict: bool = True) -> DataFrame:
    """Replace what one month's folder gave by what it holds now, matched to the songs loaded before.

    An emptied or missing folder empties the month.  Returns the check rows, as ``load_folders`` does.
    """
    log = scan_log_period(spark, log_root, dt.date(year, month, 1), backfill=True)
    fact, users = _fact_and_users(log, read_latest(spark, f"{out}/staging_songs"))
    _store_months(fact, users, out, lambda rows, table: replace_partition(
        rows.drop(*MONTH), table, {"log_year": year, "log_month": month}, layout="in place"))
    _replace_users(spark, out)
    return loads.scheduled_checks(read_star(spark, out), strict)
