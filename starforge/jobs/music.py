"""Music-star jobs over the raw ``play_log`` and ``song_files`` tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.quality import check_unique, orphan_counts
from starforge.plans import analytics, listening, music
from starforge.session import scratch_dir, use_utc
from starforge.sinks.versions import read_latest
from starforge.sinks.writers import load_replace
from starforge.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "play_log")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_files")


def _replaced(spark: SparkSession, table: DataFrame, name: str, out: str | None) -> DataFrame:
    """Replace the staging table ``<out>/<name>`` and read it back."""
    folder = f"{out or scratch_dir(spark, 'staging')}/{name}"
    load_replace(folder, table)
    return read_latest(spark, folder)


def stage_events_typed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The activity log with typed columns under its own names, one row per line."""
    return _replaced(spark, music.stage_events_typed(_log(spark, root)), "staging_events", out)


def stage_events_scheduled(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The activity log staged with lower-case names and whole-second lengths."""
    return _replaced(spark, music.stage_events_scheduled(_log(spark, root)), "staging_events", out)


def stage_songs_typed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The song catalog with typed columns, one row per record."""
    return _replaced(spark, music.stage_songs_typed(_catalog(spark, root)), "staging_songs", out)


def stage_songs_scheduled(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The song catalog with whole-number duration and coordinates."""
    return _replaced(spark, music.stage_songs_scheduled(_catalog(spark, root)), "staging_songs", out)


def dim_songs_first(spark: SparkSession, root: str) -> DataFrame:
    """Songs, one row per id from its first record in file-path order."""
    return music.dim_songs_first(_catalog(spark, root))


def dim_songs_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Songs, one row per distinct song tuple."""
    return music.dim_songs_distinct(_catalog(spark, root))


def dim_artists_first(spark: SparkSession, root: str) -> DataFrame:
    """Artists, one row per id from its first record in file-path order."""
    return music.dim_artists_first(_catalog(spark, root))


def dim_artists_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Artists, one row per distinct artist tuple."""
    return music.dim_artists_distinct(_catalog(spark, root))


def dim_users_current(spark: SparkSession, root: str) -> DataFrame:
    """Users with first-seen name and gender and latest level."""
    return music.dim_users_current(_log(spark, root))


def dim_users_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct user tuples among plays."""
    return music.dim_users_distinct(_log(spark, root))


def dim_users_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Distinct user tuples over all events with a user id."""
    return music.dim_users_warehouse(_log(spark, root))


def dim_time_row(spark: SparkSession, root: str) -> DataFrame:
    """Distinct play instants with calendar parts, Monday = 0."""
    return music.dim_time_row(_log(spark, root))


def dim_time_lake(spark: SparkSession, root: str) -> DataFrame:
    """Distinct play instants with calendar parts, Sunday = 1."""
    return music.dim_time_lake(_log(spark, root))


def dim_time_fact(spark: SparkSession, root: str) -> DataFrame:
    """One time row per scheduled-fact row, whole seconds, Sunday = 0."""
    return music.dim_time_fact(music.songplays_scheduled(_log(spark, root), _catalog(spark, root)))


def songplays_row(spark: SparkSession, root: str) -> DataFrame:
    """One fact row per play, matched to at most one catalog song, ids 1..n in time order."""
    return music.songplays_row(_log(spark, root), _catalog(spark, root))


def songplays_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Events naming an artist, inner-joined to every catalog record on title and artist."""
    return music.songplays_warehouse(_log(spark, root), _catalog(spark, root))


def songplays_lake(spark: SparkSession, root: str) -> DataFrame:
    """Plays inner-joined to the catalog on title alone."""
    return music.songplays_lake(_log(spark, root), _catalog(spark, root))


def songplays_scheduled(spark: SparkSession, root: str) -> DataFrame:
    """Every play, left-joined on title, artist and whole-second duration, hash ids."""
    return music.songplays_scheduled(_log(spark, root), _catalog(spark, root))


def matched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Row-variant songplays that found their song or artist."""
    return music.matched_plays(songplays_row(spark, root))


def songplays_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` row-variant songplays by start time, then id."""
    return music.songplays_row_first(_log(spark, root), _catalog(spark, root), n)


def play_time_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct play instant as epoch-second text and UTC date-time text."""
    return analytics.play_time_text(_log(spark, root))


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per UTC hour of the row-variant fact."""
    return analytics.plays_by_hour(music.row_fact_play_times(_log(spark, root)))


def log_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: lines, plays, late lines and time range."""
    return analytics.log_file_counts(_log(spark, root))


def top_played_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of the row-variant fact, with titles."""
    log, catalog = _log(spark, root), _catalog(spark, root)
    counts = (music.play_counts_by_song(log, catalog)
              .groupBy("song_id").agg(F.sum("plays").alias("plays")))
    return analytics.top_played(counts, music.dim_songs_first(catalog), "song_id", "title",
                                "title", k)


def top_played_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most played artists of the row-variant fact, with names."""
    log, catalog = _log(spark, root), _catalog(spark, root)
    counts = (music.play_counts_by_song(log, catalog)
              .groupBy("artist_id").agg(F.sum("plays").alias("plays")))
    return analytics.top_played(counts, music.dim_artists_first(catalog), "artist_id", "name",
                                "name", k)


def star_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys of the distinct-variant star that occur more than once."""
    log, catalog = _log(spark, root), _catalog(spark, root)
    parts = [
        ("songs", music.dim_songs_distinct(catalog), F.col("song_id")),
        ("artists", music.dim_artists_distinct(catalog), F.col("artist_id")),
        ("users", music.dim_users_distinct(log), F.col("user_id").cast("string")),
        ("time", music.dim_time_fact(music.songplays_scheduled(log, catalog)),
         F.date_format("start_time", "yyyy-MM-dd HH:mm:ss")),
    ]
    reports = [check_unique(df.select(key.alias("key_value")).where(F.col("key_value").isNotNull()),
                            ["key_value"]).select(F.lit(name).alias("table_name"), "key_value", "rows")
               for name, df, key in parts]
    return reduce(lambda a, b: a.unionByName(b), reports)


def songplays_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled-fact song, artist and user ids with no parent in their dimension."""
    log, catalog = _log(spark, root), _catalog(spark, root)
    fact = music.songplays_scheduled(log, catalog)
    return (orphan_counts(fact, "song_id", music.dim_songs_distinct(catalog), "song_id", "song_id")
            .unionByName(orphan_counts(fact, "artist_id", music.dim_artists_distinct(catalog),
                                       "artist_id", "artist_id"))
            .unionByName(orphan_counts(fact, "user_id", music.dim_users_distinct(log),
                                       "user_id", "user_id")))


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: plays, distinct listeners, sessions and paid plays."""
    return analytics.daily_activity(_log(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per listening session: plays, distinct songs, first and last play."""
    return analytics.session_summary(_log(spark, root))


def song_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Song ids whose records disagree on title, artist, year or duration."""
    return analytics.catalog_conflicts(_catalog(spark, root), "song_id",
                                       ["title", "artist_id", "year", "duration"])


def artist_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids whose records disagree on name, location or coordinates."""
    catalog = _catalog(spark, root).select(
        "artist_id", "artist_name", "artist_location",
        *[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c)
          for c in ("artist_latitude", "artist_longitude")])
    return analytics.catalog_conflicts(catalog, "artist_id",
                                       ["artist_name", "artist_location", "artist_latitude",
                                        "artist_longitude"])


def level_upgrades(spark: SparkSession, root: str) -> DataFrame:
    """Each moment a user changed between the free and the paid level."""
    return listening.level_changes(_log(spark, root))


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users of each starting week played again in each later week."""
    return listening.listener_retention(_log(spark, root))


def next_song(spark: SparkSession, root: str) -> DataFrame:
    """For every song, the one that listeners most often play right after it."""
    return listening.next_songs(_log(spark, root))


def unmatched_songs(spark: SparkSession, root: str) -> DataFrame:
    """Played songs without a catalog entry, with the likely reason."""
    catalog = _catalog(spark, root)
    return listening.unmatched_songs(_log(spark, root), music.dim_songs_first(catalog),
                                     music.dim_artists_first(catalog))
