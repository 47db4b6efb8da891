"""Serving-table jobs over the raw ``event_csv`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans import loads, serving
from starforge.session import scratch_dir
from starforge.sinks.writers import write_csv_quoted
from starforge.sources.tables import read_table

# Lookup parameters the serving tables were designed around.
SESSION_ITEM = (338, 4)          # session_id, item_in_session
USER_SESSION = (10, 182)         # user_id, session_id
LISTENED_SONG = "All Hands Against His Own"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_csv")


def event_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Event rows naming an artist, cut to the eleven serving columns, also written as quoted CSV."""
    extract = serving.event_extract(_events(spark, root))
    write_csv_quoted(extract, f"{out or scratch_dir(spark, 'serving')}/event_extract")
    return extract


def _stored(spark: SparkSession, root: str, name: str, out: str | None) -> DataFrame:
    return loads.store_serving_table(_events(spark, root), name, out or scratch_dir(spark, "serving"))


def session_item_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """(session_id, item_in_session) to artist, song and length, stored by session."""
    return _stored(spark, root, "session_item_table", out)


def user_session_playlist(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """(user_id, session_id, item_in_session) to artist, song and user name, stored by user and session."""
    return _stored(spark, root, "user_session_playlist", out)


def song_listeners(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """(song, user_id) to the listener's name, stored by song."""
    return _stored(spark, root, "song_listeners", out)


def session_item_lookup(spark: SparkSession, root: str, session_id: int = SESSION_ITEM[0],
                        item_in_session: int = SESSION_ITEM[1]) -> DataFrame:
    """What was played at one item of one session."""
    return serving.session_item_lookup(session_item_table(spark, root), session_id, item_in_session)


def session_item_lookup_from_data(spark: SparkSession, root: str) -> DataFrame:
    """What was played at the last item of the longest session."""
    table = session_item_table(spark, root)
    longest = (table.groupBy("session_id")
               .agg(F.count(F.lit(1)).alias("items"), F.max("item_in_session").alias("last"))
               .orderBy(F.desc("items"), "session_id").first())
    key = (longest["session_id"], longest["last"]) if longest else (None, None)
    return serving.session_item_lookup(table, *key).select(
        F.lit(key[0]).cast("long").alias("session_id"), F.lit(key[1]).cast("int").alias("item_in_session"),
        "artist", "song", "length")


def user_session_lookup(spark: SparkSession, root: str, user_id: int = USER_SESSION[0],
                        session_id: int = USER_SESSION[1]) -> DataFrame:
    """What one user played in one session, in item order."""
    return serving.user_session_lookup(user_session_playlist(spark, root), user_id, session_id)


def song_listeners_lookup(spark: SparkSession, root: str, song: str = LISTENED_SONG) -> DataFrame:
    """Every listener of one song title."""
    return serving.song_listeners_lookup(song_listeners(spark, root), song)


def serving_tables_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quoted extract and the three serving tables; returns the extract."""
    return loads.load_serving_tables(_events(spark, root), out or scratch_dir(spark, "serving"))
