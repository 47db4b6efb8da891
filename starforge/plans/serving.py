"""Query-keyed serving tables built from the event CSV export.

Each table answers one lookup and is keyed so that one key holds one row: a
key written twice keeps its last source row (in ts, sessionId, itemInSession
order), so loading the same rows again changes nothing.  The "last row" pick
is an aggregate with a map-side partial step, never a per-key sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import parse_float, parse_int, parse_long

# The extract's columns, in order.
EXTRACT_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length",
                   "level", "location", "sessionId", "song", "userId"]


def event_extract(events: DataFrame) -> DataFrame:
    """Rows naming an artist (not the empty string), cut to eleven text columns."""
    return events.where(F.col("artist") != "").select(*EXTRACT_COLUMNS)


def _serving_rows(events: DataFrame) -> DataFrame:
    """Extract rows with their parsed keys and order."""
    return events.where(F.col("artist") != "").select(
        *EXTRACT_COLUMNS,
        parse_long("ts").alias("__ts"), parse_long("sessionId").alias("__session"),
        parse_int("itemInSession").alias("__item"), parse_int("userId").alias("__user"))


def _last(*values) -> F.Column:
    return F.max(F.struct(F.col("__ts"), F.col("__session"), F.col("__item"), *values))


# When the play behind a stored row happened; kept beside the row where later batches update it.
PLAYED = ["played_ts", "played_session", "played_item"]


def _played(keep: bool) -> list[F.Column]:
    order = ["__ts", "__session", "__item"]
    return [F.col("r")[c].alias(name) for c, name in zip(order, PLAYED)] if keep else []


def newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, that of the newest play, from rows that carry the ``PLAYED`` columns."""
    rest = [c for c in rows.columns if c not in keys and c not in PLAYED]
    newest = rows.groupBy(*keys).agg(F.max(F.struct(*PLAYED, *rest)).alias("r"))
    return newest.select(*[c if c in keys else F.col("r")[c].alias(c) for c in rows.columns])


def session_item_table(events: DataFrame, played: bool = False) -> DataFrame:
    """(session_id, item_in_session) to the artist, song and length played there."""
    rows = _serving_rows(events).where(F.col("__session").isNotNull() & F.col("__item").isNotNull())
    return (rows.groupBy(F.col("__session").alias("session_id"),
                         F.col("__item").alias("item_in_session"))
            .agg(_last(F.col("artist"), parse_float("length").alias("length"),
                       F.col("song")).alias("r"))
            .select("session_id", "item_in_session", "r.artist", "r.length", "r.song", *_played(played)))


def user_session_playlist(events: DataFrame, played: bool = False) -> DataFrame:
    """(user_id, session_id, item_in_session) to artist, song and the user's name."""
    rows = _serving_rows(events).where(
        F.col("__user").isNotNull() & F.col("__session").isNotNull() & F.col("__item").isNotNull())
    return (rows.groupBy(F.col("__user").alias("user_id"), F.col("__session").alias("session_id"),
                         F.col("__item").alias("item_in_session"))
            .agg(_last(F.col("artist"), F.col("song"), F.col("firstName").alias("first_name"),
                       F.col("lastName").alias("last_name")).alias("r"))
            .select("user_id", "session_id", "item_in_session", "r.artist", "r.song",
                    "r.first_name", "r.last_name", *_played(played)))


def song_listeners(events: DataFrame, played: bool = False) -> DataFrame:
    """(song, user_id) to the listener's name from their last play of the song."""
    rows = _serving_rows(events).where(F.col("__user").isNotNull())
    return (rows.groupBy(F.col("song"), F.col("__user").alias("user_id"))
            .agg(_last(F.col("firstName").alias("first_name"),
                       F.col("lastName").alias("last_name")).alias("r"))
            .select("song", "user_id", "r.first_name", "r.last_name", *_played(played)))


def session_item_lookup(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """The artist, song and length at one item of one session (one row or none)."""
    return (table.where((F.col("session_id") == F.lit(session_id).cast("long"))
                        & (F.col("item_in_session") == F.lit(item_in_session).cast("int")))
            .select("artist", "song", "length"))


def user_session_lookup(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """What one user played in one session, in item order, with the user's name."""
    return (table.where((F.col("user_id") == F.lit(user_id).cast("int"))
                        & (F.col("session_id") == F.lit(session_id).cast("long")))
            .select("item_in_session", "artist", "song", "first_name", "last_name")
            .orderBy("item_in_session"))


def song_listeners_lookup(table: DataFrame, song: str) -> DataFrame:
    """Every listener of one exact song title, by ascending user id."""
    return (table.where(F.col("song") == F.lit(song))
            .select("user_id", "first_name", "last_name").orderBy("user_id"))
