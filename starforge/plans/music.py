"""The music star: staging, dimensions and the songplays fact in four variants.

The variants differ on purpose (which events count as plays, how a play is
matched to the catalog, time precision, weekday numbering, key generation),
so each is its own function; they share the plays filter, the user-id
parsing and the calendar parts.

``log`` is an activity log with the raw field names (``userId`` as text or
integer, ``ts`` in epoch milliseconds); ``catalog`` is the song records with
the raw song-file names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starforge.functions.columns import nan_to_null, parse_int, round_whole, try_cast
from starforge.functions.keys import hash_key
from starforge.functions.time import (
    WEEKDAY_MONDAY_0,
    WEEKDAY_SUNDAY_0,
    WEEKDAY_SUNDAY_1,
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
)
from starforge.operators.keys import sequence_key, unique_id
from starforge.operators.merge import insert_ignore, upsert_columns
from starforge.operators.relational import (
    filter_plays,
    join_catalog,
    join_equal,
    sort_bounded,
    stored_side,
)

# Total order of log lines; only identical repeated lines tie.
PLAY_ORDER = ("ts", "sessionId", "itemInSession")

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]


def user_id(df: DataFrame, name: str = "userId") -> Column:
    """The user id as an integer: text is trimmed and parsed, NULL when not an integer."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_int(name)
    return F.col(name).cast("int")


# ---------------------------------------------------------------- staging

def stage_events_typed(log: DataFrame, keep_log_file: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """The raw log with typed columns under the source's own names, one row per line.

    Columns of the log named in ``keep`` follow.
    """
    cols = [
        F.col("artist"), F.col("auth"), F.col("firstName"), F.col("gender"),
        try_cast("itemInSession", "int").alias("itemInSession"), F.col("lastName"),
        try_cast("length", "double").alias("length"), F.col("level"), F.col("location"),
        F.col("method"), F.col("page"), round_whole("registration").alias("registration"),
        try_cast("sessionId", "bigint").alias("sessionId"), F.col("song"),
        try_cast("status", "int").alias("status"), try_cast("ts", "bigint").alias("ts"),
        F.col("userAgent"), user_id(log).alias("userId"),
    ]
    if keep_log_file:
        cols = [F.col("log_file")] + cols
    return log.select(*cols, *keep)


def stage_events_scheduled(log: DataFrame, keep_log_file: bool = False) -> DataFrame:
    """The raw log staged with lower-case names and whole-second lengths."""
    typed = stage_events_typed(log, keep_log_file)
    return typed.select(*[
        (round_whole("length") if c == "length" else F.col(c)).alias(c.lower())
        for c in typed.columns])


def stage_songs_typed(catalog: DataFrame) -> DataFrame:
    """Song records with typed columns; a missing coordinate is NULL, never NaN."""
    return catalog.select(
        try_cast("num_songs", "int").alias("num_songs"), F.col("artist_id"),
        nan_to_null(F.col("artist_latitude").cast("double")).alias("artist_latitude"),
        nan_to_null(F.col("artist_longitude").cast("double")).alias("artist_longitude"),
        F.col("artist_location"), F.col("artist_name"), F.col("song_id"), F.col("title"),
        F.col("duration").cast("double").alias("duration"),
        try_cast("year", "int").alias("year"))


def stage_songs_scheduled(catalog: DataFrame) -> DataFrame:
    """Song records with whole-number duration and coordinates."""
    typed = stage_songs_typed(catalog)
    rounded = {"duration", "artist_latitude", "artist_longitude"}
    return typed.select(*[(round_whole(c) if c in rounded else F.col(c)).alias(c)
                          for c in typed.columns])


# ---------------------------------------------------------------- dimensions

def dim_songs_first(catalog: DataFrame, order: str = "file_path") -> DataFrame:
    """One row per song id, taken whole from its first record in ``order``."""
    first = F.min(F.struct(F.col(order), F.col("title"), F.col("artist_id"),
                           try_cast("year", "int").alias("year"),
                           F.col("duration").cast("double").alias("duration")))
    return (catalog.where(F.col("song_id").isNotNull())
            .groupBy("song_id").agg(first.alias("r"))
            .select("song_id", "r.title", "r.artist_id", "r.year", "r.duration"))


def dim_songs_distinct(catalog: DataFrame) -> DataFrame:
    """One row per distinct (song_id, title, artist_id, year, duration)."""
    return (catalog.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", try_cast("year", "int").alias("year"),
                    F.col("duration").cast("double").alias("duration"))
            .distinct())


def _artist_columns() -> list[Column]:
    return [F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
            nan_to_null(F.col("artist_latitude").cast("double")).alias("latitude"),
            nan_to_null(F.col("artist_longitude").cast("double")).alias("longitude")]


def dim_artists_first(catalog: DataFrame, order: str = "file_path") -> DataFrame:
    """One row per artist id, taken whole from its first record in ``order``."""
    first = F.min(F.struct(F.col(order), *_artist_columns()))
    return (catalog.where(F.col("artist_id").isNotNull())
            .groupBy("artist_id").agg(first.alias("r"))
            .select("artist_id", "r.name", "r.location", "r.latitude", "r.longitude"))


def dim_artists_distinct(catalog: DataFrame) -> DataFrame:
    """One row per distinct artist tuple; spelling differences give separate rows."""
    return (catalog.where(F.col("artist_id").isNotNull())
            .select("artist_id", *_artist_columns()).distinct())


def dim_users_current(log: DataFrame) -> DataFrame:
    """One row per user: name and gender from the first play, level from the last.

    Plays are ordered by (ts, sessionId, itemInSession).  Both picks are one
    aggregate with a map-side partial step, so a user with a tenth of all plays
    is combined on every executor before the shuffle.
    """
    plays = filter_plays(log).withColumn("__uid", user_id(log)).where(F.col("__uid").isNotNull())
    first = F.min(F.struct(*[F.col(c) for c in PLAY_ORDER],
                           F.col("firstName"), F.col("lastName"), F.col("gender")))
    last = F.max(F.struct(*[F.col(c) for c in PLAY_ORDER], F.col("level")))
    return (plays.groupBy(F.col("__uid").alias("user_id"))
            .agg(first.alias("f"), last.alias("l"))
            .select("user_id", F.col("f.firstName").alias("first_name"),
                    F.col("f.lastName").alias("last_name"), F.col("f.gender").alias("gender"),
                    F.col("l.level").alias("level")))


def _user_tuple(log: DataFrame) -> list[Column]:
    return [user_id(log).alias("user_id"), F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"), F.col("gender"), F.col("level")]


def dim_users_distinct(log: DataFrame) -> DataFrame:
    """One row per distinct user tuple among plays; NULL ids are kept."""
    return filter_plays(log).select(*_user_tuple(log)).distinct()


def dim_users_warehouse(log: DataFrame) -> DataFrame:
    """One row per distinct user tuple over every event with a user id, any page."""
    return (log.select(*_user_tuple(log)).where(F.col("user_id").isNotNull()).distinct())


def dim_time_instants(log: DataFrame, numbering: str) -> DataFrame:
    """One row per distinct play instant (milliseconds kept) with its calendar parts."""
    instants = filter_plays(log).select(F.col("ts").cast("long").alias("ts")).distinct()
    start = epoch_ms_to_timestamp("ts")
    return instants.select(start.alias("start_time"), *calendar_parts(start, numbering))


def dim_time_row(log: DataFrame) -> DataFrame:
    """Time dimension, row variant: distinct play instants, Monday = 0."""
    return dim_time_instants(log, WEEKDAY_MONDAY_0)


def dim_time_lake(log: DataFrame) -> DataFrame:
    """Time dimension, lake variant: distinct play instants, Sunday = 1."""
    return dim_time_instants(log, WEEKDAY_SUNDAY_1)


def dim_time_fact(songplays: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Time dimension, warehouse and scheduled variants: one row per fact row, Sunday = 0.

    Columns of the fact named in ``keep`` follow.
    """
    start = F.col("start_time")
    return songplays.select(start, *calendar_parts(start, WEEKDAY_SUNDAY_0), *keep)


# ---------------------------------------------------------------- facts

def catalog_lookup_first(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, duration, name) to the smallest matching song id and its artist.

    ``songs`` and ``artists`` are the first-record dimensions; the result has
    one row per key, so a left join with it keeps exactly one row per play.
    """
    return (join_catalog(songs, artists)
            .groupBy("title", "duration", "name")
            .agg(F.min(F.struct("song_id", "artist_id")).alias("m"))
            .select(F.col("title").alias("__title"), F.col("duration").alias("__duration"),
                    F.col("name").alias("__name"), "m.song_id", "m.artist_id"))


def _match_first(plays: DataFrame, lookup: DataFrame) -> DataFrame:
    cond = ((plays["song"] == lookup["__title"]) & (plays["length"] == lookup["__duration"])
            & (plays["artist"] == lookup["__name"]))
    return plays.join(lookup, cond, "left").drop("__title", "__duration", "__name")


def songplays_row_from_dims(log: DataFrame, songs: DataFrame, artists: DataFrame,
                            with_id: bool = True) -> DataFrame:
    """Songplays, row variant, matched against given songs and artists dimensions.

    Exactly one row per play.  ``songplay_id`` numbers the plays 1..n in
    (ts, sessionId, itemInSession) order through a range-partitioned
    sequence, never a one-task window.
    """
    lookup = stored_side(catalog_lookup_first(songs, artists), "catalog-lookup")
    return songplays_from_lookup(log, lookup, with_id)


def songplays_from_lookup(log: DataFrame, lookup: DataFrame, with_id: bool = True) -> DataFrame:
    """Songplays, row variant, matched through a ``catalog_lookup_first`` table.

    Without ``with_id`` the ordering columns are kept instead of the id, so a
    caller can number the rows its own way.  Pass a lookup prepared with
    ``stored_side`` so it is broadcast when it fits.
    """
    plays = filter_plays(log).select(
        *PLAY_ORDER, user_id(log).alias("user_id"), "level", "song", "length", "artist",
        "location", "userAgent")
    matched = _match_first(plays, lookup).select(
        *PLAY_ORDER, epoch_ms_to_timestamp("ts").alias("start_time"), "user_id", "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))
    if not with_id:
        return matched.select(*FACT_COLUMNS[1:], *PLAY_ORDER)
    return sequence_key(matched, list(PLAY_ORDER), "songplay_id", start=1).select(*FACT_COLUMNS)


def songplays_row(log: DataFrame, catalog: DataFrame, with_id: bool = True) -> DataFrame:
    """Songplays, row variant: exactly one row per play, at most one catalog match.

    A play matches a song whose title and duration equal its song and length
    and whose artist's name equals its artist (the first-record dimensions);
    the smallest such song id wins, and both ids are NULL when none matches.
    """
    return songplays_row_from_dims(log, dim_songs_first(catalog), dim_artists_first(catalog),
                                   with_id)


def songplays_row_first(log: DataFrame, catalog: DataFrame, n: int) -> DataFrame:
    """The first ``n`` row-variant songplays in time order, with their ids.

    Ids follow (ts, sessionId, itemInSession) order, so the first ``n`` plays
    in that order carry ids 1..n.  Taking them with a per-partition top-n
    before the catalog match avoids numbering the whole fact.
    """
    plays = filter_plays(log).orderBy(*PLAY_ORDER).limit(n)
    first = songplays_row_from_dims(plays, dim_songs_first(catalog), dim_artists_first(catalog),
                                    with_id=False)
    ordered = Window.orderBy(*PLAY_ORDER)
    numbered = first.withColumn("songplay_id", F.row_number().over(ordered).cast("long"))
    return sort_bounded(numbered.select(*FACT_COLUMNS), "start_time", "songplay_id")


def row_fact_play_times(log: DataFrame) -> DataFrame:
    """(start_time, user_id) of every row-variant fact row, without the catalog match.

    The row fact has exactly one row per play and takes its time and user
    from the play, so reports on those two columns need no join.
    """
    return filter_plays(log).select(epoch_ms_to_timestamp("ts").alias("start_time"),
                                    user_id(log).alias("user_id"))


def matched_plays(songplays: DataFrame) -> DataFrame:
    """Songplays that found their song or artist in the catalog."""
    return songplays.where(F.col("song_id").isNotNull() | F.col("artist_id").isNotNull())


def play_counts_by_song(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """(song_id, artist_id, plays) of the row-variant fact, counted without building it.

    Plays are first counted per distinct (song, length, artist), which the
    map-side partial aggregate shrinks to at most one row per key and
    partition, so the catalog join moves distinct keys rather than every play
    and hot songs never pile into one task.
    """
    lookup = stored_side(catalog_lookup_first(dim_songs_first(catalog), dim_artists_first(catalog)),
                         "catalog-lookup")
    per_key = (filter_plays(log).groupBy("song", "length", "artist")
               .agg(F.count(F.lit(1)).alias("plays")))
    cond = ((per_key["song"] == lookup["__title"]) & (per_key["length"] == lookup["__duration"])
            & (per_key["artist"] == lookup["__name"]))
    return (per_key.join(lookup, cond, "inner")
            .groupBy("song_id", "artist_id").agg(F.sum("plays").cast("long").alias("plays")))


def songplays_warehouse(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songplays, warehouse variant: events naming an artist, inner-joined on title and artist.

    No page filter; every matching catalog record gives a row; start time has
    whole seconds; ids run 0..n-1.
    """
    named = events.where(F.col("artist").isNotNull() & (F.col("artist") != "None"))
    lines = named.select(*PLAY_ORDER, user_id(events).alias("user_id"), "level", "song",
                         "artist", "location", "userAgent")
    songs = stored_side(catalog.select("title", "artist_name", "song_id", "artist_id"), "catalog")
    pairs = join_equal(lines, songs, {"song": "title", "artist": "artist_name"})
    shaped = pairs.select(
        *PLAY_ORDER, epoch_ms_to_second("ts").alias("start_time"), "user_id", "level",
        "song_id", "artist_id", F.col("sessionId").cast("long").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"))
    keyed = sequence_key(shaped, [*PLAY_ORDER, "song_id", "artist_id"], "songplay_id", start=0)
    return keyed.select(*FACT_COLUMNS)


def songplays_lake(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songplays, lake variant: plays inner-joined on title alone, with year and month.

    A play matching k records gives k rows.  The ids are unique but not
    consecutive; write the fact once and read it back before reusing them.
    """
    plays = filter_plays(log).select(*PLAY_ORDER, user_id(log).alias("user_id"), "level",
                                     "song", "location", "userAgent")
    songs = stored_side(catalog.select("title", "song_id", "artist_id"), "catalog")
    pairs = join_equal(plays, songs, {"song": "title"})
    start = epoch_ms_to_timestamp("ts")
    shaped = pairs.select(start.alias("start_time"), "user_id", "level", "song_id", "artist_id",
                          F.col("sessionId").cast("long").alias("session_id"), "location",
                          F.col("userAgent").alias("user_agent"),
                          F.year(start).alias("year"), F.month(start).alias("month"))
    return unique_id(shaped, "songplay_id").select(*FACT_COLUMNS, "year", "month")


def songplays_scheduled_staged(staged_events: DataFrame, staged_songs: DataFrame,
                               keep: Sequence[str] = ()) -> DataFrame:
    """Songplays, scheduled variant, from the scheduled staging tables.

    Every play is kept; it pairs with each record of equal title, artist name
    and whole-second duration (NULL ids when none).  The id is the MD5 of the
    session and start time, so it repeats across matches and repeated lines.
    Columns of the events named in ``keep`` follow the fact's own.
    """
    plays = staged_events.where(F.col("page") == "NextSong").select(
        "ts", "sessionid", "userid", "level", "song", "artist", "length", "location",
        "useragent", *keep)
    songs = stored_side(staged_songs.select("title", "artist_name", "duration", "song_id",
                                            "artist_id"), "catalog")
    pairs = join_equal(plays, songs, {"song": "title", "artist": "artist_name",
                                      "length": "duration"}, "left")
    start = epoch_ms_to_second("ts")
    return pairs.select(
        hash_key("sessionid", start).alias("songplay_id"), start.alias("start_time"),
        F.col("userid").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionid").alias("session_id"), "location",
        F.col("useragent").alias("user_agent"), *keep)


def songplays_scheduled(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songplays, scheduled variant, from the raw log and catalog."""
    return songplays_scheduled_staged(stage_events_scheduled(log), stage_songs_scheduled(catalog))


# ---------------------------------------------------------------- merges

def merge_songs(target: DataFrame, batch: DataFrame, order: str = "file_path") -> DataFrame:
    """Insert batch songs whose id the songs dimension lacks; existing rows never change.

    A new song takes its first batch record in ``order``.
    """
    incoming = batch.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", try_cast("year", "int").alias("year"),
        F.col("duration").cast("double").alias("duration"), order)
    return insert_ignore(target, incoming, ["song_id"], [order])


def merge_artists(target: DataFrame, batch: DataFrame, order: str = "file_path") -> DataFrame:
    """Insert batch artists whose id the artists dimension lacks; existing rows never change."""
    incoming = batch.where(F.col("artist_id").isNotNull()).select(
        "artist_id", *_artist_columns(), order)
    return insert_ignore(target, incoming, ["artist_id"], [order])


def merge_users(target: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Upsert a batch of log lines into the users dimension.

    New users are inserted as ``dim_users_current`` builds them from the
    batch; existing users keep their name and gender and take the level of
    their last play in the batch.
    """
    return upsert_columns(target, dim_users_current(batch_log), ["user_id"], ["level"], [])
