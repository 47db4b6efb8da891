"""Reports on how people listen: level changes, retention, what plays next, songs without a catalog entry.

Each one shrinks the plays to one row per user and day, user and week, or distinct song before
anything is ordered or joined, so a user or song with a large share of all plays stays spread
over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.time import MS_PER_DAY, epoch_ms_to_timestamp, utc_date
from starforge.operators.relational import filter_plays, join_catalog, stored_side
from starforge.plans.music import PLAY_ORDER, catalog_lookup_first, user_id

LEVELS = ("free", "paid")


def _user_plays(log: DataFrame, *columns: str) -> DataFrame:
    plays = filter_plays(log)
    return plays.select(user_id(log).alias("user_id"), *columns).where(F.col("user_id").isNotNull())


def level_changes(log: DataFrame) -> DataFrame:
    """Each play at which a user's level differs from that of their play before.

    Plays are first compared within a user's day, which leaves that day's first play and its
    changes; only these few rows are then put in order over the user's whole history.
    """
    plays = _user_plays(log, *PLAY_ORDER, "level").where(F.col("level").isin(*LEVELS))
    in_day = Window.partitionBy("user_id", F.floor(F.col("ts") / MS_PER_DAY)).orderBy(*PLAY_ORDER)
    before = F.lag("level")
    edges = (plays.withColumn("earlier", before.over(in_day))
             .where(F.col("earlier").isNull() | (F.col("earlier") != F.col("level"))))
    in_history = Window.partitionBy("user_id").orderBy(*PLAY_ORDER)
    changes = (edges.withColumn("from_level", before.over(in_history))
               .where(F.col("from_level") != F.col("level")))
    return changes.select(
        "user_id", F.row_number().over(in_history).alias("change_no"),
        epoch_ms_to_timestamp("ts").alias("changed_at"), "from_level",
        F.col("level").alias("to_level"), F.col("sessionId").cast("long").alias("session_id"))


def monday_of(date: Column) -> Column:
    """The Monday that starts a date's week."""
    return F.date_sub(F.next_day(date, "Mon"), 7)


def listener_retention(log: DataFrame) -> DataFrame:
    """Per week of first play and weeks since: how many of that week's new users played."""
    weeks = _user_plays(log, monday_of(utc_date("ts")).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = (weeks.withColumn("cohort_week", first)
              .groupBy("cohort_week", later.alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("users")))
    # Every user of a cohort played in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_later", size.alias("cohort_users"), "users")


def next_songs(log: DataFrame) -> DataFrame:
    """For every song, the one most often played right after it within a session.

    Repeated lines of one session item are one play.  Of equally frequent followers the first in
    text order is taken.
    """
    plays = (filter_plays(log).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
             .repartition("sessionId")  # serves both the grouping and the order below
             .groupBy("sessionId", "itemInSession").agg(F.min(F.struct("artist", "song")).alias("play")))
    following = F.lead("play").over(Window.partitionBy("sessionId").orderBy("itemInSession"))
    pairs = (plays.withColumn("then", following).where(F.col("then").isNotNull())
             .groupBy("play", "then").agg(F.count(F.lit(1)).alias("times")))
    best = F.min(F.struct((-F.col("times")).alias("order"), "then", "times"))
    return (pairs.groupBy("play").agg(best.alias("best"), F.sum("times").alias("followed"))
            .select("play.artist", "play.song", F.col("best.then.artist").alias("next_artist"),
                    F.col("best.then.song").alias("next_song"), "best.times", "followed"))


def _plain(name: str) -> Column:
    return F.lower(F.trim(name))


def unmatched_songs(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Played songs without a catalog entry, with their plays and the likely reason.

    ``songs`` and ``artists`` are the first-record dimensions that plays are matched against.  The
    reason is ``length`` if title and artist are in the catalog, ``spelling`` if they are once case
    and outer spaces are ignored, and else ``missing``.
    """
    lookup = stored_side(catalog_lookup_first(songs, artists), "catalog-lookup")
    played = (filter_plays(log).groupBy("artist", "song", "length")
              .agg(F.count(F.lit(1)).alias("plays")))
    found = ((played["song"] == lookup["__title"]) & (played["length"] == lookup["__duration"])
             & (played["artist"] == lookup["__name"]))
    unmatched = (played.join(lookup, found, "left_anti")
                 .groupBy("artist", "song").agg(F.sum("plays").alias("plays")))
    catalog = join_catalog(songs, artists)
    exact = catalog.select(F.col("name").alias("artist"), F.col("title").alias("song"),
                           F.lit(True).alias("exact")).distinct()
    plain = catalog.select(_plain("name").alias("plain_artist"), _plain("title").alias("plain_song"),
                           F.lit(True).alias("plain")).distinct()
    reason = F.when(F.col("exact"), "length").when(F.col("plain"), "spelling").otherwise("missing")
    return (unmatched.join(exact, ["artist", "song"], "left")
            .withColumns({"plain_artist": _plain("artist"), "plain_song": _plain("song")})
            .join(plain, ["plain_artist", "plain_song"], "left")
            .select("artist", "song", "plays", reason.alias("reason")))
