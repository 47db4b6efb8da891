"""Every version of a user's name, gender and level, kept current as log files arrive.

Plays are stored with the number of the version that was valid then, beside the versions themselves,
in buckets of users.  A batch of files rewrites only the buckets of its own users, and works out
anew only those users: a late play may split a version or move its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge import schemas
from starforge.functions.time import epoch_ms_to_timestamp
from starforge.plans import music
from starforge.session import materialize
from starforge.sinks.versions import latest, read_newest_partitions
from starforge.sinks.writers import write_partitioned

# How finely updates are kept apart, not how many tasks or files there are: a bucket may have many.
BUCKETS = 32
SLICE_MS = 3_600_000
LAYOUT = ["kind", "bucket"]
VALUES = ["first_name", "last_name", "gender", "level"]
ORDER = ["ts", "session_id", "item_in_session"]


def user_plays(log: DataFrame) -> DataFrame:
    """Plays that have a user id, with the user's name, gender and level in each."""
    plays = music.filter_plays(log)
    return plays.select(
        music.user_id(plays).alias("user_id"), "ts", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", "song", "artist", "log_file",
    ).where(F.col("user_id").isNotNull())


def number_versions(plays: DataFrame) -> DataFrame:
    """``plays`` with ``version``: from 1 for each user, one more whenever a value changes.

    Plays follow each other by time stamp, session and item; those equal in all three by their
    values.  Changes are counted within hours first and then over each user's hours, so a user
    with a large share of all plays is spread over many tasks.
    """
    hour = ["user_id", "__hour"]
    # Brought together before the values are repeated in other columns, so that each is shuffled once.
    together = plays.withColumn("__hour", F.coalesce(F.floor(F.col("ts") / SLICE_MS), F.lit(-1))).repartition(*hour)
    placed = together.withColumns({
        "__values": F.struct(*VALUES), "__place": F.struct(*ORDER, F.struct(*VALUES).alias("values"))})
    within = Window.partitionBy(*hour).orderBy("__place")
    changed = placed.withColumn("__changed", (
        F.lag("__values").over(within).isNotNull()
        & ~F.col("__values").eqNullSafe(F.lag("__values").over(within))).cast("long"))
    counted = changed.withColumn("__changes", F.sum("__changed").over(
        within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    hours = counted.groupBy(*hour).agg(
        F.min("__place").alias("first"), F.max("__place").alias("last"), F.sum("__changed").alias("changes"))
    over_hours = Window.partitionBy("user_id").orderBy("__hour")
    opens = (~F.col("first.values").eqNullSafe(F.lag("last.values").over(over_hours))).cast("long")
    starts = hours.withColumn("__opens", opens).select(*hour, (F.sum(F.col("__opens") + F.col("changes")).over(
        over_hours.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("changes")).alias("__start"))
    version = (F.col("__start") + F.col("__changes")).cast("int").alias("version")
    # Laid out like the plays, so that the join moves only the few columns of the hours.
    return counted.join(starts.repartition(*hour), hour).select(*plays.columns, version)


def versions_of(plays: DataFrame) -> DataFrame:
    """One row per user and version of numbered plays, with its period and number of plays."""
    found = plays.groupBy("user_id", "version").agg(
        *(F.min(c).alias(c) for c in VALUES), F.min("ts").alias("__from"), F.count(F.lit(1)).alias("plays"))
    following = F.lead("__from").over(Window.partitionBy("user_id").orderBy("version"))
    return found.select("user_id", "version", *VALUES, epoch_ms_to_timestamp("__from").alias("valid_from"),
                        epoch_ms_to_timestamp(following).alias("valid_to"), "plays")


def add_log_files(log: DataFrame, out: str) -> None:
    """Bring the history stored in ``out`` up to date with newly arrived log files.

    Files may arrive in any order; a file that was added before is passed over.  Plays and versions
    are published by one write, so a run that fails changes nothing and can be repeated.  One
    run at a time may write to ``out``.
    """
    spark = log.sparkSession
    bucket = F.pmod(F.hash("user_id"), F.lit(BUCKETS))
    new, stored = user_plays(log), None
    if latest(spark, out) is not None:
        stored = read_newest_partitions(spark, out, depth=len(LAYOUT))
        known = materialize(stored.where("kind = 'play'").select("log_file").distinct(), "known-files")
        new = new.join(known, "log_file", "left_anti")
    new = materialize(new, "new-plays")
    users = materialize(new.select("user_id").distinct(), "users-with-new-plays")
    touched = [r[0] for r in users.select(bucket).distinct().collect()]
    if not touched:
        return
    plays = new
    if stored is not None:
        stored = stored.where(F.col("bucket").isin(touched))
        plays = new.unionByName(stored.where("kind = 'play'").join(users, "user_id", "left_semi").select(*new.columns))
    plays = materialize(number_versions(plays), "numbered-plays")
    rows = plays.withColumn("kind", F.lit("play")).unionByName(
        versions_of(plays).withColumn("kind", F.lit("version")), allowMissingColumns=True)
    if stored is not None:
        rows = rows.unionByName(stored.drop("bucket").join(users, "user_id", "left_anti"))
    write_partitioned(rows.withColumn("bucket", bucket), out, LAYOUT)


def _read(spark: SparkSession, out: str, kind: str, columns: list[str]) -> DataFrame:
    if latest(spark, out) is None:
        return spark.createDataFrame([], schemas.USER_HISTORY).select(*columns)
    return read_newest_partitions(spark, out, depth=len(LAYOUT)).where(F.col("kind") == kind).select(*columns)


def read_versions(spark: SparkSession, out: str) -> DataFrame:
    """Each user's versions; ``valid_to`` is NULL for the one that still holds."""
    return _read(spark, out, "version", ["user_id", "version", *VALUES, "valid_from", "valid_to", "plays"])


def read_plays(spark: SparkSession, out: str) -> DataFrame:
    """Every play with the version of its user that was valid then."""
    return _read(spark, out, "play", ["user_id", "version", *VALUES, *ORDER, "song", "artist", "log_file"])
