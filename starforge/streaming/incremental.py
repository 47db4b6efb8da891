"""Incremental loads with Structured Streaming.

Log files arriving in a folder are the stream: each new file is read once,
whatever its date, and the checkpoint records which files are done, so a
stopped job restarts where it stopped.  Sinks are append-only: the file sink
keeps its own commit log, and per-batch writes go through
``write_batch_once`` so a replayed batch is never written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starforge.operators.keys import sequence_key
from starforge.operators.relational import stored_side
from starforge.plans import music
from starforge.schemas import RAW_LOG, SONGPLAYS, USERS
from starforge.sinks.versions import CODEC, read_attempts, write_batch_once
from starforge.sinks.writers import replace_partition, write_partitioned
from starforge.sources.files import path_below_parent

# Raw log lines plus the file each one arrived in (a ``log_file=...`` folder
# level or a field of the line).
LOG_WITH_FILE = StructType([StructField("log_file", StringType()), *RAW_LOG.fields])

# Ids of one micro-batch occupy their own block, so every batch's ids exceed
# all earlier ones without reading the target.
BATCH_ID_SHIFT = 40


def read_log_stream(spark: SparkSession, source_dir: str,
                    max_files_per_trigger: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """The log folder as a stream of JSON-lines files.

    By default each file sits in a ``log_file=<name>`` folder (or carries the
    field).  With ``file_glob`` (such as ``"*/*/*.json"`` for
    ``year/month/file`` folders) raw files are read and ``log_file`` is their
    path below the parent of ``source_dir``.
    """
    if file_glob is None:
        reader = spark.readStream.schema(LOG_WITH_FILE)
    else:
        reader = spark.readStream.schema(RAW_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob is None:
        return reader.json(source_dir)
    lines = reader.json(f"{source_dir.rstrip('/')}/{file_glob}")
    return lines.select(path_below_parent(spark, source_dir).alias("log_file"),
                        *RAW_LOG.fieldNames())


def _trigger(writer, available_now: bool, interval: str = "1 minute"):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def load_incremental(spark: SparkSession, source_dir: str, target_dir: str,
                     checkpoint_dir: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None,
                     interval: str = "1 minute", file_glob: str | None = None) -> StreamingQuery:
    """Stage each newly arrived log file once into an append-only Parquet target.

    Lines are typed as the staging table types them, with the file name kept.
    Returns the running query; with ``available_now`` it stops once every
    file present at start is loaded, otherwise it polls every ``interval``.
    """
    stream = read_log_stream(spark, source_dir, max_files_per_trigger, file_glob)
    staged = music.stage_events_typed(stream, keep_log_file=True)
    writer = (staged.writeStream.format("parquet").option("path", target_dir).option("compression", CODEC)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _trigger(writer, available_now, interval).start()


def read_incremental_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """The rows a streaming file sink has committed (its commit log decides)."""
    return spark.read.parquet(target_dir)


def stream_songplays(spark: SparkSession, source_dir: str, catalog: DataFrame,
                     target_dir: str, checkpoint_dir: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append row-variant songplays for each newly arrived log file.

    The catalog lookup is computed once, written to the shared checkpoint
    folder and broadcast to every batch when its stored size allows.  Within a micro-batch plays are numbered in time order; the block
    of ids is ``batch_id << 40``, so later batches always get larger ids.
    """
    lookup = stored_side(music.catalog_lookup_first(music.dim_songs_first(catalog),
                                                    music.dim_artists_first(catalog)),
                         "catalog-lookup")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        # The fact holds the time and session of a play already; they need not be moved twice.
        fact = music.songplays_from_lookup(batch, lookup, with_id=False).drop("ts", "sessionId")
        keyed = sequence_key(fact, ["start_time", "session_id", "itemInSession"], "songplay_id",
                             start=(batch_id << BATCH_ID_SHIFT) + 1)
        write_batch_once(keyed.select(*music.FACT_COLUMNS), target_dir, batch_id)

    writer = (read_log_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(append_batch).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def read_stream_songplays(spark: SparkSession, target_dir: str) -> DataFrame:
    """Every committed micro-batch of the streaming songplays."""
    return read_attempts(spark, target_dir, SONGPLAYS)


def stream_users(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                 available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one current row per user as log files arrive.

    A streaming aggregate holds, per user, the earliest play's name and
    gender and the latest play's level, ordered by (ts, sessionId,
    itemInSession) rather than by arrival, so a late file never overwrites a
    newer level.  Its state lives in the checkpoint; each batch writes only the
    users that it changed, once even when it is replayed.  A new checkpoint needs a
    new target.
    """
    plays = music.filter_plays(read_log_stream(spark, source_dir, max_files_per_trigger))
    keyed = plays.withColumn("user_id", music.user_id(plays)).where(F.col("user_id").isNotNull())
    order = [F.col(c) for c in music.PLAY_ORDER]
    state = keyed.groupBy("user_id").agg(
        F.min(F.struct(*order, "firstName", "lastName", "gender")).alias("f"),
        F.max(F.struct(*order, "level")).alias("l"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        users = batch.select("user_id", F.col("f.firstName").alias("first_name"),
                             F.col("f.lastName").alias("last_name"),
                             F.col("f.gender").alias("gender"), F.col("l.level").alias("level"))
        write_batch_once(users.withColumn("batch_id", F.lit(batch_id).cast("long")), target_dir, batch_id)

    writer = (state.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def read_stream_users(spark: SparkSession, target_dir: str) -> DataFrame:
    """Every user as the last batch that changed them wrote them."""
    written = read_attempts(spark, target_dir, StructType([*USERS.fields, StructField("batch_id", LongType())]))
    newest = written.groupBy("user_id").agg(F.max(F.struct("batch_id", *USERS.fieldNames())).alias("newest"))
    return newest.select(*(f"newest.{c}" for c in USERS.fieldNames()))


def month_of_folder(log_file: str = "log_file", prefix: str = "log_data"):
    """(year, month) numbers of the ``prefix/<year>/<month>/`` folder a log file sits in.

    Files in subfolders of a month belong to it; other paths have NULL for both.
    """
    pattern = rf"^{prefix}/(\d+)/(\d+)/"
    return (F.regexp_extract(log_file, pattern, 1).try_cast("int").alias("year"),
            F.regexp_extract(log_file, pattern, 2).try_cast("int").alias("month"))


def stage_by_month(log: DataFrame, target_dir: str, prefix: str = "log_data") -> str:
    """Stage log lines into a target partitioned by the year and month of their folder."""
    staged = music.stage_events_typed(log, keep_log_file=True)
    return write_partitioned(staged.select(*staged.columns, *month_of_folder(prefix=prefix)),
                             target_dir, ["year", "month"])


def backfill_period(log: DataFrame, target_dir: str, year: int, month: int,
                    prefix: str = "log_data") -> str:
    """Rebuild one month of a month-partitioned staging target from its source folder.

    Lines are taken by the rule that staged them (``month_of_folder``), and become a
    new load holding that month alone, which supersedes only that month.  A month
    whose folder has no lines left becomes empty.
    """
    of_year, of_month = month_of_folder(prefix=prefix)
    staged = music.stage_events_typed(log.where((of_year == year) & (of_month == month)), keep_log_file=True)
    return replace_partition(staged, target_dir, {"year": year, "month": month})
