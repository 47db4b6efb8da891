"""Immutable version folders for stored tables.

A table folder holds children ``v=<stamp>`` (snapshot tables: the newest
committed one is current) or ``batch=<stamp>`` (append-only tables: every
committed batch is part of the table).  A child counts once Spark's commit has
written its ``_SUCCESS`` marker, so a reader never sees a half-written load and
a replace takes effect only when complete.  Old versions stay in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SNAPSHOT = "v"
BATCH = "batch"
# Stored tables are about a third smaller than with Spark's default codec.
CODEC = "zstd"


def new_stamp() -> str:
    """A sortable, unique version stamp."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_child(table_dir: str, kind: str = SNAPSHOT, stamp: str | None = None) -> str:
    """Path of a new, unused version (or batch) folder of a table."""
    return f"{table_dir.rstrip('/')}/{kind}={stamp or new_stamp()}"


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(path)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    return bool(_glob(spark, path))


def committed(spark: SparkSession, table_dir: str, kind: str = SNAPSHOT) -> list[str]:
    """Committed child folders of a table, oldest first."""
    markers = _glob(spark, f"{table_dir.rstrip('/')}/{kind}=*/_SUCCESS")
    return [m.rsplit("/", 1)[0] for m in markers]


def latest(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed snapshot of a table, or None."""
    found = committed(spark, table_dir, SNAPSHOT)
    return found[-1] if found else None


def read_latest(spark: SparkSession, table_dir: str,
                schema: StructType | None = None) -> DataFrame:
    """The current snapshot; an empty table of ``schema`` when none exists."""
    path = latest(spark, table_dir)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {table_dir}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def read_batches(spark: SparkSession, table_dir: str,
                 schema: StructType | None = None) -> DataFrame:
    """An append-only table: every committed batch."""
    paths = committed(spark, table_dir, BATCH)
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed batch under {table_dir}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def read_newest_partitions(spark: SparkSession, table_dir: str, depth: int) -> DataFrame:
    """A partitioned table built from several loads, each load a snapshot folder.

    A load may hold every partition (a full rebuild) or only some (a backfill
    of one month).  For each partition the newest committed load holding it
    wins, so rebuilding one partition leaves every other partition's files as
    they were.  Partition columns are recovered from the folder names; a column that
    a load lacks is NULL in its rows.
    """
    loads = committed(spark, table_dir, SNAPSHOT)
    owner: dict[str, str] = {}
    for load in loads:
        for leaf in _glob(spark, load + "/*" * depth):
            if leaf.rsplit("/", 1)[-1].startswith(("_", ".")):
                continue
            owner[leaf[len(load):]] = load
    if not owner:
        raise FileNotFoundError(f"no committed partition under {table_dir}")
    by_load: dict[str, list[str]] = {}
    for key, load in owner.items():
        by_load.setdefault(load, []).append(load + key)
    parts = [spark.read.option("basePath", load).parquet(*sorted(leaves))
             for load, leaves in sorted(by_load.items())]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def committed_attempts(spark: SparkSession, table_dir: str) -> list[str]:
    """One committed attempt folder per batch of a streaming sink (see ``write_batch_once``)."""
    markers = _glob(spark, f"{table_dir.rstrip('/')}/{BATCH}=*/attempt=*/_SUCCESS")
    chosen: dict[str, str] = {}
    for m in markers:
        attempt = m.rsplit("/", 1)[0]
        batch = attempt.rsplit("/", 1)[0]
        chosen.setdefault(batch, attempt)
    return [chosen[b] for b in sorted(chosen)]


def write_batch_once(df: DataFrame, table_dir: str, batch_id: int) -> str | None:
    """Write one micro-batch exactly once, even when the batch is replayed.

    A replayed batch whose earlier attempt committed is skipped; an attempt
    that failed half-way is ignored by readers, and the new attempt writes
    beside it.  Returns the written folder, or None when skipped.
    """
    batch_dir = f"{table_dir.rstrip('/')}/{BATCH}={batch_id:012d}"
    if _glob(df.sparkSession, f"{batch_dir}/attempt=*/_SUCCESS"):
        return None
    path = f"{batch_dir}/attempt={new_stamp()}"
    df.write.parquet(path, compression=CODEC)
    return path


def read_attempts(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """Every committed micro-batch of a streaming sink."""
    paths = committed_attempts(spark, table_dir)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
