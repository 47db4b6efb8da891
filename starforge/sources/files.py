"""Raw file readers: JSON logs and catalogs, CSV exports, Parquet folders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starforge.operators.relational import conform
from starforge.schemas import RAW_LOG, RAW_SONG

# JSON-lines files, plain or compressed.
JSON_FILES = "*.{json,json.gz}"


def _strings(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType()) for f in schema.fields])


def scan_json_tree(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Every JSON file, plain or gzipped, at any depth under ``root``, one row per JSON line.

    Every record of every file is read.  Malformed lines fail the read.
    """
    reader = (spark.read.option("recursiveFileLookup", "true")
              .option("pathGlobFilter", JSON_FILES).option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(root)


def scan_json_glob(spark: SparkSession, glob: str, schema: StructType | None = None) -> DataFrame:
    """JSON lines from a fixed-depth glob such as ``song_data/*/*/*/*.json``."""
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(glob)


def stage_json_auto(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load JSON into typed columns, matching keys to column names.

    Values are read as text under the source's own key names and then cast,
    so a number written as ``"15"`` still loads and a value that does not
    parse becomes NULL instead of silently dropping the field.
    """
    raw = (spark.read.schema(_strings(schema)).option("recursiveFileLookup", "true")
           .option("pathGlobFilter", JSON_FILES).json(path))
    return conform(raw, schema, by="name")


def stage_json_paths(spark: SparkSession, path: str, schema: StructType,
                     paths: Sequence[str]) -> DataFrame:
    """Load JSON through a list of JSONPaths: the n-th path fills the n-th column."""
    if len(paths) != len(schema.fields):
        raise ValueError(f"{len(paths)} JSONPaths for {len(schema.fields)} columns")
    lines = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", JSON_FILES).text(path))
    raw = lines.select(*[F.get_json_object("value", p).alias(f.name)
                         for p, f in zip(paths, schema.fields)])
    return conform(raw, schema, by="position")


def stage_period(root: str, execution_date: dt.date | dt.datetime,
                 backfill: bool = False) -> list[str]:
    """Folders to stage: the whole root, or in backfill only ``root/<year>/<month>``.

    The month folder is matched exactly, written with or without a leading
    zero, so month 1 never selects 10, 11 or 12.
    """
    base = root.rstrip("/")
    if not backfill:
        return [base]
    y, m = execution_date.year, execution_date.month
    return sorted({f"{base}/{y}/{m}", f"{base}/{y}/{m:02d}"})


def month_folder_filter(column: str, prefix: str, year: int, month: int):
    """Rows whose file path lies directly in ``prefix/<year>/<month>/``, month padded or not."""
    col = F.col(column)
    conds = []
    for m in sorted({str(month), f"{month:02d}"}):
        folder = f"{prefix.rstrip('/')}/{year}/{m}/"
        rest = F.substring(col, len(folder) + 1, 1_000_000)
        conds.append(col.startswith(folder) & (F.length(rest) > 0) & ~rest.contains("/"))
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def scan_csv_dir(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV file in a folder, at any depth, as text columns, skipping each header line.

    As with a plain CSV reader every field is text: an empty field is the
    empty string, never NULL.  A quoted field may hold commas, quotes and line breaks, so
    each file is read by one task.
    """
    raw = (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
           .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
           .option("inferSchema", "false").option("encoding", "UTF-8").csv(path))
    return raw.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A delimited file with a header, column types inferred."""
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep)


def scan_csv_strings(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A delimited file with a header, every column text; short rows pad with NULL."""
    return spark.read.csv(path, header=True, sep=sep)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder."""
    return spark.read.parquet(path)


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString()).rstrip("/")


def path_below_parent(spark: SparkSession, root: str):
    """The reading file's path relative to the parent of ``root`` (``log_data/2018/11/...``)."""
    parent = _qualified(spark, root).rsplit("/", 1)[0] + "/"
    full = F.col("_metadata.file_path")
    return F.when(full.startswith(parent), F.substring(full, len(parent) + 1, 1_000_000)).otherwise(full)


def scan_log_files(spark: SparkSession, log_root: str) -> DataFrame:
    """Every JSON-lines log file under ``log_root``, with ``log_file`` naming its file.

    ``log_file`` is the path below the root's parent (``log_data/2018/11/...json``),
    the shape the loads and backfills select months by.
    """
    lines = scan_json_tree(spark, log_root, RAW_LOG)
    return lines.select(path_below_parent(spark, log_root).alias("log_file"), *RAW_LOG.fieldNames())


def scan_song_files(spark: SparkSession, song_root: str) -> DataFrame:
    """Every song record under ``song_root``, with ``file_path`` naming its file."""
    records = scan_json_tree(spark, song_root, RAW_SONG)
    return records.select(*RAW_SONG.fieldNames(), path_below_parent(spark, song_root).alias("file_path"))


def scan_event_csv(spark: SparkSession, csv_root: str) -> DataFrame:
    """Every event CSV under ``csv_root`` as text, with ``csv_file`` naming its file."""
    rows = scan_csv_dir(spark, csv_root)
    return rows.select(path_below_parent(spark, csv_root).alias("csv_file"), *rows.columns)


def _existing(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        if p.getFileSystem(conf).exists(p):
            found.append(path)
    return found


def scan_log_period(spark: SparkSession, log_root: str, execution_date: dt.date | dt.datetime,
                    backfill: bool = False) -> DataFrame:
    """The log lines a scheduled run stages: all of ``log_root``, or one month's folder.

    In backfill mode only ``log_root/<year>/<month>`` is listed and read
    (month written with or without a leading zero), so other months' files
    are never opened.  ``log_file`` keeps each line's path below the root's
    parent, as ``scan_log_files`` gives it.
    """
    folders = _existing(spark, stage_period(log_root, execution_date, backfill))
    if not folders:
        return spark.createDataFrame([], StructType([StructField("log_file", StringType()),
                                                     *RAW_LOG.fields]))
    reader = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", JSON_FILES)
              .option("mode", "FAILFAST").schema(RAW_LOG))
    lines = reader.json(folders)
    return lines.select(path_below_parent(spark, log_root).alias("log_file"), *RAW_LOG.fieldNames())
