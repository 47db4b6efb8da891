"""Writers and load modes over version folders (see ``starforge.sinks.versions``)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.operators.relational import conform
from starforge.sinks.small_folders import local_path, write_into_folders
from starforge.sinks.versions import BATCH, CODEC, SNAPSHOT, exists, latest, new_child


def write_parquet(df: DataFrame, table_dir: str) -> str:
    """Replace a table: write a new snapshot; returns its folder."""
    path = new_child(table_dir, SNAPSHOT)
    df.write.parquet(path, compression=CODEC)
    return path


def write_partitioned(df: DataFrame, table_dir: str, by: Sequence[str],
                      layout: str = "rebalance") -> str:
    """Replace a table partitioned into ``key=value`` folders.

    By default adaptive execution splits a partition value holding a large share
    of the rows across several writers and merges small ones.  ``layout="hash"``
    is for keys of very many small values: each value goes to exactly one of the
    shuffle partitions, so the folders are written in parallel with one file each
    (on a local disk as ``starforge.sinks.small_folders`` does it).
    ``layout="in place"`` is for keys of a few values: every task writes its own rows,
    at most one file a value, and nothing is shuffled.
    """
    path = new_child(table_dir, SNAPSHOT)
    if layout == "hash":
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        arranged = df.repartition(n, *by)
        if root := local_path(df.sparkSession, path):
            arranged = write_into_folders(arranged, root, by)
    elif layout == "in place":
        arranged = df
    else:
        arranged = df.hint("rebalance", *by)
    arranged.write.partitionBy(*by).parquet(path, compression=CODEC)
    return path


def replace_partition(df: DataFrame, table_dir: str, partition: Mapping[str, int], layout: str = "rebalance") -> str:
    """Replace one partition of a partitioned table by ``df``, which lacks the partition columns.

    The new version holds this partition alone and supersedes only it (see
    ``read_newest_partitions``); without rows the partition becomes empty.  ``layout`` is that of
    ``write_partitioned``.
    """
    rows = df.withColumns({c: F.lit(v) for c, v in partition.items()})
    path = write_partitioned(rows, table_dir, list(partition), layout)
    folder = "/".join([path, *(f"{c}={v}" for c, v in partition.items())])
    # A partitioned write of no rows makes no folder, and the old partition would stay current.
    if not exists(df.sparkSession, folder):
        df.write.parquet(folder)
    return path


def write_csv_quoted(df: DataFrame, out_dir: str) -> str:
    """CSV with a header line and every field quoted; returns the written folder."""
    path = new_child(out_dir, SNAPSHOT)
    (df.write.option("header", "true").option("quoteAll", "true").option("escape", '"')
     .csv(path))
    return path


def load_append(table_dir: str, df: DataFrame, schema: StructType | None = None,
                stamp: str | None = None) -> str:
    """Append a query result as a new batch, matched to ``schema`` by column position.

    ``stamp`` names the batch (by default a new one), so a derived table can
    pair its batches with the batches they came from.
    """
    out = conform(df, schema, by="position") if schema is not None else df
    path = new_child(table_dir, BATCH, stamp)
    out.write.parquet(path, compression=CODEC)
    return path


def load_replace(table_dir: str, df: DataFrame, schema: StructType | None = None) -> str:
    """Replace all rows of a table with a query result (by position when ``schema`` is given)."""
    out = conform(df, schema, by="position") if schema is not None else df
    return write_parquet(out, table_dir)


def write_clustered(df: DataFrame, table: str, table_dir: str, distribute_by: Sequence[str],
                    sort_by: Sequence[str], buckets: int = 16) -> str:
    """Write a lookup table bucketed on its partition key and sorted on its clustering key.

    The table is registered in the session catalog under ``table`` so reads
    filtered on the bucket column prune buckets.  An earlier external table of that
    name is dropped from the catalog only; its files stay.  A managed table, whose
    files would go with its name, is an error.  Rows are first shuffled by the bucket
    columns, so each bucket is one file; choose ``buckets`` by the table's size.
    """
    spark = df.sparkSession
    path = new_child(table_dir, SNAPSHOT)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} isn't an external table; choose another name")
        spark.sql(f"DROP TABLE {table}")
    (df.repartition(buckets, *distribute_by).write.bucketBy(buckets, *distribute_by).sortBy(*sort_by)
     .option("path", path).format("parquet").saveAsTable(table))
    return path


def reset_tables(spark: SparkSession, root: str, schemas: Mapping[str, StructType]) -> dict[str, str]:
    """Start every named table over empty, with its typed schema.

    Each table gets a new empty snapshot, which supersedes anything stored
    before; earlier versions are left in place.
    """
    names = list(schemas)
    paths = run_concurrently(*[
        (lambda n=n: write_parquet(spark.createDataFrame([], schemas[n]), f"{root.rstrip('/')}/{n}"))
        for n in names])
    return dict(zip(names, paths))


def query_views(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Name each DataFrame as a temporary view and run ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def run_concurrently(*writes: Callable[[], object]) -> list:
    """Run independent writes as concurrent Spark jobs and wait for all of them.

    Each write is its own job; submitting them from separate threads lets
    the scheduler overlap them instead of leaving executors idle between
    jobs.  The first failure is raised after every write has finished.
    """
    if len(writes) <= 1:
        return [w() for w in writes]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [pool.submit(w) for w in writes]
        wait(futures)
    return [f.result() for f in futures]


def register_tables(spark: SparkSession, root: str, names: Sequence[str],
                    database: str = "star") -> list[str]:
    """Name the current version of each stored table in the catalog as ``database.name``.

    Each entry is an external table over the current version folder, so SQL
    reads exactly the committed data.  Re-registering after a new load points
    the name at the new version.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    registered = []
    for name in names:
        path = latest(spark, f"{root.rstrip('/')}/{name}")
        if path is None:
            raise FileNotFoundError(f"no committed version of {name} under {root}")
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{path}'")
        registered.append(f"{database}.{name}")
    return registered


def drop_tables(spark: SparkSession, names: Sequence[str], database: str = "star") -> None:
    """Remove catalog names; the tables are external, so their files stay."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
