"""Generated keys: dense sequence numbers and unique ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import scratch_dir
from starforge.sinks.versions import CODEC

_PART = "__sk_part"
_MONO = "__sk_mono"
_OFFSET = "__sk_offset"
_COUNT = "__sk_count"


def sequence_key(df: DataFrame, order: Sequence[str | Column], name: str = "id",
                 start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in ``order``, without a single-task window.

    The rows are range-partitioned on ``order`` and sorted within each
    partition, so partition ``p`` holds a contiguous slice of the order.  Each
    row's position inside its partition comes from
    ``monotonically_increasing_id`` and the partition's starting offset from a
    running sum over per-partition counts.  That count table has one row per
    partition, so broadcasting it is bounded; the rows are shuffled once.  Every
    input is numbered this way, whatever its size: ``spark.sql.shuffle.partitions``
    (or ``num_partitions``) sets how many ranges there are at most, and adaptive
    execution merges neighbouring ranges that turn out small.

    The numbered rows are written as Parquet to the shared checkpoint folder
    before they are counted: the counts and the ids then come from the same
    stored rows, whatever plan produced the input, and a lost executor
    re-reads them instead of re-deriving different partition boundaries.
    Rows that tie on the whole order may swap numbers.
    """
    spark = df.sparkSession
    stored = scratch_dir(spark, "sequence")
    (df.repartitionByRange(*([num_partitions] if num_partitions else []), *order)
     .sortWithinPartitions(*order)
     .withColumn(_PART, F.spark_partition_id())
     .withColumn(_MONO, F.monotonically_increasing_id())
     .write.parquet(stored, compression=CODEC))
    ranged = spark.read.parquet(stored)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    position = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), _PART)
            .withColumn(name, (position + F.col(_OFFSET) + F.lit(start)).cast("long"))
            .drop(_PART, _MONO, _OFFSET))


def unique_id(df: DataFrame, name: str = "id") -> DataFrame:
    """A unique, not consecutive 64-bit id per row.

    The values depend on partitioning, so write the result once and read it
    back before using the ids in a second table.
    """
    return df.withColumn(name, F.monotonically_increasing_id())
