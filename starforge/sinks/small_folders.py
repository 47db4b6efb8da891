"""Tables of very many small ``key=value`` folders on a local or mounted disk.

Hadoop's local file system starts a ``chmod`` process for every new folder and file unless its native
library is installed, which takes far longer than writing a few rows.  Here the tasks of a Spark write
put such folders in place themselves.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sinks.versions import CODEC

# Characters that Spark writes as %XX in folder names.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None if it lies in another kind of store."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = store.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _folder(key: str, value: str | None) -> str:
    return f"{key}={_ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', value) if value else '__HIVE_DEFAULT_PARTITION__'}"


def _writer(root: str, by: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for number, batch in enumerate(batches):
            table = pa.Table.from_batches([batch])
            rows, start = table.drop_columns(list(by)), 0
            for values, same in groupby(zip(*(table[key].to_pylist() for key in by))):
                count = sum(1 for _ in same)
                folder = os.path.join(root, *map(_folder, by, values))
                os.makedirs(folder, exist_ok=True)
                # A repeated task writes the same rows under the same names; hidden files are not read.
                name = f"part-{task.partitionId():05d}-{number:05d}.{CODEC}.parquet"
                unfinished = f"{folder}/.{name}.{task.taskAttemptId()}"
                pq.write_table(rows.slice(start, count), unfinished, compression=CODEC, use_dictionary=False)
                os.replace(unfinished, f"{folder}/{name}")
                start += count
        yield from ()
    return write


def write_into_folders(df: DataFrame, root: str, by: Sequence[str]) -> DataFrame:
    """``df`` as a plan that writes its rows into folders below the local ``root`` and yields none.

    Each value of ``by`` must lie in one partition.  Write the result to the same folder with
    ``partitionBy``: that runs the tasks and marks the table as complete once all have ended.
    """
    texts = df.withColumns({key: F.col(key).cast("string") for key in by})
    # In a full order, a repeated task cuts its rows into the same batches.
    return texts.sortWithinPartitions(*by, *(c for c in df.columns if c not in by)).mapInArrow(_writer(root, by), df.schema)
