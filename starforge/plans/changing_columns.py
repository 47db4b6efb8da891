"""Load JSON-lines files whose columns change over time into one table, without losing a value.

Columns and their types are found from the files, folder by folder, in one distributed pass.  A second
pass reads every line with the columns of all folders.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, LongType, NullType, NumericType, StructType

from starforge.sinks.versions import read_latest
from starforge.sinks.writers import load_replace
from starforge.sources.files import JSON_FILES, path_below_parent

CHANGES = "folder string, column string, change string, before string, now string"
WHOLE, NUMBER, BOOLEAN, TEXT = "bigint", "double", "boolean", "string"

# A column's spellings in one folder, each with the type of its values there (None: only nulls).
Spellings = dict[str, str | None]


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the JSON files, plain or gzipped, below ``root``, parsed, with the folder that it lies in."""
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", JSON_FILES).text(root)
    folder = F.regexp_extract(path_below_parent(spark, root), "^(.*)/", 1)
    return lines.where(F.trim("value") != "").select(folder.alias("folder"), F.parse_json("value").alias("line"))


def _table_type(kind: DataType) -> str | None:
    if isinstance(kind, NullType):
        return None
    if isinstance(kind, LongType):
        return WHOLE
    if isinstance(kind, DecimalType) and kind.scale == 0:
        return TEXT  # whole numbers of more than 64 bits
    if isinstance(kind, NumericType):
        return NUMBER
    return BOOLEAN if isinstance(kind, BooleanType) else TEXT


def folder_columns(lines: DataFrame) -> dict[str, dict[str, Spellings]]:
    """The columns of every folder by lower-case name, earliest folder first.

    Folders are in order of their paths, with numbers in them compared as numbers.
    """
    kinds = lines.groupBy("folder").agg(F.schema_of_variant_agg("line").alias("kinds")).collect()
    found = {}
    for folder, text in sorted(kinds, key=lambda r: re.sub(r"\d+", lambda n: n[0].zfill(20), r[0])):
        schema = DataType.fromDDL(text.replace("OBJECT<", "STRUCT<"))
        if not isinstance(schema, StructType):
            raise ValueError(f"{folder} has lines that aren't JSON objects")
        columns = found.setdefault(folder, {})
        for field in schema.fields:
            columns.setdefault(field.name.lower(), {})[field.name] = _table_type(field.dataType)
    return found


def column_changes(folders: dict[str, dict[str, Spellings]]) -> list[tuple]:
    """What each folder changes against the ones before it: (folder, column, change, before, now).

    A column is new, missing (in every folder that lacks it), respelled or retyped.
    """
    changes, seen = [], {}
    types = lambda spellings: ", ".join(sorted({t for t in spellings.values() if t}))
    for number, (folder, columns) in enumerate(folders.items()):
        for name, now in columns.items():
            before = seen.get(name)
            if before is None:
                if number:
                    changes.append((folder, next(iter(now)), "new", None, types(now)))
                continue
            if before.keys() != now.keys():
                changes.append((folder, next(iter(before)), "respelled", ", ".join(before), ", ".join(now)))
            if types(before) and types(now) and types(before) != types(now):
                changes.append((folder, next(iter(now)), "retyped", types(before), types(now)))
        changes += [(folder, next(iter(seen[name])), "missing", types(seen[name]), None) for name in seen if name not in columns]
        # Where a folder has only nulls, the type known before still stands.
        seen |= {name: now if types(now) or name not in seen else dict.fromkeys(now, types(seen[name]))
                 for name, now in columns.items()}
    return changes


def merged_columns(folders: dict[str, dict[str, Spellings]]) -> list[Column]:
    """One expression over ``line`` per column, named as in the earliest folder that has it.

    Whole numbers and fractions together become fractions; any other mixture becomes text.
    """
    merged: dict[str, Spellings] = {}
    kinds: dict[str, set[str]] = {}
    for columns in folders.values():
        for name, spellings in columns.items():
            merged[name] = merged.get(name, {}) | spellings
            kinds.setdefault(name, set()).update(t for t in spellings.values() if t)
    out = []
    for name, spellings in merged.items():
        found = kinds[name]
        kind = found.copy().pop() if len(found) == 1 else NUMBER if found == {WHOLE, NUMBER} else TEXT
        values = [F.variant_get("line", f'$["{spelling}"]', kind) for spelling in spellings]
        out.append(F.coalesce(*values).alias(next(iter(spellings))))
    return out


def load_changing_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Bring all JSON-lines files below ``root`` into one table, replacing what was loaded before.

    Names that differ only in case are one column.  A column that a line lacks is NULL there.  A line
    that isn't JSON fails the load.  Returns the changes of columns, one row per folder and change;
    they are stored as well.  ``read_lines`` gives the table.
    """
    lines = scan_lines(spark, root)
    folders = folder_columns(lines)
    if not folders:
        raise FileNotFoundError(f"no lines in JSON files below {root}")
    load_replace(f"{out}/lines", lines.select(*merged_columns(folders)))
    load_replace(f"{out}/column_changes", spark.createDataFrame(column_changes(folders), CHANGES))
    return read_latest(spark, f"{out}/column_changes")


def read_lines(spark: SparkSession, out: str) -> DataFrame:
    """The table that ``load_changing_files`` stored."""
    return read_latest(spark, f"{out}/lines")
