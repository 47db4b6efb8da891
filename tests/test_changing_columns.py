"""Files whose columns change: nothing is lost, every change is reported."""

from __future__ import annotations

import json
import os

import pytest

from starforge.plans import changing_columns


def _write(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines))


def test_changed_columns_keep_their_values(spark, scratch):
    """Made-up lines; folder 10 comes after folder 9."""
    _write(f"{scratch}/in/9/a.json", {"userId": "7", "status": 200, "length": 3, "big": 2**60 + 1}, "", {"userId": "8", "ok": True})
    _write(f"{scratch}/in/10/b.json", {"userId": "9", "status": "ok", "length": 3.25, "note": None})
    _write(f"{scratch}/in/10/c.json", {"USERID": "10", "status": 1.5, "note": {"a": [1]}, "ok": False})
    _write(f"{scratch}/in/11/d.json", {"userid": "11", "odd name": 5, "length": 1e300})
    for _ in range(2):
        changes = changing_columns.load_changing_files(spark, f"{scratch}/in", f"{scratch}/out")
    table = changing_columns.read_lines(spark, f"{scratch}/out")
    assert dict(table.dtypes) == {"userId": "string", "status": "string", "length": "double", "big": "bigint",
                                  "ok": "boolean", "note": "string", "odd name": "bigint"}
    rows = {r["userId"]: tuple(r[c] for c in ("status", "length", "big", "ok", "note", "odd name")) for r in table.collect()}
    assert rows == {"7": ("200", 3.0, 2**60 + 1, None, None, None), "8": (None, None, None, True, None, None),
                    "9": ("ok", 3.25, None, None, None, None), "10": ("1.5", None, None, False, '{"a":[1]}', None),
                    "11": (None, 1e300, None, None, None, 5)}
    assert {tuple(r)[:3] for r in changes.collect()} == {
        ("in/10", "userId", "respelled"), ("in/10", "status", "retyped"), ("in/10", "length", "retyped"),
        ("in/10", "big", "missing"), ("in/10", "note", "new"), ("in/11", "USERID", "respelled"),
        ("in/11", "status", "missing"), ("in/11", "big", "missing"), ("in/11", "ok", "missing"),
        ("in/11", "note", "missing"), ("in/11", "odd name", "new")}


def test_lines_that_are_no_objects_and_empty_folders_are_refused(spark, scratch):
    _write(f"{scratch}/in/1/a.json", "[1, 2]")
    with pytest.raises(ValueError, match="in/1"):
        changing_columns.load_changing_files(spark, f"{scratch}/in", f"{scratch}/out")
    _write(f"{scratch}/none/1/a.json", "")
    with pytest.raises(FileNotFoundError):
        changing_columns.load_changing_files(spark, f"{scratch}/none", f"{scratch}/out")


def test_gzipped_files_are_loaded(spark, scratch):
    spark.range(3).coalesce(1).write.json(f"{scratch}/in/9", compression="gzip")
    changing_columns.load_changing_files(spark, f"{scratch}/in", f"{scratch}/out")
    assert changing_columns.read_lines(spark, f"{scratch}/out").count() == 3
