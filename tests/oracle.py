"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["play_log", "song_files", "event_csv", "immigration_records", "city_demographics",
          "port_codes", "code_labels"]

SQL_DIR = Path(__file__).resolve().parents[1] / "starforge" / "jobs" / "sql"


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def assert_same(df, con, sql: str) -> None:
    """Same columns and the same multiset of rows (floats to nine digits)."""
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols
    got, expected = rows_of(df.collect()), rows_of(want)
    assert len(got) == len(expected)
    assert got == expected
