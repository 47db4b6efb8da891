"""Every job with reference SQL returns what DuckDB computes from the same tables.

The SQL files live beside the jobs, one per query.  Each job runs over the
sf0.01 tables and over the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from starforge.jobs import arrivals, loads, music, serving
from starforge.operators.quality import CheckFailed
from tests.oracle import SQL_DIR, assert_same, duck

MODULES = [music, serving, arrivals, loads]


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if _job(p.stem) is not None)

# Loads that stop with an error when one of their quality checks fails.
STRICT = {"scheduled_hourly_load", "scheduled_month_backfill", "songplays_after_two_runs",
          "arrivals_star_load"}

# The test tables are far smaller than a real delivery.
ARGUMENTS = {"clean_arrivals": {"min_rows": 100}, "arrivals_star_load": {"min_rows": 100}}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = data_dir / folder
    con = duck(root)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    if name in STRICT and folder == "odd":
        try:
            df = _job(name)(spark, str(root), **ARGUMENTS.get(name, {}))
        except CheckFailed:
            return
        assert_same(df, con, sql)
        return
    assert_same(_job(name)(spark, str(root), **ARGUMENTS.get(name, {})), con, sql)
