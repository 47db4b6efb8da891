"""Facts whose ids are open: every other column against SQL, and the ids' own rules."""

from __future__ import annotations

from pathlib import Path

import pytest

from starforge.jobs import arrivals, loads, music

SQL_DIR = Path(__file__).resolve().parents[1] / "starforge" / "jobs" / "sql_without_ids"

JOBS = {"songplays_warehouse": music.songplays_warehouse, "warehouse_load": loads.warehouse_load,
        "songplays_lake": music.songplays_lake, "lake_load": loads.lake_load}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_counts_within_ten_percent(spark, data_dir, folder):
    root = str(data_dir / folder)
    exact = {r.ordinal: r.distinct_values for r in arrivals.arrivals_distinct_counts(spark, root).collect()}
    approx = {r.ordinal: r.approx_distinct for r in arrivals.arrivals_approx_distinct_counts(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.1 * v
