"""The command-line entry runs a job by name."""

from __future__ import annotations

from starforge.__main__ import available_jobs, main
from starforge.sinks.versions import read_latest


def test_every_job_is_reachable_by_name():
    jobs = available_jobs()
    assert {"top_played_artists", "star_row_load", "clean_arrivals", "serving_tables_load"} <= set(jobs)


def test_run_and_save_a_job(spark, data_dir, scratch, capsys):
    assert main(["top_played_artists", str(data_dir / "sf0.001"), "--save", f"{scratch}/top"], spark) == 0
    saved = read_latest(spark, f"{scratch}/top")
    assert saved.columns == ["rank", "artist_id", "name", "plays"] and saved.count() > 0
    assert main(["plays_by_hour", str(data_dir / "sf0.001"), "--show", "3"], spark) == 0
    assert "hour" in capsys.readouterr().out
