"""The star from raw JSON folders: loaded whole, then one month again."""

from __future__ import annotations

import json
import os

import pytest

from starforge.plans import folders


def _play(user: str, ts: int, level: str, song: str = "A Song") -> str:
    return json.dumps({"page": "NextSong", "userId": user, "firstName": "Ada", "lastName": "B", "gender": "F", "auth": "Logged In",
                       "level": level, "ts": ts, "sessionId": 7, "itemInSession": 1, "song": song, "artist": "An Artist",
                       "length": 100.2, "location": "Here", "userAgent": "x"})


def _write(path: str, *lines: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(lines))


@pytest.fixture()
def raw(scratch) -> str:
    """Made-up plays; the November file has a line of October."""
    _write(f"{scratch}/log_data/2018/10/a.json", _play("1", 1538400000000, "free"), _play("2", 1538400001000, "free"))
    _write(f"{scratch}/log_data/2018/11/b.json", _play("1", 1541100000000, "old"), _play("3", 1538400002000, "old"))
    _write(f"{scratch}/song_data/A/A/A/s.json", json.dumps(
        {"song_id": "S1", "title": "A Song", "artist_id": "R1", "artist_name": "An Artist", "duration": 100.4, "year": 0, "num_songs": 1}))
    return scratch



def test_a_reload_touches_its_own_month_only(spark, raw):
    log, out = f"{raw}/log_data", f"{raw}/star"
    folders.load_folders(spark, log, f"{raw}/song_data", out)
    star = folders.read_star(spark, out)
    assert {tuple(r) for r in star["songplays"].select("user_id", "level", "song_id").collect()} == {
        (1, "free", "S1"), (2, "free", "S1"), (1, "old", "S1"), (3, "old", "S1")}
    october = {f for f in star["songplays"].inputFiles() if "log_month=10" in f}

    _write(f"{log}/2018/11/b.json", _play("1", 1541100000000, "paid"), _play("3", 1538400002000, "paid"))
    _write(f"{log}/2018/10/a.json", "no JSON: reading this file would fail")
    for _ in range(2):
        checks = folders.reload_month(spark, log, out, 2018, 11)
        assert all(r["passed"] for r in checks.collect())
        star = folders.read_star(spark, out)
        assert sorted(r["level"] for r in star["songplays"].collect()) == ["free", "free", "paid", "paid"]
        assert {f for f in star["songplays"].inputFiles() if "log_month=10" in f} == october
        assert sorted(tuple(r) for r in star["users"].select("user_id", "level").collect()) == [
            (1, "free"), (1, "paid"), (2, "free"), (3, "paid")]
        assert star["time"].count() == 4


def test_an_emptied_month_folder_empties_the_month(spark, raw):
    log, out = f"{raw}/log_data", f"{raw}/star"
    folders.load_folders(spark, log, f"{raw}/song_data", out)
    _write(f"{log}/2018/11/b.json")
    folders.reload_month(spark, log, out, 2018, 11)
    star = folders.read_star(spark, out)
    assert star["songplays"].count() == star["users"].count() == star["time"].count() == 2


def test_plays_are_stored_by_the_task_that_read_them(spark, raw):
    _write(f"{raw}/log_data/2018/10/c.json", _play("4", 1538400003000, "free"))
    folders.load_folders(spark, f"{raw}/log_data", f"{raw}/song_data", f"{raw}/star")
    plays = folders.read_star(spark, f"{raw}/star")["songplays"]
    assert plays.count() == 5
    # One file for each log file of October: shuffled rows would come together in one.
    assert len({f for f in plays.inputFiles() if "log_month=10" in f}) == 2
