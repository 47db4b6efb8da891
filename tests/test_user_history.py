"""User versions over time: late plays, returns to earlier values, untouched users."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from starforge.plans import user_history
from starforge.schemas import RAW_LOG

HOUR = 3_600_000
COLUMNS = ["log_file", "page", "userId", "firstName", "lastName", "gender", "level", "ts", "sessionId", "itemInSession"]
SCHEMA = "log_file string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_LOG.fields)


def _log(spark, rows):
    """Made-up log lines from tuples in the order of COLUMNS."""
    full = [dict(zip(COLUMNS, r)) for r in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in ["log_file", *RAW_LOG.fieldNames()]) for r in full], SCHEMA)


def _play(file, user, ts, level, item=0, last="B"):
    return (file, "NextSong", user, "Ada", last, None, level, ts, 1, item)


def _expected(rows):
    """Versions by one pass over each user's plays in order."""
    plays = sorted((int(r[2]), r[7], r[8], r[9], r[4], r[6]) for r in rows if r[1] == "NextSong" and r[2].strip())
    out = []
    for user, own in itertools.groupby(plays, key=lambda p: p[0]):
        runs = [list(g) for _, g in itertools.groupby(own, key=lambda p: p[4:])]
        out += [(user, n, run[0][4], run[0][5], run[0][1], runs[n][0][1] if n < len(runs) else None, len(run))
                for n, run in enumerate(runs, 1)]
    return out


def _stored(spark, out):
    rows = user_history.read_versions(spark, out).selectExpr(
        "user_id", "version", "last_name", "level", "unix_millis(valid_from)", "unix_millis(valid_to)", "plays").collect()
    return sorted(tuple(r) for r in rows)


def _files_by_bucket(spark, out):
    files = sorted(user_history.read_plays(spark, out).inputFiles(), key=_bucket)
    return {bucket: sorted(own) for bucket, own in itertools.groupby(files, key=_bucket)}


def _bucket(file):
    return re.search(r"bucket=\d+", file)[0]


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_in_any_order_equal_one_pass_over_all_plays(spark, scratch, seed):
    draw = random.Random(seed)
    rows = [_play(f"f{draw.randrange(3)}", draw.choice(["5", "5", "5", " 6", "7"]), draw.randrange(40 * HOUR),
                  draw.choice(["free", "free", "paid"]), item, draw.choice(["B", "B", "B", "C"])) for item in range(150)]
    rows += rows[:5] + [("f0", "Home", "5", "Ada", "Z", None, "paid", 5, 1, 1), _play("f1", "", 7, "free")]
    for file in ("f2", "f0", "f2", "f1"):
        user_history.add_log_files(_log(spark, [r for r in rows if r[0] == file]), f"{scratch}/users")
    assert _stored(spark, f"{scratch}/users") == _expected(rows)
    plays = user_history.read_plays(spark, f"{scratch}/users")
    versions = user_history.read_versions(spark, f"{scratch}/users")
    assert plays.count() == plays.join(versions, ["user_id", "version", "last_name", "level"]).count() == 155


def test_a_late_play_splits_a_version_and_leaves_other_users_files(spark, scratch):
    out = f"{scratch}/users"
    user_history.add_log_files(_log(spark, [_play("a", str(u), t * HOUR, "free") for u in range(1, 9) for t in (1, 9)]), out)
    before = _files_by_bucket(spark, out)
    user_history.add_log_files(_log(spark, [_play("b", "1", 5 * HOUR, "paid")]), out)
    assert [r[1:] for r in _stored(spark, out) if r[0] == 1] == [
        (1, "B", "free", HOUR, 5 * HOUR, 1), (2, "B", "paid", 5 * HOUR, 9 * HOUR, 1), (3, "B", "free", 9 * HOUR, None, 1)]
    after = _files_by_bucket(spark, out)
    assert before.keys() == after.keys()
    assert len([bucket for bucket in before if before[bucket] != after[bucket]]) == 1


def test_an_empty_log_gives_no_history(spark, scratch):
    user_history.add_log_files(_log(spark, []), f"{scratch}/users")
    assert user_history.read_versions(spark, f"{scratch}/users").count() == 0
