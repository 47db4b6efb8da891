"""Incremental loads: each file once, restarts repeat nothing, late files still count."""

from __future__ import annotations

import json
import os

from starforge.operators.keys import sequence_key
from starforge.plans import music
from starforge.sinks.versions import committed_attempts
from starforge.streaming import incremental


def _file(folder, name, rows):
    d = f"{folder}/log_file={name.replace('/', '%2F')}"
    os.makedirs(d, exist_ok=True)
    with open(f"{d}/part-0.json", "w") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")


def _play(ts, level, user="7", item=0, session=1):
    # Made-up log lines for the test.
    return {"artist": "Band", "auth": "Logged In", "firstName": f"N{ts}", "gender": "F",
            "itemInSession": item, "lastName": "L", "length": 200.0, "level": level,
            "location": "X", "method": "PUT", "page": "NextSong", "registration": 1.0,
            "sessionId": session, "song": "Twin", "status": 200, "ts": ts, "userAgent": "a",
            "userId": user}


def test_files_load_once_across_restarts(spark, scratch):
    src, target, ckpt = f"{scratch}/src", f"{scratch}/target", f"{scratch}/ckpt"
    _file(src, "log_data/2018/11/2018-11-02-events-000.json", [_play(2000, "paid"), _play(2000, "paid")])
    incremental.load_incremental(spark, src, target, ckpt).awaitTermination()
    # A late file dated before the first one, then a restart with nothing new.
    _file(src, "log_data/2018/11/2018-11-01-events-000.json", [_play(1000, "free")])
    incremental.load_incremental(spark, src, target, ckpt).awaitTermination()
    incremental.load_incremental(spark, src, target, ckpt).awaitTermination()
    got = incremental.read_incremental_target(spark, target)
    assert sorted(r.ts for r in got.collect()) == [1000, 2000, 2000]
    assert "log_file" in got.columns and dict(got.dtypes)["userId"] == "int"


def test_users_follow_event_order_not_arrival(spark, scratch):
    src, target, ckpt = f"{scratch}/src", f"{scratch}/users", f"{scratch}/ckpt"
    _file(src, "log_data/2018/11/2018-11-05-events-000.json", [_play(5000, "paid")])
    incremental.stream_users(spark, src, target, ckpt).awaitTermination()
    _file(src, "log_data/2018/11/2018-11-01-events-000.json", [_play(1000, "free")])
    incremental.stream_users(spark, src, target, ckpt).awaitTermination()
    row = incremental.read_stream_users(spark, target).first()
    assert (row.first_name, row.level) == ("N1000", "paid")


def test_a_batch_writes_only_the_users_it_changed(spark, scratch):
    src, target, ckpt = f"{scratch}/src", f"{scratch}/users", f"{scratch}/ckpt"
    _file(src, "log_data/2018/11/2018-11-05-events-000.json", [_play(5000, "free", user=str(u)) for u in range(1, 7)])
    incremental.stream_users(spark, src, target, ckpt).awaitTermination()
    _file(src, "log_data/2018/11/2018-11-06-events-000.json", [_play(6000, "paid", user="3")])
    for _ in range(2):
        incremental.stream_users(spark, src, target, ckpt).awaitTermination()
        written = [spark.read.parquet(path).count() for path in committed_attempts(spark, target)]
        assert sum(written) == 7
        levels = {r.user_id: r.level for r in incremental.read_stream_users(spark, target).collect()}
        assert levels == {1: "free", 2: "free", 3: "paid", 4: "free", 5: "free", 6: "free"}


def test_streaming_songplays_ids_grow_per_batch(spark, scratch):
    src, target, ckpt = f"{scratch}/src", f"{scratch}/plays", f"{scratch}/ckpt"
    catalog = spark.createDataFrame(
        [("S1", "A1", "Band", "", None, None, "Twin", 200.0, 0, "song_data/A/B/C/T.json")],
        "song_id string, artist_id string, artist_name string, artist_location string, "
        "artist_latitude double, artist_longitude double, title string, duration double, "
        "year bigint, file_path string")
    _file(src, "log_data/2018/11/2018-11-02-events-000.json", [_play(2000, "paid", item=1)])
    incremental.stream_songplays(spark, src, catalog, target, ckpt).awaitTermination()
    _file(src, "log_data/2018/11/2018-11-01-events-000.json", [_play(1000, "free", item=0)])
    incremental.stream_songplays(spark, src, catalog, target, ckpt).awaitTermination()
    incremental.stream_songplays(spark, src, catalog, target, ckpt).awaitTermination()
    rows = incremental.read_stream_songplays(spark, target).collect()
    assert len(rows) == 2 and {r.song_id for r in rows} == {"S1"}
    late = [r for r in rows if r.level == "free"][0]
    early = [r for r in rows if r.level == "paid"][0]
    assert late.songplay_id > early.songplay_id


def test_backfill_rebuilds_only_its_month(spark, scratch):
    from starforge.sinks.versions import read_newest_partitions
    rows = [("log_data/2018/1/2018-01-01-events-000.json", "free"),
            ("log_data/2018/11/2018-11-01-events-000.json", "free")]
    log = spark.createDataFrame(
        [(f, "Band", "Logged In", "N", "F", 0, "L", 1.0, lvl, "X", "PUT", "NextSong", 1.0, 1,
          "Twin", 200, 1000, "a", "7") for f, lvl in rows],
        "log_file string, artist string, auth string, firstName string, gender string, "
        "itemInSession bigint, lastName string, length double, level string, location string, "
        "method string, page string, registration double, sessionId bigint, song string, "
        "status bigint, ts bigint, userAgent string, userId string")
    target = f"{scratch}/staged"
    stale = log.selectExpr(*[c if c != "level" else "'paid' AS level" for c in log.columns])
    incremental.stage_by_month(stale, target)
    incremental.backfill_period(log, target, 2018, 1)
    got = {(r.month, r.level) for r in read_newest_partitions(spark, target, 2).collect()}
    assert got == {(1, "free"), (11, "paid")}
    assert music.stage_events_typed(log).count() == 2


def test_stop_mid_run_then_restart_repeats_and_skips_nothing(spark, scratch):
    import time
    src, target, ckpt = f"{scratch}/src", f"{scratch}/target", f"{scratch}/ckpt"
    for day in range(1, 6):
        _file(src, f"log_data/2018/11/2018-11-0{day}-events-000.json",
              [_play(day * 1000 + i, "free", item=i) for i in range(3)])
    query = incremental.load_incremental(spark, src, target, ckpt, available_now=False,
                                         max_files_per_trigger=1, interval="0 seconds")
    deadline = time.time() + 120
    while time.time() < deadline:
        progress = query.lastProgress
        if progress and progress["batchId"] >= 1:
            break
        time.sleep(0.2)
    query.stop()
    incremental.load_incremental(spark, src, target, ckpt).awaitTermination()
    got = sorted(r.ts for r in incremental.read_incremental_target(spark, target).collect())
    assert got == sorted(day * 1000 + i for day in range(1, 6) for i in range(3))


def test_second_backfill_and_second_merge_change_nothing(spark, scratch, data_dir):
    from starforge.sinks.versions import read_newest_partitions
    root = str(data_dir / "sf0.001")
    log = spark.read.parquet(f"{root}/play_log.parquet")
    target = f"{scratch}/staged"
    incremental.stage_by_month(log, target)
    incremental.backfill_period(log, target, 2018, 11)
    once = sorted(map(tuple, read_newest_partitions(spark, target, 2).collect()), key=str)
    incremental.backfill_period(log, target, 2018, 11)
    twice = sorted(map(tuple, read_newest_partitions(spark, target, 2).collect()), key=str)
    assert once == twice and len(once) == log.count()
    early, late = log.where("ts < 1541000000000"), log.where("ts >= 1541000000000")
    merged = music.merge_users(music.dim_users_current(early), late)
    again = music.merge_users(merged, late)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, again.collect())) == sorted(
        map(tuple, music.dim_users_current(log).collect()))


def test_backfill_covers_subfolders_and_emptied_months(spark, data_dir, scratch):
    from pyspark.sql import functions as F
    from starforge.sinks.versions import read_newest_partitions
    log = spark.read.parquet(str(data_dir / "sf0.001" / "play_log.parquet")).limit(12)
    # Paths made up for the test: a file in a subfolder, and one outside any month.
    part = F.col("row") % 3
    rows = log.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "log_file", F.when(part == 0, "log_data/2018/11/extra/a.json").when(part == 1, "log_data/2018/11/b.json")
        .otherwise("elsewhere/c.json")).drop("row").cache()
    incremental.stage_by_month(rows, f"{scratch}/log")
    november = read_newest_partitions(spark, f"{scratch}/log", 2).where("year = 2018 and month = 11")
    assert november.count() == 8
    incremental.backfill_period(rows, f"{scratch}/log", 2018, 11)
    assert read_newest_partitions(spark, f"{scratch}/log", 2).where("year = 2018 and month = 11").count() == 8
    incremental.backfill_period(rows.where("log_file like 'elsewhere%'"), f"{scratch}/log", 2018, 11)
    left = read_newest_partitions(spark, f"{scratch}/log", 2)
    assert left.count() == 4 and left.where("year = 2018").count() == 0


def test_file_counts_of_a_name_without_a_date(spark, data_dir):
    from pyspark.sql import functions as F
    from starforge.plans import analytics
    log = spark.read.parquet(str(data_dir / "sf0.001" / "play_log.parquet")).withColumn("log_file", F.lit("x.json"))
    assert [r["late_lines"] for r in analytics.log_file_counts(log).collect()] == [0]


def test_numbering_moves_time_and_session_of_a_play_once(spark, scratch, monkeypatch):
    moved = []

    def number(df, *args, **options):
        moved.append(df.columns)
        return sequence_key(df, *args, **options)

    monkeypatch.setattr(incremental, "sequence_key", number)
    catalog = spark.createDataFrame([], "song_id string, artist_id string, artist_name string, artist_location string, "
                                    "artist_latitude double, artist_longitude double, title string, duration double, "
                                    "year bigint, file_path string")
    src, target = f"{scratch}/src", f"{scratch}/plays"
    _file(src, "log_data/2018/11/2018-11-02-events-000.json", [
        _play(2000, "paid", item=2), _play(2000, "paid", item=1), _play(1000, "free", session=9)])
    incremental.stream_songplays(spark, src, catalog, target, f"{scratch}/ckpt").awaitTermination()
    assert sorted(moved[0]) == sorted([*music.FACT_COLUMNS[1:], "itemInSession"])
    rows = incremental.read_stream_songplays(spark, target).orderBy("songplay_id").collect()
    assert [(r.songplay_id, r.session_id) for r in rows] == [(1, 9), (2, 1), (3, 1)]
