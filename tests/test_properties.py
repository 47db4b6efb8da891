"""Properties: results do not depend on partitioning, hot keys, or how batches arrive."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from starforge.jobs import music as music_jobs
from starforge.plans import analytics, music


def test_row_fact_ignores_input_partitioning(spark, data_dir):
    root = str(data_dir / "sf0.001")
    log = spark.read.parquet(f"{root}/play_log.parquet")
    catalog = spark.read.parquet(f"{root}/song_files.parquet")
    one = music.songplays_row(log.coalesce(1), catalog.coalesce(1)).collect()
    many = music.songplays_row(log.repartition(7), catalog.repartition(5)).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)
    plays = log.where(F.col("page") == "NextSong").count()
    assert len(one) == plays and sorted(r.songplay_id for r in one) == list(range(1, plays + 1))


def test_hot_user_with_a_third_of_the_plays(spark):
    # Made-up plays for the test: user 5 holds a third of them and changes level midway.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        user = "5" if i % 3 == 0 else str(rng.randint(6, 40))
        level = "paid" if (user == "5" and i > 1500) else rng.choice(["free", "paid"])
        rows.append(("f", "Band", "Logged In", f"F{i}", "F", i % 7, f"L{i}", 1.0, level, "X",
                     "PUT", "NextSong", 1.0, i // 7, "Twin", 200, 10_000 + rng.randint(0, 5000),
                     "a", user))
    log = spark.createDataFrame(rows, (
        "log_file string, artist string, auth string, firstName string, gender string, "
        "itemInSession bigint, lastName string, length double, level string, location string, "
        "method string, page string, registration double, sessionId bigint, song string, "
        "status bigint, ts bigint, userAgent string, userId string")).repartition(6)
    got = {r.user_id: r for r in music.dim_users_current(log).collect()}
    ordered = sorted(rows, key=lambda r: (r[16], r[13], r[5]))
    for user in ("5", "6", "17"):
        mine = [r for r in ordered if r[18] == user]
        if not mine:
            continue
        first, last = mine[0], mine[-1]
        assert (got[int(user)].first_name, got[int(user)].level) == (first[3], last[8])


def test_top_artists_equal_a_brute_force_count(spark, data_dir):
    root = str(data_dir / "sf0.01")
    fact = music_jobs.songplays_row(spark, root).collect()
    counts = Counter(r.artist_id for r in fact if r.artist_id is not None)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.artist_id, r.plays) for r in music_jobs.top_played_artists(spark, root).collect()]
    assert got == want


def test_play_counts_need_no_fact_ids(spark, data_dir):
    root = str(data_dir / "sf0.001")
    log = spark.read.parquet(f"{root}/play_log.parquet")
    catalog = spark.read.parquet(f"{root}/song_files.parquet")
    fact = music.songplays_row(log, catalog, with_id=False)
    brute = Counter((r.song_id, r.artist_id) for r in fact.collect() if r.song_id is not None)
    counted = {(r.song_id, r.artist_id): r.plays for r in music.play_counts_by_song(log, catalog).collect()}
    assert counted == dict(brute)
    hours = {r.hour: (r.plays, r.users) for r in analytics.plays_by_hour(fact).collect()}
    quick = {r.hour: (r.plays, r.users) for r in analytics.plays_by_hour(music.row_fact_play_times(log)).collect()}
    assert quick == hours
    by_fact = Counter(r.start_time.hour for r in fact.collect())
    assert {h: p for h, (p, _) in hours.items()} == dict(by_fact)
