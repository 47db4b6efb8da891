"""The music variants on small made-up logs and catalogs with odd rows."""

from __future__ import annotations

import datetime as dt

from starforge.plans import analytics, music

LOG = ("log_file string, artist string, auth string, firstName string, gender string, "
       "itemInSession bigint, lastName string, length double, level string, location string, "
       "method string, page string, registration double, sessionId bigint, song string, "
       "status bigint, ts bigint, userAgent string, userId string")
CATALOG = ("song_id string, num_songs bigint, artist_id string, artist_latitude double, "
           "artist_longitude double, artist_location string, artist_name string, title string, "
           "duration double, year bigint, file_path string")

F1 = "log_data/2018/11/2018-11-21-events-000.json"


def line(ts, item, song, artist, length, user="15", level="paid", first="Lily", last="Koch",
         page="NextSong", session=818):
    return (F1, artist, "Logged In", first, "F", item, last, length, level, "Place, ST", "PUT",
            page, 1.5e12, session, song, 200, ts, "agent", user)


def catalog(spark):
    rows = [
        ("SOB", 1, "AR1", None, None, "", "Band", "Twin", 200.0, 0, "song_data/A/A/B/TRB.json"),
        ("SOA", 1, "AR1", float("nan"), None, "", "Band", "Twin", 200.0, 1999, "song_data/A/A/C/TRC.json"),
        ("SOC", 1, "AR2", 1.0, 2.0, "Town", "Solo", "Round", 153.1, 2001, "song_data/A/A/A/TRA.json"),
        ("SOC", 1, "AR2", 1.0, 2.0, "Town", "Solo ", "Round", 153.4, 2002, "song_data/A/A/D/TRD.json"),
    ]
    return spark.createDataFrame(rows, CATALOG)


def log(spark):
    rows = [
        line(1542837407796, 0, "Twin", "Band", 200.0),          # two catalog songs match
        line(1542837408796, 1, "Round", "Solo", 152.9),         # whole-second match only
        line(1542837409796, 2, "Missing", "Nobody", 10.0),      # not in the catalog
        line(1542837410796, 3, None, None, None, page="Home"),  # not a play
        line(1542837411796, 4, "Twin", "Band", 200.0, level="free", last="Kochová"),
        line(1542837411796, 4, "Twin", "Band", 200.0, level="free", last="Kochová"),  # repeated line
    ]
    return spark.createDataFrame(rows, LOG)


def test_row_variant_one_row_per_play_first_match(spark):
    fact = music.songplays_row(log(spark), catalog(spark)).orderBy("songplay_id").collect()
    assert [r.songplay_id for r in fact] == [1, 2, 3, 4, 5]
    assert fact[0].start_time == dt.datetime(2018, 11, 21, 21, 56, 47, 796000)
    assert (fact[0].song_id, fact[0].artist_id, fact[0].user_id) == ("SOA", "AR1", 15)
    assert fact[1].song_id is None and fact[2].song_id is None


def test_warehouse_and_lake_repeat_on_several_matches(spark):
    wh = music.songplays_warehouse(log(spark), catalog(spark)).collect()
    assert sorted(r.song_id for r in wh) == ["SOA", "SOA", "SOA", "SOB", "SOB", "SOB", "SOC"]
    assert sorted(r.songplay_id for r in wh) == list(range(7))
    lake = music.songplays_lake(log(spark), catalog(spark)).collect()
    assert len(lake) == 3 * 2 + 2 and len({r.songplay_id for r in lake}) == len(lake)


def test_scheduled_matches_whole_seconds_and_keeps_misses(spark):
    rows = music.songplays_scheduled(log(spark), catalog(spark)).collect()
    by_time = sorted((r.start_time, r.song_id or "") for r in rows)
    assert len(rows) == 3 * 2 + 1 + 1
    assert (dt.datetime(2018, 11, 21, 21, 56, 48), "SOC") in by_time
    assert (dt.datetime(2018, 11, 21, 21, 56, 49), "") in by_time
    first = [r for r in rows if r.start_time == dt.datetime(2018, 11, 21, 21, 56, 47)]
    assert {r.songplay_id for r in first} == {"53a6da35b5fb2e5373d4492a592e11c9"}


def test_users_current_and_distinct(spark):
    current = music.dim_users_current(log(spark)).collect()
    assert [tuple(r) for r in current] == [(15, "Lily", "Koch", "F", "free")]
    distinct = music.dim_users_distinct(log(spark)).collect()
    assert sorted((r.last_name, r.level) for r in distinct) == [("Koch", "paid"), ("Kochová", "free")]


def test_first_record_dimensions_and_nan_coordinates(spark):
    songs = {r.song_id: r for r in music.dim_songs_first(catalog(spark)).collect()}
    assert songs["SOC"].year == 2001 and songs["SOB"].year == 0
    artists = {r.artist_id: r for r in music.dim_artists_first(catalog(spark)).collect()}
    assert artists["AR1"].latitude is None and artists["AR1"].location == ""
    distinct = music.dim_artists_distinct(catalog(spark)).collect()
    assert sorted(r.name for r in distinct if r.artist_id == "AR2") == ["Solo", "Solo "]


def test_time_dimensions(spark):
    row = music.dim_time_row(log(spark)).orderBy("start_time").first()
    lake = music.dim_time_lake(log(spark)).orderBy("start_time").first()
    assert (row.weekday, lake.weekday) == (2, 4)
    assert music.dim_time_row(log(spark)).count() == 4
    fact_time = music.dim_time_fact(music.songplays_scheduled(log(spark), catalog(spark)))
    assert fact_time.count() == 8


def test_top_played_breaks_ties_by_id(spark):
    counts = spark.createDataFrame([("B", 3), ("A", 3), ("C", 1)], "artist_id string, plays long")
    dim = spark.createDataFrame([("A", "a"), ("B", "b"), ("C", "c")], "artist_id string, name string")
    got = analytics.top_played(counts, dim, "artist_id", "name", "name", 2).collect()
    assert [tuple(r) for r in got] == [(1, "A", "a", 3), (2, "B", "b", 3)]


def test_play_counts_equal_the_fact(spark):
    counts = {r.song_id: r.plays for r in music.play_counts_by_song(log(spark), catalog(spark)).collect()}
    assert counts == {"SOA": 3}


def test_merges(spark):
    cat = catalog(spark)
    first_half = cat.where("file_path < 'song_data/A/A/C'")
    merged = music.merge_songs(music.dim_songs_first(first_half), cat.where("file_path >= 'song_data/A/A/C'"))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, music.dim_songs_first(cat).collect()))
    early = log(spark).where("ts < 1542837411000")
    users = music.merge_users(music.dim_users_current(early), log(spark).where("ts >= 1542837411000"))
    assert [tuple(r) for r in users.collect()] == [(15, "Lily", "Koch", "F", "free")]


def test_top_played_from_any_fact(spark):
    fact = music.songplays_scheduled(log(spark), catalog(spark))
    dim = music.dim_songs_distinct(catalog(spark)).dropDuplicates(["song_id"])
    got = analytics.top_played_in_fact(fact, dim, "song_id", "title", "title", 5).collect()
    assert [(r.rank, r.song_id, r.plays) for r in got] == [(1, "SOA", 3), (2, "SOB", 3), (3, "SOC", 1)]


def test_scheduled_time_follows_every_fact_batch(spark, scratch):
    from starforge import schemas
    from starforge.plans import loads
    from starforge.sinks.versions import read_batches, read_latest
    from starforge.sinks.writers import load_append
    log_df, cat = log(spark), catalog(spark)
    loads.load_scheduled(log_df, cat, scratch)
    # A fact batch without its time rows, as after an interrupted run.
    load_append(f"{scratch}/songplays", music.songplays_scheduled(log_df, cat), schemas.SONGPLAYS_HASHED)
    loads.load_scheduled(log_df, cat, scratch)
    fact = read_batches(spark, f"{scratch}/songplays")
    time = read_latest(spark, f"{scratch}/time")
    assert fact.count() == 3 * 8 and time.count() == fact.count()
    assert sorted(map(tuple, time.collect())) == sorted(map(tuple, music.dim_time_fact(fact).collect()))


def test_star_is_published_only_if_every_check_passes(spark, scratch):
    from starforge.plans import loads
    count = "SELECT COUNT(*) FROM songplays"
    plays = music.filter_plays(log(spark)).count()
    good = loads.load_checked_star(log(spark), catalog(spark), scratch, [("plays", count, plays)])
    assert [r.status for r in good.collect()] == ["passed"]
    before = loads.read_published_star(spark, scratch)["songplays"].inputFiles()
    bad = loads.load_checked_star(log(spark), catalog(spark), scratch,
                                  [("plays", count, plays), ("none", count, 0), ("later", count, plays)])
    assert [(r.check_no, r.actual, r.status) for r in bad.collect()] == [
        (1, plays, "passed"), (2, plays, "failed"), (3, None, "not run")]
    assert loads.read_published_star(spark, scratch)["songplays"].inputFiles() == before


def test_users_changing_level_across_sessions_and_days(spark):
    from starforge.plans import listening
    day = 86_400_000
    # Made-up plays: two sessions overlap, one line is repeated, one level is unknown.
    rows = [("NextSong", " 7 ", "free", 1, 0, 1000), ("NextSong", "7", "paid", 2, 0, 2000),
            ("NextSong", "7", "paid", 2, 0, 2000), ("NextSong", "7", "free", 1, 1, 3000),
            ("NextSong", "7", "gold", 1, 2, 4000), ("NextSong", "7", "free", 3, 0, day + 1),
            ("NextSong", "7", "paid", 3, 1, 3 * day), ("Home", "7", "free", 3, 2, 4 * day),
            ("NextSong", "", "paid", 4, 0, 5), ("NextSong", "8", "paid", 5, 0, 5)]
    df = spark.createDataFrame(rows, "page string, userId string, level string, sessionId long, "
                                     "itemInSession long, ts long")
    got = sorted((r.user_id, r.change_no, r.to_level, r.session_id) for r in listening.level_changes(df).collect())
    assert got == [(7, 1, "paid", 2), (7, 2, "free", 1), (7, 3, "paid", 3)]
