"""Serving tables on small made-up event CSV rows, with unparsable keys and repeats."""

from __future__ import annotations

from starforge.plans import serving

CSV = ("csv_file string, artist string, auth string, firstName string, gender string, "
       "itemInSession string, lastName string, length string, level string, location string, "
       "method string, page string, registration string, sessionId string, song string, "
       "status string, ts string, userId string")


def row(artist, item, session, song, ts, user, first="Ann", last="Lee", length="152.92036"):
    return ("event_data/2018-11-01-events.csv", artist, "Logged In", first, "F", item, last,
            length, "free", "X", "PUT", "NextSong", "1.5e12", session, song, "200", ts, user)


def _events(spark):
    # Made-up export rows for the test.
    rows = [row("Band", "4", "338", "Twin", "1000", "10"),
            row("Band", "4", "338", "Twin Remix", "2000", "10", last="Lee-Kim"),  # same key, later
            row("Solo", "0", "182", "Round", "1500", "10"),
            row("Solo", "1", "182", "Twin", "1600", "10"),
            row("Band", "2", "x9", "Twin", "1700", "11"),                         # session not a number
            row("Band", "3", "400", "Twin", "1800", ""),                          # logged-out user
            row("", "5", "338", "", "1900", "10")]                                # not a play
    return spark.createDataFrame(rows, CSV)


def test_extract_keeps_eleven_text_columns(spark):
    extract = serving.event_extract(_events(spark))
    assert extract.columns == serving.EXTRACT_COLUMNS and extract.count() == 6


def test_session_item_takes_the_last_row_per_key(spark):
    table = {(r.session_id, r.item_in_session): r for r in serving.session_item_table(_events(spark)).collect()}
    assert set(table) == {(338, 4), (182, 0), (182, 1), (400, 3)}
    assert table[(338, 4)].song == "Twin Remix"
    assert abs(table[(338, 4)].length - 152.92036) < 1e-4
    got = serving.session_item_lookup(serving.session_item_table(_events(spark)), 338, 4).collect()
    assert [(r.artist, r.song) for r in got] == [("Band", "Twin Remix")]


def test_user_session_playlist_in_item_order(spark):
    table = serving.user_session_playlist(_events(spark))
    got = serving.user_session_lookup(table, 10, 182).collect()
    assert [(r.item_in_session, r.song) for r in got] == [(0, "Round"), (1, "Twin")]
    assert serving.user_session_lookup(table, 11, 9).count() == 0


def test_song_listeners_once_per_user_with_newest_name(spark):
    listeners = serving.song_listeners(_events(spark))
    twin = serving.song_listeners_lookup(listeners, "Twin").collect()
    assert [(r.user_id, r.last_name) for r in twin] == [(10, "Lee"), (11, "Lee")]
    assert serving.song_listeners_lookup(listeners, "twin").count() == 0


def test_loading_the_same_rows_twice_changes_nothing(spark):
    once = serving.session_item_table(_events(spark))
    twice = serving.session_item_table(_events(spark).unionByName(_events(spark)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_lookup_reads_one_bucket_of_the_stored_table(spark, scratch):
    from starforge.plans import loads
    table = loads.store_serving_table(_events(spark), "session_item_table", scratch, buckets=8)
    found = serving.session_item_lookup(table, 338, 4)
    assert [r.song for r in found.collect()] == ["Twin Remix"]
    assert "SelectedBucketsCount: 1 out of 8" in found._jdf.queryExecution().toString()


def test_upserts_in_any_order_equal_a_build_from_all_rows(spark, scratch):
    from starforge.plans import loads
    events = _events(spark)
    late, early = events.where("ts >= 1700"), events.where("ts < 1700")
    for batch in (late, early, late, events.limit(0)):
        loads.upsert_serving_tables(batch, scratch, buckets=2)
    for name, (build, _, _) in loads.SERVING_LAYOUT.items():
        stored = loads.read_serving_table(spark, scratch, name)
        assert stored.columns == build(events).columns
        assert sorted(map(str, stored.collect())) == sorted(map(str, build(events).collect()))
    assert "SelectedBucketsCount: 1 out of 2" in serving.session_item_lookup(
        spark.table("serving.current_session_item_table"), 338, 4)._jdf.queryExecution().toString()
