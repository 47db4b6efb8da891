"""Readers and writers: raw files round-trip, versions switch only when complete."""

from __future__ import annotations

import datetime as dt

import pytest
import json
import os

from pyspark.sql import functions as F

from starforge import schemas
from starforge.sinks import versions
from starforge.sinks.writers import (
    load_append,
    load_replace,
    query_views,
    reset_tables,
    write_clustered,
    write_csv_quoted,
    write_parquet,
    write_partitioned,
)
from starforge.sources import files


def _write_lines(path: str, records: list[dict]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")


def test_json_tree_reads_every_record_at_any_depth(spark, scratch):
    _write_lines(f"{scratch}/song_data/A/B/C/TRA.json", [{"song_id": "S1", "year": 0}])
    _write_lines(f"{scratch}/song_data/A/TRB.json", [{"song_id": "S2", "year": 2001},
                                                      {"song_id": "S3", "year": 1999}])
    with open(f"{scratch}/song_data/A/notes.txt", "w") as fh:
        fh.write("not json")
    got = files.scan_json_tree(spark, f"{scratch}/song_data").orderBy("song_id").collect()
    assert [(r.song_id, r.year) for r in got] == [("S1", 0), ("S2", 2001), ("S3", 1999)]
    glob = files.scan_json_glob(spark, f"{scratch}/song_data/*/*/*/*.json").collect()
    assert [r.song_id for r in glob] == ["S1"]


def test_stage_json_auto_casts_quoted_numbers(spark, scratch):
    _write_lines(f"{scratch}/log/2018/11/a.json",
                 [{"userId": "15", "sessionId": 818, "ts": 1542837407796, "length": 1.5},
                  {"userId": "", "sessionId": "9", "ts": 1, "length": None}])
    schema = schemas._schema("userId int, sessionId bigint, ts bigint, length double")
    got = files.stage_json_auto(spark, f"{scratch}/log", schema).orderBy("ts").collect()
    assert [tuple(r) for r in got] == [(None, 9, 1, None), (15, 818, 1542837407796, 1.5)]


def test_stage_json_paths_fills_columns_by_position(spark, scratch):
    _write_lines(f"{scratch}/log/x.json", [{"a": {"b": "7"}, "c": "x"}])
    schema = schemas._schema("n int, s string")
    got = files.stage_json_paths(spark, f"{scratch}/log", schema, ["$.a.b", "$['c']"]).first()
    assert tuple(got) == (7, "x")


def test_backfill_folders_match_month_exactly(spark):
    got = files.stage_period("s3a://bucket/log_data", dt.date(2018, 1, 5), backfill=True)
    assert got == ["s3a://bucket/log_data/2018/01", "s3a://bucket/log_data/2018/1"]
    assert files.stage_period("/logs", dt.date(2018, 1, 5)) == ["/logs"]
    df = spark.createDataFrame([("log_data/2018/1/a.json",), ("log_data/2018/01/b.json",),
                                ("log_data/2018/11/c.json",), ("log_data/2018/1/x/d.json",)], "f string")
    kept = df.where(files.month_folder_filter("f", "log_data", 2018, 1)).collect()
    assert sorted(r.f for r in kept) == ["log_data/2018/01/b.json", "log_data/2018/1/a.json"]


def test_csv_quoted_round_trip(spark, scratch):
    # Made-up rows for the test, with quotes, commas and an empty field.
    df = spark.createDataFrame([('He said "hi"', "a,b", ""), ("x", "y", "z")], "p string, q string, r string")
    path = write_csv_quoted(df, f"{scratch}/extract")
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path))
                   if f.endswith(".csv"))
    assert '"He said \\"hi\\""' in text or '"He said ""hi"""' in text
    assert text.splitlines()[0] == '"p","q","r"'
    back = files.scan_csv_dir(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_csv_semicolon_readers(spark, scratch):
    path = f"{scratch}/ports.csv"
    with open(path, "w") as fh:
        fh.write("port_code;city;state\nALC;ALCAN; AK\nXXX;NOWHERE\n")
    rows = files.scan_csv_strings(spark, path).collect()
    assert [tuple(r) for r in rows] == [("ALC", "ALCAN", " AK"), ("XXX", "NOWHERE", None)]
    assert files.scan_csv_inferred(spark, path).columns == ["port_code", "city", "state"]


def test_replace_switches_versions_and_keeps_old_files(spark, scratch):
    table = f"{scratch}/users"
    first = write_parquet(spark.createDataFrame([(1,)], "a int"), table)
    second = load_replace(table, spark.createDataFrame([(2,), (3,)], "x int"),
                          schemas._schema("a int"))
    assert [r.a for r in versions.read_latest(spark, table).orderBy("a").collect()] == [2, 3]
    assert os.path.exists(first.replace("file:", "")) and second != first


def test_append_batches_accumulate(spark, scratch):
    table = f"{scratch}/fact"
    for v in (1, 2):
        load_append(table, spark.createDataFrame([(v,)], "a int"), schemas._schema("a int"))
    assert sorted(r.a for r in versions.read_batches(spark, table).collect()) == [1, 2]


def test_reset_tables_start_empty_and_typed(spark, scratch):
    paths = reset_tables(spark, scratch, {"users": schemas.USERS})
    df = versions.read_latest(spark, f"{scratch}/users")
    assert df.count() == 0 and df.schema == schemas.USERS and "users" in paths


def test_newest_load_wins_per_partition(spark, scratch):
    table = f"{scratch}/staged"
    full = spark.createDataFrame([(1, 2018, 10), (2, 2018, 11), (3, 2018, 11)], "v int, year int, month int")
    write_partitioned(full, table, ["year", "month"])
    october = [f for f in os.listdir(versions.committed(spark, table)[0].replace("file:", "") + "/year=2018")]
    write_partitioned(spark.createDataFrame([(9, 2018, 11)], "v int, year int, month int"), table,
                      ["year", "month"], layout="hash")
    got = versions.read_newest_partitions(spark, table, depth=2)
    assert sorted((r.v, r.month) for r in got.collect()) == [(1, 10), (9, 11)]
    assert "month=10" in october


def test_write_batch_once_skips_replays(spark, scratch):
    df = spark.createDataFrame([(1,)], "a int")
    assert versions.write_batch_once(df, scratch, 0) is not None
    assert versions.write_batch_once(df, scratch, 0) is None
    assert versions.read_attempts(spark, scratch, schemas._schema("a int")).count() == 1


def test_clustered_lookup_prunes_buckets(spark, scratch):
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    df = spark.range(200).select((F.col("id") % 50).alias("session_id"), F.col("id").cast("int").alias("item"))
    write_clustered(df, "session_lookup_test", f"{scratch}/t", ["session_id"], ["item"], buckets=8)
    lookup = spark.table("session_lookup_test").where(F.col("session_id") == 7)
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 8" in plan
    assert sorted(r.item for r in lookup.collect()) == [7, 57, 107, 157]


def test_query_views_runs_sql_over_named_frames(spark):
    got = query_views(spark, {"t1": spark.createDataFrame([(1,), (2,)], "a int")},
                      "SELECT sum(a) AS s FROM t1").first()
    assert got.s == 3


def test_raw_folders_give_the_table_shapes(spark, scratch):
    from starforge.plans import music
    from starforge.streaming import incremental
    # Made-up raw files for the test: one song file and two log files in month folders.
    _write_lines(f"{scratch}/song_data/A/B/C/TRABC.json",
                 [{"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
                   "artist_location": "", "artist_name": "Band", "song_id": "SO1", "title": "Twin",
                   "duration": 200.0, "year": 0}])
    line = {"artist": "Band", "auth": "Logged In", "firstName": "Lily", "gender": "F",
            "itemInSession": 0, "lastName": "Koch", "length": 200.0, "level": "paid",
            "location": "X", "method": "PUT", "page": "NextSong", "registration": 1.5e12,
            "sessionId": 818, "song": "Twin", "status": 200, "ts": 1542837407796,
            "userAgent": "agent", "userId": 15}
    _write_lines(f"{scratch}/log_data/2018/11/2018-11-21-events.json", [line])
    _write_lines(f"{scratch}/log_data/2018/1/2018-01-02-events.json", [dict(line, userId="7", ts=1514851200000)])
    songs = files.scan_song_files(spark, f"{scratch}/song_data")
    log = files.scan_log_files(spark, f"{scratch}/log_data")
    assert [r.file_path for r in songs.collect()] == ["song_data/A/B/C/TRABC.json"]
    assert sorted(r.log_file for r in log.collect()) == [
        "log_data/2018/1/2018-01-02-events.json", "log_data/2018/11/2018-11-21-events.json"]
    fact = music.songplays_row(log, songs).orderBy("songplay_id").collect()
    assert [(r.user_id, r.song_id) for r in fact] == [(7, "SO1"), (15, "SO1")]
    january = log.where(files.month_folder_filter("log_file", "log_data", 2018, 1)).count()
    assert january == 1
    target, ckpt = f"{scratch}/staged", f"{scratch}/ckpt"
    incremental.load_incremental(spark, f"{scratch}/log_data", target, ckpt,
                                 file_glob="*/*/*.json").awaitTermination()
    staged = incremental.read_incremental_target(spark, target).collect()
    assert sorted((r.log_file, r.userId) for r in staged) == [
        ("log_data/2018/1/2018-01-02-events.json", 7), ("log_data/2018/11/2018-11-21-events.json", 15)]


def test_event_csv_folder_names_each_file(spark, scratch):
    os.makedirs(f"{scratch}/event_data", exist_ok=True)
    with open(f"{scratch}/event_data/2018-11-01-events.csv", "w") as fh:
        # Made-up export rows for the test, one with an empty artist.
        fh.write('artist,auth,userId\n"Band","Logged In","15"\n"","Logged Out",""\n')
    rows = files.scan_event_csv(spark, f"{scratch}/event_data").collect()
    assert sorted(tuple(r) for r in rows) == [
        ("event_data/2018-11-01-events.csv", "", "Logged Out", ""),
        ("event_data/2018-11-01-events.csv", "Band", "Logged In", "15")]


def test_registered_tables_follow_the_current_version(spark, scratch):
    from starforge.sinks.writers import drop_tables, register_tables
    write_parquet(spark.createDataFrame([(1,)], "a int"), f"{scratch}/songs")
    register_tables(spark, scratch, ["songs"], database="star_test")
    assert spark.sql("SELECT count(*) FROM star_test.songs").first()[0] == 1
    write_parquet(spark.createDataFrame([(1,), (2,)], "a int"), f"{scratch}/songs")
    register_tables(spark, scratch, ["songs"], database="star_test")
    assert spark.sql("SELECT count(*) FROM star_test.songs").first()[0] == 2
    drop_tables(spark, ["songs"], database="star_test")
    assert versions.read_latest(spark, f"{scratch}/songs").count() == 2


def test_backfill_reads_only_the_month_folder(spark, scratch):
    line = {"page": "NextSong", "ts": 1, "userId": "7", "sessionId": 1, "itemInSession": 0}
    _write_lines(f"{scratch}/log_data/2018/1/a.json", [line])
    _write_lines(f"{scratch}/log_data/2018/01/b.json", [line])
    _write_lines(f"{scratch}/log_data/2018/11/c.json", [line, line])
    got = files.scan_log_period(spark, f"{scratch}/log_data", dt.date(2018, 1, 3), backfill=True)
    assert sorted(r.log_file for r in got.collect()) == ["log_data/2018/01/b.json", "log_data/2018/1/a.json"]
    assert files.scan_log_period(spark, f"{scratch}/log_data", dt.date(2018, 1, 3)).count() == 4
    assert files.scan_log_period(spark, f"{scratch}/log_data", dt.date(2019, 5, 1), backfill=True).count() == 0


def test_a_managed_table_is_never_replaced(spark, scratch):
    spark.sql(f"CREATE DATABASE owned LOCATION '{scratch}/owned'")
    spark.range(3).write.saveAsTable("owned.kept")
    with pytest.raises(ValueError):
        write_clustered(spark.range(1), "owned.kept", f"{scratch}/t", ["id"], ["id"], buckets=2)
    assert spark.table("owned.kept").count() == 3


def test_gzipped_json_files_are_read_like_plain_ones(spark, scratch):
    """Made-up lines, in one plain and one compressed file."""
    lines = spark.createDataFrame([("Home", 1), ("Help", 2)], "page string, ts long")
    lines.where("ts = 1").coalesce(1).write.json(f"{scratch}/log_data/2018/11")
    lines.where("ts = 2").coalesce(1).write.json(f"{scratch}/log_data/2018/12", compression="gzip")
    read = files.scan_log_files(spark, f"{scratch}/log_data")
    assert sorted((r["page"], r["ts"]) for r in read.collect()) == [("Help", 2), ("Home", 1)]
    december = files.scan_log_period(spark, f"{scratch}/log_data", dt.date(2018, 12, 1), backfill=True)
    assert [r["page"] for r in december.collect()] == ["Help"]


def test_stored_tables_use_the_dense_codec(spark, scratch):
    rows = spark.range(5).withColumn("month", F.lit(1))
    for path in (write_parquet(rows, f"{scratch}/a"), load_append(f"{scratch}/b", rows),
                 write_partitioned(rows, f"{scratch}/c", ["month"])):
        assert all(".zstd." in f for f in spark.read.parquet(path).inputFiles())


def test_many_small_folders_read_back_as_spark_writes_them(spark, scratch):
    # Made-up keys: missing, empty, with characters that folder names can't hold, and beyond ASCII.
    rows = spark.createDataFrame(
        [(n, dt.datetime(2018, 11, 1, 0, 0, n), year, key) for n, (year, key) in enumerate(
            [(2018, "a/b=c"), (2018, "a/b=c"), (None, "100%"), (0, None), (0, ""), (1999, "Zo\u00eb \u97f3 {x}")])],
        "v int, at timestamp, year int, artist string")
    written = write_partitioned(rows, f"{scratch}/small", ["year", "artist"], layout="hash")
    rows.repartition(1).write.partitionBy("year", "artist").parquet(f"{scratch}/plain")

    def folders(root: str) -> list[str]:
        return sorted(os.path.relpath(at, root) for at, below, _ in os.walk(root) if not below)

    assert folders(written) == folders(f"{scratch}/plain")
    got, plain = spark.read.parquet(written), spark.read.parquet(f"{scratch}/plain")
    assert got.schema == plain.schema
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
    # Hadoop's local files come with a checksum file each, and a process for each of both.
    assert not [name for _, _, names in os.walk(written) for name in names if name.startswith(".part")]
