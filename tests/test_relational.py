"""The relational helpers on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from starforge.operators import profile
from starforge.operators.relational import (
    attach_surrogate,
    concat_batches,
    filter_sentinel,
    join_catalog,
    join_title,
    join_title_artist,
    join_title_artist_duration,
    lookup_by_key,
    preview,
    project,
    sort_bounded,
    sort_rows,
)

EVENTS = "song string, artist string, length double, id int"
CATALOG = "title string, artist_name string, duration double, song_id string"


def _events(spark):
    return spark.createDataFrame([("Twin", "Band", 152.9, 1), ("Solo", "Nobody", 10.0, 2),
                                  (None, None, None, 3)], EVENTS)


def _catalog(spark):
    return spark.createDataFrame([("Twin", "Band", 153.1, "S1"), ("Twin", "Band", 152.6, "S2"),
                                  ("Twin", "Other", 152.9, "S3")], CATALOG)


def test_join_variants_differ_on_misses_and_repeats(spark):
    both = join_title_artist(_events(spark), _catalog(spark)).collect()
    assert sorted(r.song_id for r in both) == ["S1", "S2"]
    title = join_title(_events(spark), _catalog(spark)).collect()
    assert sorted(r.song_id for r in title) == ["S1", "S2", "S3"]
    whole = join_title_artist_duration(_events(spark), _catalog(spark)).collect()
    assert sorted((r.id, r.song_id or "") for r in whole) == [(1, "S1"), (1, "S2"), (2, ""), (3, "")]


def test_join_catalog_names_each_song(spark):
    songs = spark.createDataFrame([("S1", "A1"), ("S2", "A9")], "song_id string, artist_id string")
    artists = spark.createDataFrame([("A1", "Band", "Town")], "artist_id string, name string, location string")
    assert [tuple(r) for r in join_catalog(songs, artists).collect()] == [("A1", "S1", "Band")]


def test_surrogate_swap_keeps_null_keys_null(spark):
    fact = spark.createDataFrame([(1, "B2"), (2, None), (3, "ZZ")], "id int, visatype string")
    dim = spark.createDataFrame([(None, 0), ("B2", 1)], "visa_type string, visa_type_id long")
    got = sorted(tuple(r) for r in attach_surrogate(fact, dim, "visatype", "visa_type_id", "visa_type").collect())
    assert got == [(1, 1), (2, None), (3, None)]


def test_projection_filters_and_lookups(spark):
    df = spark.createDataFrame([("a", "", 1), ("b", "None", 2), ("c", None, 3), ("d", "x", 4)],
                               "k string, artist string, n int")
    assert project(df, [2, "k"]).columns == ["n", "k"]
    assert [r.k for r in filter_sentinel(df, "artist", "").collect()] == ["b", "d"]
    assert [r.n for r in lookup_by_key(df, {"k": "d", "n": 4}).collect()] == [4]


def test_preview_sorts_and_batches(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "v int")
    assert [r.v for r in preview(df, 2, ["v"]).collect()] == [1, 2]
    assert [r.v for r in sort_rows(df, ["v"], ascending=False).collect()] == [3, 2, 1]
    assert [r.v for r in sort_bounded(df, F.desc("v")).collect()] == [3, 2, 1]
    both = concat_batches(df, df.select("v"))
    assert both.count() == 6


def test_counts_and_distinct_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), (None, 2)], "k string, n int")
    assert profile.count_rows(df).first().rows == 4
    assert profile.count_rows(df, F.col("k").isNull()).first().rows == 2
    assert profile.distinct_rows(df).count() == 2
    assert profile.distinct_rows(df, ["n"]).count() == 2
    assert df.agg(profile.count_distinct_values(df, ["k"])).first()[0] == 2
    described = profile.describe_columns(df, "t").collect()
    assert [(r.ordinal, r.column_name, r.data_type) for r in described] == [(1, "k", "string"), (2, "n", "int")]
