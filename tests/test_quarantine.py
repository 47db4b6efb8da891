"""Staging of raw JSON lines, some of them broken for the test."""

from __future__ import annotations

import json

from starforge import schemas
from starforge.plans import music, quarantine

GOOD = {"artist": " A ", "auth": "Logged In", "firstName": "Zoë", "gender": None, "itemInSession": 2, "lastName": "null",
        "length": 152.92036, "level": "paid", "location": "x, y", "method": "PUT", "page": "NextSong",
        "registration": 1532304123796.0, "sessionId": 9, "song": "a\nb", "status": 200, "ts": 1541100000000,
        "userAgent": '"q"', "userId": "15"}


def test_broken_lines_are_set_aside_and_good_ones_loaded(spark, scratch):
    good = json.dumps(GOOD)
    broken = {"malformed": [good[:40], "", "[1]", "null", good + " x", good + good, f"{good},{good}", "plain text"],
              "misfit": [json.dumps(GOOD | {"ts": "n/a"}), json.dumps(GOOD | {"ts": 1.5})]}
    rows = [("a", good), ("a", good), ("b", json.dumps(GOOD | {"TS": 1, "userId": ""}))]
    rows += [("b", line) for lines in broken.values() for line in lines]
    lines = spark.createDataFrame(rows, "log_file string, value string")
    for _ in range(2):
        counts = {tuple(r) for r in quarantine.stage_log_lines(lines, scratch).collect()}
    assert counts == {("a", 2, 2, 0, 0), ("b", 11, 1, 8, 2)}
    aside = quarantine.lines_set_aside(spark, scratch).collect()
    assert sorted((r["problem"], r["line"]) for r in aside) == sorted((p, x) for p, found in broken.items() for x in found)
    raw = spark.createDataFrame([GOOD, GOOD, GOOD | {"userId": ""}], schemas.RAW_LOG)
    staged = quarantine.staged_events(spark, scratch)
    assert sorted(map(str, staged.collect())) == sorted(map(str, music.stage_events_typed(raw).collect()))
    assert [f.dataType for f in staged.schema] == [f.dataType for f in schemas.STAGE_EVENTS_TYPED]


def test_fields_come_from_the_paths_given(spark):
    lines = spark.createDataFrame([('{"at": {"ms": 5}, "who": [{"name": "Ada"}]}',)], "value string")
    found = quarantine.extract_fields(lines, {"ts": "$.at.ms", "name": "$.who[0].name", "none": "$.At"}, {"ts": "bigint"})
    assert tuple(found.drop("value").first()) == ("5", "Ada", None, None)


def test_lines_are_written_where_they_were_parsed(spark, scratch):
    """Each task writes its own lines: staging them needs no shuffle."""
    lines = spark.createDataFrame([("a", json.dumps(GOOD))] * 40, "log_file string, value string").repartition(4)
    quarantine.stage_log_lines(lines, scratch)
    assert len(quarantine.staged_events(spark, scratch).inputFiles()) == 4
