"""The secret scan against plain regular expressions; all credentials here are made up for the test."""

from __future__ import annotations

import random
import re
import string
from hashlib import sha256

import pytest

from starforge.llm import jobs, secret_scan

WORDS = "password|passwd|secret|token|api_?key".replace("|", "\n").split()
KEYWORD = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in WORDS)
PLAIN = {
    "assign": (re.compile(rf"""({KEYWORD})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16),
}


def plain_spans(text: str | None) -> list[tuple[int, str, int]]:
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, ok)) in enumerate(PLAIN.items())
             for m in pattern.finditer(text or "") if ok(m)]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(12)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ": ", '"', "'", " ", "\n", "AKIA", "é", "😀", "ſecret",
             "deadbeef", "0123456789abcdef", "ABCDEF1234", "abcdefghijkl", "Zz9+/", ".", "_", "the cat"]
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(1500)]
    return [None, "", "token=secret:aaaaaaaaaaaaaaa", "token = x " * 3000 + "deadbeef" * 9000, *made]


def test_known_forms_equal_plain_expressions(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[2], "x"), (2, texts[2], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, secrets string").repartition(8)
    found = secret_scan.find_secrets(table, columns=["doc_id", "secrets"]).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[2 if r["doc_id"] is None else r["doc_id"]]
        assert [tuple(s) for s in r["secrets"] if s["kind"] != "random"] == plain_spans(text), text
    assert secret_scan.find_secrets(table.limit(0)).count() == 0


def test_random_strings_stand_out_among_identifiers(spark):
    rng = random.Random(5)
    nouns = "user account name list index value table row count file path read write open close event stream".split()
    word = lambda: rng.choice((str.lower, str.title))(rng.choice(nouns))
    ordinary = lambda: rng.choice(("_", "", "-")).join(word() for _ in range(rng.randrange(4, 7)))
    secret = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 45)))
    rows = [(secret(), True) for _ in range(600)] + [(ordinary(), False) for _ in range(600)]
    ratios = secret_scan.learn_characters(spark.createDataFrame([*rows[::2], (None, True), ("x", None)], "value string, secret boolean"))
    held_out = spark.createDataFrame(rows[1::2], "value string, secret boolean")
    scored = held_out.withColumn("found", secret_scan.randomness("value", ratios) >= 0.3)
    assert scored.where("found = secret").count() > 0.98 * scored.count()
    text = f"open {rows[1][0]} for {rows[-1][0]}"
    samples = spark.createDataFrame(rows[::2], "value string, secret boolean")
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secret_scan.find_secrets(table, samples, least=0.3).first()["secrets"]
    assert [(text[s["start"]:s["end"]], s["kind"]) for s in found] == [(rows[1][0], "random")]


def test_digests_state_the_spans(spark, data_dir):
    root = str(data_dir / "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = jobs.document_secrets(spark, root).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = plain_spans(texts[r["doc_id"]])
        assert [r[f"n_{k}"] for k in PLAIN] == [sum(k == kind for _, kind, _ in spans) for k in PLAIN]
        assert r["base_sha256"] == sha256(",".join(f"{k}:{a}:{b}" for a, k, b in spans).encode()).hexdigest()
