"""Corpus operators on small tables, with nulls, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import (
    bpe, components, language, line_dedup, mixing, neighbours, quality_model, quality_rules, simhash, token_files,
    toxicity, words)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, component_id string"
PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls look on from an old oak tree nearby"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents; the last two columns clash with names the operators use."""
    texts = [PROSE, PROSE, PROSE + " today", None, "", " \n\t ", "é" * 3, "#### | $$$ " * 20, (PROSE + "\n") * 3,
             "word " * 30_000, "don't 3.14, _x_ \x1c!  a b", "Ünïcode ʼn²! 你好 " * 5]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, PROSE, None, None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_text_measures_equal_a_plain_count(docs):
    for r in quality_rules.text_measures(docs).join(docs.select("doc_id", "text"), "doc_id").distinct().collect():
        found = [w for w in (r["text"] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
        counts = {w: 0 for w in windows}
        for w in windows:
            counts[w] += 1
        inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(inside)), r["doc_id"]


def test_quality_rules_follow_the_group(spark, docs, empty):
    rows = [(i, PROSE + f" number {i}" + " ###" * (20 if i == 7 else 0), "en", "a", "", "") for i in range(300)]
    kept = by_id(quality_rules.apply_quality_rules(spark.createDataFrame(rows, SCHEMA)))
    assert [i for i, r in kept.items() if not r["kept"]] == [7]
    odd = quality_rules.apply_quality_rules(docs)
    assert odd.count() == docs.count() and by_id(odd)[3]["base_failed"]
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_mixture_keeps_every_document_and_the_limit(spark, docs, empty):
    rows = [(i, PROSE, "en", "big" if i % 10 else "small", "", "") for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), entropy_share=1.0, max_repeats=1.5)
    n = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert n["big"] == 2700 and 440 <= n["small"] <= 460
    assert mixed.select("doc_id").distinct().count() == 3000
    assert mixing.mix_sources(docs).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert mixing.mix_sources(empty).count() == 0


def test_language_profiles_tell_languages_apart(spark, docs, empty):
    german = "der schnelle braune fuchs springt über den faulen hund und die eule schaut vom alten baum zu"
    rows = [(i, (PROSE, german)[i % 2], ("en", "de")[i % 2], "", "", "") for i in range(20)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, SCHEMA))
    assert language.nearest_language("an old dog and a fox", profiles)[0] == "en"
    assert language.nearest_language("die alte eule und der hund", profiles)[0] == "de"
    assert language.nearest_language("\u00b2\u00bd \u2167 3", profiles) == ("und", 0.0)
    found = by_id(language.identify_language(docs, profiles))
    assert [found[i]["lang_pred"] for i in (3, 4, 5, 7)] == ["und"] * 4
    assert language.identify_language(empty, language.learn_profiles(empty)).count() == 0


def test_simhash_groups_equal_brute_force(spark, docs, empty):
    assert simhash.near_duplicates(empty).count() == 0
    found = simhash.near_duplicates(docs)
    assert found.count() == docs.count()
    assert by_id(found)[1]["component_id"] == 0 and by_id(found)[5]["component_id"] == 3
    random = np.random.default_rng(1)
    centres = random.integers(0, 1 << 63, 20, dtype=np.uint64)
    values = np.unique([c ^ np.uint64(sum(1 << int(b) for b in random.choice(64, random.integers(0, 4), False)))
                        for c in centres for _ in range(60)])
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 4
    label = np.arange(len(values))
    while (new := np.where(near, label[None], len(values)).min(axis=1)).tolist() != label.tolist():
        label = new
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = simhash.fingerprint_links(table, radius=4, tile=16)  # small tiles: most buckets are split
    group = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    parts = [group.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(parts, label.tolist()))) == len(set(parts)) == len(set(label.tolist()))


def test_one_row_of_every_group_stays_with_or_without_an_id(spark):
    other, third = "a text of its own that nothing else resembles", "yet another one about ships and harbours"
    rows = [(None, PROSE), (4, PROSE), (4, PROSE), (9, PROSE), (None, other), (None, other), (4, third)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_first(table).collect()]
    assert sorted(kept, key=str) == sorted([(4, PROSE), (None, other), (4, third)], key=str)


def test_a_passage_stays_once_among_documents_without_an_id(spark):
    rows = [(None, f"{PROSE}\nnumber {i}") for i in range(3)] + [(7, "one"), (7, "two")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.drop_repeated_passages(table, min_words=10).collect()
    assert sum(PROSE in r["text"] for r in found) == 1 and len(found) == 5


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert set(found.values()) == {0, 500} and len(found) == 203


def test_repeated_passages_of_odd_documents(docs, empty):
    assert line_dedup.drop_repeated_passages(empty).count() == 0
    out = by_id(line_dedup.drop_repeated_passages(docs.withColumn("removed_passages", F.lit(1)), min_words=10))
    assert out[0]["text"] == PROSE and out[1]["text"] == "" and out[3]["text"] is None and out[4]["text"] == ""
    assert len(out[8]["text"]) < 1.5 * len(PROSE) and out[8]["removed_passages"][0]["kept_in"] == 0
    short = by_id(line_dedup.drop_repeated_passages(docs))[1]
    assert (short["text"], short["removed_passages"]) == (PROSE, None)
    assert [tuple(s) for s in short["short_repeats"]] == [(0, len(PROSE), 0)]


def test_copied_passages_go_whatever_their_line_breaks(spark):
    rng = random.Random(8)
    plain = lambda text: " ".join(text.lower().split())
    prose = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(5000)) + rng.choice(("", "", "", "", ",", ".")) for _ in range(n)]
    wrap = lambda found: "".join(w + rng.choice((" ", " ", " ", "\n", "  ")) for w in found)
    shared = prose(90)
    texts = [wrap(prose(60)) + wrap(shared) + wrap(prose(40))]
    texts += [wrap(prose(rng.randrange(50))) + wrap(w.upper() for w in shared[15:]) + wrap(prose(30)) for _ in range(40)]
    texts += [wrap(prose(80)) for _ in range(40)]
    texts += ["".join(chr(0x4e00 + rng.randrange(3000)) for _ in range(60)) * 2]
    out = by_id(line_dedup.drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        spans = out[i]["removed_passages"] or []
        assert bool(spans) == (1 <= i <= 40 or i == 81)
        assert out[i]["text"] == line_dedup.without(text, spans)
        # What goes occurs before, and of 75 copied words only a few at the edges stay.
        before = " ".join(map(plain, texts[:i])) if i < 81 else text[:60]
        assert all(plain(text[s["start"]:s["end"]])[:60] in before for s in spans)
        if 1 <= i <= 40:
            assert sum(len(text[s["start"]:s["end"]].split()) for s in spans) > 50


def test_encoding_equals_the_library_and_decodes_back(docs, empty):
    ranks = bpe.read_ranks(RANKS)
    encoding = bpe.build_encoding(ranks)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    decoded = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks)
    assert decoded.count() == docs.count()
    for i, r in by_id(decoded).items():
        assert np.frombuffer(r["ids"], "<u4").tolist() == encoding.encode_ordinary(texts[i])
        assert bytes(r["decoded"]).decode() == texts[i]
    assert by_id(bpe.encode_documents(docs, ranks, decode=True)) == by_id(decoded)
    assert bpe.encode_documents(empty, ranks, decode=True).count() == 0


def test_words_between_spaces_are_encoded_as_in_the_whole_text():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rng = random.Random(5)
    texts = ["", "  ", "été  Übe ß,x <|endoftext|>"] + [
        "".join(rng.choices(" \n\t ab'sé.,1\x1c\u2003\xa0_²", k=rng.randrange(14))) for _ in range(5_000)]
    found = token_files.encode_texts(pa.array([None, *texts]), token_files._KnownPieces(tokenizer))
    assert found[0] == b""
    for text, ids in zip(texts, found[1:]):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_token_files_round_trip(spark, docs, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    tokenizer = Tokenizer.from_str(text)
    tokenizer.encode_special_tokens = True
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    token_files.write_token_files(known, text, f"{scratch}/tokens")
    start, texts = 0, {r["doc_id"]: r["text"] for r in known.collect()}
    for i, r in sorted(by_id(token_files.read_token_files(spark, f"{scratch}/tokens")).items()):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert (r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_code_lengths_stay_within_the_limit():
    counts = np.array([0, *(int(1.6 ** i) for i in range(60))])
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.LIMIT and lengths[0] == 0
    assert (2.0 ** -lengths[1:]).sum() <= 1


def test_neighbours_equal_brute_force_on_a_small_table(spark):
    random = np.random.default_rng(4)
    rows = [(i, random.normal(size=8).tolist()) for i in range(300)]
    rows[5] = (5, rows[4][1])
    table = spark.createDataFrame([*rows, (900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), rows[0],
                                   (None, [1.0] * 8), (920, [1.0] * 5)],
                                  "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5).collect()
    x = np.array([v for _, v in rows])
    for q in range(0, 300, 20):
        scores = sorted((-(x[q] * x[i]).sum(), i) for i in range(300) if i != q)[:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == [i for _, i in scores]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_word_hashes_depend_on_the_word_alone():
    first, second = (next(iter(words.word_hashes(pa.array(t))))[2] for t in (["One two, one"], ["", None, "x two one,"]))
    assert first[0] == first[3] == second[2] and first[1] == second[1] and first[2] == second[3]


def test_classifiers_rank_held_out_rows(spark, docs, empty):
    """The insults here are made up for the test."""
    random = np.random.default_rng(2)
    common = PROSE.split()
    rows, labels = [], []
    for i in range(1200):
        text = random.choice(common, 40).tolist()
        toxic, bad = i % 4 == 0, i % 3 == 0
        if toxic:
            text[5::12] = ["blockhead", "nitwit", "blockhead"]
        if bad:
            text = [w + " %%%" for w in text]
        rows.append((i, " ".join(text), "en", "", "", ""))
        labels.append((i, int(not bad), int(toxic)))
    table = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    seen = known.where("doc_id < 800")
    rude = toxicity.learn_toxicity(table, seen)
    good = quality_model.learn_quality(table, seen)
    scores = by_id(toxicity.score_texts(table.select("doc_id", "text"), rude))
    assert all((scores[i]["toxicity"] >= 0.7) == bool(t) for i, _, t in labels[800:])
    scores = by_id(quality_model.score_quality(table, good))
    assert all((scores[i]["quality"] >= 0.5) == bool(q) for i, q, _ in labels[800:])
    assert toxicity.score_texts(docs, rude).count() == quality_model.score_quality(docs, good).count() == docs.count()
    none = known.limit(0)
    assert toxicity.score_texts(empty, toxicity.learn_toxicity(empty, none)).count() == 0
    assert quality_model.score_quality(docs, quality_model.learn_quality(docs, none)).first()["quality"] == 0.5


def test_a_rare_toxic_word_counts_in_a_large_corpus(spark):
    """The insult is made up for the test."""
    rows = [(PROSE + " ") * 400] * 100
    table = spark.createDataFrame([(t, 0) for t in rows] + [(f"{PROSE} zounderkite", 1)] * 5, "text string, toxic int")
    model = toxicity.fit_language_models(table)
    asked = spark.createDataFrame([(1, "such a zounderkite"), (2, "such a fine day"), (3, None)], "doc_id long, text string")
    found = by_id(toxicity.score_texts(asked, model))
    assert found[1]["log_ratio"] > 0.5 and found[2]["log_ratio"] == found[3]["log_ratio"] == 0
