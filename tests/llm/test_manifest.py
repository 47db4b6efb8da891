"""The Merkle manifest against a tree built in one piece."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

from starforge.llm import jobs, manifest


def plain_hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Top hash, and for each node its siblings from the leaf up."""
    siblings, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [plain_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def plain_leaf(row: tuple) -> str:
    return plain_hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_tree_built_in_one_piece(spark, levels):
    rng = random.Random(levels)
    sizes = {None: 4, "a": 100, "b": 1, "é": 27, "z": 28, "ab": 9, "": 2, "c": 3}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n, source, rng.choice(["en", None]), n * 3, rng.choice(["ü\n\nx", "", None, "plain"])))
    rows += [rows[5], (None, "a", None, None, None)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    leaves = table.withColumn("leaf", manifest.hash_fields(*("doc_id", "source", "lang", "n_chars", "text")))
    found = manifest.build_manifest(leaves.withColumn("root", leaves["lang"]), levels=levels)
    found = found.withColumn("ends_at", manifest.fold("leaf")).withColumn("proof", manifest.witness_hash()).collect()
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(row[1], []).append(plain_leaf(row))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: plain_tree(trees[s]) for s in order}
    root, above = plain_tree([subroots[s][0] for s in order])
    assert len(found) == len(rows)
    seen = {}
    for r in found:
        seen.setdefault((r["source"], r["leaf"]), []).append(r["proof"])
        assert (r["subroot"], r["root"], r["ends_at"]) == (subroots[r["source"]][0], root, root)
    for s in order:
        for leaf in set(trees[s]):
            wanted = [plain_hash(*subroots[s][1][i], *above[order.index(s)]) for i, x in enumerate(trees[s]) if x == leaf]
            assert sorted(seen[s, leaf]) == sorted(wanted)


def test_an_empty_table_has_an_empty_manifest(spark):
    leaves = spark.createDataFrame([], SCHEMA).withColumn("leaf", manifest.hash_fields("doc_id"))
    assert manifest.build_manifest(leaves).count() == 0


def test_changed_documents_fail_the_proof(spark, data_dir):
    root = str(data_dir / "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = jobs.document_manifest(spark, root).collect()
    assert len(found) == len(texts)
    for r in found:
        changed = zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0 and "\n" in (texts[r["doc_id"]] or "")
        assert r["verified"] == (not changed)
