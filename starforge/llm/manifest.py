"""Merkle manifest of a dataset: one root hash, and for every row a witness that it belongs to it.

Each row is a leaf.  The leaves of a source form a tree of runs of three, and the sources' roots form
one more.  A tree is built as an append-only log is: leaves arrive in order, every open subtree knows
the leaves under it, and when its run of siblings is complete their hashes extend the witnesses of
all those leaves.  Leaves are dealt out in aligned blocks, whose subtrees are complete in themselves;
the block roots are the appends of the next pass, until one is left.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import sequence_key
from starforge.session import materialize

RUN = 3
LEVELS = 7
WITNESS = "array<struct<before:string,after:string>>"


def hash_fields(*fields: str | Column) -> Column:
    """SHA-256 (lowercase hex) of all fields: their lengths in bytes and values, ``-`` for a null."""
    parts = []
    for field in fields:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class OpenTree:
    """A tree that leaves are appended to, with the witness of each leaf as far as it is known.

    A witness has one entry per level, from the leaf up: the hashes of the siblings before and
    after it, joined.
    """

    def __init__(self, run: int = RUN):
        self.run = run
        self.witnesses: list[list[tuple[str, str]]] = []
        # For each level the siblings of the open run: hash, first leaf below, leaf behind the last.
        self.open: list[list[tuple[str, int, int]]] = [[]]

    def append(self, leaf: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, (leaf, at, at + 1))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == self.run:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Close the open run of a level: its hash moves up, its siblings join the witnesses."""
        nodes, self.open[level] = self.open[level], []
        hashes = [h for h, _, _ in nodes]
        for i, (_, first, last) in enumerate(nodes):
            step = "".join(hashes[:i]), "".join(hashes[i + 1:])
            for witness in self.witnesses[first:last]:
                witness.append(step)
        self._add(level + 1, (sha256("".join(hashes).encode()).hexdigest(), nodes[0][1], nodes[-1][2]))

    def close(self, height: int | None = None) -> str:
        """Complete all runs up to ``height``, or until one node is left, and return the last hash."""
        level = 0
        while level < height if height is not None else sum(map(len, self.open)) > 1:
            if level < len(self.open) and self.open[level]:
                self._complete(level)
            level += 1
        return next(nodes[0][0] for nodes in self.open if nodes)


def _grow(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Append nodes (tree, at, hash) block by block until each tree has one hash: passes, top hashes."""
    def append(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        grown = OpenTree()
        for leaf in block["hash"].to_pylist():
            grown.append(leaf)
        # Only a tree's last block can be short.  One that is also the first ends at its single node.
        alone = block["block"][0].as_py() == 0 and len(block) < RUN ** levels
        top = grown.close(None if alone else levels)
        steps = pa.array([[{"before": b, "after": a} for b, a in w] for w in grown.witnesses],
                         pa.list_(pa.struct({"before": pa.string(), "after": pa.string()})))
        return block.append_column("witness", steps).append_column("top", pa.array([top] + [None] * (len(block) - 1)))

    passes = []
    while True:
        placed = nodes.withColumn("block", F.floor(F.col("at") / RUN ** levels))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
        grown = materialize(placed.groupBy("tree", "block").applyInArrow(
            append, f"{schema}, witness {WITNESS}, top string"), "manifest-pass")
        passes.append(grown)
        nodes = grown.where("top is not null").select("tree", F.col("block").alias("at"), F.col("top").alias("hash"))
        if not grown.agg(F.max("block")).first()[0]:
            return passes, nodes.select("tree", "hash")


def _extend(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """Nodes of the first pass with whole witnesses; ``above`` has the rest of each tree's (tree, rest, ...)."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for grown in reversed(passes):
        further = [c for c in above.columns if c not in ("tree", "block", "rest")]
        joined = grown.drop("top").join(above, ["tree", "block"]).withColumn("rest", F.concat("witness", "rest"))
        if grown is not passes[0]:
            above = joined.select("tree", F.col("at").alias("block"), "rest", *further)
    return joined.drop("block", "witness")


def build_manifest(leaves: DataFrame, by: str = "source", order: Sequence[str] = ("doc_id",),
                   levels: int = LEVELS) -> DataFrame:
    """Every leaf with ``subroot``, ``root`` and ``witness``, the siblings on its way to the root.

    ``leaves`` needs ``leaf`` (as ``hash_fields`` gives it), ``by`` and ``order``; its other columns are
    kept, except those named like the new ones.  Leaves of one source ascend by ``order``, nulls
    first, then by their hash, so repeated rows are leaves of their own and rows without an id
    have a place too.  Leaves without a source form one tree, before the others.  An empty table
    gives an empty manifest.

    A task holds one block of ``3 ** levels`` leaves, whatever share of the rows a source has.
    Witnesses take some 130 bytes a level.
    """
    new = ("subroot", "root", "witness")
    rows = leaves.select(*(c for c in leaves.columns if c not in new))
    numbered = sequence_key(rows.select(F.struct(*rows.columns).alias("row"), F.col(by).alias("by"), F.col("leaf").alias("hash"),
                                        *(F.col(c).alias(f"order{i}") for i, c in enumerate(order))),
                            ["by", *(f"order{i}" for i in range(len(order))), "hash"], "number", 0)
    # A tree is named by the number of its first leaf.
    trees = materialize(numbered.groupBy("by").agg(F.min("number").alias("tree")).withColumnRenamed("by", "of"),
                        "manifest-trees")
    placed = numbered.join(trees, F.col("by").eqNullSafe(F.col("of")))
    passes, tops = _grow(placed.select("tree", (F.col("number") - F.col("tree")).alias("at"), "hash", "row"), levels)
    sources = sequence_key(tops.select(F.col("tree").alias("source_tree"), "hash"), ["source_tree"], "at", 0)
    top_passes, roots = _grow(sources.withColumn("tree", F.lit(0).cast("long")), levels)
    ends = _extend(top_passes, roots.select("tree", F.col("hash").alias("root"), F.array().cast(WITNESS).alias("rest")))
    whole = _extend(passes, ends.select(F.col("source_tree").alias("tree"), F.col("hash").alias("subroot"), "root", "rest"))
    return whole.select("row.*", "subroot", "root", F.col("rest").alias("witness"))


def fold(leaf: str | Column, witness: str | Column = "witness") -> Column:
    """The root that a leaf and its witness lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def witness_hash(witness: str | Column = "witness") -> Column:
    """SHA-256 of all siblings of a witness, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.concat(s["before"], s["after"])), ""), 256)
