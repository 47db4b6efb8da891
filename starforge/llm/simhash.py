"""SimHash near-duplicate detection by exact tiled comparison.

Every text gets a 64-bit fingerprint of its word shingles; texts whose fingerprints
differ in few bits are linked, and linked texts form groups.  Fingerprints are
compared in full, tile against tile, by exclusive-or and bit counts.  Two exact rules
keep the work small: fingerprints within ``radius`` bits agree on at least one of
``radius + 1`` bit ranges, so only those sharing a range meet; and tiles whose bit
counts differ by more than the radius cannot hold a link and are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.session import materialize

TILE = 1024
SEED = 42


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of the ``width``-word shingles of a text.

    A-Z are lower-cased and words are separated by ASCII white space.  A text with
    fewer words is one shingle; one without words has fingerprint 0.  A bit is set
    if it is set in over half of the shingles' XXH64 values, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    if len(words) >= width:
        starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    pieces = map(line.__getitem__, map(slice, starts.tolist(), (ends - 1).tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(starts))
    # Count how often each byte value stands at each of the 8 byte places, then
    # add up the bits of those values.
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8, dtype=np.int32) * 256
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    set_in = counts @ _BITS
    return int(np.packbits(2 * set_in.ravel() > len(hashes), bitorder="little").view("<u8")[0])


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``docs`` with the fingerprint (as a signed long) of every row in place of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), width) for t in batch["text"]), np.uint64, len(batch))
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(values.view(np.int64))],
                                             [*rest.schema.names, "fingerprint"])

    return docs.mapInArrow(run, docs.drop("text").withColumn("fingerprint", F.lit(0).cast("long")).schema)


def bit_ranges(radius: int) -> list[tuple[int, int]]:
    """First bit and width of ``radius + 1`` ranges that cover 64 bits."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def tile_pairs(distinct: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Deal distinct fingerprints to the pairs of tiles in which they may have a link.

    Within a bucket (one value of one bit range) fingerprints are laid out by bit
    count and cut into tiles of about ``tile``.  Each goes to the pairs formed by its
    own tile and every tile that holds a bit count within the radius.  A bucket of
    any size is so spread over many bounded pairs; most buckets are a single tile.
    """
    ranges = F.array(*[
        F.struct(F.lit(k).alias("range"),
                 F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for k, (start, width) in enumerate(bit_ranges(radius))])
    placed = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"),
                             F.explode(ranges).alias("r")).select("fingerprint", "ones", "r.range", "r.value")
    keys = ["range", "value"]
    by_ones = Window.partitionBy(*keys).orderBy("ones")
    upto = lambda last: F.coalesce(F.sum("n").over(  # running count of fingerprints up to a bit count
        by_ones.rangeBetween(Window.unboundedPreceding, last)), F.lit(0))
    layout = placed.groupBy(*keys, "ones").agg(F.count(F.lit(1)).alias("n")).select(
        *keys, "ones", "n", (upto(0) - F.col("n")).alias("first"),
        F.floor(upto(-radius - 1) / tile).alias("low"), F.floor((upto(radius) - 1) / tile).alias("high"))
    own = F.floor((F.col("first") + F.pmod(F.xxhash64("fingerprint"), F.col("n"))) / tile)
    return (placed.join(layout, [*keys, "ones"])
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence("low", "high")))
            .select(*keys, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    "fingerprint"))


def forest(values: np.ndarray, radius: int, rows: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all links within ``radius`` bits do.

    Returns each linked fingerprint with the smallest one of its group, so that a
    group of n gives n - 1 links, not n * n.
    """
    order = np.argsort(np.bitwise_count(values), kind="stable")
    values = values[order]
    ones = np.bitwise_count(values).astype(np.int64)
    left, right = [], []
    for first in range(0, len(values), rows):
        part = values[first:first + rows]
        # Sorted by bit count, everything past this point is too far from the whole part.
        last = int(np.searchsorted(ones, ones[min(first + rows, len(values)) - 1] + radius, side="right"))
        near = np.bitwise_count(part[:, None] ^ values[None, first:last]) <= radius
        i, j = np.nonzero(near)
        keep = i < j
        left.append(i[keep] + first)
        right.append(j[keep] + first)
    a, b = np.concatenate(left), np.concatenate(right)
    label = np.arange(len(values))
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if np.array_equal(before, label):
            break
    linked = np.flatnonzero(label != np.arange(len(values)))
    return values[linked], values[label[linked]]


def fingerprint_links(distinct: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) joining all distinct fingerprints within ``radius`` bits of each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [forest(np.asarray(v.values).view(np.uint64), radius) for v in batch["values"]]
            for a, b in found:
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    cells = (tile_pairs(distinct, radius, tile).groupBy("range", "value", "i", "j")
             .agg(F.collect_list("fingerprint").alias("values")).where(F.size("values") > 1))
    return cells.select("values").mapInArrow(run, "a long, b long").distinct()


def _grouped(marked: DataFrame, order: Column, radius: int, tile: int) -> DataFrame:
    """Every distinct fingerprint with its component and ``least``, the smallest ``order`` among its rows."""
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min(order).alias("least")), "simhash-distinct")
    groups = materialize(connected_components(fingerprint_links(distinct, radius, tile)), "simhash-groups")
    return distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4, tile: int = TILE) -> DataFrame:
    """Fingerprint and group of every document.

    ``docs`` needs doc_id and text.  Returns doc_id, fingerprint (16 hex digits) and
    component_id: the smallest doc_id reachable over links of at most ``radius``
    differing bits.  Null texts and texts without words share fingerprint 0 and are
    linked like any other; rows without an id belong to groups but never name one,
    unless a group has no other (then its id is null); repeated rows stay, each with
    the same result; an empty table gives an empty result.

    Equal fingerprints are compared once, so copies cost nothing beyond their own rows.
    """
    marked = materialize(fingerprints(docs.select("doc_id", "text"), width), "simhash-fingerprints")
    grouped = _grouped(marked, F.col("doc_id"), radius, tile)
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return (marked.join(grouped.join(named, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def keep_first(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """One row of every group of near-duplicates: the one with the smallest doc_id.

    Keeps the columns of ``docs``.  Rows without an id come last in their group, so one stays
    only where no other has an id.  Among rows that share an id, a hash of the whole row
    decides; of rows alike in every column any one stays.
    """
    # Two hashes of all columns stand for the row, whether or not it has an id.
    keys = {f"__row{i}": F.xxhash64(F.lit(i), *docs.columns) for i in range(2)}
    marked = materialize(fingerprints(docs.select("doc_id", "text", *[k.alias(n) for n, k in keys.items()]), width),
                         "simhash-fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *keys)
    first = (_grouped(marked, order, radius, TILE).groupBy("component").agg(F.min("least").alias("least"))
             .select(*[f"least.{n}" for n in keys]))
    alike = Window.partitionBy(*keys).orderBy(*keys)
    return (docs.withColumns(keys).join(first, [*keys], "left_semi")
            .withColumn("__copy", F.row_number().over(alike)).where("__copy = 1").select(*docs.columns))
