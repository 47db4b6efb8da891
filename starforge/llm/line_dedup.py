"""Remove passages that already occur earlier in the corpus.

Lines and sentences are too coarse to find a copied passage: copies have other line breaks and
begin in the middle of a sentence.  So texts are cut into short paragraphs of their own, after
about every sixth word, chosen by the word itself; two texts that share a passage share its cuts.
Each unit, at least ``UNIT_WORDS`` words from one cut on, is normalised and hashed; digests are
grouped over the whole corpus; the occurrence with the smallest document id, and within it the
first, stays.  Neighbouring repeated units form a passage, and passages that are long
enough are cut out.  Their offsets in the original text are kept beside the shortened text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize

UNIT_WORDS = 8
CUT_EVERY = 6
# Thai to Tibetan, Myanmar, Khmer, kana and Han are written without spaces: each character is a word.
UNSPACED = r"\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
# Words with the white space around them; together they are the whole text.
WORDS = re.compile(rf"\s*(?:[{UNSPACED}]|[^\s{UNSPACED}]+)\s*")
SPANS = "array<struct<start:int,end:int,kept_in:{}>>"


class _Words(dict):
    """Each word without case and white space, and whether a cut follows it."""

    def __missing__(self, raw: str) -> tuple[str, bool]:
        word = raw.strip().lower()
        self[raw] = found = word, zlib.crc32(word.encode()) % CUT_EVERY == 0
        return found


def text_units(text: str | None, known: _Words) -> list[tuple[int, int, int]]:
    """Start, length and 64-bit digest of every unit of a text; units overlap.

    The last one reaches back to have ``UNIT_WORDS`` words; a shorter text has no unit.
    """
    raw = WORDS.findall(text or "")
    if len(raw) < UNIT_WORDS:
        return []
    at = [0, *accumulate(map(len, raw))]
    words, ends = zip(*map(known.__getitem__, raw))
    cuts = [0, *(i for i, end in enumerate(ends, 1) if end)]
    if cuts[-1] != len(words):
        cuts.append(len(words))
    units, last = [], 0
    for first in cuts:
        while last < len(cuts) - 1 and cuts[last] - first < UNIT_WORDS:
            last += 1
        end = cuts[last]
        first = min(first, end - UNIT_WORDS)
        digest = xxhash.xxh3_64_intdigest(" ".join(words[first:end]).encode("utf-8", "replace"))
        units.append((at[first], at[end] - at[first], digest - (1 << 63)))
        if end == len(words) and end - first == UNIT_WORDS:
            break
    return units


def passages(units: list[dict]) -> list[tuple[int, int, object]]:
    """Start, end and keeper of every run of touching or overlapping units."""
    runs: list[list] = []
    for unit in sorted(units, key=lambda u: (u["start"], u["end"])):
        if runs and unit["start"] <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], unit["end"])
        else:
            runs.append([unit["start"], unit["end"], unit["kept_in"]])
    return [tuple(r) for r in runs]


def without(text: str, spans: list[tuple]) -> str:
    """The text without the given spans, which are in order and apart."""
    starts, ends = [s[0] for s in spans], [s[1] for s in spans]
    return "".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def drop_repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Every document with the passages cut out that occur earlier.

    ``docs`` needs doc_id and text.  All columns are returned, ``text`` shortened, and two are added
    (in place of columns of these names), null where there is nothing to list: ``removed_passages``
    has the start and end of each passage cut out, in characters of the original text, and the
    doc_id of the document that keeps its beginning; ``short_repeats`` lists in the same way
    the repeated stretches under ``min_words`` words, which stay in the text.  With ``min_words=1``
    they go as well.

    Case and white space don't count.  Null and empty texts stay as they are; a text can become
    empty.  Rows without an id rank last.  Rows that share a doc_id, or have none, are told apart by
    their text; only repeats of both count as one document and all keep their text.  An empty table
    gives an empty result.

    Digests and offsets are stored once.  Occurrences are combined before the shuffle that finds the
    earliest, and the join that marks the others is fed by two shuffles alone, so adaptive execution
    splits the partition of a passage that a large share of all documents holds.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            for first in range(0, len(batch), 256):
                own = batch.slice(first, 256)
                rows = [(i, *u) for i, t in enumerate(own["text"]) for u in text_units(t.as_py(), known)]
                index, *columns = zip(*rows) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [*(own[c].take(pa.array(index, pa.int32())) for c in ("row_id", "row_hash")),
                     *(pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int32(), pa.int64())))],
                    ["row_id", "row_hash", "start", "length", "digest"])
                if len(known) > 200_000:
                    known.clear()

    # The text's hash tells apart rows that share an id, whose offsets differ.
    found = materialize(
        docs.select(F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"), "text")
        .mapInArrow(units, f"row_id {kind}, row_hash long, start int, length int, digest long"), "passage-units")
    place = F.struct(F.col("row_id").isNull().alias("no_id"), "row_id", "row_hash", "start")
    repeated = materialize(
        found.groupBy("digest").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "kept"), "repeated-units")
    later = (found.join(repeated, "digest").where(place != F.col("kept"))
             .groupBy("row_id", "row_hash")
             .agg(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"),
                                         F.col("kept.row_id").alias("kept_in"))).alias("removed_passages")))
    rest = [c for c in docs.columns if c not in ("removed_passages", "short_repeats")]
    left = docs.select(*rest).withColumn("__hash", F.xxhash64("text"))
    joined = (left.join(later, left["doc_id"].eqNullSafe(later["row_id"]) & (left["__hash"] == later["row_hash"]), "left")
              .select(*rest, "removed_passages", F.lit(None).cast(SPANS.format(kind)).alias("short_repeats")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cuts, short = batch["text"].to_pylist(), [], []
            for i, marked in enumerate(batch["removed_passages"]):
                runs = passages(marked.as_py() or [])
                size = [len(WORDS.findall(texts[i][start:end])) for start, end, _ in runs]
                cuts.append([r for r, n in zip(runs, size) if n >= min_words] or None)
                short.append([r for r, n in zip(runs, size) if n < min_words] or None)
                if cuts[-1]:
                    texts[i] = without(texts[i], cuts[-1])
            for name, values in (("text", texts), ("removed_passages", cuts), ("short_repeats", short)):
                at = batch.schema.get_field_index(name)
                if name != "text":
                    names = ("start", "end", "kept_in")
                    values = [v and [dict(zip(names, span)) for span in v] for v in values]
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
            yield batch

    return joined.mapInArrow(cut, joined.schema)
