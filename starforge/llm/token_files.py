"""Compressed token-id files: canonical Huffman codes over the ids of a whole corpus.

A file is a Parquet table with one row per document, in ascending doc_id order: the number of ids
before it in the same part, its own number of ids, their codes as one string of bits, and the bit
offset of every 512th id.  Codes are at most ``LIMIT`` bits long, so one table look-up decodes an
id, and each stretch between two offsets is decoded by itself.  The code table is the list of code
lengths by id; canonical codes follow from it.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.arrow import slices, text_buffers
from starforge.llm.bpe import pieces
from starforge.session import scratch_dir

LIMIT = 18
STRETCH = 512
KNOWN_PIECES = 800_000
SLICE_BYTES = 8 << 20
LAST_LATIN = "\u024f"
ENDINGS = frozenset(".,;:!?")
# A space with white space before it and white space or the end of the text behind it.
INNER_SPACE = r"[\t-\r \x{85}\pZ] ([\t-\r \x{85}\pZ]|\z)"


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Length of each id's Huffman code, at most ``limit`` bits; 0 for an id that doesn't occur.

    Codes over the limit are cut to it, and the room that takes is won back by lengthening the
    codes of the rarest ids that still have bits to spare.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    heap = [(int(counts[i]), int(i)) for i in used]
    heapq.heapify(heap)
    parent, node = {}, len(counts)
    while len(heap) > 1:
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left] = parent[right] = node
        heapq.heappush(heap, (a + b, node))
        node += 1
    depth = {node - 1: 0}
    for inner in range(node - 2, len(counts) - 1, -1):
        depth[inner] = depth[parent[inner]] + 1
    for i in used:
        lengths[i] = min(depth[parent[int(i)]] + 1, limit)
    over = int((1 << (limit - lengths[used])).sum()) - (1 << limit)
    for i in used[np.argsort(counts[used], kind="stable")]:
        while over > 0 and lengths[i] < limit:
            lengths[i] += 1
            over -= 1 << (limit - lengths[i])
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = 1 << (LIMIT - lengths[order])
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = ((np.cumsum(steps) - steps) >> (LIMIT - lengths[order])).astype(np.uint64)
    return codes


def write_bits(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes as bytes, and the bit offset of the first id of every stretch."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    size = lengths[ids]
    ends = np.cumsum(size)
    starts = ends - size
    words = np.zeros(int(ends[-1] + 63) // 64 + 1, np.uint64)
    room = 64 - (starts & 63) - size
    code = codes[ids]
    # A code that crosses into the next word leaves its last bits at that word's top.
    over = np.flatnonzero(room < 0)
    here = code << room.view(np.uint64)
    here[over] = code[over] >> (-room[over]).astype(np.uint64)
    at = starts >> 6
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    words[at[first]] = np.add.reduceat(here, first)
    words[at[over] + 1] += code[over] << (64 + room[over]).astype(np.uint64)
    return words.astype(">u8").tobytes()[:int(ends[-1] + 7) // 8], starts[::STRETCH]


def decode_table(lengths: np.ndarray) -> np.ndarray:
    """Id and, in the lowest five bits, code length for every possible next ``LIMIT`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    ids = np.repeat(order, 1 << (LIMIT - lengths[order]))
    ids = np.concatenate((ids, np.zeros((1 << LIMIT) - len(ids), np.int64)))
    return (ids << 5 | lengths[ids]).astype(np.uint32)


def read_bits(bits: list[bytes], offsets: list[np.ndarray], counts: np.ndarray,
              table: np.ndarray) -> list[np.ndarray]:
    """Ids of several documents; all their stretches are decoded side by side."""
    padded = [b + bytes(8 + -len(b) % 8) for b in bits]
    bases = np.cumsum([0, *map(len, padded)])
    words = np.frombuffer(b"".join(padded), ">u8").astype(np.uint64)
    stretches = np.array([len(o) for o in offsets], np.int64)
    at = (np.concatenate(offsets) if len(offsets) else np.zeros(0)).astype(np.int64) + np.repeat(
        bases[:-1] * 8, stretches)
    ends = np.cumsum(counts)
    first = np.concatenate([np.arange(0, n, STRETCH) for n in counts]).astype(np.int64) if len(counts) else at
    left = np.minimum(np.repeat(counts, stretches) - first, STRETCH)
    out, place = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint32), first + np.repeat(ends - counts, stretches)
    order = np.argsort(-left, kind="stable")
    at, left, place = at[order], left[order], place[order]
    for step in range(int(left.max()) if len(left) else 0):
        live = int(np.searchsorted(-left, -step, side="left"))
        now = at[:live]
        word, shift = now >> 6, (now & 63).astype(np.uint64)
        window = words[word] << shift | (words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - shift)
        window >>= np.uint64(64 - LIMIT)
        found = table[window]
        out[place[:live] + step] = found >> 5
        at[:live] += found & 31
    return np.split(out, ends[:-1]) if len(ends) else []


class _Letters(dict):
    """Characters as the tokenizer's vocabulary writes their bytes."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = text = "".join(t for t, _ in self.split(chr(code)))
        return text


class _KnownPieces(dict):
    """Ids of pieces of text as bytes; a piece is encoded when it is first asked for.

    The tokenizer's own two steps, splitting and merging, are called directly, which costs a
    third of a full call for one short piece.  A word of Latin letters needs no splitting.
    ``kind`` is the array type code of an id.
    """

    def __init__(self, tokenizer: Tokenizer, kind: str = "I"):
        super().__init__()
        self.kind = kind
        self.split, self.merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self.letters = _Letters(tokenizer)
        self.space = " ".translate(self.letters)

    def __missing__(self, text: str) -> bytes:
        if text[-1:] in ENDINGS and text[-2:-1].isalpha():
            # Letters never go together with the mark behind them.
            return self[text[:-1]] + self[text[-1]]
        word = text.removeprefix(" ")
        if word.isalpha() and max(word) <= LAST_LATIN:
            # The vocabulary writes ASCII letters as themselves.
            words = [text.replace(" ", self.space) if text.isascii() else text.translate(self.letters)]
        elif text[:1] == "\n" and text[1:] and not text[1].isspace():
            # A single line break before other text is a word of its own.
            return self["\n"] + self[text[1:]]
        else:
            parts = pieces(text)
            if len(parts) > 1:
                return b"".join(map(self.__getitem__, parts))
            words = [w for w, _ in self.split(text)]
        self[text] = ids = array(self.kind, [t.id for w in words for t in self.merge(w)]).tobytes()
        return ids


@lru_cache(maxsize=1)
def _known_pieces(tokenizer_json: str, kind: str) -> _KnownPieces:
    """The pieces that a Python worker knows; they stay known to the tasks it runs later."""
    return _KnownPieces(Tokenizer.from_str(tokenizer_json), kind)


def encode_texts(texts: pa.Array, known: _KnownPieces) -> list[bytes]:
    """Ids of every text; each distinct word between spaces is looked up once.

    A space starts a new word for the tokenizer too, unless it lies inside a longer run of
    white space; texts with such runs are cut by the slower general rule.
    """
    texts = pc.fill_null(texts, "")
    words = pc.split_pattern(texts, " ")
    bounds = np.asarray(words.offsets).astype(np.int64)
    distinct = words.flatten().dictionary_encode()
    first = bounds[:-1] - bounds[0]
    order = np.array(distinct.indices, np.int64)
    # The first word of a text has no space before it, so it gets an entry of its own.
    openings = distinct.dictionary.take(pa.array(order[first])).to_pylist()
    order[first] = len(distinct.dictionary) + np.arange(len(first))
    ids = [known[" " + w] for w in distinct.dictionary.to_pylist()] + [known[w] for w in openings]
    laid = pa.array(ids, pa.large_binary()).take(pa.array(order))
    cuts = np.frombuffer(laid.buffers()[1], np.int64)[bounds - bounds[0]].tolist()
    data = memoryview(laid.buffers()[2] or b"")
    coded = [bytes(data[a:b]) for a, b in zip(cuts, cuts[1:])]
    for i in np.flatnonzero(np.asarray(pc.match_substring_regex(texts, INNER_SPACE))):
        coded[i] = b"".join(map(known.__getitem__, pieces(texts[int(i)].as_py())))
    return coded


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int, kind: str = "I") -> DataFrame:
    """doc_id and ids of every text, with ``end_id`` behind the last; ``kind`` is an id's array type code."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, known = array(kind, [end_id]).tobytes(), _known_pieces(sent.value, kind)
        for batch in batches:
            for first, last in slices(text_buffers(batch["text"])[1], SLICE_BYTES):
                own = batch.slice(first, last - first)
                ids = [i + end for i in encode_texts(own["text"], known)]
                yield pa.RecordBatch.from_arrays([own["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])
                if len(known) > KNOWN_PIECES:
                    known.clear()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids binary")


def count_ids(tokens: DataFrame, kind: str = "I") -> np.ndarray:
    """How often each id occurs in the whole table; at most one row per id reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(int)] = rows["n"]
    return counts


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 0) -> None:
    """Encode every document and write ``path``/documents and ``path``/codes.

    ``docs`` needs doc_id and text.  Null and empty texts hold the end id alone; rows without an
    id come first; repeated rows are all written; an empty table gives empty files.  Ids are
    stored once before they are coded, because the codes need the counts of all of them.
    """
    spark = docs.sparkSession
    stored = scratch_dir(spark, "token-ids")
    # Two bytes an id where the vocabulary allows it.
    kind = "H" if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else "I"
    tokenize(docs, tokenizer_json, end_id, kind).write.option("compression", "zstd").parquet(stored)
    tokens = spark.read.parquet(stored)
    lengths = code_lengths(count_ids(tokens, kind))
    codes = canonical_codes(lengths)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.frombuffer(i.as_buffer(), kind) for i in batch["ids"]]
            bits, offsets = zip(*(write_bits(i, codes, lengths) for i in ids)) if ids else ((), ())
            sizes = np.array([len(i) for i in ids], np.int64)
            ends = before + np.cumsum(sizes)
            before = int(ends[-1]) if len(ids) else before
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), batch["doc_id"], pa.array(ends - sizes), pa.array(sizes),
                 pa.array(bits, pa.binary()), pa.array(offsets, pa.list_(pa.int64()))],
                ["part", "doc_id", "start", "n_tokens", "bits", "offsets"])

    # Documents are put in order before they are coded: finding the ranges reads the input once more.
    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(run, f"part int, doc_id {id_type}, start long, n_tokens long, bits binary, offsets array<long>")
     .write.parquet(f"{path}/documents"))
    spark.createDataFrame([(lengths.astype(np.uint8).tobytes(),)], "lengths binary").write.parquet(f"{path}/codes")


def read_token_files(spark, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens and ids."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codes").first()[0], np.uint8).astype(np.int64)
    files = spark.read.parquet(f"{path}/documents")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(lengths)
        for batch in batches:
            for first in range(0, len(batch), 512):
                own = batch.slice(first, 512)
                ids = read_bits([b.as_py() for b in own["bits"]], [np.asarray(o.values) for o in own["offsets"]],
                                np.asarray(own["n_tokens"]), table)
                yield pa.RecordBatch.from_arrays(
                    [own["part"], own["doc_id"], own["start"], own["n_tokens"],
                     pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "ids"])

    kind = files.schema["doc_id"].dataType.simpleString()
    # Parts follow each other in doc_id order, and a document's start is stored within its part.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    decoded = files.mapInArrow(run, f"part int, doc_id {kind}, start long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")

