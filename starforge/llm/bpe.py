"""Byte-level BPE encoding that encodes each distinct word of the corpus once.

Texts are cut where a token always ends.  A block of documents is kept as its distinct pieces
and the place of each piece in the texts.  The pieces of all blocks are shuffled by their hash,
so that one task sees every copy of a piece and encodes it once; the ids then join their block
again and are laid out by position.  Decoding looks the ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrow import expand, slices, text_buffers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 8 << 20
# A run of letters and digits before ASCII punctuation, or else all up to the next white space.
PIECES = re.compile(r"\s*+[^\W_]++(?=[!-/:-@\[-^`{-~])|\s*\S+|\s+")
# Python counts these as white space, the split pattern doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str) -> list[str]:
    """Cut a text before white space that follows other characters, and between a word and punctuation.

    The split pattern never matches across such a place, and what it matches after one
    doesn't depend on what came before, so pieces can be encoded apart.
    """
    return [text] if SEPARATORS.search(text) else PIECES.findall(text)


def _pack(**columns: object) -> bytes:
    batch = pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(data: object) -> pa.RecordBatch:
    return next(iter(pa.ipc.open_stream(data.as_buffer())))


class _Places(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = place = len(self)
        return place


BLOCK_SCHEMA = "block long, part int, rows binary, order binary"


def _block_rows(block: int, ids: pa.Array, texts: list[str | None], parts: int, documents: bool) -> Iterator[tuple]:
    """The row with a block's documents, or one for each part that its distinct pieces hash to."""
    places, lengths, order = _Places(), [], []
    for text in texts:
        found = pieces(text or "")
        lengths.append(len(found))
        order.append(np.fromiter(map(places.__getitem__, found), np.int32, len(found)))
    order = np.concatenate(order)
    words = np.array(list(places), object)
    part = (pd.util.hash_array(words, categorize=False) % parts).astype(np.int64) if len(words) else order[:0]
    # The i-th most frequent piece of part p gets the number i * parts + p: small for frequent pieces,
    # so that high bytes are mostly zero and compress away, and known without storing it.
    by_count = np.lexsort((-np.bincount(order, minlength=len(words)), part))
    cuts = np.searchsorted(part[by_count], np.arange(parts + 1))
    number = np.empty(len(words), np.int64)
    number[by_count] = (np.arange(len(words)) - cuts[part[by_count]]) * parts + part[by_count]
    # The same documents in the same order give the same key, so the two kinds of rows can't mix
    # with those of another reading.
    block = xxhash.xxh64_intdigest(repr((block, ids.to_pylist(), lengths)).encode()) >> 1
    if documents:
        planes = number[order].astype("<u4").view(np.uint8).reshape(-1, 4)
        yield (block, -1, _pack(doc=ids, pieces=pa.array(lengths, pa.int32())),
               _pack(**{f"byte{i}": np.ascontiguousarray(planes[:, i]) for i in range(4)}))
        return
    for p in range(parts):
        if cuts[p] < cuts[p + 1]:
            yield block, p, _pack(piece=words[by_count[cuts[p]:cuts[p + 1]]]), None


def _laid_out(table: pa.Table, parts: int) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Documents of one block with their ids, from its rows of documents and of encoded pieces."""
    is_docs = np.asarray(table["part"]) < 0
    if not is_docs.any():
        raise ValueError("the documents changed between two readings; store them before encoding")
    at = int(np.flatnonzero(is_docs)[0])
    rows, order = _unpack(table["rows"][at]), _unpack(table["order"][at])
    order = np.stack([np.asarray(c) for c in order.columns], axis=1).view("<u4")[:, 0].astype(np.int64)
    size = int(order.max()) + 1 if len(order) else 0
    starts, lengths, ids, filled = np.zeros(size, np.int64), np.zeros(size, np.int64), [], 0
    for i in np.flatnonzero(~is_docs):
        coded, part = _unpack(table["rows"][int(i)])["ids"], table["part"][int(i)].as_py()
        offsets = np.asarray(coded.offsets).astype(np.int64)
        starts[part::parts][:len(coded)] = offsets[:-1] + filled
        lengths[part::parts][:len(coded)] = np.diff(offsets)
        ids.append(np.asarray(coded.values))
        filled += int(offsets[-1])
    ids = np.concatenate(ids).astype("<u4") if ids else np.zeros(0, "<u4")
    if size and not lengths[order].all():
        raise ValueError("the documents changed between two readings; store them before encoding")
    ends = np.cumsum(np.asarray(rows["pieces"]))
    for first in range(0, len(ends), 256):
        last = min(first + 256, len(ends))
        begin = int(ends[first - 1]) if first else 0
        own = order[begin:ends[last - 1]]
        coded = ids[expand(starts[own], lengths[own])]
        cuts = np.concatenate(([0], np.cumsum(lengths[own])))[np.concatenate(([begin], ends[first:last])) - begin]
        yield rows["doc"][first:last], [coded[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def _token_bytes(ids: pa.Array, tokens: dict[int, bytes]) -> pa.Array:
    """The bytes of every text, looked up id by id and joined; null ids give null."""
    return pa.array([b"".join(map(tokens.__getitem__, np.frombuffer(i.as_buffer(), "<u4").tolist()))
                     if i.is_valid else None for i in ids], pa.binary())


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], decode: bool = False) -> DataFrame:
    """doc_id and ``ids``, the token ids of the whole text as little-endian unsigned 32-bit integers.

    With ``decode`` there is also ``decoded``, as ``decode_documents`` gives it, made in the same
    tasks: that takes half the Python processes of a second step.

    Null and empty texts have no ids.  Every row is encoded by itself, repeated ones too; an
    empty table gives an empty result.  ``ranks`` is a vocabulary of fixed size and is sent to
    every executor.  A piece found in every document is one entry per block of
    documents, so no task gathers the occurrences of a frequent word.

    ``docs`` is read twice, once for its pieces and once for their order, which costs less storage
    than keeping both; it has to be a stored table or another source that gives the same rows in the
    same order each time.  If it doesn't, the job fails.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(ranks)
    tokens = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()}) if decode else None
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["block", "part", "rows", "order"])

    def split(documents: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = TaskContext.get().partitionId() << 32
            for batch in batches:
                for first, last in slices(text_buffers(batch["text"])[1], BLOCK_BYTES):
                    own = batch.slice(first, last - first)
                    rows = list(_block_rows(block, own["doc_id"], own["text"].to_pylist(), parts, documents))
                    if rows:
                        yield batch_of(rows)
                    block += 1

        return docs.select("doc_id", "text").mapInArrow(run, BLOCK_SCHEMA)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = build_encoding(sent.value), {}
        for batch in batches:
            for block, part, rows, _ in zip(*batch.columns):
                coded = []
                for piece in _unpack(rows)["piece"].to_pylist():
                    ids = known.get(piece)
                    if ids is None:
                        known[piece] = ids = np.array(encoding.encode_ordinary(piece), np.uint32)
                    coded.append(ids)
                lists = pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum([len(c) for c in coded]))).astype(np.int32),
                    np.concatenate(coded))
                yield batch_of([(block.as_py(), part.as_py(), _pack(ids=lists), None)])

    def lay_out(table: pa.Table) -> pa.Table:
        found = list(_laid_out(table, parts))
        out = {"doc_id": pa.concat_arrays([d for d, _ in found]),
               "ids": pa.array([i for _, ids in found for i in ids], pa.binary())}
        if decode:
            out["decoded"] = _token_bytes(out["ids"], tokens.value)
        return pa.table(out)

    coded = split(documents=False).repartition(parts, "part").mapInArrow(encode, BLOCK_SCHEMA)
    return (split(documents=True).union(coded).groupBy("block")
            .applyInArrow(lay_out, f"doc_id {id_type}, ids binary" + ", decoded binary" * decode))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of all its ``ids`` joined; null ids give null."""
    tokens = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                own = batch.slice(first, 512)
                yield pa.RecordBatch.from_arrays([*own.columns, _token_bytes(own["ids"], tokens.value)],
                                                 [*own.schema.names, "decoded"])

    rest = encoded.drop("decoded")
    return rest.mapInArrow(run, rest.withColumn("decoded", F.lit(b"")).schema)
