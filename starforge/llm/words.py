"""Hashes of all words of many texts at once.

Words are runs of letters, digits and non-ASCII bytes; other visible characters form
words of their own kind, so ``thing###`` is ``thing`` and ``###``.  A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starforge.llm.arrow import slices, text_buffers

SLICE_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)
_KIND = np.where(_BYTES <= 32, 0, 2)
_KIND[(_BYTES >= 128) | [chr(b).isalnum() and b < 128 for b in _BYTES]] = 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hashes(data: np.ndarray, texts: np.ndarray, stem: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the bytes, and for each text the number of words before it."""
    kind = _KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[texts] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] != 0
    starts, ends = starts[real], ends[real]
    if stem:
        ends = np.minimum(ends, starts + stem)
    # A polynomial in BASE over all bytes: the difference of two running sums,
    # divided by the power at the word's start, depends on the word alone.
    powers = np.full(len(data), BASE)
    powers[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * powers, out=sums[1:])
    back = np.full(len(data), INVERSE)
    back[:1] = 1
    np.multiply.accumulate(back, out=back)
    return mix((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(starts, texts)


def word_hashes(column: pa.Array, stem: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of a string column: first and last row, word hashes, and each row's word bounds.

    The words of row ``first + i`` are ``hashes[bounds[i]:bounds[i + 1]]``.  Texts are
    taken whole; a null has no words.  With ``stem`` only the first bytes of a word count.
    """
    raw, bounds = text_buffers(column)
    for first, last in slices(bounds, SLICE_BYTES):
        cut = bounds[first:last + 1]
        data = raw[cut[0]:cut[-1]]
        if len(data):
            yield first, last, *_hashes(data, cut - cut[0], stem)
        else:
            yield first, last, np.zeros(0, np.uint64), np.zeros(last - first + 1, np.int64)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one row per word) over the words of each text."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], axis=0)
    return out
