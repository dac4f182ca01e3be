"""Texts as numpy arrays: slices of bounded size, and 64-bit hashes of white-space separated words.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased.  All work is on whole arrays; there is no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Rows that Spark sends to Python at once; their texts lie in memory together.
BATCH_ROWS = 1000

# Bytes of text that array code works on at once; its temporaries take about 40 times as much.
SLICE_BYTES = 1 << 20

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_DIGIT = np.arange(1, 257, dtype=np.uint64)
_DIGIT[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Let the session send at most ``rows`` rows at once to Python, so that long texts fit in a worker."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most ``size`` bytes of text, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least ``size`` positions."""
    length = max(SLICE_BYTES, 1 << (size - 1).bit_length())
    if length not in _powers:
        _powers.clear()
        factors = np.ones((2, length), np.uint64)
        factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers[length] = tuple(np.cumprod(factors, axis=1, dtype=np.uint64))
    return _powers[length]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of each text (NULL: none).

    The hash of a word is a polynomial of its bytes, taken from running sums over the whole
    array, so equal words have equal hashes wherever they stand.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # pieces of bounded size, cut between words
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE_BYTES, "right")))
        low, high = starts[first], ends[last - 1]
        power, inverse = _tables(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_DIGIT[data[low:high]] * power[: high - low], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((sums[e] - sums[s]) * inverse[s])
        first = last
    return hashes, np.diff(np.searchsorted(starts, offsets))
