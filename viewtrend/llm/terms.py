"""Terms of texts: distinct terms of a batch of texts, and which of them stands at each place.

A term is a longest run of certain bytes of the UTF-8 text, with A-Z lower-cased.  All work is on
whole arrays, in pieces of bounded size, so that a very long text needs little more memory than
its terms.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that array code works on at once.
PIECE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _members(*ranges: tuple[int, int]) -> np.ndarray:
    member = np.zeros(256, bool)
    for first, last in ranges:
        member[first : last + 1] = True
    return member


# Letters A-Z and a-z and all characters beyond ASCII; and the same with digits.
LETTERS = _members((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LETTERS_AND_DIGITS = _members((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _piece_end(data: np.ndarray, edge: np.ndarray, member: np.ndarray, low: int) -> int:
    """End of a piece from ``low`` that cuts no term; longer than PIECE_BYTES only within one term."""
    size = PIECE_BYTES
    while low + size < len(data):
        free = np.flatnonzero(~member[data[low + 1 : low + size]] | edge[low + 1 : low + size])
        if len(free):
            return low + 1 + int(free[-1])
        size *= 2
    return len(data)


def find_terms(texts: pa.Array, member: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms (binary), the number of the term at each place in order, and the places of each text.

    NULL texts have no terms.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    found, starts, low = [], [np.zeros(0, np.int64)], 0
    while low < len(data):
        high = _piece_end(data, edge, member, low)
        piece = data[low:high]
        inside = member[piece]
        first = inside & edge[low:high]
        first[0] |= inside[0]
        first[1:] |= inside[1:] & ~inside[:-1]
        at = np.flatnonzero(first)
        letters = _LOWER[piece[inside]]
        ends = np.append(np.cumsum(inside)[at] - 1, len(letters)).astype(np.int64)
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(letters)]
        found.append(pa.Array.from_buffers(pa.large_binary(), len(at), buffers).dictionary_encode())
        starts.append(at + low)
        low = high
    if not found:
        return pa.array([], pa.large_binary()), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    whole = pa.chunked_array(found).unify_dictionaries().combine_chunks()
    places = np.diff(np.searchsorted(np.concatenate(starts), offsets))
    return whole.dictionary, whole.indices.to_numpy().astype(np.int64), places


def hash_terms(terms: pa.Array, seed: int = 42) -> np.ndarray:
    """64-bit hash of each term; with seed 42 the same as Spark's ``xxhash64`` of the string."""
    return np.fromiter((xxhash.xxh64_intdigest(t, seed) for t in terms.to_pylist()), np.uint64, len(terms))
