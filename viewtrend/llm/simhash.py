"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

Candidates come from the pigeonring principle.  Lay the 64 bits out as a ring of eight
segments.  If two fingerprints differ in at most three bits, some start on the ring exists
from which, for every length l, the first l segments hold at most 3 l / 8 differing bits.
Hence the first two segments are equal and at most one of the next three differs, which gives
three lookup keys of 32 bits for each start.  Fingerprints that meet under a key must pass the
longer chains as well before all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import re
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrend.llm.text import small_batches
from viewtrend.operators.components import connected_components
from viewtrend.session import Scratch

MAX_BITS = 3
SEGMENTS = 8

# Fingerprints of one key that a task compares at once; larger groups are split into pairs of blocks.
BLOCK = 4096

# Equal segments of a chain, as bits of the fingerprint turned so that the chain starts at the top:
# the first two, and two of the next three.
_EQUAL = (0xFFFFFFFF00000000, 0xFFFFFF00FF000000, 0xFFFF00FFFF000000)

_GAP = re.compile(rb"[\x20\x09-\x0D]")
_PIECE_BYTES = 1 << 20


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, in lists that bound the memory of very long texts."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + _PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end].lower().split()
        start = end


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash over all word shingles, repeats included: a bit is 1 if over half of their hashes have it.

    A text with fewer words than a shingle is one shingle; a text without words gives 0.
    """
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for words in _words(text or b""):
        words = tail + words
        tail = words[-(shingle - 1) :] if shingle > 1 else []
        if len(words) < shingle:
            tail = words
            continue
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total and tail:
        return xxhash.xxh64_intdigest(b" ".join(tail), 42)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id: str, text: str, shingle: int) -> DataFrame:
    """(id, fingerprint) per row; the 64 bits are a signed long."""
    small_batches(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            values = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values)], ["id", "fingerprint"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(sign, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _keys() -> str:
    """The lookup keys of column ``fingerprint``: equal segments, and in the low byte which ones they are."""
    keys = []
    for start in range(SEGMENTS):
        turn = 8 * start
        turned = f"(shiftleft(fingerprint, {turn}) | shiftrightunsigned(fingerprint, {64 - turn}))" if turn else "fingerprint"
        for i, equal in enumerate(_EQUAL):
            signed = equal - (1 << 64)
            keys.append(f"({turned} & {signed}L) | {3 * start + i}L")
    return f"array({', '.join(keys)})"


def _near(prints: np.ndarray, one: np.uint64, start: int) -> np.ndarray:
    """Positions of ``prints`` that differ from ``one`` in at most three bits along a chain from ``start``.

    The chain is checked after five and after seven segments (budgets of one and two bits), then
    as a whole; each check only sees what passed the one before.
    """
    differ = prints ^ one
    turn = 8 * start
    if turn:
        differ = (differ << np.uint64(turn)) | (differ >> np.uint64(64 - turn))
    at = np.flatnonzero(np.bitwise_count(differ >> np.uint64(24)) <= 1)
    at = at[np.bitwise_count(differ[at] >> np.uint64(8)) <= 2]
    return at[np.bitwise_count(differ[at]) <= MAX_BITS]


def spanning_links(prints: np.ndarray, start: int) -> tuple[list[int], list[int]]:
    """Links that connect all fingerprints of one key that near links connect, at most one for each.

    A breadth-first search compares each fingerprint with those not reached yet, so a dense group
    of near copies takes few comparisons and never yields its pairs.
    """
    left, right = [], []
    rest = np.arange(len(prints))
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            hits = _near(prints[rest], prints[one], start)
            if len(hits):
                found = rest[hits]
                left += [one] * len(found)
                right += found.tolist()
                queue += found.tolist()
                rest = np.delete(rest, hits)
    return left, right


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between documents of each group; the rows of a group come together."""
    kept = None
    for batch in batches:
        part = [batch[c].to_numpy() for c in ("key", "low", "high", "fingerprint", "id")]
        if kept is not None:
            part = [np.concatenate(x) for x in zip(kept, part)]
        key, low, high = part[:3]
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
        bounds = [0, *cuts.tolist()]
        kept = [x[bounds[-1] :] for x in part]
        yield from _links(part, bounds)
    if kept is not None:
        yield from _links(kept, [0, len(kept[0])])


def _links(part: list[np.ndarray], bounds: list[int]) -> Iterator[pa.RecordBatch]:
    a, b = [], []
    for start, end in zip(bounds, bounds[1:]):
        ids = part[4][start:end]
        left, right = spanning_links(part[3][start:end].view(np.uint64), (int(part[0][start]) & 0xFF) // 3)
        a.append(ids[left])
        b.append(ids[right])
    if a:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def near_links(prints: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all documents whose fingerprints are linked, directly or by others.

    ``prints`` has (id, fingerprint) with each fingerprint once.  A key that very many share is cut
    into blocks, and every pair of blocks is one group, so no task holds more than two blocks.
    """
    small_batches(prints.sparkSession, 10_000)
    keyed = prints.select("id", "fingerprint", F.explode(F.expr(_keys())).alias("key"))
    met = keyed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    met = met.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    met = met.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint", "id")
    grouped = met.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return grouped.mapInArrow(_link_groups, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most three of 64 bits.

    Result, one row per document: id, fingerprint (long) and component, the smallest id that can
    be reached over such links (the document's own if there are none).  Texts without words, NULL
    included, have fingerprint 0 and are grouped like any other.  Equal fingerprints become one
    before the search, so copies cost nothing there.  ``id`` is a non-null long; rows that repeat
    an id stay.  Other columns of ``docs`` are not read.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    signed = scratch.save(fingerprints(docs, id, text, shingle), "fingerprints")
    classes = scratch.save(signed.groupBy("fingerprint").agg(F.min("id").alias("id")), "classes")
    found = connected_components(scratch.save(near_links(classes), "links"))
    groups = classes.join(found, classes["id"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component")
    )
    return signed.join(groups, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component")
