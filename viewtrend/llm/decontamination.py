"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed is a mask over consecutive words: hashes of the words under its ones are compared,
the words under its zeros may differ.  With several masks, a copied passage is hit even when
words in it were replaced.  Every hit fixes how a benchmark item lies on a document; the two are
then compared word by word along that line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrend.llm.text import mix, slices, small_batches, word_hashes

# Together they hit any 13 to 16 words of which up to a fifth, anywhere, were replaced.
MASKS = ("111011", "11010010001", "100001000111")

# With those above, they do the same for shorter items, and are used for these only: mask, and the
# smallest and largest number of words of its items.
SHORT_MASKS = (("1111", 6, 12), ("110011", 6, 12), ("11", 2, 5), ("1", 1, 1))

# Items of fewer words are not searched by default: so few stand together by chance too often.
SHORTEST_ITEM = 6

# Shortest passage, in words, that counts as a copy, and the share of its words that must agree.
MIN_WORDS = 13
AGREEMENT = 0.8

# Words of benchmark text that are sent to the tasks at once; a larger benchmark takes more passes.
WORDS_PER_PASS = 2_000_000

_HITS_AT_ONCE = 1 << 20


def seeds(words: np.ndarray, counts: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash under the mask and position of its first word, wherever the mask fits into one text."""
    end = np.repeat(np.cumsum(counts), counts)
    at = np.flatnonzero(np.arange(len(words)) + len(mask) <= end)
    h = np.full(len(at), int(mask, 2), np.uint64)
    for i in (i for i, bit in enumerate(mask) if bit == "1"):
        h = (h + words[at + i]) * np.uint64(0x9E3779B97F4A7C15)
    return mix(h), at


def longest_agreement(same: np.ndarray, share: float) -> tuple[int, int]:
    """The longest stretch (start, end) of ``same`` of which at least ``share`` is True."""
    score = np.concatenate(([0.0], np.cumsum(np.where(same, 1 - share, -share)))) + 1e-9 * np.arange(len(same) + 1)
    lowest = np.minimum.accumulate(score)
    highest = np.maximum.accumulate(score[::-1])[::-1]
    best, start, end = (0, 0), 0, 0
    while end < len(score):
        if highest[end] >= lowest[start]:
            if end - start > best[1] - best[0]:
                best = (start, end)
            end += 1
        else:
            start += 1
    return best


class SeedIndex:
    """Seeds of some benchmark items, and the items' words to compare with."""

    def __init__(self, texts: list[str], shortest: int = SHORTEST_ITEM):
        self.words, self.counts = word_hashes(pa.array(texts, pa.string()))
        self.ends = np.cumsum(self.counts)
        size = np.repeat(self.counts, self.counts)
        found, self.masks = [], []
        for mask, low, high in [*((mask, 1, len(size)) for mask in MASKS), *SHORT_MASKS]:
            searched = (size >= max(low, shortest)) & (size <= high)
            if mask in MASKS or searched.any():
                h, at = seeds(self.words, self.counts, mask)
                found.append((h[searched[at]], at[searched[at]]))
                self.masks.append(mask)
        hashes, at = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.at = hashes[order], at[order].astype(np.int32)
        self.shift = np.uint64(64 - max(16, len(hashes).bit_length() + 3))
        self.filter = np.zeros(1 << (64 - int(self.shift)), bool)
        self.filter[self.hashes >> self.shift] = True

    def _lines(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Distinct (text, item, position in words minus position in the index's words) of all hits."""
        text = np.repeat(np.arange(len(counts)), counts)
        item = np.repeat(np.arange(len(self.counts)), self.counts)
        lines = [np.zeros((0, 3), np.int64)]
        for mask in self.masks:
            h, at = seeds(words, counts, mask)
            maybe = self.filter[h >> self.shift]
            h, at = h[maybe], at[maybe]
            first = np.searchsorted(self.hashes, h, "left")
            number = np.searchsorted(self.hashes, h, "right") - first
            low, total = 0, np.cumsum(number)
            while low < len(h):
                high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + _HITS_AT_ONCE, "right")))
                n = number[low:high]
                place = np.repeat(first[low:high] - np.cumsum(n) + n, n) + np.arange(n.sum())
                there, here = self.at[place], np.repeat(at[low:high], n)
                lines.append(np.unique(np.stack([text[here], item[there], here - there], axis=1), axis=0))
                low = high
        return np.unique(np.concatenate(lines), axis=0)

    def search(self, texts: pa.Array) -> dict[tuple[int, int], tuple[int, int, int, int]]:
        """(text, item): (words, agreeing words, start in the text, start in the item) of the longest copy."""
        words, counts = word_hashes(texts)
        ends, found = np.cumsum(counts), {}
        for text, item, shift in self._lines(words, counts).tolist():
            here, there = ends[text] - counts[text], self.ends[item] - self.counts[item]
            start = max(there, here - shift)
            end = min(self.ends[item], ends[text] - shift)
            same = self.words[start:end] == words[start + shift : end + shift]
            low, high = longest_agreement(same, AGREEMENT)
            if high - low >= min(MIN_WORDS, self.counts[item]):
                copy = (high - low, int(same[low:high].sum()), start + low + shift - here, start + low - there)
                found[text, item] = max(found.get((text, item), copy), copy, key=lambda c: (c[0], c[1], -c[2]))
        return found


def _passes(items: DataFrame) -> Iterator[list]:
    some, size = [], 0
    for row in items.toLocalIterator():
        some.append(row)
        size += len(row.text.split())
        if size >= WORDS_PER_PASS:
            yield some
            some, size = [], 0
    if some:
        yield some


def benchmark_copies(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
    shortest: int = SHORTEST_ITEM,
) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per document and item.

    A passage counts if it has at least 13 words, or as many as a shorter item has, at least 80 %
    of which agree in place; words are compared without regard to the case of A-Z.  Result: id,
    item, words (length of the longest such passage), agreeing (its equal words), doc_start and
    item_start (its first word, from 0) and item_copies (benchmark rows with the same text; the
    smallest item id stands for them).

    Items of fewer than ``shortest`` words are left out: by default those of up to five, which often
    stand in a text by chance.  With 1, items of any length are found.  NULL and empty texts match
    nothing.  Other columns of both tables are not read.
    """
    small_batches(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("text is not null")
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    items = items.groupBy("text").agg(F.min("item").alias("item"), F.count(F.lit(1)).alias("copies")).orderBy("item", "text")
    kinds = {"id": rows.schema["id"].dataType, "item": items.schema["item"].dataType}
    numbers = ["words", "agreeing", "doc_start", "item_start"]
    schema = f"`{id}` {kinds['id'].simpleString()}, `{item}` {kinds['item'].simpleString()}, " + ", ".join(f"{n} long" for n in numbers)

    def search(some: list) -> DataFrame:
        shared = context.broadcast((SeedIndex([r.text for r in some], shortest), [r.item for r in some], [r.copies for r in some]))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, names, copies = shared.value
            for batch in slices(batches, "text"):
                if found := index.search(batch["text"]):
                    at, which = zip(*found)
                    columns = [batch["id"].take(pa.array(at)), pa.array([names[i] for i in which])]
                    columns += [pa.array(c, pa.int64()) for c in zip(*found.values())] + [pa.array([copies[i] for i in which])]
                    yield pa.RecordBatch.from_arrays(columns, [id, item, *numbers, "item_copies"])

        return rows.mapInArrow(find, f"{schema}, item_copies long")

    found = [search(some) for some in _passes(items)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], f"{schema}, item_copies long")
