"""Mixing the sources of a corpus to target weights.

Sizes are words.  Whole documents are chosen first, so that each source meets its target.  What is
chosen of a source is cut into blocks of equal size; their number is its quota.  A binary tree splits the quotas of all sources among the
output shards: at each node, the blocks that go left are a draw without replacement from the
node's blocks (multivariate hypergeometric), so every shard gets the same number of blocks and
the quotas are met exactly.  Shards own disjoint ranges of each source's permuted blocks, and
documents are shuffled inside their shard.  Any task can walk down the tree on its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrend.llm.running_totals import running_totals
from viewtrend.llm.text import WORD
from viewtrend.session import Scratch

# Most times that the mixture takes one document.
MAX_COPIES = 2

# Words of one source among which documents are chosen together, at least.
CHUNK_WORDS = 500_000

# A document is long if it makes up more than one in so many words of a chunk, and of its source
# more than one in MAX_LONG; so no source has more long documents than that.
LONG_SHARE = 50
MAX_LONG = 1_000_000

# Every source has a weight and a target, which are kept on the driver.
MAX_SOURCES = 1_000_000


def target_sizes(sizes: dict, weights: dict, total: float, most: float = MAX_COPIES) -> dict:
    """Share ``total`` among sources by weight, none above ``most`` times its size.

    What a full source can't take is shared by weight among the others, until none is above.
    """
    targets, open_sources, left = {}, list(sizes), float(total)
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if left * weights[s] >= most * sizes[s] * weight]
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


class QuotaTree:
    """Deals ``quotas`` (blocks of each source) to ``shards`` shards."""

    def __init__(self, quotas: list[int], shards: int, seed: int):
        self.quotas, self.shards, self.seed = np.array(quotas, np.int64), shards, seed
        self._left: dict[tuple[int, int], np.ndarray] = {}

    def _split(self, low: int, high: int, counts: np.ndarray) -> np.ndarray:
        """Blocks of each source that go to the left half of shards ``low`` to ``high``."""
        if (low, high) not in self._left:
            blocks = int(counts.sum())
            left = blocks * ((low + high) // 2 - low) // (high - low)
            draw = np.random.default_rng([self.seed, low, high])
            self._left[low, high] = draw.multivariate_hypergeometric(counts, left, method="marginals")
        return self._left[low, high]

    def shard(self, source: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The shard of each block, given by its source and its rank among the source's permuted blocks."""
        found = np.zeros(len(rank), np.int32)
        nodes = [(0, self.shards, self.quotas, np.arange(len(rank)), rank)]
        while nodes:
            low, high, counts, rows, place = nodes.pop()
            if high - low == 1 or not len(rows):
                found[rows] = low
                continue
            left, middle = self._split(low, high, counts), (low + high) // 2
            goes = place < left[source[rows]]
            nodes.append((low, middle, left, rows[goes], place[goes]))
            nodes.append((middle, high, counts - left, rows[~goes], place[~goes] - left[source[rows[~goes]]]))
        return found


def permuted(block: np.ndarray, count: np.ndarray, seed: int) -> np.ndarray:
    """Each block's place in a fixed permutation of its source's ``count`` blocks."""
    place = np.empty(len(block), np.int64)
    for n in np.unique(count):
        step = next(s for s in range(int(n * 0.618) + 1, 2 * int(n) + 2) if math.gcd(s, int(n)) == 1)
        place[count == n] = (block[count == n] * step + seed) % n
    return place


def long_size(source_size: int) -> int:
    """Words above which a document of a source of this size is long."""
    return max(CHUNK_WORDS // LONG_SHARE, source_size // MAX_LONG)


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Times that each document is taken; rows come by chunk, large documents first.

    What a document misses of its exact share, or takes too much, is carried to the next ones, so
    a chunk as a whole meets its share to within its smallest documents.
    """
    chunk, owed = None, 0.0
    for batch in batches:
        copies = []
        for source, part, size, ratio, draw in zip(*(batch[c].to_pylist() for c in ("source", "chunk", "size", "ratio", "draw"))):
            if (source, part) != chunk:
                chunk, owed = (source, part), 0.0
            owed += ratio * size
            taken = min(MAX_COPIES, max(0, math.floor(owed / size + draw))) if size else 0
            owed -= taken * size
            copies.append(taken)
        kept = [batch[c] for c in ("id", "source", "size", "mixed")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(copies, pa.int64())], ["id", "source", "size", "mixed", "copies"])


def mixture(
    docs: DataFrame,
    weigh: Callable[[list], dict],
    share: float,
    shards: int = 64,
    block_words: int = 50_000,
    seed: int = 1,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Choose documents so that sources have target weights, and deal them to shards.

    ``weigh`` gets all sources, ordered by code point with NULL last, and returns a positive
    weight for each; the mixture has ``share`` times the words of all documents, and no source
    more than twice its own words.  Result, one row per document: id, size (words of its text;
    NULL: 0), source_size, target (words the mixture wants from its source), taken (words it takes
    of this document: none, all, or all twice) and shards (the shard of each copy).

    Runs agree for any split of the input.  NULL is a source like any other; documents without
    words are never taken.  Rows that repeat an id are separate documents.
    """
    scratch = Scratch(docs.sparkSession, "mixture")
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sized = scratch.save(docs.select(F.col(id).alias("id"), F.col(source).alias("name"), words.alias("size")), "sizes")
    totals = {r.name: r.size for r in sized.groupBy("name").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()}
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"column {source} has more than {MAX_SOURCES} values")
    names = sorted(totals, key=lambda n: (n is None, n or ""))
    targets = target_sizes(totals, weigh(names), share * sum(totals.values()))

    rows = [(n, i, totals[n], targets[n], targets[n] / max(1, totals[n]), long_size(totals[n])) for i, n in enumerate(names)]
    kind = sized.schema["name"].dataType.simpleString()
    wanted = docs.sparkSession.createDataFrame(rows, f"wanted {kind}, source int, source_size long, target double, ratio double, long long")
    dealt = sized.join(F.broadcast(wanted), F.col("name").eqNullSafe(F.col("wanted"))).select(
        "id", "source", "size", "ratio", "long", F.xxhash64("id", F.lit(seed)).alias("mixed")
    )
    dealt = dealt.withColumn("draw", F.pmod(F.xxhash64("mixed"), F.lit(1 << 30)) / F.lit(float(1 << 30)))

    def choose(rows: DataFrame) -> DataFrame:
        ordered = rows.repartition("source", "chunk").sortWithinPartitions("source", "chunk", F.desc("size"), "mixed", "id")
        return ordered.mapInArrow(
            _choose, f"id {sized.schema['id'].dataType.simpleString()}, source int, size long, mixed long, copies long"
        )

    # Long documents are chosen first, for each source as a whole; the others share what is left of its target.
    long = scratch.save(choose(dealt.where(F.col("size") > F.col("long")).withColumn("chunk", F.lit(0))), "long")
    chosen_long = {r.source: r for r in long.groupBy("source").agg(F.sum("size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    rest = []
    for i, n in enumerate(names):
        size, taken = (chosen_long[i].size, chosen_long[i].taken) if i in chosen_long else (0, 0)
        ratio = min(float(MAX_COPIES), max(0.0, (targets[n] - taken) / max(1, totals[n] - size)))
        rest.append((i, ratio, 1 + (totals[n] - size) // max(CHUNK_WORDS, LONG_SHARE * long_size(totals[n]))))
    rest = docs.sparkSession.createDataFrame(rest, "source int, ratio double, chunks long")
    others = dealt.where(F.col("size") <= F.col("long")).drop("ratio").join(F.broadcast(rest), "source")
    chosen = choose(others.withColumn("chunk", F.pmod("mixed", "chunks"))).union(long)
    chosen = chosen.withColumns({f"take{i}": F.when(F.col("copies") > i, F.col("size")).otherwise(0) for i in range(MAX_COPIES)})
    takes = {f"take{i}": f"before{i}" for i in range(MAX_COPIES)}
    placed = scratch.save(running_totals(chosen, ["source", "mixed", "id"], takes, scratch), "placed")

    # Where each source starts in the running totals, and how much of it each round of copies takes.
    sums = [f(c).alias(c) for t, b in takes.items() for f, c in ((F.sum, t), (F.min, b))]
    found = {r.source: r for r in placed.groupBy("source").agg(*sums).collect()}
    taken = np.array([[found[i][t] for t in takes] for i in range(len(names))], np.int64).reshape(-1, MAX_COPIES)
    first = np.array([[found[i][b] for b in takes.values()] for i in range(len(names))], np.int64).reshape(-1, MAX_COPIES)
    offset = np.cumsum(taken, axis=1) - taken - first
    quotas = -(-taken.sum(axis=1) // block_words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = QuotaTree(quotas.tolist(), shards, seed)
        for batch in batches:
            part, copies = batch["source"].to_numpy(), batch["copies"].to_numpy()
            own = []
            for i, before in enumerate(takes.values()):
                at = np.flatnonzero(copies > i)
                block = (batch[before].to_numpy()[at] + offset[part[at], i]) // block_words
                own.append(np.full(len(copies), -1, np.int32))
                own[-1][at] = tree.shard(part[at], permuted(block, quotas[part[at]], seed))
            lists = [[int(s) for s in row if s >= 0] for row in zip(*own)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["source"], batch["size"], batch["copies"], pa.array(lists, pa.list_(pa.int32()))], ["id", "source", "size", "copies", "shards"])

    kind = sized.schema["id"].dataType.simpleString()
    shared = placed.mapInArrow(deal, f"id {kind}, source int, size long, copies long, shards array<int>")
    return shared.join(F.broadcast(wanted), "source").select(
        F.col("id").alias(id), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards"
    )


def take_mixture(docs: DataFrame, mixed: DataFrame, id: str = "doc_id", seed: int = 1) -> DataFrame:
    """The documents of a mixture, repeated as often as it takes them, in the order of its shards.

    ``mixed`` comes from :func:`mixture`.  Each shard is contiguous and shuffled; columns are those
    of ``docs``.  ``id`` must be unique in ``docs``.
    """
    copies = mixed.select(F.col(id).alias("_mixed_id"), F.posexplode("shards").alias("_copy", "_shard"))
    rows = docs.join(copies, docs[id] == F.col("_mixed_id"))
    rows = rows.withColumn("_place", F.xxhash64("_mixed_id", "_copy", F.lit(seed)))
    return rows.repartitionByRange("_shard", "_place").sortWithinPartitions("_shard", "_place").select(*[docs[c] for c in docs.columns])
