"""Ranked search with bit-sliced Bloom signatures.

Every document gets a Bloom filter of its terms, in which a term is entered once more for each
level of its frequency that it reaches.  Documents with filters of equal width form a block, stored
by bit: row b tells which documents have bit b.  For a query, combining a few rows per term shows
at once which documents may hold the term, and how often at most; summed by weight, that gives an
upper bound of every document's score.  Bloom filters report terms that are not there but miss
none, so documents below the bound are safely left out, and all others are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrend.llm.terms import LETTERS_AND_DIGITS, find_terms, hash_terms
from viewtrend.llm.text import mix, slices, small_batches
from viewtrend.session import Scratch

# Frequencies in a document from which a term is entered once more.
LEVELS = (1, 2, 4)

# Bits per entry, bits that each entry sets, and the widest filter.  Longer documents fill theirs
# and are scored exactly more often.
BITS_PER_ENTRY = 12
BITS_SET = 3
MAX_WIDTH = 1 << 20

# Terms of all queries that are looked up at once, about; more queries take more passes.  A query
# counts as ten terms at least, which bounds the queries of a pass and their first candidates.
TERMS_PER_PASS = 200_000

_BLOCK_BITS = 1 << 23
_SLICE_BYTES = 8 << 20
_BLOCK = "ids array<{0}>, lengths array<long>, width long, slices binary, terms array<long>, docs array<long>"


def _places(hashes: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """The bits that an entry sets."""
    h = mix(hashes + np.uint64(level))
    step = (h >> np.uint64(32)) | np.uint64(1)
    return [((h + np.uint64(i) * step) & np.uint64(width - 1)).astype(np.int64) for i in range(BITS_SET)]


class Queries:
    """Some query texts: their distinct terms, and which terms each query has."""

    def __init__(self, texts: list[str]):
        self.terms, which, places = find_terms(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
        self.hashes = hash_terms(self.terms)
        pairs = np.unique(np.repeat(np.arange(len(texts)), places) * max(1, len(self.terms)) + which)
        self.which = pairs % max(1, len(self.terms))
        self.ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * max(1, len(self.terms)))

    def weigh(self, docs: int, places: int, held: dict[int, int]) -> None:
        """Take the statistics of the corpus: documents with a term, all their terms, documents per query term."""
        self.docs, self.places = docs, places
        counts = np.array([held.get(i, 0) for i in range(len(self.terms))], np.int64)
        self.weights = np.floor(1000 * np.log((2.0 * docs + 2) / (2.0 * counts + 1))).astype(np.int64)

    def length_factor(self, lengths: np.ndarray) -> np.ndarray:
        return 50 + 50 * lengths * self.docs // self.places

    def number(self, terms: pa.Array) -> np.ndarray:
        """The number of each term among those of the queries, or -1."""
        return pc.fill_null(pc.index_in(terms, self.terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)


def _blocks(queries: Queries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Signatures of documents in blocks; the documents per query term are in the first block of each slice."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            terms, which, lengths = find_terms(batch["text"], LETTERS_AND_DIGITS)
            if not len(which):
                continue
            pairs, times = np.unique(np.repeat(np.arange(len(lengths)), lengths) * len(terms) + which, return_counts=True)
            doc, term, hashes = pairs // len(terms), pairs % len(terms), hash_terms(terms)
            asked = queries.number(terms)[term]
            held, docs = np.unique(asked[asked >= 0], return_counts=True)
            entries = sum(np.bincount(doc[times >= level], minlength=len(lengths)) for level in LEVELS)
            widths = np.minimum(MAX_WIDTH, 1 << np.ceil(np.log2(np.maximum(64, BITS_PER_ENTRY * entries))).astype(np.int64))
            widths[lengths == 0] = 0
            for width in np.unique(widths[widths > 0]):
                own = np.flatnonzero(widths == width)
                most = max(8, _BLOCK_BITS // int(width))
                for some in (own[i : i + most] for i in range(0, len(own), most)):
                    column = np.full(len(lengths), -1)
                    column[some] = np.arange(len(some))
                    bits = np.zeros((width, len(some)), bool)
                    here = column[doc] >= 0
                    for level in LEVELS:
                        at = here & (times >= level)
                        for place in _places(hashes[term[at]], level, int(width)):
                            bits[place, column[doc[at]]] = True
                    ids = batch["id"].take(pa.array(some))
                    lists = [pa.array([x.tolist()], pa.list_(pa.int64())) for x in (lengths[some], held, docs)]
                    held, docs = held[:0], docs[:0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.ListArray.from_arrays([0, len(some)], ids), lists[0], pa.array([int(width)]),
                         pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()), *lists[1:]],
                        ["ids", "lengths", "width", "slices", "terms", "docs"],
                    )

    return build


def _bounds(queries: Queries, width: int, slices: bytes, lengths: np.ndarray) -> np.ndarray:
    """Upper bounds of the scores, one row per query and one column per document of a block."""
    rows = np.frombuffer(slices, np.uint8).reshape(width, -1)
    factor = queries.length_factor(lengths)
    most = [1, 3, np.maximum(lengths, 3)]  # frequency of a term that is entered up to this level
    worth = [1e9 * n / (1000 * n + 20 * factor) for n in most]
    # reduceat can't sum nothing, so queries without terms are left out
    full = np.flatnonzero(np.diff(queries.ends))
    total, may = np.zeros((len(queries.ends) - 1, len(lengths))), None
    for level, value, before in zip(LEVELS, worth, [0, *worth]):
        for place in _places(queries.hashes, level, width):
            may = rows[place] if may is None else may & rows[place]
        held = np.unpackbits(may, axis=1, count=len(lengths))
        some = np.flatnonzero(held.any(axis=1)[queries.which])
        weighed = np.zeros((len(queries.which) + 1, len(lengths)), np.float32)
        weighed[some] = held[queries.which[some]] * queries.weights[queries.which[some], None].astype(np.float32)
        total[full] += np.add.reduceat(weighed, queries.ends[full], axis=0)[: len(full)] * (value - before)
    return total * (1 + 1e-6)


def _best_bounds(queries: Queries, top: int, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per query and task, the ``top`` documents with the highest bounds."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, ids = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                own = batch["ids"][i].values
                bounds = _bounds(queries, batch["width"][i].as_py(), batch["slices"][i].as_py(), batch["lengths"][i].values.to_numpy())
                place = np.broadcast_to(np.arange(len(own)) + (0 if ids is None else len(ids)), bounds.shape)
                if best is not None:
                    bounds, place = np.hstack([best[0], bounds]), np.hstack([best[1], place])
                ids = own if ids is None else pa.concat_arrays([ids, own])
                first = np.argsort(-bounds, axis=1, kind="stable")[:, :top]
                bounds, place = (np.take_along_axis(x, first, axis=1) for x in (bounds, place))
                used, place = np.unique(place, return_inverse=True)
                best, ids = (bounds, place.reshape(bounds.shape)), ids.take(pa.array(used))
        if best is not None:
            query, at = np.nonzero(best[0] > 0)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(best[1][query, at])), pa.array(query), pa.array(best[0][query, at])], names)

    return find


def _not_excluded(queries: Queries, least: np.ndarray, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All pairs of query and document whose bound reaches the query's least score."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                bounds = _bounds(queries, batch["width"][i].as_py(), batch["slices"][i].as_py(), batch["lengths"][i].values.to_numpy())
                query, at = np.nonzero(bounds >= np.maximum(1, least)[:, None])
                yield pa.RecordBatch.from_arrays([batch["ids"][i].values.take(pa.array(at)), pa.array(query)], names)

    return find


def _scores(queries: Queries, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact scores above 0 of each document for its queries."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            terms, which, lengths = find_terms(batch["text"], LETTERS_AND_DIGITS)
            number, size = queries.number(terms)[which], max(1, len(queries.terms))
            at = np.repeat(np.arange(len(lengths)), lengths)[number >= 0]
            held, times = np.unique(at * size + number[number >= 0], return_counts=True)
            asked = batch["queries"]
            doc, query = pc.list_parent_indices(asked).to_numpy().astype(np.int64), pc.list_flatten(asked).to_numpy()
            first, count = queries.ends[query], queries.ends[query + 1] - queries.ends[query]
            doc, query, first, count = (x[count > 0] for x in (doc, query, first, count))
            if not len(held) or not len(doc):
                continue
            starts = np.cumsum(count) - count
            term = queries.which[np.repeat(first - starts, count) + np.arange(count.sum())]
            owner = np.repeat(doc, count)
            place = np.minimum(np.searchsorted(held, owner * size + term), len(held) - 1)
            often = np.where(held[place] == owner * size + term, times[place], 0)
            factor = queries.length_factor(lengths)[owner]
            total = np.add.reduceat(queries.weights[term] * (10**9 * often // (1000 * often + 20 * factor)), starts)
            good = np.flatnonzero(total > 0)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(doc[good])), pa.array(query[good]), pa.array(total[good])], names)

    return score


def _passes(queries: DataFrame) -> Iterator[list]:
    some, size = [], 0
    for row in queries.toLocalIterator():
        some.append(row)
        size += max(10, len(row.text or "") // 4)
        if size >= TERMS_PER_PASS:
            yield some
            some, size = [], 0
    if some:
        yield some


def rank_documents(
    docs: DataFrame, queries: DataFrame, top: int, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """For each query, the ``top`` documents with the highest scores: item, rank, id and score.

    A term is a run of letters and digits, where every character beyond ASCII counts as one, with
    A-Z in lower case.  With N documents that have terms, L terms in all of them, n terms in the
    document, tf of them equal to the term, and df documents that hold it, a term of the query adds
    ``floor(1000 * ln((2N + 2) / (2df + 1))) * (10**9 * tf // (1000 * tf + 20 * m))``, where
    ``m = 50 + 50 * n * N // L``.  Repeats in the query don't count.

    Ranks start at 1 and are unique: equal scores rank by id.  Documents that score 0 are left out,
    so a query without known terms has no row.  NULL and empty texts have no terms.  Rows that repeat
    an id are documents of their own, and so are queries.
    """
    spark = docs.sparkSession
    small_batches(spark)
    scratch = Scratch(spark, "ranking")
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("text is not null")
    kind = rows.schema["id"].dataType.simpleString()
    item_kind = queries.schema[item].dataType.simpleString()
    asked = queries.select(F.col(item).alias("item"), F.col(item_text).alias("text"))

    def search(some: list) -> DataFrame:
        query = Queries([r.text for r in some])
        blocks = rows.mapInArrow(_blocks(query), _BLOCK.format(kind))
        blocks = scratch.save(blocks, "signatures")
        held = blocks.select(F.explode(F.arrays_zip("terms", "docs")).alias("t")).groupBy("t.terms").agg(F.sum("t.docs").alias("docs"))
        size = blocks.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
        query.weigh(size[0] or 0, size[1] or 1, {r.terms: r.docs for r in held.collect()})

        def score(pairs: DataFrame, name: str, few: bool = False) -> DataFrame:
            """The best exact scores among some pairs (id, query); ``few`` if their number has a bound."""
            wanted = scratch.save(pairs.select("id", "query").distinct().groupBy("id").agg(F.collect_list("query").alias("queries")), name)
            wanted = wanted.withColumnRenamed("id", "wanted")
            texts = rows.join(F.broadcast(wanted) if few else wanted, rows["id"].eqNullSafe(F.col("wanted"))).select("id", "text", "queries")
            scored = texts.mapInArrow(_scores(query, ["id", "query", "score"]), f"id {kind}, query long, score long")
            order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
            return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

        signatures = blocks.select("ids", "lengths", "width", "slices")
        high = signatures.mapInArrow(_best_bounds(query, top, ["id", "query", "bound"]), f"id {kind}, query long, bound double")
        order = Window.partitionBy("query").orderBy(F.desc("bound"), "id")
        high = high.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        least = np.zeros(len(some), np.int64)
        for row in score(high, "first", few=True).where(F.col("rank") == top).collect():
            least[row.query] = row.score
        open_pairs = signatures.mapInArrow(_not_excluded(query, least, ["id", "query"]), f"id {kind}, query long")
        names = spark.createDataFrame([(i, r.item) for i, r in enumerate(some)], f"query long, item {item_kind}")
        return score(open_pairs, "open").join(names, "query").select("item", "rank", "id", "score")

    found = [search(some) for some in _passes(asked)]
    empty = spark.createDataFrame([], f"item {item_kind}, rank int, id {kind}, score long")
    return reduce(DataFrame.union, found, empty).select(F.col("item").alias(item), "rank", F.col("id").alias(id), "score")
