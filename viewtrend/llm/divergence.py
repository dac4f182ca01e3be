"""How the sources of a language differ in their use of words.

A first pass over the documents counts exactly in how many documents of its language each term
stands; frequent terms are kept.  They are numbered by minimal perfect hashes, which are sent to
all tasks, and a second pass only increments one dense array of counters per source.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrend.llm.perfect_hash import PerfectHash
from viewtrend.llm.terms import LETTERS, find_terms, hash_terms
from viewtrend.llm.text import slices, small_batches
from viewtrend.session import Scratch

# Terms in one perfect hash, about, and kept terms that are sent to the tasks at once; more take more passes.
SHARD_TERMS = 250_000
TERMS_PER_PASS = 4_000_000

# Counters that a task holds before it hands them on.
MAX_COUNTERS = 1 << 23

# Every pair of language and source has its totals on the driver.
MAX_GROUPS = 1_000_000

# Share of a term in parts per SCALE, with SMOOTH added to each count.
SCALE = 10**9
SMOOTH = 5

_SLICE_BYTES = 8 << 20


def shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + SCALE * counts // totals, exact for totals up to nine quadrillion; counts are at most totals."""
    whole, rest = np.zeros_like(counts), counts
    for _ in range(3):
        whole, rest = whole * 1000 + rest * 1000 // totals, rest * 1000 % totals
    return 1 + whole


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold a term, per language and term, summed over some documents."""
    for batch in slices(batches, "text", _SLICE_BYTES):
        terms, which, places = find_terms(batch["text"], LETTERS)
        if not len(which):
            continue
        langs = batch["lang"].dictionary_encode()
        held = np.unique(np.repeat(np.arange(len(places)), places) * len(terms) + which)
        lang = langs.indices.to_numpy().astype(np.int64)[held // len(terms)]
        found, docs = np.unique(lang * len(terms) + held % len(terms), return_counts=True)
        columns = [langs.dictionary.take(pa.array(found // len(terms))), terms.take(pa.array(found % len(terms))).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(docs)], ["lang", "term", "docs"])


def _build(shard: pa.Table) -> pa.Table:
    hashed = PerfectHash(shard["term"].combine_chunks().cast(pa.large_binary()))
    row = {c: shard[c][:1] for c in ("lang", "shard", "shards")}
    return pa.table({**row, "terms": pa.array([shard.num_rows]), "hash": pa.array([pickle.dumps(hashed)], pa.binary())})


def _passes(kept: DataFrame) -> Iterator[dict]:
    """Perfect hashes of all kept terms, TERMS_PER_PASS at once: language -> (number of its shards, {shard: hash})."""
    shards = 1 + F.floor(F.col("kept") / SHARD_TERMS)
    counted = kept.join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept")), "lang").withColumn("shards", shards)
    counted = counted.select("lang", "term", "shards", F.pmod(F.xxhash64("term"), "shards").alias("shard"))
    built = counted.groupBy("lang", "shard").applyInArrow(_build, "lang string, shard long, shards long, terms long, hash binary")
    some, terms = {}, 0
    for row in built.toLocalIterator():
        some.setdefault(row.lang, (row.shards, {}))[1][row.shard] = bytes(row.hash)
        terms += row.terms
        if terms >= TERMS_PER_PASS:
            yield some
            some, terms = {}, 0
    if some:
        yield some


def _recount(docs: DataFrame, hashes: dict) -> DataFrame:
    """Occurrences of the hashed terms per language and source, summed over some documents."""
    shared = docs.sparkSession.sparkContext.broadcast(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {lang: (n, {s: pickle.loads(h) for s, h in own.items()}) for lang, (n, own) in shared.value.items()}
        slots: dict[tuple[str, str, int], np.ndarray] = {}

        def full() -> Iterator[pa.RecordBatch]:
            for (lang, source, shard), counts in slots.items():
                at = np.flatnonzero(counts)
                terms = known[lang][1][shard].keys.take(pa.array(at)).cast(pa.string())
                group = [pa.array([name] * len(at), pa.string()) for name in (lang, source)]
                yield pa.RecordBatch.from_arrays([*group, terms, pa.array(counts[at])], ["lang", "source", "term", "count"])
            slots.clear()

        for batch in slices(batches, "text", _SLICE_BYTES):
            terms, which, places = find_terms(batch["text"], LETTERS)
            names = list(zip(batch["lang"].to_pylist(), batch["source"].to_pylist()))
            groups = {name: i for i, name in enumerate(dict.fromkeys(names))}
            group = np.repeat(np.array([groups[name] for name in names], np.int64), places)
            found, counts = np.unique(group * max(1, len(terms)) + which, return_counts=True)
            ends = np.searchsorted(found, np.arange(len(groups) + 1) * max(1, len(terms)))
            numbers: dict[tuple[str, int], np.ndarray] = {}
            home = hash_terms(terms).view(np.int64)
            for (lang, source), low, high in zip(groups, ends, ends[1:]):
                shards, own = known.get(lang, (1, {}))
                here, times = found[low:high] % max(1, len(terms)), counts[low:high]
                for shard, hashed in own.items():
                    if (lang, shard) not in numbers:
                        at = np.flatnonzero(home % shards == shard)
                        numbers[lang, shard] = np.full(len(terms), -1, np.int64)
                        numbers[lang, shard][at] = hashed.find(terms.take(pa.array(at)))
                    slot = numbers[lang, shard][here]
                    if (lang, source, shard) not in slots:
                        slots[lang, source, shard] = np.zeros(len(hashed.keys), np.int64)
                    slots[lang, source, shard][slot[slot >= 0]] += times[slot >= 0]
                    if sum(map(len, slots.values())) > MAX_COUNTERS:
                        yield from full()
        yield from full()

    return docs.mapInArrow(count, "lang string, source string, term string, count long")


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(
    docs: DataFrame, min_docs: int, top: int, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """Compare the sources of each language by their shares of frequent terms.

    A term is a run of letters, where every character beyond ASCII counts as one, with A-Z in lower
    case; those in at least ``min_docs`` documents of the language are kept.  A term's share is
    ``1 + floor(10**9 * (count + 5) / (N + 5 * V))`` with N occurrences of all V kept terms.

    Result: lang, source, part, item, value, rank.  Part ``pair`` ranks all other sources (item) of
    the language by the sum of absolute differences in share (value; 0 if no term is kept).  Part
    ``term`` ranks the ``top`` terms whose share here is farthest above that in the whole language.
    Ranks start at 1, largest value first, equal ones by item.  NULL counts as '' in all three
    columns; sources without any term take part; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    small_batches(spark)
    scratch = Scratch(spark, "divergence")
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))])

    frequent = rows.select("text", "lang").mapInArrow(_document_counts, "lang string, term string, docs long")
    frequent = frequent.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    kept = scratch.save(frequent.select("lang", "term"), "kept")
    counted = [_recount(rows, hashes) for hashes in _passes(kept)]
    empty = spark.createDataFrame([], "lang string, source string, term string, count long")
    counts = reduce(DataFrame.union, counted, empty).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"))
    counts = scratch.save(counts, "counts")

    groups = rows.select("lang", "source").distinct()
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left")
    groups = scratch.save(groups.join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v")), "lang", "left").na.fill(0), "groups")
    found = groups.limit(MAX_GROUPS + 1).collect()
    if len(found) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} pairs of {lang} and {source}")
    totals: dict[str, dict[str, int]] = {}
    for row in found:
        totals.setdefault(row.lang, {})[row.source] = row.n + SMOOTH * row.v
    terms = {row.lang: row.v for row in found}
    shared = spark.sparkContext.broadcast((totals, terms))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of part ``term``, and of part ``pair`` summed over the terms of a batch."""
        names = ["lang", "source", "part", "item", "value"]
        totals, kept = shared.value
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in dict.fromkeys(langs):
                own = batch.take(pa.array(np.flatnonzero(langs == lang)))
                sources = {name: i for i, name in enumerate(totals[lang])}
                total = np.array(list(totals[lang].values()), np.int64)
                count = np.zeros((own.num_rows, len(sources)), np.int64)
                for i, uses in enumerate(own["uses"].to_pylist()):
                    for use in uses:
                        count[i, sources[use["source"]]] = use["count"]
                share = shares(count + SMOOTH, total)
                whole = int(total.sum()) - SMOOTH * kept[lang] * (len(sources) - 1)
                above = share - shares(count.sum(axis=1) + SMOOTH, whole)[:, None]
                at, who = np.nonzero((count > 0) & (above > 0))
                listed = pa.array(list(sources), pa.string())
                columns = [listed.take(pa.array(who)), pa.array(["term"] * len(at), pa.string()), own["term"].take(pa.array(at)), pa.array(above[at, who])]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), *columns], names)
                for i, name in enumerate(sources):
                    apart = np.abs(share - share[:, i : i + 1]).sum(axis=0)
                    fixed = [pa.array([x] * len(sources), pa.string()) for x in (lang, name, "pair")]
                    yield pa.RecordBatch.from_arrays([*fixed, listed, pa.array(apart)], names)

    uses = counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "count")).alias("uses"))
    compared = scratch.save(uses.mapInArrow(compare, "lang string, source string, part string, item string, value long"), "compared")
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    apart = compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = _ranked(pairs.join(apart, ["lang", "source", "item"], "left").na.fill(0, ["value"]))
    words = _ranked(compared.where("part = 'term'").drop("part")).where(F.col("rank") <= top)
    columns = ["item", "value", F.col("rank").cast("int").alias("rank")]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), *columns).union(words.select("lang", "source", F.lit("term").alias("part"), *columns))
