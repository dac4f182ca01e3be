"""Near-duplicate embeddings by randomly rotated binary codes.

A random rotation is applied to every unit vector, and the signs of its coordinates are its
code.  With x' the code as a unit vector, <x', y> / <x', x> is an unbiased estimate of the cosine
of x and y; the stored factor <x', x> also bounds its error.  Only pairs whose upper confidence
bound reaches the threshold are computed exactly.  Which vectors are compared at all is decided
by their signs as well: those that agree in all bits of at least one of many short keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrend.llm.text import small_batches
from viewtrend.operators.components import connected_components
from viewtrend.session import Scratch

# Vectors of one key that a task compares at once; larger groups are split into pairs of blocks.
BLOCK = 2048

# Vectors that a key should bring together on average.
KEY_SHARE = 256

# Largest chance that a pair exactly at the threshold shares no key.
MISS = 1e-3

# Width of the confidence bounds, in standard deviations of the estimate.
CONFIDENCE = 5.0


def rotations(size: int, number: int, seed: int) -> np.ndarray:
    """``number`` random orthogonal matrices, one beside the other."""
    draw = np.random.default_rng([seed, size])
    made = [np.linalg.qr(draw.standard_normal((size, size))) for _ in range(number)]
    return np.hstack([q * np.sign(np.diag(r)) for q, r in made])


def key_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Bits of a key, which grow with the logarithm of the table, and the keys needed for ``MISS``."""
    bits = max(1, round(math.log2(max(2, vectors / KEY_SHARE))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(MISS) / math.log1p(-agree)))


def near_pairs(left: np.ndarray, right: np.ndarray, turn: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs with a cosine of at least ``threshold``; rows are vectors in double precision."""
    scale = [np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right)]
    turned = (right / scale[1]) @ turn
    own = (left / scale[0]) @ turn
    code = np.where(own >= 0, 1.0, -1.0).astype(np.float32) / math.sqrt(own.shape[1])
    factor = np.einsum("ij,ij->i", code, own)
    estimate = (code @ turned.T.astype(np.float32)) / factor[:, None]
    error = CONFIDENCE * np.sqrt(np.maximum(0, 1 / factor**2 - 1) / max(1, own.shape[1] - 1))
    a, b = np.nonzero(estimate + error[:, None] >= threshold)
    keep = []
    for low in range(0, len(a), 1 << 16):
        i, j = a[low : low + (1 << 16)], b[low : low + (1 << 16)]
        exact = np.einsum("ij,ij->i", left[i], right[j]) / (scale[0][i, 0] * scale[1][j, 0])
        keep.append(exact >= threshold)
    keep = np.concatenate(keep) if keep else np.zeros(0, bool)
    return a[keep], b[keep]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, one position of its connected component."""
    root = np.arange(n)
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _compare(group: dict[str, np.ndarray], turn: np.ndarray, threshold: float, vector: str) -> pa.RecordBatch | None:
    """Links of one group: number of linked vectors and one vector of its component, per vector.

    A pair that shares several keys is counted under the first of them only.
    """
    low, high = group["low"][0], group["high"][0]
    at = [np.flatnonzero(group["own"] == x) for x in (low, high)]
    if not len(at[0]) or not len(at[1]) or len(group["id"]) < 2:
        return None
    data = [np.frombuffer(b"".join(group["vector"][i]), vector).reshape(len(i), -1).astype(np.float64) for i in at]
    a, b = near_pairs(data[0], data[1], turn, threshold)
    if low == high:
        a, b = a[a < b], b[a < b]
    a, b = at[0][a], at[1][b]
    keys, table = group["keys"], int(group["table"][0])
    first = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
    a, b = a[first], b[first]
    if not len(a):
        return None
    links = np.bincount(a, group["copies"][b], len(keys)) + np.bincount(b, group["copies"][a], len(keys))
    linked = np.flatnonzero(links)
    root = group["id"][_roots(len(keys), a, b)]
    columns = [group["id"][linked], links[linked].astype(np.int64), root[linked]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "links", "root"])


def _link_length(rows: DataFrame, size: int, kind: str, threshold: float, block: int, seed: int, scratch: Scratch) -> DataFrame:
    """Links among the vectors of length ``size``; other rows link with nothing."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = pc.fill_null(pc.equal(pc.list_value_length(batch["v"]), size), False)
            some = batch.filter(whole)
            numbers = pc.list_flatten(some["v"]).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            usable = np.isfinite(numbers).all(axis=1) & (np.abs(numbers).max(axis=1, initial=0) > 0)
            packed = iter([row.tobytes() if ok else None for row, ok in zip(numbers.astype(kind), usable)])
            column = pa.array([next(packed) if ok else None for ok in whole.to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], column], ["id", "vector"])

    packed = scratch.save(rows.mapInArrow(pack, "id long, vector binary"), "packed")
    classes = packed.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = scratch.save(classes, "classes")
    bits, tables = key_plan(classes.count(), threshold)
    turns = rotations(size, -(-bits * tables // size), seed)
    weight = 1 << np.arange(bits, dtype=np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.frombuffer(b"".join(batch["vector"].to_pylist()), kind).reshape(-1, size).astype(np.float64)
            signs = (data @ turns)[:, : bits * tables] >= 0
            keys = signs.reshape(len(data), tables, bits) @ weight
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vector", "id", "copies", "keys"])

    signed = scratch.save(classes.mapInArrow(sign, "vector binary, id long, copies long, keys array<long>"), "signed")
    place = F.posexplode("keys").alias("table", "key")
    large = scratch.save(signed.select(place).groupBy("table", "key").count().where(F.col("count") > block), "large")
    large = F.broadcast(large) if large.count() <= 100_000 else large
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / block).cast("int")
    dealt = signed.select("*", place).join(large, ["table", "key"], "left").withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    names = ["table", "key", "low", "high"]
    dealt = dealt.select("table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "copies", "vector", "keys")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            part = {c: batch[c].to_numpy(zero_copy_only=False) for c in batch.schema.names if c != "keys"}
            part["keys"] = pc.list_flatten(batch["keys"]).to_numpy().reshape(-1, tables)
            if kept is not None:
                part = {c: np.concatenate([kept[c], part[c]]) for c in part}
            marks = np.stack([part[c] for c in names])
            cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist()]
            for start, end in zip(cuts, cuts[1:]):
                if found := _compare({c: x[start:end] for c, x in part.items()}, turns[:, :size], threshold, kind):
                    yield found
            kept = {c: x[cuts[-1] :] for c, x in part.items()}
        if kept is not None and (found := _compare(kept, turns[:, :size], threshold, kind)):
            yield found

    grouped = dealt.repartition(*names).sortWithinPartitions(*names)
    found = scratch.save(grouped.mapInArrow(link, "id long, links long, root long"), "links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = classes.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "vector", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component")
    )
    return packed.join(groups, "vector", "left").select(
        "id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, id: str = "vec_id", vector: str = "embedding", block: int = BLOCK, seed: int = 1
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``threshold``.

    Result, one row per vector: id, n_links (other vectors it is linked to), component_id (the
    smallest id that links reach, its own included) and kept (whether that is its own).  No link
    is below the threshold.  A pair at the threshold is missed with a chance of at most 0.1 %, a
    closer one more rarely; equal vectors are always linked.

    Vectors that are NULL, zero, or hold NULL or non-finite numbers link with nothing.
    Vectors of different lengths are not linked; each length is searched on its own.  ``id`` is a
    unique, non-null long.
    """
    spark = vectors.sparkSession
    small_batches(spark, 4096)
    scratch = Scratch(spark, "vectors")
    kind = "<f4" if vectors.schema[vector].dataType.elementType.simpleString() == "float" else "<f8"
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<float>" if kind == "<f4" else "array<double>").alias("v"))
    # A length that occurs once has nothing to link.  Rows of no listed length go with the first.
    lengths = rows.groupBy(F.size("v").alias("n")).count().where("n > 0 and count > 1").orderBy(F.desc("count"), "n")
    size, *others = [r.n for r in lengths.collect()] or [1]
    parts = [(size, rows.where(~F.coalesce(F.size("v"), F.lit(0)).isin(others)) if others else rows)]
    parts += [(n, rows.where(F.size("v") == n)) for n in others]
    found = [_link_length(part, n, kind, threshold, block, seed, scratch) for n, part in parts]
    return reduce(DataFrame.union, found).withColumnRenamed("id", id)
