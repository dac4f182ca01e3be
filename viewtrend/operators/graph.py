"""Keyword co-search graph: keywords are linked when one user searched both on one day.

The graph is kept as its bipartite form — (basket, keyword) memberships, where a basket is
one (user, day) — rather than as keyword pairs, so a busy basket costs one row per keyword.
Connected components and label spreading run on that form.  Pair counts, which are pairs by
definition, are enumerated with the basket split into hash buckets, so no single task ever
holds all pairs of a large basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrend.operators import components
from viewtrend.session import Scratch

# Largest number of keywords per bucket when a basket's pairs are enumerated.
PAIR_BUCKET_SIZE = 64


def baskets(search: DataFrame, user: str = "user_id", day: str = "log_day", item: str = "keyword") -> DataFrame:
    """Distinct (user, day, keyword) memberships; ``search`` must already be filtered."""
    return search.select(F.col(user).alias("user"), F.col(day).alias("day"), F.col(item).alias("item")).distinct()


def cosearch_pairs(members: DataFrame, bucket_size: int = PAIR_BUCKET_SIZE) -> DataFrame:
    """Per unordered item pair (item_a < item_b): baskets holding both (support) and distinct users.

    Each basket of k items is cut into s = ceil(k / bucket_size) hash buckets of its items, and
    every item row is copied once per bucket pair it belongs to; a self-join on (basket,
    bucket pair) then yields each pair of the basket exactly once, with at most about
    (2 * bucket_size)^2 / 2 pairs per join key.  Counts are aggregated with map-side partial
    aggregation, so a pair repeated over many baskets is combined before the shuffle.
    """
    sizes = members.groupBy("user", "day").agg(F.count(F.lit(1)).alias("_k"))
    rows = members.join(sizes.where(F.col("_k") > 1), ["user", "day"])
    n_buckets = F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(bucket_size))).cast("int")
    rows = rows.withColumn("_s", n_buckets).withColumn("_b", F.pmod(F.xxhash64("item"), F.col("_s")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_c")
    keyed = rows.select("user", "day", "item", "_b", other).select(
        "user", "day", "item", "_b", F.least("_b", "_c").alias("_lo"), F.greatest("_b", "_c").alias("_hi")
    )
    # Both sides of the self-join read the same rows; saving them computes them once.
    keyed = Scratch(members.sparkSession, "cosearch").save(keyed, "keyed")
    a, b = keyed.alias("a"), keyed.alias("b")
    joined = a.join(
        b,
        (F.col("a.user") == F.col("b.user"))
        & (F.col("a.day") == F.col("b.day"))
        & (F.col("a._lo") == F.col("b._lo"))
        & (F.col("a._hi") == F.col("b._hi"))
        & (F.col("a.item") < F.col("b.item"))
        & ((F.col("a._lo") == F.col("a._hi")) == (F.col("a._b") == F.col("b._b"))),
    )
    pairs = joined.select(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"), F.col("a.user").alias("user"))
    return pairs.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("support"), F.count_distinct("user").alias("users")
    )


def connected_components(members: DataFrame) -> DataFrame:
    """Per item: the smallest item of its component (binary order) and the component size.

    Every item of a basket is linked to the basket's smallest item, which takes one row per
    membership; the links then go through star contraction (``operators.components``).
    """
    lowest = members.groupBy("user", "day").agg(F.min("item").alias("lowest"))
    links = members.join(lowest, ["user", "day"]).select("item", "lowest").distinct()
    found = components.connected_components(links, "item", "lowest").withColumnRenamed("node", "item")
    labels = members.select("item").distinct().join(found, "item", "left").select("item", F.coalesce("component", "item").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("item", F.col("label").alias("component"), "size")


def spread_labels(members: DataFrame, seeds: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Spread seed labels from labelled items to unlabelled ones through shared baskets.

    ``seeds`` holds (item, label).  Each round every basket votes with the labels of its
    labelled items (one vote per item), an unlabelled item takes the label with the most
    votes over its baskets (ties to the smallest label), and newly labelled items vote in the
    next round.  Seeds never change.  Stops when a round labels nothing new, or after
    ``max_rounds`` rounds when given (items further away then stay unlabelled).  Result: item,
    label, share (its label's share of the votes) and round (1 for direct neighbours of seeds).
    """
    scratch = Scratch(members.sparkSession, "spread-labels")
    m = scratch.save(members.select(F.concat_ws("\u0001", F.col("user"), F.col("day").cast("string")).alias("basket"), "item"), "members")
    known = scratch.save(seeds.select("item", "label").withColumn("round", F.lit(0)).withColumn("share", F.lit(1.0)), "known")
    round_no = 0
    while max_rounds is None or round_no < max_rounds:
        round_no += 1
        votes = m.join(known.select("item", "label"), "item").groupBy("basket", "label").agg(F.count(F.lit(1)).alias("v"))
        open_items = m.join(known.select("item"), "item", "left_anti")
        tallies = open_items.join(votes, "basket").groupBy("item", "label").agg(F.sum("v").alias("v"))
        best = tallies.groupBy("item").agg(
            F.min(F.struct((-F.col("v")).alias("neg"), F.col("label"))).alias("_w"), F.sum("v").alias("_all")
        )
        new = scratch.save(best.select(
            "item", F.col("_w.label").alias("label"), F.lit(round_no).alias("round"),
            ((-F.col("_w.neg")) / F.col("_all")).cast("double").alias("share"),
        ), "new")
        if new.limit(1).count() == 0:
            break
        known = scratch.save(known.unionByName(new), "known")
    return known.where(F.col("round") > 0)
