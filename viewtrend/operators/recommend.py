"""Recommendations learned from what similar users chose.

Two items are similar when users choose both.  A user who chose very many items, such as a shared
account, says little about any pair of them and would yield a quadratic number of pairs, so the
items of each user are dealt to baskets of bounded size, and only items of one basket are paired.
Every choice counts in exactly one basket, and the work grows with the number of choices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrend.session import Scratch

# Weight of a basket, shared among its items; whole numbers add up alike in any order.
_WEIGHT = 1_000_000


def similar_items(choices: DataFrame, basket: int = 64, neighbours: int = 30) -> DataFrame:
    """Per item, up to ``neighbours`` items most often chosen with it: item, other, similarity (long).

    ``choices`` holds distinct (user, item, chosen), where ``chosen`` is the user's number of items.
    """
    split = F.pmod(F.xxhash64("item"), F.ceil(F.col("chosen") / basket))
    baskets = choices.groupBy("user", split.alias("basket")).agg(F.collect_list("item").alias("items")).where(F.size("items") > 1)
    pairs = baskets.select("items", F.explode("items").alias("item"), F.floor(_WEIGHT / F.size("items")).alias("weight"))
    pairs = pairs.select("item", F.explode("items").alias("other"), "weight").where("item != other")
    together = pairs.groupBy("item", "other").agg(F.sum("weight").alias("weight"))
    order = Window.partitionBy("item").orderBy(F.desc("weight"), "other")
    best = together.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= neighbours)
    # A choice of a rare item tells more than that of a popular one.
    users = choices.groupBy("item").agg(F.count(F.lit(1)).alias("users"))
    return best.join(users, "item").select("item", "other", F.floor(F.col("weight") / F.sqrt("users")).alias("similarity"))


def recommend(choices: DataFrame, top: int = 10, basket: int = 64, neighbours: int = 30) -> DataFrame:
    """For each user, ``top`` items not chosen yet, best first: user, position (from 1), item.

    ``choices`` holds columns user and item, non-null; repeats count once.  Items similar to the
    user's own come first, by their summed similarity.  Users who get too few that way, because
    they chose only rare items or nearly all, are filled up with the most popular others, so a user
    has fewer than ``top`` rows only if no other item is left.
    """
    scratch = Scratch(choices.sparkSession, "recommend")
    distinct = choices.select("user", "item").distinct()
    counted = distinct.groupBy("user").agg(F.count(F.lit(1)).alias("chosen"))
    own = scratch.save(distinct.join(counted, "user"), "choices")

    likely = own.join(similar_items(own, basket, neighbours), "item").select("user", F.col("other").alias("item"), "similarity")
    # The user's own items take part with a NULL similarity, which marks them to be left out.
    likely = likely.union(own.select("user", "item", F.lit(None).cast("long")))
    scored = likely.groupBy("user", "item").agg(F.sum("similarity").alias("score"), F.count_if(F.isnull("similarity")).alias("known"))
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    ranked = scored.where("known = 0").withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    ranked = scratch.save(ranked.select("user", "position", "item"), "ranked")

    found = ranked.groupBy("user").agg(F.count(F.lit(1)).alias("found"))
    short = own.select("user", "chosen").distinct().join(found, "user", "left").na.fill(0, ["found"]).where(F.col("found") < top)
    short = scratch.save(short, "short")
    # Among the first chosen + found + top popular items, at least ``top`` are new to the user.
    reach = (short.agg(F.max(F.col("chosen") + F.col("found"))).first()[0] or 0) + top
    popular = own.groupBy("item").agg(F.count(F.lit(1)).alias("users")).orderBy(F.desc("users"), "item").limit(reach)
    popular = popular.select("item", F.row_number().over(Window.orderBy(F.desc("users"), "item")).alias("place"))
    offers = short.select("user", "found", F.explode(F.sequence(F.lit(1), (F.col("chosen") + F.col("found") + top).cast("int"))).alias("place"))
    known = own.select("user", "item").union(ranked.select("user", "item"))
    new = offers.join(popular, "place").join(known, ["user", "item"], "left_anti")
    position = F.col("found") + F.row_number().over(Window.partitionBy("user").orderBy("place"))
    filled = new.select("user", position.cast("int").alias("position"), "item").where(F.col("position") <= top)
    return ranked.union(filled)
