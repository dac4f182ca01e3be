"""Genre prediction for keywords from the people who search them.

Each searcher has a genre profile: how their submitted searches of labelled keywords spread
over genres.  A keyword's score for a genre is the sum, over its searchers and weighted by
how often they searched it, of their profile share of that genre, divided by the square root
of the genre's share of all profiles so that common genres do not win by prevalence alone.
The keyword's own label is removed from every profile it appears in before scoring
(leave-one-out), so a listed keyword is predicted without its own label.  Everything is joins and grouped sums; the widest row
fan-out is a searcher's (keyword) rows times their genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrend.session import Scratch


def predict_genres(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict a genre per keyword.

    ``counts``: (user, keyword, n) searches per searcher and keyword.  It is read several
    times, so it is saved once.
    ``labels``: (keyword, genre) training labels, one genre per keyword, non-null.
    Result: keyword, genre (never NULL: keywords without any scored genre take the most
    common training genre), score.
    """
    scratch = Scratch(counts.sparkSession, "classifier")
    c = scratch.save(counts.join(labels, "keyword", "left"), "counts")
    listed = c.where(F.col("genre").isNotNull())
    genres = listed.groupBy("user", F.col("genre").alias("g")).agg(F.sum("n").alias("ug"))
    profile = genres.groupBy("user").agg(F.collect_list(F.struct("g", "ug")).alias("profile"), F.sum("ug").alias("ut"))

    # One join per searcher row; a profile is one row however busy its searcher is, so the rows of
    # a shared account can be split over tasks.
    rows = c.join(profile, "user").select("keyword", "genre", "n", "ut", F.inline("profile"))
    own = F.when(F.col("genre") == F.col("g"), F.col("n")).otherwise(F.lit(0))
    others = F.col("ut") - F.when(F.col("genre").isNotNull(), F.col("n")).otherwise(F.lit(0))
    rows = rows.select("keyword", "g", F.try_divide(F.col("n") * (F.col("ug") - own), others).alias("w")).where("w > 0")

    # Divide by each genre's share of all profile mass (square root), so a genre that fills every
    # profile does not win by prevalence alone.  The keyword's own searches are taken out of it.
    mass = genres.groupBy("g").agg(F.sum("ug").alias("mass"))
    own_mass = listed.groupBy("keyword", F.col("genre").alias("g")).agg(F.sum("n").alias("own_mass"))
    scores = rows.groupBy("keyword", "g").agg(F.sum("w").alias("raw")).join(mass, "g").join(own_mass, ["keyword", "g"], "left")
    scores = scores.select("keyword", "g", (F.col("raw") / F.sqrt(F.col("mass") - F.coalesce("own_mass", F.lit(0)))).alias("score"))
    best = scores.groupBy("keyword").agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("g").alias("genre"))).alias("_w"))

    # The most common genre among the other keywords, for those that no profile reaches.
    prior = labels.groupBy(F.col("genre").alias("g")).agg(F.count(F.lit(1)).alias("k"))
    prior = prior.agg(F.collect_list(F.struct("k", "g")).alias("prior"))
    every = c.select("keyword", "genre").distinct().join(best, "keyword", "left")
    unreached = every.where(F.col("_w").isNull()).select("keyword", "genre").join(prior)
    left = F.transform(
        "prior", lambda p: F.struct((F.when(p["g"] == F.col("genre"), 1).otherwise(0) - p["k"]).alias("neg"), p["g"].alias("genre"))
    )
    fallback = unreached.select("keyword", F.array_min(left)["genre"].alias("genre"), F.lit(0.0).alias("score"))
    reached = every.where(F.col("_w").isNotNull())
    return reached.select("keyword", F.col("_w.genre").alias("genre"), (-F.col("_w.neg")).alias("score")).union(fallback)
