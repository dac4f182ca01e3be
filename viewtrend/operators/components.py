"""Connected components of a graph given as an edge list, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrend.session import Scratch


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per node of ``edges``: the smallest node of its component, as (node, component).

    Star contraction: a "large star" step hangs every larger neighbour of a node on the
    smallest node around it, a "small star" step does the same for the smaller ones, and the
    two alternate until every component is one star around its smallest node.  A chain of n
    nodes settles in about log(n) rounds.  The smallest neighbour is an aggregate that
    combines before the shuffle, and it is joined back rather than gathered with its group, so
    a node with very many links does not meet in one task.  Each round is a table in shared
    storage; the one before it is then dropped.

    Nodes can be of any orderable type.  NULL ends and self-links are ignored; a node without
    any other link is not part of the result.
    """
    scratch = Scratch(edges.sparkSession, "components")
    pair = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where(F.col("u") != F.col("v"))
    stars = scratch.save(pair.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        lowest = lowest.select("u", F.least("u", "m").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = scratch.save(large.distinct(), "large")
        # Every edge now points from a node to a smaller one.
        parent = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(parent, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = scratch.save(parent.select("u", F.col("m").alias("v")).union(hung).distinct(), "small")
        now = small.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        scratch.drop(large, stars)
        stars = small
        if now == before:
            break
        before = now
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
