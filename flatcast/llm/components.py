"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach.

    links: a and b, in either direction, repeated or not.  Two steps alternate until every node has
    one link, to the smallest of its component: every node hands its larger neighbours, then its
    smaller ones, to its smallest neighbour.  A node's many links are summed up before they meet, and
    the number of rounds grows with the logarithm of the longest chain.  Links that already lead to
    the smallest node take no round.  Returns node and component, for nodes with a link.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while not are_stars(stars):
        least = stars.union(stars.select("b", "a")).groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = stars.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("m").alias("b"))
        small = large.join(large.groupBy("a").agg(F.min("b").alias("m")), "a")
        stars = materialize(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def are_stars(links: DataFrame) -> bool:
    """Whether each node has a single link to a smaller one, or only links to larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger")).where("smaller + larger > 1 and smaller > 0").isEmpty()
