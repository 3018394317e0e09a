"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns a and b, in any direction, with repeats or links
    of a node to itself. Returns node and component; nodes without a link to
    another one are missing.

    Every round first ties each node's larger neighbours to its smallest
    neighbour, then each node and its smaller neighbours to the smallest of
    them. Both keep what is connected, and after a few rounds every component
    is a star around its smallest node. The links of each round are written to
    the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = larger.distinct().checkpoint()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )).alias("link")).select("link.*").where("a != b").distinct().checkpoint())
