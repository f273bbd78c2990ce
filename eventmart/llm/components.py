"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node of every node's component: columns node and root.

    `links` has the columns a and b. Large-star and small-star steps hang each
    node's neighbours on the smallest of them until every component is a star,
    which takes a few steps even for long chains. A node with very many
    neighbours costs one partial minimum per task.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        # Large star: greater neighbours move to the smallest node around.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        edges = both.join(least, "a").where("b > a") \
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        # Small star: a node and its smaller neighbours move to the smallest of these.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = edges.join(least, "a").select(F.inline(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))) \
            .where("a <> b").distinct()
        edges = stored(edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
