"""Connected components of large graphs, by DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.session import saved


#: Links of a graph whose nodes may be sent to every executor, two numbers for each.
BROADCAST_LINKS = 1_000_000


def _state(links: DataFrame) -> tuple:
    return links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def downward(edges: DataFrame) -> DataFrame:
    """Each different edge (``a``, ``b``) once, from the larger node to the smaller one."""
    return saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")


def drawn_together(links: DataFrame, count: int) -> DataFrame:
    """One step of :func:`components` on ``count`` downward links: the same components, with links closer to their roots."""
    side = F.broadcast if count <= BROADCAST_LINKS else lambda frame: frame
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    large = both.where("b > a").join(side(least), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = (large.join(side(least), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
             .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
    return saved(small, "links")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for all nodes of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Each
    node ends up linked to its root alone. The number of steps grows with the
    logarithm of the graph's size, and links never multiply.
    """
    links = downward(edges)
    before = _state(links)
    while True:
        links = drawn_together(links, before[0])
        state = _state(links)
        if state == before:
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
