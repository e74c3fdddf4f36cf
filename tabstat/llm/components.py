"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.llm.storage import stored


LINKS_A_TASK = 20_000


def _tied_to_least(links: DataFrame, smaller: bool) -> DataFrame:
    """``links(a, b)`` with the least of each ``a`` and its ``b`` as ``least``."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least") if smaller else F.min("b").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component's
    name is its least node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its least one, then its smaller ones and itself.  Links never
    grow in number, and long chains halve, so few rounds are needed.  Links are
    dealt by node once a step, to as many tasks as their number asks for."""
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state, parts = None, 1 + links.count() // LINKS_A_TASK
    while True:
        both = links.union(links.select("b", "a")).repartition(parts, "a")
        large = _tied_to_least(both, True).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.repartition(parts, "a").distinct()
        tied = _tied_to_least(large, False)
        small = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(tied.select("a", "least")).where("a <> b")
        links = stored(small.repartition(parts, "a").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, parts = now, 1 + now[0] // LINKS_A_TASK
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
