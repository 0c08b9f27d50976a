"""Connected components of a graph held as a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node that has an edge to the smallest node it can reach.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction, repeats, loops and
    nulls in them do not matter. Returns ``node`` and ``root``. Each pass links neighbours to
    their smallest neighbour, first among larger nodes, then among smaller ones, until nothing
    changes; the number of passes grows with the logarithm of the longest path. A node with
    very many edges is reduced by a partial minimum, never gathered into one list.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = checkpoint(links.where(edges["a"].isNotNull() & edges["b"].isNotNull()).where("a > b").distinct())
    before = _state(links)
    while before[0]:
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low"))
        links = checkpoint(small.where("a > b").distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.toDF("node", "root").union(roots)


def _state(links: DataFrame) -> tuple:
    """The number of links and an order-free digest of them."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())
