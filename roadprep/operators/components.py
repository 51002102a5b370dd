"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadprep.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has two columns a and b of one ordered type. Each round first joins
    the larger neighbours of every node to its smallest neighbour, then the smaller
    ones. The rounds grow with the logarithm of the longest path, links never
    outnumber those given, and each round is a checkpointed table. Links with a
    NULL end or from a node to itself are left out. Returns node and component.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = _settled(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links, after = _settled(moved.union(least))
        if after == state:
            break
        state = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct links as a checkpointed table, with a digest of them."""
    links = checkpoint(links.distinct())
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return links, tuple(links.agg(F.count("*"), digest).first())
