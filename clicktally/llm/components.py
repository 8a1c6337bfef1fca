"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.session import checkpoint_root


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each ``a`` with all its ``b`` and the least of them all; no neighbour lists are gathered."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least.select(F.col("a"), F.least("a", "least").alias("least")), "a")


def _linked(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)``, each linked ``node`` with its component's least node as ``root``.

    Rounds alternate between moving a node's larger and its smaller neighbours
    to the least neighbour, until every node points straight at its root; their
    number grows with the logarithm of the graph's size.  Each round is
    checkpointed to the shared folder, so a lost executor costs one round.
    """
    checkpoint_root(links.sparkSession)
    down = _linked(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))).checkpoint()
    state = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _linked(_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        small = _to_least(large)
        down = _linked(small.select("a", F.col("least").alias("b"))
                       .unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b")))).checkpoint()
        found = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = found
