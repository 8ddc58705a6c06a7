"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the node's smallest neighbour."""
    both = _both_ways(links)
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return (links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``links`` has two columns of ids, in any order and with repeats; a component
    is named by its smallest id.  Each step halves the depth at least, so the
    number of steps grows with the logarithm of the longest chain.  Minima are
    combined before the shuffle and hot nodes are joined, not grouped, so that
    Spark can split them.  Every step is written to shared storage.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = materialize(links.distinct(), "components")
    before = _state(links)
    while before[0]:
        links = materialize(_small_star(_large_star(links)), "components")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
