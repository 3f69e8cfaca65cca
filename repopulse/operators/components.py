"""Connected components of a graph whose links may not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie neighbours of each node ``a`` to the smallest of them and itself.

    One way, links run from a node to smaller ones, and the node is tied as well. Both
    ways, only the larger neighbours are tied anew.

    The join has a second key, so that Spark shuffles the minima again for it. It splits the
    links of a large component's centre only if both sides come straight from a shuffle.
    """
    if both_ways:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    key = F.xxhash64("a").alias("key")
    tied = links.select("*", key).join(least.select("*", key), ["a", "key"])
    if both_ways:
        return tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return tied.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for nodes that have links.

    ``links`` has two columns ``a`` and ``b`` of one ordered type. Rounds alternate between
    tying each node's larger neighbours, and then its smaller ones, to the smallest
    (large-star and small-star); a node of many links only ever passes on a minimum.
    The number of rounds grows with the logarithm of the graph's size. Loops and repeated
    links change nothing; no links give no rows.
    """
    now = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        now = _to_smallest(_to_smallest(now, True), False).checkpoint()
        new = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            break
        mark = new
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
