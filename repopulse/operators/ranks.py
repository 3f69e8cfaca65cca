"""Ranks of a weighted graph's nodes, where links from highly ranked nodes count more (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
#: No rank is further from the exact one than this share of it.
TOLERANCE = 0.0005
#: Steps of the walk between checkpoints.
STEPS = 4


def link_ranks(nodes: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``node`` and ``rank``, how often a random walk along the links visits each node; ranks sum to 1.

    ``nodes`` has a column ``node``, each once; ``links`` has ``a``, ``b`` and ``weight``, each pair
    once. At each step a walk goes on with probability ``damping``, along a link chosen by
    weight. It starts anew at any node otherwise, or if there is no link.

    New starts go to all nodes alike. So the ranks are in proportion to the visits of walks
    that start once at every node and are never started anew, and these die out. Each step
    handles only the nodes that walks still reach.
    """
    totals = links.groupBy("a").agg(F.sum("weight").alias("total"))
    shares = links.join(totals, "a").select("a", "b", (damping * F.col("weight") / F.col("total")).alias("share")).checkpoint()
    visits = nodes.select("node", F.lit(1.0).alias("visits"))
    last = visits
    while True:
        steps = []
        for _ in range(STEPS):
            last = shares.join(last, shares["a"] == last["node"]).groupBy(F.col("b").alias("node")).agg(F.sum(F.col("share") * F.col("visits")).alias("visits"))
            steps.append(last.withColumn("step", F.lit(len(steps))))
        walked = steps[0]
        for step in steps[1:]:
            walked = walked.union(step)
        walked = walked.checkpoint()
        visits = visits.union(walked.select("node", "visits"))
        last = walked.filter(F.col("step") == STEPS - 1).select("node", "visits")
        # All later visits together; every node has one visit at least.
        if (last.agg(F.sum("visits")).first()[0] or 0.0) * damping / (1 - damping) <= tolerance:
            break
    summed = visits.groupBy("node").agg(F.sum("visits").alias("visits")).checkpoint()
    every = summed.agg(F.sum("visits")).first()[0]
    return summed.select("node", (F.col("visits") / F.lit(every)).alias("rank"))
