"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, up to ``MAX_REPEATS`` times
over. A document finishes at a virtual time: the words queued in its source so far,
divided by the source's target. Served in the order of these times, every source
reaches its target at time one, when the total budget is spent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm.words import word_count

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
#: Parts of a source's shuffled queue, and of a unit of virtual time, that are summed apart.
PARTS = 1024


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each ``source``, given rows of ``source`` and ``size``.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again. They share
    the words of all sources by weight, but none gets more than ``MAX_REPEATS`` times
    its own; what is over goes to the others by weight.

    With sources ordered by limit over weight, the level (words per unit of weight) that
    a source would see if all before it stood at their limits is largest at the true
    level, so a maximum replaces repeated sharing.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.select("source", "source_size", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")).alias("weight"))
    limit = F.col("source_size") * MAX_REPEATS
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.select("*", (left / weight_left).alias("level"))
    return levels.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def fair_mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of its
    source), ``times`` (0 to ``MAX_REPEATS``) and ``taken`` (words, repeats counted). The
    order of a queue follows from doc_id and ``seed`` alone, so a rerun agrees.

    Documents without words are never taken. Rows that repeat a doc_id are one document:
    their sizes add up, and they stand in the queue of their first source in code-point
    order. An empty table gives no rows; other columns are not read.
    """
    sizes = (
        docs.select("doc_id", "source", word_count("text").alias("size"))
        .groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("size").alias("size"))
    ).checkpoint()
    placed = sizes.withColumn("place", F.xxhash64("doc_id", F.lit(seed))).withColumn("part", F.shiftrightunsigned("place", 54))

    # The running total of a queue is summed by parts, so that a large source isn't one task's work.
    own = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
        .select("source", "part", F.coalesce(F.sum("part_size").over(own), F.lit(0)).alias("before"))
    )
    targets = source_targets(sizes)
    parts = parts.join(targets, parts["source"].eqNullSafe(targets["source"])).select(parts["source"].alias("its_source"), parts["part"].alias("its_part"), "before", "source_size", "target")
    within = Window.partitionBy("source", "part").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queue = (
        placed.withColumn("queued", F.sum("size").over(within))
        .join(parts, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("part") == F.col("its_part")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("before") + F.col("queued")).alias("queued"))
    ).checkpoint()

    finish = (F.col("queued") + F.col("round") * F.col("source_size")) / F.col("target")
    served = (
        queue.filter("size > 0").withColumn("round", F.explode(F.array(*map(F.lit, range(MAX_REPEATS)))))
        .select("doc_id", "round", "size", finish.alias("finish"))
        .withColumn("slot", F.least(F.floor(F.col("finish") * PARTS), F.lit(2 * PARTS)))
    )
    last = _last_served(served, sizes)
    if last is None:
        times = F.lit(0)
    else:
        ends = [(F.col("queued") + F.lit(k) * F.col("source_size")) / F.col("target") for k in range(MAX_REPEATS)]
        paid = [(end < last["finish"]) | ((end == last["finish"]) & (F.col("doc_id") <= last["doc_id"])) for end in ends]
        times = F.when(F.col("size") > 0, sum((x.cast("int") for x in paid[1:]), paid[0].cast("int"))).otherwise(0)
    return queue.select("doc_id", "source", "size", "source_size", "target", times.alias("times"), (times * F.col("size")).cast("long").alias("taken"))


def _last_served(served: DataFrame, sizes: DataFrame):
    """The last row, by finish time and doc_id, that the budget (the words of all documents) pays for.

    Slots of virtual time are range partitions with known totals: the budget ends in one
    of them, and only that one is sorted.
    """
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    if not budget:
        return None
    running = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    slots = served.groupBy("slot").agg(F.sum("size").alias("words")).withColumn("until", F.sum("words").over(running))
    cut = slots.filter(F.col("until") >= budget).orderBy("slot").first()
    left = budget - (cut["until"] - cut["words"])
    upto = Window.partitionBy("slot").orderBy("finish", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    inside = served.filter(F.col("slot") == cut["slot"]).withColumn("spent", F.sum("size").over(upto))
    # The row that crosses the end of the budget is still served, so that a small mix isn't empty.
    return inside.filter(F.col("spent") - F.col("size") < left).orderBy(F.desc("finish"), F.desc("doc_id")).select("finish", "doc_id").first()


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them."""
    taken = fair_mix(docs, seed).filter("times > 0").select("doc_id", F.col("times").alias("__times"))
    repeated = docs.join(taken.hint("shuffle_hash"), "doc_id").withColumn("__round", F.explode(F.sequence(F.lit(1), "__times")))
    return repeated.select(*docs.columns)
