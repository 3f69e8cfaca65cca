"""Items that occur together in the same sets, counted without forming all pairs of large sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of a set of which all pairs are formed.
SMALL_SET = 64

#: Pairs that one task forms, about: it holds them in memory while it counts them.
TASK_PAIRS = 1 << 20

#: Items of a set that are paired with all later ones in one task.
STRETCH = 64


def count_pairs(sets: DataFrame, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """How many sets hold each pair: ``a, b, together``. ``sets`` has ``members``, a sorted array without repeats.

    Sets are dealt out in stretches, to so many tasks that each forms about ``task_pairs`` pairs.
    """
    size = F.size("members")
    pairs = sets.agg(F.sum(size.cast("long") * (size - 1) / 2)).first()[0] or 0
    stretches = sets.where(size > 1).select("members", F.explode(F.sequence(F.lit(1), size, F.lit(STRETCH))).alias("start"))
    stretches = stretches.select(F.slice("members", F.col("start"), STRETCH).alias("some"), F.slice("members", F.col("start"), size).alias("rest"))
    first = stretches.repartition(int(pairs // task_pairs) + 1).select(F.posexplode("some").alias("at", "a"), "rest")
    later = F.slice("rest", F.col("at") + 2, F.size("rest"))
    return first.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count("*").alias("together"))


def pairs_together(members: DataFrame, least: int = 2, small_set: int = SMALL_SET) -> DataFrame:
    """Pairs of items that are together in ``least`` sets or more.

    ``members`` has ``scope``, ``set_id`` and ``item``, each row once; a set lies in one scope, and
    items of different scopes are never paired. Returns ``scope``, ``a``, ``b`` (the larger item),
    ``together``, and ``in_a`` and ``in_b``, the sets that hold each.

    Items in fewer than ``least`` sets form no pairs. All pairs of what is left are formed for sets
    of up to ``small_set`` items. A larger set would give very many, most of them in no other set.
    So its items are grouped by the large sets that hold them, and pairs of groups are counted.
    Only groups that share ``least`` large sets give all pairs of their items. The large sets that
    other groups share are added to the pairs found in small sets. Items, sets and groups are
    numbered, so that a pair stays small however many sets hold it.
    """
    totals = members.groupBy("scope", "item").agg(F.count("*").alias("sets")).where(F.col("sets") >= least)
    totals = totals.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    sets = members.join(totals.drop("sets"), ["scope", "item"]).groupBy("scope", "set_id").agg(F.array_sort(F.collect_list("id")).alias("members"))
    sets = sets.where(F.size("members") > 1).select("members", F.monotonically_increasing_id().alias("set")).checkpoint()
    in_small = count_pairs(sets.where(F.size("members") <= small_set))

    held = sets.where(F.size("members") > small_set).select("set", F.explode("members").alias("id"))
    held = held.groupBy("id").agg(F.array_sort(F.collect_list("set")).alias("large"))
    groups = held.groupBy("large").agg(F.min("id").alias("group"), F.collect_list("id").alias("ids")).checkpoint()
    group_sets = groups.select("group", F.explode("large").alias("set")).groupBy("set").agg(F.array_sort(F.collect_list("group")).alias("members"))
    within = groups.select("group", "group", F.size("large").cast("long"))
    shared = count_pairs(group_sets).union(within).toDF("group_a", "group_b", "together")

    grouped = groups.select("group", F.explode("ids").alias("id"))
    of_a, of_b = grouped.toDF("group_a", "a"), grouped.toDF("group_b", "b")
    often = shared.where(F.col("together") >= least).join(of_a, "group_a").join(of_b, "group_b").where("group_a != group_b OR a < b")
    known = in_small.drop("together").join(of_a, "a").join(of_b, "b").select("a", "b", F.least("group_a", "group_b").alias("group_a"), F.greatest("group_a", "group_b").alias("group_b"))
    seldom = known.join(shared.where(F.col("together") < least), ["group_a", "group_b"])
    in_large = often.unionByName(seldom).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "together")

    found = in_small.unionByName(in_large).groupBy("a", "b").agg(F.sum("together").alias("together")).where(F.col("together") >= least)
    item = F.struct("item", "sets")
    found = found.join(totals.select("scope", F.col("id").alias("a"), item.alias("x")), "a").join(totals.select(F.col("id").alias("b"), item.alias("y")), "b")
    found = found.select("scope", "together", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return found.select("scope", F.col("a.item").alias("a"), F.col("b.item").alias("b"), "together", F.col("a.sets").alias("in_a"), F.col("b.sets").alias("in_b"))
