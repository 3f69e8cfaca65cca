"""Leaderboards: rank repositories and languages per date category, keep the top places.

A leaderboard ("board") is one ``(category, type)`` pair. Rows are
``category, type, placement, full_name, count``:

* ``placement`` of a row is 1 plus the number of rows of its board with a larger
  count; null counts rank below every number and tie with each other.
* 'all time' boards keep places 1 to 3, 'latest' boards keep place 1; every tied
  row is kept, so a board can hold more rows than places.

Scale. A board is a handful of partitions for the whole dataset, so ranking rows
with a window over ``(category, type)`` would sort every repository of a board in
one task. :func:`top_k_with_ties` avoids that: it first counts how many rows hold
each distinct value (a partial-then-final aggregate), keeps the ``k`` largest
distinct values per board (a window group limit that trims rows before the
shuffle), derives their places from the counts, and joins the kept values back
to the rows. The kept table is at most ``k`` rows per board, so broadcasting it
is safe by construction. A fully tied board costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.columns import ALL_TIME, LATEST

BOARD = ["category", "type"]
BOARD_COLUMNS = ["category", "type", "placement", "full_name", "count"]
ANSWER_SCHEMA = "category string, type string, placements array<struct<placement:int,full_name:string,count:bigint>>"

# Places kept per category: three for the whole history, one for the latest day.
ALL_TIME_PLACES = 3
LATEST_PLACES = 1

COMMIT_TYPES = ["total", "additions", "deletions"]
REPO_COUNTER_TYPES = ["watchers_count", "forks_count", "open_issues_count", "size"]
LANGUAGE_TYPE = "language_count"


def places_for(category: Column) -> Column:
    return F.when(category == LATEST, F.lit(LATEST_PLACES)).otherwise(F.lit(ALL_TIME_PLACES))


def top_k_with_ties(
    rows: DataFrame,
    board: Sequence[str],
    value: str,
    places: Column,
    max_places: int = ALL_TIME_PLACES,
    times: str | None = None,
) -> DataFrame:
    """Rows whose rank (1 + rows with a larger ``value``) is within ``places`` of their board.

    ``places`` is an expression over the board columns and must not exceed
    ``max_places``. Adds an int column ``placement``. A row counts as often as its
    column ``times`` says, if one is named.
    """
    board = list(board)
    hist = rows.groupBy(*board, value).agg((F.sum(times) if times else F.count(F.lit(1))).alias("_rows"))
    by_value = Window.partitionBy(*board).orderBy(F.col(value).desc_nulls_last())
    top = hist.withColumn("_i", F.row_number().over(by_value)).where(F.col("_i") <= max_places)
    above = Window.partitionBy(*board).orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)
    top = top.withColumn("placement", (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int"))
    keys = [f"_k{i}" for i in range(len(board))]
    kept = top.where(F.col("placement") <= places).select(
        *[F.col(c).alias(k) for c, k in zip(board, keys)], F.col(value).alias("_v"), "placement"
    )
    cond = [F.col(c) == F.col(k) for c, k in zip(board, keys)] + [F.col(value).eqNullSafe(F.col("_v"))]
    joined = rows.join(F.broadcast(kept), cond, "inner")
    return joined.drop(*keys, "_v")


def unpivot_metrics(df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """One row per key and metric: ``type`` is the metric's name, ``count`` its value."""
    return df.select(*keys, *[F.col(m).cast("bigint").alias(m) for m in metrics]).unpivot(
        list(keys), list(metrics), "type", "count"
    )


def rank_metrics(rows: DataFrame, name_col: str, metrics: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Boards of rows ranked by each metric within their category (no aggregation).

    ``keys`` are extra board columns, such as a job and micro-batch id.
    """
    keys = list(keys)
    long = unpivot_metrics(rows.withColumnRenamed(name_col, "full_name"), [*keys, "category", "full_name"], metrics)
    ranked = top_k_with_ties(long, [*keys, *BOARD], "count", places_for(F.col("category")))
    return ranked.select(*keys, *BOARD_COLUMNS)


def line_boards(commits: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repositories by summed total, added and deleted lines (sums are null when all inputs are)."""
    keys = list(keys)
    sums = commits.groupBy(*keys, "category", "full_name").agg(*[F.sum(m).alias(m) for m in COMMIT_TYPES])
    return rank_metrics(sums, "full_name", COMMIT_TYPES, keys)


def counter_boards(equal: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repository rows by watchers, forks, open issues and size.

    ``equal`` has a row for all equal rows, with their number in ``times``; each is returned
    as often.
    """
    keys = list(keys)
    long = unpivot_metrics(equal, [*keys, "category", "full_name", "times"], REPO_COUNTER_TYPES)
    ranked = top_k_with_ties(long, [*keys, *BOARD], "count", places_for(F.col("category")), times="times")
    return ranked.withColumn("_one", F.explode(F.sequence(F.lit(1).cast("bigint"), "times"))).select(*keys, *BOARD_COLUMNS)


def language_board(rows: DataFrame, keys: Sequence[str] = (), times: str | None = None) -> DataFrame:
    """Languages by number of rows; places are strict (count, then language, null last).

    A row counts as often as its column ``times`` says, if one is named.

    The groups are (category, language) pairs, so the window sorts at most one
    row per language, and the group limit trims them before the shuffle.
    """
    keys = list(keys)
    number = F.sum(times) if times else F.count(F.lit(1))
    counts = rows.groupBy(*keys, "category", "language").agg(number.alias("count"))
    w = Window.partitionBy(*keys, "category").orderBy(F.col("count").desc(), F.col("language").asc_nulls_last())
    ranked = counts.withColumn("placement", F.row_number().over(w))
    kept = ranked.where((F.col("placement") <= ALL_TIME_PLACES) & (F.col("placement") <= places_for(F.col("category"))))
    return kept.select(
        *keys,
        "category",
        F.lit(LANGUAGE_TYPE).alias("type"),
        F.col("placement").cast("int").alias("placement"),
        F.col("language").alias("full_name"),
        F.col("count").cast("bigint").alias("count"),
    )


def repo_boards(repos: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The five repository boards: four counters and the language board.

    Equal rows are first counted. All boards start from that one shuffle, so Spark reads and
    decodes the rows once.
    """
    equal = repos.groupBy(*keys, "category", "full_name", "language", *REPO_COUNTER_TYPES).agg(F.count("*").alias("times"))
    return counter_boards(equal, keys).unionByName(language_board(equal, keys, "times"))


def placement_order(placement: Column, name: Column) -> Column:
    """Sort key for placements: place, then name by code point with nulls last."""
    return F.struct(placement, name.isNull(), name)


def nest(boards: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One answer document per board (and extra ``keys``): placements in order, no cap."""
    keys = list(keys)
    item = F.struct(
        placement_order(F.col("placement"), F.col("full_name")).alias("k"),
        F.struct(
            F.col("placement").cast("int").alias("placement"),
            F.col("full_name"),
            F.col("count").cast("bigint").alias("count"),
        ).alias("v"),
    )
    docs = boards.groupBy(*keys, *BOARD).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return docs.select(*keys, *BOARD, F.transform("_items", lambda x: x["v"]).alias("placements"))


def winners(documents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The first placement of each answer document."""
    first = F.get(F.col("placements"), 0)
    return documents.select(
        *keys, *BOARD, first["full_name"].alias("full_name"), first["count"].alias("count")
    )


def board_winners(boards: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The winner of each board straight from flat rows: place 1, smallest name, nulls last.

    Equal to the first placement of :func:`nest` without building the arrays.
    """
    keys = list(keys)
    best = F.min(F.struct(placement_order(F.col("placement"), F.col("full_name")).alias("k"), F.col("count")))
    w = boards.groupBy(*keys, *BOARD).agg(best.alias("_w"))
    return w.select(*keys, *BOARD, F.col("_w.k.full_name").alias("full_name"), F.col("_w.count").alias("count"))


__all__ = [
    "ALL_TIME",
    "LATEST",
    "BOARD",
    "BOARD_COLUMNS",
    "COMMIT_TYPES",
    "REPO_COUNTER_TYPES",
    "LANGUAGE_TYPE",
    "top_k_with_ties",
    "line_boards",
    "counter_boards",
    "language_board",
    "repo_boards",
    "nest",
    "winners",
    "board_winners",
]
