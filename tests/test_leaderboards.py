"""Ranking with ties, per-category cuts, language ordering and answer nesting."""

from pyspark.sql import functions as F

from repopulse.operators import leaderboards as lb
from repopulse.plans import leaderboards as plans
from helpers import spark_rows


def test_ties_share_a_place_and_nulls_rank_last(spark):
    rows = [("all time", f"r{i}", v) for i, v in enumerate([9, 9, 7, 7, 5, None])]
    rows += [("latest", f"l{i}", 0) for i in range(3)]
    commits = spark.createDataFrame(rows, "category string, full_name string, total long").withColumns(
        {"additions": F.col("total"), "deletions": F.col("total")}
    )
    got = lb.line_boards(commits).where(F.col("type") == "total").collect()
    all_time = sorted(r["placement"] for r in got if r["category"] == "all time")
    latest = sorted(r["placement"] for r in got if r["category"] == "latest")
    assert all_time == [1, 1, 3, 3] and latest == [1, 1, 1]


def test_language_places_are_strict(spark):
    repos = spark.createDataFrame(
        [("latest", "C"), ("latest", "C"), ("latest", "Go"), ("latest", "Go"), ("all time", None), ("all time", None), ("all time", "Zig")],
        "category string, language string",
    )
    got = {(r["category"], r["placement"]): r["full_name"] for r in lb.language_board(repos).collect()}
    assert got == {("latest", 1): "C", ("all time", 1): None, ("all time", 2): "Zig"}


def test_nest_orders_placements_by_place_then_name_nulls_last(spark):
    boards = spark.createDataFrame(
        [("all time", "size", 1, None, 5), ("all time", "size", 1, "b", 5), ("all time", "size", 1, "a", 5), ("all time", "size", 3, "c", 1)],
        "category string, type string, placement int, full_name string, count long",
    )
    doc = lb.nest(boards).first()
    assert [p["full_name"] for p in doc["placements"]] == ["a", "b", None, "c"]
    w = lb.board_winners(boards).first()
    assert w["full_name"] == "a"


def test_boards_ignore_partitioning(spark, sf001):
    rows = plans.commit_rows(spark, sf001)
    a = spark_rows(lb.line_boards(rows))
    b = spark_rows(lb.line_boards(rows.repartition(7)))
    assert a == b


def test_empty_latest_board_gives_no_document_and_no_winner(spark, sf001):
    boards = plans.all_leaderboards(spark, sf001, latest_day="1999-01-01")
    assert boards.where(F.col("category") == "latest").count() == 0
    cat = plans.catalogue_winners(plans.catalogue_frame(spark), boards)
    latest = cat.where(F.col("category") == "latest").collect()
    assert latest and all(not r["has_winner"] and r["full_name"] is None for r in latest)


def test_top_k_uses_a_broadcast_of_the_kept_values(spark, sf001):
    plan = plans.commit_leaderboards(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
