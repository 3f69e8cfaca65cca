"""Per-micro-batch leaderboards in batch form, the answer store, and winner history.

Stand-in micro-batches group each feed's messages by the UTC day of their
message time, numbered 0, 1, 2, ... in day order. Each batch is ranked on its
own, exactly as the streaming jobs publish them, so the history of published
answers can be rebuilt or checked from the landed topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.columns import LATEST_DAY, utc_date
from repopulse.operators import leaderboards as lb
from repopulse.sources import changes, store, topics
from repopulse.sources.tables import read_table, run_folder


def day_batches(messages: DataFrame) -> DataFrame:
    """Messages with ``batch_id``: the rank of their UTC message day among the feed's days.

    Days are numbered on the distinct days alone (one row per day), and that
    small table is broadcast back to the messages.
    """
    day = utc_date(F.col("msg_time"))
    with_day = messages.withColumn("_day", day)
    days = with_day.select("_day").distinct()
    numbered = days.withColumn("batch_id", (F.row_number().over(Window.orderBy("_day")) - 1).cast("bigint"))
    return with_day.join(F.broadcast(numbered), "_day").drop("_day")


def _batched_rows(spark: SparkSession, data_dir: str, latest_day: str) -> tuple[DataFrame, DataFrame]:
    """Flat commit and repository rows of both feeds with their category and stand-in micro-batch."""
    found = []
    for feed, columns, instant in [
        ("commit_feed", changes.commit_columns, "commit_date"), ("repo_feed", changes.repo_columns, "pushed_at"),
    ]:
        rows = changes.accepted_events(day_batches(read_table(spark, data_dir, feed)), [F.col("batch_id"), *columns(F.col("event"))])
        found.append(changes.with_category(rows, instant, latest_day))
    return found[0], found[1]


def _batch_boards(commits: DataFrame, repos: DataFrame) -> DataFrame:
    c = lb.line_boards(commits, ["batch_id"]).withColumn("job", F.lit("commits"))
    r = lb.repo_boards(repos, ["batch_id"]).withColumn("job", F.lit("repos"))
    return c.unionByName(r).select("job", "batch_id", *lb.BOARD_COLUMNS)


def per_batch_leaderboards(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """Every stand-in micro-batch of both feeds ranked on its own."""
    return _batch_boards(*_batched_rows(spark, data_dir, latest_day))


def answer_store_save(
    spark: SparkSession, data_dir: str, path: str | None = None, latest_day: str = LATEST_DAY
) -> DataFrame:
    """Store the answer documents of every stand-in micro-batch, keyed by job and batch.

    The newest batch of each job is then written a second time, as a retried
    batch would be; the store still holds one document per board and batch.
    """
    path = path or run_folder(spark, "answer_store")
    boards = per_batch_leaderboards(spark, data_dir, latest_day).persist()
    try:
        docs = lb.nest(boards, store.STORE_KEYS)
        store.save_answers(docs, path)
        newest = boards.groupBy("job").agg(F.max("batch_id").alias("batch_id"))
        retried = lb.nest(boards.join(F.broadcast(newest), ["job", "batch_id"]), store.STORE_KEYS)
        store.save_answers(retried, path)
    finally:
        boards.unpersist()
    return store.read_answers(spark, path)


def answers_topic_publish(
    spark: SparkSession, data_dir: str, topic: str | None = None, latest_day: str = LATEST_DAY
) -> DataFrame:
    """Publish the answer documents of every stand-in micro-batch on one topic, and read them back.

    A document is one keyless JSON message; equal documents of several batches stay apart.
    """
    topic = topic or run_folder(spark, "answers_topic")
    docs = lb.nest(per_batch_leaderboards(spark, data_dir, latest_day), store.STORE_KEYS)
    topics.write_messages(topics.answer_messages(docs), topic)
    return topics.read_answer_messages(spark, topic)


def winner_history(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """For each board: its winner in the newest and the oldest batch, and over the whole archive.

    Both feeds are decoded once, into rows that are kept below the checkpoint folder.
    """
    commits, repos = (
        rows.select("batch_id", "category", "full_name", *fields).checkpoint()
        for rows, fields in zip(_batched_rows(spark, data_dir, latest_day), [lb.COMMIT_TYPES, ["language", *lb.REPO_COUNTER_TYPES]])
    )
    per_batch = lb.board_winners(_batch_boards(commits, repos), ["batch_id"])
    item = F.struct("full_name", "count")
    hist = per_batch.groupBy(*lb.BOARD).agg(
        F.max("batch_id").alias("newest_batch"),
        F.max_by(item, F.col("batch_id")).alias("_new"),
        F.min("batch_id").alias("oldest_batch"),
        F.min_by(item, F.col("batch_id")).alias("_old"),
    )
    archive = lb.board_winners(lb.line_boards(commits).unionByName(lb.repo_boards(repos))).select(
        *lb.BOARD, F.col("full_name").alias("archive_full_name"), F.col("count").alias("archive_count")
    )
    out = hist.join(archive, lb.BOARD, "left")
    return out.select(
        *lb.BOARD,
        "newest_batch",
        F.col("_new.full_name").alias("newest_full_name"),
        F.col("_new.count").alias("newest_count"),
        "oldest_batch",
        F.col("_old.full_name").alias("oldest_full_name"),
        F.col("_old.count").alias("oldest_count"),
        "archive_full_name",
        "archive_count",
    )
