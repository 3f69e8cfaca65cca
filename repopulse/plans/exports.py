"""Jobs that publish messages: snapshot copies, history and warehouse exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.plans.leaderboards import commit_rows
from repopulse.sources import changes, snapshots, topics
from repopulse.sources.tables import read_table, run_folder


def snapshot_change_feed(
    spark: SparkSession, data_dir: str, collection: str = "commit_dump", topic: str | None = None
) -> DataFrame:
    """Every dumped document as an enveloped insert event, appended to a snapshot topic.

    The topic is keyless. Returns each message with its ``document_key``.
    """
    messages = snapshots.encode_snapshot(read_table(spark, data_dir, collection))
    topics.write_messages(messages, topic or run_folder(spark, "snapshot_topic"))
    return messages.select("document_key", "value")


def history_messages(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """The commit archive rows as JSON messages, appended to the history topic."""
    archive = commit_rows(spark, data_dir).select(*changes.COMMIT_FIELDS)
    messages = topics.history_messages_of(archive, changes.COMMIT_FIELDS)
    topic = topic or run_folder(spark, "history_topic")
    topics.write_messages(messages, topic)
    return spark.read.parquet(topic)


def warehouse_export(spark: SparkSession, data_dir: str, limit: int = 50_000, topic: str | None = None) -> DataFrame:
    """Up to ``limit`` warehouse repository rows as key=value messages on the export topic."""
    messages = topics.export_rows(read_table(spark, data_dir, "sample_repos"), limit)
    topic = topic or run_folder(spark, "export_topic")
    topics.write_messages(messages, topic)
    return spark.read.parquet(topic)
