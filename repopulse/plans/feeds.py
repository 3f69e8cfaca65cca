"""Batch jobs over the change-event feeds: decoding, rejects and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import json as J
from repopulse.sources import changes
from repopulse.sources.tables import read_table

FEEDS = {"commits": "commit_feed", "repos": "repo_feed"}


def change_event_decode(spark: SparkSession, data_dir: str, feed: str = "commit_feed") -> DataFrame:
    """Header fields of every accepted change event of one feed, re-sent copies included."""
    decoded = changes.decode(read_table(spark, data_dir, feed))
    return decoded.select(
        "msg_partition", "msg_offset", "operation_type", "document_key", "resume_token", "copying_data", "has_document"
    )


def feed_rejects(spark: SparkSession, data_dir: str, feed: str = "commit_feed") -> DataFrame:
    """Messages of one feed that cannot be decoded, with the first reason that applies."""
    return changes.rejects(read_table(spark, data_dir, feed))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per feed and outcome: the change operation when accepted, the reason when rejected.

    ``documents`` counts distinct document keys for accepted outcomes and is null
    for rejects.
    """
    parts = []
    for feed, table in FEEDS.items():
        c = changes.classify(read_table(spark, data_dir, table))
        c = c.select(
            F.lit(feed).alias("feed"),
            F.col("reason"),
            F.coalesce(F.col("reason"), J.get_string(F.col("event"), "$.operationType"), F.lit("unknown")).alias(
                "outcome"
            ),
            J.get_string(F.col("event"), '$.documentKey._id["$oid"]').alias("document_key"),
        )
        parts.append(c)
    rows = parts[0].unionByName(parts[1])
    report = rows.groupBy("feed", "outcome").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("document_key").alias("_docs"),
        F.max(F.col("reason").isNotNull()).alias("_rejected"),
    )
    return report.select(
        "feed", "outcome", "messages", F.when(~F.col("_rejected"), F.col("_docs")).alias("documents")
    )


def repaired_commit_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit events, repairing envelopes whose payload was quoted but not escaped.

    Valid messages are never changed; a message that is not valid JSON is kept
    when its repaired text is accepted.
    """
    kept = changes.with_repairs(read_table(spark, data_dir, "commit_feed"))
    ev = F.col("event")
    return kept.select(
        "msg_partition",
        "msg_offset",
        "repaired",
        J.get_string(ev, '$.documentKey._id["$oid"]').alias("document_key"),
        J.get_string(ev, "$.fullDocument.sha").alias("sha"),
        J.get_timestamp(ev, "$.fullDocument.commit.committer.date").alias("commit_date"),
        J.get_bigint(ev, "$.fullDocument.stats.total").alias("total"),
    )
