"""Filling gaps that broken messages left in the commit archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.columns import repo_name_from_url
from repopulse.sources import changes, store

REPAIRED, DUMP = "repaired", "dump"


def _from(origin: str, *key: str) -> Column:
    return F.concat_ws(" ", F.lit(origin), *key).alias("recovered_from")


def lost_commits(messages: DataFrame, dump: DataFrame) -> DataFrame:
    """Archive rows that broken messages kept out, with ``recovered_from``: an origin and what it read.

    A message that can be repaired gives one row. A dumped document gives one if no message that
    is accepted or repaired carries a version of it.
    """
    event = F.col("event")
    row = F.when(F.col("repaired"), F.struct(*changes.commit_columns(event)))
    read = changes.with_repairs(messages).select(*changes.MESSAGE_KEY, *changes.header_columns(event), row.alias("row"))
    read = read.select(*changes.MESSAGE_KEY, F.when(F.col("has_document"), F.col("document_key")).alias("document_key"), "row").checkpoint()
    repaired = read.where("row IS NOT NULL").select("row.*", _from(REPAIRED, *changes.MESSAGE_KEY))

    documents = dump.select(
        F.col("_id.`$oid`").alias("document_key"), F.col("commit.committer.date").alias("commit_date"), "html_url",
        "stats.total", "stats.additions", "stats.deletions", repo_name_from_url(F.col("html_url")).alias("full_name"),
    )
    missing = documents.join(read.select("document_key"), "document_key", "left_anti")
    return repaired.unionByName(missing.select(*changes.COMMIT_FIELDS, _from(DUMP, "document_key")))


def backfill_archive(lost: DataFrame, archive: str) -> None:
    """Append the rows of :func:`lost_commits` to the archive at path ``archive``.

    Each row says what it was recovered from, and rows that are there already are left out. So a
    run that is repeated or stopped anywhere adds nothing twice. Each run writes a batch of its
    own; these count down from -1, as micro-batches count up from 0.
    """
    there = store.read_written(lost.sparkSession, archive, "recovered_from string, batch_id bigint").where("batch_id < 0")
    batch = (there.agg(F.min("batch_id")).first()[0] or 0) - 1
    lost.join(there, "recovered_from", "left_anti").write.mode("append").parquet(f"{archive}/batch_id={batch}")


def read_with_origin(spark: SparkSession, archive: str) -> DataFrame:
    """The archive's rows with ``origin``: feed, repaired or dump."""
    rows = store.read_written(spark, archive, f"{changes.COMMIT_SCHEMA}, recovered_from string")
    origin = F.coalesce(F.substring_index("recovered_from", " ", 1), F.lit("feed"))
    return rows.select(*changes.COMMIT_FIELDS, origin.alias("origin"))
