"""Topics: message streams read and written as DataFrames with a ``value`` column.

On a cluster a topic is a Kafka topic (``format="kafka"`` with the usual
``kafka.bootstrap.servers`` and ``subscribe``/``topic`` options). Where no
broker is available a topic is a folder of Parquet files holding
``msg_partition, msg_offset, msg_time, value`` rows, which the file stream
source follows like a log. The transport is a choice of format and options;
the jobs do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType, TimestampType

from repopulse.functions.columns import json_message, key_value_message
from repopulse.operators.leaderboards import ANSWER_SCHEMA
from repopulse.sources.store import read_written

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_time", TimestampType()),
        StructField("value", BinaryType()),
    ]
)


#: What a micro-batch takes at most, so that a first run does not read a whole backlog at once.
BATCH_LIMITS = {"kafka": {"maxOffsetsPerTrigger": "5000000"}, "parquet": {"maxFilesPerTrigger": "256"}}


def read_topic_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """A topic as a stream from its earliest message, in micro-batches within ``BATCH_LIMITS``.

    ``options`` may set other limits. With ``fmt="kafka"`` the Kafka columns are renamed to
    the message layout.
    """
    options = BATCH_LIMITS.get(fmt, {}) | options
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**options).load()
        return raw.select(
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_time"),
            F.col("value"),
        )
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**options).format(fmt).load(path)


def write_messages(messages: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Append keyless messages (a ``value`` column) to a topic."""
    out = messages.select("value")
    if fmt == "kafka":
        out.write.format("kafka").options(**options).save()
    else:
        out.write.mode("append").format(fmt).save(path)


def publish_batch(messages: DataFrame, batch_id: int, path: str, fmt: str = "parquet", **options) -> None:
    """Append the keyless messages of one micro-batch to a topic.

    In a folder a retried micro-batch replaces its own messages. A Kafka topic may then
    hold them twice, as its writer promises delivery at least once.
    """
    if fmt == "kafka":
        write_messages(messages, path, fmt, **options)
    else:
        messages.select("value").write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """All messages (``value``) that micro-batches have published to a folder."""
    return spark.read.schema("value binary").parquet(path).select("value")


def history_messages_of(archive: DataFrame, columns: list[str]) -> DataFrame:
    """One JSON message per archive row; null fields left out, instants as ISO-8601 UTC."""
    return archive.select(json_message(*columns).alias("value"))


def answer_messages(documents: DataFrame) -> DataFrame:
    """One JSON message per answer document."""
    return documents.select(json_message("category", "type", "placements").alias("value"))


def read_answer_messages(spark: SparkSession, path: str) -> DataFrame:
    """The answer documents published to a folder."""
    document = F.from_json(F.col("value").cast("string"), ANSWER_SCHEMA)
    return read_published(spark, path).select(document.alias("d")).select("d.*")


def publish_missing(messages: DataFrame, path: str) -> None:
    """Append those keyless messages that the topic lacks, so that a repeated run adds nothing.

    Equal messages among ``messages`` are all published in the first run. Messages are compared
    by their digests.
    """
    digest = F.sha2("value", 256).alias("digest")
    there = read_written(messages.sparkSession, path, "value binary").select(digest)
    write_messages(messages.select("value", digest).join(there, "digest", "left_anti"), path)


def export_rows(table: DataFrame, limit: int = 50_000) -> DataFrame:
    """Up to ``limit`` warehouse rows rendered as 'repo_name=..., watch_count=...' messages."""
    return table.limit(limit).select(key_value_message(F.col("repo_name"), F.col("watch_count")).alias("value"))
