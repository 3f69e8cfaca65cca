"""Decode enveloped change events from a topic.

A topic message is a JSON envelope ``{"schema": ..., "payload": P}`` where P is
either the change event as JSON text or, from some producers, the event object
inline. The event carries ``_id``, ``operationType``, ``documentKey`` and, for
inserts, replaces and updates, the whole ``fullDocument``.

Each message is parsed once into a VARIANT envelope and, for text payloads,
once more into a VARIANT event. Everything downstream reads typed leaves from
the variant (see :mod:`repopulse.functions.json`), so a malformed field is
null while its siblings survive, and no Python runs on the executors.

Messages that cannot be decoded are not silently dropped: :func:`classify`
gives each one a ``reason`` and :func:`rejects` keeps them with the raw bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions import json as J
from repopulse.functions.columns import day_category, repo_name_from_url

# Reasons a message is rejected, in the order they are tested.
NULL_VALUE = "null_value"
INVALID_JSON = "invalid_json"
NO_PAYLOAD = "no_payload"
NULL_PAYLOAD = "null_payload"
BAD_PAYLOAD = "bad_payload"

MESSAGE_KEY = ["msg_partition", "msg_offset"]


def _parse_object(text: Column) -> Column:
    """The text parsed as a JSON object, else null (see :func:`repopulse.functions.json.parse_whole`)."""
    v = J.parse_whole(text)
    return F.when(J.is_object(v), v)


def classify(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason`` (null when accepted) and ``event`` (the event as VARIANT).

    A message is accepted when its value is UTF-8 JSON text of an object with
    key ``payload`` whose value is a JSON object, or a string that parses as one.
    Of a repeated key the last value counts.
    """
    J.keep_last_of_repeated_keys(messages)
    text = F.col(value_col).cast("string")
    env = messages.withColumn("_envelope", _parse_object(text))
    env = env.withColumn("_payload", J.leaf(F.col("_envelope"), "$.payload"))
    payload = F.col("_payload")
    # The text comes first and in a column of its own: in a branch, Spark would parse it anew at each use.
    env = env.withColumn("_payload_text", F.when(J.json_type(payload) == "STRING", F.variant_get(payload, "$", "string")))
    env = env.withColumn("event", F.coalesce(_parse_object(F.col("_payload_text")), F.when(J.is_object(payload), payload)))
    reason = (
        F.when(F.col(value_col).isNull(), F.lit(NULL_VALUE))
        .when(F.col("_envelope").isNull(), F.lit(INVALID_JSON))
        .when(payload.isNull(), F.lit(NO_PAYLOAD))
        .when(F.is_variant_null(payload), F.lit(NULL_PAYLOAD))
        .when(F.col("event").isNull(), F.lit(BAD_PAYLOAD))
    )
    return env.withColumn("reason", reason).drop("_envelope", "_payload", "_payload_text")


def header_columns(event: Column) -> list[Column]:
    """The change-event header fields that every consumer needs."""
    return [
        J.get_string(event, "$.operationType").alias("operation_type"),
        J.get_string(event, '$.documentKey._id["$oid"]').alias("document_key"),
        J.get_string(event, "$._id._data").alias("resume_token"),
        J.get_boolean(event, "$._id.copyingData").alias("copying_data"),
        J.is_object(J.leaf(event, "$.fullDocument")).alias("has_document"),
    ]


def keep_rows(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """Rows where ``condition`` holds, projected to ``columns``.

    Written as an explode of a zero-or-one element array rather than a filter:
    the optimizer pushes a filter below the projection that parses the message
    and would copy the parse into the predicate, parsing every message twice.
    A generator is a barrier, so each message is parsed exactly once.
    """
    row = F.struct(*columns)
    picked = df.select(F.explode(F.when(condition, F.array(row)).otherwise(F.array())).alias("_row"))
    return picked.select("_row.*")


def decode(messages: DataFrame) -> DataFrame:
    """Accepted messages with their header fields and the event variant.

    One row per accepted message, re-sent copies included; message coordinates
    are kept so that the same event can be recognised again downstream.
    """
    c = classify(messages)
    cols = [F.col(k) for k in MESSAGE_KEY] + [F.col("msg_time"), *header_columns(F.col("event")), F.col("event")]
    return keep_rows(c, F.col("reason").isNull(), cols)


def accepted_events(messages: DataFrame, columns: list[Column]) -> DataFrame:
    """``columns`` (expressions over ``event`` and the message) of every accepted message."""
    return keep_rows(classify(messages), F.col("reason").isNull(), columns)


def rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, each with its reason and its raw value."""
    c = classify(messages)
    cols = [F.col(k) for k in MESSAGE_KEY] + [F.col("reason"), F.col("value")]
    return keep_rows(c, F.col("reason").isNotNull(), cols)


def repair_envelope(text: Column) -> Column:
    """Undo a payload that was quoted but not escaped.

    The first '"payload": "{' becomes '"payload": {' and the last double quote
    of the text is removed, which turns the payload into an inline object.
    Text without the marker is returned unchanged apart from the last quote.
    """
    first = F.regexp_replace(text, r'(?s)^(.*?)"payload": "\{', '$1"payload": {')
    return F.regexp_replace(first, r'(?s)"([^"]*)$', "$1")


def with_repairs(messages: DataFrame) -> DataFrame:
    """Message coordinates, ``repaired`` and ``event`` of accepted messages and of those that a repair makes acceptable.

    Valid messages are never changed; only those that are not valid JSON are repaired.
    """
    parsed = classify(messages)
    coordinates = [F.col(k) for k in MESSAGE_KEY]
    first = keep_rows(parsed, F.lit(True), [*coordinates, F.col("value"), F.col("reason").alias("_reason"), F.col("event").alias("_event")])
    broken = F.when(F.col("_reason") == INVALID_JSON, repair_envelope(F.col("value").cast("string")))
    second = classify(first.withColumn("_fixed", broken), "_fixed")
    accepted = F.col("_reason").isNull() | F.col("reason").isNull()
    repaired = F.col("_reason").isNotNull().alias("repaired")
    return keep_rows(second, accepted, [*coordinates, repaired, F.coalesce("_event", "event").alias("event")])


# --- Flat projections -------------------------------------------------------------------------

COMMIT_SCHEMA = "commit_date timestamp, html_url string, total bigint, additions bigint, deletions bigint, full_name string"
REPO_SCHEMA = (
    "id bigint, full_name string, description string, size bigint, watchers_count bigint, forks_count bigint, "
    "open_issues_count bigint, pushed_at timestamp, updated_at timestamp, language string"
)
COMMIT_FIELDS = [field.split()[0] for field in COMMIT_SCHEMA.split(",")]
REPO_FIELDS = [field.split()[0] for field in REPO_SCHEMA.split(",")]


def commit_columns(event: Column, prefix: str = "$.fullDocument") -> list[Column]:
    """The flat commit row of a commit document: the committer's date, link, line stats, repository."""
    html_url = J.get_string(event, f"{prefix}.html_url")
    return [
        J.get_timestamp(event, f"{prefix}.commit.committer.date").alias("commit_date"),
        html_url.alias("html_url"),
        J.get_bigint(event, f"{prefix}.stats.total").alias("total"),
        J.get_bigint(event, f"{prefix}.stats.additions").alias("additions"),
        J.get_bigint(event, f"{prefix}.stats.deletions").alias("deletions"),
        repo_name_from_url(html_url).alias("full_name"),
    ]


def repo_columns(event: Column, prefix: str = "$.fullDocument") -> list[Column]:
    """The flat repository row of a repository document, text kept exactly."""
    return [
        J.get_bigint(event, f"{prefix}.id").alias("id"),
        J.get_string(event, f"{prefix}.full_name").alias("full_name"),
        J.get_string(event, f"{prefix}.description").alias("description"),
        J.get_bigint(event, f"{prefix}.size").alias("size"),
        J.get_bigint(event, f"{prefix}.watchers_count").alias("watchers_count"),
        J.get_bigint(event, f"{prefix}.forks_count").alias("forks_count"),
        J.get_bigint(event, f"{prefix}.open_issues_count").alias("open_issues_count"),
        J.get_timestamp(event, f"{prefix}.pushed_at").alias("pushed_at"),
        J.get_timestamp(event, f"{prefix}.updated_at").alias("updated_at"),
        J.get_string(event, f"{prefix}.language").alias("language"),
    ]


def flat_commits(messages: DataFrame) -> DataFrame:
    """Archive rows of a commit feed: one per accepted message (all null without a document)."""
    return accepted_events(messages, commit_columns(F.col("event")))


def flat_repos(messages: DataFrame) -> DataFrame:
    """Archive rows of a repository feed: one per accepted message, every update included."""
    return accepted_events(messages, repo_columns(F.col("event")))


def with_category(df: DataFrame, ts_col: str, latest_day: str) -> DataFrame:
    return df.withColumn("category", day_category(F.col(ts_col), latest_day))
