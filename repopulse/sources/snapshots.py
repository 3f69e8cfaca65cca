"""Snapshot copies: every document of a collection as an enveloped insert change event.

This is what a change-capture connector publishes when it first copies an
existing collection to a topic, so a decoder can be fed from a dump exactly as
from the live feed. Null fields are left out and instants are written as
ISO-8601 UTC text with microseconds, so decoding the ``fullDocument`` with the
collection's schema returns the documents unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.columns import JSON_OPTIONS


def encode_snapshot(collection: DataFrame) -> DataFrame:
    """``document_key`` and the UTF-8 envelope ``value`` of each document."""
    key = F.col("_id.`$oid`")
    oid = F.struct(key.alias("$oid"))
    document = F.struct(*[F.col(f"`{c}`") for c in collection.columns])
    event = F.struct(
        F.struct(oid.alias("_id"), F.lit(True).alias("copyingData")).alias("_id"),
        F.lit("insert").alias("operationType"),
        F.struct(oid.alias("_id")).alias("documentKey"),
        document.alias("fullDocument"),
    )
    envelope = F.struct(
        F.struct(F.lit("string").alias("type"), F.lit(False).alias("optional")).alias("schema"),
        F.to_json(event, JSON_OPTIONS).alias("payload"),
    )
    return collection.select(key.alias("document_key"), F.encode(F.to_json(envelope), "UTF-8").alias("value"))


def decode_snapshot_documents(messages: DataFrame, schema) -> DataFrame:
    """The ``fullDocument`` of snapshot messages read back with a collection schema."""
    payload = F.get_json_object(F.col("value").cast("string"), "$.payload")
    doc = F.get_json_object(payload, "$.fullDocument")
    return messages.select(F.from_json(doc, schema, {"timeZone": "UTC"}).alias("d")).select("d.*")
