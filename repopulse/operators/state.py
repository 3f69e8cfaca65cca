"""Current-state tables from change events.

A document's events are ordered: snapshot copies first, then the other
changes by resume token (text order, which follows the order the changes
happened), remaining ties going to the later message coordinates. Identical
re-sent events are harmless because picking the last one is idempotent.
The state is the last event: nothing after a delete, otherwise its document.

The merge is one hash aggregate keyed by document: partial aggregation runs
before the shuffle, so a document with very many events costs one row per
task, and the same function merges a new batch into an existing table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repopulse.sources import changes

ORDER_FIELDS = ["_later", "resume_token", "msg_partition", "msg_offset"]


def event_order(copying_data: Column, resume_token: Column, partition: Column, offset: Column) -> Column:
    """Sort key of an event within its document (larger is later)."""
    return F.struct(
        (~F.coalesce(copying_data, F.lit(False))).alias("_later"),
        resume_token.alias("resume_token"),
        partition.alias("msg_partition"),
        offset.alias("msg_offset"),
    )


def state_events(decoded: DataFrame, fields: Sequence[Column]) -> DataFrame:
    """Events that can set a state: keyed, and either deletes or carrying a document.

    Returns ``document_key, _order, operation_type`` and the flat ``fields``.
    """
    relevant = decoded.where(
        F.col("document_key").isNotNull() & (F.col("has_document") | (F.col("operation_type") == "delete"))
    )
    return relevant.select(
        "document_key",
        event_order(F.col("copying_data"), F.col("resume_token"), F.col("msg_partition"), F.col("msg_offset")).alias(
            "_order"
        ),
        "operation_type",
        *fields,
    )


def feed_state_events(messages: DataFrame, columns: Callable[[Column], list[Column]]) -> DataFrame:
    """State events of a feed's messages, with the flat ``columns`` of their documents."""
    fields = columns(F.col("event"))
    cols = [F.col(k) for k in changes.MESSAGE_KEY] + changes.header_columns(F.col("event")) + fields
    decoded = changes.accepted_events(messages, cols)
    return state_events(decoded, [F.col(c) for c in decoded.columns[-len(fields) :]])


def event_schema(fields: str) -> StructType:
    """The schema of state events with the flat ``fields``."""
    order = "_later: boolean, resume_token: string, msg_partition: int, msg_offset: bigint"
    return StructType.fromDDL(f"document_key string, _order struct<{order}>, operation_type string, {fields}")


def last_events(events: DataFrame) -> DataFrame:
    """The last event of each document (deletes included), with its order key."""
    value_cols = [c for c in events.columns if c not in ("document_key", "_order")]
    last = events.groupBy("document_key").agg(
        F.max_by(F.struct(*value_cols), F.col("_order")).alias("_v"), F.max("_order").alias("_order")
    )
    return last.select("document_key", "_order", "_v.*")


def live_state(last: DataFrame) -> DataFrame:
    """Documents whose last event is not a delete, with ``last_operation``."""
    live = last.where(~F.col("operation_type").eqNullSafe(F.lit("delete")))
    return live.drop("_order").withColumnRenamed("operation_type", "last_operation")
