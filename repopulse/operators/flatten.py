"""Schemaless JSON: cut a topic at its end-of-feed marker, flatten objects, infer a schema.

Messages are parsed into VARIANT values, and objects are flattened one nesting
level at a time by casting them to ``map<string, variant>`` and exploding the
map: nested objects go round again, everything else is a leaf whose dotted path
joins the keys that lead to it. Arrays stay whole. The loop runs once per
nesting level of the deepest document, each level being an ordinary
distributed projection of the checkpointed level above it, so messages are
parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions import json as J

END_MARKER = "EOF"
LEAF_COLUMNS = ["msg_partition", "msg_offset", "path", "leaf"]

# JSON type names of leaves as reported in the schema.
JSON_TYPE_NAMES = ["array", "boolean", "null", "number", "string"]


def is_end_marker(v: Column) -> Column:
    """True when the message is the JSON string "EOF"."""
    return F.coalesce(J.get_string(v, "$") == F.lit(END_MARKER), F.lit(False))


def until_marker(messages: DataFrame) -> DataFrame:
    """Messages before the first end-of-feed marker of their partition (all when there is none).

    The marker offsets form one row per topic partition, a table bounded by the
    partition count, so it is broadcast to the messages.
    """
    J.keep_last_of_repeated_keys(messages)
    parsed = messages.withColumn("_v", J.parse_whole(F.col("value").cast("string")))
    markers = (
        parsed.where(is_end_marker(F.col("_v")))
        .groupBy("msg_partition")
        .agg(F.min("msg_offset").alias("_cut"))
        .withColumnRenamed("msg_partition", "_p")
    )
    joined = parsed.join(F.broadcast(markers), parsed["msg_partition"] == markers["_p"], "left")
    kept = joined.where(F.col("_cut").isNull() | (F.col("msg_offset") < F.col("_cut")))
    return kept.drop("_p", "_cut")


def flatten_objects(parsed: DataFrame, value_col: str = "_v") -> DataFrame:
    """Leaf rows ``msg_partition, msg_offset, path, leaf`` of every message that is a JSON object.

    Empty objects give no row; values that are not objects give none either.
    """
    as_map = F.try_variant_get(F.col(value_col), "$", "map<string,variant>")
    level = parsed.select(
        "msg_partition", "msg_offset", F.lit(None).cast("string").alias("_prefix"), as_map.alias("_m")
    ).where(F.col("_m").isNotNull())
    leaves = None
    while True:
        exploded = level.select(
            "msg_partition", "msg_offset", "_prefix", F.explode("_m").alias("_k", "_x")
        ).select(
            "msg_partition",
            "msg_offset",
            F.concat_ws(".", F.col("_prefix"), F.col("_k")).alias("path"),
            F.col("_x").alias("leaf"),
        )
        exploded = exploded.withColumn("_obj", J.is_object(F.col("leaf"))).checkpoint()
        done = exploded.where(~F.col("_obj")).select(*LEAF_COLUMNS)
        leaves = done if leaves is None else leaves.unionByName(done)
        nested = exploded.where(F.col("_obj"))
        if nested.isEmpty():
            break
        level = nested.select(
            "msg_partition",
            "msg_offset",
            F.col("path").alias("_prefix"),
            F.try_variant_get(F.col("leaf"), "$", "map<string,variant>").alias("_m"),
        )
    return leaves


def leaf_type(leaf: Column) -> Column:
    """The JSON type of a leaf: array, boolean, null, number or string."""
    t = J.json_type(leaf)
    return (
        F.when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t.isNotNull(), F.lit("number"))
    )


def infer_flat_schema(leaves: DataFrame) -> DataFrame:
    """One row per path: messages having it, JSON types seen, and a column type for it."""
    typed = leaves.select(
        "msg_partition",
        "msg_offset",
        "path",
        leaf_type(F.col("leaf")).alias("_t"),
        (J.get_bigint(F.col("leaf"), "$").isNotNull()).alias("_int"),
    )
    agg = typed.groupBy("path").agg(
        F.count_distinct("msg_partition", "msg_offset").alias("messages"),
        F.sort_array(F.collect_set("_t")).alias("json_types"),
        F.count(F.when(F.col("_t") != "null", 1)).alias("_non_null"),
        F.count(F.when(F.col("_t") == "boolean", 1)).alias("_bool"),
        F.count(F.when(F.col("_t") == "number", 1)).alias("_num"),
        F.count(F.when(F.col("_int"), 1)).alias("_ints"),
    )
    column_type = (
        F.when(F.col("_non_null") == 0, F.lit("string"))
        .when(F.col("_bool") == F.col("_non_null"), F.lit("boolean"))
        .when(F.col("_ints") == F.col("_non_null"), F.lit("bigint"))
        .when(F.col("_num") == F.col("_non_null"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return agg.select("path", "messages", "json_types", column_type.alias("column_type"))
