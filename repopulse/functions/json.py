"""Strictly typed reads from VARIANT values.

Spark's variant casts are lenient: the JSON string "12" casts to the number 12.
Change feeds carry documents where a counter sometimes arrives as text, and such
a field must read as null while its siblings survive. These helpers test the
JSON type of the leaf first, so a value is returned only when the document
stored it with the expected type.

All helpers take a variant column and a JSON path (``$.a.b``; keys with special
characters use ``$.a["$oid"]``) and return a typed column. They are plain
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _path_literal(path: str) -> str:
    return path.replace("'", "\\'")


def keep_last_of_repeated_keys(df: DataFrame) -> None:
    """Have JSON parsed by the session of ``df`` take the last value of a repeated key."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_whole(text: Column) -> Column:
    """The text parsed as one JSON value, else null (invalid UTF-8, invalid JSON, text after it).

    The parser ignores what follows a value, so the text is parsed as the first of exactly
    two elements of an array, of which the second marks the end.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"~end~"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == "~end~") & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(F.is_valid_utf8(text) & whole, F.try_variant_get(pair, "$[0]", "variant"))


def leaf(v: Column, path: str) -> Column:
    """The variant found at ``path``; SQL null when the path is absent."""
    return F.variant_get(v, _path_literal(path), "variant")


def json_type(v: Column) -> Column:
    """Spark's name for the JSON type of a variant leaf (STRING, BIGINT, ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (an empty struct cast succeeds only then)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def get_string(v: Column, path: str) -> Column:
    x = leaf(v, path)
    return F.when(json_type(x) == "STRING", F.variant_get(x, "$", "string"))


def get_bigint(v: Column, path: str) -> Column:
    """An integer JSON number that fits 64 bits; null for text, fractions or overflow."""
    x = leaf(v, path)
    t = json_type(x)
    return F.when(t.isin(*_INTEGER_TYPES), F.variant_get(x, "$", "bigint")).when(
        t.startswith("DECIMAL(") & t.endswith(",0)"), F.try_variant_get(x, "$", "bigint")
    )


def get_boolean(v: Column, path: str) -> Column:
    x = leaf(v, path)
    return F.when(json_type(x) == "BOOLEAN", F.variant_get(x, "$", "boolean"))


def get_timestamp(v: Column, path: str) -> Column:
    """ISO-8601 text read as an instant; a UTC offset in the text is applied."""
    x = leaf(v, path)
    return F.when(json_type(x) == "STRING", F.try_variant_get(x, "$", "timestamp"))
