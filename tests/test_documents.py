"""Nested field removal and sorted extracts."""

import pytest
from pyspark.sql import functions as F

from repopulse.operators import documents


def test_drop_paths_ignores_missing_paths_and_keeps_nulls(spark):
    df = spark.createDataFrame([((1, 2), 3), (None, 4)], "a struct<x:int,y:int>, b int")
    out = documents.drop_paths(df, ["a.x", "a.nope", "z.y"])
    assert out.schema.simpleString() == "struct<a:struct<y:int>,b:int>"
    assert [tuple(r) for r in out.collect()] == [((2,), 3), (None, 4)]


def test_drop_paths_removes_an_emptied_struct(spark):
    df = spark.createDataFrame([((1,), 3)], "a struct<x:int>, b int")
    assert documents.drop_paths(df, ["a.x"]).columns == ["b"]


def test_sorted_extract_puts_nulls_first(spark):
    df = spark.createDataFrame([(3, "c"), (None, "n"), (1, "a"), (2, "b")], "k int, v string").withColumn(
        "_id", F.struct(F.col("v").alias("$oid"))
    )
    got = [(r["position"], r["k"]) for r in documents.sorted_extract(df, "k", 2).collect()]
    assert got == [(1, None), (2, 1)]
    with pytest.raises(ValueError):
        documents.sorted_extract(df, "nope", 2)
