"""The answer store and other tables written once per micro-batch.

Every write is keyed by ``(job, batch_id)`` and replaces only its own
partitions (dynamic partition overwrite), so a micro-batch that is retried
after a failure replaces its earlier rows instead of duplicating them, and the
rows of other batches are never touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from repopulse.operators import leaderboards as lb

STORE_KEYS = ["job", "batch_id"]


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; others are left as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The rows below ``path``, with the columns of ``schema``; none when nothing has been written yet."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).limit(0)  # the limit tells the optimizer, which drops joins with it


def save_answers(documents: DataFrame, store: str) -> None:
    """Store answer documents keyed by job and micro-batch (idempotent per batch)."""
    cols = [*STORE_KEYS, *lb.BOARD, "placements"]
    write_partitions(documents.select(*cols), store, STORE_KEYS)


ANSWER_SCHEMA = (
    "job string, batch_id bigint, category string, type string, "
    "placements array<struct<placement:int,full_name:string,count:bigint>>"
)


def read_answers(spark: SparkSession, store: str) -> DataFrame:
    """All stored answer documents with their job and batch id."""
    return read_written(spark, store, ANSWER_SCHEMA).select(*STORE_KEYS, *lb.BOARD, "placements")


def newest_winners(answers: DataFrame) -> DataFrame:
    """For each job and board, the winner in the job's newest batch that holds the board.

    Chosen per board rather than per batch, because a batch may lack a category, and per
    job, because every job numbers its own batches.
    """
    w = lb.winners(answers, STORE_KEYS)
    best = w.groupBy("job", *lb.BOARD).agg(F.max_by(F.struct("full_name", "count"), F.col("batch_id")).alias("_w"))
    return best.select("job", *lb.BOARD, "_w.full_name", "_w.count")
