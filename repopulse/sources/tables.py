"""Reading the landed tables and choosing where jobs write.

Tables are Parquet, one dataset per name under a data folder. Every job takes
the folder as an argument; nothing here names a fixed location.

Jobs that write (archives, answer stores, extracts, stream checkpoints) write
below the session's checkpoint directory (``spark.checkpoint.dir``), which a
cluster points at shared storage. Each run takes a fresh sub-folder so that
runs never clobber each other's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A collection dumped as one JSON document per line; a broken line is an error, not a lost row."""
    return spark.read.schema(schema).option("timeZone", "UTC").option("mode", "FAILFAST").json(path)


def topic_glob(data_dir: str, name: str) -> str:
    """A path pattern for a file stream source that matches the landed topic alone.

    The source takes a pattern, but not the path of a single file, hence the one-letter class.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory.

    Raises when none is configured: a machine-local fallback would lose data
    when an executor or the driver host goes away.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return d.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/repopulse/{job}/{uuid.uuid4().hex}"
