"""A streamed archive kept by day: its many small files are merged into one partition for each day.

The archive's rows have a ``batch_id``, and its streaming job writes one batch after another.
A compaction reads only batches that came since the last one, and writes only those days anew that
they add to. A purge writes only the days that lose rows. All other days stay where they are.

Each run makes a new version: a list of the folders that hold its days. The list is published
when all is written, so readers find the old version or the new one, and a run that stops
anywhere can be repeated. Let one run end before the next begins. Folders that no newer version
lists are kept for readers of older ones until a retention job of yours deletes them.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from repopulse.functions.columns import utc_date
from repopulse.sources.store import read_written


class Version(NamedTuple):
    number: int = -1
    days: str = ""  #: name of the list of days
    least: int = 0  #: first and last batch in it; none if the last is less
    most: int = -1
    purge: str = ""  #: name of the last purge's report


VERSION_SCHEMA = "number bigint, days string, least bigint, most bigint, purge string"
DAYS_SCHEMA = "day string, run string"
REPORT_SCHEMA = "full_name string, rows_removed bigint"
#: Name that Spark gives the partition of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _newest(spark: SparkSession, root: str) -> Version:
    row = read_written(spark, f"{root}/published", VERSION_SCHEMA).orderBy(F.desc("number")).first()
    return Version(*row) if row else Version()


def _listed(spark: SparkSession, root: str, version: Version) -> dict[str, str]:
    """The run that wrote each day of a version."""
    return {row["day"]: row["run"] for row in read_written(spark, f"{root}/lists/{version.days}", DAYS_SCHEMA).collect()} if version.days else {}


def _names(rows: DataFrame) -> set[str]:
    """Names of the partitions of the days in ``rows``."""
    return {row[0] for row in rows.select(F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY))).distinct().collect()}


def _read_days(spark: SparkSession, root: str, schema: StructType, days: dict[str, str]) -> DataFrame:
    schema = StructType([*schema]).add("day", DateType())
    if not days:
        return spark.createDataFrame([], schema)
    folders = [f"{root}/days/run={run}/day={day}" for day, run in days.items()]
    return spark.read.option("basePath", f"{root}/days").schema(schema).parquet(*folders).select(*schema.names)


def _write_days(rows: DataFrame, root: str, names: set[str]) -> dict[str, str]:
    """Write the days of ``rows``, called ``names``, as one file each. Spark splits days that are too large for a task."""
    run = f"r{uuid.uuid4().hex}"
    rows.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{root}/days/run={run}")
    return dict.fromkeys(names, run)


def _publish(spark: SparkSession, root: str, version: Version, days: dict[str, str]) -> None:
    version = version._replace(number=version.number + 1, days=uuid.uuid4().hex)
    spark.createDataFrame(list(days.items()), DAYS_SCHEMA).coalesce(1).write.parquet(f"{root}/lists/{version.days}")
    spark.createDataFrame([version], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/published")


def compact_archive(archive: DataFrame, root: str, instant: str = "commit_date") -> None:
    """Add the new batches of ``archive`` to the days below ``root``, by the UTC day of ``instant``.

    New are batches above and below those of earlier runs: a stream counts up, and backfills count
    down from -1. ``archive`` must hold finished batches only, so leave out the one that a running
    stream is writing. Without new batches nothing is written.
    """
    spark = archive.sparkSession
    version = _newest(spark, root)
    new = archive.where(~F.col("batch_id").between(version.least, version.most))
    least, most = new.agg(F.min("batch_id"), F.max("batch_id")).first()
    if least is None:
        return
    if version.least <= version.most:
        least, most = min(least, version.least), max(most, version.most)
    new = new.drop("batch_id").withColumn("day", utc_date(F.col(instant)))
    days = _listed(spark, root, version)
    names = _names(new)
    changed = {day: days[day] for day in names if day in days}
    before = _read_days(spark, root, new.drop("day").schema, changed)
    _publish(spark, root, version._replace(least=least, most=most), days | _write_days(before.unionByName(new), root, names))


def read_compacted(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest version: the columns of ``schema``, and ``day``."""
    return _read_days(spark, root, StructType.fromDDL(schema), _listed(spark, root, _newest(spark, root)))


def purge_archive(gone: DataFrame, root: str, schema: str) -> None:
    """Take the repositories named in ``gone`` out of the days below ``root``, and report what each lost.

    ``gone`` has ``full_name``, each once; names are compared exactly, and rows without a name
    stay. Later compactions don't bring the rows back. They are still in older versions, and in the
    archive that was compacted, until these are deleted.
    """
    spark, gone = gone.sparkSession, gone.checkpoint()
    version = _newest(spark, root)
    days = _listed(spark, root, version)
    lost = read_compacted(spark, root, schema).join(gone, "full_name", "left_semi").groupBy("full_name", "day").count().checkpoint()
    changed = {day: days.pop(day) for day in _names(lost)}
    if changed:
        kept = _read_days(spark, root, StructType.fromDDL(schema), changed).join(gone, "full_name", "left_anti")
        days |= _write_days(kept, root, _names(kept))
    report = uuid.uuid4().hex
    removed = lost.groupBy("full_name").agg(F.sum("count").alias("rows_removed"))
    gone.join(removed, "full_name", "left").select("full_name", F.coalesce("rows_removed", F.lit(0)).alias("rows_removed")).write.parquet(f"{root}/purges/{report}")
    _publish(spark, root, version._replace(purge=report), days)


def read_purge_report(spark: SparkSession, root: str) -> DataFrame:
    """``full_name`` and ``rows_removed`` of the last purge."""
    return read_written(spark, f"{root}/purges/{_newest(spark, root).purge}", REPORT_SCHEMA)
