"""Jobs over the files that dumped commits change."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.columns import repo_name_from_url, utc_date
from repopulse.operators.pairs import pairs_together
from repopulse.sources.tables import read_table

#: Words in a commit message that tell a bug fix.
FIX_WORDS = ("fix", "fixes", "fixed", "bug", "bugs")


def changed_files(dump: DataFrame) -> DataFrame:
    """One row for each document and each file name in it: ``document_key, full_name, commit_date, message, filename``."""
    return dump.select(
        F.col("_id.`$oid`").alias("document_key"),
        repo_name_from_url(F.col("html_url")).alias("full_name"),
        F.col("commit.committer.date").alias("commit_date"),
        F.col("commit.message").alias("message"),
        F.explode(F.array_distinct("files.filename")).alias("filename"),
    ).where("full_name IS NOT NULL AND filename IS NOT NULL")


def has_word(text: str, words: tuple[str, ...]) -> Column:
    """Whether a text holds one of the words in any case, not within a longer ASCII word."""
    return F.col(text).rlike(rf"(?i)(?<![A-Za-z0-9_])({'|'.join(map(re.escape, words))})(?![A-Za-z0-9_])")


def fix_origins(spark: SparkSession, data_dir: str, fix_words: tuple[str, ...] = FIX_WORDS) -> DataFrame:
    """For each bug fix and each file that it changes, the commit that last changed the file before.

    A file's changes are looked through day by day, with the last change of the day before beside
    them, so that a file that most commits change is no burden for one task.
    """
    changes = changed_files(read_table(spark, data_dir, "commit_dump")).where("commit_date IS NOT NULL")
    changes = changes.select(
        "document_key", "full_name", "filename", "commit_date", utc_date(F.col("commit_date")).alias("day"),
        F.coalesce(has_word("message", fix_words), F.lit(False)).alias("is_fix"),
    )
    change = F.struct("commit_date", "document_key")
    file, file_day = ["full_name", "filename"], ["full_name", "filename", "day"]
    days = changes.groupBy(*file_day).agg(F.max(change).alias("last"), F.max("is_fix").alias("has_fix"))
    before = days.withColumn("before", F.lag("last").over(Window.partitionBy(*file).orderBy("day"))).where("has_fix").select(*file_day, "before")
    earlier = Window.partitionBy(*file_day).orderBy(F.unix_micros("commit_date")).rangeBetween(Window.unboundedPreceding, -1)
    fixes = changes.withColumn("same_day", F.max(change).over(earlier)).where("is_fix").join(before, file_day)
    return fixes.withColumn("suspect", F.coalesce("same_day", "before")).where("suspect IS NOT NULL").select(
        F.col("document_key").alias("fix_key"), "full_name", "filename",
        F.col("suspect.document_key").alias("suspect_key"), F.col("suspect.commit_date").alias("suspect_date"),
    )


def file_co_changes(spark: SparkSession, data_dir: str, least: int = 2) -> DataFrame:
    """Files of a repository that ``least`` commits or more changed together, and how many changed each."""
    changes = changed_files(read_table(spark, data_dir, "commit_dump"))
    pairs = pairs_together(changes.select(F.col("full_name").alias("scope"), F.col("document_key").alias("set_id"), F.col("filename").alias("item")), least)
    return pairs.toDF("full_name", "file_a", "file_b", "commits", "commits_a", "commits_b")


# --- Reference SQL (DuckDB, tables registered as views under their names) --------------------

_CHANGES_SQL = """
WITH c AS (
  SELECT DISTINCT _id."$oid" AS k, nullif(regexp_extract(html_url, '^.*?://[^/]*/(.*)/commit/', 1), '') AS repo,
         commit.committer.date AS d, commit.message AS m, unnest(files).filename AS f
  FROM commit_dump)"""

FILE_CO_CHANGES_SQL = f"""{_CHANGES_SQL},
o AS (SELECT k, repo, f, count(*) OVER (PARTITION BY repo, f) AS n FROM c WHERE repo IS NOT NULL AND f IS NOT NULL)
SELECT a.repo, a.f, b.f, count(*), any_value(a.n), any_value(b.n)
FROM o AS a JOIN o AS b ON a.k = b.k AND a.f < b.f
GROUP BY a.repo, a.f, b.f HAVING count(*) > 1
"""

FIX_ORIGINS_SQL = rf"""{_CHANGES_SQL},
o AS (SELECT * FROM c WHERE repo IS NOT NULL AND d IS NOT NULL AND f IS NOT NULL)
SELECT x.k, x.repo, x.f, max((o.d, o.k))[2], max(o.d)
FROM o AS x JOIN o ON o.repo = x.repo AND o.f = x.f AND o.d < x.d
WHERE regexp_matches(x.m, '(?i)(^|[^A-Za-z0-9_])({"|".join(FIX_WORDS)})($|[^A-Za-z0-9_])')
GROUP BY x.k, x.repo, x.f
"""
