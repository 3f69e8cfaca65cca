"""Batch leaderboards over the whole feeds and the answers built from them.

The commit feed gives three boards per category (total, added and deleted
lines per repository); the repository feed gives five (watchers, forks, open
issues, size per repository row, and languages by row count). Together they
form the sixteen boards that the question answering reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import intents
from repopulse.functions.columns import LATEST_DAY
from repopulse.operators import leaderboards as lb
from repopulse.sources import changes
from repopulse.sources.tables import read_table


def commit_rows(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """Flat commit rows of the whole commit feed with their date category."""
    rows = changes.flat_commits(read_table(spark, data_dir, "commit_feed"))
    return changes.with_category(rows, "commit_date", latest_day)


def repo_rows(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """Flat repository rows of the whole repository feed with their date category."""
    rows = changes.flat_repos(read_table(spark, data_dir, "repo_feed"))
    return changes.with_category(rows, "pushed_at", latest_day)


def commit_leaderboards(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """Repositories ranked by summed total, added and deleted lines, per date category."""
    return lb.line_boards(commit_rows(spark, data_dir, latest_day))


def repo_leaderboards(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """Repository rows ranked by four counters, and languages by rows, per date category."""
    return lb.repo_boards(repo_rows(spark, data_dir, latest_day))


def all_leaderboards(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """All sixteen boards of both feeds as one answer feed, duplicates kept."""
    return commit_leaderboards(spark, data_dir, latest_day).unionByName(
        repo_leaderboards(spark, data_dir, latest_day)
    )


def answer_documents(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """One answer document per board, placements ordered by place then name."""
    return lb.nest(all_leaderboards(spark, data_dir, latest_day))


def catalogue_frame(spark: SparkSession) -> DataFrame:
    """The eleven catalogue questions with their boards, as a small table."""
    return spark.createDataFrame(
        [(i, c, t) for i, c, t, _ in intents.CATALOGUE], "intent string, category string, type string"
    )


def catalogue_winners(catalogue: DataFrame, boards: DataFrame) -> DataFrame:
    """The winner of each catalogue question's board; ``has_winner`` is false for an empty board.

    The winners table holds at most one row per board, so broadcasting it is safe.
    """
    w = lb.board_winners(boards).withColumn("has_winner", F.lit(True))
    out = catalogue.join(F.broadcast(w), ["category", "type"], "left")
    return out.select(
        "intent",
        "category",
        "type",
        "full_name",
        "count",
        F.coalesce(F.col("has_winner"), F.lit(False)).alias("has_winner"),
    )


def answer_catalogue(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """The winner for each of the eleven questions, from the whole-feed boards."""
    return catalogue_winners(catalogue_frame(spark), all_leaderboards(spark, data_dir, latest_day))


# --- Reference SQL (DuckDB, tables registered as views under their names) --------------------


def _accepted_events_sql(feed: str) -> str:
    """Accepted change events of a feed as JSON text (``ev``), with message coordinates."""
    return f"""
SELECT msg_partition, msg_offset, ev FROM (
  SELECT msg_partition, msg_offset,
         CASE WHEN json_type(env, '$.payload') = 'OBJECT' THEN CAST(json_extract(env, '$.payload') AS VARCHAR)
              WHEN json_type(env, '$.payload') = 'VARCHAR'
                   AND json_valid(json_extract_string(env, '$.payload'))
                   AND json_type(json_extract_string(env, '$.payload')) = 'OBJECT'
              THEN json_extract_string(env, '$.payload') END AS ev
  FROM (SELECT msg_partition, msg_offset,
               CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS env
        FROM (SELECT msg_partition, msg_offset, decode(value) AS txt FROM {feed})))
WHERE ev IS NOT NULL
"""


def _json_text(path: str) -> str:
    return f"CASE WHEN json_type(ev, '{path}') = 'VARCHAR' THEN json_extract_string(ev, '{path}') END"


def _json_bigint(path: str) -> str:
    return f"CASE WHEN json_type(ev, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(ev, '{path}') AS BIGINT) END"


def _json_instant(path: str) -> str:
    return f"CASE WHEN json_type(ev, '{path}') = 'VARCHAR' THEN TRY_CAST(json_extract_string(ev, '{path}') AS TIMESTAMPTZ) END"


def _category_sql(ts: str) -> str:
    return f"CASE WHEN CAST(timezone('UTC', {ts}) AS DATE) = DATE '2013-08-10' THEN 'latest' ELSE 'all time' END"


FLAT_COMMITS_FROM_FEED_SQL = f"""
SELECT commit_date, html_url, total, additions, deletions,
       NULLIF(regexp_extract(html_url, '^.*?://[^/]*/(.*)/commit/', 1), '') AS full_name,
       {_category_sql('commit_date')} AS category
FROM (SELECT {_json_instant('$.fullDocument.commit.committer.date')} AS commit_date,
             {_json_text('$.fullDocument.html_url')} AS html_url,
             {_json_bigint('$.fullDocument.stats.total')} AS total,
             {_json_bigint('$.fullDocument.stats.additions')} AS additions,
             {_json_bigint('$.fullDocument.stats.deletions')} AS deletions
      FROM ({_accepted_events_sql('commit_feed')}))
"""

FLAT_REPOS_FROM_FEED_SQL = f"""
SELECT *, {_category_sql('pushed_at')} AS category
FROM (SELECT {_json_bigint('$.fullDocument.id')} AS id,
             {_json_text('$.fullDocument.full_name')} AS full_name,
             {_json_text('$.fullDocument.description')} AS description,
             {_json_bigint('$.fullDocument.size')} AS size,
             {_json_bigint('$.fullDocument.watchers_count')} AS watchers_count,
             {_json_bigint('$.fullDocument.forks_count')} AS forks_count,
             {_json_bigint('$.fullDocument.open_issues_count')} AS open_issues_count,
             {_json_instant('$.fullDocument.pushed_at')} AS pushed_at,
             {_json_instant('$.fullDocument.updated_at')} AS updated_at,
             {_json_text('$.fullDocument.language')} AS language
      FROM ({_accepted_events_sql('repo_feed')}))
"""


def line_boards_sql(commit_rows: str) -> str:
    """Line boards over flat commit rows (with category) given as SQL."""
    return f"""
SELECT category, type, placement, full_name, count FROM (
  SELECT category, type, full_name, CAST(count AS BIGINT) AS count,
         CAST(rank() OVER (PARTITION BY category, type ORDER BY count DESC NULLS LAST) AS INTEGER) AS placement
  FROM (SELECT category, full_name, CAST(sum(total) AS BIGINT) AS total,
               CAST(sum(additions) AS BIGINT) AS additions, CAST(sum(deletions) AS BIGINT) AS deletions
        FROM ({commit_rows}) GROUP BY 1, 2)
  UNPIVOT INCLUDE NULLS (count FOR type IN (total, additions, deletions)))
WHERE placement <= CASE WHEN category = 'latest' THEN 1 ELSE 3 END
"""


def repo_boards_sql(repo_rows: str) -> str:
    """Counter and language boards over flat repository rows (with category) given as SQL."""
    return f"""
SELECT category, type, placement, full_name, count FROM (
  SELECT category, type, full_name, CAST(count AS BIGINT) AS count,
         CAST(rank() OVER (PARTITION BY category, type ORDER BY count DESC NULLS LAST) AS INTEGER) AS placement
  FROM (SELECT category, full_name, watchers_count, forks_count, open_issues_count, size FROM ({repo_rows}))
  UNPIVOT INCLUDE NULLS (count FOR type IN (watchers_count, forks_count, open_issues_count, size))
  UNION ALL
  SELECT category, 'language_count' AS type, language AS full_name, count,
         CAST(row_number() OVER (PARTITION BY category ORDER BY count DESC, language ASC NULLS LAST) AS INTEGER)
  FROM (SELECT category, language, count(*) AS count FROM ({repo_rows}) GROUP BY 1, 2))
WHERE placement <= CASE WHEN category = 'latest' THEN 1 ELSE 3 END
"""


COMMIT_LEADERBOARDS_SQL = line_boards_sql(FLAT_COMMITS_FROM_FEED_SQL)
REPO_LEADERBOARDS_SQL = repo_boards_sql(FLAT_REPOS_FROM_FEED_SQL)
ALL_LEADERBOARDS_SQL = f"{COMMIT_LEADERBOARDS_SQL}\nUNION ALL\n{REPO_LEADERBOARDS_SQL}"

ANSWER_CATALOGUE_SQL = f"""
WITH b AS ({ALL_LEADERBOARDS_SQL}),
w AS (SELECT category, type, full_name, count FROM (
        SELECT *, row_number() OVER (PARTITION BY category, type ORDER BY placement, full_name ASC NULLS LAST) AS rn
        FROM b) WHERE rn = 1),
c(intent, category, type) AS (VALUES {", ".join(f"('{i}', '{c}', '{t}')" for i, c, t, _ in intents.CATALOGUE)})
SELECT c.intent, c.category, c.type, w.full_name, w.count, w.category IS NOT NULL AS has_winner
FROM c LEFT JOIN w ON c.category = w.category AND c.type = w.type
"""
