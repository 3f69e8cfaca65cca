"""Batch jobs over the restored document dumps of commits and repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.columns import LATEST_DAY, day_category, file_extension, repo_name_from_url, utc_date
from repopulse.operators import documents
from repopulse.operators import leaderboards as lb
from repopulse.plans.leaderboards import line_boards_sql, repo_boards_sql
from repopulse.sources.tables import read_table, run_folder


def _oid():
    return F.col("_id.`$oid`")


def flat_commits_of(dump: DataFrame, latest_day: str = LATEST_DAY) -> DataFrame:
    """One flat commit row per dumped document, with repository name and date category."""
    date = F.col("commit.committer.date")
    return dump.select(
        _oid().alias("document_key"),
        date.alias("commit_date"),
        F.col("html_url"),
        F.col("stats.total").alias("total"),
        F.col("stats.additions").alias("additions"),
        F.col("stats.deletions").alias("deletions"),
        repo_name_from_url(F.col("html_url")).alias("full_name"),
        day_category(date, latest_day).alias("category"),
    )


def flat_repos_of(dump: DataFrame, latest_day: str = LATEST_DAY) -> DataFrame:
    """One flat repository row per dumped document, with date category."""
    return dump.select(
        _oid().alias("document_key"),
        "id",
        "full_name",
        "description",
        "size",
        "watchers_count",
        "forks_count",
        "open_issues_count",
        "pushed_at",
        "updated_at",
        "language",
        day_category(F.col("pushed_at"), latest_day).alias("category"),
    )


def flat_commits_from_dump(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """Dumped commits as flat rows, a sha repeated under another document included."""
    return flat_commits_of(read_table(spark, data_dir, "commit_dump"), latest_day)


def flat_repos_from_dump(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """Dumped repositories as flat rows with their date category."""
    return flat_repos_of(read_table(spark, data_dir, "repo_dump"), latest_day)


def dump_leaderboards(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """The sixteen boards computed from the dumps, one row per document."""
    commits = flat_commits_from_dump(spark, data_dir, latest_day)
    repos = flat_repos_from_dump(spark, data_dir, latest_day)
    return lb.line_boards(commits).unionByName(lb.repo_boards(repos))


def commit_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and added/deleted lines per repository and UTC commit day."""
    rows = flat_commits_from_dump(spark, data_dir).where(
        F.col("full_name").isNotNull() & F.col("commit_date").isNotNull()
    )
    return rows.groupBy("full_name", utc_date(F.col("commit_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("commits"), F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions")
    )


def daily_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every commit day, the repositories with the most changed lines, ties kept.

    The per-day maximum is a small aggregate (one row per day) joined back to the
    per-repository sums; Spark broadcasts it when its measured size allows.
    """
    rows = flat_commits_from_dump(spark, data_dir).where(
        F.col("full_name").isNotNull() & F.col("commit_date").isNotNull()
    )
    per_repo = rows.groupBy(utc_date(F.col("commit_date")).alias("day"), "full_name").agg(F.sum("total").alias("lines"))
    best = per_repo.groupBy("day").agg(F.max("lines").alias("lines"))
    return per_repo.join(best, ["day", "lines"], "inner").select("day", "full_name", "lines")


def committer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten committer accounts by dumped commits, with lines and distinct repositories."""
    dump = read_table(spark, data_dir, "commit_dump")
    rows = dump.select(
        F.col("committer.login").alias("login"),
        F.col("stats.total").alias("total"),
        repo_name_from_url(F.col("html_url")).alias("full_name"),
    ).where(F.col("login").isNotNull())
    per_login = rows.groupBy("login").agg(
        F.count(F.lit(1)).alias("commits"),
        F.sum("total").alias("lines"),
        F.count_distinct("full_name").alias("repositories"),
    )
    top = lb.top_k_with_ties(per_login, [], "commits", F.lit(10), max_places=10)
    return top.select("placement", "login", "commits", "lines", "repositories")


def owner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten repository owners by summed watchers across their dumped repositories."""
    dump = read_table(spark, data_dir, "repo_dump")
    per_owner = (
        dump.where(F.col("owner.login").isNotNull())
        .groupBy(F.col("owner.login").alias("login"))
        .agg(
            F.count(F.lit(1)).alias("repositories"),
            F.sum("watchers_count").alias("watchers"),
            F.sum("forks_count").alias("forks"),
        )
    )
    top = lb.top_k_with_ties(per_owner, [], "watchers", F.lit(10), max_places=10)
    return top.select("placement", "login", "repositories", "watchers", "forks")


def language_pushes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories per language and UTC month of their last push."""
    dump = read_table(spark, data_dir, "repo_dump").where(F.col("pushed_at").isNotNull())
    month = F.trunc(utc_date(F.col("pushed_at")), "month")
    return dump.groupBy("language", month.alias("month")).agg(F.count(F.lit(1)).alias("repositories"))


def files_of(dump: DataFrame) -> DataFrame:
    """One row per changed file of each dumped commit; empty or null arrays give none."""
    exploded = dump.select(_oid().alias("document_key"), "sha", F.posexplode("files").alias("_pos", "_f"))
    return exploded.select(
        "document_key",
        (F.col("_pos") + 1).cast("int").alias("file_index"),
        "sha",
        F.col("_f.filename").alias("filename"),
        F.col("_f.status").alias("status"),
        F.col("_f.additions").alias("additions"),
        F.col("_f.deletions").alias("deletions"),
        F.col("_f.changes").alias("changes"),
        file_extension(F.col("_f.filename")).alias("extension"),
    )


def commit_files_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files array of dumped commits, one row per changed file with its extension."""
    return files_of(read_table(spark, data_dir, "commit_dump"))


def file_extension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed files, distinct commits and line sums per lower-case file extension."""
    files = commit_files_flat(spark, data_dir)
    return files.groupBy("extension").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("document_key").alias("commits"),
        F.sum("additions").alias("additions"),
        F.sum("deletions").alias("deletions"),
    )


def duplicate_commit_shas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit hashes held by two or more dumped documents, with their distinct repositories."""
    dump = read_table(spark, data_dir, "commit_dump").where(F.col("sha").isNotNull())
    per_sha = dump.groupBy("sha").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct(repo_name_from_url(F.col("html_url"))).alias("repositories"),
    )
    return per_sha.where(F.col("documents") >= 2)


def lines_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and line sums per repository language, matching commits to repositories by name.

    Commits are first summed per repository name, so the join sees one row per
    name however many commits a popular repository has; each match then counts
    the name's commits once.
    """
    commits = flat_commits_from_dump(spark, data_dir)
    per_name = commits.groupBy("full_name").agg(
        F.count(F.lit(1)).alias("commits"), F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions")
    )
    repos = read_table(spark, data_dir, "repo_dump").where(F.col("full_name").isNotNull())
    repos = repos.select(F.col("full_name").alias("_name"), "language")
    joined = per_name.join(repos, per_name["full_name"] == repos["_name"], "left")
    rows = joined.select(
        F.when(F.col("_name").isNotNull(), F.col("language")).alias("language"),
        F.col("_name").isNotNull().alias("matched"),
        "commits",
        "additions",
        "deletions",
    )
    return rows.groupBy("language", "matched").agg(
        F.sum("commits").alias("commits"), F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions")
    )


def trimmed_commits(dump: DataFrame) -> DataFrame:
    return documents.drop_paths(dump, documents.COMMIT_LINK_PATHS)


def commit_dump_trim(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Remove the 29 link fields from every dumped commit and write the trimmed collection.

    Returns the written table as read back.
    """
    target = target or run_folder(spark, "commit_dump_trim")
    trimmed_commits(read_table(spark, data_dir, "commit_dump")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def repo_dump_trim(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Remove the 64 link fields from every dumped repository and write the trimmed collection.

    Returns the written table as read back.
    """
    target = target or run_folder(spark, "repo_dump_trim")
    documents.drop_paths(read_table(spark, data_dir, "repo_dump"), documents.REPO_LINK_PATHS).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def committer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committers still active in the months after their first commit, by month of that commit."""
    dump = read_table(spark, data_dir, "commit_dump")
    month = F.trunc(utc_date(F.col("commit.committer.date")), "month")
    active = dump.select(F.col("committer.login").alias("login"), month.alias("month")).dropna().distinct()
    first = active.groupBy("login").agg(F.min("month").alias("cohort"))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    seen = active.join(first, "login").groupBy("cohort", later).agg(F.count("*").alias("committers"))
    # Every committer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("committers"))).over(Window.partitionBy("cohort"))
    return seen.select("cohort", "months_later", "committers", size.alias("cohort_size"))


def repo_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest authors who together made more than half of a repository's commits.

    Authors are first counted by their number of commits, so that a repository with very many
    of them gives the running total few rows to sort.
    """
    dump = read_table(spark, data_dir, "commit_dump")
    rows = dump.select(repo_name_from_url(F.col("html_url")).alias("full_name"), F.col("author.login").alias("login")).dropna()
    authors = rows.groupBy("full_name", "login").agg(F.count("*").alias("n"))
    levels = authors.groupBy("full_name", "n").agg(F.count("*").alias("authors"))
    repo = Window.partitionBy("full_name")
    before = repo.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    placed = levels.select(
        "full_name", "n", "authors",
        F.sum(F.col("n") * F.col("authors")).over(repo).alias("commits"),
        F.coalesce(F.sum(F.col("n") * F.col("authors")).over(before), F.lit(0)).alias("commits_before"),
        F.coalesce(F.sum("authors").over(before), F.lit(0)).alias("authors_before"),
    )
    # Authors of this level who, after those before, bring the total past half.
    needed = F.expr("(commits div 2 - commits_before) div n + 1")
    crossing = (F.col("commits_before") * 2 <= F.col("commits")) & (needed <= F.col("authors"))
    return placed.groupBy("full_name").agg(
        F.first("commits").alias("commits"),
        F.sum("authors").alias("authors"),
        F.min(F.when(crossing, F.col("authors_before") + needed)).alias("bus_factor"),
    )


def _extract(spark, dump: DataFrame, key: str, n: int, ascending: bool, target: str | None, job: str) -> DataFrame:
    kept = documents.sorted_extract(dump, key, n, ascending)
    target = target or run_folder(spark, job)
    kept.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def repo_extract_oldest(
    spark: SparkSession,
    data_dir: str,
    key: str = "pushed_at",
    n: int = 100_000,
    ascending: bool = True,
    target: str | None = None,
) -> DataFrame:
    """Write the ``n`` repositories first by ``key`` (pushed earliest by default) to a target table."""
    out = _extract(spark, read_table(spark, data_dir, "repo_dump"), key, n, ascending, target, "repo_extract")
    return out.select("position", _oid().alias("document_key"), F.col(key).alias(key.split(".")[-1]))


def commit_extract_oldest(
    spark: SparkSession,
    data_dir: str,
    key: str = "commit.committer.date",
    n: int = 100_000,
    ascending: bool = True,
    target: str | None = None,
) -> DataFrame:
    """Write the ``n`` commits first by ``key`` (committed earliest by default) to a target table."""
    out = _extract(spark, read_table(spark, data_dir, "commit_dump"), key, n, ascending, target, "commit_extract")
    return out.select("position", _oid().alias("document_key"), F.col(key).alias("commit_date"))


# --- Reference SQL (DuckDB, tables registered as views under their names) --------------------

FLAT_COMMITS_FROM_DUMP_SQL = """
SELECT _id['$oid'] AS document_key,
       "commit".committer.date AS commit_date,
       html_url,
       stats.total AS total,
       stats.additions AS additions,
       stats.deletions AS deletions,
       NULLIF(regexp_extract(html_url, '^.*?://[^/]*/(.*)/commit/', 1), '') AS full_name,
       CASE WHEN CAST(timezone('UTC', "commit".committer.date) AS DATE) = DATE '2013-08-10'
            THEN 'latest' ELSE 'all time' END AS category
FROM commit_dump
"""

FLAT_REPOS_FROM_DUMP_SQL = """
SELECT _id['$oid'] AS document_key, id, full_name, description, size, watchers_count, forks_count,
       open_issues_count, pushed_at, updated_at, language,
       CASE WHEN CAST(timezone('UTC', pushed_at) AS DATE) = DATE '2013-08-10'
            THEN 'latest' ELSE 'all time' END AS category
FROM repo_dump
"""

COMMIT_DAILY_ACTIVITY_SQL = f"""
WITH f AS ({FLAT_COMMITS_FROM_DUMP_SQL})
SELECT full_name, CAST(timezone('UTC', commit_date) AS DATE) AS day, count(*) AS commits,
       CAST(sum(additions) AS BIGINT) AS additions, CAST(sum(deletions) AS BIGINT) AS deletions
FROM f WHERE full_name IS NOT NULL AND commit_date IS NOT NULL
GROUP BY 1, 2
"""

DAILY_TOP_REPOS_SQL = f"""
WITH f AS ({FLAT_COMMITS_FROM_DUMP_SQL}),
g AS (SELECT CAST(timezone('UTC', commit_date) AS DATE) AS day, full_name, CAST(sum(total) AS BIGINT) AS lines
      FROM f WHERE full_name IS NOT NULL AND commit_date IS NOT NULL GROUP BY 1, 2)
SELECT day, full_name, lines FROM g
WHERE lines = (SELECT max(lines) FROM g AS h WHERE h.day = g.day)
"""

COMMITTER_LEADERBOARD_SQL = """
WITH c AS (SELECT committer.login AS login, stats.total AS total,
                  NULLIF(regexp_extract(html_url, '^.*?://[^/]*/(.*)/commit/', 1), '') AS full_name
           FROM commit_dump WHERE committer.login IS NOT NULL),
g AS (SELECT login, count(*) AS commits, CAST(sum(total) AS BIGINT) AS lines,
             count(DISTINCT full_name) AS repositories FROM c GROUP BY login),
r AS (SELECT *, CAST(rank() OVER (ORDER BY commits DESC) AS INTEGER) AS placement FROM g)
SELECT placement, login, commits, lines, repositories FROM r WHERE placement <= 10
"""

OWNER_LEADERBOARD_SQL = """
WITH g AS (SELECT owner.login AS login, count(*) AS repositories,
                  CAST(sum(watchers_count) AS BIGINT) AS watchers, CAST(sum(forks_count) AS BIGINT) AS forks
           FROM repo_dump WHERE owner.login IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY watchers DESC NULLS LAST) AS INTEGER) AS placement FROM g)
SELECT placement, login, repositories, watchers, forks FROM r WHERE placement <= 10
"""

LANGUAGE_PUSHES_BY_MONTH_SQL = """
SELECT language, CAST(date_trunc('month', timezone('UTC', pushed_at)) AS DATE) AS month, count(*) AS repositories
FROM repo_dump WHERE pushed_at IS NOT NULL GROUP BY 1, 2
"""

COMMITTER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT committer.login AS login,
                  CAST(date_trunc('month', timezone('UTC', "commit".committer.date)) AS DATE) AS month
           FROM commit_dump WHERE committer.login IS NOT NULL AND "commit".committer.date IS NOT NULL),
f AS (SELECT login, min(month) AS cohort FROM a GROUP BY login),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS committers,
       any_value(cohort_size) AS cohort_size
FROM a JOIN f USING (login) JOIN s USING (cohort) GROUP BY 1, 2
"""

REPO_BUS_FACTOR_SQL = """
WITH c AS (SELECT NULLIF(regexp_extract(html_url, '^.*?://[^/]*/(.*)/commit/', 1), '') AS full_name,
                  author.login AS login FROM commit_dump),
a AS (SELECT full_name, login, count(*) AS n FROM c
      WHERE full_name IS NOT NULL AND login IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY full_name) AS commits,
             sum(n) OVER w AS upto, row_number() OVER w AS place
      FROM a WINDOW w AS (PARTITION BY full_name ORDER BY n DESC, login ROWS UNBOUNDED PRECEDING))
SELECT full_name, CAST(any_value(commits) AS BIGINT) AS commits, count(*) AS authors,
       min(CASE WHEN 2 * upto > commits THEN place END) AS bus_factor
FROM r GROUP BY full_name
"""

COMMIT_FILES_FLAT_SQL = """
WITH e AS (SELECT _id['$oid'] AS document_key, sha, unnest(files) AS f, generate_subscripts(files, 1) AS i
           FROM commit_dump)
SELECT document_key, CAST(i AS INTEGER) AS file_index, sha, f.filename AS filename, f.status AS status,
       f.additions AS additions, f.deletions AS deletions, f.changes AS changes,
       NULLIF(lower(regexp_extract(regexp_extract(f.filename, '([^/]*)$', 1), '\\.([^.]*)$', 1)), '') AS extension
FROM e
"""

FILE_EXTENSION_CHANGES_SQL = f"""
WITH f AS ({COMMIT_FILES_FLAT_SQL})
SELECT extension, count(*) AS files, count(DISTINCT document_key) AS commits,
       CAST(sum(additions) AS BIGINT) AS additions, CAST(sum(deletions) AS BIGINT) AS deletions
FROM f GROUP BY extension
"""

DUPLICATE_COMMIT_SHAS_SQL = """
SELECT sha, count(*) AS documents,
       count(DISTINCT NULLIF(regexp_extract(html_url, '^.*?://[^/]*/(.*)/commit/', 1), '')) AS repositories
FROM commit_dump WHERE sha IS NOT NULL GROUP BY sha HAVING count(*) >= 2
"""

LINES_BY_LANGUAGE_SQL = f"""
WITH f AS ({FLAT_COMMITS_FROM_DUMP_SQL}),
r AS (SELECT full_name, language FROM repo_dump WHERE full_name IS NOT NULL)
SELECT r.language AS language, r.full_name IS NOT NULL AS matched, count(*) AS commits,
       CAST(sum(f.additions) AS BIGINT) AS additions, CAST(sum(f.deletions) AS BIGINT) AS deletions
FROM f LEFT JOIN r ON f.full_name = r.full_name
GROUP BY 1, 2
"""


DUMP_LEADERBOARDS_SQL = f"""
{line_boards_sql(FLAT_COMMITS_FROM_DUMP_SQL)}
UNION ALL
{repo_boards_sql(FLAT_REPOS_FROM_DUMP_SQL)}
"""

REPO_EXTRACT_OLDEST_SQL = """
SELECT position, document_key, pushed_at FROM (
  SELECT row_number() OVER (ORDER BY pushed_at ASC NULLS FIRST, _id['$oid'] ASC) AS position,
         _id['$oid'] AS document_key, pushed_at FROM repo_dump)
WHERE position <= 100000
"""

COMMIT_EXTRACT_OLDEST_SQL = """
SELECT position, document_key, commit_date FROM (
  SELECT row_number() OVER (ORDER BY "commit".committer.date ASC NULLS FIRST, _id['$oid'] ASC) AS position,
         _id['$oid'] AS document_key, "commit".committer.date AS commit_date FROM commit_dump)
WHERE position <= 100000
"""


def repo_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language for every dumped repository, learned from names, descriptions and changed files.

    At least a quarter of the repositories with a known language are held out of training.
    """
    from repopulse.operators import models

    repos = read_table(spark, data_dir, "repo_dump")
    files = files_of(read_table(spark, data_dir, "commit_dump"))
    commit_names = read_table(spark, data_dir, "commit_dump").select(
        _oid().alias("document_key"), repo_name_from_url(F.col("html_url")).alias("full_name")
    )
    per_file = files.join(commit_names, "document_key").select("full_name", "extension")
    predicted = models.fit_language_model(models.repo_features(repos, per_file))
    return predicted.select("document_key", "predicted_language", "held_out")
