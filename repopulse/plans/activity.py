"""Voice sessions, the schemaless topic, and sketch-based summaries of commit activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import intents
from repopulse.functions.columns import LATEST_DAY, email_address, repo_name_from_url
from repopulse.operators import flatten, segments
from repopulse.plans.dumps import flat_commits_from_dump
from repopulse.plans.leaderboards import commit_rows
from repopulse.sources.tables import read_table


def voice_segments(
    spark: SparkSession, data_dir: str, window: int = segments.WINDOW, ratio: float = segments.RATIO
) -> DataFrame:
    """Utterance segments of each voice session by the hysteresis rule over the last frames."""
    return segments.segment_activity(read_table(spark, data_dir, "voice_frames"), window=window, ratio=ratio)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per voice session: segments found (and still open), questions asked, answered, not understood."""
    segs = voice_segments(spark, data_dir).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("segments"), F.count(F.when(~F.col("closed"), 1)).alias("open_segments")
    )
    frames = read_table(spark, data_dir, "voice_frames").select("session_id").distinct()
    q = read_table(spark, data_dir, "questions").dropDuplicates(["question_id"])
    q = intents.with_intent(q)
    per_q = q.groupBy("session_id").agg(
        F.count_distinct("question_id").alias("questions"),
        F.count_distinct(F.when(~F.col("intent").isin(intents.HELP, intents.UNKNOWN), F.col("question_id"))).alias(
            "answered"
        ),
        F.count_distinct(F.when(F.col("intent") == intents.UNKNOWN, F.col("question_id"))).alias("not_understood"),
    )
    sessions = frames.join(segs, "session_id", "left").join(per_q, "session_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    return sessions.select(
        "session_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["segments", "open_segments", "questions", "answered", "not_understood"]],
    )


def _leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = flatten.until_marker(read_table(spark, data_dir, "loose_feed"))
    return flatten.flatten_objects(kept)


def loose_feed_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages before each partition's end-of-feed marker, flattened to dotted leaf paths."""
    return _leaves(spark, data_dir).select(
        "msg_partition", "msg_offset", "path", F.to_json(F.col("leaf")).alias("value_json")
    )


def loose_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat schema for the schemaless topic: path, messages, JSON types seen, column type."""
    return flatten.infer_flat_schema(_leaves(spark, data_dir))


def approx_distinct_committers(spark: SparkSession, data_dir: str, log_registers: int = 14) -> DataFrame:
    """Estimated distinct committer e-mail addresses per repository (HyperLogLog).

    Sketches start small and grow with the addresses they have seen, so the many repositories
    with few committers cost little, and one with very many costs a small sketch per task.
    """
    dump = read_table(spark, data_dir, "commit_dump")
    rows = dump.select(repo_name_from_url(F.col("html_url")).alias("full_name"), email_address(F.col("commit.committer.email")).alias("e"))
    per_repo = rows.where(F.col("full_name").isNotNull()).groupBy("full_name")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("e", log_registers))
    return per_repo.agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("approx_committers"))


QUANTILES = [0.5, 0.9, 0.99]


def commit_size_quantiles(
    spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of changed lines per commit, per date category."""
    rows = flat_commits_from_dump(spark, data_dir, latest_day).where(F.col("total").isNotNull())
    per_cat = rows.groupBy("category").agg(
        F.percentile_approx("total", QUANTILES, accuracy).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    pairs = per_cat.select("category", "n", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("p"))
    return pairs.select("category", F.col("p.q").alias("q"), F.col("p.value").cast("bigint").alias("value"), "n")


def heavy_hitter_repos(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Repositories holding more than ``share`` of all commit messages, with their counts.

    Counts are exact: a grouped count is one partial aggregate per task and one
    row per repository after the shuffle. The total is a scalar subquery.
    """
    rows = commit_rows(spark, data_dir).where(F.col("full_name").isNotNull())
    counts = rows.groupBy("full_name").agg(F.count(F.lit(1)).alias("approx_commits"))
    total = counts.select(F.sum("approx_commits")).scalar()
    hot = counts.where(F.col("approx_commits") > F.lit(share) * total)
    return hot.select("full_name", "approx_commits", (F.col("approx_commits") / total).alias("share"))
