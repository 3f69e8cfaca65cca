"""Structured Streaming jobs over the change feeds.

Each job is one streaming query with its own checkpoint. Every micro-batch is
decoded once and kept in memory while it feeds these writes, all keyed by the
micro-batch id and replacing only their own partitions:

* the flat archive (one row per accepted message),
* the quarantine (rejected messages with their reason and raw value),
* the answer store (the batch ranked on its own and nested into documents),
* the history topic (each archive row as a JSON message) and the answers topic
  (each answer document as one).

A batch that is retried after a failure therefore rewrites exactly what it
wrote before, and a restart from the checkpoint resumes without duplicates.
Leaderboards on a stream cover one micro-batch; running totals are a separate
job (:func:`start_running_leaderboards`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from repopulse.functions.columns import LATEST_DAY, day_category, utc_date
from repopulse.operators import leaderboards as lb
from repopulse.operators import segments
from repopulse.operators import state as st
from repopulse.sources import changes, store, topics


@dataclass(frozen=True)
class JobPaths:
    """Where one job writes: archive, quarantine, answer store and checkpoint."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def answers(self) -> str:
        return f"{self.root}/answers"

    @property
    def history_topic(self) -> str:
        return f"{self.root}/history_topic"

    @property
    def answers_topic(self) -> str:
        return f"{self.root}/answers_topic"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _feed_batch(batch: DataFrame, columns) -> DataFrame:
    """Decode a micro-batch once: reason, raw value of rejects, and the flat fields."""
    c = changes.classify(batch)
    return c.select(
        *changes.MESSAGE_KEY,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        *columns,
    )


def _process_feed_batch(batch: DataFrame, batch_id: int, job: str, paths: JobPaths, columns, fields, rank) -> None:
    decoded = _feed_batch(batch, columns).persist()
    try:
        accepted = decoded.where(F.col("reason").isNull())
        archive = accepted.select(*fields).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        store.write_partitions(archive, paths.archive, ["batch_id"])
        quarantine = decoded.where(F.col("reason").isNotNull()).select(*changes.MESSAGE_KEY, "reason", "value")
        store.write_partitions(quarantine.withColumn("batch_id", F.lit(batch_id).cast("bigint")), paths.rejects, ["batch_id"])
        boards = rank(accepted)
        docs = lb.nest(boards).withColumns({"job": F.lit(job), "batch_id": F.lit(batch_id).cast("bigint")})
        store.save_answers(docs, paths.answers)
        topics.publish_batch(topics.history_messages_of(accepted, fields), batch_id, paths.history_topic)
        stored = store.read_answers(batch.sparkSession, paths.answers).where((F.col("job") == job) & (F.col("batch_id") == batch_id))
        topics.publish_batch(topics.answer_messages(stored), batch_id, paths.answers_topic)
    finally:
        decoded.unpersist()


def start_commit_job(
    messages: DataFrame,
    root: str,
    latest_day: str = LATEST_DAY,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Archive the commit feed and publish per-micro-batch line leaderboards."""
    paths = JobPaths(root)

    def rank(accepted: DataFrame) -> DataFrame:
        rows = accepted.withColumn("category", day_category(F.col("commit_date"), latest_day))
        return lb.line_boards(rows)

    def each(batch: DataFrame, batch_id: int) -> None:
        cols = changes.commit_columns(F.col("event"))
        _process_feed_batch(batch, batch_id, "commits", paths, cols, changes.COMMIT_FIELDS, rank)

    w = messages.writeStream.queryName("commit_job").option("checkpointLocation", paths.checkpoint).foreachBatch(each)
    return _trigger(w, available_now, interval).start()


def start_repo_job(
    messages: DataFrame,
    root: str,
    latest_day: str = LATEST_DAY,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Archive the repository feed and publish per-micro-batch counter and language leaderboards."""
    paths = JobPaths(root)

    def rank(accepted: DataFrame) -> DataFrame:
        rows = accepted.withColumn("category", day_category(F.col("pushed_at"), latest_day))
        return lb.repo_boards(rows)

    def each(batch: DataFrame, batch_id: int) -> None:
        cols = changes.repo_columns(F.col("event"))
        _process_feed_batch(batch, batch_id, "repos", paths, cols, changes.REPO_FIELDS, rank)

    w = messages.writeStream.queryName("repo_job").option("checkpointLocation", paths.checkpoint).foreachBatch(each)
    return _trigger(w, available_now, interval).start()


def read_archive(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The archived rows; none when no message has been accepted."""
    return store.read_written(spark, JobPaths(root).archive, schema)


def start_running_leaderboards(
    messages: DataFrame,
    root: str,
    latest_day: str = LATEST_DAY,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running line totals over the whole commit stream, re-ranked after each micro-batch.

    The totals live in the streaming state store (one row per category and
    repository); each micro-batch receives the complete totals, ranks them and
    stores the flat boards and answer documents under its batch id.
    """
    paths = JobPaths(root)
    rows = changes.accepted_events(messages, changes.commit_columns(F.col("event")))
    rows = rows.withColumn("category", day_category(F.col("commit_date"), latest_day))
    totals = rows.groupBy("category", "full_name").agg(*[F.sum(m).alias(m) for m in lb.COMMIT_TYPES])

    def each(batch: DataFrame, batch_id: int) -> None:
        boards = lb.line_boards(batch).persist()
        try:
            flat = boards.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            store.write_partitions(flat, f"{root}/boards", ["batch_id"])
            docs = lb.nest(boards).withColumns({"job": F.lit("running_commits"), "batch_id": F.lit(batch_id).cast("bigint")})
            store.save_answers(docs, paths.answers)
        finally:
            boards.unpersist()

    w = (
        totals.writeStream.queryName("running_leaderboards")
        .outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(each)
    )
    return _trigger(w, available_now, interval).start()


def _newest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that the newest micro-batch wrote."""
    rows = store.read_written(spark, path, f"{schema}, batch_id bigint")
    newest = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(F.broadcast(newest), "batch_id").drop("batch_id")


def latest_boards(spark: SparkSession, root: str) -> DataFrame:
    """The boards published by the newest micro-batch of the running job."""
    return _newest_batch(spark, f"{root}/boards", "category string, type string, placement int, full_name string, count bigint")


def latest_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts per commit day after the newest micro-batch."""
    return _newest_batch(spark, f"{root}/daily_counts", "day date, commits bigint, lines bigint")


def start_daily_counts(
    messages: DataFrame, root: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Commits and changed lines per UTC commit day over the stream, late commits included.

    No watermark: a commit dated years before its message still lands in its
    own day. The state holds one row per day, so it stays small.
    """
    rows = changes.accepted_events(messages, changes.commit_columns(F.col("event")))
    rows = rows.where(F.col("commit_date").isNotNull())
    counts = rows.groupBy(utc_date(F.col("commit_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("commits"), F.sum("total").alias("lines")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        store.write_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{root}/daily_counts", ["batch_id"])

    w = (
        counts.writeStream.queryName("daily_commit_counts")
        .outputMode("complete")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(each)
    )
    return _trigger(w, available_now, interval).start()


# --- Current state kept up to date from a stream ----------------------------------------------


def merge_into_state(events: DataFrame, batch_id: int, root: str, compact_every: int = 32) -> None:
    """Upsert one micro-batch of state events into the current-state table below ``root``.

    The table is a log of changes, the last event of each document per micro-batch (deletes
    as tombstones), beside a base that holds the last event of every document up to some
    micro-batch. A micro-batch writes its own changes only; every ``compact_every``-th
    one also writes a new base. A base counts once it is listed in ``bases``, which happens
    after it is complete, and nothing that a reader may use is ever rewritten by another
    micro-batch. So a run that stops anywhere can be repeated, and readers never see a gap.
    Events are merged by their own order, whatever order the batches bring them in.

    Older bases and the changes they cover are kept; a retention job may delete them.
    """
    st.last_events(events).write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")
    if (batch_id + 1) % compact_every == 0:
        spark = events.sparkSession
        last_state(spark, root, events.schema).write.mode("overwrite").parquet(f"{root}/base/upto={batch_id}")
        spark.range(batch_id, batch_id + 1).write.mode("overwrite").parquet(f"{root}/bases/upto={batch_id}")


def last_state(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The last event of every document in a current-state table, deletes included."""
    upto = store.read_written(spark, f"{root}/bases", "id bigint").agg(F.max("id")).first()[0]
    newer = store.read_written(spark, f"{root}/changes", StructType([*schema, StructField("batch_id", LongType())]))
    if upto is None:
        return st.last_events(newer.drop("batch_id"))
    base = spark.read.schema(schema).parquet(f"{root}/base/upto={upto}")
    return st.last_events(newer.where(F.col("batch_id") > upto).drop("batch_id").unionByName(base))


def start_state_job(
    messages: DataFrame,
    root: str,
    columns: Callable[[Column], list[Column]] = changes.repo_columns,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep a current-state table up to date with the upserts and deletes of a feed."""

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_into_state(st.feed_state_events(batch, columns), batch_id, root)

    w = messages.writeStream.queryName("current_state").option("checkpointLocation", f"{root}/checkpoint").foreachBatch(each)
    return _trigger(w, available_now, interval).start()


def read_state(spark: SparkSession, root: str, fields: str) -> DataFrame:
    """Live documents of a current-state table with the flat ``fields``, given as a schema."""
    live = st.live_state(last_state(spark, root, st.event_schema(fields)))
    return live.select("document_key", *StructType.fromDDL(fields).names, "last_operation")


# --- Commits beside the current state of their repositories -----------------------------------


def start_enrichment_jobs(
    commits: DataFrame, repos: DataFrame, root: str, available_now: bool = True, interval: str = "1 minute"
) -> list[StreamingQuery]:
    """Archive the commit feed and keep the current state of the repository feed, for :func:`read_enriched`."""

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = changes.flat_commits(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        store.write_partitions(rows, f"{root}/commits/archive", ["batch_id"])

    w = commits.writeStream.queryName("commit_archive").option("checkpointLocation", f"{root}/commits/checkpoint").foreachBatch(each)
    return [_trigger(w, available_now, interval).start(), start_state_job(repos, f"{root}/repos", available_now=available_now, interval=interval)]


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every archived commit with the language and counters that its repository has now.

    The two are joined when they are read. A repository changes all the time, and each change
    would otherwise rewrite all its commits. So it doesn't matter which of them arrives first, and
    later changes and deletes reach old commits too. Names are compared exactly; of several live
    repositories with one name, that with the highest document key counts.
    """
    facts = ["language", "watchers_count", "forks_count"]
    named = read_state(spark, f"{root}/repos", changes.REPO_SCHEMA).where("full_name IS NOT NULL")
    repos = named.groupBy("full_name").agg(F.max_by(F.struct(*facts), "document_key").alias("_repo"))
    commits = read_archive(spark, f"{root}/commits", changes.COMMIT_SCHEMA)
    joined = commits.join(repos, "full_name", "left")
    return joined.select(*changes.COMMIT_FIELDS, *[f"_repo.{c}" for c in facts], F.col("_repo").isNotNull().alias("matched"))


# --- Activity segments kept up to date from a stream ------------------------------------------

FRAME_SCHEMA = "session_id bigint, seq bigint, active boolean"


def start_segment_job(
    frames: DataFrame,
    root: str,
    window: int = segments.WINDOW,
    ratio: float = segments.RATIO,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the activity segments of every session up to date while its frames arrive in any order.

    Each micro-batch logs its frames and then segments the sessions that it touches anew, from
    all their frames so far. A late frame may change earlier segments, so a session's newest
    segments replace its older ones as a whole.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select("session_id", F.col("seq").cast("bigint").alias("seq"), "active").write.mode("overwrite").parquet(f"{root}/frames/batch_id={batch_id}")
        log = store.read_written(spark, f"{root}/frames", f"{FRAME_SCHEMA}, batch_id bigint").where(F.col("batch_id") <= batch_id)
        touched = log.where(F.col("batch_id") == batch_id).select("session_id").distinct()
        found = segments.segment_activity(log.join(touched, "session_id", "left_semi"), window=window, ratio=ratio)
        # A session without segments keeps a row, which hides those it had before.
        touched.join(found, "session_id", "left").write.mode("overwrite").parquet(f"{root}/segments/batch_id={batch_id}")

    w = frames.writeStream.queryName("segments").option("checkpointLocation", f"{root}/checkpoint").foreachBatch(each)
    return _trigger(w, available_now, interval).start()


def read_segments(spark: SparkSession, root: str) -> DataFrame:
    """The segments of every session after the newest micro-batch that touched it."""
    rows = store.read_written(spark, f"{root}/segments", segments.SEGMENT_SCHEMA + ", batch_id long")
    newest = rows.groupBy("session_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["session_id", "batch_id"]).where("segment_no IS NOT NULL").drop("batch_id")
