"""Streaming jobs run over a landed topic until it is drained, then read back.

Each function starts the job with an available-now trigger, so it processes
everything on the topic in micro-batches and stops; run again with the same
``root`` it resumes from its checkpoint and adds nothing twice. On a cluster
the same ``start_*`` functions run continuously with a processing-time trigger
and a Kafka source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.columns import LATEST_DAY
from repopulse.plans.leaderboards import all_leaderboards, catalogue_frame
from repopulse.plans.questions import answer_questions, label_questions
from repopulse.operators import leaderboards as lb
from repopulse.sources import changes, snapshots, store, topics
from repopulse.sources.tables import read_table, run_folder, topic_glob
from repopulse.streaming import jobs


def _run(query) -> None:
    query.awaitTermination()


def commit_stream_job(
    spark: SparkSession, data_dir: str, root: str | None = None, latest_day: str = LATEST_DAY
) -> DataFrame:
    """Stream the commit feed into the flat archive and per-batch answers; return the archive."""
    root = root or run_folder(spark, "commit_job")
    source = topics.read_topic_stream(spark, topic_glob(data_dir, "commit_feed"))
    _run(jobs.start_commit_job(source, root, latest_day))
    return jobs.read_archive(spark, root, changes.COMMIT_SCHEMA)


def repo_stream_job(
    spark: SparkSession, data_dir: str, root: str | None = None, latest_day: str = LATEST_DAY
) -> DataFrame:
    """Stream the repository feed into the flat archive and per-batch answers; return the archive."""
    root = root or run_folder(spark, "repo_job")
    source = topics.read_topic_stream(spark, topic_glob(data_dir, "repo_feed"))
    _run(jobs.start_repo_job(source, root, latest_day))
    return jobs.read_archive(spark, root, changes.REPO_SCHEMA)


def running_leaderboards_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, latest_day: str = LATEST_DAY
) -> DataFrame:
    """Running line totals over the commit stream; returns the boards of the newest batch."""
    root = root or run_folder(spark, "running_leaderboards")
    source = topics.read_topic_stream(spark, topic_glob(data_dir, "commit_feed"))
    _run(jobs.start_running_leaderboards(source, root, latest_day))
    return jobs.latest_boards(spark, root)


def daily_commit_counts_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Commits and changed lines per commit day over the commit stream."""
    root = root or run_folder(spark, "daily_commit_counts")
    source = topics.read_topic_stream(spark, topic_glob(data_dir, "commit_feed"))
    _run(jobs.start_daily_counts(source, root))
    return jobs.latest_daily_counts(spark, root)


def repo_current_state_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The repository current-state table kept up to date from the change stream."""
    root = root or run_folder(spark, "repo_state")
    source = topics.read_topic_stream(spark, topic_glob(data_dir, "repo_feed"))
    _run(jobs.start_state_job(source, root))
    return jobs.read_state(spark, root, changes.REPO_SCHEMA)


def commit_enrichment_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every commit on the stream with its repository's language and counters, from both change feeds."""
    root = root or run_folder(spark, "commit_enrichment")
    feeds = (topics.read_topic_stream(spark, topic_glob(data_dir, feed)) for feed in ("commit_feed", "repo_feed"))
    for query in jobs.start_enrichment_jobs(*feeds, root):
        _run(query)
    return jobs.read_enriched(spark, root)


def history_topics_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream both feeds and publish every archive row as a JSON message on its history topic.

    Returns each message with the name of its topic.
    """
    root = root or run_folder(spark, "history_topics")
    published = []
    for feed, start, topic in [
        ("commit_feed", jobs.start_commit_job, "commits.historical"),
        ("repo_feed", jobs.start_repo_job, "repos.historical"),
    ]:
        paths = jobs.JobPaths(f"{root}/{feed}")
        _run(start(topics.read_topic_stream(spark, topic_glob(data_dir, feed)), paths.root))
        published.append(topics.read_published(spark, paths.history_topic).select(F.lit(topic).alias("topic"), "value"))
    return published[0].union(published[1])


def voice_segments_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The utterance segments of every voice session, kept up to date from a stream of frames."""
    root = root or run_folder(spark, "voice_segments")
    schema = read_table(spark, data_dir, "voice_frames").schema
    _run(jobs.start_segment_job(spark.readStream.schema(schema).parquet(topic_glob(data_dir, "voice_frames")), root))
    return jobs.read_segments(spark, root)


def _stored_winners(spark: SparkSession, answers_path: str) -> DataFrame:
    """The winner of each catalogue question by the newest stored documents of the whole archive."""
    newest = store.newest_winners(store.read_answers(spark, answers_path)).where("job = 'archive'")
    newest = newest.withColumn("has_winner", F.lit(True))
    return catalogue_frame(spark).join(F.broadcast(newest), ["category", "type"], "left").select(
        "intent", "full_name", "count", F.coalesce("has_winner", F.lit(False)).alias("has_winner")
    )


def dump_to_answers(
    spark: SparkSession, commits: DataFrame, repos: DataFrame, questions: DataFrame, root: str | None = None, latest_day: str = LATEST_DAY
) -> DataFrame:
    """The whole flow for restored dumps: answers to ``questions`` from leaderboards of all documents.

    Documents are copied to a change topic each for commits and repositories and streamed from
    there into archives. The boards of the archives are published on an answers topic and stored
    from it, and the stored documents answer the questions. A repeated run with the same
    ``root`` goes on where the last one stopped and adds nothing twice.
    """
    root = root or run_folder(spark, "dump_to_answers")
    archives = {}
    for name, dump, start, schema, instant in [
        ("commits", commits, jobs.start_commit_job, changes.COMMIT_SCHEMA, "commit_date"),
        ("repos", repos, jobs.start_repo_job, changes.REPO_SCHEMA, "pushed_at"),
    ]:
        topic = f"{root}/{name}_topic"
        topics.publish_missing(snapshots.encode_snapshot(dump), topic)
        _run(start(topics.read_topic_stream(spark, topic), f"{root}/{name}", latest_day))
        archives[name] = changes.with_category(jobs.read_archive(spark, f"{root}/{name}", schema), instant, latest_day)
    documents = lb.nest(lb.line_boards(archives["commits"]).unionByName(lb.repo_boards(archives["repos"])))
    topics.publish_batch(topics.answer_messages(documents), 0, f"{root}/answers_topic")
    published = topics.read_answer_messages(spark, f"{root}/answers_topic")
    store.save_answers(published.withColumns({"job": F.lit("archive"), "batch_id": F.lit(0).cast("bigint")}), f"{root}/answers")
    return answer_questions(label_questions(questions), _stored_winners(spark, f"{root}/answers"))


def question_answering_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, latest_day: str = LATEST_DAY
) -> DataFrame:
    """Answer questions arriving on a stream with the newest stored winners.

    The whole-feed answer documents are stored first; each micro-batch of
    questions then reads the newest winner of every board from the store at
    that moment, so answers follow the store as it changes.
    """
    root = root or run_folder(spark, "question_answering")
    answers_path = f"{root}/answers"
    docs = lb.nest(all_leaderboards(spark, data_dir, latest_day)).withColumns(
        {"job": F.lit("archive"), "batch_id": F.lit(0).cast("bigint")}
    )
    store.save_answers(docs, answers_path)
    schema = read_table(spark, data_dir, "questions").schema
    source = spark.readStream.schema(schema).parquet(topic_glob(data_dir, "questions"))

    def each(batch: DataFrame, batch_id: int) -> None:
        answered = answer_questions(label_questions(batch), _stored_winners(spark, answers_path))
        answered = answered.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        store.write_partitions(answered, f"{root}/replies", ["batch_id"])

    w = (
        source.writeStream.queryName("question_answering")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(each)
        .trigger(availableNow=True)
    )
    _run(w.start())
    out = spark.read.parquet(f"{root}/replies")
    return out.select("question_id", "intent", "category", "type", "full_name", "count", "reply")
