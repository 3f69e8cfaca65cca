"""Streaming jobs: one run equals the batch result, restarts add nothing, retries replace."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from repopulse.operators import leaderboards as lb
from repopulse.operators import state as state_op
from repopulse.plans import dumps, leaderboards, questions, streams
from repopulse.sources import changes, compaction, store, tables, topics
from repopulse.streaming import jobs


def test_commit_job_archive_equals_batch_rows_and_restart_adds_nothing(spark, sf001, scratch):
    first = spark_rows(streams.commit_stream_job(spark, sf001, root=scratch))
    batch = spark_rows(leaderboards.commit_rows(spark, sf001).select(*changes.COMMIT_FIELDS))
    assert first == batch
    again = spark_rows(streams.commit_stream_job(spark, sf001, root=scratch))
    assert again == first
    answers = spark.read.parquet(f"{scratch}/answers")
    assert answers.groupBy("job", "batch_id", "category", "type").count().where(F.col("count") > 1).count() == 0


def _event(key, token, name, operation="replace"):
    """A made-up change event of an invented repository."""
    return {
        "_id": {"_data": token}, "operationType": operation, "documentKey": {"_id": {"$oid": key}},
        "fullDocument": None if operation == "delete" else {"id": 1, "full_name": name},
    }


def _feed(spark, events):
    rows = [(0, i, bytearray(json.dumps({"payload": e}).encode())) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, value binary").withColumn("msg_time", F.current_timestamp())


def test_state_survives_a_stopped_merge_and_late_events(spark, scratch, monkeypatch):
    batches = [
        [_event("a", "3", "new/a"), _event("b", "1", "x/b"), _event("c", "1", "x/c")],
        [_event("a", "2", "old/a"), _event("b", "2", None, "delete"), _event("d", "1", "x/d")],
        [_event("d", "2", "y/d"), _event("b", "1", "x/b")],
    ]

    def merge(k):
        jobs.merge_into_state(state_op.feed_state_events(_feed(spark, batches[k]), changes.repo_columns), k, scratch, compact_every=2)

    def names():
        return {r["document_key"]: r["full_name"] for r in jobs.read_state(spark, scratch, changes.REPO_SCHEMA).collect()}

    merge(0)
    assert names() == {"a": "new/a", "b": "x/b", "c": "x/c"}
    with monkeypatch.context() as m:
        m.setattr(jobs, "last_state", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge(1)
    assert names() == {"a": "new/a", "c": "x/c", "d": "x/d"}
    merge(1)
    merge(2)
    merge(2)
    assert names() == {"a": "new/a", "c": "x/c", "d": "y/d"}


def test_a_feed_of_rejects_gives_an_empty_archive_and_neighbours_are_not_read(spark, scratch):
    bad = _feed(spark, [_event("a", "1", "x/a")]).withColumn("value", F.lit(b"{broken"))
    bad.write.parquet(f"{scratch}/in/repo_feed.parquet")
    _feed(spark, [_event("a", "1", "x/a")]).write.parquet(f"{scratch}/in/repo_feed_backup.parquet")
    archive = streams.repo_stream_job(spark, f"{scratch}/in", root=f"{scratch}/out")
    assert archive.columns == changes.REPO_FIELDS and archive.count() == 0
    assert spark.read.parquet(f"{scratch}/out/rejects").count() == 1


def test_history_topics_hold_the_archives_and_a_restart_adds_nothing(spark, sf001, scratch):
    for _ in range(2):
        messages = streams.history_topics_stream(spark, sf001, root=scratch)
        for topic, schema, rows in [
            ("commits.historical", changes.COMMIT_SCHEMA, leaderboards.commit_rows(spark, sf001).select(*changes.COMMIT_FIELDS)),
            ("repos.historical", changes.REPO_SCHEMA, leaderboards.repo_rows(spark, sf001).select(*changes.REPO_FIELDS)),
        ]:
            back = messages.where(F.col("topic") == topic).select(F.from_json(F.col("value").cast("string"), schema).alias("r"))
            assert spark_rows(back.select("r.*")) == spark_rows(rows)
    paths = jobs.JobPaths(f"{scratch}/repo_feed")
    stored = store.read_answers(spark, paths.answers).count()
    assert topics.read_published(spark, paths.answers_topic).count() == stored > 0


def test_answers_topic_holds_every_stored_document(spark, sf0001, scratch):
    from repopulse.plans import batches

    published = batches.answers_topic_publish(spark, sf0001, topic=f"{scratch}/topic")
    stored = batches.answer_store_save(spark, sf0001, path=f"{scratch}/store").drop("job", "batch_id")
    assert spark_rows(published) == spark_rows(stored)


def test_daily_counts_equal_a_plain_count(spark, sf001, scratch):
    rows = leaderboards.commit_rows(spark, sf001).where("commit_date IS NOT NULL").select("commit_date", "total").collect()
    expected = {}
    for r in rows:
        day = r["commit_date"].date()
        commits, lines = expected.get(day, (0, 0))
        expected[day] = (commits + 1, lines + (r["total"] or 0))
    got = {r["day"]: (r["commits"], r["lines"] or 0) for r in streams.daily_commit_counts_stream(spark, sf001, root=scratch).collect()}
    assert got == expected


def test_running_totals_equal_whole_feed_boards(spark, sf001, scratch):
    running = spark_rows(streams.running_leaderboards_stream(spark, sf001, root=scratch))
    assert running == spark_rows(leaderboards.commit_leaderboards(spark, sf001))


def test_saving_a_batch_twice_replaces_it(spark, scratch):
    docs = spark.createDataFrame(
        [("commits", 0, "latest", "total", [(1, "a", 5)]), ("commits", 1, "latest", "total", [(1, "b", 8)])],
        "job string, batch_id long, category string, type string, placements array<struct<placement:int,full_name:string,count:bigint>>",
    )
    path = f"{scratch}/answers"
    store.save_answers(docs, path)
    retried = spark.createDataFrame(
        [("commits", 1, "latest", "total", [(1, "c", 9)])], docs.schema
    )
    store.save_answers(retried, path)
    got = {(r["batch_id"], r["placements"][0]["full_name"]) for r in store.read_answers(spark, path).collect()}
    assert got == {(0, "a"), (1, "c")}
    newest = store.newest_winners(store.read_answers(spark, path)).first()
    assert (newest["full_name"], newest["count"]) == ("c", 9)


def test_question_stream_equals_batch_answers(spark, sf001, scratch):
    from repopulse.plans import questions

    cols = ["question_id", "intent", "category", "type", "full_name", "count"]
    streamed = spark_rows(streams.question_answering_stream(spark, sf001, root=scratch).select(*cols))
    batch = spark_rows(questions.spoken_question_answering(spark, sf001).select(*cols))
    assert streamed == batch


def test_per_batch_boards_use_only_their_batch(spark, sf001):
    from repopulse.plans import batches

    per_batch = batches.per_batch_leaderboards(spark, sf001)
    assert per_batch.select("job", "batch_id").distinct().count() > 1
    assert per_batch.where(F.col("placement") > 3).count() == 0
    assert set(per_batch.columns) >= set(lb.BOARD_COLUMNS)


def test_dumps_answer_questions_and_a_second_run_adds_nothing(spark, sf0001, scratch):
    commits, repos, asked = (tables.read_table(spark, sf0001, t) for t in ("commit_dump", "repo_dump", "questions"))
    winners = leaderboards.catalogue_winners(leaderboards.catalogue_frame(spark), dumps.dump_leaderboards(spark, sf0001))
    want = spark_rows(questions.answer_questions(questions.label_questions(asked), winners))
    for _ in range(2):
        assert spark_rows(streams.dump_to_answers(spark, commits, repos, asked, root=scratch)) == want
        assert jobs.read_archive(spark, f"{scratch}/commits", changes.COMMIT_SCHEMA).count() == commits.count()


def test_a_new_topic_takes_messages_without_a_join(spark, scratch, monkeypatch):
    rows = [(b"a",), (b"a",), (b"",), (None,)]
    written, write = [], topics.write_messages
    monkeypatch.setattr(topics, "write_messages", lambda messages, path: (written.append(messages), write(messages, path)))
    for _ in range(2):
        topics.publish_missing(spark.createDataFrame(rows[:3], "value binary"), f"{scratch}/topic")
    topics.publish_missing(spark.createDataFrame(rows, "value binary"), f"{scratch}/other")
    joins = ["Join" in m._jdf.queryExecution().optimizedPlan().toString() for m in written]
    assert joins == [False, True, False]
    for name, want in (("topic", rows[:3]), ("other", rows)):
        assert spark_rows(topics.read_published(spark, f"{scratch}/{name}")) == spark_rows(spark.createDataFrame(rows[: len(want)], "value binary"))


def test_compaction_adds_new_batches_to_their_days_only(spark, sf0001, scratch, monkeypatch):
    root, schema = f"{scratch}/by_day", changes.COMMIT_SCHEMA
    rows = changes.flat_commits(tables.read_table(spark, sf0001, "commit_feed")).persist()
    last = rows.agg(F.max("commit_date")).first()[0]

    def write(batch, new):
        new.repartition(5).write.parquet(f"{scratch}/archive/batch_id={batch}")
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{scratch}/archive")

    def compacted():
        return compaction.read_compacted(spark, root, schema)

    archive = write(0, rows)
    compaction.compact_archive(archive, root)
    compaction.compact_archive(archive, root)  # nothing is new
    assert spark_rows(compacted().drop("day")) == spark_rows(rows)
    assert compacted().where("NOT day <=> to_date(commit_date)").isEmpty()
    files = set(compacted().inputFiles())
    assert len(files) == compacted().select("day").distinct().count()

    def stop(*_):
        raise InterruptedError

    late = rows.where(F.col("commit_date") == last).limit(1).unionByName(rows.where("commit_date IS NULL").limit(1))
    for batch in (1, -1):
        archive = write(batch, late)
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(compaction, "_publish", stop)
            compaction.compact_archive(archive, root)
        assert set(compacted().inputFiles()) == files
        compaction.compact_archive(archive, root)
        assert spark_rows(compacted().drop("day")) == spark_rows(archive.drop("batch_id"))
        assert len(files - set(compacted().inputFiles())) == late.count()
        files = set(compacted().inputFiles())
