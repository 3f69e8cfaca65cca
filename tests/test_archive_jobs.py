"""Rewriting, mending and enriching the commit archive, on messages and documents made up for these tests."""

import datetime as dt
import json

import pytest
from repopulse.sources import backfill, changes, store
from repopulse.streaming import jobs

MESSAGE = "msg_partition int, msg_offset bigint, msg_time timestamp, value binary"
DUMP = (
    "_id struct<`$oid`:string>, html_url string, commit struct<committer:struct<date:timestamp>>, "
    "stats struct<total:bigint,additions:bigint,deletions:bigint>"
)


def _event(key, operation, token=None, document=None):
    own = {"_id": {"$oid": key}}
    event = {"_id": {"_data": token} if token else own | {"copyingData": True}, "operationType": operation, "documentKey": own}
    return json.dumps(event | ({"fullDocument": document} if document else {}))


def _sent(event):
    return json.dumps({"schema": {}, "payload": event})


def _unescaped(event):
    return '{"schema": {}, "payload": "%s"}' % event


def _commit(repo, total):
    return {"html_url": f"https://code.example/{repo}/commit/1", "stats": {"total": total, "additions": total, "deletions": 0}}


def _messages(spark, texts, first=0):
    rows = [(0, first + k, dt.datetime(2013, 5, 1), bytearray(t.encode())) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, MESSAGE)


def _rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.fixture()
def gaps(spark, scratch):
    """An archive of accepted messages, and its feed and dump."""
    feed = _messages(spark, [_sent(_event("c1", "insert", None, _commit("x/a", 1))), _unescaped(_event("c2", "insert", None, _commit("x/a", 2))), "{broken", _sent(_event("c3", "delete", "8A"))])
    dump = [((f"c{k}",), f"https://code.example/x/a/commit/{k}", ((None,),), (k, k, 0)) for k in (1, 2, 3, 4)]
    store.write_partitions(changes.flat_commits(feed).selectExpr("*", "0L AS batch_id"), scratch, ["batch_id"])
    return feed, spark.createDataFrame(dump, DUMP), scratch


def test_backfill_adds_each_lost_commit_once(spark, gaps):
    feed, dump, archive = gaps
    lost = backfill.lost_commits(feed, dump)
    want = [("dump", 3), ("dump", 4), ("feed", 1), ("feed", None), ("repaired", 2)]
    # A run that stopped halfway has left some of the rows.
    backfill.backfill_archive(lost.where("total = 3"), archive)
    for _ in range(2):
        backfill.backfill_archive(lost, archive)
        assert _rows(backfill.read_with_origin(spark, archive), "origin", "total") == want
    assert store.read_written(spark, archive, changes.COMMIT_SCHEMA).count() == 5


def test_repositories_reach_commits_that_came_before_them(spark, scratch):
    def send(feed, name, texts):
        _messages(spark, texts).coalesce(1).write.parquet(f"{scratch}/{feed}/{name}")

    def run():
        streams = [spark.readStream.schema(MESSAGE).parquet(f"{scratch}/{feed}/*") for feed in ("commits", "repos")]
        for query in jobs.start_enrichment_jobs(*streams, f"{scratch}/job"):
            query.awaitTermination()
        return _rows(jobs.read_enriched(spark, f"{scratch}/job"), "full_name", "total", "watchers_count", "matched")

    def repo(name, watchers):
        return {"full_name": name, "watchers_count": watchers}

    send("commits", "1", [_sent(_event("c1", "insert", None, _commit("x/a", 1))), _sent(_event("c2", "insert", None, _commit("x/b", 2))), _sent(_event("c3", "delete", "8A"))])
    send("repos", "1", [_sent(_event("r1", "insert", None, repo("x/b", 5))), _sent(_event("r2", "insert", None, repo("x/b", 6)))])
    assert run() == [("x/a", 1, None, False), ("x/b", 2, 6, True), (None, None, None, False)]
    send("repos", "2", [_sent(_event("r3", "insert", "8B", repo("x/a", 7))), _sent(_event("r2", "delete", "8C"))])
    for _ in range(2):
        assert run() == [("x/a", 1, 7, True), ("x/b", 2, 5, True), (None, None, None, False)]
