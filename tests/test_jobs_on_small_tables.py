"""Whole jobs on a few hand-made rows, with the results that they must give.

All repositories, people, messages and questions here are made up for these tests.
"""

import datetime as dt
import json

import pytest

from repopulse.plans import activity, batches, dumps, exports, feeds, questions

DAY = dt.datetime(2013, 5, 1, 12)


def _event(key, operation, token=None, document=None):
    own = {"_id": {"$oid": key}}
    event = {"_id": {"_data": token} if token else own | {"copyingData": True}, "operationType": operation, "documentKey": own}
    return json.dumps({"schema": {}, "payload": json.dumps(event | ({"fullDocument": document} if document else {}))})


def _repo(name, watchers):
    return {"full_name": name, "watchers_count": watchers, "language": "Go"}


def _commit(repo, total):
    return {"html_url": f"https://code.example/{repo}/commit/1", "stats": {"total": total, "additions": total, "deletions": 0}}


GAIN = _event("r1", "update", "82A", _repo("x/a", 9))
REPO_DAYS = [
    [_event("r1", "insert", None, _repo("x/a", 5)), _event("r2", "insert", None, _repo("x/b", 7)), _event("r3", "insert", None, _repo("x/c", 1)), "no JSON"],
    [GAIN, GAIN, _event("r2", "update", "82B", _repo("x/b", 7)), _event("r3", "delete", "82C")],
]
COMMIT_DAYS = [
    [_event("c1", "insert", None, _commit("x/a", 10)), _event("c2", "insert", None, _commit("x/a", 20)), _event("c3", "insert", None, _commit("x/b", 40))],
    [_event("c3", "delete", "82D")],
]
LOOSE_DAYS = [['{"a": {"b": 1}, "c": null}', '{"a": {"b": 1.5}, "c": [1]}', '"EOF"', '{"late": 1}']]
DUMP = (
    "_id struct<`$oid`:string>, html_url string, commit struct<committer:struct<email:string,date:timestamp>>, "
    "stats struct<total:bigint,additions:bigint,deletions:bigint>"
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    for name, days in [("repo_feed", REPO_DAYS), ("commit_feed", COMMIT_DAYS), ("loose_feed", LOOSE_DAYS)]:
        sent = [(DAY + dt.timedelta(days=day), text) for day, texts in enumerate(days) for text in texts]
        rows = [(0, offset, time, bytearray(text.encode())) for offset, (time, text) in enumerate(sent)]
        write(name, rows, "msg_partition int, msg_offset bigint, msg_time timestamp, value binary")
    link = "https://code.example/x/a/commit/1"
    dumped = [("c1", " Ann@Mail.example", 10), ("c2", "ann@mail.example", 21), ("c4", None, 40)]
    write("commit_dump", [((key,), link, ((email, None),), (total, total, 0)) for key, email, total in dumped], DUMP)
    forks = [("1", 1, None), ("2", 2, (1, "x/1")), ("3", 3, (2, "x/2")), ("4", 4, (99, "gone/99"))]
    write(
        "repo_dump", [((key,), id_, f"x/{key}", parent, None) for key, id_, parent in forks],
        "_id struct<`$oid`:string>, id bigint, full_name string, parent struct<id:bigint,full_name:string>, source struct<id:bigint,full_name:string>",
    )
    asked = [(1, 1, "most watchers", "q01"), (1, 1, "most watchers", "q01"), (2, 1, "banana", "q02"), (3, 2, None, None)]
    write("questions", asked, "question_id bigint, session_id bigint, transcript string, meant_intent string")
    frames = [(1, k, True) for k in range(12)] + [(3, k, False) for k in range(12)]
    write("voice_frames", frames, "session_id bigint, seq bigint, active boolean")
    write("sample_repos", [("x/a", 3), ("x/b", None)], "repo_name string, watch_count bigint")
    return folder


def _rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_feed_quality_counts_messages_and_documents(spark, tables):
    assert _rows(feeds.feed_quality_report(spark, tables)) == [
        ("commits", "delete", 1, 1), ("commits", "insert", 3, 3),
        ("repos", "delete", 1, 1), ("repos", "insert", 3, 3), ("repos", "invalid_json", 1, None), ("repos", "update", 3, 2),
    ]


def test_winners_of_the_newest_and_oldest_batch_and_of_all(spark, tables):
    history = {r.type: tuple(r)[2:] for r in batches.winner_history(spark, tables).collect()}
    assert history["watchers_count"] == (1, "x/a", 9, 0, "x/b", 7, "x/a", 9)
    assert history["total"] == (1, None, None, 0, "x/b", 40, "x/b", 40)


def test_repositories_above_a_share_of_messages(spark, tables):
    assert _rows(activity.heavy_hitter_repos(spark, tables, share=0.5)) == [("x/a", 2, pytest.approx(2 / 3))]


def test_commit_sizes_and_committers(spark, tables):
    assert _rows(activity.commit_size_quantiles(spark, tables)) == [("all time", 0.5, 21, 3), ("all time", 0.9, 40, 3), ("all time", 0.99, 40, 3)]
    assert _rows(activity.approx_distinct_committers(spark, tables)) == [("x/a", 1.0)]
    assert dumps.flat_commits_from_dump(spark, tables).count() == 3


def test_sessions_and_confusion_count_each_question_once(spark, tables):
    assert _rows(activity.session_summary(spark, tables)) == [(1, 1, 1, 2, 1, 1), (2, 0, 0, 1, 0, 1), (3, 0, 0, 0, 0, 0)]
    assert _rows(questions.intent_confusion(spark, tables)) == [("q01", "q01", 1), ("q02", "none", 1)]


def test_schema_of_loose_messages_before_the_marker(spark, tables):
    assert _rows(activity.loose_feed_schema(spark, tables)) == [("a.b", 2, ["number"], "double"), ("c", 2, ["array", "null"], "string")]


def test_exported_rows_are_text(spark, tables):
    sent = [bytes(r.value).decode() for r in exports.warehouse_export(spark, tables).collect()]
    assert sorted(sent) == ["repo_name=x/a, watch_count=3", "repo_name=x/b, watch_count=None"]
