"""Decoding enveloped change events: acceptance, reasons, typed fields, repair."""

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from repopulse.functions.columns import day_category, repo_name_from_url
from repopulse.operators import flatten
from repopulse.sources import changes

# A made-up commit event for an invented repository and person.
EVENT = {
    "_id": {"_id": {"$oid": "0123456789abcdef01234567"}, "copyingData": True},
    "operationType": "insert",
    "documentKey": {"_id": {"$oid": "0123456789abcdef01234567"}},
    "fullDocument": {
        "html_url": "https://code.example/acme/widget/commit/abc",
        "commit": {"committer": {"date": "2011-04-27T16:44:59Z"}},
        "stats": {"total": 12, "additions": 7, "deletions": 5},
    },
}
SCHEMA = {"type": "string", "optional": False}


def _messages(spark, values):
    rows = [(0, i, None if v is None else bytearray(v.encode("utf-8"))) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, value binary").withColumn(
        "msg_time", F.current_timestamp()
    )


def test_each_text_is_parsed_once(spark, scratch, capsys):
    _messages(spark, ["{}"]).write.parquet(f"{scratch}/topic")
    changes.classify(spark.read.parquet(f"{scratch}/topic")).explain("codegen")
    code = capsys.readouterr().out.partition("Generated code")[2]
    assert code.count("VariantExpressionEvalUtils.parseJson(") == 2  # the envelope and the payload in it


def test_escaped_and_inline_payloads_decode_to_the_same_row(spark):
    escaped = json.dumps({"schema": SCHEMA, "payload": json.dumps(EVENT)})
    inline = json.dumps({"schema": SCHEMA, "payload": EVENT})
    rows = changes.flat_commits(_messages(spark, [escaped, inline])).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert rows[0]["total"] == 12 and rows[0]["full_name"] == "acme/widget"


def test_each_bad_message_is_rejected_with_its_reason(spark):
    values = [
        None,
        "{not json",
        "[1, 2]",
        json.dumps({"schema": SCHEMA}),
        json.dumps({"schema": SCHEMA, "payload": None}),
        json.dumps({"schema": SCHEMA, "payload": "{truncated"}),
        json.dumps({"schema": SCHEMA, "payload": "[1]"}),
        json.dumps({"schema": SCHEMA, "payload": 5}),
        json.dumps({"schema": SCHEMA, "payload": json.dumps(EVENT)}),
    ]
    got = {r["msg_offset"]: r["reason"] for r in changes.rejects(_messages(spark, values)).collect()}
    assert got == {
        0: "null_value",
        1: "invalid_json",
        2: "invalid_json",
        3: "no_payload",
        4: "null_payload",
        5: "bad_payload",
        6: "bad_payload",
        7: "bad_payload",
    }
    assert changes.decode(_messages(spark, values)).count() == 1


def test_wrongly_typed_field_is_null_and_siblings_survive(spark):
    event = json.loads(json.dumps(EVENT))
    event["fullDocument"]["stats"]["total"] = "12"
    row = changes.flat_commits(_messages(spark, [json.dumps({"schema": SCHEMA, "payload": json.dumps(event)})])).first()
    assert row["total"] is None and row["additions"] == 7 and row["deletions"] == 5


def test_event_without_document_gives_a_row_of_nulls(spark):
    event = {"_id": {"_data": "82"}, "operationType": "delete", "documentKey": {"_id": {"$oid": "x"}}}
    msgs = _messages(spark, [json.dumps({"schema": SCHEMA, "payload": json.dumps(event)})])
    row = changes.flat_commits(msgs).first()
    assert all(v is None for v in row)
    header = changes.decode(msgs).first()
    assert header["has_document"] is False and header["resume_token"] == "82" and header["copying_data"] is None


def test_repair_unescaped_payload(spark):
    broken = '{"schema": {"type": "string"}, "payload": "' + json.dumps(EVENT) + '"}'
    valid = json.dumps({"schema": SCHEMA, "payload": json.dumps(EVENT)})
    df = spark.createDataFrame([(broken,), (valid,)], "t string")
    fixed = df.select(changes.repair_envelope(F.col("t")).alias("r")).collect()
    assert json.loads(fixed[0]["r"])["payload"] == EVENT


def test_day_category_and_repository_name(spark):
    df = spark.createDataFrame(
        [("2013-08-10T00:00:00Z",), ("2013-08-10T23:30:00-07:00",), (None,)], "s string"
    ).select(day_category(F.to_timestamp("s")).alias("c"))
    assert [r["c"] for r in df.collect()] == ["latest", "all time", "all time"]
    urls = ["https://h.example/a/b/commit/1", "https://h.example/a/commit/commit/1", "https://h.example/a/bc", None]
    names = spark.createDataFrame([(u,) for u in urls], "u string").select(repo_name_from_url(F.col("u")).alias("n"))
    assert [r["n"] for r in names.collect()] == ["a/b", "a/commit", None, None]


def _python_reason(v):
    if v is None:
        return "null_value"
    try:
        o = json.loads(v.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "invalid_json"
    if not isinstance(o, dict):
        return "invalid_json"
    if "payload" not in o:
        return "no_payload"
    p = o["payload"]
    if p is None:
        return "null_payload"
    if isinstance(p, dict):
        return None
    if isinstance(p, str):
        try:
            return None if isinstance(json.loads(p), dict) else "bad_payload"
        except ValueError:
            return "bad_payload"
    return "bad_payload"


def test_reasons_match_a_plain_json_parser(spark, data_root):
    for scale in ["sf0.01", "odd"]:
        for feed in ["commit_feed", "repo_feed"]:
            path = f"{data_root}/{scale}/{feed}.parquet"
            expected = {
                (r["msg_partition"], r["msg_offset"]): _python_reason(r["value"])
                for r in pq.read_table(path).to_pylist()
            }
            got = {
                (r["msg_partition"], r["msg_offset"]): r["reason"]
                for r in changes.classify(spark.read.parquet(path)).select(*changes.MESSAGE_KEY, "reason").collect()
            }
            assert got == expected


def test_last_of_repeated_keys_wins_and_text_after_an_object_is_rejected(spark):
    whole = '{"payload": null, "payload": {"operationType": "insert", "operationType": "delete"}}'
    msgs = _messages(spark, [whole, whole + " trailing", '{"payload": "{} trailing"}'])
    assert [r["operation_type"] for r in changes.decode(msgs).collect()] == ["delete"]
    assert [r["reason"] for r in changes.rejects(msgs).orderBy("msg_offset").collect()] == ["invalid_json", "bad_payload"]


def test_loose_objects_flatten_to_leaf_paths_until_the_marker(spark):
    values = ['{"a": {"b": 1, "b": 2}, "c": [1], "d": {}}', '{"a": 1} trailing', "[1]", '"EOF"', '{"late": 1}']
    leaves = flatten.flatten_objects(flatten.until_marker(_messages(spark, values)))
    assert {(r["msg_offset"], r["path"], r["j"]) for r in leaves.withColumn("j", F.to_json("leaf")).collect()} == {(0, "a.b", "2"), (0, "c", "[1]")}
