"""Graph jobs against brute force, and exact round trips of published messages."""

import collections
import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from repopulse.operators.ranks import link_ranks
from repopulse.plans import dumps, exports
from repopulse.sources import changes, snapshots, tables


def _generations(rows):
    shas = {r["sha"] for r in rows if r["sha"]}
    par = collections.defaultdict(set)
    for r in rows:
        if r["sha"]:
            for p in r["parents"] or []:
                if p["sha"] in shas:
                    par[r["sha"]].add(p["sha"])
    gen = {}
    for s in shas:
        stack = [s]
        while stack:
            x = stack[-1]
            if x in gen:
                stack.pop()
                continue
            todo = [p for p in par[x] if p not in gen]
            if todo:
                stack.extend(todo)
                continue
            gen[x] = 1 + max(gen[p] for p in par[x]) if par[x] else 0
            stack.pop()
    return gen


# Commits and repositories of invented people and projects.
COMMITS = "sha string, html_url string, commit struct<author:struct<email:string>,committer:struct<email:string>>, author struct<login:string>, committer struct<login:string>"
REPOS = "full_name string, parent struct<full_name:string>, source struct<full_name:string>"


def _commit(sha, repo, author, author_login, committer, committer_login):
    return sha, repo and f"https://code.example/{repo}/commit/{sha}", ((author,), (committer,)), (author_login,), (committer_login,)


def test_snapshot_messages_decode_back_to_the_dump(spark, sf0001):
    dump = spark.read.parquet(f"{sf0001}/commit_dump.parquet")
    messages = snapshots.encode_snapshot(dump).withColumns(
        {"msg_partition": F.lit(0), "msg_offset": F.monotonically_increasing_id(), "msg_time": F.current_timestamp()}
    )
    assert changes.rejects(messages).count() == 0
    back = snapshots.decode_snapshot_documents(messages, dump.schema)
    assert back.exceptAll(dump).count() == 0 and dump.exceptAll(back).count() == 0


def test_history_messages_parse_back_to_the_archive(spark, sf001, scratch):
    messages = exports.history_messages(spark, sf001, topic=scratch + "/history")
    schema = "commit_date timestamp, html_url string, total bigint, additions bigint, deletions bigint, full_name string"
    back = messages.select(F.from_json(F.col("value").cast("string"), schema).alias("r")).select("r.*")
    from repopulse.plans.leaderboards import commit_rows

    archive = commit_rows(spark, sf001).select(*changes.COMMIT_FIELDS)
    assert back.exceptAll(archive).count() == 0 and archive.exceptAll(back).count() == 0
    assert json.loads(messages.first()["value"].decode("utf-8"))


def test_trim_removes_the_link_fields(spark, sf001, scratch):
    out = dumps.commit_dump_trim(spark, sf001, target=scratch + "/trim")
    assert out.schema["author"].dataType.simpleString() == "struct<login:string,id:bigint,gravatar_id:string,type:string>"
    assert "html_url" not in out.columns and out.count() == spark.read.parquet(f"{sf001}/commit_dump.parquet").count()


def test_repository_trim_removes_links_and_nothing_else(spark, sf001, scratch):
    before = spark.read.parquet(f"{sf001}/repo_dump.parquet")
    after = dumps.repo_dump_trim(spark, sf001, target=scratch + "/trim")
    assert after.count() == before.count()
    assert set(after.columns) == {c for c in before.columns if not c.endswith("_url") and c != "url"} | ({"mirror_url"} & set(before.columns))
    assert not [f for f in after.schema["owner"].dataType.names if f.endswith("url")]


def test_dump_read_from_json_lines_is_unchanged(spark, sf0001, scratch):
    dump = spark.read.parquet(f"{sf0001}/repo_dump.parquet")
    dump.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{scratch}/dump")
    back = tables.read_json_lines(spark, f"{scratch}/dump", dump.schema)
    assert back.exceptAll(dump).count() == 0 and dump.exceptAll(back).count() == 0


def test_ranks_solve_the_equations_of_the_walk(spark):
    # a and b pass on to each other, d links nowhere, e is linked by none, f stands alone.
    links = [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "d", 2), ("e", "a", 1), ("e", "d", 4)]
    nodes = spark.createDataFrame([(n,) for n in "abcdef"], "node string")
    got = {r["node"]: r["rank"] for r in link_ranks(nodes, spark.createDataFrame(links, "a string, b string, weight bigint")).collect()}
    rank = dict.fromkeys("abcdef", 1 / 6)
    for _ in range(300):
        idle = rank["d"] + rank["f"]
        flow = collections.Counter()
        for a, b, weight in links:
            flow[b] += rank[a] * weight / sum(w for x, _, w in links if x == a)
        rank = {n: 0.15 / 6 + 0.85 * (idle / 6 + flow[n]) for n in rank}
    assert sum(got.values()) == pytest.approx(1)
    assert got == pytest.approx(rank, rel=0.001)
    alone = link_ranks(nodes, spark.createDataFrame([], "a string, b string, weight bigint"))
    assert {r["rank"] for r in alone.collect()} == {1 / 6}
