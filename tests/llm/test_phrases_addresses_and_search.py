"""Collocations, address models and ranked search against plain Python on rows made up for these tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.llm import collocations as cl
from repopulse.llm import ranked_search
from repopulse.llm.url_models import judge_urls

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def made_up_texts(n: int) -> list[str | None]:
    rng = random.Random(5)
    words = ["New", "york", "of", "the", "CITY", "Élan", "É", "x-1", "\x1codd"] + [f"w{k}" for k in range(40)]
    texts = []
    for _ in range(n):
        own = [rng.choice(words[: rng.choice((5, 49))]) for _ in range(rng.randrange(60))]
        texts.append("".join(w + rng.choice((" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\v", "\r\n")) for w in own))
    return texts + [None, "", " \n", "!?", "the same words again " * 3000]


def expected_collocations(rows, threshold, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        total[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        covered = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("threshold, gathered", [(4, cl.GATHERED), (30, 500)])
def test_collocations_are_exact(spark, monkeypatch, threshold, gathered):
    monkeypatch.setattr(cl, "GATHERED", gathered)
    rows = [(("en", "de", None)[k % 3], t) for k, t in enumerate(made_up_texts(300))] * 2
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("count", F.lit("x")).repartition(5)
    assert sorted(map(tuple, cl.collocations(docs, threshold, top=40).collect())) == expected_collocations(rows, threshold, 40)


def test_summaries_over_their_capacity_lose_nothing_frequent():
    import pyarrow as pa

    rng = np.random.default_rng(2)
    counts, threshold = Counter(), 20
    columns = {"part": [], "mass": [], "hashes": [], "counts": []}
    for _ in range(60):
        hashes, times = np.unique(np.r_[rng.integers(0, 60, 100), rng.integers(100, 10**6, 4000)].astype(np.uint64), return_counts=True)
        counts.update(dict(zip(hashes.tolist(), times.tolist())))
        columns["part"] += [7]
        columns["mass"] += [None]
        columns["hashes"] += [hashes.tobytes()]
        columns["counts"] += [times.astype(np.uint32).tobytes()]
    first = pa.record_batch({"part": [7], "mass": [sum(counts.values())], "hashes": pa.array([None], pa.binary()), "counts": pa.array([None], pa.binary())})
    rest = pa.record_batch({"part": columns["part"], "mass": pa.array(columns["mass"], pa.int64()), "hashes": columns["hashes"], "counts": columns["counts"]})
    survivors = set(np.concatenate([b.column("hash").to_numpy() for b in cl._summarise([first, rest], threshold)]).tolist())
    assert {h for h, n in counts.items() if n >= threshold} <= survivors
    assert len(survivors) <= sum(counts.values()) // threshold + 1 < len(counts)


def expected_matches(docs, queries, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    found = {d: Counter(term.findall((t or "").translate(LOWER))) for d, t in docs}
    n_docs, n_terms = sum(map(bool, found.values())), sum(sum(c.values()) for c in found.values())
    frequency = Counter(t for c in found.values() for t in c)
    out = []
    for item, text in queries:
        scores = Counter()
        for t in set(term.findall((text or "").translate(LOWER))):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
            for d, c in found.items():
                if c[t]:
                    scores[d] += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * (50 + 50 * sum(c.values()) * n_docs // n_terms)))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted((-s, d) for d, s in scores.items() if s)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("postings, query_chars", [(ranked_search.BLOCK_POSTINGS, ranked_search.QUERY_CHARS), (200, 300)])
def test_search_ranks_like_a_full_scan(spark, monkeypatch, postings, query_chars):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", query_chars)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 4)
    docs = list(enumerate(made_up_texts(400) + ["ties are equal"] * 30))
    queries = [(0, "the new CITY, w3"), (1, "equal"), (2, None), (3, "not there"), (4, " ".join(f"w{k} É" for k in range(40))), (5, "of the")] + [(k, f"w{k}") for k in range(6, 40)]
    table = spark.createDataFrame(docs + [(None, "of the")], "doc_id long, text string").withColumn("terms", F.lit(1)).repartition(3)
    got = ranked_search.search(table, spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert sorted(map(tuple, got.collect())) == expected_matches(docs, queries, 7)


def test_a_block_gives_only_what_can_be_among_the_best():
    n = 20_000
    postings = ranked_search.ImpactLists(np.repeat([0, 1], n), np.tile(np.arange(n), 2), np.tile(np.arange(n)[::-1] + 1, 2), n, 2)
    docs, scores = postings.best(np.array([0, 1]), 5, 1)
    assert sorted(docs.tolist()) == [0, 1, 2, 3, 4]
    assert postings.best(np.array([0, 1]), 5, 2 * n + 1)[0].size == 0


def test_addresses_are_judged_by_the_longest_rule_and_then_by_spelling(spark):
    sites = [f"http://Shop{k}.example.net/{p}/cheap-pills-{k}" for k in range(60) for p in ("de", "fr")] + [f"https://read{k}.example.org/fr/long-story-{k}?x=1" for k in range(60)]
    odd = [
        ("http://A.Example.NET/en/Page?q#x", "a.example.net", "/en/Page", "example.net/en/", "allow"),
        ("http://example.net", "example.net", "", None, None),
        ("http://myexample.com/de/x", "myexample.com", "/de/x", None, None),
        ("x://example.com/de/://net/", "example.com", "/de/://net/", "example.com/de/", "block"),
        ("http://other.example/cheap-pills-7000", "other.example", "/cheap-pills-7000", None, "block"),
        ("http://other.example/long-story-7000", "other.example", "/long-story-7000", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
    ]
    rows = [(k, u, "x") for k, u in enumerate([u for u, *_ in odd] + sites)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string").repartition(4)
    got = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    for k, (_, host, path, rule, verdict) in enumerate(odd):
        assert (got[k].host, got[k].path, got[k].rule) == (host, path, rule)
        assert verdict in (None, got[k].verdict)
    assert len(got) == len(rows)
    alone = judge_urls(pages.filter("page_id in (1, 4, 7)"), RULES).collect()
    assert {r.verdict for r in alone} == {"allow"}


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    queries = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert cl.collocations(docs).count() == ranked_search.search(docs, queries).count() == 0
    assert ranked_search.search(queries.withColumnRenamed("item_id", "doc_id"), queries.filter("item_id < 0")).count() == 0
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
