"""Corpus operators against plain Python on small rows made up for these tests."""

import os
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates
from repopulse.llm import language_id, page_templates
from repopulse.llm.fair_mixing import fair_mix, mixed_documents
from repopulse.llm.fingerprints import near_duplicates
from repopulse.llm.language_id import identify_languages
from repopulse.llm.packing import WordTokenizer, best_two_fit, pack_documents
from repopulse.llm.page_templates import extract_main_text
from repopulse.llm.quality_rules import ablation, ledger
from repopulse.llm.repeated_lines import drop_repeated_lines
from repopulse.llm.repeated_phrases import remove_repeated_passages
from repopulse.llm.vantage_trees import nearest_neighbours
from repopulse.llm.weak_quality import score_quality

DOCS = "doc_id long, text string, source string, n_lines string"
SHARED = "A Notice that stands in every one of these files"
PASSAGE = " ".join(f"w{k}" for k in range(30))
ROWS = [
    (1, f"{SHARED}\nfirst text\n\n{PASSAGE} end", "a", "x"),
    (2, f"  {SHARED.upper()}\t\nsecond text", "a", "x"),
    (3, f"{SHARED}\n{SHARED}\nthird", None, None),
    (4, None, "b", None),
    (5, "", "b", None),
    (6, f"start {PASSAGE} x {PASSAGE}", "b", None),
    (7, f"start {PASSAGE} x {PASSAGE}", "b", None),
    (8, "so " * 5000, None, None),
]
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3)


def test_shared_lines_stay_in_the_largest_doc_id(docs):
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert got[1] == (f"first text\n\n{PASSAGE} end", 4, 1)
    assert got[2] == ("second text", 2, 1)
    assert got[3] == (f"{SHARED}\n{SHARED}\nthird", 3, 0)
    assert got[4] == got[5] == ("", 1, 0)


def test_later_windows_are_removed(docs):
    seen, want = set(), {}
    for doc_id, text, *_ in ROWS:
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[doc_id] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()} == want


def test_a_repeated_row_keeps_its_words(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (2, f"{PASSAGE} new"), (3, f"{PASSAGE} or {PASSAGE}"), (3, f"{PASSAGE} or {PASSAGE}")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, PASSAGE), (1, PASSAGE), (2, "new"), (3, "or"), (3, "or")]


def test_near_duplicates_share_the_smallest_doc_id(docs):
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert (got[4].fingerprint, got[4].component_id, got[5].component_id) == (0, 4, 4)
    assert (got[6].component_id, got[7].component_id, got[8].component_id) == (6, 6, 8)


def test_one_row_stays_of_each_group(spark):
    other = " ".join(f"v{k}" for k in range(40))
    rows = [(1, PASSAGE), (1, PASSAGE), (2, PASSAGE), (3, other), (None, "a text without an id")]
    got = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, PASSAGE), (3, other)]


def test_mix_reaches_its_targets(spark):
    rows = [(k, "w " * (1 + k % 7), "abc"[k % 3]) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = fair_mix(docs).collect()
    for source in "abc":
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=10)
    assert all(r.taken <= 3 * r.size for r in got)
    assert Counter(r.doc_id for r in mixed_documents(docs).collect()) == {r.doc_id: r.times for r in got if r.times}


def test_packing_is_a_round_trip(docs):
    pieces = pack_documents(docs, TOKENIZER, 64, with_ids=True).collect()
    tokenizer = WordTokenizer(TOKENIZER)
    for doc_id, text, *_ in ROWS:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        whole = tokenizer._tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [i for p in own for i in p.ids] == whole
    ends = Counter()
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 64


def test_two_documents_replace_the_smallest():
    sequence, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert np.bincount(sequence, weights=[6, 3, 2, 2]).tolist() == [10, 3]


def test_rules_and_their_costs(spark, docs):
    got = {r.doc_id: r for r in ledger(docs).collect()}
    assert (got[6].n_words, got[6].n_repeat_words, got[8].n_repeat_words) == (62, 60, 5000)
    assert (got[3].n_dup_lines, got[4].n_words, got[4].failures & 1) == (1, 0, 1)
    costs = {r.rule: (r.n_failed, r.n_only_this) for r in ablation(ledger(docs), "base").collect()}
    assert costs["repeated_words"] == (4, 4)  # 6, 7, 8, and 3 with its line written twice


def test_exact_search_finds_the_nearest(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (400, 6)).astype(float)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.filter("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect()
    for q in range(0, 400, 50):
        if vectors[q].any():
            want = sorted((-float(vectors[q] @ v), k) for k, v in enumerate(vectors) if k != q and v.any())[:5]
            assert [(-r.score, r.vec_id) for r in got if r.query_id == q] == want


@pytest.mark.parametrize("broadcast_chars", [page_templates.BROADCAST_CHARS, 0])
def test_articles_lose_what_surrounds_them(spark, monkeypatch, broadcast_chars):
    monkeypatch.setattr(page_templates, "BROADCAST_CHARS", broadcast_chars)
    page = '<html><nav>Menu</nav><div class="ad">Buy</div><article><h1>T &amp; x</h1><p>One<br>two <b>%s</b><p>three</article><div id="comments">No</div><footer>End</footer>'
    rows = [(k, f"http://h.example/{k}", page % ("word " * (k + 9))) for k in range(5)] + [(9, None, None)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "T & x\n\nOne two " + " ".join(["word"] * 9) + "\n\nthree"
    assert got[9] == ""


def articles_of(spark, page, n=6):
    """Articles of a host's pages, in which %s stands for words of the page's own."""
    own = [" ".join(f"own{k}x{w}" for w in range(12)) for k in range(n)]
    rows = [(k, f"http://h.example/{k}", page.replace("%s", own[k])) for k in range(n)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    return [(got[k], own[k]) for k in range(n)]


@pytest.mark.parametrize("broadcast_chars", [page_templates.BROADCAST_CHARS, 0])
def test_text_on_every_page_is_template(spark, monkeypatch, broadcast_chars):
    monkeypatch.setattr(page_templates, "BROADCAST_CHARS", broadcast_chars)
    page = '<body><div class="c1"><p>Home</p><p>News</p></div><div class="c2"><h2>Summary</h2><p>%s</p></div><div class="c1">Buy our book</div></body>'
    for got, own in articles_of(spark, page):
        assert got == f"Summary\n\n{own}"
    for got, own in articles_of(spark, page.replace("%s", "The same text"), 4) + articles_of(spark, page, 2):
        assert "Home" in got and "Summary" in got  # copies of one page, or two pages, tell no template


def test_sections_beside_the_longest_stay(spark):
    page = '<body><div class="lead"><p>Lead %s</p></div><div class="text"><div class="inner"><p>%s</p><p>More %s</p></div></div></body>'
    for got, own in articles_of(spark, page):
        assert got == f"Lead {own}\n\n{own}\n\nMore {own}"


@pytest.mark.parametrize(
    "page",
    [
        '<body><div id="page" class="has-sidebar"><div class="menu"><a>Home</a></div><p>%s</p><div class="sidebar">Side</div></div></body>',
        '<div class="content-sidebar-wrap"><article><p>%s</p></article><div id="comments"><article class="comment">A long reply that says more than %s</article></div></div>',
        '<form id="all"><main class="c1"><p>%s</p></main><footer>End</footer></form>',
        '<article><p>%s</p></article><div class="ad">An advert with more text than the article itself, which is short, so that it weighs more than all of the rest of the page</div>',
    ],
)
def test_names_do_not_hide_an_article(page):
    own = "The words of the article, which are most of this page"
    assert page_templates.article_text(page.replace("%s", own), frozenset()) == own


def test_sections_named_like_surroundings_stay_without_others():
    page = '<div class="menu"><a>Home</a></div><div class="widget">One part</div><div class="widget">Part two</div><div class="widget">Part 3</div><footer>End</footer>'
    assert page_templates.article_text(page, frozenset()) == "One part\n\nPart two\n\nPart 3"


def test_models_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify_languages(docs, docs.filter("doc_id % 3 != 1")).filter("doc_id % 3 = 1 and lang is not null").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = score_quality(docs).join(labels.withColumnRenamed("quality", "good"), "doc_id").select("quality", "good").collect()
    assert sum((r.quality >= 0.5) == bool(r.good) for r in judged) > 0.95 * len(judged)


def test_few_texts_also_set_the_temperature(spark, monkeypatch):
    held_out, temperature = [], language_id.temperature
    monkeypatch.setattr(language_id, "temperature", lambda scores, y: held_out.append(len(y)) or temperature(scores, y))
    rows = [(k, f"the cat and the dog {k}" if k % 2 else f"der Hund und die Katze {k}", "en" if k % 2 else "de") for k in range(20)] + [(20, "le chat et le chien", "fr")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(labelled, labelled).collect()
    assert held_out == [4]
    assert all(r.lang_pred == r.lang for r in got)


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.filter("doc_id < 0")
    for operator in (drop_repeated_lines, remove_repeated_passages, near_duplicates, fair_mix, ledger, score_quality, lambda d: pack_documents(d, TOKENIZER)):
        assert operator(none).count() == 0
