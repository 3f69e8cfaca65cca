"""Main text of web pages, by deducing the template that the pages of a host share.

A page is a set of tokens: its elements and its blocks of text, each with its path. Tokens
that occur equally often in each page of a host form an equivalence class. Classes that
cover nearly every page are the host's template, and what lies between them fills its
slots. A part of a page whose text is all template is left out; the others are the article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a host's pages that a class must cover to belong to the template.
SUPPORT = 0.8
#: Fewest pages that tell a host's template from its articles.
LEAST_PAGES = 3
#: Share of a page's text that shows an element to be more than what surrounds an article.
MOST_TEXT = 0.5
#: Most characters of host names and templates that are sent to every executor.
BROADCAST_CHARS = 20_000_000
#: Tasks that share a host's rows when there are more.
HOST_PARTS = 64

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements without content, and elements that don't end a block of text.
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that end an open one of their kind.
_REPEATING = frozenset("p li dt dd tr td th option".split())
#: Elements that hold a single block of text, so that none of them is a part of its own.
_TEXTUAL = _REPEATING | frozenset("h1 h2 h3 h4 h5 h6 pre blockquote figcaption".split())
#: Elements, and words in classes, ids and roles, of what surrounds an article.
_AROUND = frozenset("nav header footer aside form button head title dialog menu".split())
_AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " form header menu nav navbar navigation newsletter notice popup promo related replies share sharing sidebar social sponsored subscribe toolbar widget".split()
)


#: Of these, what can outweigh a short article, so that its size says nothing.
_REPLIES = frozenset("comment comments disqus related replies".split())


class Block(NamedTuple):
    part: int  #: number of the innermost element around it that holds more than a block
    path: str  #: that element's path
    text: str


class _Open(NamedTuple):
    name: str
    part: int
    path: str
    around: int  #: number of the innermost element around it that may surround an article
    article: int  #: and of the innermost article
    linked: bool


class _Around:
    """The elements of a page that may surround its article, by their names."""

    def __init__(self) -> None:
        self.parents, self.sizes, self.weighed = [0], [0], [False]
        self.articles = [(False, 0)]  # whether it is an article, not a main element, and what is around it
        self.article_sizes = [0]

    def shown(self) -> list[bool]:
        """Whether the text directly in each of them is part of the article after all.

        That is so for what holds the longest article element. Pages without one show it by
        most of their text outside links, or by having no text elsewhere.
        """
        own = self.sizes.copy()
        for k in range(len(own) - 1, 0, -1):
            self.sizes[self.parents[k]] += self.sizes[k]
        articles = [(is_article, size, k) for (is_article, k), size in zip(self.articles[1:], self.article_sizes[1:]) if size]
        is_article, _, holder = max(articles, default=(False, 0, 0))
        holders = set()
        while holder:
            holders.add(holder)
            holder = self.parents[holder]
        shown = self._within(holders)
        for share in () if is_article else (MOST_TEXT, 0):
            if share or not any(size for size, shows in zip(own, shown) if shows):
                shown = self._within(holders | {k for k, size in enumerate(self.sizes) if self.weighed[k] and size > share * self.sizes[0]})
        return shown

    def _within(self, holders: set[int]) -> list[bool]:
        shown = [True]
        for k in range(1, len(self.parents)):
            shown.append(k in holders and shown[self.parents[k]])
        return shown


def read_page(page: str | None) -> tuple[list[str], list[Block]]:
    """Paths of the page's elements, and its blocks of text, in order.

    A path's steps are an element's name and its classes, id and role. Text around an article
    (menus, forms, adverts, comments and the like) is left out, but not an element that is
    named like these and holds the article. Open elements are closed as their parents end.
    """
    stack = [_Open("", 0, "", 0, 0, False)]
    elements: list[str] = []
    runs: list[list[tuple[_Open, str]]] = [[]]
    surroundings = _Around()
    at, page = 0, page or ""

    def text(raw: str) -> None:
        if raw:
            inside = stack[-1]
            runs[-1].append((inside, raw))
            if not inside.linked:
                size = len(raw.strip())
                surroundings.sizes[inside.around] += size
                surroundings.article_sizes[inside.article] += size

    for m in _MARKUP.finditer(page):
        text(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            if runs[-1]:
                runs.append([])
        elif name == "br" and runs[-1]:
            runs[-1].append((stack[-1], " "))
        if m[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in _EMPTY and not m[4].endswith("/"):
            if name in _REPEATING:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name or stack[k].name not in _INLINE | _REPEATING), None)
                if depth is not None and stack[depth].name == name:
                    del stack[depth:]
            names = " ".join(filter(None, (x for g in _NAMES.findall(m[4]) for x in g))).lower() if m[4] else ""
            words = set(re.split(r"[^a-z]+", names)) if names else set()
            _, part, path, around, article, linked = stack[-1]
            if name == "body":
                around = 0
            elif name in ("article", "main"):
                if words.isdisjoint(_REPLIES):
                    article = len(surroundings.articles)
                    surroundings.articles.append((name == "article", around))
                    surroundings.article_sizes.append(0)
            elif name != "html" and (name in _AROUND or not words.isdisjoint(_AROUND_NAMES)):
                surroundings.parents.append(around)
                surroundings.sizes.append(0)
                surroundings.weighed.append((name == "form" or name not in _AROUND) and words.isdisjoint(_REPLIES))
                around = len(surroundings.parents) - 1
            if name not in _INLINE:
                elements.append(f"{path}/{name} {names}")
                if name not in _TEXTUAL:
                    part, path = len(elements), elements[-1]
            stack.append(_Open(name, part, path, around, article, linked or name == "a"))
    text(page[at:])
    shown, found = surroundings.shown(), []
    for run in runs:
        kept = [(inside, raw) for inside, raw in run if shown[inside.around]]
        if whole := " ".join("".join(html.unescape(raw) for _, raw in kept).split()):
            found.append(Block(kept[0][0].part, kept[0][0].path, whole))
    return elements, found


def _token(block: Block) -> int:
    return xxhash.xxh3_64_intdigest(f"{block.path}\n{block.text}") - 2**63


def _profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token: a digest of how often it occurs in which page, and its pages.

    ``first`` and ``last`` are the smallest and largest digest of those pages' texts, which
    differ unless all are copies of one page. Token 0 stands for the page itself.
    """
    for batch in batches:
        seen: dict[tuple[str, int, bool], list[int]] = {}
        for host, page_id, page in zip(*(batch.column(c).to_pylist() for c in ("host", "page_id", "html"))):
            elements, found = read_page(page)
            own: dict[tuple[int, bool], int] = defaultdict(int)
            for path in elements:
                own[xxhash.xxh3_64_intdigest(path) - 2**63, False] += 1
            for block in found:
                own[_token(block), True] += 1
            own[0, False] = 1
            whole = xxhash.xxh3_64_intdigest("\n".join(b.text for b in found)) - 2**63
            digests = {times: xxhash.xxh32_intdigest(f"{page_id} {times}") for times in set(own.values())}
            for (token, is_text), times in own.items():
                total = seen.get((host, token, is_text))
                if total is None:
                    seen[host, token, is_text] = [digests[times], 1, times, whole, whole]
                else:
                    total[0] += digests[times]
                    total[1] += 1
                    total[2] += times
                    total[3] = min(total[3], whole)
                    total[4] = max(total[4], whole)
        columns = list(zip(*((*key, *total) for key, total in seen.items()))) or [()] * 8
        types = [pa.string(), pa.int64(), pa.bool_(), *[pa.int64()] * 5]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["host", "token", "is_text", "vector", "pages", "times", "first", "last"])


def _join_hosts(rows: DataFrame, hosts: DataFrame, chars: int, how: str, *within: str) -> DataFrame:
    """``rows`` with the columns of their host.

    Up to ``BROADCAST_CHARS`` go to every executor, so rows stay where they are. More are
    joined by host and a part of it, dealt by the columns ``within``, so that no task gets
    all rows of a large host.
    """
    if chars <= BROADCAST_CHARS:
        return rows.join(F.broadcast(hosts), "host", how)
    parts = hosts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    part = F.pmod(F.xxhash64(*within), F.lit(HOST_PARTS)).cast("int")
    return rows.withColumn("part", part).join(parts, ["host", "part"], how).drop("part")


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, the tokens of the text in its template.

    ``pages`` has ``host``, ``page_id`` and ``html``. Occurrence vectors are as long as a host
    has pages, so each is summed up in one number. A class belongs to the template if it covers
    most of the host's pages, and either occurs about once in each or has several tokens: a
    word that fills table cells now and then has no other token that occurs as often. Hosts
    with fewer than ``LEAST_PAGES`` pages have no template.
    """
    schema = "host string, token long, is_text boolean, vector long, pages long, times long, first long, last long"
    sums = [F.sum(c).alias(c) for c in ("vector", "pages", "times")]
    tokens = pages.mapInArrow(_profile, schema).groupBy("host", "token", "is_text").agg(*sums, F.min("first").alias("first"), F.max("last").alias("last"))
    tokens = tokens.filter(F.col("pages") >= LEAST_PAGES).checkpoint()
    totals = tokens.filter("token = 0 and not is_text").select("host", F.col("pages").alias("all_pages"))
    chars = totals.agg(F.sum(F.length("host") + 8)).first()[0] or 0
    shared = _join_hosts(tokens, totals, chars, "inner", "token").filter((F.col("pages") >= SUPPORT * F.col("all_pages")) & (F.col("first") != F.col("last")))
    classes = shared.groupBy("host", "vector", "pages").agg(F.count("*").alias("size"), F.min("times").alias("times"), F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("tokens"))
    valid = classes.filter((F.size("tokens") > 0) & ((F.col("size") > 1) | (F.col("times") <= 1.2 * F.col("pages"))))
    return valid.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def article_text(page: str | None, template: frozenset[int]) -> str:
    """The page's text without the parts that hold only text of the template.

    Text of the template that stands directly among a part's own text, such as a heading that
    all articles have, belongs to it and stays.
    """
    _, found = read_page(page)
    if template:
        own = {block.part for block in found if _token(block) not in template}
        found = [block for block in found if block.part in own]
    return "\n\n".join(block.text for block in found)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the article of each page.

    ``pages`` has these and ``html``. Character references are decoded, white space in a block
    becomes one blank, and blocks are joined by an empty line. Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and reader comments are left out, and so are parts
    whose text is the same on most pages of the host.

    A null or empty page gives an empty text. Pages with a null url, or one
    without a host, are taken as pages of one host. Repeated rows are kept; an empty table gives
    no rows, and other columns are not read.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))

    @F.arrow_udf("string")
    def article(pages: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array((article_text(page.as_py(), frozenset(template.as_py() or ())) for page, template in zip(pages, templates)), pa.string())

    templates = host_templates(hosted).checkpoint()
    chars = templates.agg(F.sum(F.length("host") + 8 * F.size("template"))).first()[0] or 0
    return _join_hosts(hosted, templates, chars, "left", "page_id", "url").select("page_id", "url", article("html", "template").alias("text"))
