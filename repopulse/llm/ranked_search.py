"""Ranked search by the words of a query, with the best position algorithm.

Documents are indexed in blocks. In a block, each term has a list of its documents by
falling impact. A search reads the lists of its terms in parallel and looks up each document
it meets in the other lists at once. The best position of a list is the last one before
which every position has been seen, read or looked up. A document not met yet has at most the
impacts at the best positions, so the search stops once their sum is below the last score kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters of queries that are searched for at once; more take further passes over the index.
QUERY_CHARS = 8_000_000
#: Postings of an indexed block, about.
BLOCK_POSTINGS = 1_000_000
#: Postings read from each list before the first look at the best positions.
FIRST_READ = 32

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TERMS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_TERMS).split() if text else []


class ImpactLists:
    """The postings of a block of documents, each list by falling impact."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((doc, -impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.bounds = np.searchsorted(term[order], np.arange(n_terms + 1))
        key = term[order] * n_docs + self.doc
        self._place = np.argsort(key)
        self._key, self._n_docs = key[self._place], n_docs

    def places(self, lists: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Direct access: where each document stands in each list, -1 if it doesn't."""
        keys = (lists[:, None] * self._n_docs + docs).ravel()
        at = np.minimum(np.searchsorted(self._key, keys), len(self._key) - 1)
        return np.where(self._key[at] == keys, self._place[at], -1).reshape(len(lists), len(docs))

    def best(self, lists: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores among which are the ``k`` best, ties included, that reach ``floor``."""
        lists = lists[self.bounds[lists + 1] > self.bounds[lists]]
        first, end = self.bounds[lists], self.bounds[lists + 1]
        best, read, step = first.copy(), first.copy(), FIRST_READ
        unseen, met = np.ones(len(self.doc), bool), np.zeros(self._n_docs, bool)
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while len(lists):
            # No document that was not met yet scores more than the sum of impacts at the best positions.
            ahead = np.where(best == first, best, best - 1)
            limit = int(np.where(best < end, self.impact[np.minimum(ahead, end - 1)], 0).sum())
            if limit < floor or limit == 0:
                break
            upto = np.minimum(read + step, end)
            new = np.unique(np.concatenate([self.doc[a:b] for a, b in zip(read, upto)]))
            new, read, step = new[~met[new]], upto, 2 * step
            met[new] = True
            places = self.places(lists, new)
            docs = np.concatenate([docs, new])
            scores = np.concatenate([scores, np.where(places >= 0, self.impact[places], 0).sum(axis=0)])
            unseen[places[places >= 0]] = False
            for i, (a, b) in enumerate(zip(best, end)):
                gap = a + unseen[a:b].argmax() if a < b else b
                best[i] = gap if gap < b and unseen[gap] else b
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        kept = scores >= max(floor, 1)
        return docs[kept], scores[kept]


class TopScores:
    """The ``k`` best documents of a query so far; of equal scores the smaller doc_id is better."""

    def __init__(self, k: int):
        self.k, self.doc_id, self.score = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def floor(self) -> int:
        return int(self.score[-1]) if len(self.score) == self.k else 1

    def add(self, doc_id: np.ndarray, score: np.ndarray) -> None:
        doc_id, score = np.concatenate([self.doc_id, doc_id]), np.concatenate([self.score, score])
        order = np.lexsort((doc_id, -score))[: self.k]
        self.doc_id, self.score = doc_id[order], score[order]


def index_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text) and ``terms`` with ``times``, those of the vocabulary."""
    numbers = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value.get
        for batch in batches:
            n, found = [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                n.append(len(words))
                found.append(Counter(map(number, words)))
                found[-1].pop(None, None)
            columns = [pa.array([list(part(f)) for f in found], pa.list_(pa.int32())) for part in (dict.keys, dict.values)]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), *columns], names=["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(index, "doc_id long, n long, terms array<int>, times array<int>")


def _search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each query; the queries are few enough to be sent to every task."""
    wanted: dict[int, set[bytes]] = {}
    for row in queries.toLocalIterator():
        wanted.setdefault(row["item_id"], set()).update(terms(row["text"]))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
    lists = {item: np.array(sorted(vocabulary[t] for t in own), np.int64) for item, own in wanted.items()}

    indexed = index_terms(docs, vocabulary).checkpoint()
    total = indexed.filter("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in indexed.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        frequency[row["term"]] = row["count"]
    n_docs, n_terms = total["docs"], max(total["terms"] or 0, 1)
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequency + 1))).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((lists, weight))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, weight = shared.value
        tops = {item: TopScores(k) for item in lists}

        def search_block(block: list[pa.RecordBatch]) -> None:
            held = pa.Table.from_batches(block)
            doc_id, n = (held[c].to_numpy() for c in ("doc_id", "n"))
            term, times = (held[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            doc = np.repeat(np.arange(len(n)), held["terms"].combine_chunks().value_lengths().to_numpy())
            length = 50 + 50 * n * n_docs // n_terms
            impact = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
            postings = ImpactLists(term, doc, impact, len(n), len(weight))
            for item, own in lists.items():
                found, score = postings.best(own, k, tops[item].floor)
                tops[item].add(doc_id[found], score)

        block, size = [], 0
        for batch in batches:
            block.append(batch)
            size += len(batch.column("terms").flatten()) + len(batch)
            if size > BLOCK_POSTINGS:
                search_block(block)
                block, size = [], 0
        if size:
            search_block(block)
        for item, top in tops.items():
            if len(top.score):
                yield pa.record_batch([pa.array([item] * len(top.score), pa.int64()), pa.array(top.doc_id), pa.array(top.score)], names=["item_id", "doc_id", "score"])

    found = indexed.filter("size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text. A document's score sums over the
    query's different terms: rare terms weigh more, repeats add less and less, and long
    documents need more of them. Equal scores go by doc_id. Documents without any of the terms
    are not returned, so a query without terms has no rows.

    A null text has no terms. Rows without an id take no part. Queries with equal item_id are
    one query with the terms of all; document rows with equal doc_id are documents of their own.
    """
    docs, queries = docs.filter("doc_id is not null"), queries.filter("item_id is not null").select("item_id", "text")
    passes = (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS + 1

    own_pass = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    return reduce(DataFrame.union, (_search(docs, queries.filter(own_pass == p), k) for p in range(passes)))
