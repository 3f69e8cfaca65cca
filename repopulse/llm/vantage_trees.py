"""Nearest neighbours by inner product, with one vantage-point tree per shard.

The largest inner product is turned into the smallest distance by one more dimension that
brings all vectors to the length of the longest (and is zero in queries). Each shard builds
a tree over its vectors; a query skips a branch if, by the triangle inequality, the branch
lies further away than its worst neighbour so far. ``relax`` above one shrinks what counts as
near enough, which skips more branches and may miss neighbours; at one the search is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
#: Shards hold about so many vectors; small tables still get a few shards, to use several tasks.
SHARD_VECTORS, LEAST_SHARDS = 50_000, 12
QUERIES_AT_ONCE = 1024


class VantageTree:
    """Over the different vectors among ``vectors``; equal ones share an entry and keep their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, keep: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
        first = np.flatnonzero(new)
        self.vectors, self.keep, self.longest = vectors[first], keep, longest
        # No query needs more than the smallest ids among equal vectors.
        self.ids = [ids[a : min(a + keep, b)] for a, b in zip(first, np.r_[first[1:], len(ids)])]
        self.first_id = ids[first]
        lengths = (self.vectors**2).sum(axis=1)
        self._lifted = np.c_[self.vectors, np.sqrt(np.maximum(longest**2 - lengths, 0))]
        self.root = self._node(np.arange(len(first)))

    def _node(self, rows: np.ndarray):
        """A leaf's rows, or (vantage point, [(nearest, furthest, child), ...])."""
        if len(rows) <= LEAF:
            return rows
        points = self._lifted[rows]
        # A point far from the middle tells near from far best.
        vantage = points[np.linalg.norm(points - points.mean(axis=0), axis=1).argmax()]
        away = np.linalg.norm(points - vantage, axis=1)
        order = np.argsort(away, kind="stable")
        halves = np.array_split(order, 2)
        return vantage, [(away[h[0]], away[h[-1]], self._node(rows[h])) for h in halves]

    def search(self, queries: np.ndarray, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and entries of each query's best ``keep``, best first; -1 where there are fewer."""
        n, keep = len(queries), self.keep
        scores, entries = np.full((n, keep), -np.inf), np.full((n, keep), -1)
        lifted = np.c_[queries, np.zeros(n)]
        reach = (queries**2).sum(axis=1) + self.longest**2
        homes: dict[int, np.ndarray] = {}

        def score(rows: np.ndarray, who: np.ndarray) -> None:
            found = queries[who] @ self.vectors[rows].T
            better = found.max(axis=1) >= scores[who, -1]
            who, found = who[better], found[better]
            all_scores = np.c_[scores[who], found]
            all_entries = np.c_[entries[who], np.broadcast_to(rows, found.shape)]
            ids = np.where(all_entries < 0, np.iinfo(np.int64).max, self.first_id[all_entries])
            best = np.lexsort((ids, -all_scores), axis=1)[:, :keep]
            scores[who], entries[who] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_entries, best, 1)

        def beyond(distance: np.ndarray, low: float, high: float) -> np.ndarray:
            return np.maximum(low - distance, distance - high)

        def home(node, who: np.ndarray) -> None:
            """Each query first sees the leaf it would belong to, for a good bound."""
            if isinstance(node, np.ndarray):
                homes[id(node)] = who
                return score(node, who)
            vantage, ((_, edge, near), (_, _, far)) = node
            inside = np.linalg.norm(lifted[who] - vantage, axis=1) <= edge
            for child, own in ((near, who[inside]), (far, who[~inside])):
                if len(own):
                    home(child, own)

        def visit(node, who: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                who = np.setdiff1d(who, homes.get(id(node), []), assume_unique=True)
                return score(node, who) if len(who) else None
            vantage, children = node
            distance = np.linalg.norm(lifted[who] - vantage, axis=1)
            for low, high, child in children:
                worst = np.sqrt(np.maximum(reach[who] - 2 * scores[who, -1], 0))
                own = who[beyond(distance, low, high) * relax <= worst + 1e-9 * self.longest]
                if len(own):
                    visit(child, own)

        home(self.root, np.arange(n))
        visit(self.root, np.arange(n))
        return scores, entries


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows, summed from the first component on, so that equal rows give equal sums."""
    total = np.zeros(len(a))
    for k in range(a.shape[1]):
        total += a[:, k] * b[:, k]
    return total


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (in double precision), ties to the smaller vec_id; a query never finds its own vec_id.

    Vectors that are null, all zeros, or hold a null, infinite or not-a-number component take no
    part, nor do they as queries. Vectors of different lengths are not compared. Where fewer than
    ``k`` remain, all are returned. A vec_id should occur once; repeated rows are found repeatedly.
    """
    usable = "embedding is not null and exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    as_doubles = F.col("embedding").cast("array<double>")
    rows, asked = (t.filter(usable).select("vec_id", as_doubles.alias("embedding")) for t in (vectors, queries))
    count, longest = rows.select(F.count("*"), F.max(F.expr("sqrt(aggregate(embedding, 0D, (s, x) -> s + x * x))"))).first()
    shards = max(LEAST_SHARDS, -(-count // SHARD_VECTORS))
    size = F.size("embedding").alias("size")
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), size, F.lit(0).alias("is_query"), "vec_id", "embedding")
    sent = asked.select(F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"), size, F.lit(1).alias("is_query"), "vec_id", "embedding")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come shard by shard, and in each the vectors before the queries."""
        now, parts, tree = None, [], None
        for batch in batches:
            keys = np.c_[tuple(batch.column(c).to_numpy().astype(np.int64) for c in ("shard", "size", "is_query"))]
            edges = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1), True])
            for a, b in zip(edges[:-1], edges[1:]):
                shard, dims, is_query = keys[a]
                if now != (shard, dims):
                    now, parts, tree = (shard, dims), [], None
                ids = batch.column("vec_id")[a:b].to_numpy()
                values = batch.column("embedding")[a:b].flatten().to_numpy().reshape(-1, dims) + 0.0
                if not is_query:
                    parts.append((ids, values))
                elif parts:
                    tree = tree or VantageTree(*map(np.concatenate, zip(*parts)), longest * (1 + 1e-12), k + 1)
                    for at in range(0, b - a, QUERIES_AT_ONCE):
                        yield found(tree, ids[at : at + QUERIES_AT_ONCE], values[at : at + QUERIES_AT_ONCE])

    def found(tree: VantageTree, ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        _, entries = tree.search(values, relax)
        query, place = np.nonzero(entries >= 0)
        entry = entries[query, place]
        scores = _products(values[query], tree.vectors[entry])
        copies = np.array([len(tree.ids[e]) for e in entry], np.int64)
        query, scores = np.repeat(query, copies), np.repeat(scores, copies)
        others = np.concatenate([tree.ids[e] for e in entry]) if len(entry) else np.empty(0, np.int64)
        own = others != ids[query]
        query, scores, others = query[own], scores[own], others[own]
        order = np.lexsort((others, -scores, query))
        query, scores, others = query[order], scores[order], others[order]
        starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.empty(0, np.int64)
        best = np.arange(len(query)) - np.repeat(starts, np.diff(np.r_[starts, len(query)])) < k
        return pa.record_batch([pa.array(x[best]) for x in (ids[query], others, scores)], names=["query_id", "vec_id", "score"])

    ordered = dealt.union(sent).repartition("shard").sortWithinPartitions("shard", "size", "is_query")
    each = ordered.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
