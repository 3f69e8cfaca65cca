"""Removing passages that occur earlier in the corpus, located by phrase automata.

Every window of text is represented by one short phrase in it, the one with the smallest
hash, so equal windows have equal phrases. Phrases that occur twice are confirmed by an
exact count. Documents are dealt to shards; each compiles an Aho-Corasick automaton of the
recurring phrases that its documents hold and streams their texts through it. Only windows
around a located phrase are then compared across the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.llm.seen_twice import SeenTwice
from repopulse.llm.words import split_words, word_bounds

#: Words in a phrase.
PHRASE = 8
#: Documents that share an automaton, about.
SHARD_DOCS = 2048
#: Most ids of copied documents that are sent to every executor, of 8 bytes each.
BROADCAST_COPIES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)


class _Powers:
    """Powers of the hash's base and of its inverse, modulo 2**64, for texts up to the longest so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def until(cls, n: int) -> None:
        if n > len(cls.up):
            size = max(2 * len(cls.up), n)
            steps = [np.full(size, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64))]
            for step in steps:
                step[0] = 1
            cls.up, cls.down = map(np.cumprod, steps)


def phrase_hashes(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of ``PHRASE`` words, from sums of powers over the text's bytes."""
    _Powers.until(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTES[np.frombuffer(joined, np.uint8)] * _Powers.up[: len(joined)], out=sums[1:])
    a, b = starts[: len(starts) - PHRASE + 1], ends[PHRASE - 1 :]
    h = (sums[b] - sums[a]) * _Powers.down[a]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class WordText:
    """A text's words, joined by blanks, and the phrase that stands for each of its windows."""

    def __init__(self, text: str | None, window: int):
        self.words = split_words(text)
        self.joined = b" ".join(self.words)
        self.starts, self.ends = word_bounds(self.words)
        self.phrase_of_window, self.hashes = np.empty(0, np.int64), np.empty(0, np.uint64)
        if len(self.words) >= window:
            self.hashes = phrase_hashes(self.joined, self.starts, self.ends)
            choices = np.lib.stride_tricks.sliding_window_view(self.hashes, window - PHRASE + 1)
            self.phrase_of_window = choices.argmin(axis=1) + np.arange(len(choices))
        self.phrases = np.unique(self.phrase_of_window)

    def cut(self, first: int, end: int) -> bytes:
        return self.joined[self.starts[first] : self.ends[end - 1]]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _first_in_shard(windows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row for each place of a window; those that repeat an earlier one of the shard are marked.

    A marked row is settled and gets a key of its own, so that a common passage doesn't
    gather under one key. Rows of documents that occur twice give the same places, which
    count once.
    """
    key, doc_id, start = map(np.concatenate, zip(*windows))
    order = np.lexsort((start, doc_id, key))
    key, doc_id, start = key[order], doc_id[order], start[order]
    again, other = np.zeros(len(key), bool), np.ones(len(key), bool)
    again[1:] = key[1:] == key[:-1]
    other[1:] = ~again[1:] | (doc_id[1:] != doc_id[:-1]) | (start[1:] != start[:-1])
    key, doc_id, start, again = key[other], doc_id[other], start[other], again[other]
    key = np.where(again, doc_id * 1_000_003 + start, key)
    return pa.record_batch([pa.array(x) for x in (key, doc_id, start, again)], names=["key", "doc_id", "start", "again"])


def _locate(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Windows around recurring phrases. Rows come shard by shard, the phrases first."""
    shard, automaton, compiled, found = None, None, False, []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("shard", "doc_id", "first_word", "passage")]
        for own, doc_id, first, passage in zip(*columns):
            if own != shard:
                if found:
                    yield _first_in_shard(found)
                shard, automaton, compiled, found = own, ahocorasick.Automaton(ahocorasick.STORE_LENGTH), False, []
            text = f" {passage.decode('utf-8', 'surrogatepass')} "
            if doc_id is None:
                automaton.add_word(text)
                continue
            if not compiled:
                automaton.make_automaton()
                compiled = True
            if not len(automaton):
                continue
            ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
            if not len(ends):
                continue
            blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) == 32)
            located = np.searchsorted(blanks, ends) - PHRASE  # the phrases' first words
            n = len(blanks) - 1
            hit = np.zeros(n + 2, np.int64)
            np.add.at(hit, np.maximum(located - (window - PHRASE), 0), 1)
            np.add.at(hit, located + 1, -1)
            starts = np.flatnonzero(np.cumsum(hit)[: n - window + 1])
            a, b = word_bounds(passage.split(b" "))
            keys = [xxhash.xxh3_64_intdigest(passage[x:y]) for x, y in zip(a[starts].tolist(), b[starts + window - 1].tolist())]
            found.append((np.array(keys, np.uint64).view(np.int64), np.full(len(starts), doc_id, np.int64), starts + first))
    if found:
        yield _first_in_shard(found)


def _later_copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` of the texts that equal one with a smaller doc_id.

    All their windows occur earlier, so they need no search. The ids are broadcast as long as
    they are few; more are joined with a shuffle.
    """
    digests = texts.filter("text is not null").select("doc_id", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first").checkpoint()
    copies = digests.join(firsts, "digest").filter("doc_id > first").select("doc_id").distinct().checkpoint()
    return F.broadcast(copies) if copies.count() <= BROADCAST_COPIES else copies


def remove_repeated_passages(docs: DataFrame, window: int = 20, log_bits: int = 28) -> DataFrame:
    """Remove each word in a window of ``window`` words that also starts earlier.

    Earlier means in a smaller doc_id, or before it in the same document. Windows are judged
    on the texts as given. Returns ``doc_id``, ``text`` (the kept words, joined by one blank),
    ``n_words`` and ``n_removed``.

    Whole copies of an earlier document are found by their digests. In the other documents, two
    Bloom filters of ``2**log_bits`` bits first set aside phrases that occur once.
    Windows are compared by 64-bit hashes.

    A null or empty text has no words and comes back empty; one shorter than a window stays.
    Rows that repeat a doc_id are the same place in the corpus, so none removes another's words. An empty table gives no rows; other columns are not read.
    """
    every = docs.select("doc_id", "text")
    copies = _later_copies(every)
    texts = every.join(copies, "doc_id", "left_anti")
    shards = every.count() // SHARD_DOCS + 1

    def hashes_of(batch: pa.RecordBatch) -> np.ndarray:
        found = [(t := WordText(x.as_py(), window)).hashes[t.phrases] for x in batch.column("text")]
        return np.concatenate([np.empty(0, np.uint64), *found])

    twice = SeenTwice(texts, hashes_of, log_bits)

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages of which every window has a phrase that may occur twice."""
        suspected = twice.opened()
        for batch in batches:
            ids, firsts, passages = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = WordText(text.as_py(), window)
                hit = np.zeros(len(text.hashes), bool)
                hit[text.phrases] = suspected(text.hashes[text.phrases])
                for first, end in _runs(hit[text.phrase_of_window]):
                    ids.append(doc_id)
                    firsts.append(first)
                    passages.append(text.cut(first, end + window - 1))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(firsts, pa.int64()), pa.array(passages, pa.binary())], names=["doc_id", "first_word", "passage"])

    def phrases_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards_, phrases = [], []
            for shard, passage in zip(batch.column("shard").to_pylist(), batch.column("passage")):
                text = WordText(passage.as_py().decode("utf-8", "surrogatepass"), window)
                phrases += [text.cut(p, p + PHRASE) for p in text.phrases.tolist()]
                shards_ += [shard] * len(text.phrases)
            yield pa.record_batch([pa.array(shards_, pa.int64()), pa.array(phrases, pa.binary())], names=["shard", "passage"])

    found = texts.mapInArrow(suspects, "doc_id long, first_word long, passage binary")
    passages = found.select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), "doc_id", "first_word", "passage").checkpoint()
    phrases = passages.select("shard", "passage").mapInArrow(phrases_of, "shard long, passage binary").groupBy("passage", "shard").count()
    total = F.sum("count").over(Window.partitionBy("passage"))
    nothing = F.lit(None).cast("long")
    recurring = phrases.withColumn("total", total).filter("total > 1").select("shard", nothing.alias("doc_id"), nothing.alias("first_word"), "passage")
    streamed = recurring.union(passages).repartition("shard").sortWithinPartitions("shard", F.col("doc_id").asc_nulls_first())
    windows = streamed.mapInArrow(lambda b: _locate(b, window), "key long, doc_id long, start long, again boolean")

    place = F.struct("doc_id", "start")
    first = F.min(F.when(~F.col("again"), place)).over(Window.partitionBy("key"))
    repeats = windows.withColumn("first", first).filter(F.col("again") | (place != F.col("first"))).groupBy("doc_id").agg(F.collect_list(F.col("start").cast("int")).alias("repeats"))

    @F.arrow_udf("text string, n_words long, n_removed long")
    def kept(texts: pa.Array, repeats: pa.Array, copies: pa.Array) -> pa.Array:
        out, counts, removed = [], [], []
        for text, starts, copy in zip(texts, repeats, copies.to_pylist()):
            words = split_words(text.as_py())
            counts.append(len(words))
            if copy and len(words) >= window:
                words = []
            elif starts.is_valid:
                starts = starts.values.to_numpy()
                edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            removed.append(counts[-1] - len(words))
            out.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=["text", "n_words", "n_removed"])

    judged = every.join(copies.withColumn("copy", F.lit(True)), "doc_id", "left").join(repeats.hint("shuffle_hash"), "doc_id", "left")
    return judged.select("doc_id", kept("text", "repeats", "copy").alias("kept")).select("doc_id", "kept.*")
