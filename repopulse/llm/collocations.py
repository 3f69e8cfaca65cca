"""Word sequences that occur together more often than their parts, found without counting all.

A sequence can only be frequent if the shorter ones in it are. So sequences are sought
length by length: tasks count those whose parts are frequent, each length's counts are dealt
by hash to partitions, and each partition merges them into one Misra-Gries summary. Its
capacity exceeds its mass divided by the threshold, so no frequent sequence is lost. A last
pass counts the survivors exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Characters that end a piece of text; no phrase crosses them.
BREAKS = ".,;:!?\n\v\f\r"
#: Bytes of text that a task handles at once, about; one text is never divided.
CHUNK_BYTES = 4_000_000
#: Different sequences whose counts a task gathers before it passes them on.
GATHERED = 2_000_000
#: Counters of one summary, about.
COUNTERS = 1_000_000
#: Fewest partitions of the summaries.
LEAST_PARTS = 64
#: Parts of a language's phrases that are ranked on their own first.
SLICES = 64

_END = 255  # ends a piece; in no UTF-8 text
_PIECES = bytes.maketrans(BREAKS.encode() + b"\t" + bytes(range(65, 91)), bytes([_END]) * len(BREAKS) + b" " + bytes(range(97, 123)))
#: Two independent random numbers for each byte at each of the first 64 places in a word.
_NUMBERS = np.random.default_rng(7).integers(0, 2**64, (2, 256 * 64), np.uint64)
_MIX = np.uint64(0x9FB21C651E98DF25)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Languages with texts in them, each a piece or more."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = text.as_py().encode("utf-8", "surrogatepass")
            held.setdefault(lang, []).append(text.translate(_PIECES))
            size += len(text)
            if size > CHUNK_BYTES:
                yield from ((k, b"\xff".join(v)) for k, v in held.items())
                held, size = {}, 0
    yield from ((k, b"\xff".join(v)) for k, v in held.items())


class Words:
    """The words of a text: first and past-the-end bytes, ``hashes`` and whether the next is in the same piece."""

    def __init__(self, text: bytes, n_hashes: int = 1):
        points = np.frombuffer(text, np.uint8)
        inside = (points != 32) & (points != _END)
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        lengths = self.ends - self.starts
        firsts = np.cumsum(lengths) - lengths
        places = (np.arange(lengths.sum(), dtype=np.int32) - np.repeat(firsts.astype(np.int32), lengths)) & 63
        places += points[inside].astype(np.int32) << 6
        self.hashes = np.array([np.add.reduceat(numbers[places], firsts) if len(firsts) else numbers[:0] for numbers in _NUMBERS[:n_hashes]])
        piece = np.searchsorted(np.flatnonzero(points == _END), self.starts)
        self.followed = np.diff(piece, append=-1) == 0


class FrequentFilter:
    """A fixed number of bits in which every frequent sequence found so far has two."""

    def __init__(self, log_bits: int):
        self.log_bits = log_bits
        self.bits = np.zeros(2 ** (log_bits - 6), np.uint64)

    def __getstate__(self) -> tuple[int, bytes]:
        return self.log_bits, zstandard.compress(self.bits, 1)

    def __setstate__(self, state: tuple[int, bytes]) -> None:
        self.log_bits, self.bits = state[0], np.frombuffer(zstandard.decompress(state[1]), np.uint64)

    def add(self, hashes: DataFrame) -> None:
        """Add a column ``hash``. At most one row for each 64 bits comes to the driver."""
        down = 64 - self.log_bits
        probes = F.explode(F.array(F.shiftrightunsigned("hash", down), F.shiftrightunsigned(F.shiftleft("hash", 32), down)))
        bit = F.expr("shiftleft(1L, cast(probe & 63 as int))")
        found = hashes.select(probes.alias("probe")).groupBy(F.shiftright("probe", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bits[found["at"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        down, found = np.uint64(64 - self.log_bits), np.ones(len(hashes), bool)
        for probe in (hashes >> down, (hashes << np.uint64(32)) >> down):
            found &= (self.bits[(probe >> np.uint64(6)).view(np.int64)] >> (probe & np.uint64(63))) & np.uint64(1) > 0
        return found


def _sequences(lang: str, words: Words, longest: int, frequent: FrequentFilter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: where sequences of frequent parts start, and their hashes."""
    starts = np.arange(len(words.starts))
    hashes = np.full(words.hashes.shape, xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass")), np.uint64)
    for n in range(1, longest + 1):
        hashes = (hashes ^ words.hashes[:, starts + (n - 1)]) * _MIX
        hashes ^= hashes >> np.uint64(29)
        yield starts, hashes
        kept = frequent.has(hashes[0])
        starts, hashes = starts[kept], hashes[:, kept]
        # The sequence that starts at the next word has to be frequent too, and in the same piece.
        longer = (np.diff(starts, append=-1) == 1) & words.followed[starts]
        starts, hashes = starts[longer], hashes[:, longer]


def _summed(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once, with the sum of its counts."""
    hash_, count = np.concatenate(hashes), np.concatenate(counts)
    order = np.argsort(hash_)
    hash_, count = hash_[order], count[order]
    first = np.flatnonzero(np.diff(hash_, prepend=~hash_[:1]))
    return hash_[first], np.add.reduceat(count, first) if len(first) else count


def _summarise(batches: Iterable[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Merge counts into one Misra-Gries summary for each part; give the hashes that may be frequent.

    Rows come part by part, those that only tell the mass first. Once a summary is over its
    capacity, the counter next after the capacity's last is taken from all, and those at zero
    go. What was taken in all is less than ``threshold``.
    """

    def merged() -> None:
        nonlocal held, waiting, taken
        hashes, counts = _summed(*zip(held, *waiting))
        if len(counts) > capacity:
            least = np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
            taken += int(least)
            hashes, counts = hashes[counts > least], counts[counts > least] - least
        held, waiting = (hashes, counts), []

    def survivors() -> pa.RecordBatch:
        merged()
        return pa.record_batch([pa.array(held[0][held[1] + taken >= threshold].view(np.int64))], names=["hash"])

    nothing = np.empty(0, np.uint64), np.empty(0, np.int64)
    part, mass, capacity, taken, held, waiting = None, 0, 1, 0, nothing, []
    for batch in batches:
        for own, more, hashes, counts in zip(batch.column("part").to_pylist(), batch.column("mass").to_pylist(), batch.column("hashes"), batch.column("counts")):
            if own != part:
                if part is not None:
                    yield survivors()
                part, mass, taken, held, waiting = own, 0, 0, nothing, []
            if more is not None:
                mass += more
                capacity = mass // threshold + 1
                continue
            waiting.append((np.frombuffer(hashes.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.uint32).astype(np.int64)))
            if sum(len(w[0]) for w in waiting) > max(capacity, 100_000):
                merged()
    if part is not None:
        yield survivors()


def _may_be_frequent(texts: DataFrame, n: int, threshold: int, frequent: FrequentFilter, parts: int) -> DataFrame:
    """Hashes of all sequences of ``n`` words that occur ``threshold`` times, and of some others."""
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def passed_on(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        part = hashes % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        part, hashes, counts = part[order], hashes[order], counts[order]
        first = np.flatnonzero(np.diff(part, prepend=~part[:1]))
        ends, own = np.append(first[1:], len(part)), part[first].astype(np.int64)
        mass = np.add.reduceat(counts, first) if len(first) else counts
        empty = [None] * len(first)
        return pa.record_batch(
            [
                pa.array(np.concatenate([own, own])),
                pa.array(mass.tolist() + empty, pa.int64()),
                pa.array(empty + [hashes[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
                pa.array(empty + [counts[a:b].astype(np.uint32).tobytes() for a, b in zip(first, ends)], pa.binary()),
            ],
            names=["part", "mass", "hashes", "counts"],
        )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = [], []
        for lang, text in _chunks(batches):
            *_, (_, found) = _sequences(lang, Words(text), n, known.value)
            found, times = np.unique(found[0], return_counts=True)
            hashes.append(found)
            counts.append(times)
            if sum(map(len, hashes)) > GATHERED:
                hashes, counts = ([x] for x in _summed(hashes, counts))
                if len(hashes[0]) > GATHERED // 2:
                    yield passed_on(hashes[0], counts[0])
                    hashes, counts = [], []
        if hashes:
            yield passed_on(*_summed(hashes, counts))

    counted = texts.mapInArrow(count, "part long, mass long, hashes binary, counts binary")
    dealt = counted.repartition(parts, "part").sortWithinPartitions("part", F.col("mass").desc_nulls_last())
    return dealt.mapInArrow(lambda b: _summarise(b, threshold), "hash long")


def frequent_phrases(docs: DataFrame, threshold: int = 30, longest: int = 4, log_bits: int = 28) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all sequences of words that occur ``threshold`` times or more.

    A row with a null phrase tells the number of all words of the language.

    A-Z count as lower case. Pieces of text end at ``BREAKS``, words at blanks and tabs. All
    occurrences within pieces count, overlapping ones too. A null language is ``und``, a null
    text has no words. Repeated rows count as often as they occur; an empty table gives no
    rows; other columns are not read.

    Survivors of the summaries are marked in ``2**log_bits`` bits; if these fill up, the last
    pass counts more phrases than it needs to.
    """
    texts = docs.filter("text is not null").select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = LEAST_PARTS + size // (4 * threshold * COUNTERS)  # a word has about four bytes or more
    frequent = FrequentFilter(log_bits)
    for n in range(1, longest + 1):
        frequent.add(_may_be_frequent(texts, n, threshold, frequent, parts))
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _chunks(batches):
            words = Words(text, 2)
            phrases, counts = [None], [np.array([len(words.starts)])]
            for n, (starts, hashes) in enumerate(_sequences(lang, words, longest, known.value), 1):
                kept = np.flatnonzero(known.value.has(hashes[0]))
                kept = kept[np.argsort(hashes[0, kept])]
                hashes, starts = hashes[:, kept], starts[kept]
                # Equal phrases now stand together; one that shares a hash with another may come in parts.
                first = np.flatnonzero(np.r_[True, (hashes[:, 1:] != hashes[:, :-1]).any(axis=0)][: len(kept)])
                counts.append(np.diff(first, append=len(kept)))
                bounds = zip(words.starts[starts[first]].tolist(), words.ends[starts[first] + (n - 1)].tolist())
                phrases += [b" ".join(text[a:b].split()).decode("utf-8", "surrogatepass") for a, b in bounds]
            yield pa.record_batch([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(np.concatenate(counts))], names=["lang", "phrase", "count"])

    counted = texts.mapInArrow(count, "lang string, phrase string, count long")
    return counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).filter(F.col("phrase").isNull() | (F.col("count") >= threshold))


def collocations(docs: DataFrame, threshold: int = 30, longest: int = 4, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language that hold together best.

    A phrase that occurs ``a`` times is cut in two at each place. With ``l`` and ``r``
    occurrences of the parts, the cut scores ``2000000 * a / (l + r)``, rounded down: a million
    if neither part occurs elsewhere. The lowest score counts, of equal ones that of the
    shortest first part. Phrases go if a longer frequent one holds them in at least
    ``covered`` percent of their occurrences.

    Returns ``lang``, ``rank`` (from 1, by score, a and phrase), ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``. Nulls and repeated rows are read as by
    :func:`frequent_phrases`.
    """
    counted = frequent_phrases(docs, threshold, longest).checkpoint()
    totals = counted.filter("phrase is null").select("lang", F.col("count").alias("n"))
    known = counted.filter("phrase is not null")
    words = F.split("phrase", " ")
    phrases = known.withColumn("words", words).filter(F.size("words") > 1)

    def joined(start: str, length: str) -> str:
        return f"array_join(slice(words, {start}, {length}), ' ')"

    inner = f"flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> {joined('i', 'k')})))"
    holders = phrases.filter(F.size("words") > 2).select("lang", F.explode(F.expr(inner)).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    exact = "cast({} as decimal(20, 0))".format
    free = phrases.join(holders, ["lang", "phrase"], "left").filter(f"longer is null or 100 * {exact('longer')} < {covered} * {exact('count')}")

    cuts = free.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.expr(f"transform(sequence(1, size(words) - 1), k -> struct(k, {joined('1', 'k')} as first, {joined('k + 1', 'size(words)')} as rest))")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for part, total in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("count").alias(total)), ["lang", part])
    scored = cuts.withColumn("score", F.expr(f"2000000 * {exact('a')} div ({exact('l')} + {exact('r')})"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = weakest.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)))
    for together in (["lang", "slice"], ["lang"]):  # first within slices, so that no task sorts a whole language
        best = Window.partitionBy(*together).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
