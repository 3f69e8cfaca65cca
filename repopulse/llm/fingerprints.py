"""Near-duplicate detection by SimHash fingerprints, compared tile by tile.

A tile holds the fingerprints with the same number of set bits in each of their four
16-bit quarters. These counts differ in total by no more than the fingerprints do, so
tiles that are further apart than the radius are never compared; all others are compared
exactly, with exclusive-or and bit counts over whole blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.words import split_words, word_bounds
from repopulse.operators.components import components

SEED = 42
#: Fingerprints of a tile that are compared at once.
BLOCK = 2048


def simhash(text: str | None, shingle: int) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles."""
    words = [w.lower() for w in split_words(text)]
    if not words:
        return 0
    joined = b" ".join(words)
    starts, ends = word_bounds(words)
    k = min(shingle, len(words))
    hash_ = xxhash.xxh64_intdigest
    hashes = np.array([hash_(joined[a:b], SEED) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint``, the SimHash of the whole text as a signed long."""

    @F.arrow_udf("long")
    def of_text(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", of_text("text").alias("fingerprint"))


def _joined(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of two blocks as all close pairs between them would.

    Each fingerprint is tied to one of its group, so a tight group gives few links.
    """
    both = np.concatenate([a, b])
    left, right = [], []
    for at in range(0, len(a), 256):
        i, j = np.nonzero(np.bitwise_count(a[at : at + 256, None] ^ b[None, :]) <= radius)
        left.append(i + at)
        right.append(j + len(a))
    left, right = np.concatenate(left), np.concatenate(right)
    group = np.arange(len(both))
    while True:
        least = np.minimum(group[left], group[right])
        new = group.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == group).all():
            break
        group = new
    tied = np.flatnonzero((group != np.arange(len(both))) & (both != both[group]))
    return both[tied], both[group[tied]]


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints (rows of ``fingerprint``, each once).

    They connect just those fingerprints that chains of pairs within ``radius`` bits connect.
    """
    base = 17 + 2 * radius  # counts of 0 to 16 never carry into the next quarter, even shifted by the radius
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * q).bitwiseAND(F.lit(65535))) for q in range(4)]
    tiled = prints.withColumn("tile", sum(c * base**q for q, c in enumerate(counts)))
    # At most 17**4 tiles, whatever the number of fingerprints.
    sizes = tiled.groupBy("tile").agg((F.count("*") / BLOCK).cast("long").alias("more"))
    blocks = (
        tiled.join(F.broadcast(sizes), "tile")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("more") + 1))
        .groupBy("tile", "block").agg(F.collect_list("fingerprint").alias("prints"))
    ).checkpoint()
    shifts = [sum(d * base**q for q, d in enumerate(s)) for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    near = blocks.select(
        F.col("tile").alias("own_tile"), F.col("block").alias("own_block"), F.col("prints").alias("own_prints"),
        F.explode(F.array(*(F.col("tile") + s for s in shifts if s >= 0))).alias("tile"),
    )
    pairs = near.join(blocks, "tile").filter("own_tile < tile or own_block <= block").select("own_prints", "prints")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                _joined(a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64), radius)
                for a, b in zip(batch.column("own_prints"), batch.column("prints"))
            ]
            columns = [np.concatenate([f[k] for f in found]) if found else np.empty(0, np.uint64) for k in (0, 1)]
            yield pa.record_batch([pa.array(c.view(np.int64)) for c in columns], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    The fingerprint covers shingles of ``shingle`` words with A-Z lower-cased; a shorter text
    is one shingle, and a null or empty one has fingerprint zero. Documents are linked if
    their fingerprints differ in at most ``radius`` bits; component_id is the smallest doc_id
    that links reach. Copies share a fingerprint and are compared once.

    Repeated rows are kept and get the same component. An empty table gives no rows; other
    columns are not read.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    groups = components(close_links(distinct.select("fingerprint"), radius)).withColumnsRenamed({"node": "fingerprint", "component": "group"})
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    first = grouped.groupBy("group").agg(F.min("first_doc").alias("component_id"))
    return prints.join(grouped.join(first, "group").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
