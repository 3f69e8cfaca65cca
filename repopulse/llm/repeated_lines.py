"""Dropping lines that many documents share, such as licence headers and menus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.seen_twice import SeenTwice
from repopulse.llm.words import BLANKS


def _line_key(line: str, min_chars: int) -> bytes | None:
    key = line.strip(BLANKS)
    return key.encode("utf-8", "surrogatepass").lower() if len(key) >= min_chars else None


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, log_bits: int = 26) -> DataFrame:
    """Keep a line that ``min_docs`` or more documents hold only in the largest doc_id.

    Lines are compared without outer blanks and with A-Z lower-cased; shorter ones
    than ``min_chars`` code points always stay. Returns the columns of ``docs`` with
    ``text`` replaced, and ``n_lines`` (before dropping) and ``n_dropped``, which
    replace columns of the same names.

    Two Bloom filters of ``2**log_bits`` bits find the lines that may occur twice;
    only those are shuffled, as 16-byte digests, to count their documents.

    A null or empty text is one empty line and comes back as an empty text. A line
    repeated within one document counts once; all its copies go or stay together.
    Rows that repeat a doc_id count as documents of their own, and each of them keeps
    the lines of which their doc_id is the largest. An empty table gives no rows.
    """
    texts = docs.select("doc_id", "text")

    def keys_of(text: str | None) -> set[bytes]:
        return {k for line in (text or "").split("\n") if (k := _line_key(line, min_chars)) is not None}

    def hashes_of(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([xxhash.xxh3_64_intdigest(k) for t in batch.column("text") for k in keys_of(t.as_py())], np.uint64)

    twice = SeenTwice(texts.select("text"), hashes_of, log_bits)

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suspected = twice.opened()
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = list(keys_of(text.as_py()))
                hit = suspected(np.array([xxhash.xxh3_64_intdigest(k) for k in own], np.uint64))
                keys += [_digest(own[i]) for i in np.flatnonzero(hit)]
                ids += [doc_id] * int(hit.sum())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "line"])

    held = texts.mapInArrow(suspects, "doc_id long, line binary")
    shared = held.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper")).filter(F.col("docs") >= min_docs)
    shared = shared.checkpoint()  # as a table of its own, so that Spark can split the join at a line that very many documents hold
    drops = (
        held.join(shared.select("line", "keeper"), "line")
        .filter(F.col("doc_id") < F.col("keeper"))
        .groupBy("doc_id").agg(F.collect_set("line").alias("__drops"))
    )

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out, counts, dropped = [], [], []
        for text, gone in zip(texts, drops):
            lines = (text.as_py() or "").split("\n")
            counts.append(len(lines))
            if gone.is_valid:
                gone = set(gone.as_py())
                lines = [x for x in lines if (k := _line_key(x, min_chars)) is None or _digest(k) not in gone]
            dropped.append(counts[-1] - len(lines))
            out.append("\n".join(lines))
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], names=["text", "n_lines", "n_dropped"])

    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.join(drops.hint("shuffle_hash"), "doc_id", "left").withColumn("__kept", kept("text", "__drops"))
    columns = {c: F.col(c) for c in rest} | {c: F.col(f"__kept.{c}") for c in ("text", "n_lines", "n_dropped")}
    order = [*docs.columns, *(c for c in ("n_lines", "n_dropped") if c not in docs.columns)]
    return joined.select(*(columns[c].alias(c) for c in order))
