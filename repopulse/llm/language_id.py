"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF weights of hashed character n-grams. The regression is trained by
follow-the-regularised-leader with elastic-net penalties, which leaves most weights at
zero, and its confidence is then calibrated by a temperature on texts kept from training.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 8192
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_counts(text: str | None) -> np.ndarray:
    """How often each bucket of one to three characters occurs in the lower-cased text."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    grams, found = np.zeros(len(points), np.uint32), []
    for n, factor in enumerate(_FACTORS):
        grams = grams[: len(points) - n] * np.uint32(31) + points[n:] * factor if len(points) > n else points[:0]
        found.append((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(19))
    return np.bincount(np.concatenate(found), minlength=BUCKETS)


def _weights(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts).astype(np.float32) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=-1, keepdims=True), 1e-9)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def follow_the_leader(x: np.ndarray, y: np.ndarray, classes: int, epochs: int = 4, batch: int = 16, rate: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights, features by classes, after ``epochs`` over rows ``x`` with class numbers ``y``."""
    z, n = np.zeros((x.shape[1], classes)), np.zeros((x.shape[1], classes))

    def weights() -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(x)), max(1, len(x) // batch)):
            w = weights()
            g = x[rows].T @ (_softmax(x[rows] @ w) - np.eye(classes)[y[rows]])
            z += g - (np.sqrt(n + g * g) - np.sqrt(n)) / rate * w
            n += g * g
    return weights()


def temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits under which the true classes are likeliest."""
    if not len(y):
        return 1.0
    candidates = np.geomspace(0.02, 10, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in candidates]
    return float(candidates[int(np.argmin(loss))])


def identify_languages(docs: DataFrame, labelled: DataFrame, sample_per_language: int = 1000) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the calibrated probability of that language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without a language are ignored.
    Document frequencies cover all of it. The regression is fitted on about
    ``sample_per_language`` texts of each language, chosen by a hash of doc_id.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    nothing is labelled. Repeated rows get equal answers. Columns of ``docs`` named like the
    two new ones are replaced; an empty table gives no rows.
    """
    labelled = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang")

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += ngram_counts(text.as_py()) > 0
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "docs"])

    languages = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    names = sorted(languages)
    frequency = np.zeros(BUCKETS)
    for r in labelled.select("text").mapInArrow(frequencies, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).collect():
        frequency[r["bucket"]] = r["docs"]
    idf = (np.log((1 + sum(languages.values())) / (1 + frequency)) + 0.1).astype(np.float32)

    weights, heat = np.zeros((BUCKETS, max(1, len(names)))), 1.0
    if names:
        chosen = F.lit(False)
        place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
        for name, count in languages.items():
            chosen |= (F.col("lang") == name) & (place < 1_000_000 * sample_per_language / count)

        @F.arrow_udf("struct<bucket: binary, times: binary>")
        def sparse(texts: pa.Array) -> pa.Array:
            rows = [ngram_counts(t.as_py()) for t in texts]
            kept = [np.flatnonzero(r) for r in rows]
            return pa.StructArray.from_arrays(
                [pa.array([k.astype(np.int16).tobytes() for k in kept], pa.binary()), pa.array([r[k].astype(np.int32).tobytes() for r, k in zip(rows, kept)], pa.binary())],
                names=["bucket", "times"],
            )

        sample = labelled.filter(chosen).select("doc_id", "lang", sparse("text").alias("n")).select("doc_id", "lang", "n.*").toPandas().sort_values("doc_id", ignore_index=True)
        x = np.zeros((len(sample), BUCKETS), np.float32)
        for row, bucket, times in zip(x, sample["bucket"], sample["times"]):
            row[np.frombuffer(bucket, np.int16)] = np.frombuffer(times, np.int32)
        x, y = _weights(x, idf), pd.Index(names).get_indexer(sample["lang"])
        kept = sample.groupby("lang").cumcount().to_numpy() % 5 == 4  # so that each language has texts to learn from
        weights = follow_the_leader(x[~kept], y[~kept], len(names))
        heat = temperature(x[kept] @ weights, y[kept])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found, scores = [], []
        for at in range(0, len(texts), 256):
            part = [t.as_py() for t in texts[at : at + 256]]
            p = _softmax(_weights(np.array([ngram_counts(t) for t in part]), idf) @ weights / heat)
            known = [bool(names) and t is not None and _LETTER.search(t) is not None for t in part]
            found += [names[k] if ok else UNKNOWN for ok, k in zip(known, p.argmax(axis=1))]
            scores += np.where(known, p.max(axis=1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    answer = docs.withColumn("__predicted", predict("text"))
    return answer.withColumns({c: F.col(f"__predicted.{c}") for c in ("lang_pred", "score")}).drop("__predicted")
