"""A quality classifier that learns from heuristics instead of labels.

Several simple labellers look at a text, and each calls it good or bad or abstains.
Expectation-maximisation over all documents estimates how far each labeller can be trusted
from where they agree. The resulting probabilities then teach a linear scorer over hashed
features, which also judges texts on which the labellers are silent or split.
"""

from __future__ import annotations

import re
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.words import split_words

BUCKETS = 4096
ABSTAIN, BAD, GOOD = 0, 1, 2
#: A labeller by the share that it watches: the text is good up to the first number (if any) and bad from the second on.
LABELLERS = {
    "word_repeated_at_once": (None, 0.2),
    "symbols_per_word": (None, 0.3),
    "exclamations_per_word": (None, 0.3),
    "capital_letters": (None, 0.5),
    "bars_per_word": (None, 0.15),
    "words_seen_before": (0.6, 0.85),
    "words_not_plain": (0.1, 0.25),
}
#: Fewest words for a labeller's say.
LEAST_WORDS = 5

#: A word of letters with at most one mark after it.
_PLAIN = re.compile(rb"(?<![^ ])[A-Za-z\x80-\xff'-]+[.,;:!?)]?(?![^ ])")
#: Letters of either case, digits, blanks and line ends each count as one kind of character; all else stands for itself.
_KINDS = np.arange(256, dtype=np.uint32)
_KINDS[ord("a") : ord("z") + 1] = _KINDS[128:] = ord("a")
_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_KINDS[ord("0") : ord("9") + 1] = ord("0")


def shares(words: list[bytes]) -> list[float]:
    """What the labellers watch, in their order."""
    n, text = len(words), b" ".join(words)
    kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=256)
    letters = kinds[ord("a")] + kinds[ord("A")]
    return [
        sum(map(eq, words, words[1:])) / n,
        sum(int(kinds[ord(c)]) for c in "#*$%&<>") / n,
        int(kinds[ord("!")]) / n,
        int(kinds[ord("A")]) / max(1, int(letters)),
        int(kinds[ord("|")]) / n,
        1 - sum(len(set(words[at : at + 100])) for at in range(0, n, 100)) / n,
        1 - len(_PLAIN.findall(text)) / n,
    ]


def votes(words: list[bytes]) -> int:
    """The labellers' votes, two bits each."""
    if len(words) < LEAST_WORDS:
        return 0
    cast = [BAD if x >= bad else GOOD if good is not None and x <= good else ABSTAIN for x, (good, bad) in zip(shares(words), LABELLERS.values())]
    return sum(v << 2 * k for k, v in enumerate(cast))


def features(words: list[bytes]) -> np.ndarray:
    """Hashed features: runs of four kinds of character, and each labeller's share in tenths."""
    kinds = _KINDS[np.frombuffer(b" ".join(words), np.uint8)]
    grams = ((kinds[:-3] * np.uint32(31) + kinds[1:-2]) * np.uint32(31) + kinds[2:-1]) * np.uint32(31) + kinds[3:] if len(kinds) > 3 else kinds[:0]
    counts = np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=BUCKETS).astype(np.float32)
    counts /= max(1.0, float(np.linalg.norm(counts)))
    for k, share in enumerate(shares(words)):
        tenth = min(10, int(share * 10))
        counts[(k * 11 + tenth) * 2654435761 % 2**32 >> 20] += 0.5
    return counts


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability that texts of each vote pattern are good, and each labeller's accuracy.

    Labellers are taken to err independently, and an abstention to say nothing. Each has its
    own chance of either vote on good and on bad texts, first guessed from the majority. No
    labeller may count against what it says, or all texts being good would explain any votes.
    """
    cast = patterns[:, None] >> 2 * np.arange(len(LABELLERS)) & 3
    good = np.clip(0.5 + 0.3 * ((cast == GOOD).sum(axis=1) - (cast == BAD).sum(axis=1)), 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        for vote, sign in ((GOOD, 1), (BAD, -1)):
            hit = (cast == vote) * counts[:, None]
            if_good, if_bad = ((p @ hit + 0.5) / (counts @ p + 1) for p in (good, 1 - good))
            log_odds = log_odds + (cast == vote) @ (sign * np.maximum(sign * np.log(if_good / if_bad), 0))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    voted = counts @ (cast != ABSTAIN)
    right = counts @ ((cast == GOOD) * good[:, None] + (cast == BAD) * (1 - good[:, None]))
    return good, right / np.maximum(voted, 1)


def linear_scorer(x: np.ndarray, good: np.ndarray, epochs: int = 15, rate: float = 2.0) -> np.ndarray:
    """Weights and, last, the offset of a logistic regression on uncertain labels."""
    x = np.c_[x, np.ones(len(x), np.float32)]
    w, squares, order = np.zeros(x.shape[1]), np.full(x.shape[1], 1e-3), np.random.default_rng(0)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(x)), max(1, len(x) // 64)):
            g = x[rows].T @ (1 / (1 + np.exp(-(x[rows] @ w))) - good[rows]) / len(rows) + 1e-5 * w
            squares += g * g
            w -= rate * 0.1 * g / np.sqrt(squares)
    return w


def score_quality(docs: DataFrame, sample: int = 4_000) -> DataFrame:
    """``docs`` with ``quality``, the probability from 0 to 1 that a text is good prose.

    Labellers vote on every document, and their accuracies come from all votes. The linear
    scorer is fitted on about ``sample`` documents, chosen by a hash of doc_id.

    A null, empty or blank text has quality 0. Repeated rows get equal scores. A column named
    ``quality`` is replaced; an empty table gives no rows.
    """

    @F.arrow_udf("int")
    def voted(texts: pa.Array) -> pa.Array:
        return pa.array([votes(split_words(t.as_py())) for t in texts], pa.int32())

    @F.arrow_udf("binary")
    def featured(texts: pa.Array) -> pa.Array:
        return pa.array([(features(w) if (w := split_words(t.as_py())) else np.zeros(BUCKETS, np.float32)).tobytes() for t in texts], pa.binary())

    # At most 3 votes to the power of the number of labellers, whatever the number of documents.
    patterns = docs.select(voted("text").alias("votes")).groupBy("votes").count().toPandas().sort_values("votes", ignore_index=True)
    weights = np.zeros(BUCKETS + 1)
    if len(patterns):
        counts = patterns["count"].to_numpy(float)
        good, _ = label_model(patterns["votes"].to_numpy(), counts)
        share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * sample / counts.sum()
        rows = docs.filter(share).select("doc_id", voted("text").alias("votes"), featured("text").alias("x")).toPandas().sort_values("doc_id", ignore_index=True)
        if len(rows):
            weights = linear_scorer(np.stack([np.frombuffer(x, np.float32) for x in rows["x"]]), pd.Series(good, patterns["votes"]).loc[rows["votes"]].to_numpy())

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for k, text in enumerate(texts):
            if words := split_words(text.as_py()):
                out[k] = 1 / (1 + np.exp(-(features(words) @ weights[:-1] + weights[-1])))
        return pa.array(out)

    return docs.withColumn("quality", scored("text"))
