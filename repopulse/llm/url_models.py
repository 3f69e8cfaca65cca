"""Judging web addresses by rules, and those that no rule fits by how they are spelt.

Two Markov models of characters learn from the addresses that rules allow and block. Each
mixes contexts of all lengths up to a longest one, the longer ones counting more the more
often they were seen. An address is judged by the difference of its log-likelihoods per
byte; the cut is set on addresses that the models did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Counters of each model. Contexts share them by hash, so a model's size doesn't grow with its input.
BUCKETS = 2**18
#: Characters in the longest context.
LONGEST = 5
#: One address in this many sets the cut instead of training the models.
HELD_OUT = 5
#: Steps between possible cuts.
CUT_STEP = 0.01
#: Characters that are counted or judged at once, about.
CHUNK = 500_000

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    upper = "".join(map(chr, range(65, 91)))
    return F.translate(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")), upper, upper.lower())


def path_of(url: str | Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def matching_rule(rules: list[str], host: str = "host", path: str = "path") -> Column:
    """The longest rule that fits, else null.

    A rule is a host with a path, such as ``example.com/shop/``. It fits its host and all
    subdomains, if the path starts with the rule's.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, start = rule.split("/", 1)
        own = (F.col(host) == domain) | F.endswith(F.col(host), F.lit(f".{domain}"))
        fits = F.when(own & F.startswith(F.col(path), F.lit(f"/{start}")), rule).otherwise(fits)
    return fits


def _buckets(urls: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the addresses, counters of its contexts and of itself after them, shortest first.

    Also the number of the address that each byte is from. An address ends with a zero byte.
    """
    parts = [bytes(LONGEST) + u.encode("utf-8", "surrogatepass") + b"\0" for u in urls]
    joined = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
    lengths = np.array([len(p) for p in parts])
    at = np.flatnonzero(np.arange(len(joined)) - np.repeat(np.cumsum(lengths) - lengths, lengths) >= LONGEST)
    context, contexts, symbols = np.full(len(at), 1, np.uint64), [], []
    for n in range(LONGEST + 1):
        if n:
            context = (context ^ joined[at - n]) * np.uint64(0x9FB21C651E98DF25) + np.uint64(n)
            context ^= context >> np.uint64(31)
        symbol = (context ^ (joined[at] + np.uint64(256))) * np.uint64(0xD6E8FEB86659FD93)
        contexts.append((context % np.uint64(BUCKETS)).astype(np.int64))
        symbols.append(((symbol ^ (symbol >> np.uint64(32))) % np.uint64(BUCKETS)).astype(np.int64))
    return np.array(contexts), np.array(symbols), np.repeat(np.arange(len(urls)), lengths - LONGEST)


def _chunks(urls: list[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for url in urls:
        chunk.append(url)
        size += len(url) + LONGEST
        if size > CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


class UrlModels:
    """Counts of contexts and of characters after them, for allowed and blocked addresses."""

    def __init__(self) -> None:
        self.contexts, self.symbols = np.zeros((2, BUCKETS)), np.zeros((2, BUCKETS))

    def _likelihood(self, model: int, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        chance = np.full(contexts.shape[1], 1 / 256)
        for context, symbol in zip(contexts, symbols):
            seen = self.contexts[model, context]
            chance = (np.minimum(self.symbols[model, symbol], seen) + 2 * chance) / (seen + 2)
        return np.log(chance)

    def differences(self, urls: list[str]) -> np.ndarray:
        """How much likelier each address is among the allowed than the blocked: mean of log-ratios over its bytes."""
        found = [np.empty(0)]
        for chunk in _chunks(urls):
            contexts, symbols, own = _buckets(chunk)
            ratio = self._likelihood(0, contexts, symbols) - self._likelihood(1, contexts, symbols)
            found.append(np.bincount(own, ratio, len(chunk)) / np.bincount(own, minlength=len(chunk)))
        return np.concatenate(found)


def train(labelled: DataFrame) -> UrlModels:
    """Models from rows with ``address`` and ``allowed``. At most four rows for each counter come to the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2, BUCKETS), np.int64)
        for batch in batches:
            urls, allowed = batch.column("address").to_pylist(), batch.column("allowed").to_pylist()
            for model, own in enumerate((True, False)):
                for chunk in _chunks([u for u, a in zip(urls, allowed) if a == own]):
                    for kind, found in enumerate(_buckets(chunk)[:2]):
                        counts[model, kind] += np.bincount(found.ravel(), minlength=BUCKETS)
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at), pa.array(counts.ravel()[at])], names=["at", "n"])

    models = UrlModels()
    found = labelled.select("address", "allowed").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(4 * BUCKETS)
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    for model, own in enumerate(counts.reshape(2, 2, BUCKETS)):
        models.contexts[model], models.symbols[model] = own
    return models


def best_cut(judged: DataFrame) -> float:
    """The difference from which on to allow, so that equal shares of both kinds count alike.

    ``judged`` has ``difference`` and ``allowed``. Without rows of one kind the cut is zero.
    """
    step = F.round(F.col("difference") / CUT_STEP).cast("long")  # a log-ratio per byte has few steps
    steps = judged.groupBy(step.alias("step")).agg(F.count_if("allowed").alias("allowed"), F.count_if(~F.col("allowed")).alias("blocked")).toPandas().sort_values("step")
    if not steps["allowed"].sum() or not steps["blocked"].sum():
        return 0.0
    lost = (steps["allowed"].cumsum() - steps["allowed"]) / steps["allowed"].sum()
    caught = (steps["blocked"].cumsum() - steps["blocked"]) / steps["blocked"].sum()
    gain = (caught - lost).to_numpy()
    at = np.flatnonzero(gain == gain.max())
    low = steps["step"].iloc[max(at[0] - 1, 0)]
    return float((low + steps["step"].iloc[at[0]]) / 2 * CUT_STEP)  # halfway to the next lower difference


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule``, ``difference`` and ``verdict`` of every page.

    ``rules`` maps each rule (see :func:`matching_rule`) to ``allow`` or ``block``. The longest
    rule that fits decides. Where none does, the models decide by ``difference``; they learn
    from all addresses that a rule fits.

    A url that is null or has no ``://`` has an empty host and path and no difference, and is
    allowed, since nothing speaks against it. So is every url without a rule if the rules
    allow or block none of the pages. Repeated rows get equal answers and count as often as
    they occur; an empty table gives no rows; other columns are not read.
    """
    ruled = pages.select("page_id", "url", host_of("url").alias("host"), path_of("url").alias("path")).withColumn("rule", matching_rule(list(rules)))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    address = F.regexp_replace("url", r"(?s)^.*?://", "")
    labelled = ruled.filter("rule is not null").select(address.alias("address"), (by_rule == ALLOW).alias("allowed"))
    held_out = F.pmod(F.xxhash64("address"), F.lit(HELD_OUT)) == 0
    models = train(labelled.filter(~held_out))
    known = pages.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("double")
    def difference(addresses: pa.Array) -> pa.Array:
        return pa.array(known.value.differences([a or "" for a in addresses.to_pylist()]))

    cut = best_cut(labelled.filter(held_out).select(difference("address").alias("difference"), "allowed"))
    both = bool(models.contexts.any(axis=1).all())
    judged = ruled.withColumn("difference", F.when(F.contains("url", F.lit("://")), difference(F.coalesce(address, F.lit("")))))
    by_model = F.when((F.col("difference") < cut) & F.lit(both), BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "url", "host", "path", "rule", "difference", F.coalesce(by_rule, by_model).alias("verdict"))
