"""Quality rules kept as a ledger of failure bits, judged by versioned policies.

Every rule is measured once per document. The ledger stores the measurements and one
bit per failed rule, so that a new policy, or the question what a rule costs, needs
no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each rule with the condition on the measurements under which a document fails it.
#: The position of a rule is its bit; add new rules at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "shouting": "2 * n_capitals > word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
#: The rules by which each version of the policy rejects.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": ["few_words", "repeated_words", "many_symbols", "repeated_lines"],
    "v2": ["few_words", "repeated_words", "many_symbols", "repeated_lines", "shouting", "odd_word_length"],
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]
#: Words in a window of the repetition rule.
WINDOW = 5

_WORDS = r"filter(split(__text, '[\\x20\\x09-\\x0D]+'), w -> w != '')"
_LINES = r"filter(split(__text, '\n'), x -> btrim(x, ' \t\n\u000B\u000C\r') != '')"


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failures``, a bit per rule.

    n_words, word_chars: words and their code points. n_symbols: characters of
    ``#*$%&|<>``. n_capitals: upper-case letters. n_lines: lines with a word;
    n_dup_lines: those equal to an earlier one. n_repeat_words: words in windows of
    five words that occur twice or more in the text, the first included.

    A null or empty text has only zeros and fails ``few_words``. Each row is judged on
    its own, so repeated rows give equal rows; other columns are not read.
    """
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("__text"))
    split = whole.select(
        "doc_id",
        F.expr(_WORDS).alias("words"),
        F.expr(_LINES).alias("lines"),
        F.regexp_count("__text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.length("__text") - F.length(F.regexp_replace("__text", r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
    )
    window = ", ".join(f"get(words, i + {k})" for k in range(WINDOW))
    counted = split.select(
        "doc_id", "n_symbols", "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.expr("aggregate(words, 0L, (n, w) -> n + length(w))").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"if(size(words) < {WINDOW}, array(), transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64({window})))").alias("windows"),
    )
    # Sorting by hash brings equal windows together.
    rest = [c for c in counted.columns if c != "windows"]
    ordered = counted.select(*rest, F.expr("sort_array(transform(windows, (h, i) -> struct(h, i)))").alias("places"))
    again = ordered.select(*rest, F.expr(
        "sort_array(filter(transform(places, (p, i) -> if(p.h = get(places, i - 1).h or p.h = get(places, i + 1).h, p.i, null)), p -> p is not null))"
    ).alias("starts"))
    covered = f"aggregate(transform(starts, (s, i) -> least({WINDOW}L, coalesce(get(starts, i + 1) - s, {WINDOW}L))), 0L, (n, x) -> n + x)"
    measured = again.select(*rest, F.expr(covered).alias("n_repeat_words"))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measured.select("doc_id", *MEASURES, sum(bits[1:], bits[0]).cast("long").alias("failures"))


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def rejects(policy: str, failures: str = "failures") -> Column:
    """Whether a policy rejects a document of the ledger."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and those that only it rejects.

    Documents are first counted by their failure bits, of which there are few patterns.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("failed")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << k).cast("long").alias("bit")) for k, r in enumerate(RULES) if r in POLICIES[policy])))
    each = patterns.select("failed", "count", rules.alias("r")).select("failed", "count", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
    )
