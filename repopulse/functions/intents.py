"""Rule-based labelling of spoken questions and wording of the answers.

A transcript is matched against eleven ordered rules, one per catalogue
question; the first rule that holds wins. Text that matches none is 'help' when
it contains 'he' or 'hill' (speech-to-text often turns "help" into these), else
'unknown'. Matching is case-sensitive substring search after line breaks become
spaces.

Words used by the rules: DAY is 'today' or 'to day'; FORK is 'for' or 'folk'.
"Dated X" holds when a DAY occurs after an occurrence of X, or when the text
starts with a DAY and X occurs later.

Everything is a column expression, so labelling runs inside Spark's generated
code at full scan speed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repopulse.functions.columns import ALL_TIME, LATEST

HELP = "help"
UNKNOWN = "unknown"

# The question catalogue: intent, leaderboard (category, type) and the question it answers.
CATALOGUE = [
    ("1", ALL_TIME, "watchers_count", "Whose watchers outnumber those of every other repository?"),
    ("2", ALL_TIME, "open_issues_count", "Where are the most issues still open?"),
    ("3", ALL_TIME, "size", "Which repository takes up the most space?"),
    ("4", ALL_TIME, "language_count", "In which language are most repositories written?"),
    ("5", ALL_TIME, "total", "Which repository has seen the most changed lines?"),
    ("6", ALL_TIME, "forks_count", "Which repository do people fork most often?"),
    ("7", LATEST, "language_count", "In which language were most of today's pushed repositories written?"),
    ("8", LATEST, "forks_count", "Of the repositories pushed today, which has the most forks?"),
    ("9", LATEST, "open_issues_count", "Of the repositories pushed today, which has the most open issues?"),
    ("10", LATEST, "additions", "Where were the most lines added today?"),
    ("11", LATEST, "deletions", "Where were the most lines deleted today?"),
]

DAY_WORDS = ("today", "to day")
FORK_WORDS = ("for", "folk")

# Our wording of each answer: %s is the winner's name, %s its count.
ANSWER_TEMPLATES = {
    "1": "The repository %s has the most watchers: %s.",
    "2": "The repository %s has the most open issues: %s.",
    "3": "The largest repository is %s, with a size of %s.",
    "4": "The most used language is %s, in %s repository records.",
    "5": "The most active repository is %s, with %s changed lines.",
    "6": "The most forked repository is %s, with %s forks.",
    "7": "Among repositories pushed on the latest day, the most used language is %s, in %s repository records.",
    "8": "Among repositories pushed on the latest day, %s has the most forks: %s.",
    "9": "Among repositories pushed on the latest day, %s has the most open issues: %s.",
    "10": "On the latest day, %s added the most lines: %s.",
    "11": "On the latest day, %s deleted the most lines: %s.",
}
LANGUAGE_INTENTS = ("4", "7")


def normalise(text: Column) -> Column:
    """Line breaks become spaces; nothing else changes."""
    return F.translate(text, "\r\n", "  ")


def _has(t: Column, word: str) -> Column:
    return F.instr(t, word) > 0


def _any(t: Column, words) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | _has(t, w)
    return out


def _day_after(t: Column, word: str) -> Column:
    """A DAY starts at or after the end of the first occurrence of ``word``."""
    p = F.instr(t, word)
    rest = t.substr(p + F.lit(len(word)), F.length(t) + F.lit(1))
    return (p > 0) & _any(rest, DAY_WORDS)


def _dated(t: Column, words) -> Column:
    after = F.lit(False)
    for w in words:
        after = after | _day_after(t, w)
    starts = F.lit(False)
    for d in DAY_WORDS:
        rest = t.substr(F.lit(len(d) + 1), F.length(t) + F.lit(1))
        starts = starts | (t.startswith(d) & _any(rest, words))
    return after | starts


def with_intent(df, transcript: str = "transcript", out: str = "intent"):
    """``df`` with the intent of its transcript column.

    The normalised text is computed once as its own column, so the rule chain
    reads a column instead of repeating the normalisation in every rule.
    """
    staged = df.withColumn("_norm_text", normalise(F.col(transcript)))
    labelled = staged.withColumn(out, _rules(F.col("_norm_text"), F.col(transcript)))
    return labelled.drop("_norm_text")


def label_intent(transcript: Column) -> Column:
    """The catalogue intent '1'..'11', 'help' or 'unknown' of a transcript."""
    return _rules(normalise(transcript), transcript)


def _rules(t: Column, transcript: Column) -> Column:
    day = _any(t, DAY_WORDS)
    fork = _any(t, FORK_WORDS)
    rules = [
        ("1", _has(t, "watchers") | _has(t, "watches")),
        ("2", _has(t, "issues") & ~day),
        ("3", _has(t, "largest") & ~_has(t, "issues")),
        ("4", _has(t, "language") & ~day),
        ("5", _has(t, "active")),
        ("6", fork & ~day),
        ("7", _dated(t, ["language"])),
        ("8", _dated(t, FORK_WORDS)),
        ("9", _dated(t, ["issues"])),
        ("10", _has(t, "additions")),
        ("11", _has(t, "deletions")),
        (HELP, _has(t, "he") | _has(t, "hill")),
    ]
    out = F.when(transcript.isNull(), F.lit(UNKNOWN))
    for intent, cond in rules:
        out = out.when(cond, F.lit(intent))
    return out.otherwise(F.lit(UNKNOWN))


def _lookup(intent: Column, pos: int) -> Column:
    out = None
    for row in CATALOGUE:
        cond = intent == row[0]
        out = F.when(cond, F.lit(row[pos])) if out is None else out.when(cond, F.lit(row[pos]))
    return out


def intent_category(intent: Column) -> Column:
    return _lookup(intent, 1)


def intent_type(intent: Column) -> Column:
    return _lookup(intent, 2)


def intent_question(intent: Column) -> Column:
    return _lookup(intent, 3)


def intent_label(intent: Column) -> Column:
    """The label used by human annotators: q01..q11, help, or none for unknown."""
    return (
        F.when(intent == HELP, F.lit("help"))
        .when(intent == UNKNOWN, F.lit("none"))
        .when(intent.isNotNull(), F.format_string("q%02d", intent.cast("int")))
    )


HELP_REPLY = "You can ask: " + " ".join(q for _, _, _, q in CATALOGUE)


def reply(intent: Column, transcript: Column, full_name: Column, count: Column, has_winner: Column) -> Column:
    """An English reply for a labelled question and the winner of its board."""
    name = F.when(full_name.isNotNull(), F.concat(F.lit('"'), full_name, F.lit('"'))).otherwise(
        F.when(intent.isin(*LANGUAGE_INTENTS), F.lit("an unknown language")).otherwise(F.lit("an unnamed repository"))
    )
    count_text = F.coalesce(count.cast("string"), F.lit("no count"))
    answer = None
    for key, template in ANSWER_TEMPLATES.items():
        text = F.format_string(template, name, count_text)
        answer = F.when(intent == key, text) if answer is None else answer.when(intent == key, text)
    no_data = F.concat(F.lit("There is no data yet to answer: "), intent_question(intent))
    not_understood = F.concat(
        F.lit('Sorry, I could not understand "'),
        F.coalesce(transcript, F.lit("")),
        F.lit('". Say "help" to hear the questions you can ask.'),
    )
    return (
        F.when(intent == HELP, F.lit(HELP_REPLY))
        .when(intent == UNKNOWN, not_understood)
        .when(has_winner, answer)
        .otherwise(no_data)
    )
