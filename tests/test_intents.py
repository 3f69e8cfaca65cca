"""Intent labelling: utterances and edge cases of the rules."""

import pytest
from pyspark.sql import functions as F

from repopulse.functions import intents

# Made up for these tests, with at least one utterance for each rule.
UTTERANCES = [
    ("tell me who gets the most watchers", "1"),
    ("how many open issues pile up where", "2"),
    ("name the largest repository", "3"),
    ("which language do people write", "4"),
    ("show the most active repository", "5"),
    ("a repository with most forks please", "6"),
    ("favourite language today", "7"),
    ("top forks today", "8"),
    ("issues opened to day", "9"),
    ("additions made today", "10"),
    ("deletions made today", "11"),
    ("up on a hill", "help"),
    ("what is the matter", "help"),
    ("good morning", "unknown"),
    ("", "unknown"),
]
EDGE = [
    ("today which language wins", "7"),
    ("and today which language wins", "unknown"),
    ("most watchers today", "1"),
    ("additions for today", "8"),
    ("largest issues today", "9"),
    ("WATCHERS", "unknown"),
    ("which language\nis most used today", "7"),
    (None, "unknown"),
]


@pytest.mark.parametrize("text,intent", UTTERANCES + EDGE)
def test_label(spark, text, intent):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(intents.label_intent(F.col("t"))).first()[0] == intent


def test_labels_and_boards(spark):
    df = spark.createDataFrame([("1",), ("11",), ("help",), ("unknown",)], "i string")
    rows = df.select(
        intents.intent_label(F.col("i")), intents.intent_category(F.col("i")), intents.intent_type(F.col("i"))
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("q01", "all time", "watchers_count"),
        ("q11", "latest", "deletions"),
        ("help", None, None),
        ("none", None, None),
    ]


def test_reply_wording(spark):
    df = spark.createDataFrame(
        [("4", "x", None, 5, True), ("1", "x", "a/b", 7, True), ("10", "x", None, None, False), ("unknown", "zz", None, None, False)],
        "i string, t string, n string, c long, h boolean",
    )
    rows = [r[0] for r in df.select(intents.reply(F.col("i"), F.col("t"), F.col("n"), F.col("c"), F.col("h"))).collect()]
    assert "unknown language" in rows[0] and "5" in rows[0]
    assert '"a/b"' in rows[1] and "7" in rows[1]
    assert rows[2].startswith("There is no data")
    assert "help" in rows[3]
