"""Answering transcribed spoken questions from the leaderboards."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions import intents
from repopulse.functions.columns import LATEST_DAY
from repopulse.operators import models
from repopulse.plans.leaderboards import all_leaderboards, catalogue_frame, catalogue_winners
from repopulse.sources.tables import read_table, run_folder


def label_questions(questions: DataFrame) -> DataFrame:
    """Each question with its intent and, for catalogue intents, its board."""
    return intents.with_intent(questions).withColumns(
        {"category": intents.intent_category(F.col("intent")), "type": intents.intent_type(F.col("intent"))}
    )


def intent_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intent of every question row (repeated rows kept) and the board it asks about."""
    labelled = label_questions(read_table(spark, data_dir, "questions"))
    return labelled.select("question_id", "intent", "category", "type")


def answer_questions(labelled: DataFrame, winners: DataFrame) -> DataFrame:
    """Attach the board winner to each labelled question and word a reply.

    ``winners`` holds one row per catalogue intent (eleven rows), so it is
    broadcast to the question rows without a shuffle of the questions.
    """
    w = winners.select(
        "intent", F.col("full_name").alias("_name"), F.col("count").alias("_count"), F.col("has_winner").alias("_has")
    )
    q = labelled.join(F.broadcast(w), "intent", "left")
    return q.select(
        "question_id",
        "intent",
        "category",
        "type",
        F.col("_name").alias("full_name"),
        F.col("_count").alias("count"),
        intents.reply(
            F.col("intent"), F.col("transcript"), F.col("_name"), F.col("_count"), F.coalesce(F.col("_has"), F.lit(False))
        ).alias("reply"),
    )


def spoken_question_answering(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """Label each question, attach the winner of its board from the whole feeds, and word a reply.

    Winners are computed when the job runs, never cached from an earlier run.
    """
    winners = catalogue_winners(catalogue_frame(spark), all_leaderboards(spark, data_dir, latest_day))
    return answer_questions(label_questions(read_table(spark, data_dir, "questions")), winners)


def intent_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human labels against rule-based intents: questions per (meant, predicted) pair."""
    q = read_table(spark, data_dir, "questions").where(F.col("meant_intent").isNotNull())
    q = q.select("question_id", "meant_intent", "transcript").dropDuplicates(["question_id"])
    labelled = intents.with_intent(q).withColumn("predicted", intents.intent_label(F.col("intent")))
    return (
        labelled.groupBy("meant_intent", "predicted")
        .agg(F.count_distinct("question_id").alias("questions"))
    )


# --- Reference SQL (DuckDB, tables registered as views under their names) --------------------


def _has_sql(t: str, word: str) -> str:
    return f"(strpos({t}, '{word}') > 0)"


def _any_sql(t: str, words) -> str:
    return "(" + " OR ".join(_has_sql(t, w) for w in words) + ")"


def _dated_sql(t: str, words) -> str:
    after = [
        f"(strpos({t}, '{w}') > 0 AND {_any_sql(f'substr({t}, strpos({t}, {chr(39)}{w}{chr(39)}) + {len(w)})', intents.DAY_WORDS)})"
        for w in words
    ]
    starts = [f"(starts_with({t}, '{d}') AND {_any_sql(f'substr({t}, {len(d) + 1})', words)})" for d in intents.DAY_WORDS]
    return "(" + " OR ".join(after + starts) + ")"


def _intent_case_sql(t: str) -> str:
    day = _any_sql(t, intents.DAY_WORDS)
    fork = _any_sql(t, intents.FORK_WORDS)
    rules = [
        ("1", f"{_has_sql(t, 'watchers')} OR {_has_sql(t, 'watches')}"),
        ("2", f"{_has_sql(t, 'issues')} AND NOT {day}"),
        ("3", f"{_has_sql(t, 'largest')} AND NOT {_has_sql(t, 'issues')}"),
        ("4", f"{_has_sql(t, 'language')} AND NOT {day}"),
        ("5", _has_sql(t, "active")),
        ("6", f"{fork} AND NOT {day}"),
        ("7", _dated_sql(t, ["language"])),
        ("8", _dated_sql(t, intents.FORK_WORDS)),
        ("9", _dated_sql(t, ["issues"])),
        ("10", _has_sql(t, "additions")),
        ("11", _has_sql(t, "deletions")),
        (intents.HELP, f"{_has_sql(t, 'he')} OR {_has_sql(t, 'hill')}"),
    ]
    whens = " ".join(f"WHEN {cond} THEN '{label}'" for label, cond in rules)
    return f"CASE WHEN {t} IS NULL THEN '{intents.UNKNOWN}' {whens} ELSE '{intents.UNKNOWN}' END"


INTENT_LABELLING_SQL = f"""
WITH q AS (SELECT question_id, translate(transcript, chr(13) || chr(10), '  ') AS t FROM questions),
l AS (SELECT question_id, {_intent_case_sql('t')} AS intent FROM q),
c(intent, category, type) AS (VALUES {", ".join(f"('{i}', '{c}', '{ty}')" for i, c, ty, _ in intents.CATALOGUE)})
SELECT l.question_id, l.intent, c.category, c.type FROM l LEFT JOIN c ON l.intent = c.intent
"""


def intent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted intent label for every question, from rules backed by a model trained on human labels.

    At least a quarter of the labelled question ids are held out and never used in training.
    """
    q = read_table(spark, data_dir, "questions").select("question_id", "transcript", "meant_intent")
    return models.fit_and_predict(q.dropDuplicates(["question_id"]))


def learned_answers_job(spark: SparkSession, data_dir: str, latest_day: str = LATEST_DAY) -> DataFrame:
    """Answer every spoken question by a model of transcripts that people labelled.

    The model is trained, saved, and read back to answer. A quarter of the labelled transcripts
    or more is held out and comes back as ``source`` 'test', so that the model can be judged;
    transcripts that differ only in case and white space are held out together. The questions
    are 'question'. Answers are the winners of the boards that the questions ask about.
    """
    labelled = read_table(spark, data_dir, "labelled_transcripts").where("meant_intent IS NOT NULL").dropDuplicates(["transcript_id"])
    labelled = labelled.select("transcript_id", "transcript", "meant_intent", F.expr(models.PLAIN_TEXT).alias("_plain"))
    held_out = models.held_out_flag(labelled, "_plain", F.lit(True))
    path = f"{run_folder(spark, 'question_model')}/model"
    models.train_question_model(labelled.where(~held_out).select("transcript", "meant_intent")).save(path)

    asked = read_table(spark, data_dir, "questions").dropDuplicates(["question_id"])
    rows = labelled.where(held_out).select(F.lit("test").alias("source"), F.col("transcript_id").alias("id"), "transcript").union(
        asked.select(F.lit("question"), "question_id", "transcript")
    )
    predicted = PipelineModel.load(path).transform(rows).select("source", "id", "predicted")
    winners = catalogue_winners(catalogue_frame(spark), all_leaderboards(spark, data_dir, latest_day))
    winners = winners.select(intents.intent_label(F.col("intent")).alias("predicted"), "full_name", "count")  # eleven rows
    return predicted.join(F.broadcast(winners), "predicted", "left").select("source", "id", "predicted", "full_name", "count")
