"""The learned intent labels are at least as accurate as the rules on held-out questions."""

import pytest
from pyspark.sql import functions as F

from repopulse.functions import intents
from repopulse.operators import models
from repopulse.plans import questions


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_accuracy_is_at_least_the_rules(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    predicted = questions.intent_model(spark, data_dir)
    q = spark.read.parquet(f"{data_dir}/questions.parquet").dropDuplicates(["question_id"])
    assert predicted.count() == q.count()
    q = intents.with_intent(q).withColumn("rule", intents.intent_label(F.col("intent")))
    held = predicted.join(q, "question_id").where("held_out")
    labelled = q.where("meant_intent IS NOT NULL AND transcript IS NOT NULL").count()
    assert held.count() >= 0.2 * labelled
    assert held.where("predicted = meant_intent").count() >= held.where("rule = meant_intent").count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_language_model_beats_the_majority_language(spark, data_root, scale):
    from repopulse.plans import dumps

    data_dir = f"{data_root}/{scale}"
    pred = dumps.repo_language_model(spark, data_dir)
    repos = spark.read.parquet(f"{data_dir}/repo_dump.parquet").select(
        F.col("_id.`$oid`").alias("document_key"), "language", "full_name"
    )
    assert pred.count() == repos.count()
    trained = {r[0] for r in pred.join(repos, "document_key").where("language IS NOT NULL AND NOT held_out").select("language").distinct().collect()}
    assert {r[0] for r in pred.select("predicted_language").distinct().collect()} <= trained
    files = dumps.commit_files_flat(spark, data_dir).join(
        dumps.flat_commits_from_dump(spark, data_dir).select("document_key", "full_name"), "document_key"
    )
    per_repo = files.groupBy("full_name").count()
    majority = (
        pred.join(repos, "document_key").where("language IS NOT NULL AND NOT held_out")
        .groupBy("language").count().orderBy(F.desc("count"), "language").first()[0]
    )
    held = pred.join(repos, "document_key").join(per_repo, "full_name").where("held_out AND count >= 3")
    n = held.count()
    assert n > 0
    model = held.where("predicted_language = language").count() / n
    base = held.where(F.col("language") == majority).count() / n
    assert model >= base + 0.2


def test_description_words_and_all_changed_files_reach_the_features(spark):
    repos = spark.createDataFrame(
        [(("r1",), "acme/web_app", "web_app", "Happy Python tools", "Python"), (("r2",), "acme/none", None, None, None)],
        "_id struct<`$oid`:string>, full_name string, name string, description string, language string",
    )
    files = spark.createDataFrame([("acme/web_app", "py")] * 63 + [("acme/web_app", "md"), ("acme/web_app", None)], "full_name string, extension string")
    tokens = {r["document_key"]: r["tokens"] for r in models.repo_features(repos, files).collect()}
    assert set(tokens["r1"]) == {"web", "app", "happy", "python", "tools", "ext_py", "ext_md"}
    assert tokens["r1"].count("ext_py") == 6 * tokens["r1"].count("ext_md")
    assert tokens["r2"] == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_learned_answers_beat_the_rules_on_misheard_questions(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    answers = questions.learned_answers_job(spark, data_dir).cache()
    assert answers.count() == answers.select("source", "id").distinct().count()
    labelled = spark.read.parquet(f"{data_dir}/labelled_transcripts.parquet").where("meant_intent IS NOT NULL").dropDuplicates(["transcript_id"])
    labelled = intents.with_intent(labelled).withColumn("rule", intents.intent_label(F.col("intent")))
    held = labelled.join(answers.where("source = 'test'"), F.col("transcript_id") == F.col("id"))
    n = held.count()
    assert n == answers.where("source = 'test'").count() >= 0.2 * labelled.count()
    assert held.where("predicted = meant_intent").count() >= held.where("rule = meant_intent").count() + 0.2 * n
    asked = spark.read.parquet(f"{data_dir}/questions.parquet").select("question_id").distinct()
    assert answers.where("source = 'question'").count() == asked.count()
