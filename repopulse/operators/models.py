"""Models learned from the tables: what a question meant, and a repository's language.

Two count words with a multinomial naive Bayes; the one for transcripts that speech-to-text
garbled also reads parts of words, with a logistic regression. Training and prediction are
Spark ML stages: tokenising and hashing run inside the scan, and a model is a small matrix
of per-label weights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions import intents

SMOOTHING = 0.1
#: Words that the answer of the catalogue rules counts for in a transcript.
RULE_WEIGHT = 16
#: Words that a changed file's extension counts for each time the number of such files doubles.
EXTENSION_WEIGHT = 8


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100))


def held_out_flag(df: DataFrame, key: str, eligible: Column, share: float = 0.25) -> Column:
    """A stable held-out marker: the eligible rows whose key hashes into the first buckets.

    The cut is chosen from the row counts of 100 hash buckets (a 100-row
    aggregate read by the driver) so that at least ``share`` of the eligible
    rows are held out, however few there are.
    """
    counts = {r[0]: r[1] for r in df.where(eligible).groupBy(_bucket(key)).count().collect()}
    total = sum(counts.values())
    cut, seen = 0, 0
    while cut < 100 and seen < share * total:
        seen += counts.get(cut, 0)
        cut += 1
    return eligible & (_bucket(key) < cut)


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _predict(train: DataFrame, rows: DataFrame, label: str, features: int) -> DataFrame:
    """``rows`` with ``predicted``, learned from the ``tokens`` and ``label`` of ``train``."""
    model = Pipeline(
        stages=[
            StringIndexer(inputCol=label, outputCol="_label"),
            HashingTF(inputCol="tokens", outputCol="_features", numFeatures=features),
            NaiveBayes(labelCol="_label", featuresCol="_features", smoothing=SMOOTHING),
        ]
    ).fit(train.select(label, "tokens"))
    labels, hashing, bayes = model.stages
    scored = bayes.transform(hashing.transform(rows))
    return scored.withColumn("predicted", F.element_at(F.array(*map(F.lit, labels.labels)), F.col("prediction").cast("int") + 1))


def fit_and_predict(questions: DataFrame, features: int = 1 << 14) -> DataFrame:
    """``question_id, predicted, held_out`` for every question id.

    ``questions`` holds ``question_id, transcript, meant_intent`` once per id. The answer
    of the catalogue rules is a feature beside the transcript's words. One example per
    label, in which the rules are right, joins the labelled rows that are not held out: the
    model starts out trusting the rules and learns from people where they mishear
    ("delusions" for "deletions").
    """
    q = intents.with_intent(questions)
    q = q.withColumn("rule", F.array_repeat(F.concat(F.lit("rule "), intents.intent_label(F.col("intent"))), RULE_WEIGHT))
    q = q.withColumn("tokens", F.concat("rule", words_of(F.coalesce("transcript", F.lit("")))))
    labelled = F.col("meant_intent").isNotNull() & F.col("transcript").isNotNull()
    q = q.withColumn("held_out", held_out_flag(q, "question_id", labelled))
    answers = F.array(*(F.lit(x) for x in [*(intent for intent, *_ in intents.CATALOGUE), intents.HELP, intents.UNKNOWN]))
    trusted = q.sparkSession.range(1).select(F.explode(answers).alias("intent"))
    trusted = trusted.select(intents.intent_label(F.col("intent")).alias("meant_intent"))
    trusted = trusted.withColumn("tokens", F.array_repeat(F.concat(F.lit("rule "), "meant_intent"), RULE_WEIGHT))
    train = q.where(labelled & ~F.col("held_out")).select("meant_intent", "tokens").union(trusted)
    return _predict(train, q, "meant_intent", features).select("question_id", "predicted", "held_out")


def repo_features(repos: DataFrame, files: DataFrame) -> DataFrame:
    """Tokens of each repository: name and description words plus changed-file extensions.

    ``files`` holds ``full_name, extension`` per changed file. Extensions are counted per
    repository first, and weigh by the logarithm of their count, so a repository with
    very many commits adds few tokens.
    """
    counts = files.where(F.col("extension").isNotNull()).groupBy("full_name", "extension").count()
    weight = F.ceil(EXTENSION_WEIGHT * F.log2(F.col("count") + 1)).cast("int")
    token = F.array_repeat(F.concat(F.lit("ext_"), "extension"), weight)
    extensions = counts.groupBy("full_name").agg(F.flatten(F.collect_list(token)).alias("_extensions"))
    base = repos.select(
        F.col("_id.`$oid`").alias("document_key"), "full_name", "language",
        F.array_distinct(words_of(F.concat_ws(" ", F.regexp_replace("name", "_", " "), "description"))).alias("_words"),
    )
    tokens = F.concat("_words", F.coalesce("_extensions", F.array().cast("array<string>")))
    return base.join(extensions, "full_name", "left").select("document_key", "language", tokens.alias("tokens"))


def fit_language_model(docs: DataFrame, features: int = 1 << 16) -> DataFrame:
    """``document_key, predicted_language, held_out`` for every repository document.

    Trains on documents with a language that are not held out; predictions are
    always languages seen in training.
    """
    known = F.col("language").isNotNull()
    docs = docs.withColumn("held_out", held_out_flag(docs, "document_key", known))
    scored = _predict(docs.where(known & ~F.col("held_out")), docs, "language", features)
    return scored.select("document_key", F.col("predicted").alias("predicted_language"), "held_out")


# --- What a mis-heard question meant -----------------------------------------------------------

#: The text that a transcript is read as: lower case, each run of white space one blank.
PLAIN_TEXT = r"trim(lower(regexp_replace(coalesce(transcript, ''), '(?U)\\s+', ' ')))"
#: Words, and each three characters in a row: a mis-heard word still shares most of these.
_TOKENS = r"""concat(
    regexp_extract_all(_text, '[\\p{L}\\p{N}]+', 0),
    transform(sequence(0, length(_text)), i -> substring(concat(' ', _text, ' '), i + 1, 3)))"""


def train_question_model(labelled: DataFrame, features: int = 1 << 15) -> PipelineModel:
    """A model that reads ``transcript`` and gives ``predicted``, learned from ``meant_intent``.

    Whole and self-contained, so that it can be saved and read back anywhere. A null
    transcript is read as an empty one.
    """
    labels = StringIndexer(inputCol="meant_intent", outputCol="_label").fit(labelled)
    learned = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {PLAIN_TEXT} AS _text FROM __THIS__"),
            SQLTransformer(statement=f"SELECT *, {_TOKENS} AS _tokens FROM __THIS__"),
            HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=features),
            LogisticRegression(labelCol="_label", featuresCol="_features", predictionCol="_number", regParam=0.003, maxIter=40),
        ]
    ).fit(labels.transform(labelled))
    return PipelineModel([*learned.stages, IndexToString(inputCol="_number", outputCol="predicted", labels=labels.labels)])
