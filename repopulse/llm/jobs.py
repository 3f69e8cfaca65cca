"""Corpus jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

Each applies one operator to a whole table with production parameters and returns a
compact digest of its result, such as a hash in place of a text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import (
    collocations, fair_mixing, fingerprints, language_id, packing, page_templates, quality_rules,
    ranked_search, repeated_lines, repeated_phrases, url_models, vantage_trees, weak_quality,
)
from repopulse.sources.tables import read_table

#: What is known of sites: a host with its subdomains, and the start of the path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors to every twentieth embedding, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vantage_trees.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20, relax=1.1)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that at least three documents share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes from each document."""
    return fair_mixing.fair_mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer."""
    found = fingerprints.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as tokens, packed into sequences of 4096; TOKENIZER_DIR names the vocabularies' folder."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements and failures of every document, judged by the newest policy."""
    ledger = quality_rules.ledger(read_table(spark, data_dir, "documents"))
    base_failed = quality_rules.rejects("base")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~quality_rules.rejects("v2")).alias("kept"), "failures",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return language_id.identify_languages(docs.drop("lang"), docs.filter(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good prose, and whether it would be kept."""
    scored = weak_quality.score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of twenty words or more that occur earlier."""
    kept = repeated_phrases.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_templates.extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand phrases of each language that hold together best."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), threshold=30, longest=4, top=2000, covered=80)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web pages to keep, judged by their addresses."""
    judged = url_models.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "difference")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50)
