"""Corpus jobs of ``(spark, tables_dir)``: each reads whole tables and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import bpe, copies, language, licenses, lm, mixing, near, rules, search, simhash, unigram, warc, whitening
from barwise.sources.tables import read_table, run_folder


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document, with the places of the phrases that always count."""
    docs = licenses.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("detections", lambda d: d["priority"] == 0)
    return docs.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base.first")).alias("first_word"),
        F.array_max(F.col("base.first")).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.col("base.label"))), ",").alias("base_labels"),
        F.array_join("license_labels", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix at 150% of the corpus takes from each document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; a fifth of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.where(~language.held_out(5, 0)))
    named = language.predict(docs.select("doc_id", "text", language.held_out(5, 0).alias("held_out")), model)
    return named.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return copies.mark_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("row")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digests of each document's byte-pair encoding and of what it decodes to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("text")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of each document, for budgets."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return unigram.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document, whether it fails the fixed limits, and the learned verdict."""
    folder = run_folder(spark, "quality")
    rules.text_statistics(read_table(spark, tables_dir, "documents")).write.parquet(folder)
    statistics = spark.read.parquet(folder)
    learned = rules.fit_rules(statistics, read_table(spark, tables_dir, "labels"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    rule = rules.first_rule(learned)
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rule.isNull()).alias("kept"), rule.alias("rule"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near.link_near_copies(read_table(spark, tables_dir, "documents"), size=4).drop("row")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    return warc.archive_round_trip(read_table(spark, tables_dir, "pages")).drop("url")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document; a seventh of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    return lm.score_texts(docs.select("doc_id", "text", language.held_out(7, 2).alias("held_out")))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and its group of documents with nearly the same one."""
    return simhash.link_fingerprints(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return search.rank_documents(docs, items)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their eight leading components, scaled to variance 1."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))
