"""The corpus operators applied to whole stored tables.

Each function takes a session and a data folder and returns one row per
document, page or vector, with digests of what the operator produced.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens.llm import (decontamination, licenses, main_text, mixing, near_documents, near_vectors,
                           ngram_scores, periodic_runs, phrases, quality, repeated_text, token_files,
                           url_filter)
from roundlens.session import fresh_dir
from roundlens.sources.tables import read_table

#: Host, path and verdict of the standing url rules.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
             ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("net", "/fr/", "block")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page by the standing rules."""
    rule = lambda host, path, verdict: F.struct(
        F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
    rules = spark.range(1).select(F.inline(F.array(*(rule(*r) for r in URL_RULES))))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of
    every document.
    """
    return mixing.mixed_sizes(read_table(spark, data_dir, "documents"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of 13 words in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc.doc_id", "found.n_words", decontamination.n_hit().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def tokenizer_definition(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Read a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and read them back, as checksums."""
    path = fresh_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_definition())
    tokens = token_files.read_tokens(spark, path).select("doc_id", "shard", "row", "n_tokens", "ids")
    digests = token_files.ids_crc32(tokens)
    return token_files.add_starts(digests, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.add_scores(docs, quality.train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc.doc_id", quality.held_out(F.col("doc.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their 4-word shingles."""
    return near_documents.near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=80)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.add_main_text(pages).select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, linked and grouped."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.98)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a trigram model of all documents."""
    return ngram_scores.score_documents(read_table(spark, data_dir, "documents"))


def remaining_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    left = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = lambda labels: F.array_join(labels, ",")
    return found.select(
        "doc.doc_id", "found.n_words", F.size("found.names").cast("long").alias("n_base"),
        F.array_min("found.names.start").alias("first_word"), F.array_max("found.names.start").alias("last_word"),
        joined(F.array_sort(F.array_distinct("found.names.label"))).alias("base_labels"),
        joined(licenses.labels()).alias("labels"), licenses.score().alias("score"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: how many, the strongest one, and
    checksums of them all and of the text without repeats.
    """
    found = periodic_runs.find_runs(docs.select("doc_id", "text")).withColumn("best", periodic_runs.strongest())
    line = lambda run: F.concat(F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period"))),
                                F.lit("\n"))
    return found.select(
        "doc.doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words per language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
