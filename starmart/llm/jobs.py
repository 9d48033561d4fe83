"""Runnable corpus jobs: each takes a SparkSession and the folder of source tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination,
    license_scan,
    line_dedup,
    pieces,
    quality_ranking,
    quality_rules,
    simhash,
    source_mix,
    substring_dedup,
    toxicity,
    url_rules,
)
from starmart.session import read_source

#: Host, path and verdict of the site rules applied to crawled pages.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_source(spark, data_dir, "pages"), rules)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    report = decontamination.contamination_report(
        read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def voted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    rated = quality_rules.rate_quality(read_source(spark, data_dir, "documents"))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the first document of its group."""
    groups = simhash.simhash_groups(read_source(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier one."""
    return line_dedup.drop_repeated_lines(read_source(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan.scan_licenses(read_source(spark, data_dir, "documents"))


def ranked_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled pairs."""
    return quality_ranking.score_quality(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled sentences."""
    return toxicity.score_toxicity(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "labels"))


def piece_encoder() -> pieces.PieceEncoder:
    """The encoder of the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return pieces.PieceEncoder.from_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, cut with merge-dropout and checked to decode to the text."""
    return pieces.encode_and_verify(read_source(spark, data_dir, "documents"), piece_encoder())


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that stay once strings of earlier documents are cut out."""
    return substring_dedup.kept_digest(substring_dedup.cut_repeated_strings(read_source(spark, data_dir, "documents")))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes of every document."""
    mix = source_mix.mix_sources(read_source(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
