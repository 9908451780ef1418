"""The corpus operators applied to whole tables below a root folder.

Each function reads its tables, calls one operator with production parameters
and returns one result row per document, page or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import (decontamination, fuzzy_lines, language, line_rules, main_text, mixing, near_duplicates, resampling,
                              token_store, toxicity, warc)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A public tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum in the stored token ids."""
    return token_store.tokenize_documents(table(spark, root, "documents"), tokenizer_file())


def line_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality figures and verdict after its failing lines are gone."""
    return line_rules.clean_lines(table(spark, root, "documents")).drop("clean_text")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of the sources at weights 1, 2, 3 takes from every document."""
    mixed = mixing.mix_sources(table(spark, root, "documents"))
    return mixed.select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language as its text shows it."""
    docs = language.identify_languages(table(spark, root, "documents").select("doc_id", "text", "lang"))
    return docs.select("doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from confirmed toxic documents."""
    return toxicity.assess(table(spark, root, "documents"), table(spark, root, "labels"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record in the WARC archives."""
    return warc.archive_pages(table(spark, root, "pages"))


def line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents that lose lines which others hold already, and which lines."""
    found = fuzzy_lines.repeated_lines(table(spark, root, "documents"))
    return found.select("doc_id", F.size("removed").alias("n_removed"), "removed", "text_key")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text."""
    return main_text.extract_main_text(table(spark, root, "pages"))


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn."""
    return resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
