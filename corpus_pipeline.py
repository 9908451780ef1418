"""The corpus pipeline: from raw documents to stored training tokens.

Each stage takes the documents that the stage before it kept.  Every result is
written as Parquet and read back, so a stage never repeats earlier work and a
lost executor costs tasks of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.llm import decontamination, language, mixing, near_duplicates, token_store
from marketframe.llm.groups import stored
from marketframe.llm.queries import table, tokenizer_file


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that no language model recognises."""
    scored = language.identify(docs, language.train(docs))
    return scored.filter("not rejected").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the token ids and list the documents as read back from the files."""
    return token_store.tokenize_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", weighted_sources),
    ("token ids", training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` below ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
