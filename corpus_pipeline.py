"""The training corpus, from raw documents to encoded ones.

Each stage takes the documents that the stage before kept and returns a
DataFrame; it is written as Parquet and read again as the input of the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import bpe, mixing, ngram_join, quality, suffix_dedup
from shelfcast.llm.text import read_table, shared_folder


def probably_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules together call bad."""
    return quality.kept_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return ngram_join.distinct_documents(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut long passages that occur elsewhere."""
    return suffix_dedup.documents_without_repeats(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode_documents(docs, bpe.tokenizer_definition())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", probably_good),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The encoded corpus of the ``documents`` table in ``root``."""
    docs, folder = read_table(spark, root, "documents"), shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
