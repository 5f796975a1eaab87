"""From raw documents to token ids: quality, near-duplicates, repeated passages, source mix, tokens.

Each stage takes (spark, docs, folder) and returns a DataFrame.  Between stages
the result is written as Parquet, so a stage reads its input as often as it
needs without computing the ones before it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasa.llm import bpe, mixing, passages, simhash, weak_labels
from kasa.session import new_location
from kasa.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return weak_labels.classify(docs).where("kept").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return passages.without_repeated_passages(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, whose decoding is checked against its text; none for null and empty texts."""
    tokens = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.default_ranks(), check=True)
    return tokens.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("source mix", mixed_sources),
    ("token ids", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to table ``documents`` of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
