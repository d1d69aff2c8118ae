"""Prepare a training corpus: filter, remove duplicates, mix the sources and tokenise.

Each stage is written as a table in the shared checkpoint folder before the next one reads it.
Null and empty texts pass through as the operators define: the classifier scores them like any other, all of them
are copies of one another, and the mix takes nothing from them. Repeated rows go as exact duplicates.
Empty tables give empty tables, and documents may have further columns of any name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm import exact_dedup, mixing, quality, sentencepiece, simhash
from paysight.llm.common import read
from paysight.session import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that make up the mix, in its order, with the columns of documents."""
    return mixing.mix(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenised_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as token ids."""
    return sentencepiece.encode(docs, sentencepiece.load()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("mixing", mixed_documents),
    ("tokens", tokenised_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``; the last stage's rows."""
    docs, folder = read(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
