"""From raw documents to token ids: five stages, each written as Parquet before the next one reads it.

A stage takes ``(spark, docs, folder)``, where ``docs`` is read from Parquet
files and ``folder`` holds the other tables. All but the last return the
columns of ``docs``, so stages can be left out or run again on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import copies, mixing, pieces, quality, similar
from moodlens.llm.queries import GOOD_FROM, piece_vocabulary
from moodlens.session import saved


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels in ``folder``, rejects."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_score(docs, model) >= GOOD_FROM)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents with equal text."""
    return copies.without_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return similar.without_similar(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw a sample in which sources, languages and topics have their target weights."""
    return mixing.mixture(docs).where("__sampled").select(*docs.columns)


def tokenized_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``n_tokens`` and the piece ``ids`` of each document."""
    found = pieces.encoded(docs.select("doc_id", "source", "lang", "text"), piece_vocabulary())
    return found.select("doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("mixing sources to target weights", mixed_documents),
    ("SentencePiece encoding and decoding", tokenized_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "pipeline")
    return docs
