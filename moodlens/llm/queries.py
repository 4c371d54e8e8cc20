"""Corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import backoff, clusters, copies, language, mixing, pieces, quality, secrets, similar, warc
from moodlens.session import fresh_location, saved

#: From this probability on, a document counts as good.
GOOD_FROM = 0.3


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def fold(of: int) -> Column:
    """A number below ``of`` for each document, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % of


def piece_vocabulary() -> str:
    """Path of the merge-type vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of the documents with equal text stays, for every document."""
    return copies.find_copies(documents(spark, sf_dir)).drop("file", "row")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, sf_dir)
    held_out = fold(4) == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of them."""
    docs = documents(spark, sf_dir)
    held_out = fold(5) == 0
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    found = pieces.encoded(documents(spark, sf_dir).select("doc_id", "text"), piece_vocabulary())
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), "merged")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of credentials in every document."""
    docs = documents(spark, sf_dir)
    found = (docs.select("doc_id", "text", secrets.known_secrets("text").alias("known"))
             .select("doc_id", "known", secrets.dense_secrets("text", "known").alias("dense")))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.FORMS),
                        F.sha2(secrets.span_list(F.col("known")), 256).alias("base_sha256"),
                        secrets.span_list(F.array_sort(F.concat("known", "dense"))).alias("spans"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its part in a mixture of sources, languages and topics."""
    described = mixing.described(documents(spark, sf_dir).select("doc_id", "text", "lang", "source")).drop("text")
    mixed = mixing.drawn(saved(described, "mixture-rows"))
    names = ("source", "lang", "topic", "tokens", "weight", "probability", "sampled")
    return mixed.select("doc_id", *(F.col(f"__{x}").alias(x) for x in names))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    archives = warc.write_archives(pages, fresh_location(spark, "archives"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 finite components."""
    return clusters.find_clusters(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is under a language model of six sevenths of them."""
    scored = backoff.score_texts(documents(spark, sf_dir), fold(7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return similar.find_similar(documents(spark, sf_dir)).drop("spot")
