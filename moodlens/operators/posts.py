"""Feed posts: delivery deduplication, text validation and sentence splitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions import text as T

POST_COLUMNS = ("post_id", "user_id", "created_at", "ingested_at", "lang", "source",
                "text", "hashtags", "reply_to_post_id")


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` of a table, dealt out to all cores if its files give fewer tasks than there are cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if not rows.isStreaming and rows.rdd.getNumPartitions() < cores else rows


def earliest_delivery(posts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``post_id``: the delivery with the least ``ingested_at``.

    Deliveries with equal ``post_id`` and ``ingested_at`` are identical, so the
    minimum of ``(ingested_at, ...)`` picks one row deterministically. Pass
    ``columns`` to carry only what later steps read through the shuffle.

    The minimum is taken per task before the shuffle by ``post_id``, so a
    post delivered a huge number of times reaches its reducer as one row per
    map task, never as all of its copies.
    """
    keep = [c for c in (columns or posts.columns) if c not in ("post_id", "ingested_at")]
    first = F.min(F.struct("ingested_at", *keep)).alias("d")
    narrow = posts.select("post_id", "ingested_at", *keep)
    return (narrow.groupBy("post_id").agg(first)
            .select("post_id", "d.ingested_at", *[f"d.{c}" for c in keep]))


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Collapse deliveries to one row per post with its delivery history.

    user_id, created_at and text come from the earliest delivery; first and
    last arrival and the delivery count (exact copies included) are kept.
    """
    agg = posts.select("post_id", "ingested_at", "user_id", "created_at", "text").groupBy("post_id").agg(
        F.min(F.struct("ingested_at", "user_id", "created_at", "text")).alias("d"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("deliveries"))
    return agg.select("post_id", "d.user_id", "d.created_at", "d.text",
                      "first_ingested_at", "last_ingested_at", "deliveries")


def with_text_error(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``error``: why the text cannot be scored, null when it can."""
    return df.withColumn("error", T.text_error(text_col))


def require_text(df: DataFrame, text_col: str = "text", key: str = "post_id") -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantine).

    Valid rows pass on unchanged. Quarantine holds ``key`` and ``error`` for
    null, empty and blank texts. Both sides derive from one projection, so
    a row lands on exactly one of them.
    """
    checked = with_text_error(df, text_col)
    valid = checked.where(F.col("error").isNull()).drop("error")
    quarantine = checked.where(F.col("error").isNotNull()).select(key, "error")
    return valid, quarantine


def fail_on_invalid_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Raise at run time on the first text that cannot be scored."""
    err = T.text_error(text_col)
    return df.withColumn(text_col, F.when(err.isNotNull(), F.raise_error(err)).otherwise(F.col(text_col)))


def split_sentences(df: DataFrame, text_col: str = "text", key: str = "post_id") -> DataFrame:
    """One row per sentence: ``key, pos, sentence`` with ``pos`` from 0 in text order."""
    return df.select(key, F.posexplode(T.sentences(text_col)).alias("pos", "sentence"))


def sentence_tokens(sentences: DataFrame, key: str = "post_id") -> DataFrame:
    """One row per scoring token of each sentence: ``key, pos, tpos, token``."""
    return sentences.select(key, "pos", F.posexplode(T.tokens("sentence")).alias("tpos", "token"))
