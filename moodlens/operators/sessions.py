"""Bursts of posts: each author's posts, cut where the author pauses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP = dt.timedelta(minutes=30)


def author_sessions(labelled: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Each author's sessions, with the mood of their first and last post.

    ``labelled`` has one row per post with ``post_id``, ``user_id``,
    ``created_at`` and ``sentiment``. A pause longer than ``gap`` starts a new
    session; posts of the same instant are ordered by ``post_id``.

    Posts of one author in the same stretch of ``gap`` always share a session,
    so they are first added up by stretch, in parts. The window that joins
    stretches sees few rows however much an author posts.
    """
    width = gap // dt.timedelta(microseconds=1)
    at = F.unix_micros("created_at")
    post = F.struct("created_at", "post_id", "sentiment")
    stretches = labelled.groupBy("user_id", (at - F.pmod(at, F.lit(max(width, 1)))).alias("stretch")).agg(
        F.min(post).alias("first"), F.max(post).alias("last"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("user_id").orderBy("stretch")
    pause = F.unix_micros("first.created_at") - F.unix_micros(F.lag("last.created_at").over(order))
    numbered = stretches.withColumn("starts", F.coalesce(pause > width, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("starts").over(order))
    sessions = numbered.groupBy("user_id", "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_posts"))
    return sessions.select("user_id", F.col("first.created_at").alias("session_start"), F.col("last.created_at").alias("session_end"), "n_posts",
                           F.col("first.sentiment").alias("first_sentiment"), F.col("last.sentiment").alias("last_sentiment"))
