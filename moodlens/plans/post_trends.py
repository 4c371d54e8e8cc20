"""Batch reports over labelled posts: authors, tags, terms, hours, replies,
sketches and delivery lag.

Most reports start from ``post_labels``, which scores posts before the
deduplicating shuffle, so that texts are not moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions import text as T
from moodlens.operators import keywords as K
from moodlens.operators import drift as D
from moodlens.operators import posts as P
from moodlens.operators import scoring as S
from moodlens.operators import threads as TH
from moodlens.operators import trends as TR
from moodlens.plans.labelled_posts import labelled_rows
from moodlens.sources.tables import read_table

# The daily delivery-lag profile in plain SQL over ``posts``, for checks
# against an independent engine.
DAILY_DELIVERY_LAG_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS date,
         (epoch_us(ingested_at) - epoch_us(created_at)) / 1000000.0 AS lag_seconds,
         ingested_at > min(ingested_at) OVER (PARTITION BY post_id) AS resent
  FROM posts)
SELECT date, count(*) AS n_rows, count(*) FILTER (WHERE lag_seconds > 3600) AS n_late,
       count(*) FILTER (WHERE lag_seconds > 3600) / count(*) AS late_share,
       max(lag_seconds) AS max_lag_seconds, count(*) FILTER (WHERE resent) AS n_resent
FROM r GROUP BY date
"""

# Share of posts kept by the sampled report, and its seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17


def post_labels(spark: SparkSession, folder: str, columns=(), **extra) -> DataFrame:
    """The label of every valid post, without its text."""
    return S.post_labels(read_table(spark, folder, "posts"), read_table(spark, folder, "lexicon"), columns, **extra)


def post_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """``sentiment, n, share``: posts per label of their longest sentence."""
    return TR.label_distribution(post_labels(spark, folder))


def user_sentiment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return TR.user_profile(post_labels(spark, folder, ["user_id"]))


def top_negative_users(spark: SparkSession, folder: str) -> DataFrame:
    return TR.top_negative_users(post_labels(spark, folder, ["user_id"]), 10)


def hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return TR.hashtag_sentiment(post_labels(spark, folder, ["hashtags"]))


def hourly_sentiment_index(spark: SparkSession, folder: str) -> DataFrame:
    return TR.hourly_index(post_labels(spark, folder, ["created_at"]))


def sliding_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    return TR.sliding_trend(post_labels(spark, folder, ["created_at"]))


def approx_distinct_users_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return TR.approx_users_by_hour(post_labels(spark, folder, ["user_id", "created_at"]))


def sentence_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return TR.sentence_length_quantiles(post_labels(spark, folder, length=T.utf16_length("sentence")))


def term_sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Label mix of the posts that mention each active term."""
    terms = K.active_terms(read_table(spark, folder, "track_terms"))
    return TR.term_sentiment(post_labels(spark, folder, matched_terms=K.matched_terms("text", terms)))


def reply_sentiment_flow(spark: SparkSession, folder: str) -> DataFrame:
    return TR.reply_flow(post_labels(spark, folder, ["reply_to_post_id"]))


def sampled_label_share(spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """Label shares estimated from a ``fraction`` sample of posts.

    The sample is drawn on ``post_id`` before deduplication, so every
    delivery of a kept post is kept, and only sampled posts reach the
    shuffle and the scorer.
    """
    posts = TR.sample_by_key(read_table(spark, folder, "posts"), fraction, "post_id", seed)
    labelled = S.labelled_posts(posts, read_table(spark, folder, "lexicon"))
    return TR.label_share(labelled)


def heavy_hitter_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens of negative deciding sentences, the only words that are shuffled."""
    negative = F.when(F.col("sentiment_class").isin(*TR.NEGATIVE_CLASSES), T.tokens("sentence"))
    return TR.frequent_tokens(post_labels(spark, folder, tokens=negative).select(F.explode("tokens").alias("token")), k)


def thread_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """How the mood of every reply thread starts, ends and averages."""
    return TH.thread_sentiment(read_table(spark, folder, "posts"), read_table(spark, folder, "lexicon"))


def unanswered_complaints(spark: SparkSession, folder: str, wait_hours: int = 24) -> DataFrame:
    """Work list for customer care: negative posts about tracked terms that nobody else answered in time."""
    terms = K.active_terms(read_table(spark, folder, "track_terms"))
    return TH.unanswered_complaints(read_table(spark, folder, "posts"), terms, read_table(spark, folder, "lexicon"), wait_hours)


def negative_spike_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a tracked term draws far more negative posts than in the day before."""
    terms = K.active_terms(read_table(spark, folder, "track_terms"))
    labelled = S.post_labels(read_table(spark, folder, "posts"), read_table(spark, folder, "lexicon"), ["created_at"],
                             matched_terms=K.matched_terms("text", terms))
    return TR.negative_spikes(labelled)


def feed_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how far the words of the feed stray from those of the labelled posts: tells when to retrain."""
    return D.word_drift(P.earliest_delivery(read_table(spark, folder, "posts"), ["created_at", "text"]), labelled_rows(spark, folder))


def delivery_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return TR.delivery_lag(read_table(spark, folder, "posts"))
