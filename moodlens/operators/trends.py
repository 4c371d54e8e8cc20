"""Aggregations over labelled posts: authors, hashtags, terms, hours, replies,
sketches and delivery lag.

Inputs are the one-row-per-post tables of ``scoring.labelled_posts``. Every
aggregation is a ``groupBy`` whose partial aggregates are combined map-side,
so a hot key (an automated account writes a tenth of all posts) costs one
partial row per task before the shuffle, not one row per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions.labels import CLASS_LABELS, KNOWN_LABELS
from moodlens.functions.time import utc_date, utc_hour

NEGATIVE_CLASSES = (0, 1)
POSITIVE_CLASSES = (3, 4)


def _is_negative() -> F.Column:
    return F.col("sentiment_class").isin(*NEGATIVE_CLASSES)


def user_profile(labelled: DataFrame) -> DataFrame:
    """Per author: post count, count per class 0 to 4 and the negative share."""
    counts = [F.count(F.when(F.col("sentiment_class") == c, True)).alias(f"n_class{c}") for c in range(5)]
    agg = labelled.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"), *counts)
    return agg.withColumn("negative_share", (F.col("n_class0") + F.col("n_class1")) / F.col("n_posts"))


def top_negative_users(labelled: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with most negative posts, ranked 1.. (ties by user_id).

    Counting is a map-side-combined aggregation; the top-k is taken per task
    and merged, with no global sort.
    """
    neg = (labelled.where(_is_negative()).groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("n_negative")))
    top = neg.orderBy(F.col("n_negative").desc(), F.col("user_id").asc()).limit(k)
    order = Window.orderBy(F.col("n_negative").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "user_id", "n_negative")


def hashtag_sentiment(labelled: DataFrame) -> DataFrame:
    """Posts per lower-cased collector hashtag and label; a tag counts once per post."""
    tags = labelled.select("post_id", "sentiment",
                           F.explode(F.array_distinct(F.transform("hashtags", F.lower))).alias("hashtag"))
    return (tags.where(F.col("hashtag").isNotNull()).groupBy("hashtag", "sentiment")
            .agg(F.count(F.lit(1)).alias("n_posts")))


def hourly_index(labelled: DataFrame, ts_col: str = "created_at") -> DataFrame:
    """Per UTC hour: volume, mean class, negative and positive shares."""
    n = F.count(F.lit(1))
    return (labelled.groupBy(utc_hour(ts_col).alias("hour"))
            .agg(n.alias("n_posts"), F.avg("sentiment_class").cast("double").alias("mean_class"),
                 (F.count(F.when(_is_negative(), True)) / n).alias("negative_share"),
                 (F.count(F.when(F.col("sentiment_class").isin(*POSITIVE_CLASSES), True)) / n)
                 .alias("positive_share")))


def sliding_trend(labelled: DataFrame, size: str = "6 hours", step: str = "1 hour",
                  ts_col: str = "created_at") -> DataFrame:
    """Posts per label in windows of ``size`` starting every ``step``, of which ``size`` is a multiple.

    Posts are counted by step first, so only counts are copied to the windows.
    """
    steps = labelled.groupBy(F.window(ts_col, step).alias("s"), "sentiment").agg(F.count(F.lit(1)).alias("n"))
    w = F.window("start", size, step)
    return (steps.select(F.col("s.start").alias("start"), "sentiment", "n").groupBy(w.alias("w"), "sentiment").agg(F.sum("n").alias("n_posts"))
            .select(F.col("w.start").alias("window_start"), "sentiment", "n_posts"))


def term_sentiment(labelled: DataFrame) -> DataFrame:
    """Per tracked term and label: matching posts and their share of the term's posts.

    ``labelled`` carries ``matched_terms``. The share divides by a window over
    the term's few label rows, after the aggregation.
    """
    per = (labelled.select("sentiment", F.explode("matched_terms").alias("term"))
           .groupBy("term", "sentiment").agg(F.count(F.lit(1)).alias("n_posts")))
    return per.withColumn("share", F.col("n_posts") / F.sum("n_posts").over(Window.partitionBy("term")))


def negative_spikes(labelled: DataFrame, hours: int = 24, deviations: float = 3.0) -> DataFrame:
    """Hours in which a term draws many more negative posts than in the ``hours`` before.

    ``labelled`` has one row per post, with ``created_at``, ``sentiment_class``
    and ``matched_terms``. Returns ``term, hour, n_posts, n_negative, expected,
    spike`` for every term and UTC hour with posts of the term. Hours without
    any count as 0 in ``expected``, the hourly mean of the hours before; the
    first ``hours`` of the whole feed have too little before them and are left
    out. Posts are counted by term and hour first, so windows see hours only.
    """
    hour = (F.unix_seconds(utc_hour("created_at")) / 3600).cast("long")
    counts = (labelled.select(hour.alias("h"), _is_negative().alias("negative"), F.explode_outer("matched_terms").alias("term"))
              .groupBy("term", "h").agg(F.count(F.lit(1)).alias("n_posts"), F.count_if("negative").alias("n_negative")))
    before = Window.partitionBy("term").orderBy("h").rangeBetween(-hours, -1)
    expected = F.coalesce(F.sum("n_negative").over(before), F.lit(0)) / hours
    # Posts without a term count for the feed's first hour alone.
    rows = counts.withColumns({"first": F.min("h").over(Window.partitionBy()), "expected": expected}).where("term is not null")
    spread = F.sqrt(F.greatest("expected", F.lit(1.0)))
    return rows.where(F.col("h") - F.col("first") >= hours).select(
        "term", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "n_posts", "n_negative", "expected",
        (F.col("n_negative") > F.col("expected") + deviations * spread).alias("spike"))


def reply_flow(labelled: DataFrame) -> DataFrame:
    """Replies per (parent label, reply label), parents and replies both labelled.

    One pass and no join: each post emits a row for itself as a parent and,
    if it replies, a row for its parent carrying its own label. Grouping by
    the parent id gives the parent's label and its replies' counts per label
    together; partial aggregation turns a post with a huge number of replies
    into one row per task before the shuffle.
    """
    as_parent = F.struct(F.col("post_id").alias("parent_id"), F.col("sentiment").alias("parent_sentiment"),
                         F.lit(None).cast("string").alias("reply_sentiment"))
    as_reply = F.struct(F.col("reply_to_post_id").alias("parent_id"),
                        F.lit(None).cast("string").alias("parent_sentiment"),
                        F.col("sentiment").alias("reply_sentiment"))
    rows = (labelled.select(F.explode(F.array(as_parent, as_reply)).alias("r")).select("r.*")
            .where(F.col("parent_id").isNotNull()))
    per_label = [F.count(F.when(F.col("reply_sentiment") == name, True)).alias(f"n{i}")
                 for i, name in enumerate(KNOWN_LABELS)]
    per_parent = (rows.groupBy("parent_id")
                  .agg(F.max("parent_sentiment").alias("parent_sentiment"), *per_label)
                  .where(F.col("parent_sentiment").isNotNull()))
    pairs = per_parent.select("parent_sentiment", F.explode(F.array(*[
        F.struct(F.lit(name).alias("reply_sentiment"), F.col(f"n{i}").alias("n"))
        for i, name in enumerate(KNOWN_LABELS)])).alias("p")).select("parent_sentiment", "p.*")
    return (pairs.groupBy("parent_sentiment", "reply_sentiment").agg(F.sum("n").alias("n_replies"))
            .where(F.col("n_replies") > 0))


def approx_users_by_hour(labelled: DataFrame, rsd: float = 0.01, ts_col: str = "created_at") -> DataFrame:
    """Per UTC hour and label: HyperLogLog++ estimate of distinct authors.

    The sketch is merged map-side, so the shuffle carries one small sketch
    per task and group whatever the number of authors.
    """
    return (labelled.groupBy(utc_hour(ts_col).alias("hour"), "sentiment")
            .agg(F.approx_count_distinct("user_id", rsd).alias("n_users_approx")))


def sentence_length_quantiles(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per label: exact post count and approximate p50, p90, p99 of the deciding
    sentence's UTF-16 length (Greenwald-Khanna summaries, relative rank error
    1/accuracy). ``labelled`` has the ``sentence`` or just its ``length``."""
    from moodlens.functions.text import utf16_length

    length = F.col("length") if "length" in labelled.columns else utf16_length("sentence")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    agg = labelled.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("sentiment", "n", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def sample_by_key(df: DataFrame, fraction: float, key: str = "post_id", seed: int = 17) -> DataFrame:
    """Keep each key independently with probability ``fraction``.

    The draw is a hash of the key and seed, so the same keys are kept on
    every run, whatever the partitioning, and all rows of a key together.
    """
    scale = 1_000_000
    cut = int(round(fraction * scale))
    return df.where(F.pmod(F.xxhash64(F.lit(f"sample:{seed}"), F.col(key)), F.lit(scale)) < cut)


def label_share(labelled: DataFrame) -> DataFrame:
    """Per label: ``sample_posts`` (rows given) and the label's share of them."""
    per = labelled.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return per.select("sentiment", total.alias("sample_posts"), (F.col("n") / total).alias("share_estimate"))


def label_distribution(labelled: DataFrame) -> DataFrame:
    """``sentiment, n, share``: posts per label and their share of all posts."""
    per = labelled.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def frequent_tokens(tokens: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens with their counts.

    Counts are exact (a map-side-combined count per token), which meets any
    heavy-hitter error bound; the top ``k`` are taken per task and merged.
    """
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count_estimate"))
    return counts.orderBy(F.col("count_estimate").desc(), F.col("token").asc()).limit(k)


def delivery_lag(posts: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC date of ``created_at``: rows, late rows and their share, the
    greatest lag, and rows re-sent after their post's first arrival.

    Copies are collapsed first, counted by (post, created_at, ingested_at),
    and each post's first arrival is a separate aggregation; both combine
    map-side. Joining them matches one first arrival per post, and a post
    delivered a huge number of times is a skewed key that adaptive execution
    splits on the larger side. No step gathers a post's rows in one task.
    """
    arrivals = (posts.groupBy("post_id", "created_at", "ingested_at")
                .agg(F.count(F.lit(1)).alias("k")))
    firsts = posts.groupBy("post_id").agg(F.min("ingested_at").alias("first_ingested_at"))
    lag = (F.unix_micros("ingested_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    rows = arrivals.join(firsts, "post_id").select(
        utc_date("created_at").alias("date"), lag.alias("lag_seconds"), "k",
        (F.col("ingested_at") > F.col("first_ingested_at")).alias("resent"))
    n = F.sum("k")
    return (rows.groupBy("date")
            .agg(n.alias("n_rows"),
                 F.sum(F.when(F.col("lag_seconds") > late_after_seconds, F.col("k")).otherwise(0)).alias("n_late"),
                 F.max("lag_seconds").alias("max_lag_seconds"),
                 F.sum(F.when(F.col("resent"), F.col("k")).otherwise(0)).alias("n_resent"))
            .select("date", F.col("n_rows").cast("long").alias("n_rows"),
                    F.col("n_late").cast("long").alias("n_late"),
                    (F.col("n_late") / F.col("n_rows")).alias("late_share"),
                    "max_lag_seconds", F.col("n_resent").cast("long").alias("n_resent")))


__all__ = ["CLASS_LABELS", "user_profile", "top_negative_users", "hashtag_sentiment", "hourly_index",
           "sliding_trend", "term_sentiment", "reply_flow", "approx_users_by_hour",
           "sentence_length_quantiles", "sample_by_key", "label_share", "label_distribution", "frequent_tokens", "delivery_lag"]
