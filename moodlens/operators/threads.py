"""Posts and their replies: whole threads, and complaints that nobody answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions import text as T
from moodlens.functions.labels import sentiment_label
from moodlens.operators import keywords as K
from moodlens.operators import scoring as S
from moodlens.operators.graphs import components
from moodlens.operators.trends import NEGATIVE_CLASSES
from moodlens.session import saved


def thread_roots(posts: DataFrame) -> DataFrame:
    """``post_id`` and ``thread_id`` of every post that replies or is replied to.

    ``posts`` has one row per post with ``post_id`` and ``reply_to_post_id``.
    Links join posts over any number of steps, loops included; replies to
    posts that are not there, and to themselves, join nothing. A thread is
    named after its least post.
    """
    links = posts.where("reply_to_post_id is not null and reply_to_post_id != post_id")
    known = posts.select(F.col("post_id").alias("reply_to_post_id"))
    edges = links.join(known, "reply_to_post_id", "left_semi").select(F.col("post_id").alias("a"), F.col("reply_to_post_id").alias("b"))
    return components(edges).select(F.col("node").alias("post_id"), F.col("root").alias("thread_id"))


def thread_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """How the mood of each reply thread starts, ends and averages.

    ``posts`` are deliveries. Every post counts in ``n_posts`` and ``n_users``;
    only those whose text can be scored set the mood, and a thread without
    any has nulls. Texts stay out of the shuffles, and a thread with a large
    share of all posts is added up in parts.
    """
    classes = saved(S.post_classes(posts, lexicon, ["user_id", "created_at", "reply_to_post_id"]), "post-classes")
    members = classes.join(thread_roots(classes), "post_id")
    order = F.when(F.col("sentiment_class").isNotNull(), F.struct("created_at", "post_id"))
    threads = members.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_users"), F.count("sentiment_class").alias("n_scored"),
        F.avg("sentiment_class").alias("mean_class"),
        F.min_by("sentiment_class", order).alias("first"), F.max_by("sentiment_class", order).alias("last"))

    def label(name):
        return F.when(F.col(name).isNotNull(), sentiment_label(name)).alias(f"{name}_sentiment")

    return threads.select("thread_id", "n_posts", "n_users", "n_scored", "mean_class", label("first"), label("last"))


def unanswered_complaints(posts: DataFrame, terms: list[str], lexicon: DataFrame, wait_hours: int = 24) -> DataFrame:
    """Negative posts about ``terms`` that no other author answered within ``wait_hours``.

    ``posts`` are deliveries. Any post of another author that replies to the
    complaint in time answers it, whatever its text. Complaints whose wait
    is not over at the time of the newest post are left out.

    Only complaints carry their text through the shuffle. Answers are reduced
    to the first one of each author before they meet the complaints.
    """
    rows = S.with_longest_sentence(posts.select("post_id", "ingested_at", "user_id", "created_at", "reply_to_post_id", "text"),
                                   S.LexiconScorer(lexicon)).withColumn("matched_terms", K.matched_terms("text", terms))
    matches = F.size("matched_terms") > 0 if terms else F.size(T.tokens("text")) > 0
    complains = T.text_error("text").isNull() & matches & F.col("sentiment_class").isin(*NEGATIVE_CLASSES)
    complaint = F.when(complains, F.struct("sentence", "sentiment", "matched_terms"))
    first = saved(rows.withColumn("complaint", complaint).groupBy("post_id").agg(
        F.min(F.struct("ingested_at", "user_id", "created_at", "reply_to_post_id", "complaint")).alias("d"))
        .select("post_id", "d.user_id", "d.created_at", "d.reply_to_post_id", "d.complaint"), "first-deliveries")
    newest = first.agg(F.max("created_at").alias("newest"))
    limit = F.col("created_at") + F.make_dt_interval(hours=F.lit(wait_hours))
    complaints = (first.where("complaint is not null").withColumn("limit", limit)
                  .join(F.broadcast(newest), F.col("limit") <= F.col("newest")))  # newest is one row
    answers = (first.where("reply_to_post_id is not null").groupBy(F.col("reply_to_post_id").alias("post_id"), F.col("user_id").alias("by"))
               .agg(F.min("created_at").alias("at")))
    answered = (complaints.select("post_id", "user_id", "limit").join(answers, "post_id")
                .where("by != user_id and at <= limit").select("post_id").distinct())
    return complaints.join(answered, "post_id", "left_anti").select(
        "post_id", "user_id", "created_at", "complaint.sentence", "complaint.sentiment", "complaint.matched_terms")
