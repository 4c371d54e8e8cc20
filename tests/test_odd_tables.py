"""Batch jobs on the tables with nulls, repeated rows and repeated keys.

Each job must run over the whole tables and keep its own laws: one row per
key, shares that sum to one, counts that add up.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodlens.plans import labelled_posts as LP
from moodlens.plans import post_scoring as PS
from moodlens.plans import post_trends as PT
from moodlens.sources.tables import read_table


def _unique(df, *keys):
    return df.count() == df.select(*keys).distinct().count()


def test_post_jobs_keep_one_row_per_post(spark, odd):
    posts = read_table(spark, odd, "posts")
    n_posts = posts.select("post_id").distinct().count()
    dedup = PS.posts_deduplicate(spark, odd)
    assert dedup.count() == n_posts
    assert dedup.agg(F.sum("deliveries")).first()[0] == posts.count()
    labelled = PS.longest_sentence_sentiment(spark, odd)
    quarantine = PS.require_text(spark, odd)
    assert _unique(labelled, "post_id") and _unique(quarantine, "post_id")
    assert labelled.count() + quarantine.count() == n_posts
    assert labelled.where(F.col("sentence").isNull() | F.col("sentiment").isNull()).count() == 0


def test_sentence_jobs_agree_with_the_label_job(spark, odd):
    sentences = PS.split_sentences(spark, odd)
    labelled = PS.longest_sentence_sentiment(spark, odd)
    assert sentences.select("post_id").distinct().count() == labelled.count()
    scored = PS.score_sentences(spark, odd)
    assert scored.count() == sentences.count()
    assert scored.where(~F.col("sentiment_class").between(0, 4)).count() == 0


def test_reports_add_up(spark, odd):
    labelled = PS.longest_sentence_sentiment(spark, odd)
    n = labelled.count()
    profile = PT.user_sentiment_profile(spark, odd)
    assert profile.agg(F.sum("n_posts")).first()[0] == n
    hourly = PT.hourly_sentiment_index(spark, odd)
    assert hourly.agg(F.sum("n_posts")).first()[0] == n
    dist = PT.post_label_distribution(spark, odd)
    assert dist.agg(F.sum("share")).first()[0] == pytest.approx(1.0)
    lag = PT.delivery_lag_profile(spark, odd)
    assert lag.agg(F.sum("n_rows")).first()[0] == read_table(spark, odd, "posts").count()
    flow = PT.reply_sentiment_flow(spark, odd)
    assert flow.where(F.col("n_replies") <= 0).count() == 0
    assert PT.top_negative_users(spark, odd).count() <= 10


def test_labelled_post_jobs(spark, odd):
    mix = LP.carrier_sentiment_distribution(spark, odd)
    for r in mix.groupBy("carrier").agg(F.sum("share").alias("s")).collect():
        assert r.s == pytest.approx(1.0)
    index = LP.index_labels(spark, odd)
    assert sorted(r.label for r in index.collect()) == [float(i) for i in range(index.count())]
    split = LP.train_test_split(spark, odd)
    assert split.groupBy("post_id").agg(F.countDistinct("side").alias("k")).where("k > 1").count() == 0
    top = LP.top_terms_by_label(spark, odd)
    assert top.groupBy(LP.LABEL_COL).count().where("count > 20").count() == 0
