"""Word features, the split, and stream jobs against their batch results."""

from __future__ import annotations

import datetime as dt
import re
import shutil
import time

import pytest
from pyspark.sql import functions as F

from moodlens.operators import features as FT
from moodlens.operators import keywords as K
from moodlens.plans import labelled_posts as LP
from moodlens.plans import post_scoring as PS
from moodlens.sources.tables import MESSAGES_SCHEMA, POSTS_SCHEMA, read_landing, read_table
from moodlens.streaming import jobs as SJ
from moodlens.streaming import sinks as SK


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_screen_never_changes_keyword_matches(spark, data_dir, folder_name, monkeypatch):
    folder = f"{data_dir}/{folder_name}"
    screened = PS.keyword_filter(spark, folder)
    monkeypatch.setattr(K, "MAX_SCREEN_TERMS", -1)
    plain = PS.keyword_filter(spark, folder)
    assert screened.count() == plain.count()
    assert screened.exceptAll(plain).count() == 0


def test_tokenize_splits_on_single_white_space(spark):
    texts = ["Hello  World", "tab\there", "  lead", "UPPER case", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id long, text string")
    got = {r.post_id: r.words for r in FT.tokenize(df).collect()}
    for i, t in enumerate(texts):
        assert got[i] == re.split(r"\s", t.lower())


def test_stop_words_and_hashed_counts_add_up(spark, small):
    df = LP.remove_stop_words(spark, small)
    stop = set(FT.stop_words_remover().getStopWords())
    for r in df.limit(50).collect():
        assert not any(w in stop for w in r.filtered)
    tf = LP.hashing_tf(spark, small)
    per_post = {r.post_id: r.total for r in tf.groupBy("post_id").agg(F.sum("tf").alias("total")).collect()}
    words = {r.post_id: len(r.filtered) for r in LP.remove_stop_words(spark, small).dropDuplicates(["post_id"]).collect()}
    copies = {r.post_id: r.n for r in LP.filter_not_null(spark, small).groupBy("post_id").count()
              .withColumnRenamed("count", "n").collect()}
    for pid, n in words.items():
        assert per_post.get(pid, 0) == n * copies[pid]


def test_split_and_folds_repeat_and_keep_keys_together(spark):
    df = spark.range(5000).withColumnRenamed("id", "post_id")
    a = {r.post_id: r.side for r in FT.with_split(df).collect()}
    b = {r.post_id: r.side for r in FT.with_split(df.repartition(5)).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "train") / len(a)
    assert 0.77 < share < 0.83
    folds = FT.with_folds(df).groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2]
    as_text = FT.with_split(df.select(F.col("post_id").cast("string").alias("post_id")))
    assert {int(r.post_id): r.side for r in as_text.collect()} == a


def test_stream_scoring_equals_batch_scoring(spark, small):
    streamed = SJ.post_stream_scoring(spark, small)
    posts = read_table(spark, small, "posts")
    batch = SJ.scored_posts(posts, read_table(spark, small, "lexicon"), SJ._terms(spark, small))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_restart_from_checkpoint_publishes_each_row_once(spark, small, scratch):
    posts = read_table(spark, small, "posts")
    lexicon = read_table(spark, small, "lexicon")
    terms = SJ._terms(spark, small)
    cut = dt.datetime(2026, 3, 5)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for half in (posts.where(F.col("ingested_at") < F.lit(cut)), posts.where(F.col("ingested_at") >= F.lit(cut))):
        half.write.mode("append").parquet(landing)
        SK.run_until_done(SJ.post_scoring_job(read_landing(spark, landing, POSTS_SCHEMA), lexicon, terms,
                                              out, ckpt, SK.AVAILABLE_NOW))
    # A third run with nothing new adds nothing.
    SK.run_until_done(SJ.post_scoring_job(read_landing(spark, landing, POSTS_SCHEMA), lexicon, terms,
                                          out, ckpt, SK.AVAILABLE_NOW))
    got = spark.read.schema(SJ.SCORED_SCHEMA).parquet(out)
    want = SJ.scored_posts(posts, lexicon, terms)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_upsert_keeps_one_row_per_post(spark, small):
    rows = SJ.post_sentiment_upsert(spark, small)
    assert rows.count() == rows.select("post_id").distinct().count()
    dedup = SJ.stream_dedup_scoring(spark, small)
    batch = SJ.earliest_scored(SJ.scored_posts(read_table(spark, small, "posts"),
                                               read_table(spark, small, "lexicon"), SJ._terms(spark, small)))
    assert dedup.exceptAll(batch).count() == 0 and batch.exceptAll(dedup).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_term_frequency_by_class_matches_python_count(spark, data_dir, folder_name):
    from collections import Counter

    folder = f"{data_dir}/{folder_name}"
    rows = FT.remove_stop_words(FT.tokenize(LP.labelled_rows(spark, folder))).select(
        LP.LABEL_COL, "filtered").collect()
    n, docs = Counter(), Counter()
    for r in rows:
        words = [w for w in r.filtered if w != ""]
        for w in words:
            n[(r[LP.LABEL_COL], w)] += 1
        for w in set(words):
            docs[(r[LP.LABEL_COL], w)] += 1
    got = {(r[LP.LABEL_COL], r.word): (r.n, r.n_docs) for r in LP.term_frequency_by_class(spark, folder).collect()}
    assert got == {k: (n[k], docs[k]) for k in n}


def test_closed_term_windows_equal_batch_counts_of_closed_windows(spark, small):
    streamed = SJ.term_window_counts(spark, small)
    posts = read_table(spark, small, "posts")
    terms = SJ._terms(spark, small)
    batch = SJ.term_hour_counts(posts, terms)
    newest = SJ.tracked_valid_posts(posts, terms).agg(F.max("created_at")).first()[0]
    watermark = newest - dt.timedelta(hours=2)
    closed = batch.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(watermark))
    got = streamed.select("term", "window_start", "n_posts")
    assert streamed.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0
    assert got.count() == closed.count() > 0
    assert got.exceptAll(closed).count() == 0


def test_closed_term_windows_count_each_post_once_over_two_landings(spark, small, scratch):
    posts = read_table(spark, small, "posts")
    terms = SJ._terms(spark, small)
    cut = dt.datetime(2026, 3, 9)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    # A day of lateness: rows landed after the cut stay inside it unless more than a day late.
    lateness = "1 day"
    for half in (posts.where(F.col("ingested_at") < F.lit(cut)), posts.where(F.col("ingested_at") >= F.lit(cut))):
        half.write.mode("append").parquet(landing)
        frame = SJ.closed_term_window_counts(read_landing(spark, landing, POSTS_SCHEMA), terms, lateness=lateness)
        SK.run_until_done(SK.start_file_stream(frame, out, ckpt, SK.AVAILABLE_NOW))
    got = spark.read.parquet(out)
    assert got.count() == got.select("term", "window_start").distinct().count()
    # The first landing sets the watermark; second-landing rows behind it are dropped, the rest counted once.
    tracked = SJ.tracked_valid_posts(posts, terms)
    first_newest = tracked.where(F.col("ingested_at") < F.lit(cut)).agg(F.max("created_at")).first()[0]
    kept = tracked.where((F.col("ingested_at") < F.lit(cut))
                         | (F.col("created_at") >= F.lit(first_newest - dt.timedelta(days=1))))
    newest = tracked.agg(F.max("created_at")).first()[0]
    want = SJ.term_hour_counts(kept, terms).where(
        F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(newest - dt.timedelta(days=1)))
    assert got.select("term", "window_start", "n_posts").exceptAll(want).count() == 0
    assert want.exceptAll(got.select("term", "window_start", "n_posts")).count() == 0


@pytest.fixture()
def landed_messages(spark, small, scratch):
    """The result records in three files, and a stream that takes one at a time."""
    records = read_table(spark, small, "sentiment_messages")
    for third in range(3):
        records.where(F.col("offset") % 3 == third).coalesce(1).write.mode("append").parquet(f"{scratch}/sentiment_messages.parquet")
    return scratch, records


def test_late_records_are_dropped_and_others_kept(spark, scratch):
    """Made-up records: a landing drops what lies two hours behind the newest record known before the last one."""
    def record(offset, hour, label):
        return (None, label.encode(), "post-sentiment", 0, offset, dt.datetime(2026, 3, 2, hour, 30), 0)

    landings = [[record(0, 1, "NEUTRAL"), record(1, 9, "NEUTRAL")], [record(2, 8, "WEAK_POSITIVE")], [record(3, 1, "WEAK_NEGATIVE")], [record(4, 20, "NEUTRAL")]]
    for rows in landings:
        spark.createDataFrame(rows, MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        time.sleep(1.1)  # files are taken in order of their times
    stream = read_landing(spark, f"{scratch}/landing", MESSAGES_SCHEMA, max_files_per_trigger=1)
    found = {(r.window_start.hour, r.sentiment): r.n for r in SJ.closed_window_counts(spark, stream).collect()}
    # The second record of 01:30 came after its window had closed; that of 08:30 was late, but in time; 20:00 is still open.
    assert found == {(1, "NEUTRAL"): 1, (9, "NEUTRAL"): 1, (8, "WEAK_POSITIVE"): 1}


def test_micro_batches_publish_every_landing_once(spark, small, scratch):
    posts = read_table(spark, small, "posts")
    for third in range(3):
        posts.where(F.col("post_id") % 3 == third).coalesce(1).write.mode("append").parquet(f"{scratch}/posts.parquet")
    for name in ("lexicon", "track_terms"):
        read_table(spark, small, name).write.parquet(f"{scratch}/{name}.parquet")
    found = SJ.micro_batch_stream(spark, scratch)
    want = SJ.scored_posts(posts, read_table(spark, small, "lexicon"), SJ._terms(spark, small))
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty() and found.count() > 0


def test_streamed_term_counts_equal_batch_counts(spark, small):
    streamed = SJ.term_stream_counts(spark, small)
    batch = SJ.term_hour_counts(read_table(spark, small, "posts"), SJ._terms(spark, small))
    assert batch.count() > 0 and streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
