"""Aggregations over labelled posts and the result-topic record jobs.

Expected values are recounted in plain Python from the same built rows.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from moodlens.operators import trends as TR

LABELLED = ("post_id bigint, user_id bigint, created_at timestamp, sentiment_class int, sentiment string, "
            "hashtags array<string>, reply_to_post_id bigint, sentence string, matched_terms array<string>")
NAMES = ["WEAK_NEGATIVE", "STRONG_NEGATIVE", "NEUTRAL", "WEAK_POSITIVE", "STRONG_POSITIVE"]
T0 = dt.datetime(2026, 3, 1, 0, 30)


def _labelled_rows():
    rows = []
    for i in range(60):
        c = (i * 7) % 5
        rows.append((i, i % 4, T0 + dt.timedelta(minutes=37 * i), c, NAMES[c],
                     ["Fly", "fly", None] if i % 3 == 0 else [], (i - 5) if i >= 5 and i % 2 else None,
                     "x" * (i % 9 + 1), ["delay"] if i % 4 == 0 else ["delay", "bags"] if i % 4 == 1 else []))
    # A reply whose parent is missing, and an author with one post only.
    rows.append((100, 99, T0, 2, "NEUTRAL", [], 12345, "y", []))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(_labelled_rows(), LABELLED)


def test_user_profile(labelled):
    rows = _labelled_rows()
    got = {r.user_id: r for r in TR.user_profile(labelled).collect()}
    for u in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == u]
        assert got[u].n_posts == len(mine)
        assert got[u].n_class0 == sum(1 for r in mine if r[3] == 0)
        assert got[u].negative_share == pytest.approx(sum(1 for r in mine if r[3] in (0, 1)) / len(mine))


def test_top_negative_users_ranks_with_ties_by_id(labelled):
    rows = _labelled_rows()
    neg = Counter(r[1] for r in rows if r[3] in (0, 1))
    expected = sorted(neg.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
    got = [(r.rank, r.user_id, r.n_negative) for r in TR.top_negative_users(labelled, k=2).collect()]
    assert got == [(i + 1, u, n) for i, (u, n) in enumerate(expected)]


def test_hashtag_counts_once_per_post(labelled):
    got = {(r.hashtag, r.sentiment): r.n_posts for r in TR.hashtag_sentiment(labelled).collect()}
    expected = Counter(NAMES[r[3]] for r in _labelled_rows() if r[5])
    assert got == {("fly", s): n for s, n in expected.items()}


def test_hourly_index_and_sliding_trend(labelled):
    rows = _labelled_rows()
    hours = Counter(r[2].replace(minute=0) for r in rows)
    got = {r.hour: r.n_posts for r in TR.hourly_index(labelled).collect()}
    assert got == dict(hours)
    trend = TR.sliding_trend(labelled).collect()
    # Every post falls in six windows of six hours stepped hourly.
    assert sum(r.n_posts for r in trend) == 6 * len(rows)


def test_term_sentiment_shares_sum_to_one(labelled):
    got = TR.term_sentiment(labelled).collect()
    for term in ("delay", "bags"):
        assert sum(r.share for r in got if r.term == term) == pytest.approx(1.0)
    assert sum(r.n_posts for r in got if r.term == "delay") == sum(
        1 for r in _labelled_rows() if "delay" in r[8])


def test_reply_flow_needs_both_sides(labelled):
    rows = _labelled_rows()
    by_id = {r[0]: r for r in rows}
    expected = Counter((NAMES[by_id[r[6]][3]], r[4]) for r in rows if r[6] is not None and r[6] in by_id)
    got = {(r.parent_sentiment, r.reply_sentiment): r.n_replies for r in TR.reply_flow(labelled).collect()}
    assert got == dict(expected)


def test_sample_by_key_is_repeatable(spark):
    df = spark.range(20000).withColumnRenamed("id", "post_id")
    a = {r.post_id for r in TR.sample_by_key(df, 0.1).collect()}
    b = {r.post_id for r in TR.sample_by_key(df.repartition(7), 0.1).collect()}
    assert a == b and 1500 < len(a) < 2500


def test_sentence_length_quantiles_exact_on_small_input(labelled):
    got = {r.sentiment: r for r in TR.sentence_length_quantiles(labelled).collect()}
    lengths = sorted(len(r[7]) for r in _labelled_rows() if r[4] == "NEUTRAL")
    assert got["NEUTRAL"].n == len(lengths)
    assert lengths[0] <= got["NEUTRAL"].p50 <= got["NEUTRAL"].p90 <= got["NEUTRAL"].p99 <= lengths[-1]


def test_frequent_tokens_exact(spark):
    toks = spark.createDataFrame([(t,) for t in "a b a c a b d".split()], "token string")
    got = [(r.token, r.count_estimate) for r in TR.frequent_tokens(toks, k=2).collect()]
    assert got == [("a", 3), ("b", 2)]


def test_delivery_lag_counts_resent_rows(spark):
    rows = [(1, T0, T0 + dt.timedelta(minutes=5)), (1, T0, T0 + dt.timedelta(hours=3)),
            (1, T0, T0 + dt.timedelta(hours=3)), (2, T0, T0 + dt.timedelta(seconds=1))]
    df = spark.createDataFrame(rows, "post_id bigint, created_at timestamp, ingested_at timestamp")
    r = TR.delivery_lag(df).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.n_rows, r.n_late, r.n_resent) == (4, 2, 2)
    assert r.max_lag_seconds == pytest.approx(3 * 3600.0)


MESSAGES = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"


def test_posts_from_json_records(spark):
    import json

    from moodlens.sources.tables import posts_from_records

    # Made-up records for the test, one of them not JSON.
    post = {"post_id": 7, "user_id": 3, "created_at": "2026-03-01T10:00:00Z", "ingested_at": "2026-03-01T10:00:05Z",
            "lang": "en", "source": "web", "text": "Great flight.", "hashtags": ["fly"], "reply_to_post_id": None}
    rows = [(None, json.dumps(post).encode(), "posts", 0, 0, T0, 0), (None, b"{not json", "posts", 0, 1, T0, 0)]
    got = posts_from_records(spark.createDataFrame(rows, MESSAGES)).orderBy("offset").collect()
    assert got[0].post_id == 7 and got[0].text == "Great flight." and got[0].hashtags == ["fly"]
    assert got[0].created_at == dt.datetime(2026, 3, 1, 10, 0)
    assert got[1].post_id is None and got[1].offset == 1
