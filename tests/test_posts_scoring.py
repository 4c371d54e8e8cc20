"""Post deduplication, validation, keyword matching and lexicon scoring.

Inputs are small rows built here, with copies, nulls and blank texts; the
expected values come from plain-Python versions of the same rules.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodlens.functions import lexicon as LX
from moodlens.operators import keywords as K
from moodlens.operators import posts as P
from moodlens.operators import scoring as S

POSTS = "post_id bigint, user_id bigint, created_at timestamp, ingested_at timestamp, text string"
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture()
def posts(spark):
    # Made-up posts for the test.
    rows = [
        (1, 10, T0, _ts(5), "Late copy."),
        (1, 10, T0, _ts(1), "Great trip. Awful food!"),
        (1, 10, T0, _ts(1), "Great trip. Awful food!"),   # exact copy of a delivery
        (2, 11, T0, _ts(0), None),
        (3, 12, T0, _ts(2), "   "),
        (4, 13, T0, _ts(3), ""),
        (5, 14, T0, _ts(4), "good good bad. Meh"),
    ]
    return spark.createDataFrame(rows, POSTS)


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame([("great", 3), ("awful", -3), ("good", 2), ("bad", -2), ("trip", 0)],
                                 "token string, weight int")


def test_earliest_delivery_picks_first_arrival(posts):
    got = {r.post_id: r.text for r in P.earliest_delivery(posts, ["text"]).collect()}
    assert got == {1: "Great trip. Awful food!", 2: None, 3: "   ", 4: "", 5: "good good bad. Meh"}


def test_deduplicate_posts_keeps_history(posts):
    rows = {r.post_id: r for r in P.deduplicate_posts(posts).collect()}
    assert rows[1].deliveries == 3
    assert rows[1].first_ingested_at == _ts(1) and rows[1].last_ingested_at == _ts(5)
    assert rows[1].text == "Great trip. Awful food!"
    assert sum(r.deliveries for r in rows.values()) == posts.count()


def test_require_text_splits_every_row_once(posts):
    first = P.earliest_delivery(posts, ["text"])
    valid, quarantine = P.require_text(first)
    assert sorted(r.post_id for r in valid.collect()) == [1, 5]
    errors = {r.post_id: r.error for r in quarantine.collect()}
    assert errors == {2: "input can't be null or empty", 3: "no sentences", 4: "input can't be null or empty"}


def test_fail_on_invalid_text_raises(spark, posts):
    with pytest.raises(Exception):
        P.fail_on_invalid_text(posts.where("post_id = 2")).collect()


def test_split_sentences_numbers_in_order(posts):
    valid, _ = P.require_text(P.earliest_delivery(posts, ["text"]))
    got = sorted((r.post_id, r.pos, r.sentence) for r in P.split_sentences(valid).collect())
    assert got == [(1, 0, "Great trip."), (1, 1, "Awful food!"), (5, 0, "good good bad."), (5, 1, "Meh")]


def _python_score(sentence, weights):
    import re
    words = re.findall(r"[^\W_]+(?:'[^\W\d_]+)?", sentence.lower())
    return sum(weights.get(w, 0) for w in words)


def test_map_and_join_scoring_agree(spark, posts, lexicon):
    valid, _ = P.require_text(P.earliest_delivery(posts, ["text"]))
    sentences = P.split_sentences(valid)
    by_map = {(r.post_id, r.pos): (r.score, r.sentiment_class)
              for r in S.score_sentences(sentences, lexicon).collect()}
    by_join = {(r.post_id, r.pos): (r.score, r.sentiment_class)
               for r in S._join_scores(sentences, lexicon, ["post_id", "pos"])
               .withColumn("sentiment_class", F.lit(None)).collect()}
    weights = {r.token: r.weight for r in lexicon.collect()}
    expected = {(r.post_id, r.pos): _python_score(r.sentence, weights) for r in sentences.collect()}
    assert {k: v[0] for k, v in by_map.items()} == expected
    assert {k: v[0] for k, v in by_join.items()} == expected
    assert by_map[(1, 0)] == (3, 3) and by_map[(5, 0)] == (2, 3) and by_map[(5, 1)] == (0, 2)


def test_join_fallback_when_lexicon_is_large(spark, posts, monkeypatch):
    lexicon = spark.range(5000).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("token"),
                                       F.lit(1).alias("weight"))
    lexicon = lexicon.unionByName(spark.createDataFrame([("great", 4)], "token string, weight int"))
    valid, _ = P.require_text(P.earliest_delivery(posts, ["text"]))
    scored = {(r.post_id, r.pos): r.score for r in S.score_sentences(P.split_sentences(valid), lexicon).collect()}
    assert scored[(1, 0)] == 4 and scored[(1, 1)] == 0


def test_lexicon_map_rejects_repeated_tokens(spark):
    lex = spark.createDataFrame([("a", 1), ("a", 2)], "token string, weight int")
    with pytest.raises(ValueError):
        LX.lexicon_map(lex)


def test_longest_sentence_sentiment(spark, posts, lexicon):
    valid, _ = P.require_text(P.earliest_delivery(posts, ["text"]))
    got = {r.post_id: (r.sentence, r.sentiment_class, r.sentiment)
           for r in S.longest_sentence_sentiment(valid, lexicon).collect()}
    # Both sentences of post 1 are 11 long: the earlier one decides.
    assert got == {1: ("Great trip.", 3, "WEAK_POSITIVE"), 5: ("good good bad.", 3, "WEAK_POSITIVE")}


def test_labelled_posts_matches_longest_sentence(spark, posts, lexicon):
    got = {r.post_id: (r.user_id, r.sentiment) for r in S.labelled_posts(posts, lexicon, ["user_id"]).collect()}
    assert got == {1: (10, "WEAK_POSITIVE"), 5: (14, "WEAK_POSITIVE")}


def test_keyword_filter_matches_whole_tokens(spark):
    rows = [(1, "Flying Skyrail today"), (2, "skyrailway is not it"), (3, "SKYRAIL's lounge"),
            (4, None), (5, "nothing here")]
    df = spark.createDataFrame(rows, "post_id bigint, text string")
    got = {r.post_id: r.matched_terms for r in K.keyword_filter(df, ["skyrail", "lounge"]).collect()}
    assert got == {1: ["skyrail"], 3: ["lounge"]}


def test_active_terms_lowercases_and_drops_inactive(spark):
    terms = spark.createDataFrame([(1, "SkyRail", True), (2, "skyrail", True), (3, "gone", False)],
                                  "term_id int, term string, active boolean")
    assert K.active_terms(terms) == ["skyrail"]


def test_longest_sentence_with_a_large_lexicon_matches_the_map_form(spark, posts, lexicon):
    big = lexicon.unionByName(spark.range(5000).select(
        F.concat(F.lit("zz"), F.col("id").cast("string")).alias("token"), F.lit(1).alias("weight")))
    valid, _ = P.require_text(P.earliest_delivery(posts, ["text"]))
    scorer = S.LexiconScorer(big)
    assert scorer.weights is None
    got = {r.post_id: (r.sentence, r.sentiment_class) for r in S.with_longest_sentence(valid, scorer).collect()}
    want = {r.post_id: (r.sentence, r.sentiment_class)
            for r in S.with_longest_sentence(valid, S.LexiconScorer(lexicon)).collect()}
    assert got == want


def test_large_lexicon_scores_every_copy(spark, lexicon):
    big = lexicon.unionByName(spark.range(5000).select(
        F.concat(F.lit("zz"), F.col("id").cast("string")).alias("token"), F.lit(1).alias("weight")))
    rows = spark.createDataFrame([(1, "great great zz7"), (2, "great great zz7"), (3, None), (4, "nothing")],
                                 "k int, t string")
    got = {r.k: r.s for r in S.LexiconScorer(big).score_frame(rows, "t", "s").collect()}
    assert got == {1: 7, 2: 7, 3: None, 4: 0}
