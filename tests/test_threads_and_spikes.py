"""Reply threads, unanswered complaints, spikes and scoring by language, against plain Python. All posts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodlens.functions.labels import CLASS_LABELS
from moodlens.operators import scoring as S
from moodlens.operators import threads as TH
from moodlens.operators import trends as TR
from moodlens.operators.graphs import components
from moodlens.plans import post_scoring as PS
from moodlens.plans import post_trends as PT
from moodlens.sources.tables import read_table

START = dt.datetime(2026, 3, 2)
WORDS = [("bad", -2), ("awful", -5), ("good", 2), ("great", 5)]
POSTS = "post_id long, user_id long, created_at timestamp, ingested_at timestamp, text string, reply_to_post_id long"


def hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(WORDS, "token string, weight int")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    texts = ["a bad fare", "awful skyrail", "good trip", "great skyrail", "plain skyrail words", "", None, "bad skyrail again"]
    posts = []
    for i in range(400):
        made = hours(draw.uniform(0, 96))
        answer = draw.choice([None, None, draw.randrange(400), draw.randrange(20), 9999])
        posts.append((i, draw.randrange(12), made, made, draw.choice(texts), answer))
    later = [(i, u, c, c + dt.timedelta(days=1), "changed since", a) for i, u, c, _, _, a in posts[::7]]
    return posts + later + posts[:30]


def first_deliveries(rows):
    found = {}
    for r in sorted(rows, key=lambda r: r[3]):
        found.setdefault(r[0], r)
    return found


def mood(text):
    if not text or not text.strip():
        return None
    total = sum(dict(WORDS).get(w, 0) for w in text.lower().split())
    return 0 if total <= -4 else 1 if total < 0 else 2 if total == 0 else 3 if total < 4 else 4


def plain_threads(rows):
    posts = first_deliveries(rows)
    root = {i: i for i in posts}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, r in posts.items():
        if r[5] in posts:
            a, b = sorted((find(i), find(r[5])))
            root[b] = a
    groups = defaultdict(list)
    for i in posts:
        groups[find(i)].append(posts[i])
    found = {}
    for thread, members in groups.items():
        if len(members) > 1:
            scored = [mood(m[4]) for m in sorted(members, key=lambda m: (m[2], m[0])) if mood(m[4]) is not None]
            mean = pytest.approx(sum(scored) / len(scored)) if scored else None
            ends = (CLASS_LABELS[scored[0]], CLASS_LABELS[scored[-1]]) if scored else (None, None)
            found[thread] = (len(members), len({m[1] for m in members}), len(scored), mean, *ends)
    return found


def test_threads_match_a_union_find(spark, lexicon, rows):
    sparse = [(*r[:5], r[5] if r[0] % 3 == 0 or r[5] == r[0] else None) for r in rows]
    ring = [(500, 1, hours(1), hours(1), None, 502), (501, 1, hours(2), hours(2), " ", 500), (502, 2, hours(3), hours(3), "", 501)]
    for posts in (sparse + ring, rows):
        found = TH.thread_sentiment(spark.createDataFrame(posts, POSTS), lexicon).collect()
        assert {r.thread_id: tuple(r)[1:] for r in found} == plain_threads(posts)


def test_a_long_chain_is_one_thread(spark):
    chain = spark.range(10_000).select((F.col("id") * 7919 % 10_007).alias("post_id"),
                                       F.when(F.col("id") > 0, (F.col("id") - 1) * 7919 % 10_007).alias("reply_to_post_id"))
    roots = TH.thread_roots(chain)
    assert roots.count() == 10_000 and [r.thread_id for r in roots.select("thread_id").distinct().collect()] == [0]


def test_components_of_no_links(spark):
    assert components(spark.createDataFrame([(3, 3)], "a long, b long")).collect() == []


def test_unanswered_complaints_match_brute_force(spark, lexicon, rows):
    posts, newest = first_deliveries(rows), max(r[2] for r in rows)
    frame = spark.createDataFrame(rows, POSTS)
    before = None
    for wait in (2, 24, 60):
        open_until = {i: r[2] + dt.timedelta(hours=wait) for i, r in posts.items()}
        expected = {i for i, r in posts.items() if mood(r[4]) in (0, 1) and "skyrail" in r[4] and open_until[i] <= newest
                    and not any(a[5] == i and a[1] != r[1] and a[2] <= open_until[i] for a in posts.values())}
        found = TH.unanswered_complaints(frame, ["skyrail"], lexicon, wait).collect()
        assert {r.post_id for r in found} == expected and len(found) == len(expected)
        assert all((r.user_id, r.created_at, r.sentence, r.matched_terms) == (*posts[r.post_id][1:3], posts[r.post_id][4], ["skyrail"]) for r in found)
        assert before is None or expected <= before
        before = expected


def test_spikes_match_brute_force(spark):
    draw = random.Random(2)
    labelled = [(hours(draw.choice([0, 5, 30, 31, 31, 31, 60, 90]) + draw.random()), draw.randrange(5), draw.choice([[], ["a"], ["a", "b"]])) for _ in range(500)]
    labelled += [(hours(70.5), 0, ["b"])] * 9 + [(hours(-3), 2, [])]
    counts = defaultdict(lambda: [0, 0])
    for at, mark, terms in labelled:
        for term in terms:
            cell = counts[term, int((at - START).total_seconds() // 3600)]
            cell[0] += 1
            cell[1] += mark < 2
    expected = {}
    for (term, hour), (n, negative) in counts.items():
        if hour >= -3 + 24:
            mean = sum(counts[term, h][1] for h in range(hour - 24, hour) if (term, h) in counts) / 24
            expected[term, hours(hour)] = (n, negative, pytest.approx(mean), negative > mean + 3 * math.sqrt(max(mean, 1)))
    frame = spark.createDataFrame(labelled, "created_at timestamp, sentiment_class int, matched_terms array<string>")
    found = {(r.term, r.hour): tuple(r)[2:] for r in TR.negative_spikes(frame).collect()}
    assert found == expected and any(r[3] for r in found.values())


def test_posts_are_scored_in_their_own_language(spark):
    words = [("en", "die", -5), ("en", "great", 5), ("de", "die", 0), ("de", "größe", 2), ("de", "größe", 2), (None, "great", 1), ("fr", None, 3)]
    lexicon = spark.createDataFrame(words, "lang string, token string, weight int")
    posts = spark.createDataFrame([(1, "en", "Die! great great."), (2, "de", "Die Größe, die große GRÖSSE."), (3, None, "great"), (4, "es", "great"),
                                   (5, "de", "...")], "post_id long, lang string, text string")
    expected = {1: (10, 4, "STRONG_POSITIVE"), 2: (2, 3, "WEAK_POSITIVE"), 3: (None, None, "NO_IDEA"), 4: (None, None, "NO_IDEA"), 5: (0, 2, "NEUTRAL")}
    for limit in (4096, 0):  # as part of the plan, and joined
        assert {r.post_id: (r.score, r.sentiment_class, r.sentiment) for r in S.multilingual_scores(posts, lexicon, limit).collect()} == expected
    only = S.multilingual_scores(posts, lexicon.where("lang = 'de'")).where("lang = 'de'").collect()
    assert {r.post_id: r.score for r in only} == {2: 2, 5: 0}  # entries of other languages change nothing


def test_negation_and_emphasis(spark):
    lexicon = spark.createDataFrame([("good", 1), ("bad", -2), ("so", 1)], "token string, weight int")
    texts = {"Good.": (3, 3), "Not very good.": (3, 1), "GOOD, not bad": (1, 3), "isn't it never good": (3, 3), "not a b c good": (3, 3),
             "so good": (3, 3), "very bad": (1, 0), "": (2, 2)}
    rated = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: (r.plain_class, r.context_class) for r in S.context_classes(rated, lexicon).collect()} == texts


def test_context_scoring_reports_both_accuracies(spark, small, scratch):
    found = PS.context_sentence_scoring(spark, small, f"{scratch}/accuracy").collect()
    valid = [r for r in found if r.sentiment_class in range(5)]
    report = spark.read.json(f"{scratch}/accuracy").first()
    assert len(found) == read_table(spark, small, "rated_sentences").count() and report.n_rated == len(valid)
    assert report.context_accuracy == pytest.approx(sum(r.context_class == r.sentiment_class for r in valid) / len(valid))


def test_reports_take_odd_tables(spark, odd):
    posts = read_table(spark, odd, "posts")
    assert PT.thread_sentiment(spark, odd).agg(F.sum("n_posts")).first()[0] <= posts.select("post_id").distinct().count()
    assert PT.negative_spike_detection(spark, odd).where("n_negative > n_posts").isEmpty()
    scored = PS.multilingual_post_scoring(spark, odd)
    assert scored.count() == PS.valid_posts(spark, odd).count()
    day, week = ({r.post_id for r in PT.unanswered_complaints(spark, odd, h).collect()} for h in (24, 168))
    assert week <= day
    assert Counter(r.sentiment for r in scored.where("lang is null").collect()).keys() <= {"NO_IDEA"}
