"""Sessions, answers on the stream, word drift, recovery of messages, rescoring and misleading words, against plain Python.

All posts and messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodlens.functions import text as T
from moodlens.operators import classify as C
from moodlens.operators import drift as D
from moodlens.operators import sessions as SE
from moodlens.operators import trends as TD
from moodlens.plans import post_scoring as PS
from moodlens.plans import post_trends as PT
from moodlens.plans import training as TR
from moodlens.sources.tables import  read_table
from moodlens.streaming import jobs as SJ

START = dt.datetime(2026, 3, 2)


def minutes(n: float) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


def plain_sessions(posts, gap):
    by_author = defaultdict(list)
    for post_id, user, at, mood in posts:
        by_author[user].append((at, post_id, mood))
    found = []
    for user, rows in by_author.items():
        session = []
        for row in sorted(rows):
            if session and row[0] - session[-1][0] > gap:
                found.append((user, session[0][0], session[-1][0], len(session), session[0][2], session[-1][2]))
                session = []
            session.append(row)
        found.append((user, session[0][0], session[-1][0], len(session), session[0][2], session[-1][2]))
    return sorted(found)


@pytest.mark.parametrize("gap", [0, 1, 30, 24 * 60])
def test_sessions_match_plain_grouping(spark, gap):
    draw = random.Random(gap)
    posts = [(i, draw.choice([1, 1, 1, 2, 3]), minutes(draw.choice([draw.randrange(0, 9000, 30), draw.uniform(0, 9000)])), draw.choice("abc")) for i in range(600)]
    frame = spark.createDataFrame(posts, "post_id long, user_id long, created_at timestamp, sentiment string")
    wait = dt.timedelta(minutes=gap)
    assert sorted(map(tuple, SE.author_sessions(frame, wait).collect())) == plain_sessions(posts, wait)


def test_streamed_sessions_equal_those_of_the_table(spark, small, odd, scratch):
    shuffled = f"{scratch}/tables"  # posts land in any order, late ones included
    read_table(spark, odd, "posts").repartition(5).write.parquet(f"{shuffled}/posts.parquet")
    read_table(spark, odd, "lexicon").write.parquet(f"{shuffled}/lexicon.parquet")
    for folder in (small, shuffled):
        stored = SE.author_sessions(PT.post_labels(spark, folder, ["user_id", "created_at"]))
        streamed = SJ.author_sessions(spark, folder)
        assert streamed.count() > 0 and sorted(map(tuple, streamed.collect())) == sorted(map(tuple, stored.collect()))


def plain_answers(deliveries, wait=24 * 60, lateness=6 * 60):
    first = {}
    for d in sorted(deliveries, key=lambda d: d[3]):
        first.setdefault(d[0], d)
    posts = [d for d in first.values() if dt.timedelta() <= d[3] - d[2] <= dt.timedelta(minutes=lateness)]
    answers, newest, found = defaultdict(list), max(d[2] for d in posts), set()
    for d in posts:
        answers[d[8]].append(d)
    for post in posts:
        if post[6] and "skyrail" in post[6]:
            until = post[2] + dt.timedelta(minutes=wait)
            matches = [a for a in answers[post[0]] if a[1] != post[1] and post[2] <= a[2] <= until]
            found |= {(post[0], post[2], a[0], a[2]) for a in matches}
            if not matches and until + dt.timedelta(minutes=lateness) < newest:
                found.add((post[0], post[2], None, None))
    return found


def test_drift_matches_plain_frequencies(spark):
    training = [("Late DELAY delay",), ("the gate",), (None,), ("",)]
    posts = [(0, "late gate  gate"), (0, None), (1, "the"), (2, "new words"), (3, "late delay delay gate"), (0, "zürich LATE"), (4, "")]
    frame = spark.createDataFrame([(START + dt.timedelta(days=d, hours=5), t) for d, t in posts], "created_at timestamp, text string")
    known = Counter(["late", "delay", "delay", "gate"])
    expected = {}
    for day in range(5):
        texts = [t for d, t in posts if d == day and t is not None]
        words = Counter(w for t in texts for w in t.lower().split() if w != "the")
        n = words.total()
        total = 0.0
        for w in words | known:
            p, q = words[w] / n if n else 0, known[w] / 4
            total += sum(x * math.log2(2 * x / (p + q)) for x in (p, q) if x) / 2
        unseen = sum(c for w, c in words.items() if w not in known)
        expected[(START + dt.timedelta(days=day)).date()] = (
            len(texts), n, pytest.approx(unseen / n) if n else None, pytest.approx(total, abs=1e-12) if n else None)
    rows = D.word_drift(frame, spark.createDataFrame(training, "text string")).collect()
    assert {r.date: tuple(r)[1:] for r in rows} == expected
    nothing = D.word_drift(frame, spark.createDataFrame([], "text string")).collect()
    assert all(r.divergence is None and r.unseen_share in (None, 1.0) for r in nothing) and len(nothing) == 5


def test_rescored_history_equals_a_new_backfill(spark, small, scratch):
    tables = ("posts", "track_terms", "lexicon")
    old, new = (read_table(spark, small, "lexicon"), read_table(spark, small, "lexicon").withColumn("weight", -F.col("weight")))
    for name in tables:
        (new if name == "lexicon" else read_table(spark, small, name)).write.parquet(f"{scratch}/changed/{name}.parquet")
    PS.posts_backfill_scoring(spark, small, f"{scratch}/history")
    before = {r.post_id: r.sentiment for r in PS.current_history(spark, f"{scratch}/history").collect()}
    assert PS.rescore_history(spark, f"{scratch}/history", old).isEmpty()
    changes = PS.rescore_history(spark, f"{scratch}/history", new).collect()
    afresh = PS.posts_backfill_scoring(spark, f"{scratch}/changed")
    after = PS.current_history(spark, f"{scratch}/history")
    assert after.columns == afresh.columns and sorted(map(str, after.collect())) == sorted(map(str, afresh.collect()))
    labels = {r.post_id: r.sentiment for r in afresh.collect()}
    assert {tuple(r) for r in changes} == {(i, before[i], labels[i]) for i in labels if labels[i] != before[i]} and changes
    assert PS.rescore_history(spark, f"{scratch}/history", new).isEmpty()
    assert len(PS.rescore_history(spark, f"{scratch}/history", old).collect()) == len(changes)  # and back again


def test_the_most_misleading_word_is_named(spark, small):
    train, test = TR.split_rows(TR.report_rows(spark, small))
    fitted, labels = TR.fit_single(train, C.logistic_regression())
    model = C.PipelineModel(stages=[*fitted.stages, C.IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)])
    test = test.unionByName(test.limit(30)).unionByName(test.limit(20).withColumn("text", F.lit("the")))
    found = TR.misleading_words(model, test).collect()
    missed = model.transform(test).where(F.col("predicted_label") != F.col(TR.LABEL_COL)).collect()
    assert Counter((r.post_id, r.actual, r.predicted) for r in found) == Counter((r.post_id, r.airline_sentiment, r.predicted_label) for r in missed)

    def lead(margins, row):
        return margins[labels.index(row.predicted_label)] - margins[labels.index(row.airline_sentiment)]

    by_text = {}
    tf, classifier = model.stages[2], model.stages[3]
    for row in missed:
        # Every word is taken out in turn, and the rest scored anew.
        words = sorted(set(row.filtered))
        rest = spark.createDataFrame([(w, [x for x in row.filtered if x != w]) for w in words], "word string, filtered array<string>") if words else None
        pulls = {r.word: lead(row.rawPrediction, row) - lead(r.rawPrediction, row) for r in classifier.transform(tf.transform(rest)).collect()} if words else {}
        by_text[row.post_id, row.airline_sentiment, tuple(row.filtered)] = pulls
        if len(by_text) == 12:
            break
    for (post_id, actual, _), pulls in by_text.items():
        rows = [r for r in found if (r.post_id, r.actual) == (post_id, actual)]
        best = max(pulls.values(), default=None)
        assert any((r.pull is None and best is None) or (best is not None and r.pull == pytest.approx(best) and pulls.get(r.word) == pytest.approx(best)) for r in rows)
    assert any(r.word is None and r.pull is None for r in found)


def test_reports_without_texts_equal_those_over_texts(spark, odd):
    labelled = PS.labelled_posts(spark, odd, ["created_at"])
    lengths = {r.sentiment: tuple(r)[1:] for r in TD.sentence_length_quantiles(labelled).collect()}
    assert {r.sentiment: tuple(r)[1:] for r in PT.sentence_length_quantiles(spark, odd).collect()} == lengths
    negative = labelled.where(F.col("sentiment_class") < 2).select(F.explode(T.tokens("sentence")).alias("token"))
    assert PT.heavy_hitter_terms(spark, odd).collect() == TD.frequent_tokens(negative).collect()
    windows = labelled.groupBy(F.window("created_at", "6 hours", "1 hour").alias("w"), "sentiment").count()
    assert {tuple(r) for r in PT.sliding_sentiment_trend(spark, odd).collect()} == {(r.w.start, r.sentiment, r["count"]) for r in windows.collect()}
