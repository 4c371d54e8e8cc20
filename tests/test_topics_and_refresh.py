"""Themes, model refresh, metric intervals and known values. All posts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodlens.operators import classify as C
from moodlens.operators import features as FT
from moodlens.operators import metrics as M
from moodlens.operators import scoring as S
from moodlens.plans import labelled_posts as LP
from moodlens.plans import post_scoring as PS
from moodlens.plans import training as TR
from moodlens.sources.tables import read_table

THEMES = {"bags": ["suitcase", "belt", "lost", "carousel", "baggage"], "delay": ["late", "hours", "waiting", "gate", "delayed"],
          "food": ["meal", "cold", "coffee", "hungry", "snack"]}


def test_every_negative_post_has_a_theme(spark, small, scratch):
    summary = LP.complaint_topics(spark, small, 4, f"{scratch}/themes").collect()
    negative = read_table(spark, small, "airline_posts").where("airline_sentiment = 'negative'").select("post_id").distinct().count()
    assert sum(r.n_posts for r in summary) == spark.read.parquet(f"{scratch}/themes").count() == negative


def _labelled(spark, changed: bool):
    """Posts over three weeks; with ``changed``, new words take over in the second one."""
    draw = random.Random(3)
    old, new = ({"negative": ["late", "rude"], "positive": ["great", "lovely"]}, {"negative": ["soggy", "beige"], "positive": ["zippy", "plush"]})
    rows = []
    for i in range(420):
        label, week = draw.choice(["negative", "positive"]), i // 140
        words = (new if changed and week else old)[label]
        rows.append((i, dt.datetime(2026, 3, 1) + dt.timedelta(days=7 * week, minutes=i), label, " ".join(draw.choices(words, k=3))))
    return spark.createDataFrame(rows, "post_id long, created_at timestamp, airline_sentiment string, text string")


@pytest.fixture()
def quick_search(monkeypatch):
    real = C.search
    monkeypatch.setattr(C, "search", lambda train, **more: real(train, grid=C.param_grid(C.logistic_regression(), (0.4,), (5,)), **more))


@pytest.mark.parametrize("changed", [True, False])
def test_only_a_better_challenger_is_put_in_service(spark, scratch, quick_search, changed):
    rows = _labelled(spark, changed)
    found = {r.model: r for r in TR.refresh_model(spark, rows, "2026-03-08", "2026-03-15", scratch, 1 << 10).collect()}
    assert found["challenger"].in_service == changed and found["incumbent"].in_service != changed
    assert found["incumbent"].n_train == 140 and found["challenger"].n_train == 280 and {r.n_scored for r in found.values()} == {140}
    path = C.path_in_service(spark, scratch)
    assert ("challenger" in path) == changed
    assert TR.label_scores(C.load_model(path), rows.where("created_at >= '2026-03-15'"))[1] == max(r.accuracy for r in found.values())


def test_incumbent_stays_without_rows_to_score(spark, scratch, quick_search):
    found = TR.refresh_model(spark, _labelled(spark, True), "2026-03-08", "2027-01-01", scratch, 1 << 10).collect()
    assert [(r.model, r.n_scored, r.accuracy, r.in_service) for r in found] == [("incumbent", 0, None, True), ("challenger", 0, None, False)]


def test_a_broken_switch_leaves_the_model_before(spark, scratch):
    assert C.path_in_service(spark, scratch) is None
    C.put_in_service(spark, scratch, "first")
    spark.createDataFrame([("half",)], "path string").write.parquet(f"{scratch}/in-service/version=2/_temporary/0")  # a write that broke off
    assert C.path_in_service(spark, scratch) == "first"


def _counts(spark, cells):
    return spark.createDataFrame([(float(a), float(b), n) for (a, b), n in cells.items() if n], "label double, prediction double, n long")


def test_intervals_agree_with_drawn_rows(spark):
    cells = {(0, 0): 700, (0, 1): 100, (1, 1): 150, (1, 0): 50, (2, 0): 20, (2, 2): 30}
    found = {r.metric: r for r in M.metric_intervals(_counts(spark, cells)).collect()}
    rows, draw = np.repeat(np.array(list(cells)), list(cells.values()), axis=0), np.random.default_rng(1)
    drawn = []
    for _ in range(3000):
        label, prediction = rows[draw.integers(0, len(rows), len(rows))].T
        f1 = [2 * ((label == c) & (prediction == c)).sum() / ((label == c).sum() + (prediction == c).sum()) * (label == c).mean() for c in set(label)]
        drawn.append(((label == prediction).mean(), sum(f1)))
    for name, low, high in zip(("accuracy", "weighted_f1"), *np.quantile(drawn, [0.025, 0.975], axis=0)):
        r = found[name]
        assert abs(r.lower - low) < (high - low) / 10 and abs(r.upper - high) < (high - low) / 10
    assert found["accuracy"].value == pytest.approx(880 / 1050)
    assert found["weighted_f1"].value == pytest.approx(M.weighted_f1(_counts(spark, cells)).first()[0])


def test_intervals_of_sure_and_of_no_predictions(spark):
    sure = M.metric_intervals(_counts(spark, {(0, 0): 5, (1, 1): 9})).collect()
    assert {tuple(r)[1:] for r in sure} == {(1.0, 1.0, 1.0)}
    assert {tuple(r)[1:] for r in M.metric_intervals(_counts(spark, {(0, 0): 1}).where("n < 0")).collect()} == {(None, None, None)}


def test_known_metrics_of_a_confusion_matrix(spark):
    """A three-class matrix whose metrics are known to the last digits."""
    matrix = [[1823, 4, 0], [577, 53, 9], [401, 3, 60]]
    report = {(r.metric, r.label): r.value for r in M.classification_report(
        _counts(spark, {(a, b): matrix[a][b] for a in range(3) for b in range(3)})).where("metric != 'confusion'").collect()}
    expected = {("accuracy", None): 0.6607508532423209, ("weighted_precision", None): 0.736181258850222, ("weighted_recall", None): 0.6607508532423207,
                ("weighted_f1", None): 0.559966380973208, ("weighted_fpr", None): 0.5541286333757375,
                ("precision", 0.0): 0.6508389860764013, ("recall", 1.0): 0.08294209702660407, ("fpr", 2.0): 0.0036496350364963502,
                ("f1", 1.0): 0.15164520743919885}
    assert {k: report[k] for k in expected} == pytest.approx(expected, abs=1e-14)


def test_known_buckets_of_words(spark):
    words = {"good": 113432, "flight": 30053, "great!": 222291, "": 249180}
    rows = FT.hashing_tf().transform(spark.createDataFrame([([w],) for w in words], "filtered array<string>")).collect()
    assert {r.filtered[0]: int(r.features.indices[0]) for r in rows} == words


@pytest.mark.parametrize("text, label", [("Scala is a great general purpose language.", "WEAK_POSITIVE"),
                                         ("Dhoni laments bowling, fielding errors in series loss", "STRONG_NEGATIVE"),
                                         ("I am reading a book", "NEUTRAL")])
def test_known_labels_of_sentences(spark, text, label):
    lexicon = spark.createDataFrame([("great", 3), ("errors", -1), ("loss", -2)], "token string, weight int")
    posts = spark.createDataFrame([(1, text)], "post_id long, text string")
    assert S.longest_sentence_sentiment(posts, lexicon).first().sentiment == label


def test_projections_keep_every_row(spark, small):
    posts = read_table(spark, small, "posts")
    found = PS.extract_text(spark, small)
    assert found.columns == ["post_id", "ingested_at", "text"] and found.exceptAll(posts.select("post_id", "ingested_at", "text")).isEmpty()
    assert found.count() == posts.count()
    scored = spark.createDataFrame([("a", "negative", 0, 1), ("a", "negative", 0, 1), (None, "neutral", 1, 1)],
                                   "text string, airline_sentiment string, label int, prediction int")
    assert sorted(map(tuple, M.prediction_label_pairs(scored).collect())) == [(1.0, 0.0), (1.0, 0.0), (1.0, 1.0)]
    assert M.project_predictions(scored.withColumn("more", F.lit(1))).collect()[2] == (None, "neutral", 1.0, 1.0)


def test_pipeline_scores_the_holdout(spark, small):
    found = TR.text_pipeline(spark, small, max_iter=5)
    _, test = TR.split_rows(LP.labelled_rows(spark, small))
    rows = found.collect()
    assert sorted(r.post_id for r in rows) == sorted(r.post_id for r in test.collect())
    assert all(r.n_terms == len(r.filtered) and r.prediction in (0.0, 1.0, 2.0) for r in rows)


@pytest.mark.parametrize("accuracies, chosen", [((0.7, 0.8), "naive_bayes"), ((0.8, 0.7), "logistic_regression"), ((0.8, 0.8), "logistic_regression")])
def test_the_more_accurate_model_is_chosen(spark, small, monkeypatch, accuracies, chosen):
    scores = dict(zip((C.LOGISTIC_REGRESSION, C.NAIVE_BAYES), accuracies))

    def report(rows, name):
        return TR.TrainingRun(None, None, spark.createDataFrame([("accuracy", scores[name]), ("weighted_f1", 0.5)], "metric string, value double"))

    monkeypatch.setattr(TR, "train_and_report", report)
    found = TR.compare_models(spark, small).collect()
    assert {r.model: r.accuracy for r in found} == scores and [r.model for r in found if r.chosen] == [chosen]
