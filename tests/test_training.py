"""Classifiers on built labelled rows: held-out accuracy, the search, saved
models, unseen labels and the CSV round trip of the training input."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from moodlens.operators import classify as C
from moodlens.operators import features as FT
from moodlens.plans import training as TR

VOCAB = {
    "negative": ["late", "lost", "rude", "broken", "awful", "delay"],
    "neutral": ["gate", "seat", "ticket", "schedule", "route", "window"],
    "positive": ["great", "friendly", "smooth", "comfy", "lovely", "early"],
}


def _rows(n=360, seed=5):
    # Made-up labelled posts for the test, drawn from a small vocabulary per label.
    rng = random.Random(seed)
    rows = []
    labels = ["negative"] * 3 + ["neutral"] * 2 + ["positive"]
    for i in range(n):
        label = labels[i % len(labels)]
        words = rng.choices(VOCAB[label], k=5) + rng.choices(["the", "a", "flight", "today"], k=3)
        rng.shuffle(words)
        rows.append((i, " ".join(words), label))
    # Odd rows: an exact copy, and shouting with odd spacing.
    rows.append(rows[0])
    rows.append((n, "GREAT  Friendly\tSMOOTH", "positive"))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(_rows(), "post_id long, text string, airline_sentiment string").cache()


def _accuracy(report):
    return [r.value for r in report.collect() if r.metric == "accuracy"][0]


def test_naive_bayes_holdout_accuracy(labelled):
    run = TR.train_and_report(labelled, C.NAIVE_BAYES, num_features=1 << 12)
    assert _accuracy(run.report) > 0.95
    # 3 classes: 4 per-class metrics x 3, 9 confusion cells, accuracy, 4 weighted means.
    assert run.report.count() == 26
    train, test = TR.split_rows(labelled)
    assert run.holdout.count() == test.count()


def test_logistic_regression_search_picks_best_average(labelled):
    lr = C.logistic_regression()
    grid = C.param_grid(lr, elastic_net_params=(0.4,), max_iters=(2, 20))
    train, test = TR.split_rows(labelled)
    result = C.search(train, C.LOGISTIC_REGRESSION, num_features=1 << 12, grid=grid, parallelism=2)
    assert len(result.fold_scores) == 2 and all(len(f) == 3 for f in result.fold_scores)
    assert result.avg_scores[result.best_index] == max(result.avg_scores)
    for j, folds in enumerate(result.fold_scores):
        assert sum(folds) / 3 == pytest.approx(result.avg_scores[j], rel=0.05)
    holdout = TR.holdout_predictions(result, test, "airline_sentiment", "post_id")
    acc = holdout.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a")).first().a
    assert acc > 0.9


def test_saved_model_scores_the_same(spark, labelled, scratch):
    train, test = TR.split_rows(labelled)
    model, labels = TR.fit_single(train, C.naive_bayes())
    path = C.save_model(model, f"{scratch}/model")
    again = C.load_model(path)
    a = {r.post_id: r.prediction for r in model.transform(test).select("post_id", "prediction").collect()}
    b = {r.post_id: r.prediction for r in again.transform(test).select("post_id", "prediction").collect()}
    assert a == b
    assert labels == ["negative", "neutral", "positive"]


def test_unseen_labels_are_null_or_dropped(spark):
    df = spark.createDataFrame([("negative",), ("mixed",)], "airline_sentiment string")
    kept = [r.label for r in C.with_label_index(df, ["negative", "positive"], "airline_sentiment", True).collect()]
    assert kept == [0.0, None]
    dropped = C.with_label_index(df, ["negative", "positive"], "airline_sentiment", False).count()
    assert dropped == 1


def _accuracy_of(rows):
    return [r.value for r in rows if r.metric == "accuracy"][0]


def test_every_candidate_is_fitted_on_every_fold(labelled, monkeypatch):
    fits = []
    real = LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, data, params=None: fits.append(params) or real(self, data, params))
    result = C.search(labelled, num_features=1 << 8)
    assert len(result.candidates) == 6 and len(fits) == 6 * 3 + 1
    assert fits[-1] == result.candidates[result.best_index]


def test_a_search_fits_only_buckets_that_vary(labelled, monkeypatch):
    monkeypatch.setattr(C.param_grid, "__defaults__", ((0.4,), (5,), (0.0,)))
    model = C.search(labelled).scoring_model
    used = {int(i) for r in FT.featurize(labelled).select("features").collect() for i in r.features.indices}
    assert model.stages[-2].numFeatures <= len(used) < 1000
    # Buckets that never vary have no weight, so all predictions stay the same.
    full, labels = TR.fit_single(labelled, C.logistic_regression(max_iter=5))
    assert list(labels) == list(model.stages[-1].getLabels())
    a, b = ({r.post_id: list(r.probability) for r in m.transform(labelled).select("post_id", "probability").collect()} for m in (model, full))
    assert all(a[i] == pytest.approx(b[i], abs=1e-6) for i in b)
    # The words that mislead are found with either model.
    wrong = labelled.withColumn("airline_sentiment", F.when(F.col("airline_sentiment") == "negative", "positive").otherwise("negative"))
    both = [{r.post_id: r.pull for r in TR.misleading_words(m, wrong).collect()}
            for m in (model, C.PipelineModel(stages=[*full.stages, model.stages[-1]]))]
    assert len(both[0]) > 0 and both[0] == pytest.approx(both[1], abs=1e-6)
