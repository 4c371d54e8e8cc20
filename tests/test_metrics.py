"""Multiclass metrics against a plain-Python count and Spark's own evaluator."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from moodlens.operators import metrics as M


def _rows():
    rng = random.Random(3)
    rows = []
    for i in range(400):
        label = rng.choice([0.0, 0.0, 0.0, 1.0, 2.0])
        prediction = label if rng.random() < 0.6 else rng.choice([0.0, 1.0, 2.0, 3.0])
        rows.append((i, label, prediction, "a" if i % 3 else "b"))
    # Odd rows: a class never predicted, and repeated rows.
    rows += [(400, 4.0, 0.0, "a"), (401, 4.0, 1.0, "a"), (401, 4.0, 1.0, "a")]
    return rows


def _python_metrics(rows):
    labels = sorted({r[1] for r in rows})
    n = len(rows)
    out = {}
    for c in labels:
        support = sum(1 for r in rows if r[1] == c)
        predicted = sum(1 for r in rows if r[2] == c)
        tp = sum(1 for r in rows if r[1] == c and r[2] == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / support
        fpr = (predicted - tp) / (n - support) if n != support else None
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        out[c] = dict(support=support, precision=precision, recall=recall, fpr=fpr, f1=f1)
    return out


@pytest.fixture(scope="module")
def predictions(spark):
    return spark.createDataFrame(_rows(), "post_id long, label double, prediction double, grp string")


@pytest.fixture(scope="module")
def counts(predictions):
    return M.class_counts(predictions).cache()


def test_per_class_metrics_match_python(counts):
    expected = _python_metrics(_rows())
    got = {r.label: r for r in M.per_class_metrics(counts).collect()}
    assert set(got) == set(expected)
    for c, e in expected.items():
        for m in ("precision", "recall", "f1"):
            assert getattr(got[c], m) == pytest.approx(e[m])
        assert got[c].support == e["support"]
        assert (got[c].fpr is None and e["fpr"] is None) or got[c].fpr == pytest.approx(e["fpr"])


def test_weighted_metrics_match_spark_evaluator(predictions, counts):
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    pairs = [(M.weighted_precision, "weighted_precision", "weightedPrecision"),
             (M.weighted_recall, "weighted_recall", "weightedRecall"),
             (M.weighted_f1, "weighted_f1", "weightedFMeasure"),
             (M.weighted_fpr, "weighted_fpr", "weightedFalsePositiveRate")]
    for fn, col, name in pairs:
        assert fn(counts).first()[col] == pytest.approx(ev.setMetricName(name).evaluate(predictions))
    acc = M.accuracy(counts).first()
    assert acc.accuracy == pytest.approx(ev.setMetricName("accuracy").evaluate(predictions))
    assert acc.test_error == pytest.approx(1 - acc.accuracy)


def test_confusion_matrix_has_every_cell(counts):
    rows = _rows()
    labels = sorted({r[1] for r in rows})
    got = {(r.label, r.prediction): r.n for r in M.confusion_matrix(counts).collect()}
    assert set(got) == {(a, b) for a in labels for b in labels}
    for (a, b), n in got.items():
        assert n == sum(1 for r in rows if r[1] == a and r[2] == b)
    assert got[(4.0, 4.0)] == 0


def test_class_labels_are_actual_labels(counts):
    assert sorted(r.label for r in M.class_labels(counts).collect()) == [0.0, 1.0, 2.0, 4.0]


def test_classification_report_is_complete(counts):
    report = M.classification_report(counts).collect()
    by_metric = {}
    for r in report:
        by_metric.setdefault(r.metric, []).append(r)
    assert {k: len(v) for k, v in by_metric.items()} == {
        "precision": 4, "recall": 4, "fpr": 4, "f1": 4, "confusion": 16, "accuracy": 1,
        "weighted_precision": 1, "weighted_recall": 1, "weighted_f1": 1, "weighted_fpr": 1}
    wf1 = M.weighted_f1(counts).first().weighted_f1
    assert by_metric["weighted_f1"][0].value == pytest.approx(wf1)


def test_grouped_summary_evaluates_each_group_alone(predictions):
    grouped = {r.grp: r for r in M.grouped_summary(M.class_counts(predictions, groups=["grp"]), ["grp"]).collect()}
    for g in ("a", "b"):
        rows = [r for r in _rows() if r[3] == g]
        expected = _python_metrics(rows)
        assert grouped[g].n_rows == len(rows)
        assert grouped[g].accuracy == pytest.approx(sum(1 for r in rows if r[1] == r[2]) / len(rows))
        assert grouped[g].weighted_f1 == pytest.approx(
            sum(e["f1"] * e["support"] / len(rows) for e in expected.values()))


def test_preview_is_first_rows_in_order(predictions):
    got = [r.post_id for r in M.preview_predictions(predictions, n=5).collect()]
    assert got == [0, 1, 2, 3, 4]
