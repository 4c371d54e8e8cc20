"""Multiclass evaluation of a predictions table.

Every metric derives from one distributed count of rows by
``(label, prediction)``: the input is scanned and combined map-side once.
The at most K x K count rows of a group (K classes) are then gathered into
one array, and every metric is array arithmetic on that row. Classes are the
distinct actual labels; a value that only occurs as a prediction is not a
class, but its rows still count in N and in its label's support. Ratios with a
zero denominator follow the usual conventions (precision and F1 are 0, the
false positive rate is null), and no division can raise under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_counts(predictions: DataFrame, label_col: str = "label",
                 prediction_col: str = "prediction", groups: Sequence[str] = ()) -> DataFrame:
    """``label, prediction, n``: rows per observed pair (labels and predictions as doubles).

    With ``groups``, the pairs are counted within each group and every later
    step evaluates each group on its own.
    """
    return (predictions
            .select(*groups, F.col(label_col).cast("double").alias("label"),
                    F.col(prediction_col).cast("double").alias("prediction"))
            .groupBy(*groups, "label", "prediction").agg(F.count(F.lit(1)).alias("n")))


def class_table(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """One row per group: ``cells`` (the count rows as an array), ``classes``
    (distinct actual labels, ascending) and ``N`` (all rows).

    Gathering is one small aggregation: a group holds at most K x K count
    rows, whatever the size of the predictions table. Every metric below is
    then array arithmetic on this row, with no further shuffle or join.
    """
    table = counts.groupBy(*groups).agg(
        F.collect_list(F.struct("label", "prediction", "n")).alias("cells"))
    return table.select(
        *groups, "cells",
        F.array_sort(F.array_distinct(F.transform("cells", lambda c: c["label"]))).alias("classes"),
        F.aggregate("cells", F.lit(0).cast("long"), lambda acc, c: acc + c["n"]).alias("N"))


def _sum_n(cells: F.Column, keep) -> F.Column:
    return F.aggregate(F.filter(cells, keep), F.lit(0).cast("long"), lambda acc, c: acc + c["n"])


def _class_struct(cells: F.Column, n_all: F.Column, c: F.Column) -> F.Column:
    support = _sum_n(cells, lambda x: x["label"] == c)
    predicted = _sum_n(cells, lambda x: x["prediction"] == c)
    tp = _sum_n(cells, lambda x: (x["label"] == c) & (x["prediction"] == c))
    precision = F.when(predicted == 0, F.lit(0.0)).otherwise(tp / predicted)
    recall = tp / support
    fpr = F.when(n_all == support, F.lit(None).cast("double")).otherwise((predicted - tp) / (n_all - support))
    f1 = F.when(precision + recall == 0, F.lit(0.0)).otherwise(
        F.lit(2.0) * precision * recall / (precision + recall))
    return F.struct(c.alias("label"), support.alias("support"), tp.alias("tp"), n_all.alias("N"),
                    precision.alias("precision"), recall.alias("recall"), fpr.alias("fpr"), f1.alias("f1"))


def _with_metrics(table: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add ``m``: the per-class metric structs of each group's classes."""
    return table.withColumn("m", F.transform("classes", lambda c: _class_struct(F.col("cells"), F.col("N"), c)))


METRIC_FIELDS = ("label", "support", "tp", "N", "precision", "recall", "fpr", "f1")


def per_class_metrics(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``label, support, tp, N, precision, recall, fpr, f1`` per class (and group)."""
    m = _with_metrics(class_table(counts, groups), groups)
    return m.select(*groups, F.explode("m").alias("x")).select(*groups, *[f"x.{f}" for f in METRIC_FIELDS])


def class_labels(counts: DataFrame) -> DataFrame:
    """The distinct actual labels, ``label double``."""
    return counts.select("label").distinct()


def _confusion_cells(cells: F.Column, classes: F.Column) -> F.Column:
    return F.flatten(F.transform(classes, lambda a: F.transform(classes, lambda b: F.struct(
        a.alias("label"), b.alias("prediction"),
        _sum_n(cells, lambda x: (x["label"] == a) & (x["prediction"] == b)).alias("n")))))


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """``label, prediction, n`` for every pair of classes, zero cells included.

    Both axes are the actual labels; a prediction outside them falls in no
    cell.
    """
    t = class_table(counts)
    return t.select(F.explode(_confusion_cells(F.col("cells"), F.col("classes"))).alias("x")).select("x.*")


def _accuracy_of(cells: F.Column, n_all: F.Column) -> F.Column:
    return _sum_n(cells, lambda x: x["label"] == x["prediction"]) / n_all


def accuracy(counts: DataFrame) -> DataFrame:
    """One row: ``accuracy`` (share of rows with label = prediction) and ``test_error``."""
    t = class_table(counts)
    acc = _accuracy_of(F.col("cells"), F.col("N"))
    return t.select(acc.alias("accuracy"), (F.lit(1.0) - acc).alias("test_error"))


def _by_label(counts: DataFrame, metric: str) -> DataFrame:
    return per_class_metrics(counts).select("label", metric)


def precision_by_label(counts: DataFrame) -> DataFrame:
    return _by_label(counts, "precision")


def recall_by_label(counts: DataFrame) -> DataFrame:
    return _by_label(counts, "recall")


def fpr_by_label(counts: DataFrame) -> DataFrame:
    return _by_label(counts, "fpr")


def f1_by_label(counts: DataFrame) -> DataFrame:
    return _by_label(counts, "f1")


def _weighted_of(m: F.Column, metric: str) -> F.Column:
    """Support-weighted mean of ``metric`` over the class structs; null if any class lacks it."""
    total = F.aggregate(m, F.lit(0.0), lambda acc, x: acc + x[metric] * x["support"] / x["N"])
    missing = F.exists(m, lambda x: x[metric].isNull())
    return F.when(missing, F.lit(None).cast("double")).otherwise(total)


def _weighted(counts: DataFrame, metric: str, name: str) -> DataFrame:
    m = _with_metrics(class_table(counts), ())
    return m.select(_weighted_of(F.col("m"), metric).alias(name))


def weighted_precision(counts: DataFrame) -> DataFrame:
    return _weighted(counts, "precision", "weighted_precision")


def weighted_recall(counts: DataFrame) -> DataFrame:
    return _weighted(counts, "recall", "weighted_recall")


def weighted_f1(counts: DataFrame) -> DataFrame:
    return _weighted(counts, "f1", "weighted_f1")


def weighted_fpr(counts: DataFrame) -> DataFrame:
    return _weighted(counts, "fpr", "weighted_fpr")


REPORT_SCHEMA = "metric string, label double, predicted double, value double"


def classification_report(counts: DataFrame) -> DataFrame:
    """All metrics in long form: ``metric, label, predicted, value``.

    Per class: precision, recall, fpr, f1 (once each); per class pair:
    confusion; overall, with null label: accuracy and the four weighted means.
    The whole report is one projection of the gathered class table, so the
    predictions are scanned once and shuffled once.
    """
    null = F.lit(None).cast("double")
    m = _with_metrics(class_table(counts), ())

    def entry(metric, label, predicted, value):
        return F.struct(F.lit(metric).alias("metric"), label.cast("double").alias("label"),
                        predicted.cast("double").alias("predicted"), value.cast("double").alias("value"))

    per_class = F.flatten(F.transform("m", lambda x: F.array(
        *[entry(name, x["label"], null, x[name]) for name in ("precision", "recall", "fpr", "f1")])))
    confusion = F.transform(_confusion_cells(F.col("cells"), F.col("classes")),
                            lambda c: entry("confusion", c["label"], c["prediction"], c["n"]))
    overall = F.array(entry("accuracy", null, null, _accuracy_of(F.col("cells"), F.col("N"))),
                      *[entry(f"weighted_{name}", null, null, _weighted_of(F.col("m"), name))
                        for name in ("precision", "recall", "f1", "fpr")])
    rows = m.select(F.explode(F.concat(per_class, confusion, overall)).alias("r"))
    return rows.select("r.metric", "r.label", "r.predicted", "r.value")


def grouped_summary(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group: ``n_rows``, ``accuracy`` and ``weighted_f1`` on that group's rows,
    the classes being the group's own actual labels."""
    m = _with_metrics(class_table(counts, groups), groups)
    return m.select(*groups, F.col("N").alias("n_rows"),
                    _accuracy_of(F.col("cells"), F.col("N")).alias("accuracy"),
                    F.aggregate("m", F.lit(0.0), lambda acc, x: acc + x["f1"] * x["support"] / x["N"])
                    .alias("weighted_f1"))


def _resampled(draws: np.ndarray, label: np.ndarray, prediction: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Accuracy and weighted F1 of each row of class counts."""
    actual, predicted = (x[:, None] == classes for x in (label, prediction))
    hits = draws @ (actual & predicted)
    support, both = draws @ actual, draws @ actual + draws @ predicted
    f1 = np.divide(2 * hits, both, out=np.zeros(both.shape), where=both > 0)
    n = draws.sum(1)
    return np.stack([draws @ (label == prediction) / n, (f1 * support).sum(1) / n], axis=1)


def metric_intervals(counts: DataFrame, resamples: int = 4000, level: float = 0.95, seed: int = 23) -> DataFrame:
    """``metric, value, lower, upper``: accuracy and weighted F1 with the middle ``level`` of their values over random resamples.

    Drawing N rows with replacement draws the class counts of :func:`class_counts`
    from a multinomial distribution, so the resamples need only the counted
    pairs of classes, in their sorted order, and not the rows. No rows give nulls.
    """
    schema = "metric string, value double, lower double, upper double"
    spark = counts.sparkSession
    cells = counts.orderBy("label", "prediction").toPandas()  # one row for each pair of classes
    names = ("accuracy", "weighted_f1")
    n, label, prediction = (cells[c].to_numpy() for c in ("n", "label", "prediction"))
    if not n.sum():
        return spark.createDataFrame([(name, None, None, None) for name in names], schema)
    classes = np.unique(label[~np.isnan(label)])
    draw, block = np.random.default_rng(seed), max(1, 4_000_000 // len(n))
    found = [_resampled(draw.multinomial(n.sum(), n / n.sum(), min(block, resamples - at)), label, prediction, classes)
             for at in range(0, resamples, block)]
    low, high = np.clip(np.quantile(np.concatenate(found), [(1 - level) / 2, (1 + level) / 2], axis=0), 0, 1)
    value = np.minimum(_resampled(n[None], label, prediction, classes)[0], 1)
    return spark.createDataFrame([(name, *map(float, x)) for name, *x in zip(names, value, low, high)], schema)


def project_predictions(scored: DataFrame, text_col: str = "text",
                        label_name_col: str = "airline_sentiment") -> DataFrame:
    """``text, label name, label, prediction`` of a scored table, label and
    prediction as doubles: the columns a reader of the predictions looks at."""
    return scored.select(text_col, label_name_col, F.col("label").cast("double").alias("label"),
                         F.col("prediction").cast("double").alias("prediction"))


def prediction_label_pairs(predictions: DataFrame) -> DataFrame:
    """``prediction, label`` doubles, prediction first: the pair form the
    multiclass metrics read, one row per scored row."""
    return predictions.select(F.col("prediction").cast("double").alias("prediction"),
                              F.col("label").cast("double").alias("label"))


def preview_predictions(predictions: DataFrame, order_col: str = "post_id", n: int = 100) -> DataFrame:
    """The ``n`` scored rows with the smallest ``order_col``: a repeatable preview.

    Spark plans this as a per-partition top-n followed by a merge, without a
    full sort.
    """
    return predictions.orderBy(order_col).limit(n)
