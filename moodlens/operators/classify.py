"""Text classifiers: multinomial logistic regression and Naive Bayes over
hashed term counts, chosen by a k-fold search on weighted F1.

Word features learn nothing, so they are computed once, persisted, and
shared by every fit of the search instead of being recomputed per fold and
candidate. Logistic regression is fitted on the buckets that vary among the
training rows: the others have no weight, yet each step of each fit would send
a zero for them to the driver. Folds come from a hash of a key column, so all rows of one key
sit in one fold and the folds do not depend on partitioning. The searched
classifier is wrapped with the feature stages and a label decoder into one
``PipelineModel`` that scores raw text on tables and streams alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VarianceThresholdSelector, VarianceThresholdSelectorModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators import features as FT

LOGISTIC_REGRESSION = "logistic_regression"
NAIVE_BAYES = "naive_bayes"
MODEL_NAMES = {LOGISTIC_REGRESSION: "Logistic regression", NAIVE_BAYES: "Naive Bayes"}

# The searched grid: elastic-net mixing times iteration count, no regularisation.
ELASTIC_NET_PARAMS = (0.4, 0.8)
MAX_ITERS = (10, 30, 60)
REG_PARAMS = (0.0,)


def logistic_regression(max_iter: int = 10, elastic_net_param: float = 0.4,
                        reg_param: float = 0.0, features_col: str = "features") -> LogisticRegression:
    return LogisticRegression(featuresCol=features_col, labelCol="label", family="multinomial",
                              maxIter=max_iter, elasticNetParam=elastic_net_param, regParam=reg_param)


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    return NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                      smoothing=smoothing)


def param_grid(lr: LogisticRegression, elastic_net_params=ELASTIC_NET_PARAMS,
               max_iters=MAX_ITERS, reg_params=REG_PARAMS) -> list[dict]:
    """Candidates in grid order: elastic-net mixing, then iterations, ascending."""
    return (ParamGridBuilder().addGrid(lr.elasticNetParam, list(elastic_net_params))
            .addGrid(lr.maxIter, list(max_iters)).addGrid(lr.regParam, list(reg_params)).build())


@dataclass
class SearchResult:
    """A fitted search: per-fold scores of every candidate and the refitted winner."""

    name: str
    candidates: list[dict]
    fold_scores: list[list[float]]  # [candidate][fold]
    avg_scores: list[float]
    best_index: int
    scoring_model: PipelineModel
    labels: list[str] | None = None
    params: list[dict] = field(default_factory=list)

    def candidate_rows(self) -> list[tuple]:
        return [(i, self.params[i], self.avg_scores[i]) for i in range(len(self.candidates))]


def fit_label_index(train: DataFrame, label_col: str) -> StringIndexerModel:
    """Label string to index, most frequent first, ties by label ascending."""
    return StringIndexer(inputCol=label_col, outputCol="label", stringOrderType="frequencyDesc",
                         handleInvalid="error").fit(train)


def varying_features(rows: DataFrame) -> VarianceThresholdSelectorModel | None:
    """A stage that keeps the hash buckets whose counts differ among ``rows``, as ``varying``; None if there are none."""
    model = VarianceThresholdSelector(featuresCol="features", outputCol="varying", varianceThreshold=0.0).fit(rows)
    return model if model.selectedFeatures else None


def _readable(estimator, param_map: dict) -> dict:
    return {p.name: v for p, v in param_map.items()}


def search(train: DataFrame, classifier: str = LOGISTIC_REGRESSION, text_col: str = "text",
           label_col: str = "airline_sentiment", key_col: str = "post_id", index_labels: bool = True,
           num_features: int = FT.NUM_FEATURES, num_folds: int = 3, parallelism: int = 4,
           grid: list[dict] | None = None, fold_seed: int = 7) -> SearchResult:
    """K-fold search on weighted F1, then a refit of the best candidate on all rows.

    ``train`` holds raw rows with text and label. With ``index_labels`` the
    label strings are indexed on these rows; otherwise ``label_col`` already
    holds numeric classes and is used as it is.
    """
    label_model = fit_label_index(train, label_col) if index_labels else None
    labelled = (label_model.transform(train) if label_model is not None
                else train.withColumn("label", F.col(label_col).cast("double")))
    feats = FT.with_folds(FT.featurize(labelled, text_col, num_features), key_col, num_folds, fold_seed).select("features", "label", "fold")
    # Naive Bayes smooths over all buckets, so it needs those without words too.
    selector = varying_features(feats) if classifier == LOGISTIC_REGRESSION else None
    features_col = "features" if selector is None else selector.getOutputCol()
    feats = (feats if selector is None else selector.transform(feats)).select(features_col, "label", "fold").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if classifier == LOGISTIC_REGRESSION:
            est = logistic_regression(features_col=features_col)
            maps = grid if grid is not None else param_grid(est)
        elif classifier == NAIVE_BAYES:
            est = naive_bayes()
            maps = grid if grid is not None else ParamGridBuilder().build()
        else:
            raise ValueError(f"unknown classifier {classifier!r}")
        evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                      metricName="f1")

        def score(task: tuple[int, int]) -> float:
            candidate, fold = task
            model = est.fit(feats.where(F.col("fold") != fold), maps[candidate])
            return evaluator.evaluate(model.transform(feats.where(F.col("fold") == fold)))

        # Spark's own cross-validation keeps only means, so the folds are scored here.
        tasks = list(product(range(len(maps)), range(num_folds)))
        with ThreadPool(parallelism) as pool:
            scores = dict(zip(tasks, pool.map(inheritable_thread_target(feats.sparkSession)(score), tasks, chunksize=1)))
        fold_scores = [[scores[j, fold] for fold in range(num_folds)] for j in range(len(maps))]
        avg = [sum(folds) / num_folds for folds in fold_scores]
        best = max(range(len(maps)), key=lambda j: (avg[j], -j))
        stages = [FT.tokenizer(text_col), FT.stop_words_remover(), FT.hashing_tf(num_features=num_features),
                  *([selector] if selector is not None else []), est.fit(feats, maps[best])]
        if label_model is not None:
            stages.append(IndexToString(inputCol="prediction", outputCol="predicted_label",
                                        labels=label_model.labels))
        return SearchResult(name=classifier, candidates=maps, fold_scores=fold_scores, avg_scores=avg,
                            best_index=best, scoring_model=PipelineModel(stages=stages),
                            labels=list(label_model.labels) if label_model is not None else None,
                            params=[_readable(est, m) for m in maps])
    finally:
        feats.unpersist()


def candidate_scores(spark: SparkSession, result: SearchResult, reg_param: float = 0.0) -> DataFrame:
    """``elastic_net_param, max_iter, reg_param, mean_f1``: one row per candidate."""
    rows = [(float(p.get("elasticNetParam", 0.0)), int(p.get("maxIter", 0)),
             float(p.get("regParam", reg_param)), float(result.avg_scores[i]))
            for i, p in enumerate(result.params)]
    return spark.createDataFrame(rows, "elastic_net_param double, max_iter int, reg_param double, mean_f1 double")


def fold_scores(spark: SparkSession, result: SearchResult) -> DataFrame:
    """``elastic_net_param, max_iter, fold, weighted_f1, is_best`` per candidate and fold."""
    rows = [(float(p.get("elasticNetParam", 0.0)), int(p.get("maxIter", 0)), f,
             float(result.fold_scores[i][f]), i == result.best_index)
            for i, p in enumerate(result.params) for f in range(len(result.fold_scores[i]))]
    return spark.createDataFrame(
        rows, "elastic_net_param double, max_iter int, fold int, weighted_f1 double, is_best boolean")


def with_label_index(df: DataFrame, labels: list[str], label_col: str, keep_unseen: bool) -> DataFrame:
    """Add ``label``, the index of ``label_col`` among the training labels.

    Unseen labels become null with ``keep_unseen``; otherwise their rows are
    dropped.
    """
    model = StringIndexerModel.from_labels(labels, inputCol=label_col, outputCol="label",
                                           handleInvalid="keep" if keep_unseen else "skip")
    out = model.transform(df)
    if keep_unseen:
        out = out.withColumn("label", F.when(F.col("label") < len(labels), F.col("label")))
    return out


def save_model(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def put_in_service(spark: SparkSession, store: str, path: str) -> None:
    """Name the saved model at ``path`` as the one that scores from now on.

    Each switch writes a new version of the name, and readers take the newest
    whole one, so a switch that breaks off leaves the model before in service.
    """
    versions = _services(spark, store)
    last = versions.agg(F.max("version")).first()[0] if versions is not None else 0
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.parquet(f"{store}/in-service/version={last + 1}")


def _services(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        found = spark.read.schema("path string, version int").parquet(f"{store}/in-service")
    except AnalysisException:  # nothing has been put in service yet
        return None
    return None if found.isEmpty() else found


def path_in_service(spark: SparkSession, store: str) -> str | None:
    """Where the model that scores now is saved, or None before the first :func:`put_in_service`."""
    versions = _services(spark, store)
    return versions.orderBy(F.desc("version")).first()["path"] if versions is not None else None
