"""Classifier jobs: the training report, holdout predictions, the search
tables, model comparison and scoring of feed posts with a saved model.

The training job follows one path for every classifier: rows with a text
and a label, a key-hash 80/20 split, label indices learned on the training
rows, a three-fold search on weighted F1 over hashed term counts, a refit of
the winner on all training rows, and a multiclass report on the holdout.
Only fitted models and class-sized tables reach the driver.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions.labels import score_class
from moodlens.operators import classify as C
from moodlens.operators import features as FT
from moodlens.operators import metrics as M
from moodlens.operators.scoring import LexiconScorer
from moodlens.plans.labelled_posts import LABEL_COL, labelled_rows
from moodlens.session import fresh_location, materialize, saved
from moodlens.sources.csv import read_labelled_csv
from moodlens.sources.sinks import write_text_report
from moodlens.sources.tables import read_table

# Posts created before this instant train the time-split Naive Bayes model.
NB_CUTOFF = "2026-03-13T00:00:00Z"
# Rows before the first instant train the model in service, those before the second its challenger.
REFRESH_FROM, REFRESH_UNTIL = "2026-03-09T00:00:00Z", "2026-03-13T00:00:00Z"
# Threads fitting candidates of a search at the same time.
SEARCH_PARALLELISM = 4


@dataclass
class TrainingRun:
    """A finished training job: the search, the holdout predictions and its report."""

    search: C.SearchResult
    holdout: DataFrame  # key, label, prediction (+ carried columns)
    report: DataFrame  # metric, label, predicted, value


def split_rows(rows: DataFrame, key_col: str = "post_id") -> tuple[DataFrame, DataFrame]:
    """(train, test) by a hash of ``key_col``: about 80% of keys train."""
    sided = FT.with_split(rows, key_col)
    return (sided.where(F.col("side") == "train").drop("side"),
            sided.where(F.col("side") == "test").drop("side"))


def holdout_predictions(result: C.SearchResult, test: DataFrame, label_col: str, key_col: str,
                        carry=()) -> DataFrame:
    """``key_col, label, prediction`` (and ``carry``) for every holdout row.

    ``label`` is the row's index among the training labels, null for a label
    the training rows never had.
    """
    if result.labels is not None:
        labelled = C.with_label_index(test, result.labels, label_col, keep_unseen=True)
    else:
        labelled = test.withColumn("label", F.col(label_col).cast("double"))
    scored = result.scoring_model.transform(labelled)
    return scored.select(key_col, *carry, F.col("label").cast("double").alias("label"),
                         F.col("prediction").cast("double").alias("prediction"))


def train_and_report(rows: DataFrame, classifier: str = C.LOGISTIC_REGRESSION, text_col: str = "text",
                     label_col: str = LABEL_COL, key_col: str = "post_id", index_labels: bool = True,
                     num_features: int = FT.NUM_FEATURES, carry=()) -> TrainingRun:
    """Split, search, refit and evaluate ``rows`` (text and label never null).

    The report counts holdout rows whose label the training rows had; a
    label never seen in training has no index to compare with.
    """
    train, test = split_rows(rows, key_col)
    result = C.search(train, classifier, text_col=text_col, label_col=label_col, key_col=key_col,
                      index_labels=index_labels, num_features=num_features,
                      parallelism=SEARCH_PARALLELISM)
    holdout = holdout_predictions(result, test, label_col, key_col, carry)
    report = M.classification_report(M.class_counts(holdout.where(F.col("label").isNotNull())))
    return TrainingRun(result, holdout, report)


def run_training_job(spark: SparkSession, input_path: str, output_path: str,
                     classifier: str = C.LOGISTIC_REGRESSION, model_path: str | None = None) -> DataFrame:
    """The whole training job: labelled CSV at ``input_path`` to a text report
    at ``output_path`` (which must not exist). Returns the report rows, and
    saves the fitted model at ``model_path`` if that is given.

    Every column is read as text and rows with a null text are dropped;
    rows without a label cannot be indexed and are left out.
    """
    rows = read_labelled_csv(spark, input_path).where(F.col(LABEL_COL).isNotNull())
    run = train_and_report(rows, classifier)
    if model_path:
        C.save_model(run.search.scoring_model, model_path)
    report = materialize(run.report)
    write_text_report(report, output_path, C.MODEL_NAMES[classifier])
    return report


def fit_single(train: DataFrame, estimator, label_col: str = LABEL_COL) -> tuple[PipelineModel, list[str]]:
    """Fit one classifier on ``train`` without a search: a scoring pipeline
    from raw text, and the training labels in index order."""
    label_model = C.fit_label_index(train, label_col)
    model = estimator.fit(FT.featurize(label_model.transform(train)))
    stages = [FT.tokenizer(), FT.stop_words_remover(), FT.hashing_tf(), model]
    return PipelineModel(stages=stages), list(label_model.labels)


def _score_known(model: PipelineModel, labels: list[str], rows: DataFrame, carry=()) -> DataFrame:
    scored = model.transform(C.with_label_index(rows, labels, LABEL_COL, keep_unseen=True))
    return scored.select("post_id", *carry, F.col("label").cast("double").alias("label"),
                         F.col("prediction").cast("double").alias("prediction"))


def logistic_regression_holdout(spark: SparkSession, folder: str, max_iter: int = 10,
                                elastic_net_param: float = 0.4) -> DataFrame:
    """``post_id, label, prediction``: one unregularised multinomial fit on the
    training rows, scored on the holdout."""
    train, test = split_rows(labelled_rows(spark, folder))
    lr = C.logistic_regression(max_iter=max_iter, elastic_net_param=elastic_net_param)
    return _score_known(*fit_single(train, lr), test)


def naive_bayes_by_time(spark: SparkSession, folder: str, cutoff: str = NB_CUTOFF) -> DataFrame:
    """``post_id, label, prediction``: multinomial Naive Bayes trained on posts
    created before ``cutoff`` (UTC) and scored on the rest."""
    rows = labelled_rows(spark, folder)
    before = F.col("created_at") < F.lit(cutoff).cast("timestamp")
    return _score_known(*fit_single(rows.where(before), C.naive_bayes()), rows.where(~before))


def text_pipeline(spark: SparkSession, folder: str, max_iter: int = 10) -> DataFrame:
    """Tokenizer, stop-word remover, hashed term counts, label index and
    logistic regression as one ``Pipeline``, fitted on the training rows.

    Returns ``post_id, words, filtered, n_terms, label, prediction`` for the
    holdout rows; ``label`` is null for a label the training rows lack.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer

    train, test = split_rows(labelled_rows(spark, folder))
    indexer = StringIndexer(inputCol=LABEL_COL, outputCol="label", handleInvalid="error")
    pipeline = Pipeline(stages=[FT.tokenizer(), FT.stop_words_remover(), FT.hashing_tf(), indexer,
                                C.logistic_regression(max_iter=max_iter)])
    model = pipeline.fit(train)
    # The holdout may have labels that the training rows lack, so it is indexed apart.
    scoring = PipelineModel(stages=[s for i, s in enumerate(model.stages) if i != 3])
    scored = scoring.transform(C.with_label_index(test, list(model.stages[3].labels), LABEL_COL, keep_unseen=True))
    return scored.select("post_id", "words", "filtered",
                         F.size("filtered").alias("n_terms"),
                         F.col("label").cast("double").alias("label"),
                         F.col("prediction").cast("double").alias("prediction"))


def _lr_search(spark: SparkSession, folder: str) -> C.SearchResult:
    train, _ = split_rows(labelled_rows(spark, folder))
    return C.search(train, C.LOGISTIC_REGRESSION, parallelism=SEARCH_PARALLELISM)


def param_grid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``elastic_net_param, max_iter, reg_param, mean_f1`` of the six candidates."""
    return C.candidate_scores(spark, _lr_search(spark, folder))


def cross_validate_folds(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Weighted F1 of every candidate on every fold, the winner marked.

    The winner, refitted on all training rows, is saved at ``model_path``
    (under the checkpoint root unless given) for :func:`predict_posts`.
    """
    result = _lr_search(spark, folder)
    C.save_model(result.scoring_model, model_path or fresh_location(spark, "text-model"))
    return C.fold_scores(spark, result)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """``model, accuracy, weighted_f1, chosen`` for logistic regression and
    Naive Bayes on one split; the more accurate is chosen, logistic
    regression on a tie."""
    rows = labelled_rows(spark, folder)
    summaries = []
    for name in (C.LOGISTIC_REGRESSION, C.NAIVE_BAYES):
        run = train_and_report(rows, name)
        summaries.append(run.report.where(F.col("metric").isin("accuracy", "weighted_f1"))
                         .groupBy().pivot("metric", ["accuracy", "weighted_f1"]).agg(F.first("value"))
                         .select(F.lit(name).alias("model"), "accuracy", "weighted_f1"))
    both = summaries[0].unionByName(summaries[1])
    rank = F.row_number().over(Window.orderBy(F.col("accuracy").desc(),
                                              (F.col("model") != C.LOGISTIC_REGRESSION).cast("int")))
    return both.withColumn("chosen", rank == 1)


def label_scores(model: PipelineModel, rows: DataFrame) -> tuple[int, float | None, float | None]:
    """Number of ``rows``, accuracy and weighted F1 by label names; a label that training lacked is always missed."""
    names = sorted({r[0] for r in rows.select(LABEL_COL).distinct().collect()} | {*model.stages[-1].getLabels()})
    places = F.array(*[F.lit(x) for x in names])
    pairs = model.transform(rows).select(F.array_position(places, F.col(LABEL_COL)).alias("label"),
                                         F.array_position(places, F.col("predicted_label")).alias("prediction"))
    counts = materialize(M.class_counts(pairs))
    return (0, None, None) if counts.isEmpty() else tuple(M.grouped_summary(counts, []).first())


def refresh_model(spark: SparkSession, rows: DataFrame, incumbent_until: str = REFRESH_FROM, challenger_until: str = REFRESH_UNTIL,
                  store: str | None = None, num_features: int = FT.NUM_FEATURES) -> DataFrame:
    """Train a challenger on newer rows, and put it in service only if it beats the incumbent.

    The incumbent learns from rows created before ``incumbent_until`` and the
    challenger from those before ``challenger_until`` (UTC). Both are saved
    under ``store``, reloaded, and score the rows from then on. The incumbent
    is in service before the challenger exists, and stays on a tie or without
    rows to score. :func:`classify.path_in_service` names the model to score with.

    Returns ``model, n_train, n_scored, accuracy, weighted_f1, in_service``.
    """
    store = store or fresh_location(spark, "model-store")
    until = {"incumbent": incumbent_until, "challenger": challenger_until}
    later = rows.where(F.col("created_at") >= F.lit(challenger_until).cast("timestamp"))
    found, run = [], uuid.uuid4().hex[:8]
    for name, end in until.items():
        train = rows.where(F.col("created_at") < F.lit(end).cast("timestamp"))
        path = f"{store}/{name}-{run}"
        C.save_model(C.search(train, parallelism=SEARCH_PARALLELISM, num_features=num_features).scoring_model, path)
        if name == "incumbent":
            C.put_in_service(spark, store, path)
        found.append((name, train.count(), *label_scores(C.load_model(path), later)))
    better = found[1][2] > 0 and found[1][3] > found[0][3]
    if better:
        C.put_in_service(spark, store, path)
    return spark.createDataFrame([(*row, (row[0] == "challenger") == better) for row in found],
                                 "model string, n_train long, n_scored long, accuracy double, weighted_f1 double, in_service boolean")


def model_refresh(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Retrain the text classifier on newer labelled posts, and switch to it only if it is more accurate."""
    return refresh_model(spark, labelled_rows(spark, folder), store=store)


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that :func:`run_training_job` reads from the table's CSV form,
    where an empty text is a missing one."""
    return labelled_rows(spark, folder).where("text != ''")


def report_model(spark: SparkSession, folder: str, model_path: str | None = None) -> PipelineModel:
    """The model that :func:`run_training_job` saved at ``model_path``. Without
    a path, the same search is run on the same rows, and its model saved and reloaded."""
    if model_path is None:
        model_path = fresh_location(spark, "text-model")
        train, _ = split_rows(report_rows(spark, folder))
        C.save_model(C.search(train, parallelism=SEARCH_PARALLELISM).scoring_model, model_path)
    return C.load_model(model_path)


def predict_with(model: PipelineModel, posts: DataFrame, carry=("post_id",)) -> DataFrame:
    """``carry, prediction, predicted_label`` for every row with a non-null text."""
    return (model.transform(posts.where(F.col("text").isNotNull()))
            .select(*carry, F.col("prediction").cast("double").alias("prediction"), "predicted_label"))


def predict_posts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score every feed post with a text, using the classifier that
    :func:`cross_validate_folds` saved at ``model_path``, or saves now."""
    if model_path is None:
        model_path = fresh_location(spark, "text-model")
        cross_validate_folds(spark, folder, model_path)
    return predict_with(C.load_model(model_path), read_table(spark, folder, "posts"))


def carrier_holdout_metrics(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Per carrier: holdout rows, accuracy and weighted F1 of the training
    report's model, each carrier evaluated on its own classes."""
    model = report_model(spark, folder, model_path)
    _, test = split_rows(report_rows(spark, folder))
    holdout = _score_known(model, model.stages[-1].getLabels(), test, carry=("carrier",))
    counts = M.class_counts(holdout.where(F.col("label").isNotNull()), groups=["carrier"])
    return M.grouped_summary(counts, ["carrier"])


def misleading_words(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """For each of ``rows`` that the saved logistic regression ``model`` gets wrong, the word that misled it most.

    Returns ``post_id, actual, predicted, word, pull``. ``pull`` is how much
    the log odds of the predicted against the actual label fall when the word
    is taken out; word and pull are null without any word. Rows whose label
    the model doesn't know are left out, and copies are kept.
    """
    _, _, hashing, *selector, classifier, names = model.stages
    labels = F.array(*[F.lit(x) for x in names.getLabels()])
    scored = model.transform(rows.where(F.array_contains(labels, F.col(LABEL_COL)))).where(F.col("predicted_label") != F.col(LABEL_COL))
    # Copies share a post_id, so rows are numbered, and the numbers saved.
    wrong = saved(scored.select(F.monotonically_increasing_id().alias("row"), "post_id", F.col(LABEL_COL).alias("actual"),
                                F.col("predicted_label").alias("predicted"), "filtered"), "mispredictions")
    words = wrong.select("row", "actual", "predicted", F.explode("filtered").alias("word")).groupBy("row", "actual", "predicted", "word").agg(
        F.count(F.lit(1)).alias("n"))
    buckets = hashing.transform(words.withColumn(hashing.getInputCol(), F.array("word"))).withColumn(
        "bucket", F.unwrap_udt(hashing.getOutputCol())["indices"][0])
    # At most one row for each hash bucket of the model.
    matrix = classifier.coefficientMatrix.toArray()
    places = selector[0].selectedFeatures if selector else range(matrix.shape[1])
    used = matrix.any(axis=0).nonzero()[0]
    weights = rows.sparkSession.createDataFrame([(places[i], matrix[:, i].tolist()) for i in used], "bucket int, weights array<double>")

    def weight(label: str):
        return F.coalesce(F.get("weights", F.array_position(labels, F.col(label)).cast("int") - 1), F.lit(0.0))

    pulls = buckets.join(F.broadcast(weights), "bucket", "left").select(
        "row", F.struct((F.col("n") * (weight("predicted") - weight("actual"))).alias("pull"), "word").alias("p"))
    most = pulls.groupBy("row").agg(F.max("p").alias("p"))
    return wrong.join(most, "row", "left").select("post_id", "actual", "predicted", "p.word", "p.pull")


def misprediction_causes(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The most misleading word of every holdout post that the training report's model gets wrong."""
    _, test = split_rows(report_rows(spark, folder))
    return misleading_words(report_model(spark, folder, model_path), test)


def rated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with a class in 0..4; every rating is its own row."""
    return read_table(spark, folder, "rated_sentences").where(F.col("sentiment_class").between(0, 4))


def train_sentence_model(spark: SparkSession, folder: str) -> TrainingRun:
    """Five-class sentence classifier on rated sentences, split by sentence."""
    rows = rated_rows(spark, folder).withColumn("sentiment_class", F.col("sentiment_class").cast("double"))
    return train_and_report(rows, label_col="sentiment_class", key_col="sentence_id", index_labels=False)


def sentence_model_training(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Report of the sentence classifier on its holdout; the model is saved."""
    run = train_sentence_model(spark, folder)
    C.save_model(run.search.scoring_model, model_path or fresh_location(spark, "sentence-model"))
    return run.report


def lexicon_scorer_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """``actual, predicted, n``: the lexicon class of each rated text against
    its rating, every pair of rated classes present."""
    scorer = LexiconScorer(read_table(spark, folder, "lexicon"))
    scored = scorer.score_frame(rated_rows(spark, folder), "text", "_score")
    rated = scored.select(F.col("sentiment_class").alias("label"), score_class("_score").alias("prediction"))
    cm = M.confusion_matrix(M.class_counts(rated))
    return cm.select(F.col("label").cast("int").alias("actual"), F.col("prediction").cast("int").alias("predicted"),
                     "n")
