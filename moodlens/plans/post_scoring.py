"""Batch jobs that validate, split and score feed posts.

Posts are first reduced to their earliest delivery (one hash aggregation by
``post_id``, combined map-side), then split into the texts that can be scored
and a quarantine. Scoring is one projection: the lexicon is a size-checked map
literal, so no job here joins or shuffles for it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.labels import score_class, sentiment_label
from moodlens.functions.time import utc_date
from moodlens.operators import keywords as K
from moodlens.operators import posts as P
from moodlens.operators import scoring as S
from moodlens.sources.tables import read_table

# One row per post from its earliest delivery, in plain SQL over ``posts``,
# for checks against an independent engine.
EARLIEST_DELIVERY_PER_POST_SQL = """
SELECT post_id,
       arg_min_null(user_id, ingested_at) AS user_id,
       arg_min_null(created_at, ingested_at) AS created_at,
       arg_min_null(text, ingested_at) AS text,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       count(*) AS deliveries
FROM posts GROUP BY post_id
"""

# Tasks that write one date of a backfill at most.
WRITERS_PER_DATE = 16

# Labels that a changed lexicon gave to stored posts; the folder of each revision names its number.
CORRECTION_SCHEMA = "post_id bigint, sentiment_class int, sentiment string, revision int"

POST_FIELDS = ("user_id", "created_at", "lang", "source", "text", "hashtags", "reply_to_post_id")


def valid_posts(spark: SparkSession, folder: str, columns=("text",)) -> DataFrame:
    """Earliest delivery of each post, valid texts only, with ``columns``."""
    first = P.earliest_delivery(read_table(spark, folder, "posts"), [*columns])
    valid, _ = P.require_text(first)
    return valid


def require_text(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Write posts whose text cannot be scored to a quarantine table (``post_id, error``) and read it back."""
    from moodlens.session import fresh_location

    quarantine_path = quarantine_path or fresh_location(spark, "post-quarantine")
    first = P.earliest_delivery(read_table(spark, folder, "posts"), ["text"])
    _, quarantine = P.require_text(first)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """``post_id, ingested_at, text`` of every delivered post row: the body
    the scoring reads, nothing else travels on."""
    return read_table(spark, folder, "posts").select("post_id", "ingested_at", "text")


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """``post_id, pos, sentence`` for every sentence of every valid post."""
    return P.split_sentences(valid_posts(spark, folder))


def sentence_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``post_id, pos, tpos, token``: scoring tokens of every sentence."""
    return P.sentence_tokens(split_sentences(spark, folder))


def score_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """``post_id, pos, sentence, score, sentiment_class`` of every sentence."""
    return S.score_sentences(split_sentences(spark, folder), read_table(spark, folder, "lexicon"))


def sentence_sentiments(spark: SparkSession, folder: str) -> DataFrame:
    """``post_id, pos, sentence, sentiment`` of every sentence of every valid post."""
    return S.sentence_sentiments(valid_posts(spark, folder), read_table(spark, folder, "lexicon"))


def longest_sentence_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid post: its longest sentence, class and label."""
    return S.longest_sentence_sentiment(valid_posts(spark, folder), read_table(spark, folder, "lexicon"))


def labelled_posts(spark: SparkSession, folder: str, columns=()) -> DataFrame:
    """Valid posts labelled by their longest sentence, with ``columns`` carried."""
    return S.labelled_posts(read_table(spark, folder, "posts"), read_table(spark, folder, "lexicon"), columns)


def keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every posts row (copies kept) whose text mentions an active tracked term."""
    terms = K.active_terms(read_table(spark, folder, "track_terms"))
    return K.keyword_filter(read_table(spark, folder, "posts"), terms)


def posts_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post with its earliest delivery and delivery history."""
    return P.deduplicate_posts(read_table(spark, folder, "posts"))


def backfill_frame(posts: DataFrame, lexicon: DataFrame, terms: list[str]) -> tuple[DataFrame, DataFrame]:
    """(scored, quarantine) for a full re-scoring of the post history.

    Scored rows hold ``post_id, user_id, created_at, sentence,
    sentiment_class, sentiment, matched_terms, date`` for every valid post,
    matched or not.
    """
    first = P.earliest_delivery(posts, ["user_id", "created_at", "text"])
    checked = P.with_text_error(first)
    valid = checked.where(F.col("error").isNull()).drop("error")
    quarantine = checked.where(F.col("error").isNotNull()).select("post_id", "error", utc_date("created_at").alias("date"))
    scored = (S.with_longest_sentence(valid, S.LexiconScorer(lexicon))
              .withColumn("matched_terms", K.matched_terms("text", terms))
              .select("post_id", "user_id", "created_at", "sentence", "sentiment_class", "sentiment",
                      "matched_terms", utc_date("created_at").alias("date")))
    return scored, quarantine


def write_backfill(scored: DataFrame, quarantine: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the scored posts and the quarantine, both partitioned by date.

    Partition overwrite is dynamic: a run replaces exactly the dates it
    produces and leaves other dates of either table alone, so a re-run of the
    same history gives the same tables. Each date is dealt out to
    ``WRITERS_PER_DATE`` groups by a hash of ``post_id``, so a date that holds
    a large share of all posts does not land in one task.
    """
    spark = scored.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        group = F.pmod(F.xxhash64("post_id"), F.lit(WRITERS_PER_DATE))
        scored.repartition("date", group).write.mode("overwrite").partitionBy("date").parquet(table_path)
        quarantine.write.mode("overwrite").partitionBy("date").parquet(quarantine_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def posts_backfill_scoring(spark: SparkSession, folder: str, table_path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    """Re-score the whole post history into a date-partitioned table and read it back."""
    from moodlens.session import fresh_location

    if table_path is None:
        base = fresh_location(spark, "posts-backfill")
        table_path, quarantine_path = f"{base}/scored", quarantine_path or f"{base}/quarantine"
    quarantine_path = quarantine_path or table_path.rstrip("/") + "_quarantine"
    terms = K.active_terms(read_table(spark, folder, "track_terms"))
    scored, quarantine = backfill_frame(read_table(spark, folder, "posts"),
                                        read_table(spark, folder, "lexicon"), terms)
    write_backfill(scored, quarantine, table_path, quarantine_path)
    back = spark.read.parquet(table_path)
    return back.select("post_id", "user_id", "created_at", "sentence", "sentiment_class", "sentiment",
                       "matched_terms", "date")


def current_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The scored history at ``table_path``, with the newest correction of each post applied."""
    history, corrections = spark.read.parquet(table_path), _corrections(spark, table_path)
    if corrections is None:
        return history
    newest = corrections.groupBy("post_id").agg(F.max(F.struct("revision", "sentiment_class", "sentiment")).alias("c"))
    return history.join(newest, "post_id", "left").withColumns(
        {c: F.coalesce(f"c.{c}", c) for c in ("sentiment_class", "sentiment")}).select(*history.columns)


def _corrections(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(CORRECTION_SCHEMA).parquet(f"{table_path.rstrip('/')}_corrections")
    except AnalysisException:  # nothing has been corrected yet
        return None


def rescore_history(spark: SparkSession, table_path: str, lexicon: DataFrame) -> DataFrame:
    """Apply a changed lexicon to the history that :func:`posts_backfill_scoring` wrote at ``table_path``.

    Only posts whose class changes are written, as a new revision beside the
    table; :func:`current_history` reads both. Nothing stored is rewritten, so
    a run that breaks off can simply be repeated. The stored sentence is
    scored; posts are not read again.

    Returns ``post_id, old_sentiment, new_sentiment`` of the changed posts.
    """
    corrections = _corrections(spark, table_path)
    last = corrections.agg(F.max("revision")).first()[0] if corrections is not None else None
    scored = S.LexiconScorer(lexicon).score_frame(current_history(spark, table_path), "sentence", "_score").withColumn("new_class", score_class("_score"))
    changed = scored.where("new_class != sentiment_class").select(
        "post_id", F.col("new_class").alias("sentiment_class"), sentiment_label("new_class").alias("sentiment"), F.col("sentiment").alias("old_sentiment"))
    path = f"{table_path.rstrip('/')}_corrections/revision={(last or 0) + 1}"
    changed.write.mode("append").parquet(path)
    return spark.read.schema(changed.schema).parquet(path).select("post_id", "old_sentiment", F.col("sentiment").alias("new_sentiment"))


def multilingual_post_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid post labelled with the word weights of its own language."""
    return S.multilingual_scores(valid_posts(spark, folder, ("lang", "text")), read_table(spark, folder, "lang_lexicon"))


def context_sentence_scoring(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """``rating_id, sentiment_class, plain_class, context_class`` of every rating.

    Writes how often either class equals a rating from 0 to 4 to
    ``report_path``, under the checkpoint root unless given.
    """
    from moodlens.session import fresh_location

    scored = S.context_classes(read_table(spark, folder, "rated_sentences"), read_table(spark, folder, "lexicon"))
    context_accuracy(scored).write.json(report_path or fresh_location(spark, "context-accuracy"))
    return scored.select("rating_id", F.col("sentiment_class").cast("int").alias("sentiment_class"), "plain_class", "context_class")


def context_accuracy(scored: DataFrame) -> DataFrame:
    """``n_rated, plain_accuracy, context_accuracy`` over ratings from 0 to 4."""
    return scored.where(F.col("sentiment_class").between(0, 4)).agg(
        F.count(F.lit(1)).alias("n_rated"), *(F.avg((F.col(f"{c}_class") == F.col("sentiment_class")).cast("double")).alias(f"{c}_accuracy")
                                              for c in ("plain", "context")))


def sentiment_label_of_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """``rating_id, sentiment_class, label`` for every crowd rating."""
    rated = read_table(spark, folder, "rated_sentences")
    return rated.select("rating_id", F.col("sentiment_class").cast("int").alias("sentiment_class"),
                        sentiment_label("sentiment_class").alias("label"))
