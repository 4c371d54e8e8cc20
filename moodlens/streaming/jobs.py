"""Stream jobs over posts and result-topic records.

Every frame builder here takes a streaming (or batch) DataFrame and returns
one, so the same plan runs on a stream and, for checks, on a table. The
``*_job`` functions start the stream on given sink and checkpoint locations;
the functions named after a query run its job over the tables of a folder
until everything landed is processed and read the result back.

Scoring is stateless: each post is matched, validated and scored alone, with
the lexicon as a map literal, so a stream keeps no state and any cut into
micro-batches gives the batch result. Deduplication and upserts need no state
either: each micro-batch is merged into a table keyed by post.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlens.functions import text as T
from moodlens.functions.labels import sentiment_label
from moodlens.operators import classify as C
from moodlens.operators import keywords as K
from moodlens.operators import scoring as S
from moodlens.operators import sessions as SE
from moodlens.plans import messages as MS
from moodlens.plans import training as TR
from moodlens.session import fresh_location
from moodlens.sources.tables import read_stream, read_table
from moodlens.streaming import replies as RP
from moodlens.streaming import sinks as SK
from moodlens.streaming.keyed import KeyedTable

INDEX_SCHEMA = "message string, type string, ts timestamp, date date"
SCORED_SCHEMA = "post_id bigint, ingested_at timestamp, key string, value string"
# Hourly dashboard windows, and how late a record may be before append mode drops it.
WINDOW = "1 hour"
LATENESS = "2 hours"


# ---------------------------------------------------------------- frames

def tracked_valid_posts(posts: DataFrame, terms: list[str]) -> DataFrame:
    """Rows that mention an active term and have a scorable text."""
    return K.keyword_filter(posts, terms).where(T.text_error("text").isNull())


def scored_posts(posts: DataFrame, lexicon: DataFrame, terms: list[str]) -> DataFrame:
    """``post_id, ingested_at, key, value``: each tracked post's longest
    sentence and its label, one row per input row."""
    scored = S.with_longest_sentence(tracked_valid_posts(posts, terms), S.LexiconScorer(lexicon))
    return scored.select("post_id", "ingested_at", F.col("sentence").alias("key"),
                         F.col("sentiment").alias("value"))


def earliest_scored(scored: DataFrame) -> DataFrame:
    """Per post: the scored row of its earliest kept delivery."""
    first = scored.groupBy("post_id").agg(F.min(F.struct("ingested_at", "key", "value")).alias("m"))
    return first.select("post_id", "m.ingested_at", "m.key", "m.value")


def delivery_history(scored: DataFrame) -> DataFrame:
    """Each scored delivery as a post's history of one delivery."""
    return scored.select("post_id", F.col("key").alias("sentence"), F.col("value").alias("sentiment"),
                         F.col("ingested_at").alias("first_ingested_at"), F.col("ingested_at").alias("last_ingested_at"),
                         F.lit(1).cast("long").alias("deliveries"))


def merged_history(histories: DataFrame) -> DataFrame:
    """Per post: the label of its latest kept delivery, and its deliveries' times and number."""
    agg = histories.groupBy("post_id").agg(
        F.max(F.struct("last_ingested_at", "sentence", "sentiment")).alias("last"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.sum("deliveries").alias("deliveries"))
    return agg.select("post_id", "last.sentence", "last.sentiment", "first_ingested_at", "last.last_ingested_at", "deliveries")


def term_mentions(posts: DataFrame, terms: list[str]) -> DataFrame:
    """``post_id, created_at, term`` for every term that a delivery mentions."""
    return tracked_valid_posts(posts, terms).select("post_id", "created_at", F.explode("matched_terms").alias("term"))


def distinct_mentions(mentions: DataFrame) -> DataFrame:
    """One mention per post and term."""
    return mentions.dropDuplicates(["post_id", "term"])


def mentions_per_window(mentions: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per term and UTC-aligned window of ``created_at``: distinct posts."""
    counts = distinct_mentions(mentions).groupBy("term", F.window("created_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_posts"))
    return counts.select("term", F.col("w.start").alias("window_start"), "n_posts")


def term_hour_counts(posts: DataFrame, terms: list[str], window: str = WINDOW) -> DataFrame:
    """Per term and UTC-aligned window of ``created_at``: distinct tracked posts."""
    return mentions_per_window(term_mentions(posts, terms), window)


def closed_term_window_counts(posts: DataFrame, terms: list[str], window: str = WINDOW,
                              lateness: str = LATENESS) -> DataFrame:
    """Per term and window of ``created_at``: distinct tracked posts, with
    state bounded by a watermark on ``created_at``.

    A post keeps its ``created_at`` over re-deliveries, so it is part of the
    deduplication key; once the watermark passes a pair's ``created_at`` its
    state entry is dropped, and in append mode each window is emitted once,
    after the watermark passes its end. Rows later than ``lateness`` behind
    the newest ``created_at`` seen are not counted. On a table this is the
    same count as :func:`term_hour_counts`.
    """
    pairs = (tracked_valid_posts(posts, terms)
             .withWatermark("created_at", lateness)
             .select("post_id", "created_at", F.explode("matched_terms").alias("term"))
             .dropDuplicates(["post_id", "term", "created_at"]))
    counts = pairs.groupBy("term", F.window("created_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_posts"))
    return counts.select("term", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "n_posts")


def window_counts(events: DataFrame, window: str = WINDOW) -> DataFrame:
    """Indexed events per tumbling window of ``ts`` and exact message value."""
    counts = events.groupBy(F.window("ts", window).alias("w"), F.col("message").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "sentiment", "n")


def model_scored_posts(posts: DataFrame, model: PipelineModel, terms: list[str]) -> DataFrame:
    """Tracked posts with a text, scored by a saved text classifier."""
    tracked = K.keyword_filter(posts.where(F.col("text").isNotNull()), terms)
    return TR.predict_with(model, tracked, carry=("post_id", "ingested_at"))


def sentence_model_scored(posts: DataFrame, model: PipelineModel, terms: list[str]) -> DataFrame:
    """``post_id, key, value``: each tracked post's longest sentence, classed
    0 to 4 by a saved sentence model, the class named as in the lexicon path."""
    chosen = S.with_longest_sentence(tracked_valid_posts(posts, terms), None)
    scored = model.transform(chosen.select("post_id", F.col("sentence").alias("text")))
    return scored.select("post_id", F.col("text").alias("key"),
                         sentiment_label(F.col("prediction").cast("int")).alias("value"))


# ---------------------------------------------------------------- jobs

def post_scoring_job(posts: DataFrame, lexicon: DataFrame, terms: list[str], output: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publish ``key, value`` records of tracked posts to Parquet files at ``output``."""
    return SK.start_file_stream(scored_posts(posts, lexicon, terms), output, checkpoint, trigger)


def topic_scoring_job(posts: DataFrame, lexicon: DataFrame, terms: list[str], servers: str, topic: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the same records to a Kafka topic (needs the Kafka connector)."""
    from moodlens.sources.sinks import topic_writer

    writer = topic_writer(scored_posts(posts, lexicon, terms), servers, topic)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or SK.ONE_SECOND)).start()


def index_job(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append tagged events of the result topic to a table partitioned by date."""
    return SK.start_file_stream(MS.index_events(messages), output, checkpoint, trigger, partition_by=("date",))


# ---------------------------------------------------------------- queries over a folder

def _terms(spark: SparkSession, folder: str) -> list[str]:
    return K.active_terms(read_table(spark, folder, "track_terms"))


def _run_file_stream(spark: SparkSession, name: str, frame: DataFrame, schema: str,
                     partition_by=()) -> DataFrame:
    base = fresh_location(spark, name)
    query = SK.start_file_stream(frame, f"{base}/out", f"{base}/checkpoint", SK.AVAILABLE_NOW,
                                 partition_by=partition_by)
    SK.run_until_done(query)
    return spark.read.schema(schema).parquet(f"{base}/out")


def _run_keyed_table(spark: SparkSession, name: str, frame: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge what has landed into a table keyed by ``post_id``, and return its rows."""
    base = fresh_location(spark, name)
    # An empty landing leaves an empty table.
    table = KeyedTable(spark, f"{base}/table", "post_id", merge)
    table.add(spark.createDataFrame([], frame.schema), -1)
    SK.run_until_done(table.start(frame, f"{base}/checkpoint", SK.AVAILABLE_NOW))
    table.compact()
    return table.read()


def post_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every posts row, read as a stream of landed files and written out
    unchanged: the source the scoring jobs read, end to end."""
    from moodlens.sources.tables import POSTS_SCHEMA

    return _run_file_stream(spark, "post-stream-source", read_stream(spark, folder, "posts"), POSTS_SCHEMA)


def micro_batch_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Post scoring on one-second processing-time micro-batches, run until
    every landed file is processed, then stopped; returns what it published.

    A batch of few files is read by few tasks, so its posts are dealt out to
    all cores before they are scored."""
    base = fresh_location(spark, "micro-batch-stream")
    posts = read_stream(spark, folder, "posts", max_files_per_trigger=files_per_batch).select("post_id", "ingested_at", "text")
    frame = scored_posts(posts.repartition(spark.sparkContext.defaultParallelism), read_table(spark, folder, "lexicon"), _terms(spark, folder))
    query = SK.start_file_stream(frame, f"{base}/out", f"{base}/checkpoint", SK.ONE_SECOND)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(SCORED_SCHEMA).parquet(f"{base}/out")


def post_stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked posts of the folder, streamed, scored and published once each."""
    frame = scored_posts(read_stream(spark, folder, "posts"), read_table(spark, folder, "lexicon"),
                         _terms(spark, folder))
    return _run_file_stream(spark, "post-stream-scoring", frame, SCORED_SCHEMA)


def stream_dedup_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """One scored row per tracked post: its earliest kept delivery."""
    frame = scored_posts(read_stream(spark, folder, "posts"), read_table(spark, folder, "lexicon"), _terms(spark, folder))
    return _run_keyed_table(spark, "stream-dedup-scoring", frame, earliest_scored)


def post_sentiment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One current sentiment row per tracked post, merged from what each micro-batch found."""
    scored = scored_posts(read_stream(spark, folder, "posts"), read_table(spark, folder, "lexicon"),
                          _terms(spark, folder))
    return _run_keyed_table(spark, "post-sentiment-upsert", delivery_history(scored), merged_history)


def first_classes(deliveries: DataFrame) -> DataFrame:
    """Per post: the author, time and class of its earliest delivery."""
    first = deliveries.groupBy("post_id").agg(F.min(F.struct("ingested_at", "user_id", "created_at", "sentiment_class")).alias("d"))
    return first.select("post_id", "d.*")


def author_sessions(spark: SparkSession, folder: str, gap: dt.timedelta = SE.GAP) -> DataFrame:
    """Each author's bursts of posts, with the mood at their start and end.

    Posts are scored on the stream and merged into a table keyed by post, so
    a late post still joins or extends the sessions that it belongs to.
    """
    posts = S.delivery_classes(read_stream(spark, folder, "posts"), read_table(spark, folder, "lexicon"), ["user_id", "created_at"])
    scored = _run_keyed_table(spark, "author-sessions", posts, first_classes).where("sentiment_class is not null")
    return SE.author_sessions(scored.withColumn("sentiment", sentiment_label("sentiment_class")), gap)


def stream_reply_join(spark: SparkSession, folder: str, wait_hours: int = RP.WAIT_HOURS, lateness_hours: int = RP.LATENESS_HOURS) -> DataFrame:
    """Tracked posts with the answers of other authors, and those left unanswered, matched on the stream."""
    return RP.match_replies(spark, read_stream(spark, folder, "posts"), _terms(spark, folder), fresh_location(spark, "reply-join"),
                            wait_hours, lateness_hours)


def _index(spark: SparkSession, folder: str) -> str:
    base = fresh_location(spark, "message-index")
    SK.run_until_done(index_job(read_stream(spark, folder, "sentiment_messages"), f"{base}/events",
                                f"{base}/checkpoint", SK.AVAILABLE_NOW))
    return f"{base}/events"


def message_indexing(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged events of the result topic, streamed into a date-partitioned table."""
    return spark.read.schema(INDEX_SCHEMA).parquet(_index(spark, folder))


def sentiment_over_time(spark: SparkSession, folder: str, window: str = WINDOW) -> DataFrame:
    """Hourly counts per label over the indexed events, streamed from the index
    table in complete mode."""
    events = spark.readStream.schema(INDEX_SCHEMA).parquet(_index(spark, folder))
    base = fresh_location(spark, "sentiment-over-time")
    SK.run_until_done(SK.start_complete_table(window_counts(events, window), f"{base}/table",
                                              f"{base}/checkpoint", SK.AVAILABLE_NOW))
    return spark.read.parquet(f"{base}/table")


def closed_window_counts(spark: SparkSession, messages: DataFrame, window: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    """Hourly label counts of a stream of result records, in append mode: a
    window is published once the watermark passes its end, and records whose
    window has been published by then are dropped."""
    events = MS.index_events(messages).withWatermark("ts", lateness)
    return _run_file_stream(spark, "closed-window-counts", window_counts(events, window),
                            "window_start timestamp, window_end timestamp, sentiment string, n bigint")


def term_stream_counts(spark: SparkSession, folder: str, window: str = WINDOW) -> DataFrame:
    """Hourly distinct posts per tracked term, counted from a table of mentions that each micro-batch is merged into."""
    mentions = term_mentions(read_stream(spark, folder, "posts"), _terms(spark, folder))
    return mentions_per_window(_run_keyed_table(spark, "term-stream-counts", mentions, distinct_mentions), window)


def term_window_counts(spark: SparkSession, folder: str, window: str = WINDOW,
                       lateness: str = LATENESS) -> DataFrame:
    """Hourly distinct posts per tracked term, streamed in append mode with
    bounded state: only windows the watermark has closed are published."""
    frame = closed_term_window_counts(read_stream(spark, folder, "posts"), _terms(spark, folder), window, lateness)
    return _run_file_stream(spark, "term-window-counts", frame,
                            "term string, window_start timestamp, window_end timestamp, n_posts bigint")


def model_stream_scoring(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Tracked posts scored on the stream by the saved three-class text model."""
    model = TR.report_model(spark, folder, model_path)
    frame = model_scored_posts(read_stream(spark, folder, "posts"), model, _terms(spark, folder))
    return _run_file_stream(spark, "model-stream-scoring", frame,
                            "post_id bigint, ingested_at timestamp, prediction double, predicted_label string")


def learned_sentence_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked posts scored on the stream by the saved five-class sentence model."""
    path = fresh_location(spark, "sentence-model")
    TR.sentence_model_training(spark, folder, model_path=path)
    model = C.load_model(path)
    frame = sentence_model_scored(read_stream(spark, folder, "posts"), model, _terms(spark, folder))
    return _run_file_stream(spark, "learned-sentence-scoring", frame, "post_id bigint, key string, value string")
