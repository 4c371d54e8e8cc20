"""Batch jobs over the labelled training posts: cleaning, word features,
label indices, the split, and label mixes per carrier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.operators import features as FT
from moodlens.operators import topics as TP
from moodlens.session import fresh_location, saved
from moodlens.sources.tables import read_table

LABEL_COL = "airline_sentiment"

# The same results in plain SQL over the ``airline_posts`` table, for checks
# against an independent engine.
LABEL_MIX_PER_CARRIER_SQL = """
WITH rows AS (SELECT DISTINCT * FROM airline_posts WHERE airline_sentiment IS NOT NULL),
per AS (SELECT carrier, airline_sentiment, count(*) AS n FROM rows GROUP BY carrier, airline_sentiment)
SELECT carrier, airline_sentiment, n, n / sum(n) OVER (PARTITION BY carrier) AS share FROM per
"""

NEGATIVE_REASON_MIX_PER_CARRIER_SQL = """
WITH rows AS (SELECT DISTINCT * FROM airline_posts WHERE airline_sentiment = 'negative'),
per AS (SELECT carrier, negative_reason, count(*) AS n FROM rows GROUP BY carrier, negative_reason)
SELECT carrier, negative_reason, n, n / sum(n) OVER (PARTITION BY carrier) AS share FROM per
"""

LABEL_INDEX_SQL = """
WITH per AS (SELECT airline_sentiment, count(*) AS n FROM airline_posts
             WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL GROUP BY airline_sentiment)
SELECT airline_sentiment,
       CAST(row_number() OVER (ORDER BY n DESC, airline_sentiment COLLATE "C" ASC) - 1 AS DOUBLE) AS label, n
FROM per
"""

ROWS_WITH_TEXT_SQL = "SELECT * FROM airline_posts WHERE text IS NOT NULL"


def labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a text and a label, copies kept: the classifier's input."""
    return (read_table(spark, folder, "airline_posts")
            .where(F.col("text").isNotNull() & F.col(LABEL_COL).isNotNull()))


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled post with a non-null text, all columns, copies kept."""
    return read_table(spark, folder, "airline_posts").where(F.col("text").isNotNull())


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """``post_id, words`` for every row with a text."""
    return FT.tokenize(filter_not_null(spark, folder)).select("post_id", "words")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """``post_id, filtered``: the words without default English stop words."""
    return FT.remove_stop_words(FT.tokenize(filter_not_null(spark, folder))).select("post_id", "filtered")


def complaint_topics(spark: SparkSession, folder: str, topics: int = TP.TOPICS, table_path: str | None = None) -> DataFrame:
    """Themes of the negative posts: ``topic, words, n_posts, share``.

    Copies of a post count once. The theme of every post is written to
    ``table_path`` (``post_id, carrier, negative_reason, topic, weight``), under
    the checkpoint root unless given. Topic -1 holds posts without a frequent word.
    """
    negative = read_table(spark, folder, "airline_posts").where(F.col(LABEL_COL) == "negative").dropDuplicates(["post_id"])
    posts = saved(TP.topic_words(negative.select("post_id", "carrier", "negative_reason", "text")), "complaint-words")
    model = TP.fit_topics(posts, topics)
    table_path = table_path or fresh_location(spark, "complaint-topics")
    TP.assign_topics(posts, model).select("post_id", "carrier", "negative_reason", "topic", "weight").write.parquet(table_path)
    return TP.topic_summary(spark.read.parquet(table_path), model)


def hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    """``post_id, bucket, tf``: hashed term counts in long form, one row per non-empty bucket.

    The input is numbered first so that copies of a row keep separate
    buckets, then the vectors are flattened by the JVM.
    """
    rows = filter_not_null(spark, folder).select("post_id", "text").withColumn(
        "_row", F.monotonically_increasing_id())
    feats = FT.featurize(rows)
    return FT.term_counts_long(feats.select(F.struct("_row", "post_id").alias("k"), "features"), "k").select(
        F.col("k.post_id").alias("post_id"), "bucket", "tf")


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``airline_sentiment, label, n``: most frequent label first."""
    return FT.index_labels(labelled_rows(spark, folder), LABEL_COL)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """``post_id, side`` for every labelled row, 'train' for about 80% of the posts."""
    return FT.with_split(labelled_rows(spark, folder)).select("post_id", "side")


def term_frequency_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per label and filtered word: occurrences ``n`` and containing rows ``n_docs``.

    Each row gives one entry for every word and one for every distinct word,
    and one aggregation by (label, word), combined map-side, sums both. The
    work grows with the length of a text, and no shuffle carries single occurrences.
    """
    rows = labelled_rows(spark, folder).select(LABEL_COL, "text")
    filtered = FT.remove_stop_words(FT.tokenize(rows))
    words = F.filter("filtered", lambda w: w != F.lit(""))

    def entries(words: Column, n: int, n_docs: int) -> Column:
        return F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(n).alias("n"), F.lit(n_docs).alias("n_docs")))

    per_row = F.concat(entries(words, 1, 0), entries(F.array_distinct(words), 0, 1))
    pairs = filtered.select(LABEL_COL, F.explode(per_row).alias("p")).select(LABEL_COL, "p.*")
    return pairs.groupBy(LABEL_COL, "word").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def top_terms_by_label(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each label, ranked from 1.

    Ranking runs per label after counting, over distinct (label, word)
    pairs; the window keeps only the first ``k`` rows of each label.
    """
    freq = term_frequency_by_class(spark, folder)
    order = Window.partitionBy(LABEL_COL).orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = freq.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(LABEL_COL, "rank", "word", "n")


def carrier_sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and label: distinct rows and their share of the carrier's rows."""
    rows = read_table(spark, folder, "airline_posts").where(F.col(LABEL_COL).isNotNull())
    rows = rows.select("post_id", "carrier", LABEL_COL).distinct()
    per = rows.groupBy("carrier", LABEL_COL).agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("carrier")))


def negative_reason_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and stated reason: share among the carrier's distinct negative rows."""
    rows = (read_table(spark, folder, "airline_posts").where(F.col(LABEL_COL) == "negative")
            .select("post_id", "carrier", "negative_reason").distinct())
    per = rows.groupBy("carrier", "negative_reason").agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("carrier")))
