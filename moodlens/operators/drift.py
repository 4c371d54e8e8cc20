"""How far the words of new texts stray from those that a classifier learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.time import utc_date
from moodlens.operators import features as FT
from moodlens.session import saved


def _words(rows: DataFrame) -> DataFrame:
    """``rows`` with ``words``: what the classifiers read of ``text``, without empty words."""
    found = FT.remove_stop_words(FT.tokenize(rows.where("text is not null")))
    return found.withColumn("words", F.filter("filtered", lambda w: w != ""))


def word_drift(posts: DataFrame, training: DataFrame) -> DataFrame:
    """Per UTC date of ``created_at``: ``n_posts, n_words, unseen_share, divergence``.

    ``posts`` has one row per post, and ``training`` the rows that the model
    learned from; rows without a text are left out. ``unseen_share`` is the
    part of the day's words that training never had. ``divergence`` is the
    Jensen-Shannon divergence (base 2) of the word frequencies: 0 when they
    are equal, 1 when no word is shared, null when either side has no words.
    """
    # explode() would let Spark test for words before it drops null texts, which the tokenizer can't take.
    known = _words(training).select(F.explode_outer("words").alias("word")).where("word is not null")
    learned = saved(known.groupBy("word").agg(F.count(F.lit(1)).alias("k")), "training-words")
    total = learned.agg(F.sum("k")).first()[0]
    # The null in front of its words counts the post itself.
    marked = F.explode_outer(F.concat(F.array(F.lit(None).cast("string")), F.col("words"))).alias("word")
    counts = saved(_words(posts).select(utc_date("created_at").alias("date"), marked).groupBy("date", "word").agg(F.count(F.lit(1)).alias("n")), "daily-words")
    days = counts.groupBy("date").agg(F.sum(F.when(F.col("word").isNull(), F.col("n")).otherwise(0)).alias("n_posts"),
                                      F.sum(F.when(F.col("word").isNotNull(), F.col("n")).otherwise(0)).alias("n_words"))
    p, q = F.col("n") / F.col("n_words"), F.coalesce("k", F.lit(0)) / F.lit(total).cast("double")
    middle = (p + q) / 2
    # Training words that the day lacks add their frequency, which is 1 less that of the shared ones.
    part = p * F.log2(p / middle) + F.when(q > 0, q * F.log2(q / middle) - q).otherwise(0)
    sums = (counts.where("word is not null").join(learned, "word", "left").join(days.select("date", "n_words"), "date").groupBy("date")
            .agg(F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(0)).alias("unseen"), F.sum(part).alias("parts")))
    divergence = F.least(F.greatest((F.col("parts") + 1) / 2, F.lit(0.0)), F.lit(1.0)) if total else F.lit(None).cast("double")
    return days.join(sums, "date", "left").select("date", "n_posts", "n_words", (F.col("unseen") / F.col("n_words")).alias("unseen_share"),
                                                  F.when(F.col("parts").isNotNull(), divergence).alias("divergence"))
