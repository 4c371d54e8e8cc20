"""Text features for the classifiers: words, stop-word removal, hashed term
counts, label indices and a repeatable train/test split.

Word features use MLlib's transformers, which run in the JVM and learn
nothing, so they can be computed once and reused by every fit of a search.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets of the term-count features: 2^18.
NUM_FEATURES = 1 << 18


def tokenizer(text_col: str = "text", out_col: str = "words") -> Tokenizer:
    """Lower-case, then split at single white-space characters; punctuation stays."""
    return Tokenizer(inputCol=text_col, outputCol=out_col)


def stop_words_remover(in_col: str = "words", out_col: str = "filtered") -> StopWordsRemover:
    """Drop the default English stop words, compared case-insensitively."""
    return StopWordsRemover(inputCol=in_col, outputCol=out_col)


def hashing_tf(in_col: str = "filtered", out_col: str = "features",
               num_features: int = NUM_FEATURES) -> HashingTF:
    """Raw term counts in ``num_features`` MurmurHash3 buckets, no IDF."""
    return HashingTF(inputCol=in_col, outputCol=out_col, numFeatures=num_features)


def tokenize(df: DataFrame, text_col: str = "text") -> DataFrame:
    return tokenizer(text_col).transform(df)


def remove_stop_words(df: DataFrame) -> DataFrame:
    return stop_words_remover().transform(df)


def featurize(df: DataFrame, text_col: str = "text", num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``words``, ``filtered`` and ``features`` to rows with non-null text."""
    words = tokenizer(text_col).transform(df)
    return hashing_tf(num_features=num_features).transform(stop_words_remover().transform(words))


def term_counts_long(df: DataFrame, key: str, vector_col: str = "features") -> DataFrame:
    """Sparse term-count vectors in long form: ``key, bucket, tf`` per non-empty bucket.

    The vector's own fields hold its indices and values as arrays.
    """
    parsed = df.select(key, F.unwrap_udt(vector_col).alias("v"))
    return (parsed.select(key, F.explode(F.arrays_zip(F.col("v.indices").alias("bucket"),
                                                      F.col("v.values").alias("tf"))).alias("e"))
            .select(key, F.col("e.bucket").alias("bucket"), F.col("e.tf").alias("tf")))


def index_labels(df: DataFrame, label_col: str = "airline_sentiment") -> DataFrame:
    """``label_col, label, n``: the most frequent label is 0.0, ties by label ascending.

    This is the order MLlib's StringIndexer uses; the window runs over the
    distinct labels only.
    """
    counts = (df.where(F.col(label_col).isNotNull()).groupBy(label_col)
              .agg(F.count(F.lit(1)).alias("n")))
    order = Window.orderBy(F.col("n").desc(), F.col(label_col).asc())
    return counts.select(label_col, (F.row_number().over(order) - 1).cast("double").alias("label"), "n")


def split_bucket(key_col: str, salt: str, buckets: int) -> F.Column:
    """A bucket in [0, buckets) that depends on the key value alone.

    A hash of the key rather than a random draw keeps the split identical on
    every run and independent of partitioning, and puts copies of a row on
    the same side. The key is hashed as text, so a table read from CSV (all
    strings) and the same table read from Parquet split alike.
    """
    key = F.col(key_col).cast("string")
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(buckets)).cast("int")


def with_split(df: DataFrame, key_col: str = "post_id", train_share: float = 0.8,
               seed: int = 42) -> DataFrame:
    """Add ``side``: 'train' for about ``train_share`` of the keys, else 'test'."""
    cut = int(round(train_share * 10_000))
    return df.withColumn("side", F.when(split_bucket(key_col, f"split:{seed}", 10_000) < cut,
                                        F.lit("train")).otherwise(F.lit("test")))


def with_folds(df: DataFrame, key_col: str = "post_id", num_folds: int = 3, seed: int = 7) -> DataFrame:
    """Add ``fold`` in [0, num_folds), by key hash: all rows of a key in one fold."""
    return df.withColumn("fold", split_bucket(key_col, f"fold:{seed}", num_folds))
