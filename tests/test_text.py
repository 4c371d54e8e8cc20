"""Text columns: validation, sentence splitting, tokens, lengths, labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodlens.functions import labels as L
from moodlens.functions import text as T


def _one(spark, column, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(column.alias("r")).first().r


@pytest.mark.parametrize("text, error", [
    (None, T.EMPTY_ERROR),
    ("", T.EMPTY_ERROR),
    ("   ", T.NO_SENTENCE_ERROR),
    ("\t\n　 ", T.NO_SENTENCE_ERROR),
    ("ok", None),
    (" x ", None),
])
def test_text_error(spark, text, error):
    assert _one(spark, T.text_error("t"), text) == error


@pytest.mark.parametrize("text, expected", [
    ("One. Two! Three? Four", ["One.", "Two!", "Three?", "Four"]),
    ("  lead and trail.   ", ["lead and trail."]),
    ("no break.here. next", ["no break.here.", "next"]),
    ("multi\nline. text", ["multi\nline.", "text"]),
    ("ends with dots...  then", ["ends with dots...", "then"]),
    ("wide　space.　after", ["wide　space.", "after"]),
    ("emoji \U0001F600 here. ok", ["emoji \U0001F600 here.", "ok"]),
    ("   ", []),
    ("", []),
])
def test_sentences(spark, text, expected):
    assert _one(spark, T.sentences("t"), text) == expected


def test_sentences_of_null_is_null(spark):
    assert _one(spark, T.sentences("t"), None) is None


@pytest.mark.parametrize("text, expected", [
    ("Great flight, LOVED it!", ["great", "flight", "loved", "it"]),
    ("Skyrail's crew can't 100 times", ["skyrail's", "crew", "can't", "100", "times"]),
    ("ΟΔΟΣ İstanbul", ["οδοσ", "istanbul"]),
    ("--- !!!", []),
    ("it''s", ["it", "s"]),
])
def test_tokens(spark, text, expected):
    assert _one(spark, T.tokens("t"), text) == expected


@pytest.mark.parametrize("text, n", [("abc", 3), ("\U0001F600", 2), ("é", 1), ("", 0)])
def test_utf16_length(spark, text, n):
    assert _one(spark, T.utf16_length("t"), text) == n


def test_longest_keeps_first_on_tie_and_counts_utf16(spark):
    df = spark.createDataFrame([(["ab", "cd", "e"],), (["a", "\U0001F600"],), ([],)], "s array<string>")
    got = [r.r for r in df.select(T.longest("s").alias("r")).collect()]
    assert got == ["ab", "\U0001F600", None]


@pytest.mark.parametrize("score, cls", [(-9, 0), (-4, 0), (-3, 1), (-1, 1), (0, 2), (1, 3), (3, 3), (4, 4), (12, 4)])
def test_score_class(spark, score, cls):
    assert _one(spark, L.score_class("t"), score, "t int") == cls


def test_sentiment_label_names(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (4,), (5,), (-1,), (None,)], "c int")
    got = [r.l for r in df.select(L.sentiment_label("c").alias("l")).collect()]
    assert got == ["WEAK_NEGATIVE", "STRONG_NEGATIVE", "NEUTRAL", "WEAK_POSITIVE", "STRONG_POSITIVE",
                   "NO_IDEA", "NO_IDEA", "NO_IDEA"]
    ordinal = [r.l for r in df.select(L.sentiment_label("c", "ordinal").alias("l")).collect()]
    assert ordinal[:2] == ["STRONG_NEGATIVE", "WEAK_NEGATIVE"]


def test_simple_lower_keeps_length(spark):
    df = spark.createDataFrame([("ΣΑΣ İİ ABC",)], "t string")
    r = df.select(T.simple_lower("t").alias("l"), F.length("t").alias("n")).first()
    assert r.l == "σασ ii abc" and len(r.l) == r.n
