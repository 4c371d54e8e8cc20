"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting runs as a Spark job whose result has one number for each language and
hash bucket. The matrix of log probabilities built from it goes to the workers,
which score whole texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.hashing import PIECE

#: Lengths of the character runs that are counted, and hash buckets for them.
ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
#: Numbers that the broadcast matrix may hold (64 MB); many languages get fewer buckets each.
MATRIX_CELLS = 1 << 23
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    #: Log probability of each bucket (rows) in each language (columns).
    buckets: np.ndarray
    #: Log share of the documents of each language.
    priors: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the character n-grams of a text, piece by piece.

    Letters are lower-cased, and each run of other characters counts as one
    space. A text without letters gives nothing.
    """
    for at in range(0, len(text), PIECE):
        points = np.frombuffer(text[at:at + PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[points]
        if not letter.any():
            continue
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        points = np.concatenate(([32], np.where(letter, points, 32)[keep], [32])).astype(np.uint32)
        h, found = np.zeros(len(points), np.uint32), []
        for n in range(1, max(ORDERS) + 1):
            h = h[:len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1:]
            if n in ORDERS:
                found.append((h * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
        yield np.concatenate(found)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bucket counts by language of one partition; at most 256 languages are held at a time."""
    held: dict[str, np.ndarray] = {}

    def totals() -> Iterator[pd.DataFrame]:
        for lang, counts in held.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})
        held.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if lang not in held and len(held) == 256:
                yield from totals()
            counts = held.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for found in ngram_buckets(text):
                counts += np.bincount(found, minlength=BUCKETS)
    yield from totals()


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row of ``docs`` that has a text and a language.

    Without such a row, the model knows no language and finds every text undetermined.
    """
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    shares = known.groupBy("lang").count().orderBy("lang").toPandas()
    if shares.empty:
        return LanguageModel([], np.zeros((1, 0)), np.zeros(0))
    width = BUCKETS
    while width * len(shares) > MATRIX_CELLS and width > 1:
        width //= 2
    counts = (known.mapInPandas(_count, "lang string, bucket long, n long")
              .groupBy("lang", (F.col("bucket") % width).alias("bucket")).agg(F.sum("n").alias("n")).toPandas())
    matrix = np.ones((width, len(shares)), np.float64)
    matrix[counts["bucket"], np.searchsorted(shares["lang"].to_numpy(str), counts["lang"].to_numpy(str))] += counts["n"]
    return LanguageModel(list(shares["lang"]), np.log(matrix / matrix.sum(0)),
                         np.log(shares["count"] / shares["count"].sum()).to_numpy())


def classify(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The likeliest language and its posterior probability."""
    total, seen = model.priors.copy(), False
    for found in ngram_buckets(text or "") if model.languages else ():
        seen = True
        counts = np.bincount(found & np.uint32(len(model.buckets) - 1))
        used = np.flatnonzero(counts)
        total += counts[used] @ model.buckets[used]
    if not seen:
        return UNDETERMINED, 0.0
    best = int(total.argmax())
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def predict(docs: DataFrame, model: LanguageModel, text: str | Column = "text") -> Column:
    """A column with ``lang`` and ``score`` for each text.

    Null texts, empty texts and texts without a letter are ``und`` with score 0, and so is every text if the model knows no language.
    Equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([classify(shared.value, x) for x in batch], columns=["lang", "score"])

    return scored(text)
