"""Sentiment classes and label names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label name of each class 0 to 4, as the five-class scale is named by the
# application this library replaces; the two negative names are kept as
# they were written there (class 0, very negative, is WEAK_NEGATIVE).
CLASS_LABELS = ("WEAK_NEGATIVE", "STRONG_NEGATIVE", "NEUTRAL", "WEAK_POSITIVE", "STRONG_POSITIVE")
# Name for a class outside 0 to 4, or a missing one.
UNKNOWN_LABEL = "NO_IDEA"
# Declared label names that no class maps to.
UNUSED_LABELS = ("POSITIVE", "NEGATIVE")
# Every label name a scorer can emit.
KNOWN_LABELS = CLASS_LABELS + (UNKNOWN_LABEL,)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_label(sentiment_class: Column | str, scheme: str = "classic") -> Column:
    """Map a class 0 to 4 to its label name; anything else, null included, to NO_IDEA.

    ``scheme="ordinal"`` swaps the two negative names so that class 0 reads
    STRONG_NEGATIVE.
    """
    names = list(CLASS_LABELS)
    if scheme == "ordinal":
        names[0], names[1] = names[1], names[0]
    elif scheme != "classic":
        raise ValueError(f"unknown label scheme {scheme!r}")
    c = _col(sentiment_class)
    expr = F.when(c == 0, F.lit(names[0]))
    for i in range(1, 5):
        expr = expr.when(c == i, F.lit(names[i]))
    return expr.otherwise(F.lit(UNKNOWN_LABEL))


def score_class(score: Column | str) -> Column:
    """Five-class bucket of an integer lexicon score.

    <= -4 is 0, -3 to -1 is 1, 0 is 2, 1 to 3 is 3, >= 4 is 4.
    """
    s = _col(score)
    return (F.when(s <= -4, 0).when(s < 0, 1).when(s == 0, 2).when(s < 4, 3)
            .otherwise(4).cast("int"))
