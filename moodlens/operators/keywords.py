"""Tracked-term matching on post texts."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions import text as T

# Up to this many terms, a substring test screens texts before tokenizing.
MAX_SCREEN_TERMS = 64


def active_terms(track_terms: DataFrame) -> list[str]:
    """Lower-cased, distinct terms of the active rows, sorted. People keep this list by hand."""
    active = (track_terms.where(F.col("active"))
              .select(T.simple_lower("term").alias("term")).distinct())
    return sorted(r.term for r in active.collect() if r.term is not None)


def matched_terms(text: Column | str, terms: list[str]) -> Column:
    """Distinct tracked terms that equal a token of the text, ascending."""
    if not terms:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_intersect(T.tokens(text), F.from_json(F.lit(json.dumps(terms)), "array<string>")))


def may_mention(text: Column | str, terms: list[str]) -> Column:
    """True when the lower-cased text contains some term as a substring.

    A token equal to a term is such a substring, so this never rejects a
    match; it lets most texts skip tokenization, which costs a regular
    expression pass over the whole text.
    """
    low = T.simple_lower(text)
    test = F.lit(False)
    for t in terms:
        test = test | low.contains(F.lit(t))
    return F.coalesce(test, F.lit(False))


def keyword_filter(posts: DataFrame, terms: list[str], text_col: str = "text") -> DataFrame:
    """Rows whose text has a token equal to a term, with ``matched_terms``.

    Every input row is judged alone (copies kept), so this runs unchanged on
    a stream. With no term at all, every row with a token passes, as a feed
    that tracks nothing would deliver everything.
    """
    if not terms:
        return (posts.withColumn("matched_terms", matched_terms(text_col, terms))
                .where(F.size(T.tokens(text_col)) > 0))
    if len(terms) <= MAX_SCREEN_TERMS:
        posts = posts.where(may_mention(text_col, terms))
    out = posts.withColumn("matched_terms", matched_terms(text_col, terms))
    return out.where(F.size("matched_terms") > 0)
