"""Lexicon scores as Columns.

A lexicon is a table ``(token string, weight int)`` with unique tokens. The
score of a token list is the sum of its tokens' weights, unknown tokens
weighing 0. Small lexicons become a map literal folded over the token array:
no join, no shuffle and no state, so the same Column scores tables and
streams. Lexicons too large for a literal are scored with a join instead
(see ``moodlens.operators.scoring``).
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lexicon turned into a map literal. Map lookup in Spark is a scan of
# the keys, so past a few thousand entries a broadcast join is cheaper.
MAX_MAP_ENTRIES = 4096


class LexiconTooLarge(ValueError):
    """The lexicon has more entries than a map literal should hold."""


def lexicon_map(lexicon: DataFrame, token_col: str = "token", weight_col: str = "weight",
                max_entries: int | None = MAX_MAP_ENTRIES) -> Column:
    """Collect a size-checked lexicon into a ``map<string,int>`` literal Column."""
    n = lexicon.count()
    if max_entries is not None and n > max_entries:
        raise LexiconTooLarge(f"lexicon has {n} entries, more than {max_entries}")
    rows = lexicon.select(F.col(token_col).alias("t"), F.col(weight_col).cast("int").alias("w")).collect()
    weights: dict[str, int] = {}
    for r in rows:
        if r.t is None or r.w is None:
            continue
        if r.t in weights:
            raise ValueError(f"lexicon token {r.t!r} appears twice")
        weights[r.t] = int(r.w)
    if not weights:
        return F.create_map().cast("map<string,int>")
    keys = F.array(*[F.lit(k) for k in weights])
    values = F.array(*[F.lit(v) for v in weights.values()]).cast("array<int>")
    return F.map_from_arrays(keys, values)


def language_maps(lexicon: DataFrame, max_entries: int | None = MAX_MAP_ENTRIES) -> Column:
    """A ``map<string,map<string,int>>`` literal: the words of each language with their weights.

    ``lexicon`` has ``lang``, ``token`` and ``weight``; rows equal in the first
    two are copies and count once.
    """
    entries = lexicon.where("lang is not null and token is not null").groupBy("lang", "token").agg(F.min("weight").cast("int").alias("weight"))
    rows = entries.limit((max_entries or 2**31 - 2) + 1).collect()
    if max_entries is not None and len(rows) > max_entries:
        raise LexiconTooLarge(f"lexicon has more than {max_entries} entries")
    by_lang: dict[str, dict[str, int]] = {}
    for r in rows:
        by_lang.setdefault(r["lang"], {})[r["token"]] = r["weight"]
    return F.from_json(F.lit(json.dumps(by_lang)), "map<string,map<string,int>>")


def lexicon_score(token_array: Column, weights: Column) -> Column:
    """Sum of the weights of every token occurrence; unknown tokens weigh 0."""
    return F.aggregate(token_array, F.lit(0),
                       lambda acc, t: acc + F.coalesce(F.try_element_at(weights, t), F.lit(0)))
