"""Mixes sources to target weights by iterative proportional fitting.

Tokens are summed for each combination of source, language and topic. The sums
are then scaled, one dimension after the other and again and again, until the
weights add up to the target share of every source, every language and every
topic. No combination gets more weight than its documents can fill when each is
drawn once, so the sample itself has the target shares. All of it is done by
DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.tables import sized
from moodlens.session import saved

DIMENSIONS = ("source", "lang", "topic")
#: Targets are the natural shares to this power: below 1, small groups gain and large ones lose.
FLATTEN = 0.7
#: Share of all tokens that the sample holds, if every group has enough of them.
KEEP = 0.8
#: Rounds between looks at the fit, how many looks at most, and the error in any share that is good enough.
ROUNDS, LOOKS, TOLERANCE = 5, 20, 1e-4
#: A look that leaves more than this part of the error before it is the last: the targets can't be met.
STALLED = 0.99
#: How close a sample that has to be smaller comes to the largest one possible.
PRECISION = 0.01
#: Combinations up to which one task fits them all, without a shuffle for each step.
ONE_TASK = 10_000
#: What a text is about, by the first pattern that it holds.
TOPICS = {
    "licence": r"(?i)\b(licen[cs]ed?|copyright)\b",
    "contact": r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z]",
    "credential": r"(?i)(password|api_?key|secret)\s*[:=]",
    "table": r" \| [^|\n]* \| ",
}


def topic(text: str | Column, topics: dict[str, str] = TOPICS) -> Column:
    """Name of the first pattern that a text holds, or ``prose``."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*(F.when(F.regexp_like(text, F.lit(x)), F.lit(name)) for name, x in topics.items()), F.lit("prose"))


def described(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__source``, ``__lang``, ``__topic``, ``__tokens`` (words) and ``__draw``, a number from 0 to 1 by id and text.

    Null sources and languages form groups of their own, named ``unknown``.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({
        "__source": F.coalesce("source", F.lit("unknown")), "__lang": F.coalesce("lang", F.lit("unknown")), "__topic": topic(text),
        "__tokens": F.regexp_count(text, F.lit(r"\S+")).cast("long"),
        "__draw": F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)})


def scaled(cells: DataFrame, budget: float | None) -> tuple[DataFrame, float]:
    """``cells`` with ``weight``, scaled to the targets, and the largest error left in any share.

    No cell weighs more than its tokens' part of ``budget``, the tokens of the
    sample; the other cells of its groups make up for it. Without a budget
    there is no such bound.
    """
    def total(column: Column, by: str) -> Column:
        return F.sum(column).over(Window.partitionBy(by))

    bound = F.col("tokens") / F.lit(budget) if budget else F.lit(math.inf)
    free, full, last = F.col("free"), F.col("free") >= bound, math.inf
    # ``free`` is the weight before the bound, so a full cell can become less than full again.
    cells = cells.withColumn("free", F.col("share"))
    for _ in range(LOOKS):
        if cells.count() <= ONE_TASK:
            cells = cells.coalesce(1)
        for name in DIMENSIONS * ROUNDS:
            target = F.col(f"target_{name}")
            taken, rest = total(F.when(full, bound).otherwise(0.0), name), total(F.when(full, 0.0).otherwise(free), name)
            more = F.greatest(F.lit(1.0), F.coalesce(F.try_divide(target - taken, rest), F.lit(1.0)))
            cells = cells.withColumn("free", free * F.when(taken + rest > target, target / (taken + rest)).otherwise(more))
        cells = saved(cells.withColumn("weight", F.least(free, bound)), "mixture")
        errors = [F.max(F.abs(F.col(f"sum_{x}") - F.col(f"target_{x}"))) for x in DIMENSIONS]
        worst = cells.select("*", *(total(F.col("weight"), x).alias(f"sum_{x}") for x in DIMENSIONS)).agg(F.greatest(*errors)).first()[0] or 0.0
        if worst < TOLERANCE or worst > STALLED * last:
            break
        last = worst
    return cells, worst


def rake(cells: DataFrame, keep: float = KEEP, flatten: float = FLATTEN) -> DataFrame:
    """``cells`` (the dimensions and ``tokens``) with ``weight`` and ``probability``.

    The weights are shares that sum to the targets in every dimension, and the
    expected sample has just these shares. It holds ``keep`` of all tokens, or
    less if some group has too few for its target: no document is drawn twice,
    so the scarcest group limits the sample.
    """
    tokens = 0
    for name in DIMENSIONS:
        groups = cells.groupBy(name).agg(F.sum("tokens").alias("held")).withColumn("size", F.pow("held", F.lit(flatten)))
        total, tokens, scarcest = groups.agg(F.sum("size"), F.sum("held"), F.min(F.col("held") / F.col("size"))).first()
        if not tokens:
            return cells.withColumns({"weight": F.lit(0.0), "probability": F.lit(0.0)})
        keep = min(keep, scarcest * total / tokens)
        cells = cells.join(groups.select(name, (F.col("size") / total).alias(f"target_{name}")), name)
    cells, budget = saved(cells.withColumn("share", F.col("tokens") / F.lit(tokens)), "mixture"), keep * tokens
    found, error = scaled(cells, budget)
    if error >= TOLERANCE:
        # Each group has enough, but not all of them at once; or the targets contradict each other at any size.
        free, least = scaled(cells, None)
        if error >= least + TOLERANCE:
            high, budget, found = budget, 1 / free.agg(F.max(F.col("weight") / F.col("tokens"))).first()[0], free
            while high > budget * (1 + PRECISION):
                middle = (budget + high) / 2
                tried, error = scaled(cells, middle)
                if error < least + TOLERANCE:
                    budget, found = middle, tried
                else:
                    high = middle
    return found.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * budget / F.col("tokens")))


def mixture(docs: DataFrame, keep: float = KEEP) -> DataFrame:
    """Every document of ``docs`` with its weight, probability and whether it was ``sampled``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``. Texts without
    words have no tokens to weigh and are always kept. Rows that repeat an id
    and a text are drawn together. Adds ``__weight``, ``__probability`` and
    ``__sampled`` to the columns of :func:`described`.
    """
    return drawn(saved(described(docs), "mixture-rows"), keep)


def drawn(rows: DataFrame, keep: float = KEEP) -> DataFrame:
    """:func:`mixture` for documents that are already :func:`described`; other columns, texts included, may be missing.

    ``rows`` is read twice, so it should be a saved table.
    """
    keys = [F.col(f"__{x}").alias(x) for x in DIMENSIONS]
    cells = saved(rows.groupBy(*keys).agg(F.sum("__tokens").alias("tokens")).where("tokens > 0"), "mixture-cells")
    cells = saved(rake(cells, keep), "mixture")
    weights = cells.select(*(F.col(x).alias(f"__{x}") for x in DIMENSIONS), F.col("weight").alias("__weight"),
                           F.col("probability").alias("__probability"))
    rows = rows.join(sized(weights), [f"__{x}" for x in DIMENSIONS], "left")
    chance = F.when(F.col("__tokens") > 0, F.col("__probability")).otherwise(1.0)
    return rows.withColumn("__probability", chance).withColumn("__sampled", F.col("__draw") < F.col("__probability"))
