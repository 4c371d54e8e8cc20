"""Quality classifier: naive Bayes support vectors over hashed n-gram indicators.

Each n-gram indicator is scaled by the log ratio of its frequencies in good
and bad documents. A linear hinge-loss model of the scaled indicators is then
fitted by dual coordinate descent, and its margin is turned into a
probability on documents kept out of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.hashing import VISIBLE_BYTES, runs, word_edges, word_hashes
from moodlens.llm.tables import each_text

#: Hash buckets for the indicators.
BUCKETS = 1 << 18
#: Labelled documents that the model is fitted on at most.
FIT_ROWS = 12_000
#: How often the descent visits each of them, and the bound of the dual variables.
PASSES, BOUND = 10, 1.0

_U = np.uint64
#: Kinds of bytes in a word's shape: digit, upper case, lower case, non-ASCII; every other byte is its own kind.
_KINDS = np.array([1 if 48 <= b < 58 else 2 if 65 <= b < 91 else 3 if 97 <= b < 123 else 4 if b > 127 else b + 8
                   for b in range(256)], np.uint64)

#: Scratch space: the last place of each bucket in the text that is being read.
_LAST = np.empty(BUCKETS, np.int32)


class QualityModel(NamedTuple):
    #: Hinge-loss weight and class log-count ratio of each bucket.
    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    #: Slope and offset of the logistic curve from margin to probability.
    slope: float
    offset: float


def _shapes(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One code for each run of visible bytes: how it begins, ends and repeats, not which word it is."""
    starts, ends = (x[:len(words)] for x in word_edges(data, VISIBLE_BYTES))
    again = np.zeros(len(words), np.uint64)
    for back in (2, 1):
        again[back:][words[back:] == words[:-back]] = back
    return (_KINDS[data[starts]] | _KINDS[data[ends - 1]] << _U(12)
            | _KINDS[data[np.maximum(ends - 2, starts)]] << _U(24) | again << _U(36))


def indicators(text: str | None) -> np.ndarray:
    """Buckets of the n-grams that a text holds, each once: words, pairs of words, and runs of one to three word shapes."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = word_hashes(data.lower(), VISIBLE_BYTES)
    shapes = _shapes(np.frombuffer(data, np.uint8), words)
    grams = np.concatenate([words, runs(words, 2), *(runs(shapes, n) for n in (1, 2, 3))])
    buckets = (grams >> _U(64 - BUCKETS.bit_length() + 1)).astype(np.int32)
    places = np.arange(len(buckets), dtype=np.int32)
    _LAST[buckets] = places
    return buckets[_LAST[buckets] == places]


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss: weights by bucket, and the bias.

    Row ``i`` holds ``ratios`` at its buckets, scaled to length 1, and a constant 1.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    values = [ratios[x] / max(np.linalg.norm(ratios[x]), 1e-12) for x in rows]
    norms = np.array([v @ v + 1 for v in values])
    dual, order = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            x, v, y = rows[i], values[i], signs[i]
            new = min(max(dual[i] - (y * (weights[x] @ v + bias) - 1) / norms[i], 0.0), costs[i])
            if new != dual[i]:
                weights[x] += (new - dual[i]) * y * v
                bias += (new - dual[i]) * y
                dual[i] = new
    return weights, bias


def _margin(used: np.ndarray, weights: np.ndarray, ratios: np.ndarray, bias: float) -> float:
    scale = ratios[used]
    return float(weights[used] @ scale / max(np.linalg.norm(scale), 1e-12) + bias)


def fit_model(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on indicators and labels. Every fifth row sets the probabilities only.

    With labels of one class only, every text gets that class's smoothed share.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    kept = np.arange(len(rows)) % 5 == 4
    if len({*good[kept]}) < 2 or len({*good[~kept]}) < 2:
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0, float(np.log(share / (1 - share))))
    fit, labels = [x for x, k in zip(rows, kept) if not k], good[~kept]
    counts = [1 + np.bincount(np.concatenate([x for x, g in zip(fit, labels) if g == side]), minlength=BUCKETS)
              for side in (True, False)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    # Errors on the rarer class weigh more, so that both classes weigh the same in all.
    costs = BOUND * np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    weights, bias = fit_hinge(fit, np.where(labels, 1.0, -1.0), ratios, costs)
    margins = np.array([_margin(x, weights, ratios, bias) for x, k in zip(rows, kept) if k])
    slope, offset = 1.0, 0.0
    inputs = np.stack([margins, np.ones(len(margins))])
    for _ in range(50):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-(slope * margins + offset)))
        step = np.linalg.solve((inputs * (p * (1 - p))) @ inputs.T + 1e-2 * np.eye(2),
                               inputs @ (good[kept] - p) - 1e-2 * np.array([slope, offset]))
        slope, offset = slope + step[0], offset + step[1]
    return QualityModel(weights, ratios, bias, float(slope), float(offset))


def score(model: QualityModel, text: str | None) -> float:
    """Probability that a text is good."""
    value = model.slope * _margin(indicators(text), model.weights, model.ratios, model.bias) + model.offset
    return float(1 / (1 + np.exp(-np.clip(value, -500, 500))))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = FIT_ROWS) -> QualityModel:
    """Fit on up to ``rows`` labelled documents, picked by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label`` (1: good, 0: bad); rows that lack
    either are left out, and so are labels without a document. Documents that
    repeat an id all count. Only the bounded set of ids is sent to the workers,
    and one task fits the model on the documents' indicators.
    """
    picked = (labels.select("doc_id", F.col(label).cast("int").alias("good")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(rows))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"at": batch["at"], "good": batch["good"], "used": [indicators(x) for x in batch["text"]]})

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat([pd.DataFrame({"at": [], "good": [], "used": []}), *batches]).sort_values(["at", "good"], kind="stable")
        model = fit_model(list(table["used"]), table["good"].to_numpy() == 1)
        yield pd.DataFrame([model._asdict()])

    read = docs.select("doc_id", F.col("text")).join(F.broadcast(picked), "doc_id")
    model = (read.select(F.xxhash64("doc_id", "text").alias("at"), "good", "text")
             .mapInPandas(features, "at long, good int, used array<int>").repartition(1)
             .mapInPandas(fitted, "weights array<double>, ratios array<double>, bias double, slope double, offset double")
             .first())
    return QualityModel(np.array(model["weights"]), np.array(model["ratios"]), model["bias"], model["slope"], model["offset"])


def quality_score(docs: DataFrame, model: QualityModel, text: str | Column = "text") -> Column:
    """A column with the probability that each text is good. Null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([score(shared.value, x) for x in each_text(batch)], pa.float64())

    return scored(text)
