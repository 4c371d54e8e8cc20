"""How likely texts are under a Katz backoff model of word pairs, learned from the corpus itself.

Counts of pairs are discounted after Good and Turing. What that sets aside goes
to words that never followed the one before, in proportion to their own counts,
with a weight for each word that makes its probabilities add up to one. Words
never seen share what is left of the single words' counts.

Texts stay together in blocks. A block asks for the counts of its distinct words
and pairs, as sorted arrays of hashes cut into slices, and gets numbers back in
the same order. So a frequent pair costs one number a block, not one row a text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.hashing import PIECE, mix, word_hashes
from moodlens.llm.tables import locator
from moodlens.session import saved

#: Larger counts are taken as they are.
DISCOUNTED = 5
#: Neighbouring rows of a file in one block, tokens after which a block is cut, and bytes of text behind one slice of the counts.
BLOCK_ROWS, BLOCK_TOKENS, SLICE_BYTES = 1024, 1_000_000, 1 << 23

_U = np.uint64
# Hashes of words are even, and those of pairs odd.
_START, _END = _U(2), _U(4)
_VISIBLE = np.array([b not in b"\t\n\v\f\r " for b in range(256)])
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Words that the hashing of long texts could cut.
_LONG = PIECE // 4
_LONG_WORD = re.compile(rb"(?<![^\t-\r ])[^\t-\r ]{%d,}" % _LONG)


class Rates(NamedTuple):
    """What the whole corpus tells about counts."""
    texts: int
    tokens: int
    words: int
    #: Factor for a word's or a pair's count, by the count; the last one is for all larger counts.
    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    #: Probability of any word that was never seen.
    unknown: float


def word_ids(text: bytes) -> np.ndarray:
    """A hash of each word of a text in UTF-8, and one for its end; A to Z count as lower case."""
    text = text.translate(_LOWER)
    if len(text) >= _LONG:  # such words are named by a digest
        text = _LONG_WORD.sub(lambda m: hashlib.sha256(m[0]).hexdigest().encode(), text)
    return np.append(word_hashes(text, _VISIBLE) & ~_U(1), _END)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all tokens in order: words followed by pairs, the words before, and each text's first position."""
    ids = [word_ids(x) for x in texts]
    starts = np.cumsum([0, *map(len, ids[:-1])])
    tokens = np.concatenate(ids)
    before = np.roll(tokens, 1)
    before[starts] = _START
    return np.concatenate([tokens, mix(before * _U(0x9E3779B97F4A7C15) + tokens) | _U(1)]).view(np.int64), before.view(np.int64), starts


def _requests(slices: int):
    """A function that lists the distinct words and pairs of each block, with their counts in texts to learn from."""
    cuts = np.array([-(2 ** 63) + i * 2 ** 64 // slices for i in range(slices)])

    def block(rows: list[tuple]) -> pa.RecordBatch:
        grams, _, starts = _grams([r[3] for r in rows])
        learned = np.tile(np.repeat([r[2] for r in rows], np.diff(starts, append=len(grams) // 2)), 2)
        distinct = np.unique(grams)
        n = np.zeros(len(distinct), np.int32)
        known, count = np.unique(grams[learned], return_counts=True)
        n[np.searchsorted(distinct, known)] = count
        ends = np.append(np.searchsorted(distinct, cuts), len(distinct)).astype(np.int32)
        return pa.RecordBatch.from_pydict({
            "file": np.full(slices, rows[0][0]), "first": np.full(slices, rows[0][1]), "last": np.full(slices, rows[-1][1]),
            "slice": np.arange(slices), "grams": pa.ListArray.from_arrays(ends, distinct), "n": pa.ListArray.from_arrays(ends, n)})

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            # Few texts at a time are held both in the batch and as Python bytes.
            parts = (batch.slice(at, 256) for at in range(0, batch.num_rows, 256))
            for row in (r for part in parts for r in zip(*(c.to_pylist() for c in part.columns))):
                if held and (row[0] != held[0][0] or row[1] // BLOCK_ROWS != held[0][1] // BLOCK_ROWS or row[1] <= held[-1][1]
                             or size > 6 * BLOCK_TOKENS):
                    yield block(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield block(held)
    return requests


def _count(asked: pa.Table) -> pa.Table:
    """Answer all blocks' requests for one slice.

    An answer is twice the count in the whole corpus, and one more in the block
    that speaks for the word or pair. ``stats`` are counts of counts, of words and then of pairs.
    """
    asked = asked.combine_chunks()
    grams, n = (np.concatenate([c.flatten().to_numpy() for c in asked[x].chunks]) for x in ("grams", "n"))
    distinct, first, place = np.unique(grams, return_index=True, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, n)
    answer = 2 * total[place]
    answer[first] += 1
    stats = []
    for kind in (0, 1):
        counts = total[(distinct & 1 == kind) & (total > 0)]
        stats += [len(counts), counts.sum(), *np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]]
    ends = np.cumsum([0, *asked["grams"].combine_chunks().value_lengths().to_pylist()], dtype=np.int32)
    return pa.table({"file": asked["file"], "first": asked["first"], "last": asked["last"], "slice": asked["slice"],
                     "found": pa.ListArray.from_arrays(ends, answer),
                     "stats": pa.array([[int(x) for x in stats]] + [None] * (len(ends) - 2), pa.list_(pa.int64()))})


def discounts(counts_of_counts: list[int]) -> np.ndarray:
    """Good-Turing factors for counts from 0 to ``DISCOUNTED``, and 1 for larger ones.

    Where few or odd counts give no factor between 0 and 1, half a count is taken off.
    """
    n = [0, *counts_of_counts]
    rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / max(n[1], 1)
    found = [1.0]
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0
        found.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return np.array([*found, 1.0])


def rates(texts: int, stats: list[int]) -> Rates:
    half = len(stats) // 2
    words, tokens, *few = stats[:half]
    factors = discounts(few)
    taken = sum(r * few[r - 1] * (1 - factors[r]) for r in range(1, DISCOUNTED + 1))
    return Rates(texts, tokens, words, factors, discounts(stats[half + 2:]), (1 + taken) / (tokens + 1))


_SCORED = ("file long, row long, n_tokens long, n_known long, base_score double, seen_score double, backed_off array<long>, "
           "word long, kept double, lower double")


def _score(rates: Rates):
    """A function that scores one block's texts by the answers it got.

    Beside a row for each text it gives one for each word whose pairs the block
    speaks for: the probabilities that these ``kept``, and those of the same words alone.
    """
    def unit(rows: pa.Table, found: np.ndarray) -> Iterator[pa.Table]:
        grams, before, starts = _grams(rows["text"].to_pylist())
        size = len(before)
        distinct, first, place = np.unique(grams, return_index=True, return_inverse=True)
        if len(distinct) != len(found):
            raise RuntimeError("a block of texts has changed since its words were counted")
        count = found >> 1
        single, pair = count[place[:size]], count[place[size:]]
        context = np.roll(single, 1)
        context[starts] = rates.texts
        top = DISCOUNTED + 1
        alone = np.where(single > 0, rates.word_discounts[np.minimum(single, top)] * single / (rates.tokens + 1), rates.unknown)
        after = rates.pair_discounts[np.minimum(pair, top)] * pair / (context + 1)
        lost = (pair == 0) & (context > 0)
        ends = np.append(np.cumsum(lost) - lost, lost.sum())[np.append(starts, size)].astype(np.int32)
        yield pa.table({
            "file": rows["file"], "row": rows["row"], "n_tokens": np.diff(starts, append=size),
            "n_known": np.add.reduceat((single > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10((single + 1) / (rates.tokens + rates.words + 1)), starts),
            "seen_score": np.add.reduceat(np.log10(np.where(pair > 0, after, alone)), starts),
            "backed_off": pa.ListArray.from_arrays(ends, before[lost])})
        own = first[(distinct & 1 == 1) & (found & 1 == 1) & (count > 0)] - size
        words, place = np.unique(before[own], return_inverse=True)
        kept, lower = (np.bincount(place, x[own], len(words)).astype(float) for x in (after, alone))
        yield pa.table({"word": words, "kept": kept, "lower": lower})

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        done, row = [_EMPTY], docs["row"].to_numpy()
        answers = answers.sort_by([("first", "ascending"), ("slice", "ascending")])
        firsts = answers["first"].to_numpy()
        for start in np.unique(firsts):
            own = answers.filter(pa.array(firsts == start))
            rows = docs.filter(pa.array((row >= start) & (row <= own["last"][0].as_py())))
            done += unit(rows, np.concatenate([c.flatten().to_numpy() for c in own["found"].chunks]))
        return pa.concat_tables(done, promote_options="default")
    return score


_EMPTY = pa.schema([(name, {"long": pa.int64(), "double": pa.float64()}.get(kind, pa.list_(pa.int64())))
                    for name, kind in (x.split() for x in _SCORED.split(", "))]).empty_table()


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """The log10 probability of every text under a model of the texts for which ``learned`` is true.

    ``docs`` has ``doc_id`` and ``text`` and is read from Parquet files. Words
    are runs of anything but white space of ASCII, and the end of a text is one
    more token. Null counts as an empty text, which has that token alone; equal
    texts get equal scores. If ``learned`` is true nowhere, every score is 0.
    Other columns do not matter.

    Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in
    learning), ``train_tokens``, ``base_score`` (single words with one count
    added to each) and ``score``.
    """
    file, row = locator(docs)
    learned = F.coalesce(learned, F.lit(False))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(file.alias("file"), row.alias("row"), learned.alias("learned"), text.alias("text"))
    size, texts = rows.agg(F.sum(F.octet_length("text") + 1), F.count_if("learned")).first()
    slices = math.ceil((size or 1) / SLICE_BYTES)
    asked = rows.mapInArrow(_requests(slices), "file long, first long, last long, slice long, grams array<long>, n array<int>")
    counts = saved(asked.groupBy("slice").applyInArrow(
        _count, "file long, first long, last long, slice long, found array<long>, stats array<long>"), "gram-counts")
    width = 2 * (DISCOUNTED + 3)
    stats = counts.where("stats is not null").agg(*[F.sum(F.get("stats", F.lit(i))) for i in range(width)]).first()
    known = rates(texts, [x or 0 for x in stats])
    part = (F.floor(F.col("row") / BLOCK_ROWS)).alias("part")
    scored = saved(rows.select("file", "row", "text", part).groupBy("file", "part").cogroup(
        counts.select("file", "first", "last", "slice", "found", F.floor(F.col("first") / BLOCK_ROWS).alias("part")).groupBy("file", "part"))
        .applyInArrow(_score(known), _SCORED), "text-scores")
    weights = scored.where("word is not null").groupBy("word").agg(
        F.log10((1 - F.sum("kept")) / (1 - F.sum("lower"))).alias("weight"))
    backed_off = scored.where(F.size("backed_off") > 0).select("file", "row", F.explode("backed_off").alias("word"))
    lost = backed_off.join(weights, "word").groupBy("file", "row").agg(F.sum("weight").alias("weight"))
    names = docs.select(file.alias("file"), row.alias("row"), "doc_id", learned.alias("learned"))
    return (scored.where("word is null").join(lost, ["file", "row"], "left").join(names, ["file", "row"])
            .select("doc_id", "learned", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score",
                    (F.col("seen_score") + F.coalesce("weight", F.lit(0.0))).alias("score")))
