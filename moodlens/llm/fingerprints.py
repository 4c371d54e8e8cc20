"""Quartile bucket digests: short fingerprints that stay close when a text is edited.

Byte triplets of a text are hashed and counted in buckets. The digest says in
which quartile each bucket's count falls, and how long the text is. Two
digests are compared by a bounded difference of their quartiles and lengths.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlens.llm.hashing import PIECE

BUCKETS = 256
#: Distances of a triplet's second and third byte from its first. Wide triplets
#: tell documents apart whose language shares its syllables.
TRIPLETS = ((4, 9), (5, 11))
#: Follows each text, so that every byte of it begins a triplet and the last ones
#: count with their place. UTF-8 has none of these bytes.
END = bytes(range(0xF5, 0x100))
#: Steps of the length code for each doubling of the length, and the most steps that count.
LENGTH_STEPS, LENGTH_DIFFERENCE = 8, 32

_U = np.uint32


def digest(text: str | None) -> str:
    """Fingerprint of a whole text: length code, then two bits for each bucket, in hexadecimal."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass") + END, np.uint8).astype(_U)
    size = len(data) - len(END)
    counts = np.zeros(BUCKETS, np.int64)
    for seed, (second, third) in enumerate(TRIPLETS, 1):
        for at in range(0, size, PIECE):
            n = min(PIECE, size - at)
            h = data[at:at + n] | data[at + second:at + second + n] << _U(8) | data[at + third:at + third + n] << _U(16)
            h = (h + _U(seed << 24)) * _U(0x9E3779B1)
            h = (h ^ h >> _U(15)) * _U(0x2C1B3C6D)
            counts += np.bincount(h >> _U(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(1).astype(np.uint8).reshape(-1, 4)
    length = min(255, round(LENGTH_STEPS * np.log2(1 + size)))
    return bytes([length, *(codes << np.array([6, 4, 2, 0], np.uint8)).sum(1, dtype=np.uint8)]).hex()


def _codes(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    return data[:, 0].astype(int), (data[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).reshape(len(data), -1).astype(int)


def _digests(texts: pd.Series) -> pd.Series:
    return pd.Series([digest(x) for x in texts], dtype=object)


def _likenesses(left: pd.Series, right: pd.Series) -> pd.Series:
    known = left.notna() & right.notna()
    result = pd.Series(np.nan, left.index)
    if known.any():
        (long, ours), (wide, theirs) = _codes(left[known]), _codes(right[known])
        # Unrelated texts are as far apart as chance has it: 1.25 a bucket, but less for short texts, which fill few buckets.
        above, over = (np.stack([(x > q).mean(1) for q in range(3)]) for x in (ours, theirs))
        chance = BUCKETS * (above * (1 - over) + over * (1 - above)).sum(0)
        apart = np.abs(ours - theirs).sum(1) * 1.25 * BUCKETS / np.maximum(chance, 1) + np.minimum(np.abs(long - wide), LENGTH_DIFFERENCE)
        result[known] = np.maximum(0, 1 - apart / (1.25 * BUCKETS + LENGTH_DIFFERENCE))
    return result


def fingerprint(text: str | Column) -> Column:
    """The digest of each whole text. Null counts as an empty text; equal texts have equal digests."""
    return F.pandas_udf(_digests, "string")(text)


def likeness(left: str | Column, right: str | Column) -> Column:
    """How alike two digests are: 1 for equal ones, about 0 for texts with nothing in common; null if one is null."""
    return F.pandas_udf(_likenesses, "double")(left, right)
