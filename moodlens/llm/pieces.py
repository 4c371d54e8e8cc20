"""SentencePiece encoding by merges, checked against the sentencepiece library.

A merge-type vocabulary joins, again and again, the adjacent pair of symbols
whose joined piece has the best score. Texts are cut where no piece can span
the cut, so that each distinct part is merged once and then remembered. The
library encodes every new part as well.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The mark that stands for a space inside pieces.
SPACE = "▁"
#: Stands before a part when the library encodes it: a private character that no piece holds.
GUARD = "\ue000"
#: Bytes of parts after which a worker forgets those that it has not met lately. It holds twice as much at most.
REMEMBERED = 60_000_000
#: What a remembered part takes beside its text and ids.
PART_BYTES = 230
#: Texts encoded, and handed on, together.
BLOCK = 256


class Parts(dict):
    """Ids of the parts seen lately, as bytes of 32-bit numbers.

    A part that is missing is taken from ``older`` parts, or merged and noted in ``new``.
    """

    def __init__(self, merge: Callable[[str], bytes], older: dict[str, bytes]):
        super().__init__()
        self.merge, self.older, self.new, self.bytes = merge, older, [], 0

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            self.new.append(part)
            ids = self.merge(part)
        self[part] = ids
        self.bytes += PART_BYTES + len(part) + len(ids)
        return ids


class PieceEncoder:
    """Encodes and decodes with one vocabulary, which must fall back to bytes for unknown characters."""

    def __init__(self, vocabulary: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        names = {i: library.id_to_piece(i) for i in range(library.get_piece_size())}
        self.bytes = {int(p[1:-1], 16): i for i, p in names.items() if library.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary has no piece for every byte")
        self.ids = {p: i for i, p in names.items()
                    if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        scores = {p: library.get_score(i) for p, i in self.ids.items()}
        places = {x: n for n, x in enumerate(sorted({*scores.values()}, reverse=True))}
        #: Place of each piece by score, best first; equal scores share a place.
        self.ranks = {p: places[x] for p, x in scores.items()}
        self.cut = self._cut()
        self.guard = len(library.encode(GUARD))
        self.known = Parts(self.merge, {})
        #: Parts for which the library's ids were taken, because the merges gave others.
        self.corrected: set[str] = set()

    def _cut(self) -> re.Pattern:
        """Parts of a text that no piece reaches across: spaces, then other signs, then letters.

        Letters that some piece continues with a sign are signs here. If pieces
        hold spaces after other characters, texts stay whole.
        """
        letter = re.compile(r"[^\W\d_]")
        signs = {a for p in self.ids for a, b in zip(p, p[1:]) if letter.match(a) and not letter.match(b)}
        more = re.escape("".join(signs))
        cut = re.compile(rf"{SPACE}*(?:(?!{SPACE})[\W\d_{more}])*[^\W\d_{more}]*")
        return cut if all(map(cut.fullmatch, self.ids)) else re.compile(".*", re.DOTALL)

    def merge(self, part: str) -> bytes:
        """Ids of one part. The agenda holds pairs of neighbours, best score first, then leftmost."""
        symbols, ranks, size = list(part), self.ranks, len(part)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [rank * size + i for i, pair in enumerate(map(add, symbols, symbols[1:]))
                  if (rank := ranks.get(pair)) is not None]
        heapify(agenda)
        while agenda:
            rank, left = divmod(heappop(agenda), size)
            right = after[left]
            # An entry is stale if one of its symbols has been joined to another since.
            if right == size or not symbols[left] or ranks.get(piece := symbols[left] + symbols[right]) != rank:
                continue
            symbols[left], symbols[right] = piece, ""
            after[left] = end = after[right]
            if end < size:
                before[end] = left
                if (rank := ranks.get(piece + symbols[end])) is not None:
                    heappush(agenda, rank * size + left)
            start = before[left]
            if start >= 0 and (rank := ranks.get(symbols[start] + piece)) is not None:
                heappush(agenda, rank * size + start)
        found: list[int] = []
        for s in symbols:
            if s in self.ids:
                found.append(self.ids[s])
            else:
                found += [self.bytes[b] for b in s.encode()]
        return array("i", found).tobytes()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Ids of each text, and whether the merges alone gave them."""
        if self.known.bytes > REMEMBERED:
            self.known.older = {}
            self.known = Parts(self.merge, self.known)
        cut = [self.cut.findall(SPACE * bool(x) + x.replace(" ", SPACE)) for x in texts]
        ids = [b"".join(map(self.known.__getitem__, parts)) for parts in cut]
        new, self.known.new = self.known.new, []
        for part, found in zip(new, self.library.encode([GUARD + p for p in new], num_threads=1)):
            expected = array("i", found[self.guard:]).tobytes()
            if self.known[part] != expected:
                self.corrected.add(part)
                self.known[part] = expected
        merged = [not self.corrected or self.corrected.isdisjoint(parts) for parts in cut]
        ids = [x if m else b"".join(map(self.known.__getitem__, parts)) for x, m, parts in zip(ids, merged, cut)]
        return [np.frombuffer(x, np.int32) for x in ids], merged


@lru_cache(maxsize=1)
def encoder(vocabulary: bytes) -> PieceEncoder:
    """The worker's encoder; it is kept, with the parts it knows, for later tasks."""
    return PieceEncoder(vocabulary)


def encoded(docs: DataFrame, vocabulary: str, text: str | Column = "text") -> DataFrame:
    """``docs`` without ``text``'s column, and with ``ids``, the ``decoded`` text and ``merged`` for each text.

    ``vocabulary`` is the path of a sentencepiece model on the driver; its
    content goes to the workers. No begin or end ids are added. ``merged`` is
    false if the library had to correct the ids. Null counts as an empty text,
    which has no ids. Columns of ``docs`` with one of the new names are replaced.
    """
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    new = ["ids", "decoded", "merged"]
    others = [c for c in docs.columns if c not in (text, *new)]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                ids, merged = own.encode(part.column(len(others)).to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                decoded = own.library.decode([x.tolist() for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(decoded, pa.string()), pa.array(merged)],
                    [*others, *new])

    rows = docs.select(*others, F.coalesce(text, F.lit("")).alias("text to encode"))
    schema = StructType([*rows.schema.fields[:-1], *StructType.fromDDL("ids array<int>, decoded string, merged boolean").fields])
    return rows.mapInArrow(pieces, schema)
