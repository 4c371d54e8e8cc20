"""Scans texts for credentials with Spark SQL functions alone.

Known forms are found by pattern. Other long strings are judged by the Shannon
entropy of a window that slides over them: the counts of its characters change
by one character in and one out at each step. Strings on an allow list are
left alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Known forms: pattern, group whose length counts, and its least length.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
#: The same text has a match long enough only if this is found; it saves listing all short ones.
SCREENS = {"assign": r"(?i:passw|secret|token|api_?key)", "access": r"AKIA[A-Z0-9]{14}", "hex": r"[0-9a-f]{16}"}
#: Character classes of other candidates: pattern, what else they must hold, and the entropy from which a window is a secret.
CLASSES = {
    "entropy_hex": (r"[0-9A-F]{20,}", r"[A-F]", 2.9),
    "entropy_base64": (r"[A-Za-z0-9+/_=-]{20,}", r"[0-9].*[A-Z]|[A-Z].*[0-9]", 3.7),
    # Without signs, as lower-case words joined by them are as varied as keys.
    "entropy_lower": (r"(?<![A-Za-z0-9])[a-z0-9]{20,}+(?![A-Z])", r"[0-9].*[a-z]|[a-z].*[0-9]", 3.4),
}
WINDOW = 20
#: Words that stand for a value. Between signs they are no part of a key beside them.
STAND_INS = ("example", "placeholder", "0123456789")
#: Candidates, and dense stretches of them, that are no secrets: placeholders, words joined by signs, and ids in the form of UUIDs.
ALLOWED = (r"^[A-Za-z]+([_/=+-]+[A-Za-z]+)*[0-9]{0,4}$",
           r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$")
#: The same for what only has to hold a match; it counts for a dense stretch alone.
ALLOWED_INSIDE = rf"(?i){'|'.join(STAND_INS)}|x{{6}}"


def _found(text: Column, pattern: str, group: int, least: int) -> Column:
    """Start, end and content of each leftmost match whose ``group`` has ``least`` characters."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # What lies between matches gives their places.
    rows = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("whole"), part.alias("part"))
    kept = "array<struct<start:int,end:int,content:string>>"
    state = F.struct(F.lit(0).alias("at"), F.array().cast(kept).alias("kept"))

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["gap"])
        end = start + F.coalesce(F.length(row["whole"]), F.lit(0))
        match = F.struct(start.alias("start"), end.alias("end"), row["whole"].alias("content"))
        return F.struct(end.alias("at"), F.when(F.length(row["part"]) >= least, F.concat(state["kept"], F.array(match)))
                        .otherwise(state["kept"]).alias("kept"))

    return F.aggregate(rows, state, step)["kept"]


def _dense(candidate: Column, threshold: float) -> Column:
    """Start and end, inside a candidate, of each stretch of windows whose entropy reaches ``threshold``."""

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def step(chars: Column, state: Column, i: Column) -> Column:
        counts = state["counts"]
        new, old = F.ascii(F.get(chars, i)), F.when(i >= WINDOW, F.ascii(F.get(chars, i - WINDOW))).otherwise(0)
        before = F.get(counts, new) - F.when(new == old, 1).otherwise(0)
        total = (state["total"] - F.when(old > 0, weight(F.get(counts, old)) - weight(F.get(counts, old) - 1)).otherwise(0.0)
                 + weight(before + 1) - weight(before))
        full = (i >= WINDOW - 1) & (math.log2(WINDOW) - total / WINDOW >= threshold)
        spans, start = state["spans"], i - (WINDOW - 1)
        last = F.get(spans, F.size(spans) - 1)
        joined = F.when(last["end"] >= start, F.concat(F.slice(spans, 1, F.size(spans) - 1),
                                                       F.array(F.struct(last["start"].alias("start"), (i + 1).alias("end")))))
        grown = F.coalesce(joined, F.concat(spans, F.array(F.struct(start.alias("start"), (i + 1).alias("end")))))
        return F.struct(F.transform(counts, lambda n, k: n + (k == new).cast("int") - ((k == old) & (old > 0)).cast("int")).alias("counts"),
                        total.alias("total"), F.when(full, grown).otherwise(spans).alias("spans"))

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    # The characters are bound to a variable, or each step would split the candidate again.
    return F.get(F.transform(F.array(F.split(candidate, "")), lambda chars: F.aggregate(
        F.sequence(F.lit(0), F.size(chars) - 1), start, lambda state, i: step(chars, state, i))["spans"]), 0)


def _without_stand_ins(candidate: Column) -> Column:
    """The candidate with signs in place of each stand-in between signs; places stay the same."""
    for word in STAND_INS:
        candidate = F.regexp_replace(candidate, F.lit(rf"(?i)(?<![A-Za-z0-9]){word}(?![A-Za-z0-9])"), F.lit("-" * len(word)))
    return candidate


def _named(spans: Column, order: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"),
                                                 s["end"].alias("end"), F.lit(kind).alias("kind")))


def known_secrets(text: str | Column) -> Column:
    """Spans of the known forms in a whole text, each with ``start``, ``order``, ``end`` and ``kind``, sorted."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return F.array_sort(F.concat(*(
        F.when(F.regexp_like(text, F.lit(SCREENS[kind])), _named(_found(text, *form), i, kind)).otherwise(none)
        for i, (kind, form) in enumerate(FORMS.items()))))


def dense_secrets(text: str | Column, known: str | Column) -> Column:
    """Spans of other strings with windows of high entropy, in the same form; none that a ``known`` span covers."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    known = F.col(known) if isinstance(known, str) else known
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    allowed = "|".join(f"(?:{x})" for x in ALLOWED)

    def of(kind: str, order: int) -> Column:
        pattern, must, threshold = CLASSES[kind]
        candidates = F.filter(_found(text, pattern, 0, WINDOW), lambda c: F.regexp_like(c["content"], F.lit(must))
                              & ~F.regexp_like(c["content"], F.lit(allowed))
                              & ~F.exists(known, lambda k: (k["start"] <= c["start"]) & (k["end"] >= c["end"])))
        candidates = F.transform(candidates, lambda c: F.struct(c["start"].alias("start"), _without_stand_ins(c["content"]).alias("content")))

        def secret(c: Column, s: Column) -> Column:
            return ~F.regexp_like(F.substring(c["content"], s["start"] + 1, s["end"] - s["start"]), F.lit(f"{allowed}|{ALLOWED_INSIDE}"))

        spans = F.flatten(F.transform(candidates, lambda c: F.transform(
            F.filter(_dense(c["content"], threshold), lambda s: secret(c, s)),
            lambda s: F.struct((c["start"] + s["start"]).alias("start"), (c["start"] + s["end"]).alias("end")))))
        return F.when(F.regexp_like(text, F.lit(pattern)), _named(spans, order, kind)).otherwise(none)

    return F.array_sort(F.concat(*(of(kind, len(FORMS) + i) for i, kind in enumerate(CLASSES))))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
