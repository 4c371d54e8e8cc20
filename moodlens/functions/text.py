"""Text columns: validation, sentences, scoring tokens and UTF-16 length.

All functions return Columns built from Spark's regular-expression and
higher-order functions, so they run inside the JVM, keep whole-stage code
generation where Spark offers it, and need no state on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: U+0009-U+000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (r"\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
               r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")

# A sentence starts at a non-space character, which may be its end as well, and
# runs, lazily, to the first '.', '!' or '?' followed by white space, or to the
# end of the text.
SENTENCE_PATTERN = rf"(?s)([^{WHITE_SPACE}].*?(?:(?<=[.!?])(?=[{WHITE_SPACE}])|\z))"
# Trailing white space of a sentence; anchored on the last non-space
# character so that runs of spaces do not make the engine backtrack.
TRAILING_SPACE_PATTERN = rf"([^{WHITE_SPACE}])[{WHITE_SPACE}]+\z"
# A scoring token: a run of letters or digits, optionally extended by one
# apostrophe and letters ("skyrail's").
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:'\p{L}+)?"
BLANK_PATTERN = rf"^[{WHITE_SPACE}]*$"

EMPTY_ERROR = "input can't be null or empty"
NO_SENTENCE_ERROR = "no sentences"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_error(text: Column | str) -> Column:
    """Why a text cannot be scored, or null when it can.

    Null and the empty string cannot be scored at all; a text of white space
    only has no sentence to choose.
    """
    t = _col(text)
    return (F.when(t.isNull() | (t == F.lit("")), F.lit(EMPTY_ERROR))
            .when(t.rlike(BLANK_PATTERN), F.lit(NO_SENTENCE_ERROR)))


def sentences(text: Column | str) -> Column:
    """The ordered sentences of a text as ``array<string>``, each right-trimmed."""
    raw = F.regexp_extract_all(_col(text), F.lit(SENTENCE_PATTERN), 1)
    return F.transform(raw, lambda s: F.regexp_replace(s, F.lit(TRAILING_SPACE_PATTERN), F.lit("$1")))


def simple_lower(text: Column | str) -> Column:
    """Lower case by Unicode simple case mapping.

    Spark's ``lower`` applies the full mapping, which turns a final capital
    sigma into 'ς' and 'İ' into 'i' plus a combining dot. Mapping those two
    first leaves only one-to-one mappings for ``lower``.
    """
    return F.lower(F.translate(_col(text), "Σİ", "σi"))


def tokens(text: Column | str) -> Column:
    """Lower-cased scoring tokens of a text or sentence, in order."""
    return F.regexp_extract_all(simple_lower(text), F.lit(TOKEN_PATTERN), 0)


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units; a character outside the BMP counts two."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / F.lit(2)).cast("int")


def longest(sentence_array: Column | str) -> Column:
    """The first sentence of greatest UTF-16 length in an array, or null if empty.

    A strict comparison while folding left to right keeps the first of equal
    lengths, so a tie goes to the earlier sentence.
    """
    start = F.struct(F.lit(-1).alias("n"), F.lit(None).cast("string").alias("s"))

    def step(acc, s):
        n = utf16_length(s)
        return F.when(n > acc["n"], F.struct(n.alias("n"), s.alias("s"))).otherwise(acc)

    return F.aggregate(_col(sentence_array), start, step)["s"]
