"""Helpers shared by the corpus operators: texts of Arrow arrays, row locators, sized and skewed joins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a join side may have to be sent to every executor. Callers pass
#: sides of a few numbers a row, so this is some 100 MB at most.
BROADCAST_ROWS = 1_000_000


def each_text(texts: pa.Array, block: int = 256) -> Iterator[str | None]:
    """The texts of an Arrow array, of which only ``block`` are Python strings at a time."""
    for at in range(0, len(texts), block):
        yield from texts.slice(at, block).to_pylist()


def sized(side: DataFrame) -> DataFrame:
    """``side`` with a broadcast hint if it has at most ``BROADCAST_ROWS`` rows.

    A larger side is returned as it is and joins by a shuffle. ``side`` is
    counted, so it should be a saved table or a cheap filter of one.
    """
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def with_groups(rows: DataFrame, groups: DataFrame, key: str, members: str) -> DataFrame:
    """``rows`` with the columns of their group, or nulls, so that no task gets all rows of a large group.

    ``groups`` is a saved table with one row for each ``key``, and the number
    of its rows in ``members``. Groups that hold more than a thousandth of
    these rows, fewer than 1000, are broadcast; the others join by a shuffle.
    """
    total = groups.agg(F.sum(members)).first()[0] or 0
    is_large = F.col(members) * 1000 > total
    large = groups.where(is_large)
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rows.join(F.broadcast(large), key).unionByName(others.join(groups.where(~is_large), key, "left"))


def locator(docs: DataFrame) -> tuple[Column, Column]:
    """Where the content of a row lies: a hash of its file's path, and its position there.

    ``docs`` must be read from Parquet files; it may be filtered, not joined.
    The pair names one row even if ids are null or repeated.
    """
    place = docs.metadataColumn("_metadata")
    return F.xxhash64(place["file_path"]), place["row_index"]
