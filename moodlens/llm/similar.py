"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Sets of five-word shingles are compared by Jaccard similarity. Each set has a
sketch of minimal hashes, its tokens. A run puts sets into buckets by one or
two tokens that the bucket's path chooses at random, splits large buckets
again in the same way, and compares small buckets in full. Runs repeat until
similar sets meet with the wanted probability. What the runs link is then
verified on the full shingle sets, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.hashing import mix, runs, word_hashes
from moodlens.llm.tables import each_text, locator, sized, with_groups
from moodlens.operators.graphs import components, downward, drawn_together
from moodlens.session import saved

#: Words in a shingle, least similarity of a link, and least probability of finding one.
WORDS, SIMILAR, RECALL = 5, 0.8, 0.999
#: Minimal hashes in a sketch.
TOKENS = 64
#: Sets in a bucket that are compared with each other; larger buckets are split, at most this often.
BUCKET, LEVELS = 256, 8
#: A bucket that keeps more than this part of the bucket it was split from holds near copies; splitting it again is of no use.
CROWDED = 0.8
#: Sets in one block of the verification.
BLOCK = 512
#: Sketches of similar sets agree at least this much in all but one of 1000 cases.
AGREE = SIMILAR - 3.1 * math.sqrt(SIMILAR * (1 - SIMILAR) / TOKENS)

_U = np.uint64
_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | _U(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's runs of five words, or of all its words if it has fewer; case and signs do not matter."""
    words = word_hashes((text or "").lower().encode("utf-8", "surrogatepass"))
    return np.unique(runs(words, max(1, min(WORDS, len(words)))))


def sketch(items: np.ndarray) -> np.ndarray:
    """The least of all items' hashes under each of ``TOKENS`` hash functions."""
    least = np.full(TOKENS, 2**64 - 1, np.uint64)
    for at in range(0, len(items), 4096):
        np.minimum(least, (items[at:at + 4096, None] * _SEEDS).min(0), out=least)
    return (least >> _U(32)).astype(np.uint32)


def repeats(recall: float) -> int:
    """Runs after which a pair at the least similarity has met with probability ``recall``.

    A pair stays together over one split with the probability below, and over
    the few splits that buckets need with no less than half.
    """
    return math.ceil(math.log(1 - recall) / math.log(0.5))


def _sketched(texts: pa.Array) -> pa.Array:
    keys, sketches = [], []
    for text in each_text(texts):
        items = shingles(text)
        # The key stands for the set: a hash of its sorted items.
        keys.append(int(mix((items * (2 * np.arange(len(items), dtype=np.uint64) + _U(3))).sum(keepdims=True))[0].astype(np.int64)) if len(items) else None)
        sketches.append(sketch(items).tobytes() if len(items) else None)
    return pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(sketches, pa.binary())], ["key", "sketch"])


def _choose(paths: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Next paths of sets, and the sets' positions: one token of each, and a second one for a part of the paths.

    The paths choose, so that sets on one path look at the same tokens. On
    average 1 / ``SIMILAR`` tokens are chosen.
    """
    rows, found = np.arange(len(paths)), []
    for turn, chance in enumerate((1.0, 1 / SIMILAR - 1)):
        h = mix(paths + _U(turn + 1))
        use = (h >> _U(40)) < chance * 2**24
        place = (h[use] & _U(TOKENS - 1)).astype(int)
        found.append((mix(h[use] * _U(3) + tokens[rows[use], place] + _U(1)), rows[use]))
    return np.concatenate([p for p, _ in found]), np.concatenate([r for _, r in found])


def _tokens(sketches: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint32).reshape(-1, TOKENS).astype(np.uint64)


def _split(count: int):
    """A function that puts sets on their next paths: those of ``count`` runs at first, then those that follow ``path``.

    ``origin`` is the size of the bucket that a set comes from, 0 at first.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            keys, tokens = batch["key"].to_numpy(), _tokens(batch["sketch"])
            starts = [np.full(len(batch), r, np.uint64) for r in range(1000, 1000 + count)] or [batch["path"].to_numpy().astype(np.uint64)]
            for start in starts:
                paths, rows = _choose(mix(start), tokens)
                origin = 0 if count else batch["count"].to_numpy()[rows]
                yield pd.DataFrame({"path": paths.astype(np.int64), "key": keys[rows], "origin": origin})
    return split


def _groups(batches: Iterator[pd.DataFrame], by: str) -> Iterator[pd.DataFrame]:
    """Groups of rows that share ``by``, from batches sorted by it."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[by].to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        if rest and rest[-1][by].iat[-1] != values[0]:
            yield pd.concat(rest)
            rest = []
        for start, end in zip([0, *cuts], cuts):
            rest.append(batch.iloc[start:end])
            yield pd.concat(rest) if len(rest) > 1 else rest[0]
            rest = []
        rest.append(batch.iloc[cuts[-1] if len(cuts) else 0:])
    if rest:
        yield pd.concat(rest)


def _roots(alike: np.ndarray) -> np.ndarray:
    """Index of the first member of each row's component in a symmetric matrix of links."""
    roots, linked = np.full(len(alike), -1), alike.any(1)
    for i in range(len(alike)):
        if roots[i] < 0:
            roots[i] = i
            edge = alike[i] & (roots < 0) if linked[i] else np.zeros(0, bool)
            while edge.any():
                roots[edge] = i
                edge = alike[edge].any(0) & (roots < 0)
    return roots


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the sets of each bucket whose sketches agree; one link for each set joins all that belong together."""
    for bucket in _groups(batches, "path"):
        tokens = np.frombuffer(b"".join(bucket["sketch"]), np.uint16).reshape(-1, TOKENS)
        alike = (tokens[:, None] == tokens).sum(2) >= AGREE * TOKENS
        np.fill_diagonal(alike, False)
        if alike.any():
            keys, roots = bucket["key"].to_numpy(), _roots(alike)
            linked = roots != np.arange(len(roots))
            yield pd.DataFrame({"a": keys[linked], "b": keys[roots[linked]]})


def _brief(sketches: pa.Array) -> pa.Array:
    """Half of the bits of each token, enough to count those that agree."""
    rows = _tokens(sketches.to_pylist()).astype(np.uint16)
    return pa.array([row.tobytes() for row in rows], pa.binary())


def candidate_links(sets: DataFrame, recall: float = RECALL) -> DataFrame:
    """Links (``a``, ``b``) that join all sets with similar sketches; ``sets`` has ``key`` and ``sketch``."""
    place = "path long, key long, origin long"
    brief = saved(sets.select("key", F.arrow_udf(_brief, "binary")("sketch").alias("sketch")), "brief-sketches")
    rows, found, crowds = saved(sets.mapInPandas(_split(repeats(recall)), place), "paths"), [], []
    for level in range(1, LEVELS + 1):
        sizes = saved(rows.groupBy("path").agg(F.count("key").alias("count"), F.max("origin").alias("origin"))
                      .where("count > 1"), "path-sizes")
        alike = (F.col("origin") > 0) & (F.col("count") > CROWDED * F.col("origin")) | F.lit(level == LEVELS)
        large = sizes.where(F.col("count") > BUCKET)
        crowded = large.where(alike).select("path", F.ceil(F.col("count") / (BUCKET // 2)).alias("parts"))
        rows = rows.drop("origin")
        found.append(rows.join(sizes.where(F.col("count") <= BUCKET).select("path"), "path").select("path", "key"))
        if not crowded.isEmpty():
            # Near copies are compared in parts, each with the first of them, which ties most of them together.
            crowd = saved(rows.join(sized(crowded), "path"), "crowds")
            crowds.append(crowd.select("key"))
            part = F.xxhash64("path", F.pmod(F.xxhash64("key"), "parts"))
            heads = (crowd.groupBy("path").agg(F.min("key").alias("key"), F.max("parts").alias("parts"))
                     .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
            found.append(crowd.select(part.alias("path"), "key").unionByName(
                heads.select(F.xxhash64("path", "part").alias("path"), "key")).distinct())
        large = large.where(~alike).select("path", "count")
        if large.isEmpty():
            break
        rows = saved(rows.join(sized(large), "path"), "large-buckets")
        rows = saved(sets.join(sized(rows), "key").mapInPandas(_split(0), place), "paths")
    links = _compared(reduce(DataFrame.unionByName, found), brief)
    return _with_crowds(links, reduce(DataFrame.unionByName, crowds).distinct(), sets, brief) if crowds else links


def _compared(buckets: DataFrame, brief: DataFrame) -> DataFrame:
    found = buckets.join(brief, "key").repartition("path").sortWithinPartitions("path").mapInPandas(_compare, "a long, b long")
    return saved(found.distinct(), "candidates")


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each token of each set; a token counts together with its place in the sketch."""
    for batch in batches:
        if len(batch):
            tokens = _tokens(batch["sketch"]) | np.arange(TOKENS, dtype=np.uint64) << _U(32)
            yield pd.DataFrame({"key": batch["key"].to_numpy().repeat(TOKENS), "family": batch["family"].to_numpy().repeat(TOKENS),
                                "token": tokens.ravel().astype(np.int64)})


def _with_crowds(links: DataFrame, crowds: DataFrame, sets: DataFrame, brief: DataFrame) -> DataFrame:
    """Links that join what ``links`` do, and those that they lack between the sets of crowds (``key``).

    Sets that are linked to the same one, a family, need none between them. Sets of two
    families can only agree in tokens that several families have. If ``least``
    of these must agree, two sets share one even when each leaves out its
    ``least`` - 1 most frequent ones. So only sets that share one of the rarer
    tokens are compared, and no link is missed.
    """
    least = math.ceil(AGREE * TOKENS)
    links = downward(links)
    links = drawn_together(links, links.count())
    heads = links.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("head"))
    members = saved(crowds.join(heads, "key", "left").select("key", F.coalesce("head", "key").alias("family")), "crowd-members")
    members = saved(sets.join(sized(members), "key"), "crowd-sketches")
    tokens = members.mapInPandas(_listed, "key long, family long, token long")
    shared = saved(tokens.groupBy("token").agg(F.count("key").alias("n"), F.min("family").alias("a"), F.max("family").alias("b"))
                   .where("a < b").select("token", "n"), "shared-tokens")
    held = tokens.join(sized(shared), "token").groupBy("key", "family").agg(F.array_sort(F.collect_list(F.struct("n", "token"))).alias("held"))
    rare = saved(held.where(F.size("held") >= least).select(
        "key", "family", F.explode(F.slice("held", F.lit(1), F.size("held") - (least - 1))["token"]).alias("path")), "rare-tokens")
    return links.unionByName(_compared(_blocks(rare), brief.join(sized(members.select("key")), "key", "left_semi")))


def _blocks(rows: DataFrame) -> DataFrame:
    """Buckets (``path``, ``key``) of bounded size in which each two of ``rows`` with one path and different families meet."""
    counts = rows.groupBy("path", "family").agg(F.count("key").alias("n"))
    mixed = saved(counts.groupBy("path").agg(F.max_by("family", F.struct("n", "family")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
                  .where(F.col("all") > F.col("most")), "mixed-paths")
    half = BUCKET // 2
    rows = rows.join(sized(mixed), "path")
    small = rows.where(F.col("all") <= BUCKET).select("path", "key")
    # Every set outside the largest family meets all the others.
    large = rows.where(F.col("all") > BUCKET).select(
        "path", "key", (F.col("family") != F.col("main")).alias("outside"),
        F.ceil(F.col("all") / half).alias("parts"), F.ceil((F.col("all") - F.col("most")) / half).alias("sides"))
    part, side = (F.pmod(F.xxhash64("key"), n).alias(name) for name, n in (("part", "parts"), ("side", "sides")))
    others = large.select("path", "key", part, F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)).alias("side"))
    outside = large.where("outside").select("path", "key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), side)
    return small.unionByName(others.unionByName(outside).select(F.xxhash64("path", "part", "side").alias("path"), "key").distinct())


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of links of each set within a block or between two, and one link that joins it to the others."""
    for block in _groups(batches, "task"):
        keys, part = block["key"].to_numpy(), block["part"].to_numpy()
        items = [np.frombuffer(x, np.uint64) for x in block["items"]]
        sizes = np.array([len(x) for x in items])
        _, column, uses = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(items)), sizes)
        shared = uses[column] > 1
        order = np.argsort(column[shared], kind="stable")
        row, column = row[shared][order], np.cumsum(np.diff(column[shared][order], prepend=-1) > 0) - 1
        common, width = np.zeros((len(items), len(items)), np.float32), 4096
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            start, end = np.searchsorted(column, [at, at + width])
            held = np.zeros((len(items), width), np.float32)
            held[row[start:end], column[start:end] - at] = 1
            common += held @ held.T
        alike = common >= SIMILAR * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(alike, False)
        if part.min() != part.max():  # links within either block are counted by its own task
            alike &= part[:, None] != part
        roots = _roots(alike)
        yield pd.DataFrame({"key": keys, "root": keys[roots], "links": alike.sum(1)})


def verified(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``key``, ``root`` and ``links`` of the sets in ``members`` (``key``, ``spot`` of a document, ``family``), by full shingle sets."""
    spot = F.xxhash64(*locator(docs))
    items = F.arrow_udf(_items, "binary")("text")
    parts = members.groupBy("family").agg(F.ceil(F.count("key") / BLOCK).alias("parts"))
    members = members.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
    rows = docs.select(spot.alias("spot"), "text").join(sized(members), "spot").withColumn("items", items)
    # A block meets each other block of its family in a task of their own.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tasks = (rows.select("family", "key", "part", "items", other.alias("other"))
             .select(F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other")).alias("task"), "key", "part", "items"))
    return tasks.repartition("task").sortWithinPartitions("task").mapInPandas(_verify, "key long, root long, links long")


def _items(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(x).tobytes() for x in each_text(texts)], pa.binary())


def find_similar(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """The class of near duplicates that each document belongs to.

    ``docs`` has ``doc_id`` and ``text`` and is read from Parquet files.
    Documents are linked if their shingle sets have a Jaccard similarity of
    ``SIMILAR`` or more; linked documents share a class. Texts of fewer than
    five words have one shingle, and texts without words are linked to nothing.
    Other columns do not matter.

    Returns ``doc_id``, ``class_id`` (the largest id of the class), ``links``
    (other shingle sets that the document's set is linked to), ``copies``
    (documents with the same set), ``kept`` (true for one row of each class)
    and ``spot``, which names the row.
    """
    spot = F.xxhash64(*locator(docs))
    made = F.arrow_udf(_sketched, "key long, sketch binary")("text")
    rows = saved(docs.select(F.col("doc_id").cast("long"), spot.alias("spot"), made.alias("made"))
                 .select("doc_id", "spot", "made.*"), "sketches")
    sets = saved(rows.where("key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("spot").alias("spot")), "shingle-sets")
    sketches = saved(rows.select("spot", "sketch").join(sets, "spot").select("key", "sketch"), "set-sketches")
    families = components(candidate_links(sketches, recall))
    members = saved(families.join(sets, families["node"] == sets["key"]).select("key", "spot", F.col("root").alias("family")), "candidates")
    checked = saved(verified(docs, members), "verified")
    classes = components(checked.select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("key").agg(F.sum("links").alias("links"))
    sets = saved(sets.select("key", "copies").join(links, "key", "left").join(classes, F.col("key") == F.col("node"), "left")
                 .select("key", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "key").alias("root")), "classes")
    placed = saved(with_groups(rows.drop("sketch"), sets, "key", "copies").withColumns({
        "root": F.coalesce("root", "spot"), "links": F.coalesce("links", F.lit(0)), "copies": F.coalesce("copies", F.lit(1))}), "placed")
    keepers = saved(placed.groupBy("root").agg(
        F.max("doc_id").alias("class_id"), F.max_by("spot", F.coalesce("doc_id", F.lit(-(2 ** 63)))).alias("keeper"),
        F.count(F.lit(1)).alias("members")).where("members > 1"), "class-keepers")
    alone = F.col("members").isNull()
    return with_groups(placed, keepers, "root", "members").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), "links", "copies",
        (alone | (F.col("spot") == F.col("keeper"))).alias("kept"), "spot")


def without_similar(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """One document of each class of :func:`find_similar`, with the columns of ``docs``."""
    dropped = saved(find_similar(docs, recall).where("not kept").select(F.col("spot").alias("__spot")), "dropped-similar")
    return docs.join(sized(dropped), F.xxhash64(*locator(docs)) == dropped["__spot"], "left_anti")
