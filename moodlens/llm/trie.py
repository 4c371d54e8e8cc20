"""The prefix tree of conversations: which beginnings they share, and what sharing them saves.

Conversations are dealt out by the order of their turns, so that those with the
same beginning lie together. A task sorts its own as padded matrices of turn ids,
finds where nodes begin from the columns that change between neighbours, and adds
up every depth. Only nodes on the way to a task's first or last conversation can
go on in another task; their parts are added up by key afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.tables import sized
from moodlens.session import saved

#: Turns that one task works on.
SHARD_TURNS = 250_000
#: Columns of a matrix; longer conversations go on in the next one.
COLUMNS = 8
NO_ENDS = hashlib.sha256(b"").hexdigest()
_PAD = np.iinfo(np.int64).min
_NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: ``key`` names a node that may have parts in other tasks, ``parent`` such a node above.
_PARTS = _NODES + ", key string, parent string, size long, ends array<long>"


def turn_lists(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (two hashes and the bytes of each turn, in order) of the messages' conversations.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Null turns
    come first; equal ones are ordered by role and hash. Null roles and texts
    are empty. Messages without ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit("turn"), role).alias("b"),
                    F.octet_length(text).alias("size"))
    lists = (messages.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size"))).alias("turns"))


def _gather(parent: np.ndarray, depth: np.ndarray, whole: np.ndarray, children: np.ndarray, leaves: np.ndarray, tokens: np.ndarray) -> None:
    """Add the ``whole`` nodes' children, leaves and tokens to those above, deepest first; nodes are ordered by depth."""
    below = np.flatnonzero(whole & (parent >= 0))
    np.add.at(children, parent[below], 1)
    cuts = np.searchsorted(depth, np.arange(depth[-1] + 2))
    for start, end in zip(cuts[-2::-1], cuts[:0:-1]):
        level = start + np.flatnonzero(whole[start:end])
        leaves[level] += children[level] == 0
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(tokens, parent[level], tokens[level])


def _digest(convs: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, convs.tolist())).encode()).hexdigest()


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks])


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range of conversations (``conv_id``, ``ids`` with two hashes a turn, ``sizes``)."""
    rows = [b for b in batches if len(b)]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    convs, ids, sizes = table["conv_id"].to_numpy(), _flat(table["ids"]).reshape(-1, 2), _flat(table["sizes"])
    lengths = np.concatenate([c.value_lengths().to_numpy() for c in table["sizes"].chunks]).astype(np.int64)
    offsets = np.cumsum(lengths) - lengths

    # For each depth, its nodes' parents, members, smallest members and bytes of the last turn.
    levels = [([-1], [len(convs)], [convs.min()], [0])]
    empty = np.sort(convs[lengths == 0])
    ends = [(np.zeros(len(empty), np.int64), empty)]
    # Nodes on the way to the range's first and last conversation may go on elsewhere; a digest of their turns names them.
    edges, made, digests = {0: "root"}, 1, (hashlib.sha256(), hashlib.sha256())
    first, last = 0 if lengths.all() else -1, 0
    node, alive, at = np.zeros(len(convs), np.int64), np.flatnonzero(lengths), 0
    while len(alive):
        place = np.arange(at, at + COLUMNS)
        present = place < lengths[alive, None]
        spot = np.where(present, offsets[alive, None] + place, 0)
        turns = np.where(present[:, :, None], ids[spot], _PAD)
        order = np.lexsort([convs[alive], np.minimum(lengths[alive], at + COLUMNS + 1),
                            *turns.reshape(len(alive), -1).T[::-1], node[alive]])
        alive, present, spot, turns = alive[order], present[order], spot[order], turns[order]
        above, length = node[alive], lengths[alive]
        change = np.ones((len(alive), COLUMNS), bool)
        change[1:] = (turns[1:] != turns[:-1]).any(2)
        change[1:, 0] |= above[1:] != above[:-1]
        change = np.logical_or.accumulate(change, axis=1)
        outer = [*np.flatnonzero(above == first)[:1], -1][0], [-1, *np.flatnonzero(above == last)[-1:]][-1]
        for j in range(COLUMNS):
            starts = np.flatnonzero(change[:, j])
            count = np.diff(starts, append=len(alive))
            real = present[starts, j]
            levels.append((above[starts][real], count[real], np.minimum.reduceat(convs[alive], starts)[real], sizes[spot[starts, j]][real]))
            above = np.repeat(np.where(real, made + np.cumsum(real) - 1, -1), count)
            made += int(real.sum())
            over = length == at + j + 1
            ends.append((above[over], convs[alive][over]))
            for row, digest in zip(outer, digests):
                if row >= 0 and present[row, j]:
                    digest.update(turns[row, j].tobytes())
                    edges[int(above[row])] = digest.hexdigest()
        node[alive] = above
        at += COLUMNS
        first, last = (int(above[row]) if row >= 0 and length[row] > at else -1 for row in outer)
        alive = alive[length > at]

    parent, members, least, size = (np.concatenate(x).astype(np.int64) for x in zip(*levels))
    depth = np.repeat(np.arange(len(levels)), [len(x[0]) for x in levels])
    edge = np.isin(np.arange(made), list(edges))
    children, leaves, tokens = np.zeros(made, np.int64), np.zeros(made, np.int64), np.where(edge, 0, (members - 1) * size)
    _gather(parent, depth, ~edge, children, leaves, tokens)
    end_node, end_conv = (np.concatenate(x) for x in zip(*ends))
    order = np.argsort(end_node, kind="stable")
    cuts, end_conv = np.searchsorted(end_node[order], np.arange(made + 1)), end_conv[order]
    for part in (np.flatnonzero(~edge), np.flatnonzero(edge)):
        is_edge = bool(len(part)) and bool(edge[part[0]])
        up = parent[part]
        lists = [end_conv[cuts[n]:cuts[n + 1]] for n in part]
        yield from pa.table({
            "conv_id": least[part], "depth": depth[part],
            "parent_conv_id": pa.array(least[up], mask=edge[up] | (up < 0)),
            "n_convs": members[part], "n_children": children[part], "n_leaves": leaves[part], "saved_tokens": tokens[part],
            "ends_sha256": pa.array([None if is_edge else _digest(x) if len(x) else NO_ENDS for x in lists], pa.string()),
            "key": pa.array([edges.get(int(n)) for n in part], pa.string()),
            "parent": pa.array([edges.get(int(n)) for n in up], pa.string()),
            "size": size[part], "ends": pa.array(lists if is_edge else [None] * len(part), pa.list_(pa.int64()))}).to_batches()


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that lay in several ranges; each is one row by now."""
    rows = [b for b in batches if len(b)]
    if not rows:
        return
    table = pa.Table.from_batches(rows).sort_by("depth")
    key, least, depth, members = (table[x].to_numpy() for x in ("key", "conv_id", "depth", "n_convs"))
    places = {k: i for i, k in enumerate(key)}
    parent = np.array([places.get(k, -1) for k in table["parent"].to_pylist()])
    children, leaves, tokens = (table[x].to_numpy().copy() for x in ("n_children", "n_leaves", "saved_tokens"))
    tokens += (members - 1) * table["size"].to_numpy()
    _gather(parent, depth, np.ones(len(key), bool), children, leaves, tokens)
    yield from pa.table({"conv_id": least, "depth": depth, "parent_conv_id": pa.array(least[parent], mask=parent < 0), "n_convs": members,
                         "n_children": children, "n_leaves": leaves, "saved_tokens": tokens, "key": table["key"]}).to_batches()


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each key's conversations, from rows sorted by key and conversation; only one digest is open at a time."""
    now, digest = None, None
    for batch in batches:
        keys, convs = batch["key"].to_numpy(zero_copy_only=False), batch["conv_id"].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if keys[start] != now:
                if now is not None:
                    yield pa.RecordBatch.from_pydict({"key": [now], "ends_sha256": [digest.hexdigest()]})
                now, digest = keys[start], hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, convs[start:end].tolist())).encode())
    if now is not None:
        yield pa.RecordBatch.from_pydict({"key": [now], "ends_sha256": [digest.hexdigest()]})


def prefix_tree(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``conversations`` has a unique ``conv_id`` and ``turns`` as in
    :func:`turn_lists`; null or empty turns make a conversation that ends at the
    root. Other columns do not matter. Without conversations there are no nodes.

    Returns, for each node, ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members: conversations that begin so),
    ``n_children``, ``n_leaves`` (childless nodes below it or itself),
    ``saved_tokens`` (bytes that need no repeating if the subtree's nodes are
    stored once) and ``ends_sha256``, a digest of the members that end there.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = saved(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("ids"),
        F.col("turns.size").cast("array<long>").alias("sizes")), "turn-lists")
    total = rows.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = max(1, math.ceil(total / shard_turns))
    parts = saved(rows.repartitionByRange(shards, "ids", "conv_id").mapInArrow(_shard, _PARTS), "tree-parts")
    edges = parts.where("key is not null")
    merged = saved(edges.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("size").alias("size"),
        *[F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "tree-edges")
    # One row for each node on the way to a range's ends: their number grows with the ranges, not with the conversations.
    joined = merged.repartition(1).mapInArrow(_join_edges, _NODES.replace("ends_sha256", "key"))
    ends = (edges.select("key", F.explode("ends").alias("conv_id")).repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(_end_digests, "key string, ends_sha256 string"))
    joined = saved(joined.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))), "tree-edges")
    names = [x.split()[0] for x in _NODES.split(", ")]
    above = sized(joined.select(F.col("key").alias("parent"), F.col("conv_id").alias("above")))
    inner = parts.where("key is null").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return inner.select(*names).unionByName(joined.select(*names))
