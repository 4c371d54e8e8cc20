"""Exact k-means over whole-number vectors of 64 components, by popcounts of bit planes.

A vector is kept as one 64-bit word for each bit of its numbers: bit i of plane
b is bit b of component i, and the last plane holds the signs. The dot product
of two vectors is then a weighted sum of the set bits that their planes share,
so distances are exact whole numbers, and results do not depend on how rows are
partitioned. Only centroids and one sum for each cluster and task leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.session import saved

#: Components of a vector: the bits of a plane.
WIDTH = 64
#: Steps into which one unit of a component is divided.
STEPS = 64
CLUSTERS, ROUNDS, SEED = 16, 3, 1
#: Components of more than this many bits could give distances beyond 64 bits.
MOST_BITS = 28
#: Vectors that are compared with the centroids together.
BLOCK = 4096


def to_planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes (n, ``bits``) of whole numbers (n, 64), in two's complement."""
    planes = [np.packbits((numbers >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(bits)]
    return np.stack(planes, axis=1).view(np.uint64).reshape(len(numbers), bits)


def plane_weights(bits: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(bits, dtype=np.int64)
    weights[-1] *= -1
    return weights


def plane_bits(planes: np.ndarray) -> np.ndarray:
    """Single bits (n, planes, 64)."""
    return np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")


def from_planes(planes: np.ndarray) -> np.ndarray:
    return np.einsum("npi,p->ni", plane_bits(planes), plane_weights(planes.shape[1]))


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot product of each vector of ``a`` with that of ``b`` in the same row, or with the only one; both are planes."""
    weights = plane_weights(a.shape[1])
    shared = np.bitwise_count(a[:, :, None] & b[:, None, :])
    return shared.reshape(len(a), -1).astype(np.int64) @ np.outer(weights, weights).ravel()


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the first of equally near ones), and its squared distance."""
    distances = np.stack([dot_products(c[None], c[None]) - 2 * dot_products(planes, c[None]) for c in centroids], axis=1)
    best = distances.argmin(1)
    return best, distances[np.arange(len(best)), best] + dot_products(planes, planes)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, part["planes"].flatten().to_numpy().view(np.uint64).reshape(len(part), -1)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, rows * width + 1, width, dtype=np.int32), values.view(np.int64).ravel())


def packed(vectors: DataFrame, steps: int = STEPS, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and bit ``planes`` of all vectors of 64 finite components, each rounded down to a ``steps``-th.

    Raises ``ValueError`` if a component needs more than ``MOST_BITS`` bits.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    kept = (vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
            .where((F.size("vector") == WIDTH) & finite).withColumn("vector", F.col("vector").cast("array<double>")))
    ends = kept.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    bits = max([2, *(int(np.floor(steps * x)).bit_length() + 1 for x in ends if x is not None)])
    if bits > MOST_BITS:
        raise ValueError(f"components need {bits} bits, more than {MOST_BITS}")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                numbers = np.floor(steps * part["vector"].flatten().to_numpy().reshape(-1, WIDTH)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part["vec_id"], _lists(to_planes(numbers, bits))], ["vec_id", "planes"])

    id_type = kept.schema["vec_id"].dataType.simpleString()
    return kept.mapInArrow(pack, f"vec_id {id_type}, planes array<long>")


def _sums(centroids: np.ndarray):
    """A function that adds up the vectors nearest to each centroid, in one row a cluster and task."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), WIDTH), np.int64)
        for _, planes in _blocks(batches):
            cluster, _ = nearest(planes, centroids)
            bits, weights = plane_bits(planes), plane_weights(planes.shape[1])
            for c in np.unique(cluster):
                counts[c] += (cluster == c).sum()
                totals[c] += weights @ bits[cluster == c].sum(0, dtype=np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), _lists(totals[used])], ["cluster", "n", "total"])
    return sums


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, planes in _blocks(batches):
            cluster, distance = nearest(planes, centroids)
            yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])
    return assign


def find_clusters(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                  vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The cluster of every vector of 64 finite components; other vectors are left out.

    The first centroids are the vectors whose hashed ids come first under
    ``seed``. A round assigns every vector to its nearest centroid, the smaller
    number on a tie, and moves each centroid to the mean of its vectors, rounded
    down; one without vectors stays. Fewer vectors than ``clusters`` give fewer
    clusters, and none give no rows. Null ids come last in the choice of the first
    centroids; repeated rows count each. Other columns do not matter.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in steps),
    ``cluster_inertia`` and ``inertia`` (sums of distances) and
    ``centroid_sha256``, a digest of the cluster's centroid.
    """
    spark = vectors.sparkSession
    rows = saved(packed(vectors, vec_id=vec_id, vector=vector), "vector-planes")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "planes").limit(clusters).select("planes").collect()
    result = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).join(
            spark.createDataFrame([], result), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    planes = np.array([r["planes"] for r in first], np.int64).view(np.uint64)
    centroids = from_planes(planes)
    for _ in range(rounds):
        sums = rows.mapInArrow(_sums(planes), "cluster long, n long, total array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(WIDTH)]).alias("total"))
        for row in sums.collect():
            centroids[row["cluster"]] = [t // row["n"] for t in row["total"]]
        planes = to_planes(centroids, planes.shape[1])
    placed = saved(rows.mapInArrow(_assign(planes), f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = [(c, n, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, n in inertia.items()]
    return placed.join(F.broadcast(spark.createDataFrame(described, result)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
