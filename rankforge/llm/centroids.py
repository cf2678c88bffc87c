"""Exact k-means over bit planes.

A vector's components become integers, and bit b of all 64 components is packed into one 64-bit word, the
vector's plane b. The dot product of two vectors is then a weighted sum of the number of ones that their
planes share, so distances are exact at the cost of an AND and a count for each pair of planes. Planes also
give the exact sums of a cluster's components. Only these sums, one row for each cluster, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.scratch import stored

WIDTH = 64
#: Scaled components of at most so many bits, sign aside, keep every squared distance within a bigint.
MOST_BITS = 27
BLOCK = 8192


def plane_weights(planes: int) -> np.ndarray:
    """What a one in each plane is worth; the last plane holds the signs."""
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 integers as rows of ``planes`` 64-bit words."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def dot_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The exact dot product of every row with every other, from their planes."""
    weights = plane_weights(rows.shape[1])
    total = np.zeros((len(rows), len(others)), np.int64)
    for b, weight in enumerate(weights):
        for c, other in enumerate(weights):
            total += weight * other * np.bitwise_count(rows[:, b, None] & others[None, :, c]).astype(np.int64)
    return total


def component_sums(rows: np.ndarray) -> np.ndarray:
    """The sums of the 64 components over all rows, from the ones in each place of each plane."""
    bits = np.unpackbits(np.ascontiguousarray(rows).view(np.uint8).reshape(*rows.shape, 8), axis=2, bitorder="little")
    return plane_weights(rows.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def _read(column: pa.Array, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, planes)


@dataclass(frozen=True)
class Centroids:
    """Centroids as integers (scaled components), and the number of planes that hold any vector."""

    values: np.ndarray
    planes: int

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest centroid; of equals the first."""
        own = np.zeros(len(rows), np.int64)
        weights = plane_weights(self.planes)
        for b, weight in enumerate(weights):
            for c, other in enumerate(weights):
                own += weight * other * np.bitwise_count(rows[:, b] & rows[:, c]).astype(np.int64)
        distances = own[:, None] - 2 * dot_products(rows, to_planes(self.values, self.planes)) + (self.values**2).sum(axis=1)
        cluster = distances.argmin(axis=1)
        return cluster, distances[np.arange(len(rows)), cluster]

    def digests(self) -> list[str]:
        """SHA-256 of each centroid's components, written in decimal and joined by commas."""
        return [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in self.values.tolist()]


def packed_vectors(vectors: DataFrame, scale: int = 1024) -> tuple[DataFrame, int]:
    """(vec_id, planes) of every vector of 64 finite components, stored, and the number of planes."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = vectors.where((F.size("embedding") == WIDTH) & finite).select("vec_id", entries.alias("entries"))
    low, high = whole.agg(F.min(F.array_min("entries")), F.max(F.array_max("entries"))).first()
    most = max(abs(int(np.floor(scale * (x or 0.0)))) for x in (low, high))
    if most.bit_length() > MOST_BITS:
        raise ValueError(f"components up to {most / scale:g} are too large for exact distances in a bigint")
    planes = most.bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                values = part.column("entries").flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
                rows = to_planes(np.floor(scale * values).astype(np.int64), planes)
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array([r.tobytes() for r in rows], pa.binary())], ["vec_id", "planes"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return stored(whole.mapInArrow(pack, f"vec_id {kind}, planes binary"), "planes"), planes


def _totals(rows: DataFrame, centroids: Centroids) -> dict[int, tuple]:
    """By cluster: its number of vectors, summed distance and summed components."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(centroids.values)
        sums = np.zeros((count, 2 + WIDTH), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                planes = _read(batch.column("planes").slice(first, BLOCK), centroids.planes)
                cluster, distance = centroids.nearest(planes)
                for c in np.unique(cluster):
                    own = cluster == c
                    sums[c] += np.concatenate([[own.sum(), distance[own].sum()], component_sums(planes[own])])
        found = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *(pa.array(column) for column in sums[found].T)], ["cluster", *names])

    names = ["n", "distance", *(f"c{i}" for i in range(WIDTH))]
    parts = rows.select("planes").mapInArrow(add_up, "cluster int, " + ", ".join(f"{name} bigint" for name in names))
    return {r[0]: tuple(r)[1:] for r in parts.groupBy("cluster").agg(*(F.sum(name) for name in names)).collect()}


def first_centroids(rows: DataFrame, planes: int, count: int, seed: int) -> Centroids:
    """The vectors with the smallest hashes of ``seed:vec_id``, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    # collecting the limit itself would send the first rows of every partition to the driver
    chosen = stored(rows.select(key.alias("key"), "planes").orderBy(F.col("key").asc_nulls_last(), "planes").limit(count), "first-centroids")
    found = [bytes(r.planes) for r in sorted(chosen.collect(), key=lambda r: (r.key is None, r.key, bytes(r.planes)))]
    rows_found = np.frombuffer(b"".join(found), "<u8").reshape(-1, planes)
    return Centroids(np.array([component_sums(r[None]) for r in rows_found], np.int64).reshape(-1, WIDTH), planes)


def _of_cluster(values: list, kind: str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("found.cluster") + 1)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster vectors by exact k-means on components scaled by ``scale`` and rounded down.

    Reads ``vec_id`` and ``embedding`` (an array of numbers); other columns are ignored. Vectors that are
    null, have other than 64 components, or hold a null or a value that is not finite are left out.
    Centroids start as vectors chosen by a hash of their id. Each round assigns every vector to its nearest
    centroid, of equally near ones the first, and moves each centroid to the mean of its vectors, rounded
    down. A centroid without vectors stays.

    Returns one row per vector: vec_id, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all) and centroid_sha256. Repeated rows count each. With fewer vectors
    than ``clusters`` there are as many clusters as vectors. An empty table gives an empty result. Components
    so large that squared distances would not fit a bigint (above 131,071 at the default scale) are an error.
    """
    rows, planes = packed_vectors(vectors, scale)
    centroids = first_centroids(rows, planes, clusters, seed)
    for _ in range(rounds if len(centroids.values) else 0):
        values = centroids.values.copy()
        for cluster, (n, _, *sums) in _totals(rows, centroids).items():
            values[cluster] = [s // n for s in sums]
        centroids = Centroids(values, planes)
    inertia = {cluster: total[1] for cluster, total in (_totals(rows, centroids) if len(centroids.values) else {}).items()}

    @F.arrow_udf("struct<cluster:int,distance:bigint>")
    def nearest(column: pa.Array) -> pa.Array:
        parts = [centroids.nearest(_read(column.slice(first, BLOCK), planes)) for first in range(0, len(column), BLOCK)]
        cluster, distance = (np.concatenate([np.zeros(0, np.int64), *(p[k] for p in parts)]) for k in (0, 1))
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["cluster", "distance"])

    by_cluster = [inertia.get(c, 0) for c in range(len(centroids.values))]
    return rows.select("vec_id", nearest("planes").alias("found")).select(
        "vec_id",
        "found.cluster",
        "found.distance",
        _of_cluster(by_cluster, "bigint").alias("cluster_inertia"),
        F.lit(sum(by_cluster)).cast("bigint").alias("inertia"),
        _of_cluster(centroids.digests(), "string").alias("centroid_sha256"),
    )
