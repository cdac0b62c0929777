"""Clusters around centroids, in exact whole numbers, over blocks of neighbouring vectors.

Vectors are put in the order of a Hilbert curve and cut into blocks, each stored
with the smallest and largest value of every component: its box. In a round, the
distance from a centroid to the nearest and to the farthest point of a box tells
which centroids can be nearest to any vector in it; only those are compared with
the vectors, all at once. How many drop out depends on how clustered the vectors
are; the result does not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.folders import stored

SCALE = 256
BLOCK = 256
BITS = 2
# Larger whole numbers could make squared distances exceed 64 bits.
LARGEST = 1 << 27
_EXACT_IN_DOUBLES = 1 << 22
_RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of cell numbers below 2**bits, as bytes that sort like it.

    From the highest bit down, the axes of each cell are mirrored and swapped so
    that the curve enters it where it left the one before (Skilling's method).
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axes[axis] ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[-1])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turned
    planes = [(axes >> level & 1).astype(np.uint8) for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T, axis=1)


def whole_vectors(embeddings: DataFrame, components: int) -> DataFrame:
    """`vec_id` and `vector`, floor(256 x) of each component x, of the rows that have all components.

    Left out are vectors of another length, with a null or without a finite value,
    and those beyond LARGEST, whose distances no 64-bit number holds.
    """
    usable = (F.size("embedding") == components) & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * SCALE < LARGEST))
    return embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))


def _matrix(column: pa.Array, components: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, components)


def blocks(vectors: DataFrame, components: int) -> DataFrame:
    """Vectors packed in blocks of BLOCK neighbours: `ids`, `vectors`, and the box `low`, `high`."""
    span = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, width = span[0] or 0, (span[1] or 0) - (span[0] or 0) + 1

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["vector"], components)
            keys = hilbert_keys((matrix.astype(np.int64) - low) * (1 << BITS) // width, BITS)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([row.tobytes() for row in matrix.astype("<i4")], pa.binary()),
                 pa.array([key.tobytes() for key in keys], pa.binary())], ["vec_id", "vector", "key"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = [], []
            for first in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(first, BLOCK)
                data = b"".join(rows["vector"].to_pylist())
                matrix = np.frombuffer(data, "<i4").reshape(-1, components)
                ids.append(rows["vec_id"].to_pylist())
                parts.append((data, matrix.min(axis=0).tobytes(), matrix.max(axis=0).tobytes()))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.list_(pa.int64())), *(pa.array(column, pa.binary()) for column in zip(*parts))],
                    ["ids", "vectors", "low", "high"])

    # Equal vectors have equal keys; their ids deal them over several ranges.
    rows = stored(vectors.mapInArrow(keyed, "vec_id long, vector binary, key binary"), "hilbert-keys")
    return stored(rows.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id")
                  .mapInArrow(packed, "ids array<long>, vectors binary, low binary, high binary"), "vector-blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a point of the box, ties included."""
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((nearest ** 2).sum(axis=1) <= (farthest ** 2).sum(axis=1).min())


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, nearest centroids and squared distances of each block."""
    for row in range(batch.num_rows):
        low, high, vectors = (np.frombuffer(batch[name][row].as_buffer(), "<i4").astype(np.int64)
                              for name in ("low", "high", "vectors"))
        vectors = vectors.reshape(-1, centroids.shape[1])
        chosen = candidates(low, high, centroids)
        some = centroids[chosen]
        # Doubles hold these sums exactly, and multiply faster, while components are small.
        small = max(np.abs(low).max(), np.abs(high).max(), np.abs(some).max()) < _EXACT_IN_DOUBLES
        kind = np.float64 if small else np.int64
        products = vectors.astype(kind) @ some.T.astype(kind)
        distances = (vectors ** 2).sum(axis=1)[:, None] - 2 * products.astype(np.int64) + (some ** 2).sum(axis=1)
        nearest = distances.argmin(axis=1)
        yield batch["ids"][row].values, vectors, chosen[nearest], distances[np.arange(len(nearest)), nearest]


def _summary(packed: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Of each cluster that has vectors: their number, summed distance and summed components."""
    count, components = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes, far = np.zeros(centroids.shape, np.int64), np.zeros(count, np.int64), [0] * count
        for batch in batches:
            for _, vectors, nearest, distances in _assigned(batch, centroids):
                np.add.at(sums, nearest, vectors)
                sizes += np.bincount(nearest, minlength=count)
                for cluster in np.unique(nearest).tolist():
                    far[cluster] += sum(distances[nearest == cluster].tolist())
        held = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(sizes[held]), pa.array([str(far[c]) for c in held]),
             pa.array(sums[held].tolist(), pa.list_(pa.int64()))], ["cluster", "size", "distance", "sums"])

    def total(column: F.Column) -> F.Column:
        return F.sum(column.cast("decimal(38,0)"))

    rows = packed.mapInArrow(summed, "cluster int, size long, distance string, sums array<long>").groupBy("cluster").agg(
        total(F.col("size")), total(F.col("distance")), *[total(F.col("sums")[i]) for i in range(components)]).collect()
    return {row[0]: (int(row[1]), int(row[2]), [int(value) for value in row[3:]]) for row in rows}


def cluster(embeddings: DataFrame, count: int = 40, rounds: int = 5, components: int = 64, seed: str = "2") -> DataFrame:
    """Per usable vector of (vec_id, embedding): `cluster`, squared `distance`, sums of it, and its centroid's digest.

    Centroids start as the `count` vectors whose `seed:vec_id` has the smallest
    SHA-256 (rows without an id come last; fewer vectors make fewer centroids). Each
    round takes every vector to its nearest centroid, of equally near ones that
    with the smaller number, and moves centroids to the floor of their vectors'
    mean; an empty one stays. `cluster_inertia` and `inertia` sum the distances of
    the last assignment; beyond 64 bits they are an error. Without usable vectors
    the result is empty. Only centroids, `count` rows, pass through the driver.
    """
    vectors = whole_vectors(embeddings, components)
    packed = blocks(vectors, components)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(order.asc_nulls_last(), "vector").limit(count).collect()
    if not start:
        return embeddings.sparkSession.createDataFrame([], _RESULT)
    centroids = np.array([row["vector"] for row in start], np.int64)
    for _ in range(rounds):
        for number, (size, _, sums) in _summary(packed, centroids).items():
            centroids[number] = [value // size for value in sums]
    inertia = {number: distance for number, (_, distance, _) in _summary(packed, centroids).items()}
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, nearest, distances in _assigned(batch, centroids):
                clusters = nearest.tolist()
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(nearest, pa.int32()), pa.array(distances), pa.array([inertia[c] for c in clusters], pa.int64()),
                     pa.array([sum(inertia.values())] * len(clusters), pa.int64()), pa.array([digests[c] for c in clusters])],
                    ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return packed.mapInArrow(named, _RESULT)
