"""K-means over large vector sets that rescans only the vectors whose assignment may have changed.

Vectors stay in blocks.  In each block every cluster keeps a heap of its vectors,
ordered by gap: how much nearer the own centroid is than any other.  When
centroids move, a gap can shrink by no more than the way that the own centroid and
the fastest other one went.  That way is added up per cluster (its drift), so one
comparison with the top of the heap tells which gaps have run out; only those
vectors are popped and measured again.

All arithmetic that decides a result is on integers, so results do not depend on
how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpointed, read_table

CLUSTERS, ROUNDS, DIMENSIONS = 8, 10, 64
#: A component x becomes floor(SCALE * x).
SCALE = 1024
#: Bound of a component after scaling; squared distances of longer vectors would not fit in 64 bits.
LARGEST = 1 << 27
SEED = 3
#: Gaps are compared as doubles; this covers their rounding.
SLACK = 1e-3

_BLOCK = ("ids binary, known binary, vectors binary, width int, cluster binary, gap binary, heap binary, "
          "sums array<long>")


@dataclass
class Centroids:
    """Integer centroids, with the drift of each cluster since the start."""

    places: np.ndarray
    drift: np.ndarray

    def moved(self, places: np.ndarray) -> Centroids:
        """The centroids at their new places; a gap shrinks by the own way plus the longest other way."""
        way = np.sqrt(((places - self.places).astype(float) ** 2).sum(axis=1))
        first = int(way.argmax())
        others = np.full(len(way), way[first])
        others[first] = np.delete(way, first).max(initial=0)
        return Centroids(places, self.drift + way + others)


def squared_distances(vectors: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors, one column for each centroid."""
    far = max(int(np.abs(vectors).max(initial=0)), int(np.abs(places).max(initial=0)))
    if 4 * far * far * vectors.shape[1] < 1 << 52:  # every step is a whole number that a double holds
        x, c = vectors.astype(float), places.astype(float)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors.astype(np.int64) - c) ** 2).sum(axis=1) for c in places], axis=1)


def _heaps(cluster: np.ndarray, gap: np.ndarray) -> np.ndarray:
    """The rows by cluster, each cluster's in ascending order of gap: an ascending array is a heap."""
    return np.lexsort((gap, cluster)).astype(np.int32)


def _expired(heap: np.ndarray, cluster: np.ndarray, gap: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """Pop the rows whose gap has run out from each cluster's heap."""
    starts = np.searchsorted(cluster[heap], np.arange(len(drift) + 1))
    return np.concatenate([heap[a: a + np.searchsorted(gap[heap[a:b]], limit + SLACK, "right")]
                           for a, b, limit in zip(starts[:-1], starts[1:], drift)])


def _totals(vectors: np.ndarray, cluster: np.ndarray, k: int) -> np.ndarray:
    """For each cluster, the sum of its vectors and their number."""
    out = np.zeros((k, vectors.shape[1] + 1), np.int64)
    for c in np.unique(cluster):
        own = vectors[cluster == c]
        out[c, :-1], out[c, -1] = own.sum(axis=0, dtype=np.int64), len(own)
    return out


def _rescan(vectors, cluster, gap, rows, at: Centroids) -> None:
    """Put ``rows`` to their nearest centroid (the first, if several) and measure their gaps anew."""
    distance = squared_distances(vectors[rows], at.places)
    nearest = distance.argmin(axis=1)
    own = np.take_along_axis(distance, nearest[:, None], 1)[:, 0]
    np.put_along_axis(distance, nearest[:, None], np.iinfo(np.int64).max, 1)
    cluster[rows] = nearest
    gap[rows] = np.sqrt(distance.min(axis=1).astype(float)) - np.sqrt(own.astype(float)) + at.drift[nearest]


def _start(at: Centroids, scale: int):
    """Turn rows ``(vec_id, embedding)`` into blocks, all vectors scanned once."""
    k = len(at.places)

    def blocks(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            vectors = np.floor(scale * values).astype(np.int32).reshape(batch.num_rows, -1)
            if np.abs(vectors).max() < 1 << 15:
                vectors = vectors.astype(np.int16)
            cluster, gap = np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
            _rescan(vectors, cluster, gap, np.arange(len(vectors)), at)
            ids = batch.column(0)
            yield _block(ids.fill_null(0).to_numpy().tobytes(), np.asarray(ids.is_valid()).tobytes(), vectors,
                         cluster, gap, _heaps(cluster, gap), _totals(vectors, cluster, k))

    return blocks


def _block(ids: bytes, known: bytes, vectors, cluster, gap, heap, sums) -> pa.RecordBatch:
    values = (ids, known, vectors.tobytes(), vectors.itemsize, cluster.tobytes(), gap.tobytes(), heap.tobytes())
    names = [part.split()[0] for part in _BLOCK.split(", ")]
    arrays = [pa.array([v]) for v in values]
    arrays[3] = arrays[3].cast(pa.int32())
    return pa.RecordBatch.from_arrays([*arrays, pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))], names)


def _opened(row: dict, dimensions: int):
    vectors = np.frombuffer(row["vectors"], f"i{row['width']}").reshape(-1, dimensions)
    return (vectors, np.frombuffer(row["cluster"], np.int32).copy(), np.frombuffer(row["gap"]).copy(),
            np.frombuffer(row["heap"], np.int32))


def _advance(at: Centroids, dimensions: int):
    """Bring blocks up to the moved centroids; the sums change only by the vectors that change their cluster."""
    k = len(at.places)

    def blocks(batches):
        for batch in batches:
            for row in batch.to_pylist():
                vectors, cluster, gap, heap = _opened(row, dimensions)
                sums = np.array(row["sums"], np.int64).reshape(k, -1)
                rows = _expired(heap, cluster, gap, at.drift)
                if len(rows):
                    before = cluster[rows]
                    _rescan(vectors, cluster, gap, rows, at)
                    gone = rows[cluster[rows] != before]
                    sums += _totals(vectors[gone], cluster[gone], k)
                    sums -= _totals(vectors[gone], before[cluster[rows] != before], k)
                    heap = _heaps(cluster, gap)
                yield _block(row["ids"], row["known"], vectors, cluster, gap, heap, sums)

    return blocks


def _members(places: np.ndarray, dimensions: int):
    """One row for each vector, with its exact squared distance."""
    def rows(batches):
        for batch in batches:
            for row in batch.to_pylist():
                vectors, cluster, _, _ = _opened(row, dimensions)
                distance = np.zeros(len(vectors), np.int64)
                for c in np.unique(cluster):
                    distance[cluster == c] = squared_distances(vectors[cluster == c], places[c: c + 1])[:, 0]
                ids = pa.array(np.frombuffer(row["ids"], np.int64), mask=~np.frombuffer(row["known"], bool))
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    return rows


def first_centroids(vectors: DataFrame, k: int, scale: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose seeded ids have the smallest SHA-256, fewer if there are not so many."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(key.asc_nulls_last(), "embedding").limit(k).collect()
    return np.floor(scale * np.array([row.embedding for row in rows], float)).astype(np.int64)


def _new_places(blocks: DataFrame, at: Centroids) -> np.ndarray:
    """Floored means of the clusters; an empty one keeps its place."""
    k = len(at.places)
    rows = (blocks.select(F.posexplode("sums")).groupBy("pos")
            .agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect())
    totals = np.zeros(k * (at.places.shape[1] + 1), object)
    for row in rows:
        totals[row.pos] = int(row.total)
    totals = totals.reshape(k, -1)
    return np.array([old if not t[-1] else [x // t[-1] for x in t[:-1]] for t, old in zip(totals, at.places)], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` for the vectors of ``vectors(vec_id, embedding, ...)``, and the centroids.

    Left out are null vectors, those of another length, and those with a component
    that is null, not finite or beyond ``LARGEST / scale``.  A null ``vec_id`` and
    repeated rows are kept.  ``distance`` is squared and counts scaled units.  Blocks
    are kept on the executors between rounds and are computed again if one is lost.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        (F.size("embedding") == dimensions)
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST / scale, F.lit(False))))
    places = first_centroids(usable, k, scale, seed)
    if not len(places):
        return usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), places
    at = Centroids(places, np.zeros(len(places)))
    blocks, before = usable.mapInArrow(_start(at, scale), _BLOCK).persist(StorageLevel.MEMORY_AND_DISK), None
    for _ in range(rounds):
        at = at.moved(_new_places(blocks, at))  # computes the blocks, so the ones before are no longer needed
        if before:
            before.unpersist()
        before, blocks = blocks, blocks.mapInArrow(_advance(at, dimensions), _BLOCK).persist(
            StorageLevel.MEMORY_AND_DISK)
    members = checkpointed(blocks.mapInArrow(_members(at.places, dimensions), "vec_id long, cluster int, distance long"))
    for kept in filter(None, (before, blocks)):
        kept.unpersist()
    return members, at.places


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with the sums of its cluster and of all, and a centroid digest."""
    members, places = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    sums = {r.cluster: int(r.total) for r in members.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    clusters = [(c, sums.get(c, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, place)).encode()).hexdigest())
                for c, place in enumerate(places.tolist())]
    about = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
