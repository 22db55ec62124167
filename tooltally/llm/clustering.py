"""Exact k-means on an integer grid with the Shallot search.

Every vector remembers its nearest and second-nearest centroid, an upper bound of its distance
to the nearest and a lower bound of its distance to all others. Centroids that moved loosen the
bounds; only vectors whose bounds overlap search again. The search starts from the closer of the
two remembered centroids and walks that one's neighbours by distance, in a ball that shrinks with
every closer centroid found. What it meets is compared by exact integer distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tooltally.llm.common import Scratch

#: Grid steps for one unit of a component.
GRID = 1024
#: Largest grid value: squared distances of up to 64 components then fit into 64 bits.
LIMIT = 1 << 27
#: Bounds are floating point; they rule a centroid out only by more than this share.
SLACK = 1e-9


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


class Centroids:
    """Centroids of a round, how far each moved, and each one's neighbours by distance."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points = points
        count = len(points)
        self.moved = np.zeros(count) if before is None else np.sqrt(_squared(points, before).astype(float))
        self.gaps = np.sqrt(np.array([_squared(points, p) for p in points], dtype=float).reshape(count, count))
        apart = self.gaps + np.diag(np.full(count, -1.0))  # itself first, also among equal centroids
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.half = self.gaps[np.arange(count), self.order[:, 1]] / 2 if count > 1 else np.full(count, np.inf)

    def loosen(self, nearest: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds that hold after the centroids' last move."""
        farthest = int(np.argmax(self.moved))
        rest = np.delete(self.moved, farthest).max(initial=0.0)
        return upper + self.moved[nearest], lower - np.where(nearest == farthest, rest, self.moved[farthest])

    def assign(self, vectors: np.ndarray, nearest: np.ndarray, second: np.ndarray, upper: np.ndarray,
               lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The same four columns with the nearest centroid right; of equally near ones the first wins."""
        nearest, second = nearest.copy(), second.copy()
        upper, lower = self.loosen(nearest, upper, lower)

        def unsure(rows: np.ndarray) -> np.ndarray:
            return rows[upper[rows] * (1 + SLACK) >= np.maximum(lower[rows], self.half[nearest[rows]]) * (1 - SLACK)]

        rows = unsure(np.arange(len(vectors)))
        own = _squared(vectors[rows], self.points[nearest[rows]])
        upper[rows] = np.sqrt(own)
        still = np.isin(rows, unsure(rows), assume_unique=True)
        rows, own = rows[still], own[still]
        if not len(rows):
            return nearest, second, upper, lower
        # (distance, number) of the best and the next centroid; the search starts from the best
        best, first = own, nearest[rows]
        after, runner = _squared(vectors[rows], self.points[second[rows]]), second[rows]
        swap = (after < best) | (after == best) & (runner < first)
        best, after = np.where(swap, after, best), np.where(swap, best, after)
        first, runner = np.where(swap, runner, first), np.where(swap, first, runner)
        start, radius = first.copy(), np.sqrt(best)
        walking = np.arange(len(rows))
        for rank in range(1, len(self.points)):
            found = self.order[start[walking], rank]
            inside = self.gaps[start[walking], found] <= (radius[walking] + np.sqrt(after[walking])) * (1 + SLACK)
            walking, found = walking[inside], found[inside]
            if not len(walking):
                break
            distance = _squared(vectors[rows[walking]], self.points[found])
            b, f, a, r = best[walking], first[walking], after[walking], runner[walking]
            wins = (distance < b) | (distance == b) & (found < f)
            follows = ~wins & (found != f) & ((distance < a) | (distance == a) & (found < r))
            after[walking] = np.where(wins, b, np.where(follows, distance, a))
            runner[walking] = np.where(wins, f, np.where(follows, found, r))
            best[walking], first[walking] = np.where(wins, distance, b), np.where(wins, found, f)
        nearest[rows], second[rows] = first, runner
        upper[rows], lower[rows] = np.sqrt(best), np.sqrt(after)
        return nearest, second, upper, lower


def _assigned(batch: pa.RecordBatch, centroids: Centroids) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """A batch's vectors, their clusters so far (-1: none yet) and their new state."""
    count, dimensions = centroids.points.shape
    vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)
    old, second, upper, lower = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(2, 6))
    new = old < 0
    return vectors, old, centroids.assign(vectors, np.where(new, 0, old), np.where(new, min(1, count - 1), second), upper, lower)


def _round(centroids: Centroids):
    """Assign a partition's vectors; its last rows hold what clusters gained and lost."""
    count, dimensions = centroids.points.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dimensions), dtype=np.int64), np.zeros(count, dtype=np.int64)
        names, kind = None, None
        for batch in batches:
            names, kind = [*batch.schema.names, "sums", "size"], batch.schema
            vectors, old, state = _assigned(batch, centroids)
            moved = np.flatnonzero(state[0] != old)
            for k in np.unique(np.concatenate((state[0][moved], old[moved]))):
                if k >= 0:
                    came, went = moved[state[0][moved] == k], moved[old[moved] == k]
                    sums[k] += vectors[came].sum(axis=0) - vectors[went].sum(axis=0)
                    sizes[k] += len(came) - len(went)
            state = [pa.array(c, t) for c, t in zip(state, (pa.int32(), pa.int32(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *state, pa.nulls(len(vectors), pa.list_(pa.int64())),
                                              pa.nulls(len(vectors), pa.int64())], names=names)
        changed = np.flatnonzero(sums.any(axis=1) | (sizes != 0))
        if len(changed):
            blank = [pa.nulls(len(changed), kind.field(k).type) for k in range(6)]
            blank[2] = pa.array(changed, pa.int32())
            yield pa.RecordBatch.from_arrays([*blank, pa.array(sums[changed].tolist(), pa.list_(pa.int64())),
                                              pa.array(sizes[changed])], names=names)
    return run


def _finish(centroids: Centroids):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, _, (nearest, *_) = _assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nearest, pa.int32()), pa.array(_squared(vectors, centroids.points[nearest]))],
                names=["id", "cluster", "distance"])
    return run


def _long(n: int) -> int | None:
    return n if n < 1 << 63 else None


def _grid(vector: Column, dimensions: int) -> tuple[Column, Column]:
    """Whether a vector can be clustered, and its place on the integer grid."""
    number = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    place = F.transform(number, lambda x: F.floor(F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x * GRID))).cast("int"))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False)), place


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per clustered vector: ``id_col``, ``cluster``, ``distance``, and its cluster's figures.

    Components x count as floor(1024 x). The first centroids are the vectors whose ids, after ``seed``
    and a colon, have the smallest SHA-256; fewer vectors than ``clusters`` make fewer centroids. Each
    round assigns every vector to its nearest centroid (ties: the smaller number) and moves each
    centroid to the floor of its vectors' mean; one without vectors stays. ``distance`` is squared;
    ``cluster_inertia`` and ``inertia`` are its sums over the cluster and over all (null beyond 64
    bits); ``centroid_sha256`` is the hash of the final centroid's components, joined by commas.

    Vectors that are null, of another length than ``dimensions`` (64 at most) or hold null or
    non-finite numbers are left out. Repeated rows count each; a null id is a vector like others.
    Components beyond 131,072 in size count as that. An empty table gives an empty result.
    """
    if not 0 < dimensions <= 64 or clusters < 1:
        raise ValueError("dimensions must be 1 to 64 and clusters at least 1")
    spark = vectors.sparkSession
    scratch = Scratch(spark, "clusters")
    fit, place = _grid(F.col(vector_col), dimensions)
    points = vectors.where(fit).select(F.col(id_col).alias("id"), place.alias("vector"))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = points.orderBy(key.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = Centroids(np.array([r.vector for r in first], dtype=np.int64).reshape(-1, dimensions))
    state = points.select("id", "vector", F.lit(-1).alias("nearest"), F.lit(-1).alias("second"),
                          F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    kind = points.schema["id"].dataType.simpleString()
    schema = f"id {kind}, vector array<int>, nearest int, second int, upper double, lower double, sums array<long>, size long"
    sums, sizes = np.zeros(centroids.points.shape, dtype=object), np.zeros(len(first), dtype=object)
    for k in range(rounds if first else 0):
        after = scratch.save(state.mapInArrow(_round(centroids), schema), f"round-{k}")
        if k:
            scratch.drop(f"round-{k - 1}")
        # sums of whole numbers per cluster and component: clusters x dimensions rows
        gains = after.where("sums is not null").select("nearest", F.posexplode(F.concat("sums", F.array("size")))) \
            .groupBy("nearest", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("gain")).collect()
        state = after.where("sums is null").drop("sums", "size")
        if not gains:  # no vector moved: further rounds change nothing
            centroids = Centroids(centroids.points)
            break
        for r in gains:
            if r.pos == dimensions:
                sizes[r.nearest] += int(r.gain)
            else:
                sums[r.nearest, r.pos] += int(r.gain)
        moved = [[s // n for s in total] if n else old for total, n, old in zip(sums, sizes, centroids.points.tolist())]
        centroids = Centroids(np.array(moved, dtype=np.int64), centroids.points)
    placed = scratch.save(state.mapInArrow(_finish(centroids), f"id {kind}, cluster int, distance long"), "placed")
    inertia = {r.cluster: int(r.total) for r in placed.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    figures = [(k, _long(n), _long(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids.points[k])).encode()).hexdigest())
               for k, n in inertia.items()]
    figures = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.withColumnRenamed("id", id_col).join(F.broadcast(figures), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark, sf_dir: str) -> DataFrame:
    """The embeddings of 64 components in eight clusters, after ten rounds."""
    return cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
