"""Helpers shared by the corpus operators: scratch tables, Arrow groups, connected components."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tooltally.session import scratch_path

#: A side of a join is broadcast only when its counted rows stay under this bound;
#: 500,000 rows of a few longs are about 20 MB on each executor.
BROADCAST_ROWS = 500_000

#: Whether a query's shuffle files are removed when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables of one run in the cluster's shared checkpoint folder.

    Writing a table cuts its lineage, so a lost executor costs one stage, not the job. The shuffle
    files behind a table go as soon as it is written, not when the driver next collects garbage.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = scratch_path(spark, label)
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this object wrote and that nothing reads any more."""
        path = f"{self.root}/{name}"
        if path in self._made:
            self._made.discard(path)
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def join_ids(left: DataFrame, ids: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join with a stored table of ids: broadcast below ``BROADCAST_ROWS``, else a shuffle join."""
    return left.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids.hint("merge"), on, how)


def lean(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` for ``mapInArrow``, giving memory back to the system when its partition is done.

    Python workers live on between tasks, several for each core; without this, each keeps the most
    that any of its tasks needed.
    """
    def wrapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
            if trim:
                trim(0)
    return wrapped


def key_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key as one table, from batches sorted by ``keys``.

    Only the rows of the current key are held.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows - 1, dtype=bool)
        for c in cols:
            new |= c[1:] != c[:-1]
        cuts = np.concatenate(([0], np.flatnonzero(new) + 1, [batch.num_rows]))
        if held and last != tuple(c[0] for c in cols):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
        last = tuple(c[-1] for c in cols)
    if held:
        yield pa.Table.from_batches(held)


def deal_by(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Rows of equal ``keys`` in one partition, each partition sorted by keys, then ``order``."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *(order or []))


def spanning_labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the lowest index it reaches."""
    n = len(linked)
    label = np.arange(n)
    linked = linked | np.eye(n, dtype=bool)
    while True:
        new = np.where(linked, label[None, :], n).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


class Forest:
    """Union-find whose trees hang from their smallest node."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        while (p := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[p]
        return x

    def link(self, a: Iterable[int], b: Iterable[int]) -> None:
        for x, y in zip(a, b):
            x, y = self.root(x), self.root(y)
            if x != y:
                self.parent[max(x, y)] = min(x, y)

    def edges(self) -> pa.RecordBatch:
        """An edge from each node to its root."""
        pairs = np.array([(x, r) for x in self.parent if (r := self.root(x)) != x], dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges by edges to the smallest node they connect."""
    forest = Forest()
    for batch in batches:
        forest.link(batch.column(0).to_pylist(), batch.column(1).to_pylist())
    yield forest.edges()


def components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, root) for every node of ``edges`` (two long columns); root is the smallest node reached.

    Each partition first contracts its own edges. Then alternate large-star and small-star
    steps until nothing changes; their number grows with the logarithm of the longest path.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    current = scratch.save(edges.mapInArrow(lean(_forest), "a long, b long"), f"{name}-0")
    step, before = 0, None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")).where("a <> b")
        step += 1
        current = scratch.save(small.distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select("b", "b").distinct())
