"""Near-duplicate embeddings through spherical-cap filters.

Filters are directions; a vector passes those it points along closely enough. They form a product
code: each direction joins one random codeword for either half of the vector, so the list of
filters that a vector passes is decoded from few codeword products. Similar vectors pass common
filters. Filters with the same first codeword are joined in one place, so a vector travels once for
each of these codewords, not for each filter; vectors that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tooltally.llm.common import Forest, Scratch, components, deal_by, key_runs, lean, spanning_labels

#: Codewords for each half; their pairs are the filters.
CODEWORDS = 256
#: Filters that every vector passes at least: more find more of the links just above the threshold.
PASSED = 32
#: Vectors of one codeword in a block of comparisons; fuller ones become pairs of blocks.
BLOCK = 1024


@lru_cache
def _code(dimensions: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Random unit codewords for the two halves of a vector, and the caps' height; every task draws the same."""
    draw = np.random.default_rng(dimensions)

    def units(count: int, size: int) -> np.ndarray:
        found = draw.standard_normal((count, size))
        return found / np.linalg.norm(found, axis=1, keepdims=True).clip(1e-12)

    half = dimensions // 2
    first, second = units(CODEWORDS, half), units(CODEWORDS, dimensions - half)
    reached = [np.partition(np.add.outer(first @ v[:half], second @ v[half:]).ravel(), -PASSED)[-PASSED] for v in units(64, dimensions)]
    return first, second, float(np.quantile(reached, 0.05))


def passed_filters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) of every filter whose direction exceeds the cap's height, sorted.

    A vector that exceeds it for fewer than ``PASSED`` filters gets the ``PASSED`` that it exceeds most.
    """
    dimensions = vectors.shape[1]
    if dimensions < 4:  # too few directions to tell apart: one filter for all
        return np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
    first, second, height = _code(dimensions)
    a, b = vectors[:, : dimensions // 2] @ first.T, vectors[:, dimensions // 2:] @ second.T
    # only codewords that reach the height with the best partner are tried with all
    row, left = np.nonzero(a + b.max(axis=1, keepdims=True) >= height)
    pair, right = np.nonzero(b[row] >= (height - a[row, left])[:, None])
    row, found = row[pair], left[pair] * CODEWORDS + right
    few = np.flatnonzero(np.bincount(row, minlength=len(vectors)) < PASSED)
    if len(few):
        best = np.array([np.argpartition(np.add.outer(a[k], b[k]).ravel(), -PASSED)[-PASSED:] for k in few])
        rest = ~np.isin(row, few)
        row, found = np.concatenate((row[rest], np.repeat(few, PASSED))), np.concatenate((found[rest], best.ravel()))
        order = np.lexsort((found, row))
        row, found = row[order], found[order]
    return row, found


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _bits(rows: np.ndarray, numbers: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` rows, the set of its numbers below ``CODEWORDS`` as 64-bit words."""
    out = np.zeros((count, -(-CODEWORDS // 64)), dtype=np.uint64)
    np.bitwise_or.at(out, (rows, numbers >> 6), np.uint64(1) << (numbers & 63).astype(np.uint64))
    return out


def _filters(exhaustive: bool):
    """Each vector with the first codewords of the filters that it passes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).to_pylist()
            by_size: dict[int, list[int]] = {}
            for k, v in enumerate(values):
                by_size.setdefault(len(v), []).append(k)
            for size, rows in by_size.items():
                for at in range(0, len(rows), 2048):
                    mine = np.array(rows[at: at + 2048])
                    vectors = np.array([values[k] for k in mine], dtype=np.float64).reshape(len(mine), size)
                    if exhaustive:
                        row, word = np.arange(len(mine)), np.zeros(len(mine), dtype=np.int64)
                    else:
                        row, found = passed_filters(_unit(vectors))
                        row, word = np.divmod(np.unique(row * CODEWORDS + found // CODEWORDS), CODEWORDS)
                    with np.errstate(over="ignore"):
                        short = vectors.astype(np.float32)
                    stored = short if (short == vectors).all() else vectors  # half the bytes where nothing is lost
                    cuts = np.searchsorted(row, np.arange(len(mine) + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).take(pa.array(mine)) for c in (0, 2, 3)), pa.array(np.full(len(mine), size, np.int32)),
                         pa.array([v.tobytes() for v in stored], pa.binary()),
                         pa.array([v.tobytes() for v in _bits(row, word, len(mine))], pa.binary()),
                         pa.ListArray.from_arrays(pa.array(cuts), pa.array(word.astype(np.int32)))],
                        names=["id", "label", "weight", "size", "vector", "words", "word"])
    return run


def _stored(values: list[bytes], size: int) -> np.ndarray:
    return np.array([np.frombuffer(v, dtype=np.float32 if len(v) == 4 * size else np.float64) for v in values], dtype=np.float64)


def _compare(cosine: float):
    """Links of the vectors that meet at a codeword: their number per vector, and edges that connect them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for group in key_runs(batches, ["size", "label", "word", "i", "j"]):
            if group.num_rows < 2:
                continue
            ids, weight, own = (group.column(c).to_numpy() for c in ("id", "weight", "block"))
            size, word, i, j = (int(group.column(c)[0].as_py()) for c in ("size", "word", "i", "j"))
            vectors = _unit(_stored(group.column("vector").to_pylist(), size))
            near = vectors @ vectors.T
            np.fill_diagonal(near, -1)
            if i != j:
                near[own[:, None] == own[None, :]] = -1
            a, b = np.nonzero(near >= cosine - 1e-9)
            for at in range(0, len(a), 1 << 16):  # the sum of one pair never depends on its neighbours
                x, y = a[at: at + (1 << 16)], b[at: at + (1 << 16)]
                near[x, y] = np.einsum("ij,ij->i", vectors[x], vectors[y])
            linked = near >= cosine
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            # a link counts at the first codeword that both vectors have
            words = np.frombuffer(b"".join(group.column("words").to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
            before = words & _bits(np.zeros(word, dtype=np.int64), np.arange(word), 1)
            once = ~(before[a] & before[b]).any(axis=1)
            links = np.bincount(a[once], weight[b[once]], len(ids)).astype(np.int64)
            forest.link(ids.tolist(), ids[spanning_labels(linked | linked.T)].tolist())
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.nulls(len(found), pa.int64()), pa.array(links[found])], names=["a", "b", "n"])
        edges = forest.edges()
        yield pa.RecordBatch.from_arrays([*edges.columns, pa.nulls(edges.num_rows, pa.int64())], names=["a", "b", "n"])
    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", exhaustive: bool = False) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal label link when their cosine, in double precision, is ``cosine`` or more. No
    link below it is reported; nearly all above it are found (see ``PASSED``), and all of them with
    ``exhaustive``, which compares every pair of a label in blocks. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest id that links reach, ``kept`` marks
    the vector that has it. Null labels, and vectors that are null, empty, zero, of another length or
    that hold null or non-finite numbers, link with nothing. Equal vectors are compared once.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")
    c = F.col
    number = F.transform(c(vector_col), lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(c(id_col).cast("long").alias("id"), c(label_col).cast("string").alias("label"), number.alias("vector"))
    fit = rows.where(c("id").isNotNull() & c("label").isNotNull() & c("vector").isNotNull()).where(sound)
    single = scratch.save(fit.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("weight"))
                          .withColumn("label", F.xxhash64("label")), "single")
    passed = scratch.save(single.select(c("first").alias("id"), "vector", "label", "weight").mapInArrow(
        lean(_filters(exhaustive)), "id long, label long, weight long, size int, vector binary, words binary, word array<int>"), "filters")
    # filters with the same first codeword are joined together; fuller ones in pairs of blocks
    keys = ["size", "label", "word"]
    dealt = passed.withColumn("word", F.explode("word"))
    blocks = dealt.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys, F.ceil(c("n") / BLOCK).alias("blocks"))
    dealt = dealt.join(blocks, keys).withColumn("block", F.pmod(F.xxhash64("id"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), c("blocks") - 1))) \
        .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    keys += ["i", "j"]
    found = scratch.save(deal_by(dealt.select(*keys, "block", "id", "weight", "vector", "words"), keys).mapInArrow(
        lean(_compare(cosine)), "a long, b long, n long"), "found")
    roots = components(found.where("b is not null").select("a", "b"), scratch, "links").groupBy(c("node").alias("first")).agg(F.min("root").alias("root"))
    counts = found.where("n is not null").groupBy(c("a").alias("first")).agg(F.sum("n").alias("n"))
    classes = single.join(counts, "first", "left").join(roots, "first", "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + c("weight") - 1).alias("n_links"), F.coalesce("root", "first").alias("root"))
    known = rows.withColumn("label", F.when(c("label").isNotNull(), F.xxhash64("label"))).join(classes, ["label", "vector"], "left")
    return known.select(c("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("root", "id").alias("component_id"), (F.coalesce("root", "id") == c("id")).alias("kept"))


def embedding_groups(spark, sf_dir: str) -> DataFrame:
    """Embeddings of equal label grouped by cosine similarity."""
    return similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
