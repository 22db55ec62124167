"""Find benchmark items inside documents by the word runs that they share.

A window as similar to an item as asked holds a certain share of its word runs, so it also holds
one of any few of them: the document is searched for the few that are rarest among the items.
Where one is found, every window that holds enough runs of the item is compared with it exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tooltally.llm.common import lean
from tooltally.llm.words import shingles, texts, word_hashes

#: Items compared in one pass over the documents; more take more passes.
ITEMS_AT_ONCE = 100_000


def _seeds(items: list[np.ndarray], size: int, similarity: float) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By length of run: sorted runs to search for, their items, and a filter on the runs' first bits."""
    every, times = np.unique(np.concatenate([shingles(w, size) for w in items]) if items else np.empty(0, np.uint64), return_counts=True)
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for k, words in enumerate(items):
        runs = shingles(words, size)
        # a similar window lacks at most so many of the runs
        lacking = len(runs) - max(1, math.ceil(similarity * len(runs) - 1e-9))
        rarest = np.unique(runs[np.argsort(times[np.searchsorted(every, runs)], kind="stable")[: lacking + 1]])
        by_length.setdefault(min(size, len(words)), []).append((rarest, np.full(len(rarest), k)))
    seeds = {}
    for length, found in by_length.items():
        runs, item = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(runs, kind="stable")
        marks = np.zeros(1 << 20, dtype=bool)
        marks[runs >> np.uint64(44)] = True
        seeds[length] = runs[order], item[order], marks
    return seeds


def best_window(here: np.ndarray, item: np.ndarray, similarity: float) -> tuple[float, int] | None:
    """Similarity and start of the window of ``here`` most similar to ``item``, both given as word runs.

    Of equally similar windows, the one with most runs in their places counts, then the first.
    """
    width = min(len(here), len(item))
    held = np.concatenate(([0], np.cumsum(np.isin(here, item))))
    enough = similarity * (width + len(item)) / (1 + similarity)
    wanted, best = Counter(item.tolist()), (0.0, 0, 0)
    for start in np.flatnonzero(held[width:] - held[:-width] >= enough - 1e-9).tolist():
        window = here[start: start + width]
        common = (Counter(window.tolist()) & wanted).total()
        best = max(best, (common / (width + len(item) - common), int((window == item[:width]).sum()), -start))
    return (best[0], -best[2]) if best[0] >= similarity else None


def _windows(items: list[np.ndarray], size: int, similarity: float):
    """One row per text and item that it holds, with the best window."""
    seeds = _seeds(items, size, similarity)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, data, offsets in texts(batch.column(1)):
                words, _, _, first = word_hashes(data, offsets)
                for length, (runs, item, marks) in seeds.items():
                    here = shingles(words, length) if len(words) >= length else words[:0]
                    maybe = np.flatnonzero(marks[here >> np.uint64(44)])
                    low, high = (np.searchsorted(runs, here[maybe], side=s) for s in ("left", "right"))
                    doc = np.searchsorted(first, maybe, side="right") - 1
                    fits = (high > low) & (maybe + length <= first[doc + 1])
                    # a run counts once in each text
                    places = np.unique(np.stack([doc[fits], low[fits], high[fits]], axis=1), axis=0)
                    for d, k in sorted({(d, k) for d, a, b in places.tolist() for k in item[a:b].tolist()}):
                        best = best_window(here[first[d]: first[d + 1] - length + 1], shingles(items[k], size), similarity)
                        if best:
                            rows.append((row + d, k, best[1], min(len(items[k]), int(first[d + 1] - first[d])), best[0]))
            owner, *columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                names=["id", "number", "start", "n_words", "similarity"])
    return run


def find_contamination(docs: DataFrame, items: DataFrame, words: int = 5, similarity: float = 0.8,
                       id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per document and item that it holds: ids, ``start`` and ``n_words`` of the best window, ``similarity``.

    A window as long as the item is judged by its runs of ``words`` words: common occurrences
    divided by all occurrences, in lower case. Every window of every document counts. Null and
    empty texts hold nothing and lie in nothing. Benchmarks are far smaller than corpora: their
    items are held in memory, ``ITEMS_AT_ONCE`` at a time.
    """
    spark = docs.sparkSession
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (items, item_col)))
    held: list[tuple] = []
    found = None

    def search(held: list[tuple]) -> DataFrame:
        known = [(i, w) for i, t in held for _, data, offsets in texts(pa.array([t], pa.string())) if len(w := word_hashes(data, offsets)[0])]
        # from Arrow: a list of rows would start another set of Python workers
        numbers = pa.table({"number": pa.array(range(len(known)), pa.int64()), "item": pa.array([i for i, _ in known])})
        benchmark = spark.createDataFrame(numbers).withColumn("item", F.col("item").cast(item_kind))
        windows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
            lean(_windows([w for _, w in known], words, similarity)), f"id {kind}, number long, start long, n_words long, similarity double")
        return windows.join(F.broadcast(benchmark), "number") \
            .groupBy("id", "item").agg(F.max(F.struct("similarity", -F.col("start"), "n_words")).alias("best"))

    for row in items.select(item_col, F.col(text_col).cast("string")).toLocalIterator():
        held.append(tuple(row))
        if len(held) == ITEMS_AT_ONCE:
            found, held = search(held) if found is None else found.union(search(held)), []
    if held or found is None:
        found = search(held) if found is None else found.union(search(held))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.col2")).alias("start"),
                        "best.n_words", "best.similarity")


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
