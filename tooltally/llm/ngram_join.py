"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

N-grams are ordered by their hash, and that global order is cut into fragments: as many as
two similar sets of a size can differ in, plus one. So two similar documents agree on at
least one whole fragment, and only documents that share one are compared. Their overlaps are
then counted fragment by fragment and summed per pair.

Standing lines and passages fill single fragments of many unrelated documents. There are a few
fragments more than needed, so that similar documents agree on several. So each document can do
without as many of its most common fragments, and those of standing text no longer tie it to others.

Where longer passages still tie many documents together, those are cut again, into several times as
many fragments of an n-gram or two. Then almost only fragments of a document's own text are matched.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tooltally.llm.common import Scratch, components, deal_by, join_ids, key_runs, lean, spanning_labels
from tooltally.llm.words import mix, shingle_sets

#: Documents in a block of one comparison; larger candidate groups become pairs of blocks.
BLOCK = 512
#: Copies of a set, on average, that one round of comparisons shuffles; large groups take more rounds.
COPIES = 4
#: Spare fragments of documents in large groups, for each in which similar ones can differ.
FINER = 3
#: N-grams of one fragment while overlaps are counted.
COLUMNS = 2048


class SizeClasses:
    """Ranges of set sizes; a set can only be similar to sets of its own range and its neighbours."""

    def __init__(self, percent: int, fine: bool = False):
        self.percent = percent
        self.fine = fine
        self.bounds = [1]

    def _grow(self) -> None:
        last = self.bounds[-1]
        self.bounds.append(max(last + 1, -(-last * 100 // self.percent)))

    def find(self, n: int) -> int:
        while self.bounds[-1] <= n:
            self._grow()
        return bisect_right(self.bounds, n) - 1

    def fragments(self, k: int) -> int:
        """More than two similar sets can differ in when the larger is in range ``k``."""
        return self.differing(k) + 1 + self.spare(k)

    def differing(self, k: int) -> int:
        while len(self.bounds) < k + 2:
            self._grow()
        return (100 - self.percent) * 2 * (self.bounds[k + 1] - 1) // (100 + self.percent)

    def spare(self, k: int) -> int:
        """Further fragments in which similar sets agree; so many may be empty and are then left out."""
        return 2 + (FINER * self.differing(k) if self.fine else (self.bounds[k + 1] - 1) * (100 - self.percent) // 1000)


def _fragment_hashes(found: np.ndarray, sums: np.ndarray, k: int, count: int, spare: int) -> tuple[np.ndarray, int]:
    """The fragments to match, and a number of which similar sets share more. The lowest bit tells ``k`` and ``k`` + 1 apart."""
    cuts = (np.arange(count + 1, dtype=np.float64) * (2.0**64 / count))
    cuts[-1] = 0
    at = np.searchsorted(found, cuts.astype(np.uint64))
    at[-1] = len(found)
    hashes = mix((sums[at[1:]] - sums[at[:-1]]) + mix(np.arange(count, dtype=np.uint64) + (np.uint64(k + 1) << np.uint64(40))))
    hashes = hashes & ~np.uint64(1) | np.uint64(k & 1)
    full = at[1:] > at[:-1]
    left = spare - int(count - full.sum())
    return (hashes[full], left) if left >= 0 else (hashes, -1)


def _lists(lengths: list[int], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)), values)


def _profiles(words: int, percent: int, fine: bool = False):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = SizeClasses(percent, fine)
        for batch in batches:
            rows, parts = [], []
            for found in shingle_sets(batch.column(1), words):
                n = len(found)
                sums = np.zeros(n + 1, dtype=np.uint64)
                np.cumsum(mix(found), out=sums[1:])
                k = sizes.find(n) if n else 0
                cuts = [_fragment_hashes(found, sums, c, sizes.fragments(c), sizes.spare(c)) for c in (k, k + 1)] if n else []
                parts.append(np.concatenate([c[0] for c in cuts]) if n else np.empty(0, np.uint64))
                spare = [c[1] for c in cuts] or [0, 0]
                rows.append((n, k, sums[-1].view(np.int64), np.bitwise_xor.reduce(found * np.uint64(n | 1)).view(np.int64) if n else 0,
                             spare[k & 1], spare[1 - (k & 1)]))
            table = np.array(rows, dtype=np.int64).reshape(-1, 6)
            flat = np.concatenate(parts).view(np.int64) if parts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(table[:, c]) for c in range(6)), _lists([len(x) for x in parts], pa.array(flat))],
                names=["id", "n", "size_class", "h1", "h2", "spare_even", "spare_odd", "fragments"])
    return run


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set once for every fragment that another set has too, from partitions sorted by fragment and set."""
    held, seen = np.empty((2, 0), dtype=np.int64), False  # the last row, and whether the one before has its fragment

    def out(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[1])], names=["fragment", "h1"])

    for batch in batches:
        rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if rows.shape[1]:
            rows = rows[:, np.concatenate(([True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)))]
            same = np.concatenate(([seen], rows[0, 1:] == rows[0, :-1]))
            yield out(rows[:, :-1][:, same[:-1] | same[1:]])
            held, seen = rows[:, -1:], bool(same[-1])
    if seen:
        yield out(held)


def _candidates(profiles: DataFrame, single: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Groups, as (node, root), that hold together all documents which may be similar, from the fragments that sets share."""
    parts = profiles.where("id is not null").select(F.explode("fragments").alias("fragment"), "h1")
    shared = scratch.save(deal_by(parts, ["fragment"], ["h1"]).mapInArrow(lean(_shared), "fragment long, h1 long"), f"{name}-shared")
    spare = F.when(F.col("fragment").bitwiseAND(F.lit(1).cast("long")) == 1, F.col("spare_odd")).otherwise(F.col("spare_even"))
    times = shared.groupBy("fragment").agg(F.count("*").alias("times"))
    # similar sets share more fragments than ``spare``, so they still share one without the most common ones of each
    common_first = Window.partitionBy("id", F.col("fragment").bitwiseAND(F.lit(1).cast("long"))).orderBy(F.desc("times"), "fragment")
    matched = scratch.save(
        shared.join(times, "fragment").join(single.select("id", "h1", "spare_even", "spare_odd"), "h1")
        .withColumn("place", F.row_number().over(common_first)).where(F.col("place") > spare).select("fragment", "id"), f"{name}-matched")
    least = matched.groupBy("fragment").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    # a document ties the first documents of its fragments to the smallest of them; near copies do so alike
    tied = matched.join(least, "fragment").groupBy("id").agg(F.min("least").alias("first"), F.collect_set("least").alias("others"))
    edges = tied.select(F.explode(F.array_union("others", F.array("id"))).alias("id"), "first").where("id <> first").distinct()
    return components(edges, scratch, name)


def _sets(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.tobytes() for x in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())], names=["id", "groups", "grams"])
    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of each pair of sets: partial counts by fragment of the n-gram order, summed."""
    everything, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    keep = times[number] > 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[keep]
    column = shared[number[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        fragment = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        fragment[owner[a:b], column[a:b] - at] = 1
        total += fragment @ fragment.T
    return total.astype(np.int64)


def _links(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for group in key_runs(batches, ["root", "target", "i", "j"]):
            if group.num_rows > 1:
                ids = group.column("id").to_numpy()
                sets = [np.frombuffer(x, dtype=np.uint64) for x in group.column("grams").to_pylist()]
                n = np.array([len(s) for s in sets])
                common = overlaps(sets)
                label = spanning_labels(100 * common >= percent * (n[:, None] + n[None, :] - common))
                found += [(int(ids[k]), int(ids[r])) for k, r in enumerate(label) if k != r]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[c] for x in found], pa.int64()) for c in (0, 1)], names=["a", "b"])
    return run


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    A-Z are lower-cased and words are runs of other than ASCII white space. A document's set
    holds its distinct runs of ``words`` words, or its whole text as one run if it is shorter.
    Two documents link when their sets' Jaccard similarity is ``percent`` in a hundred or more;
    ``component_id`` is the smallest id that links reach. Nothing is capped or sampled.

    Null and empty texts have no n-grams and link with nothing. Rows that repeat an id are one
    document; rows without an id are returned with a null component. Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kinds = "id long, n long, size_class long, h1 long, h2 long, spare_even long, spare_odd long, fragments array<long>"
    profiles = scratch.save(docs.mapInArrow(lean(_profiles(words, percent)), kinds), "profiles")
    rows = scratch.save(profiles.drop("fragments"), "rows")
    # copies have equal sets: only the first of them is compared
    key = ["n", "h1", "h2"]
    single = scratch.save(rows.where("n > 0 and id is not null").groupBy(*key, "size_class", "spare_even", "spare_odd")
                          .agg(F.min("id").alias("id")), "single")
    first = single.select(*key, F.col("id").alias("first"))
    candidates = _candidates(profiles, single, scratch, "candidates")
    scratch.drop("profiles")
    large = candidates.groupBy("root").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK).select("root")
    crowd = scratch.save(candidates.join(large, "root").select(F.col("node").alias("id")), "crowd")
    if not crowd.isEmpty():
        finer = scratch.save(join_ids(docs, crowd, "id").mapInArrow(lean(_profiles(words, percent, fine=True)), kinds), "finer-profiles")
        own = finer.select("id", "h1", "spare_even", "spare_odd").distinct()
        candidates = candidates.join(large, "root", "left_anti").select("node", "root").union(
            _candidates(finer, own, scratch, "finer"))
        scratch.drop("finer-profiles")
    # sets are compared with those of their own range of sizes and the next
    places = candidates.select(F.col("node").alias("id"), "root").join(single.select("id", "size_class"), "id") \
        .select("id", "root", F.explode(F.array("size_class", F.col("size_class") + 1)).alias("target"))
    sized = places.groupBy("root", "target").agg(F.count("*").alias("n")).where("n > 1") \
        .select("root", "target", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    members = scratch.save(places.join(sized, ["root", "target"]).groupBy("id").agg(
        F.collect_set(F.struct("root", "target", "blocks")).alias("groups")), "members")
    sets = scratch.save(join_ids(docs, members, "id").select("id", "text", "groups").mapInArrow(
        lean(_sets(words)), "id long, groups array<struct<root: long, target: long, blocks: long>>, grams binary")
        .where("octet_length(grams) > 0"), "sets")
    dealt = sets.select("id", "grams", F.inline("groups")) \
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("root", "target", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "grams")
    # each block meets all others of its group: in rounds, so that the copies on disk grow with the sets only
    meeting = ["root", "target", "i", "j"]
    copies = members.select("id", F.inline("groups")).agg(F.sum("blocks"), F.count_distinct("id")).first()
    rounds = -(-(copies[0] or 0) // (COPIES * max(1, copies[1]))) or 1
    links = [scratch.save(deal_by(dealt.where(F.pmod(F.xxhash64(*meeting), F.lit(rounds)) == r), meeting)
                          .mapInArrow(lean(_links(percent)), "a long, b long"), f"similar-{r}") for r in range(rounds)]
    links = reduce(DataFrame.union, links)
    same_id = rows.where("n > 0").join(first, key).where("id <> first").select("id", "first")
    linked = components(links.union(same_id), scratch, "links")
    linked = linked.groupBy(F.col("node").alias("id")).agg(F.min("root").alias("root"))
    return rows.select("id", "n").join(linked, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))


def ngram_jaccard_groups(spark, sf_dir: str) -> DataFrame:
    """Documents grouped by three-word shingles with a similarity of 0.9 or more."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=90)
