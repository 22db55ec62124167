"""Remove byte strings that repeat across a corpus, found with merged Burrows-Wheeler transforms.

Every string of ``length`` bytes has one anchor: its substring of smallest hash. Equal strings
have equal anchors, so only the surroundings of anchors that occur more than once are compared;
surroundings that are equal throughout need no comparison. The others are dealt out by what
stands at the anchor. Each shard of them gets its own Burrows-Wheeler transform; the transforms
are merged by refining the order in which they interleave, one symbol a step, without sorting
the suffixes again. The places where a step first tells neighbours apart are their common
prefixes, so the intervals left undivided at full depth are the repeated strings.

An anchor that stands in very many different surroundings, such as a standing line, would make one
merge too large: its strings are dealt out by their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tooltally.llm.common import Scratch, deal_by, join_ids, key_runs, lean
from tooltally.llm.words import byte_sums, mix, powers, range_hash, texts
from tooltally.llm.words import _BASE_INVERSE

#: Surroundings merged in one go, and those whose transform is built at once.
BUCKET_ROWS, SHARD_ROWS = 16_000, 4_000
#: Place of rows without an id: after all others.
LAST = (1 << 63) - 1


@dataclass(frozen=True)
class Shape:
    """How a string of ``length`` bytes is cut around its anchor of ``gram`` bytes.

    It reaches 0 to 2 * half - 1 bytes to the left of the anchor, so it holds ``half`` more bytes on
    one side at least. Anchor and those bytes form the core; ``slack`` bytes are left around it.
    """
    length: int

    @property
    def half(self) -> int:
        return max(1, 3 * self.length // 10)

    @property
    def gram(self) -> int:
        return self.length - 2 * self.half + 1

    @property
    def slack(self) -> int:
        return self.half - 1


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names.split())


def _anchors(shape: Shape):
    """One row for each anchor: its hash, its surroundings' hash and reach, its place."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, gram = shape.length, shape.gram
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in texts(batch.column(1)):
                if len(data) < length:
                    continue
                sums = byte_sums(data)
                grams = mix((sums[gram:] - sums[:-gram]) * powers(_BASE_INVERSE, len(sums))[: len(sums) - gram])
                # smallest hash, then leftmost: the place is in the low half
                least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
                width, span = 1, 2 * shape.half
                while 2 * width <= span:
                    least = np.minimum(least[:-width], least[width:])
                    width *= 2
                if span > width:
                    least = np.minimum(least[: len(least) - (span - width)], least[span - width:])
                change = np.zeros(len(data) + 1, dtype=np.int8)
                long_enough = np.diff(offsets) >= length
                np.add.at(change, offsets[:-1][long_enough], 1)
                np.add.at(change, offsets[1:][long_enough] - length + 1, -1)
                starts = np.flatnonzero(np.cumsum(change[:-1], dtype=np.int8))
                if not len(starts):
                    continue
                at = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1))))
                first, last, at = starts[new], starts[np.concatenate((new[1:], [len(starts)])) - 1], at[new]
                around = mix(range_hash(sums, first, last + length)) & ~np.uint64(0xFFFF)
                around |= (at - last).astype(np.uint64) << np.uint64(8) | (at - first).astype(np.uint64)
                doc = np.searchsorted(offsets, first, side="right") - 1
                yield _batch("anchor around id at", grams[at].view(np.int64), around.view(np.int64), ids[row + doc],
                             (at - offsets[doc]).astype(np.int32))
    return run


def _sift(shape: Shape):
    """From rows sorted by anchor, surroundings, id and place: what is certainly repeated, what to compare.

    ``low`` and ``high`` are the fewest and most bytes that strings reach to the anchor's left.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((5, 0), dtype=np.int64)  # the last first-of-its-kind; row 4: it has a neighbour before it
        last = np.empty((2, 0), dtype=np.int64)

        def out(rows: np.ndarray, compare: bool) -> pa.RecordBatch:
            reach = rows[1].view(np.uint64)
            low, high = ((reach >> np.uint64(k) & np.uint64(255)).astype(np.int32) for k in (8, 0))
            return _batch("anchor id at low high compare", rows[0], rows[2], rows[3].astype(np.int32), low, high, np.full(len(low), compare))

        for batch in batches:
            rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            if not rows.shape[1]:
                continue
            before = np.concatenate([last, rows[:2, :-1]], axis=1)
            again = np.zeros(rows.shape[1], dtype=bool)
            again[rows.shape[1] - before.shape[1]:] = (rows[:2, rows.shape[1] - before.shape[1]:] == before).all(axis=0)
            last = rows[:2, -1:]
            yield out(rows[:, again], False)
            kinds = np.concatenate([held, np.concatenate([rows[:, ~again], np.zeros((1, (~again).sum()), np.int64)])], axis=1)
            same = kinds[0, 1:] == kinds[0, :-1]
            kinds[4, 1:] |= same
            kinds[4, :-1] |= same
            ready, held = kinds[:, :-1], kinds[:, -1:]
            yield out(ready[:4, ready[4] > 0], True)
        if held.shape[1] and held[4, 0]:
            yield out(held[:4], True)
    return run


def _halves(shape: Shape):
    """Each surroundings as core and slack, for strings that reach far left and for those that reach far right."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half, gram, slack = shape.half, shape.gram, shape.slack
        core = gram + half
        reach = np.concatenate([np.arange(-slack, 0), np.arange(core, core + slack)])
        for batch in batches:
            for doc, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                sums = byte_sums(data)
                found = places.values
                at, low, high = (found.field(k).to_numpy().astype(np.int64) for k in ("at", "low", "high"))
                for side, keep, begin, fewest, most in (
                        (0, high >= half, at - half, np.maximum(low, half) - half, high - half),
                        (1, low < half, at, low, np.minimum(high, half - 1))):
                    begin, fewest, most = begin[keep], fewest[keep], most[keep]
                    if not len(begin):
                        continue
                    key = mix(range_hash(sums, begin, begin + core) + np.uint64(side))
                    around = data[np.clip(begin[:, None] + reach, 0, len(data) - 1)]
                    yield _batch("key id at fewest most around", key.view(np.int64), np.full(len(key), doc, dtype=np.int64),
                                 begin.astype(np.int32), fewest.astype(np.int32), most.astype(np.int32),
                                 pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * slack), len(key), [None, pa.py_buffer(around.tobytes())]).cast(pa.binary())
                                 if slack else pa.array([b""] * len(key), pa.binary()))
    return run


def _strings(shape: Shape):
    """One row for each string around the given anchors: its hash and place."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                sums = byte_sums(np.frombuffer(text.as_buffer(), dtype=np.uint8))
                at, low, high = (places.values.field(k).to_numpy().astype(np.int64) for k in ("at", "low", "high"))
                count = high - low + 1
                start = np.repeat(at - high - np.cumsum(count) + count, count) + np.arange(count.sum())
                yield _batch("string id start", mix(range_hash(sums, start, start + shape.length)).view(np.int64),
                             np.full(len(start), doc, dtype=np.int64), start)
    return run


def _later_strings(strings: DataFrame, length: int) -> DataFrame:
    """The stretches of strings that also start earlier; no task holds the copies of a string."""
    place = F.struct("id", "start")
    first = strings.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("string", "first")
    return strings.join(first, "string").where(place > F.col("first")).select("id", "start", (F.col("start") + length).alias("end"))


def transform(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of a shard: symbols before its sorted rotations, and the rotations."""
    count, width = strings.shape
    rank, reach = np.unique(strings, return_inverse=True)[1].reshape(strings.shape).astype(np.int64), 1
    while reach < width:
        both = rank * (count * width + 1) + np.roll(rank, -reach, axis=1)
        rank = np.unique(both, return_inverse=True)[1].reshape(strings.shape)
        reach *= 2
    order = np.argsort(rank.ravel(), kind="stable")
    return np.roll(strings, 1, axis=1).ravel()[order], order


def merge_transforms(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms of circular strings, to the order of their rotations' first ``depth`` symbols.

    Returns the merged order, as places in the concatenated shards, and the number of the interval
    of equal first ``depth`` symbols that each place lies in.
    """
    symbols = np.concatenate(shards)
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s) for s in shards])
    interval = np.zeros(len(symbols), dtype=np.int32)
    place = np.arange(len(symbols))
    for _ in range(depth):
        before = symbols[place]
        order = np.argsort(before, kind="stable")
        source, interval, before = source[order], interval[order], before[order]
        new = (before[1:] != before[:-1]) | (interval[1:] != interval[:-1])
        interval = np.concatenate(([0], np.cumsum(new, dtype=np.int32)))
        # each shard's entries are used up in their own order
        place = np.empty(len(symbols), dtype=np.int64)
        place[np.argsort(source, kind="stable")] = np.arange(len(symbols))
    return place, interval


def _repeated(strings: np.ndarray, rank: np.ndarray, fewest: np.ndarray, most: np.ndarray, slack: int) -> np.ndarray:
    """For each string and start, whether the same symbols up to ``slack`` further stand earlier."""
    width = strings.shape[1]
    shards = [transform(strings[k: k + SHARD_ROWS]) for k in range(0, len(strings), SHARD_ROWS)]
    rotations = np.concatenate([order + k * SHARD_ROWS * width for k, (_, order) in enumerate(shards)])
    place, interval = merge_transforms([s for s, _ in shards], slack + 1)
    row, start = np.divmod(rotations[place], width)
    real = (start <= slack) & (slack - start >= fewest[row]) & (slack - start <= most[row])
    row, start, interval = row[real], start[real], interval[real]
    out = np.zeros((len(strings), slack + 1), dtype=bool)
    if len(row):
        first = np.flatnonzero(np.concatenate(([True], interval[1:] != interval[:-1])))
        least = np.repeat(np.minimum.reduceat(rank[row], first), np.diff(np.concatenate((first, [len(row)]))))
        out[row, start] = rank[row] > least
    return out


def _compare(shape: Shape):
    """The repeated stretches of each bucket of surroundings."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slack = shape.slack
        for bucket in key_runs(batches, ["bucket"]):
            key = bucket.column("key").to_numpy()
            _, group, times = np.unique(key, return_inverse=True, return_counts=True)
            rows = np.flatnonzero(times[group] > 1)
            # a symbol is 16 bits: so many different cores fit into one merge
            rows = rows[np.argsort(group[rows], kind="stable")]
            number = np.unique(group[rows], return_inverse=True)[1] if len(rows) else rows
            for part in range(0, int(number[-1]) + 1 if len(rows) else 0, 60_000):
                a, b = np.searchsorted(number, [part, part + 60_000])
                mine = bucket.take(pa.array(rows[a:b]))
                ids, at, fewest, most = (mine.column(c).to_numpy().astype(np.int64) for c in ("id", "at", "fewest", "most"))
                around = np.frombuffer(b"".join(mine.column("around").to_pylist()), dtype=np.uint8).reshape(len(ids), 2 * slack)
                strings = np.empty((len(ids), 2 * slack + 1), dtype=np.uint16)
                strings[:, :slack], strings[:, slack + 1:] = around[:, :slack], around[:, slack:]
                strings[:, slack] = 256 + number[a:b] - part
                order = np.lexsort((at, ids))
                rank = np.empty(len(ids), dtype=np.int64)
                new = (ids[order][1:] != ids[order][:-1]) | (at[order][1:] != at[order][:-1])
                rank[order] = np.concatenate(([0], np.cumsum(new)))
                found = np.zeros((len(ids), slack + 3), dtype=np.int8)
                found[:, 1:-1] = _repeated(strings, rank, fewest, most, slack)
                step = np.diff(found, axis=1)
                (row, start), (_, end) = np.nonzero(step == 1), np.nonzero(step == -1)
                begin = at[row] - slack + start
                yield _batch("id start end", ids[row], begin, begin + (end - start - 1) + shape.length)
    return run


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the given stretches, which may overlap."""
    for batch in batches:
        rows, kept = [], []
        for text, spans in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            removed = count = at = 0
            parts = []
            if spans.is_valid and len(spans):
                start, end = (spans.values.field(k).to_numpy() for k in ("start", "end"))
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
                for a, b in zip(start[new].tolist(), end[np.concatenate((new[1:], [len(end)])) - 1].tolist()):
                    parts.append(data[at:a])
                    removed, count, at = removed + b - a, count + 1, b
            parts.append(data[at:])
            rows.append((len(data), removed, count))
            kept.append(b"".join(parts))
        numbers = zip(*rows) if rows else [()] * 3
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], *(pa.array(c, pa.int64()) for c in numbers), pa.array(kept, pa.binary())],
            names=[*batch.schema.names[:-2], "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Remove each byte of a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means a smaller id, or the same id and an earlier start; strings are judged on the
    input, may overlap and never cross texts. Returns the columns ``keep`` (the id, if not given),
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and the remaining bytes, ``kept``.
    Null text counts as empty. Rows without an id come after all others. Rows that repeat an id
    are judged as one place: copies at equal starts of equal ids don't remove each other.
    """
    if length < 4:
        raise ValueError("length must be 4 or more")
    shape, scratch = Shape(length), Scratch(docs.sparkSession, "repeats")
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST))
    rows = docs.select(place.alias("id"), F.col(text_col).cast("string").alias("text"))
    anchors = rows.mapInArrow(lean(_anchors(shape)), "anchor long, around long, id long, at int")
    found = scratch.save(deal_by(anchors, ["anchor"], ["around", "id", "at"]).mapInArrow(
        lean(_sift(shape)), "anchor long, id long, at int, low int, high int, compare boolean"), "found")
    # anchors with more surroundings than one merge may hold are compared string by string
    common = scratch.save(found.where("compare").groupBy("anchor").count().where(F.col("count") > BUCKET_ROWS)
                          .select("anchor", F.lit(True).alias("common")), "common")
    places = F.collect_list(F.when(F.col("common").isNull(), F.struct("at", "low", "high"))).alias("places")
    many = F.collect_list(F.when(F.col("common"), F.struct("at", "low", "high"))).alias("many")
    compare = scratch.save(join_ids(found.where("compare"), common, "anchor", "left").groupBy("id").agg(places, many), "compare")
    buckets, strings = compare.agg(F.sum(F.size("places")), F.sum(F.size("many"))).first()

    def around(column: str) -> DataFrame:
        wanted = compare.where(F.size(column) > 0).select("id", column)
        return join_ids(rows.where(F.octet_length("text") >= length), wanted, "id").select("id", F.col("text").cast("binary"), column)

    halves = around("places").mapInArrow(lean(_halves(shape)), "key long, id long, at int, fewest int, most int, around binary") \
        .withColumn("bucket", F.pmod("key", F.lit(1 + 2 * (buckets or 0) // BUCKET_ROWS)))
    partial = deal_by(halves, ["bucket"]).mapInArrow(lean(_compare(shape)), "id long, start long, end long")
    if strings:
        partial = partial.union(_later_strings(around("many").mapInArrow(lean(_strings(shape)), "string long, id long, start long"), length))
    whole = found.where("not compare").select("id", (F.col("at") - F.col("high")).cast("long"), (F.col("at") - F.col("low") + length).cast("long"))
    spans = partial.union(whole).groupBy(F.col("id").alias("__id")).agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
    kept = [F.col(c) for c in keep or [id_col]]
    joined = docs.withColumn("__id", place).join(spans, "__id", "left").select(*kept, F.col(text_col).cast("string").cast("binary").alias("__text"), "__spans")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in joined.schema.fields[:-2])
    return joined.mapInArrow(lean(_cut), f"{fields}n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that stand earlier in the corpus."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
