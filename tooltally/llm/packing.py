"""Pack tokenised documents into sequences of fixed length.

The packing works on how many pieces there are of each length, a table that never has more
rows than a sequence has tokens. Martello and Toth's dominance reduction first fixes the sets
that no other choice can beat; best-fit decreasing packs what is left. The resulting slots are
then dealt to the pieces in parallel.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tooltally.llm.common import Scratch, lean

#: Words, and parts of words, whose ids a task remembers; beyond it, it starts afresh.
REMEMBERED_WORDS, REMEMBERED_PARTS = 200_000, 500_000

Pattern = tuple[tuple[int, int], ...]


class Stock:
    """Pieces still to be packed, counted by length."""

    def __init__(self, counts: dict[int, int]):
        self.count = Counter({k: n for k, n in counts.items() if n})
        self.lengths = sorted(self.count)

    def take(self, length: int, n: int) -> None:
        self.count[length] -= n
        if not self.count[length]:
            self.lengths.remove(length)

    def largest(self, room: int) -> int:
        """The largest length that fits into ``room``, or 0."""
        at = bisect_right(self.lengths, room)
        return self.lengths[at - 1] if at else 0

    def least_two(self) -> int:
        """Room that the two smallest pieces need."""
        a = self.lengths[0]
        return 2 * a if self.count[a] > 1 else a + self.lengths[1] if len(self.lengths) > 1 else 1 << 62


def reduce_by_dominance(stock: Stock, capacity: int) -> list[tuple[int, Pattern]]:
    """Fix sequences that dominate every alternative for their longest piece: (how many, lengths).

    A piece goes alone if nothing fits beside it. It goes with the largest piece that fits if the
    two fill the sequence, or if no two pieces would fit beside it: whatever else could stand
    there is no larger, so exchanging the two never needs more sequences.
    """
    fixed = []
    for length in sorted(stock.lengths, reverse=True):
        while stock.count[length]:
            stock.take(length, 1)
            room = capacity - length
            mate = stock.largest(room)
            alone = not mate
            sure = alone or mate == room or stock.least_two() > room
            if not sure:
                stock.count[length] += 1
                if stock.count[length] == 1:
                    insort(stock.lengths, length)
                break
            left = stock.count[length]
            if alone:
                times, pattern = left + 1, ((length, 1),)
                if left:
                    stock.take(length, left)
            elif mate == length:
                times, pattern = 1 + (left - 1) // 2, ((length, 2),)
                stock.take(length, 2 * times - 1)
            else:
                times, pattern = min(left + 1, stock.count[mate]), ((length, 1), (mate, 1))
                if times > 1:
                    stock.take(length, times - 1)
                stock.take(mate, times)
            fixed.append((times, pattern))
    return fixed


def best_fit(stock: Stock, capacity: int) -> list[tuple[int, Pattern]]:
    """Best-fit decreasing over counts: sequences with equal contents are handled together."""
    open_by_room: dict[int, list[tuple[int, Pattern]]] = {capacity: []}
    rooms: list[int] = []

    def put(room: int, times: int, pattern: Pattern) -> None:
        if times:
            if not open_by_room.get(room):
                open_by_room[room] = []
                insort(rooms, room)
            open_by_room[room].append((times, pattern))

    for length in reversed(stock.lengths):
        left = stock.count[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                times, pattern = open_by_room[room].pop()
                if not open_by_room[room]:
                    rooms.pop(at)
            else:
                room, times, pattern = capacity, left, ()
            each = room // length
            full = min(times, left // each)
            put(room - each * length, full, (*pattern, (length, each)))
            left -= full * each
            if full < times and left:
                put(room - left * length, 1, (*pattern, (length, left)))
                full, left = full + 1, 0
            if pattern:
                put(room, times - full, pattern)
    return [x for room in open_by_room.values() for x in room]


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Slots for every piece, one row for each run of pieces of a length that are placed alike.

    Columns: length, first piece of the run, pieces in one sequence, first sequence, offset.
    """
    stock = Stock(counts)
    patterns = reduce_by_dominance(stock, capacity)
    patterns += best_fit(stock, capacity)
    used: Counter = Counter()
    rows, sequence = [], 0
    for times, pattern in patterns:
        offset = 0
        for length, each in pattern:
            rows.append((length, used[length], each, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


#: The characters of Latin texts, which need no Unicode normalisation, and what they become in lower case.
LATIN = "".join(dict.fromkeys("".join(chr(c) + chr(c).lower() for c in range(0x250))))
#: What the Latin path leaves to the tokenizer: other and control characters, and "<", with which special tokens begin.
OTHER = re.compile("[<\x00-\x08\x0e-\x1f\x7f\u0250-\U0010ffff]")


def latin_pattern(pattern: str) -> Callable[[str], list[str]]:
    """``findall`` of a splitting pattern for lower-cased Latin texts.

    The standard library's matcher takes half the time but knows no Unicode classes, so these are spelt
    out; patterns that this changes keep the slower one.
    """
    split = regex.compile(pattern)
    spelt = re.sub(r"\\p\{\w+\}|\\s", lambda m: re.escape("".join(regex.findall(m.group(), LATIN))), pattern)
    probe = f"{LATIN} {' '.join(LATIN)} it's we'll 'tis o'clock a1b22 ...x"
    try:
        fast = re.compile(spelt)
    except re.error:
        return split.findall
    return fast.findall if fast.findall(probe) == split.findall(probe) else split.findall


class Remembered(dict):
    """Results of ``find`` by argument."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.find(key)
        return found


class WordEncoder:
    """Token ids of texts for vocabularies that lower-case and drop white space.

    There a text's ids are those of its words one after another. Texts of Latin letters are cut into
    the vocabulary's parts of words, which go straight to its merges; words of all other texts go through
    the whole tokenizer. Each part and word is encoded once and remembered. Other kinds of vocabulary
    get their texts whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        steps = ((json.loads(tokenizer_json).get("pre_tokenizer") or {}).get("pretokenizers") or [{}])
        self.split = latin_pattern(steps[0].get("pattern", {}).get("Regex", ".+"))
        # printable bytes stand for themselves in a byte-level vocabulary, the others follow from 256
        odd = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        self.symbols = {b: 256 + k for k, b in enumerate(odd)}
        self.words, self.parts = Remembered(self._word), Remembered(self._part)
        probe = "Ab's cd,\néf 12..."
        self.by_word = self._whole(probe) == b"".join(map(self._whole, probe.split()))
        self.by_part = self.by_word and self._latin(probe) == self._whole(probe)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _part(self, part: str) -> bytes:
        symbols = part if part.isascii() else part.encode().decode("latin-1").translate(self.symbols)
        tokens = self.tokenizer.model.tokenize(symbols)
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _latin(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.split(text.lower())))

    def _word(self, word: str) -> bytes:
        return self._whole(word) if not self.by_part or OTHER.search(word) else self._latin(word)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if not self.by_word:
            return self._whole(text)
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        if len(self.parts) > REMEMBERED_PARTS:
            self.parts.clear()
        if self.by_part and not OTHER.search(text):
            return self._latin(text)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def _pieces(tokenizer_json: str, capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer_json).encode
        end = np.array([end_id], dtype="<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            owner, rows = [], []
            for k, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    length = len(part) // 4
                    owner.append(k)
                    rows.append((piece, at // 4, length, zlib.crc32(part), task, seen[length], part if with_ids else None))
                    seen[length] += 1
            columns = list(zip(*rows)) if rows else [()] * 7
            kinds = [pa.int32(), *[pa.int64()] * 5, pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                names=["id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"])
    return run


def _dealer(slots: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = slots[:, 0] << 44 | slots[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            _, first, each, sequence, offset = slots[np.searchsorted(keys, length << 44 | number, side="right") - 1].T
            nth, within = np.divmod(number - first, each)
            kept = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence + nth), pa.array(offset + within * length)],
                names=[*kept, "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; null text counts as empty. Only longer documents
    are cut, into pieces of ``capacity``. One row per piece: ``id_col``, ``piece``, ``start`` (ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``; ``with_ids`` adds the ids
    themselves as little-endian unsigned 32-bit numbers. Repeated rows are packed each.
    ``tokenizer_path`` is a JSON file that the submitting machine can read.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    with open(tokenizer_path, encoding="utf-8") as f:
        content = f.read()
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        lean(_pieces(content, capacity, end_id, with_ids)),
        f"id {kind}, piece int, start long, length long, ids_crc32 long, task long, rank long, ids binary")
    pieces = scratch.save(pieces, "pieces")
    # pieces of a length are numbered through: those of earlier tasks come before
    by_task = scratch.save(pieces.groupBy("length", "task").count(), "by-task")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    numbered = pieces.join(by_task.select("length", "task", before.alias("before")), ["length", "task"]).select(
        "id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, (F.col("before") + F.col("rank")).alias("number"))
    ids = "ids binary, " * with_ids
    return numbered.mapInArrow(
        lean(_dealer(plan_sequences(counts, capacity))),
        f"id {kind}, piece int, start long, length long, ids_crc32 long, {ids}sequence_id long, offset long"
    ).withColumnRenamed("id", id_col)



def packed_documents(spark, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens of the 49k word vocabulary."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
