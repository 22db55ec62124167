"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its typical letter n-grams. The filters are stored sliced: one
row of bits for each position, one bit for each language, so a few rows tell all languages that
hold an n-gram. A text's n-grams are counted per language; the counts, less what the filters
report by chance, decide.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tooltally.llm.common import Scratch, lean
from tooltally.llm.words import SLICE_BYTES, mix, texts

#: Lengths of the n-grams; a blank marks where words begin and end.
SIZES = (2, 3, 4)
#: Labelled texts of each language to learn from, about (all if fewer); they are taken whole.
SAMPLE_TEXTS = 4000
#: An n-gram is typical of a language when it makes up this share of its n-grams there, ...
TYPICAL = 2e-5
#: ... and this part of its share in the language where it is most frequent.
COMPARED = 0.2
#: Positions that each n-gram sets, and positions of a filter for each of its n-grams.
PROBES, ROOM = 4, 8
UNKNOWN = "und"
_BLANK = np.uint32(32)
_STEP = np.uint64(0x9FB21C651E98DF25)


@lru_cache
def _folds() -> np.ndarray:
    """For every code point: its lower case if it is a letter, else a blank."""
    out = np.full(0x110000, _BLANK, dtype=np.uint32)
    for k in range(0x110000):
        c = chr(k)
        if c.isalpha():
            low = c.lower()
            out[k] = ord(low) if len(low) == 1 else k
    return out


def letters(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (row, folded code point), with blanks around each text.

    N-grams start at all but a block's last places; these begin the next block of a longer text.
    """
    pad = np.full(max(SIZES), _BLANK, dtype=np.uint32)
    for first, data, offsets in texts(column):
        rows, codes = [], []
        for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]), first):
            decoder = codecs.getincrementaldecoder("utf-8")("replace")
            held = pad[:1]
            for at in range(a, max(b, a + 1), SLICE_BYTES):
                done = at + SLICE_BYTES >= b
                text = decoder.decode(data[at: min(b, at + SLICE_BYTES)].tobytes(), done)
                found = _folds()[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]
                found = np.concatenate((held, found, pad if done else pad[:0]))
                if not done:
                    yield np.full(len(found), row), found
                    held = found[len(found) - max(SIZES) + 1:]
            if b - a > SLICE_BYTES:
                yield np.full(len(found), row), found
            else:
                rows.append(np.full(len(found), row))
                codes.append(found)
        if rows:
            yield np.concatenate(rows), np.concatenate(codes)


def grams(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, hashes) of the n-grams of each size that hold a letter and no blank but at their ends."""
    count = len(codes) - max(SIZES) + 1
    if count < 1:
        return
    solid = codes != _BLANK
    wide = codes.astype(np.uint64)
    for size in SIZES:
        sound = solid[:count] | solid[1: count + 1]
        for k in range(1, size - 1):
            sound = sound & solid[k: count + k]
        at = np.flatnonzero(sound)
        value = np.full(len(at), size, dtype=np.uint64)
        for k in range(size):
            value = value * _STEP + wide[at + k]
        yield at, mix(value)


@dataclass(frozen=True)
class LanguageModel:
    """``slices[p]`` has the bit of each language whose filter has position p set."""

    languages: list[str]
    slices: np.ndarray
    chance: np.ndarray  # that a filter reports an n-gram that it doesn't hold

    @classmethod
    def build(cls, languages: list[str], found: np.ndarray, language: np.ndarray) -> LanguageModel:
        """From pairs of an n-gram's hash and the number of a language that it is typical of."""
        fullest = np.bincount(language, minlength=1).max()
        positions = 1 << int(max(64, ROOM * fullest) - 1).bit_length()
        slices = np.zeros((positions, (len(languages) + 63) // 64), dtype=np.uint64)
        for place in _probes(found, positions):
            np.bitwise_or.at(slices, (place, language >> 6), np.uint64(1) << (language & 63).astype(np.uint64))
        model = cls(languages, slices, np.zeros(len(languages)))
        fill = np.array([model.holds(slices, k).mean() for k in range(len(languages))])
        return cls(languages, slices, fill ** PROBES)

    @staticmethod
    def holds(masks: np.ndarray, language: int) -> np.ndarray:
        return (masks[:, language >> 6] >> np.uint64(language & 63)) & np.uint64(1)

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """N-grams of each text, and how many of them each language holds."""
        total, held = np.zeros(len(column)), np.zeros((len(column), len(self.languages)))
        for rows, codes in letters(column):
            low, span = rows[0], rows[-1] - rows[0] + 1
            for at, value in grams(codes):
                masks = None
                for place in _probes(value, len(self.slices)):
                    masks = self.slices[place] if masks is None else masks & self.slices[place]
                row = rows[at] - low
                total[low: low + span] += np.bincount(row, minlength=span)
                for k in range(len(self.languages)):
                    held[low: low + span, k] += np.bincount(row, self.holds(masks, k), span)
        return total, held

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share among all languages."""
        total, held = self.counts(column)
        if not self.languages:
            return [UNKNOWN] * len(total), np.zeros(len(total))
        rate = held / np.maximum(total, 1)[:, None]
        rate = np.clip((rate - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1)
        best = rate.argmax(axis=1)
        score = rate[np.arange(len(rate)), best] / np.maximum(rate.sum(axis=1), 1e-12)
        return [self.languages[k] if n else UNKNOWN for k, n in zip(best, total)], np.where(total > 0, score, 0.0)


def _probes(value: np.ndarray, positions: int) -> Iterator[np.ndarray]:
    step = value >> np.uint64(32) | np.uint64(1)
    for k in range(PROBES):
        yield ((value + np.uint64(k) * step) & np.uint64(positions - 1)).astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, n-gram, times) within each block."""
    for batch in batches:
        language = batch.column(0).to_numpy()
        for rows, codes in letters(batch.column(1)):
            for at, value in grams(codes):
                number = language[rows[at]]
                for k in np.unique(number):
                    found, times = np.unique(value[number == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), k), pa.int32()), pa.array(found.view(np.int64)),
                                                      pa.array(times)], names=["language", "gram", "times"])


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn the languages that ``lang_col`` names; rows where it is null are left out.

    About ``SAMPLE_TEXTS`` whole texts of each language are read, chosen by a hash of the id, so a
    rerun learns the same. What reaches the driver is bounded by the number of languages: at most
    1 / ``TYPICAL`` n-grams for each size and language.
    """
    spark = docs.sparkSession
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).cast("string").alias("text")).where("lang is not null")
    sizes = sorted(((r["count"], r.lang) for r in known.groupBy("lang").count().collect()), key=lambda r: (-r[0], r[1]))
    languages = [lang for _, lang in sizes]  # the most frequent first: it wins ties
    if not languages:
        return LanguageModel([], np.zeros((64, 0), dtype=np.uint64), np.zeros(0))
    shares = spark.createDataFrame([(k, lang, SAMPLE_TEXTS / n) for k, (n, lang) in enumerate(sizes)],
                                   "language int, lang string, share double")
    draw = F.pmod(F.xxhash64(F.lit("language"), F.coalesce(F.col("id").cast("string"), F.lit(""))), F.lit(1 << 30)) / (1 << 30)
    sample = known.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("language", "text")
    counts = Scratch(spark, "languages").save(sample.mapInArrow(lean(_count), "language int, gram long, times long")
                                              .groupBy("language", "gram").agg(F.sum("times").alias("times")), "counts")
    totals = F.broadcast(counts.groupBy("language").agg(F.sum("times").alias("total")))  # one row for each language
    rated = counts.join(totals, "language").withColumn("share", F.col("times") / F.col("total"))
    typical = rated.withColumn("most", F.max("share").over(Window.partitionBy("gram"))) \
        .where((F.col("share") >= TYPICAL) & (F.col("share") >= COMPARED * F.col("most"))).select("gram", "language").toArrow()
    return LanguageModel.build(languages, typical.column(0).to_numpy().view(np.uint64), typical.column(1).to_numpy().astype(np.int64))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of each row with ``lang_pred`` and ``score``, from 0 to 1; whole texts are read.

    Null texts and texts without a letter are ``und`` with score 0. A text whose n-grams no language
    holds gets the most frequent language, with score 0. ``score`` is the language's part of the
    rates of all. Only the text is an input; a text always gets the same answer.
    """
    names = keep or ["doc_id"]
    rows = docs.select(*names, F.col(text_col).cast("string").alias("__text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score = model.predict(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                             names=[*names, "lang_pred", "score"])

    return rows.mapInArrow(lean(run), f"{fields}, lang_pred string, score double")


def is_held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the ids, by checksum: never learned from, so they measure the model."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Every document with its likeliest language and whether it was held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify_languages(docs, fit_languages(docs.where(~is_held_out()))).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
