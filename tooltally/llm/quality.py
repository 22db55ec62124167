"""Text quality from compression: which of two labelled dictionaries shortens a text more.

One zstandard dictionary is trained on good texts and one on bad texts. A text is compressed
with each; the difference in size, divided by the text's length, is turned into a probability
by a logistic curve fitted on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tooltally.llm.common import lean

#: Labelled texts of each class from which a dictionary is trained, at most; as many again
#: of both classes fit the curve. Texts are learned from whole, as far as each of the three
#: samples stays within SAMPLE_BYTES.
SAMPLE_TEXTS = 1600
SAMPLE_BYTES = 1 << 25
#: Dictionaries are trained from sampled texts up to this size, so that no long text crowds out others.
DICTIONARY_TEXT_BYTES = 3000
DICTIONARY_BYTES = 1 << 20
LEVEL = 3
#: A text is compressed in independent pieces, so that its own repetitions don't hide the dictionary's part.
PIECE = 2000
#: Added to the length, so that a few saved bytes of a very short text weigh little.
STEADY = 300


@dataclass(frozen=True)
class QualityModel:
    bad: bytes
    good: bytes
    slope: float = 0.0
    offset: float = 0.0

    def differences(self) -> Iterator[float]:
        """A coroutine: send a text's bytes, get its normalised size difference (higher: better)."""
        packers = []
        for content in (self.bad, self.good):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_checksum=False,
                                                    write_content_size=False, write_dict_id=False))
        bad, good = packers
        found = 0.0
        while True:
            text = yield found
            pieces = [text[k: k + PIECE] for k in range(0, len(text), PIECE)]
            found = sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces) / (len(text) + STEADY)

    def score(self, difference: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * difference + self.offset))))


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one.

    Longer texts than ``DICTIONARY_TEXT_BYTES`` are used only if there are no others.
    """
    samples = [t for t in samples if len(t) <= DICTIONARY_TEXT_BYTES] or samples
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples) or b"        "


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly damped logistic regression of ``y`` on ``x`` (Newton's method)."""
    scale = x.std() or 1.0
    rows = np.stack([x / scale, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (p - y) + 0.01 * weights
        hessian = (rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0] / scale), float(weights[1])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                text_col: str = "text") -> QualityModel:
    """Fit the classifier on a bounded sample of the labelled documents.

    ``labels`` has ``id_col`` and ``label`` (1 good, 0 bad; null labels are left out). The sample
    holds at most ``SAMPLE_TEXTS`` texts of each class for the dictionaries and twice as many of
    both for the curve, chosen by a hash of the id, so a rerun fits the same model. Sampled texts
    are used whole; should they exceed ``SAMPLE_BYTES``, the last ones are left out, the very long
    first. With labels of one class only, or none, every text scores as the smoothed share of good labels.
    """
    order = F.xxhash64(F.lit("sample"), id_col)
    known = labels.where(F.col(label).isin(0, 1)).groupBy(id_col).agg(F.max(label).alias("y")) \
        .withColumn("curve", F.pmod(F.xxhash64(F.lit("part"), id_col), F.lit(4)) == 0).withColumn("order", order)
    picked = None
    for rows in (known.where("not curve and y = 0").orderBy("order").limit(SAMPLE_TEXTS),
                 known.where("not curve and y = 1").orderBy("order").limit(SAMPLE_TEXTS),
                 known.where("curve").orderBy("order").limit(2 * SAMPLE_TEXTS)):
        picked = rows if picked is None else picked.union(rows)
    size = F.octet_length("text")
    room = Window.partitionBy("curve", F.when(~F.col("curve"), F.col("y"))).orderBy(size > SAMPLE_BYTES // 64, "order")
    texts = docs.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = texts.join(F.broadcast(picked), id_col).dropDuplicates([id_col]) \
        .withColumn("total", F.sum(size.cast("long")).over(room)).where(F.col("total") <= SAMPLE_BYTES)
    sample = [(r.y, r.curve, r.text.encode()) for r in found.select(id_col, "y", "curve", "text").orderBy(id_col).collect()]
    bad, good = (_dictionary([t for y, curve, t in sample if y == k and not curve and t]) for k in (0, 1))
    model = QualityModel(bad, good)
    labelled = [(y, t) for y, curve, t in sample if curve]
    if len({y for y, _ in labelled}) < 2:
        labelled = [(y, t) for y, _, t in sample]
    y = np.array([y for y, _ in labelled], dtype=float)
    if len(set(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return QualityModel(bad, good, 0.0, math.log(share / (1 - share)))
    measure = model.differences()
    next(measure)
    return QualityModel(bad, good, *_logistic(np.array([measure.send(t) for _, t in labelled]), y))


def _scorer(model: QualityModel):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = model.differences()
        next(measure)
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            scores = [model.score(measure.send(t.as_buffer().to_pybytes() if t.is_valid else b"")) for t in text]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names[:-1], "score"])
    return run


def quality_scores(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of each row and ``score``, from 0 to 1; whole texts are scored.

    Only the text is an input of the score. Null and empty texts score as texts that neither
    dictionary shortens more.
    """
    keep = keep or ["doc_id"]
    rows = docs.select(*[F.col(c) for c in keep], F.col(text_col).alias("__text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(lean(_scorer(model)), f"{fields}, score double")


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the ids, by checksum: never learned from, so they measure the classifier."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document with its quality score, whether it was held out, and the decision."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out())
    return quality_scores(docs, fit_quality(docs, labels)).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
