"""Remove passages that repeat across documents, found by runs of sentences and parts of them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tooltally.llm.common import Scratch, deal_by
from tooltally.llm.words import _BASE, _BASE_INVERSE, mix, powers, texts, word_hashes

#: Words of a sentence among which one ends a part.
WINDOW = 8
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".!?")] = True


def _runs(data: np.ndarray, offsets: np.ndarray, least_words: int):
    """Runs of ``least_words`` words or little more: hash, text, first word and word after the last.

    Runs begin and end at cuts: after a word that ends in ``.``, ``!`` or ``?``, at a line break,
    and inside a sentence after the word of smallest hash among any ``WINDOW``. A passage is
    thus cut alike wherever it stands, also where its ends cut sentences. Also returns where words and
    texts begin, and each word's sentence.
    """
    words, start, end, first = word_hashes(data, offsets)
    lines = np.concatenate(([0], np.cumsum(data == 10)))
    after = np.concatenate((start[1:], [len(data)])) if len(start) else start
    stops = _STOP[data[end - 1]] | (lines[after] > lines[end])
    stops[first[1:][first[1:] > first[:-1]] - 1] = True
    sentence = np.cumsum(stops) - stops
    # smallest hash, then leftmost: the place is in the low half
    least = (words & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(words), dtype=np.uint64)
    if len(words) >= WINDOW:
        least = np.lib.stride_tricks.sliding_window_view(least, WINDOW).min(axis=1)
        inside = sentence[WINDOW - 1:] == sentence[: len(least)]
        stops[(least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
    cuts = np.concatenate(([0], np.flatnonzero(stops) + 1))
    # the shortest run from each cut on, and the shortest up to each cut
    ahead, back = np.searchsorted(cuts, cuts + least_words), np.searchsorted(cuts, cuts - least_words, side="right") - 1
    at = np.arange(len(cuts))
    pairs = np.unique(np.concatenate((at[ahead < len(cuts)] * len(cuts) + ahead[ahead < len(cuts)], back[back >= 0] * len(cuts) + at[back >= 0])))
    low, high = cuts[pairs // len(cuts)], cuts[pairs % len(cuts)]
    text = np.searchsorted(first, low, side="right") - 1
    whole = high <= first[np.minimum(text + 1, len(first) - 1)]
    low, high, text = low[whole], high[whole], text[whole]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE, len(words)), dtype=np.uint64)))
    hashes = mix((sums[high] - sums[low]) * powers(_BASE_INVERSE, len(words) + 1)[low] + (high - low).astype(np.uint64))
    return hashes.view(np.int64), text, low, high, start, first, sentence


def _hashed(least_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in texts(batch.column(1)):
                hashes, text, *_ = _runs(data, offsets, least_words)
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order], text[order]
                new = np.ones(len(hashes), dtype=bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(hashes[new]), pa.array(ids[row + text[new]], pa.int64())], names=["run", "id"])
    return run


def _later(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by run and id: those of a run that a smaller id has too."""
    last, first = None, None
    for batch in batches:
        run, ids = (c.to_numpy() for c in batch.columns)
        if not len(run):
            continue
        new = np.concatenate(([run[0] != last], run[1:] != run[:-1]))
        owner = np.where(new, ids, 0)
        at = np.maximum.accumulate(np.where(new, np.arange(len(run)), -1))
        owner = np.where(at < 0, first if first is not None else 0, owner[at])
        later = ids != owner
        last, first = run[-1], owner[-1]
        yield pa.RecordBatch.from_arrays([pa.array(run[later]), pa.array(ids[later])], names=["run", "id"])


def _cut(least_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, data, offsets in texts(batch.column(1)):
                hashes, text, low, high, start, first, sentence = _runs(data, offsets, least_words)
                bounds = np.searchsorted(text, np.arange(len(offsets)))
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    known = batch.column(2)[row + k]
                    # repeats of an earlier text, and of an earlier place in this one
                    again = np.ones(b - a, dtype=bool)
                    again[np.unique(hashes[a:b], return_index=True)[1]] = False
                    if known.is_valid:
                        again |= np.isin(hashes[a:b], known.values.to_numpy())
                    step = np.zeros(first[k + 1] - first[k] + 1, dtype=np.int64)
                    np.add.at(step, low[a:b][again] - first[k], 1)
                    np.add.at(step, high[a:b][again] - first[k], -1)
                    covered = np.cumsum(step[:-1]) > 0
                    edges = np.diff(np.concatenate(([0], covered.astype(np.int8), [0])))
                    stop, parts, here = offsets[k + 1], [], offsets[k]
                    for begin, end in zip(np.flatnonzero(edges == 1) + first[k], np.flatnonzero(edges == -1) + first[k]):
                        parts.append(data[here: start[begin]])
                        here = start[end] if end < first[k + 1] else stop
                    parts.append(data[here: stop])
                    own = sentence[first[k]: first[k + 1]]
                    rows.append((len(np.unique(own)), len(np.unique(own[covered])), b"".join(p.tobytes() for p in parts).decode()))
            columns = zip(*rows) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
                                             names=["id", "n_sentences", "n_removed", "text"])
    return run


def remove_repeated_sentences(docs: DataFrame, least_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove passages of ``least_words`` words or more that also stand earlier in the corpus.

    Earlier means a smaller id, or an earlier place in the same text. Whole sentences go to their
    last word. Where a passage begins or ends inside a sentence, up to ``WINDOW`` of its words may stay
    at that end, so it is certain to be found from ``least_words`` + 2 * ``WINDOW`` words on. Shorter
    repeats, such as a standing line, stay. Case of A-Z and white space don't matter.

    Returns ``id_col``, ``n_sentences``, ``n_removed`` (sentences that lost words) and the remaining
    ``text`` of every row. Null text counts as empty. Rows without an id come after all others and
    those with one id count as one document: they are compared with smaller ids only.
    """
    scratch = Scratch(docs.sparkSession, "sentences")
    last = (1 << 63) - 1
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("id"), F.col(text_col).cast("string").alias("text"))
    hashed = rows.mapInArrow(_hashed(least_words), "run long, id long")
    later = deal_by(hashed, ["run"], ["id"]).mapInArrow(_later, "run long, id long")
    known = scratch.save(later.groupBy("id").agg(F.collect_set("run").alias("runs")), "later")
    cut = rows.join(known, "id", "left").select("id", "text", "runs").mapInArrow(
        _cut(least_words), "id long, n_sentences long, n_removed long, text string")
    return cut.select(F.when(F.col("id") != last, F.col("id")).alias(id_col), "n_sentences", "n_removed", "text")


def repeated_sentences(spark, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return remove_repeated_sentences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
