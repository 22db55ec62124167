"""The corpus pipeline from end to end on a small corpus made up for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tooltally.session import scratch_path

pick = random.Random(8)
GOOD = ["".join(pick.choices("aeioulmnrst", k=pick.randint(3, 9))) for _ in range(500)]
PASSAGE = " ".join(pick.choices(GOOD, k=60))
ITEM = " ".join(pick.choices(GOOD, k=20))


def _good(n=150):
    return " ".join(pick.choices(GOOD, k=n))


def _bad():
    return "CLICK HERE $$$ " * 40 + str(pick.random())


@pytest.fixture(scope="module")
def folder(spark):
    rows = {k: _good() if k % 3 else _bad() for k in range(300)}
    rows |= {400: rows[1], 401: f"{_good()} {PASSAGE} {_good()}", 402: f"{_good()} {PASSAGE} {_good()}", 403: f"{_good()} {ITEM}",
             404: _good(3000), 405: None, 406: ""}
    # columns named like the operators' own results
    docs = [(k, t, len(t or ""), "x", 1, "y", 2.0) for k, t in rows.items()]
    path = scratch_path(spark, "corpus")
    spark.createDataFrame(docs, "doc_id long, text string, n_chars long, score string, n_removed int, kept string, y double") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, GOOD[0]), (3, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [{r.doc_id for r in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] - left[1] == {*range(0, 300, 3), 405, 406}, "here texts without words score low"
    assert left[1] - left[2] == {400}
    assert left[2] == left[3]
    assert left[3] - left[4] == {403}, "a benchmark item of one word is no leak"
    texts = {r.doc_id: r for r in docs.collect()}
    assert PASSAGE in texts[401].text and PASSAGE[60:-60] not in texts[402].text
    assert all(r.n_chars == len(r.text or "") or r.text is None for r in texts.values())


def test_packed_ids_are_the_texts(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, dtype="<u4").tolist())
    original = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for k in (1, 2, 404):
        assert ids[k] == [*tokenizer.encode(original[k], add_special_tokens=False).ids, 0]
    assert len(ids) == 300 - 100 + 3
