"""Stages of the corpus pipeline on rows without an id and rows that share one; all texts are made up."""

import corpus_pipeline
from tooltally.session import scratch_path


def _text(name):
    return " ".join(f"{name}{k}" for k in range(40))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")


def test_near_copies_go_and_all_other_rows_stay(spark):
    rows = [(5, _text("a")), (3, _text("a") + " end"), (None, _text("b")), (None, _text("c")), (7, _text("d")), (7, _text("e")),
            (None, _text("a")), (8, None), (9, ""), (10, _text("f")), (10, _text("f"))]
    got = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each(spark, _docs(spark, rows), "").collect()]
    assert sorted(got, key=str) == sorted((rows[k] for k in (1, 2, 3, 4, 5, 7, 8, 9)), key=str)


def test_only_rows_with_a_leak_go(spark):
    folder = scratch_path(spark, "leak-test")
    spark.createDataFrame([(1, _text("q"))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(None, _text("q")), (None, _text("a")), (7, f"so {_text('q')}"), (7, _text("b"))]
    got = {(r.doc_id, r.text) for r in corpus_pipeline.drop_leaks(spark, _docs(spark, rows), folder).collect()}
    assert got == {rows[1], rows[3]}
