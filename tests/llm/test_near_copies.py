"""Disk that the search for near copies needs, on texts made up for the test."""

import random

from tooltally.llm import ngram_join


def test_copies_of_a_large_group_are_shuffled_in_rounds(spark, monkeypatch):
    pick = random.Random(5)
    words = ["".join(pick.choices("aeioulmnrst", k=7)) for _ in range(200)]
    texts = [" ".join([*words[:150], f"own{k}", *words[150:]]) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dealt, deal_by = [], ngram_join.deal_by

    def counted(df, keys, order=None):
        if "root" in keys:
            dealt.append(df.count())
        return deal_by(df, keys, order)

    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    monkeypatch.setattr(ngram_join, "deal_by", counted)
    found = ngram_join.similar_documents(docs).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(k, 0) for k in range(60)}
    assert sum(dealt) >= 60 * 15  # every block still meets all others
    assert max(dealt) <= 60 * 8


def test_a_long_standing_passage_does_not_make_one_group(spark, monkeypatch):
    pick = random.Random(7)

    def words(n):
        return " ".join("".join(pick.choices("aeioulmnrst", k=7)) for _ in range(n))

    passage = words(90)
    texts = [f"{words(40)} {passage} {words(40)}" for _ in range(80)]
    texts += [f"{t} end" for t in texts[:5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dealt, deal_by = [], ngram_join.deal_by

    def counted(df, keys, order=None):
        if "root" in keys:
            dealt.append(df.count())
        return deal_by(df, keys, order)

    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    monkeypatch.setattr(ngram_join, "deal_by", counted)
    found = ngram_join.similar_documents(docs).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(k, k % 80) for k in range(85)}
    assert sum(dealt) <= 2 * len(texts)
