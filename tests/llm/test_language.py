"""Language identification: exact n-gram counts, held-out accuracy and odd rows. The languages are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tooltally.llm import language
from tooltally.llm.language import LanguageModel, fit_languages, grams, identify_languages, letters

SOUNDS = {"ka": "kalimo", "ru": "жизнот", "sé": "séçèri", "ss": "straße", "zh": "漢字仮名交"}
SCHEMA = "doc_id long, text string, lang string, lang_pred string, score int"


def _text(pick, lang, words):
    return " ".join("".join(pick.choices(SOUNDS[lang], k=pick.randint(1, 6))).title() + pick.choice(["", ",", ". 7"]) for _ in range(words))


def _plain_grams(text):
    """N-grams by definition: pieces of the text in lower case, everything but letters a blank."""
    folded = " " + "".join((c.lower() if len(c.lower()) == 1 else c) if c.isalpha() else " " for c in text or "") + " "
    return [g for n in language.SIZES for k in range(len(folded) - n + 1) for g in [folded[k: k + n]]
            if " " not in g[1:-1] and g.strip()]


def test_ngrams_of_any_text_length(monkeypatch):
    monkeypatch.setattr(language, "SLICE_BYTES", 7)  # long texts are cut everywhere, inside characters too
    texts = ["Straße, ABC 漢字仮名交じり文 x", None, "", "a", "1 2 3", "İstanbul é" * 9, "ab " * 40]
    found = [[] for _ in texts]
    for rows, codes in letters(pa.array(texts)):
        for at, value in grams(codes):
            for row, v in zip(rows[at], value):
                found[row].append(v)
    plain = [_plain_grams(t) for t in texts]
    assert [len(f) for f in found] == [len(p) for p in plain]
    assert [len(set(f)) for f in found] == [len(set(p)) for p in plain]


def test_filters_hold_every_ngram_of_more_than_64_languages():
    pick = np.random.default_rng(1)
    found, lang = pick.integers(0, 1 << 62, 3000).astype(np.uint64), np.repeat(np.arange(100), 30)
    model = LanguageModel.build([str(k) for k in range(100)], found, lang)
    masks = np.bitwise_and.reduce([model.slices[p] for p in language._probes(found, len(model.slices))])
    held = np.array([model.holds(masks, k) for k in range(100)])
    assert held[lang, np.arange(3000)].all()
    assert held.mean() < 0.01 + 2 * model.chance.mean()


def test_held_out_texts_and_odd_rows(spark):
    pick = random.Random(2)
    rows = [(k, _text(pick, lang, pick.randint(3, 60)), lang) for k, lang in enumerate(list(SOUNDS) * 60)]
    rows += [(1000, None, "ka"), (1001, "12 :-)", "ru"), (1002, "", None), (1003, _text(pick, "ru", 40_000), None), (None, "kalimo", None), rows[0]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    model = fit_languages(docs.where("doc_id % 4 <> 2 or doc_id >= 1000"))
    assert sorted(model.languages) == sorted(SOUNDS)
    got = [(r.doc_id, r.lang_pred, r.score) for r in identify_languages(docs, model).collect()]
    assert len(got) == len(rows)
    by_id = {i: (lang, score) for i, lang, score in got}
    assert all(by_id[k] == ("und", 0.0) for k in (1000, 1001, 1002))
    assert by_id[1003][0] == "ru" and by_id[None][0] == "ka"
    held_out = [(lang, by_id[i][0]) for i, _, lang in rows[:300] if i % 4 == 2]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert all(0 <= score <= 1 for _, _, score in got)


@pytest.mark.parametrize("rows", [[], [(1, "abc", None)], [(1, None, "ka")]])
def test_little_to_learn_from(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = identify_languages(docs, fit_languages(docs)).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)] * len(rows)
