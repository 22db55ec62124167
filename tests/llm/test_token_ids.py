"""Token ids of words and texts against the tokenizer's own, on texts made up for the test."""

import os
import re

import numpy as np
import pytest

from tooltally.llm.packing import WordEncoder


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return WordEncoder(f.read())


def test_every_latin_character_has_the_tokenizers_ids(encoder):
    for c in map(chr, range(0x260)):
        for text in (c, f"it{c}s {c}{c}1\n{c}re o'{c}"):
            ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert encoder.encode(text) == np.array(ids, "<u4").tobytes(), text


def test_latin_texts_are_split_by_the_quicker_matcher(encoder):
    assert isinstance(encoder.split.__self__, re.Pattern)
