"""Token ids of any text, and the placing rule, against plain versions."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashflux.llm import packing

SAMPLES = [
    "यह सड़क बड़ी है, पढ़ना अच्छा है।", "বাংলাদেশের ড়াঢ়া য়।", "שָׁלוֹם עוֹלָם, זה טקסט.", "Ünïcode ﬁne Å Å été İstanbul ẞ", "a,b;c!! x--y $$$ …",
    None, "", " \n\t", "Straße&&& STRASSE%%% naïve", "שׁ क़ड़ Ω Å",
]


@pytest.fixture(scope="module")
def tokenizer():
    return packing.WordTokenizer(packing.default_tokenizer())


def whole(tokenizer, texts):
    return [np.array(tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]


def test_ids_in_many_scripts(tokenizer):
    assert tokenizer.encode_all(SAMPLES) == whole(tokenizer, SAMPLES)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text("aéड़़́ .,-İß", max_size=12), max_size=6))
def test_ids_of_random_texts(tokenizer, texts):
    assert tokenizer.encode_all(texts) == whole(tokenizer, texts)


def test_ids_stay_right_while_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "WORDS_KEPT", 7)
    tokenizer = packing.WordTokenizer(packing.default_tokenizer())
    for i in range(40):
        texts = [f"the word{i % 9}, of number{i}! and the Rest{i % 3}." for _ in range(2)]
        assert tokenizer.encode_all(texts) == whole(tokenizer, texts)
        assert len(tokenizer.runs) < 20


def test_each_piece_goes_where_the_sum_of_squares_is_least():
    random = np.random.default_rng(2)
    room, gaps, capacity = packing.OpenSequences(40), {}, 40
    for length in sorted(random.integers(1, 41, 600).tolist(), reverse=True):
        def squares(gap):
            counts = np.bincount([g for g in gaps.values() if g], minlength=capacity + 1)
            counts[gap] -= 1
            counts[gap - length] += gap > length
            return int((counts**2).sum())

        fitting = {gap for gap in gaps.values() if gap >= length}
        sequence, offset = room.place(length)
        if fitting:
            least = min(map(squares, fitting))
            assert gaps[sequence] == min(g for g in fitting if squares(g) == least) == capacity - offset
        else:
            assert sequence not in gaps and offset == 0
        gaps[sequence] = gaps.get(sequence, capacity) - length
    assert min(gaps.values()) >= 0
