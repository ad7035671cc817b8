"""The string kernel against a plain version, and the machine on labelled texts made up for the tests."""

import itertools
import string
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cashflux.llm import toxicity
from cashflux.llm.toxicity import DECAY, Space, StringMachine

DOCS = "doc_id long, text string, score string, word int"
LABELS = "doc_id long, quality int, toxic int"
INSULTS = ["blockhead", "nitwit", "rotter"]


def plain_vector(word):
    """Every subsequence of three letters, the ends of the word included, with its faded weight."""
    signs = ["<", *word.strip(toxicity.AROUND), ">"]
    found = defaultdict(float)
    for i, j, k in itertools.combinations(range(len(signs)), 3):
        triple = signs[i], signs[j], signs[k]
        if all(s in "<>" or s in string.ascii_lowercase for s in triple):
            found[triple] += DECAY ** (k - i)
    return found


def plain_kernel(a, b):
    a, b = plain_vector(a), plain_vector(b)
    product = lambda x, y: sum(v * y.get(u, 0) for u, v in x.items())
    return product(a, b) / max((product(a, a) * product(b, b)) ** 0.5, 1e-6)


letters = st.text("abco-", min_size=1, max_size=12)


@given(st.lists(letters, min_size=1, max_size=6), st.lists(letters, min_size=1, max_size=4))
def test_kernel_equals_all_subsequences(words, landmarks):
    assert np.allclose(Space(landmarks).kernel(words), [[plain_kernel(w, z) for z in landmarks] for w in words], atol=1e-4)


@given(st.lists(st.text("rote.x", min_size=1, max_size=14), min_size=1, max_size=8))
def test_decisions_come_down_to_the_kernel_with_landmarks(words):
    space = Space(["rotter", "other"])
    weights = np.zeros(toxicity.SIGNS**3, dtype=np.float32)
    weights[space.triples] = np.array([2.0, -1.0]) @ space.marks
    assert np.allclose(StringMachine(weights, 0.5).decide(words), space.kernel(words) @ [2, -1] + 0.5, atol=1e-3)


def test_letters_that_stand_alone_make_a_word():
    assert "nitwit" in toxicity.words_of("such N i t w i t you are") and toxicity.words_of(None) == set() == toxicity.words_of(" \n")


def labelled(random, n):
    """Texts of invented words; every fourth holds an insult."""
    parts = ["ro", "te", "ner", "bla", "wit", "ock", "hea", "lim", "sa", "nit"]
    invent = lambda: "".join(random.choice(parts, int(random.integers(1, 4))))
    for i in range(n):
        words = [w for w in (invent() for _ in range(60)) if w not in INSULTS]
        if i % 4 == 0:
            words.insert(int(random.integers(len(words))), str(random.choice(INSULTS)))
        yield i, " ".join(words) + ".", "x", 1


def test_insults_are_found_whole_gapped_and_with_letters_put_in(spark):
    rows = list(labelled(np.random.default_rng(1), 480))
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i, *_ in rows] + [(None, 1, 1), (3, 1, None), (9_999, 1, 1)], LABELS)
    machine = toxicity.learn(docs, labels, rounds=3)
    held_out = toxicity.with_score(docs, machine, "chance").where(toxicity.is_held_out()).collect()
    assert len(held_out) > 80
    assert np.mean([(r.chance >= toxicity.THRESHOLD) == (r.doc_id % 4 == 0) for r in held_out]) > 0.97
    said = ["you NITWIT!", "you nit-wit", "you n.i.t.w.i.t", "you n i t w i t", "you nitxwit", "rottter", "lim " * 50_000 + "block*head", "x" * 70_000 + "blockhead"]
    kind = ["lim sa", "", None, "7", "lim " * 50_000]
    scores = machine.chance(machine.worst(said + kind))
    assert (scores[: len(said)] >= toxicity.THRESHOLD).all() and (scores[len(said) :] < toxicity.THRESHOLD).all()


def test_missing_labels_and_texts(spark):
    docs = spark.createDataFrame([(1, "one two three", "", 0), (1, "one two three", "", 0), (None, None, "", 0), (2, None, "", 0)], DOCS)
    none = spark.createDataFrame([], LABELS)
    for labels in (none, spark.createDataFrame([(1, 1, 0), (2, 1, 0)], LABELS)):
        scores = [r.chance for r in toxicity.with_score(docs, toxicity.learn(docs, labels), "chance").collect()]
        assert len(scores) == 4 and len(set(scores)) == 1 and scores[0] <= 0.5
    assert toxicity.with_score(docs.limit(0), StringMachine(), "chance").count() == 0
