"""Toxic texts by a support vector machine on a subsequence string kernel.

Two words are alike as far as they share runs of three letters in the same order, gaps
allowed: a subsequence counts less the more of the word it spans.  So "stupid", "stu-pid",
"s t u p i d" and "stuppid" stay close.  A sentence is as toxic as its most telling word, a
text as its worst sentence.  The machine works in the space that a few landmark words span
(Nyström), where its decision comes down to one weight per letter triple.
"""

from __future__ import annotations

import itertools
import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.llm.texts import bound_batches
from cashflux.session import written

#: Texts scoring this much or more are predicted toxic.
THRESHOLD = 0.3
#: Labelled texts that a model learns from at most, chosen by a hash of their id.
TRAINING_ROWS = 6_000
#: Tasks that read the labelled texts in every round.
TRAINING_TASKS = 16
#: What each letter that a subsequence spans leaves of its weight.
DECAY = 0.85
#: Longer words are read in windows of so many characters, each half over the next.
WINDOW = 16
#: Landmarks that stand for toxic words, and as many at most for clean ones.
LANDMARKS = 256
#: Log likelihood ratio, summed over toxic texts, from which a word is no accident.
LEAST_EVIDENCE = 20
#: Kinds of characters: 1 to 26 for a to z, two for the ends of a word, the rest for all other
#: letters; 0 is a character that is no letter, which only widens a gap.
SIGNS = 64
START, END = "\x02", "\x03"
WORDS_AT_ONCE = 4_096
AROUND = string.punctuation + string.digits
SPELLED_OUT = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")


def words_of(text: str | None) -> set[str]:
    """The different words of a text in lower case; letters that stand alone in a row make one word."""
    lower = (text or "").lower()
    words = set(lower.split())
    if sum(len(w) == 1 for w in words) > 2:
        words.update("".join(run.split()) for run in SPELLED_OUT.findall(lower))
    return words


def _signs(words: list[str]) -> np.ndarray:
    points = np.array(words, dtype=f"U{WINDOW}").view(np.uint32).reshape(len(words), WINDOW)
    letter = (points >= ord("a")) & (points <= ord("z"))
    ends = (points == ord(START)) | (points == ord(END))
    other = np.where(points >= 128, 27 + points % (SIGNS - 29), 0)
    return np.where(letter, points - ord("a") + 1, np.where(ends, SIGNS - 3 + points % 4 % 3, other)).astype(np.int32)


def _marked(word: str) -> str:
    """A word with its ends marked, without signs and digits around it."""
    return f"{START}{word.strip(AROUND)}{END}"


@dataclass(frozen=True)
class _Triples:
    """All ordered triples of places in a word, and what each weighs."""

    places: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, length: int) -> _Triples:
        places = np.array(list(itertools.combinations(range(length), 3))).T
        gap = np.subtract.outer(np.arange(length), np.arange(length))
        steps = np.where(gap > 0, DECAY ** np.maximum(gap, 0), 0)
        return cls(places, (DECAY ** (places[2] - places[0])).astype(np.float32), steps.astype(np.float32))


TRIPLES = {length: _Triples.of(length) for length in range(3, WINDOW + 1)}


def _norms(signs: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Length of each word's vector of triples: the root of its kernel with itself."""
    same = ((signs[:, :, None] == signs[:, None]) & (signs[:, :, None] > 0)).astype(np.float32)
    shared = same
    for _ in range(2):
        # all pairs of earlier places, each fading with its distance
        shared = same * ((shared @ steps.T).transpose(0, 2, 1) @ steps.T)
    return np.sqrt(shared.sum(axis=(1, 2)))


def _triples(signs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The letter triple at each of ``places`` as one number; 0 if one of them is no letter."""
    a, b, c = (signs[:, p] for p in places)
    return np.where((a > 0) & (b > 0) & (c > 0), (a * SIGNS + b) * SIGNS + c, 0)


class Space:
    """The letter triples of a few landmark words, and those words as unit vectors over them."""

    def __init__(self, landmarks: list[str]) -> None:
        of = TRIPLES[WINDOW]
        self.triples = np.unique(np.append(_triples(_signs([_marked(w) for w in landmarks]), of.places), 0))
        self.column = np.zeros(SIGNS**3, dtype=np.int32)
        self.column[self.triples] = np.arange(len(self.triples))
        self.marks = self.vectors(landmarks)

    def vectors(self, words: list[str]) -> np.ndarray:
        """What unit vectors of words have on this space's triples."""
        signs, of, width = _signs([_marked(w) for w in words]), TRIPLES[WINDOW], len(self.triples)
        cells = self.column[_triples(signs, of.places)] + np.arange(len(words))[:, None] * width
        found = np.bincount(cells.ravel(), np.tile(of.weights, len(words)), len(words) * width).reshape(-1, width)
        found[:, 0] = 0
        return found / np.maximum(_norms(signs, of.steps), 1e-6)[:, None]

    def kernel(self, words: list[str]) -> np.ndarray:
        """The kernel of every word with every landmark."""
        parts = [self.vectors(words[at : at + 256]) @ self.marks.T for at in range(0, len(words), 256)]
        return np.concatenate([np.zeros((0, len(self.marks))), *parts])


@dataclass(frozen=True)
class StringMachine:
    """A weight per letter triple, the bias, and the curve from decisions to chances."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(SIGNS**3, dtype=np.float32))
    bias: float = 0.0
    slope: float = 0.0
    start: float = 0.0

    def _decide_short(self, words: list[str]) -> np.ndarray:
        signs = _signs(words)
        lengths = np.array([len(w) for w in words])
        found = np.zeros(len(words), dtype=np.float32)
        for length, of in TRIPLES.items():
            chosen = np.flatnonzero(lengths == length)
            for at in range(0, len(chosen), WORDS_AT_ONCE):
                part = chosen[at : at + WORDS_AT_ONCE]
                own = signs[part, :length]
                found[part] = self.weights[_triples(own, of.places)] @ of.weights / np.maximum(_norms(own, of.steps), 1e-6)
        return found + self.bias

    def decide(self, words: list[str]) -> np.ndarray:
        """The machine's decision on every word; long words count by their worst window."""
        marked = [_marked(w) for w in words]
        found = self._decide_short([w[:WINDOW] for w in marked])
        half = WINDOW // 2
        windows = [(i, w[at : at + WINDOW]) for i, w in enumerate(marked) if len(w) > WINDOW for at in range(half, len(w) - half, half)]
        if windows:
            places, parts = zip(*windows, strict=True)
            np.maximum.at(found, list(places), self._decide_short(list(parts)))
        return found

    def _read(self, texts: list[str | None]) -> tuple[list[set[str]], dict[str, float]]:
        """The words of every text, and the decision on each word."""
        split = [words_of(text) for text in texts]
        every = list(set().union(*split))
        return split, dict(zip(every, self.decide(every).tolist(), strict=True)) if every else {}

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """The decision on every text's most telling word; the bias where there is none."""
        split, known = self._read(texts)
        return np.array([max(map(known.__getitem__, words), default=self.bias) for words in split])

    def telling(self, texts: list[str | None]) -> list[str]:
        """Every text's most telling word; of equals the last by code point, and none for an empty text."""
        split, known = self._read(texts)
        return [max(words, key=lambda w: (known[w], w), default="") for words in split]

    def chance(self, decisions: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.start + self.slope * decisions, -30, 30)))


def _newton(x: np.ndarray, slopes_of, penalty: np.ndarray, steps: int = 60) -> np.ndarray:
    """Least loss over linear models of ``x`` by damped Newton steps; ``slopes_of(x @ w)`` gives loss, slope and curvature."""
    w = np.zeros(x.shape[1])
    total = lambda v: slopes_of(x @ v)[0].sum() + (penalty * v * v).sum() / 2
    for _ in range(steps):
        _, slope, curve = slopes_of(x @ w)
        step = np.linalg.solve((x * curve[:, None]).T @ x + np.diag(penalty + 1e-9), x.T @ slope + penalty * w)
        size = 1.0
        while size > 1e-4 and total(w - size * step) > total(w):
            size /= 2
        w = w - size * step
        if abs(size * step).max() < 1e-9:
            break
    return w


def train(toxic: list[str], clean: list[str], landmarks: list[str], cost: float = 1e5) -> StringMachine:
    """A machine that parts the telling words of toxic sentences from those of clean ones.

    Both sides weigh the same.  The chances follow a logistic curve over the decisions.
    """
    space = Space(landmarks)
    values, vectors = np.linalg.eigh(space.marks @ space.marks.T)
    used = values > 1e-9
    into = vectors[:, used] / np.sqrt(values[used])
    x = np.column_stack([space.kernel(toxic + clean) @ into, np.ones(len(toxic) + len(clean))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    share = np.repeat([0.5 / len(toxic), 0.5 / len(clean)], [len(toxic), len(clean)])

    def hinge(f: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        short = np.maximum(0, 1 - y * f)
        return cost * share * short**2, -2 * cost * share * y * short, 2 * cost * share * (short > 0)

    w = _newton(x, hinge, np.append(np.full(x.shape[1] - 1, 1.0), 1e-6))
    f = x @ w
    goal = np.where(y > 0, (len(toxic) + 1) / (len(toxic) + 2), 1 / (len(clean) + 2))

    def logistic(z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return len(y) * share * (np.logaddexp(0, z) - goal * z), len(y) * share * (p - goal), len(y) * share * p * (1 - p)

    start, slope = _newton(np.column_stack([np.ones(len(f)), f]), logistic, np.full(2, 1e-3))
    weights = np.zeros(SIGNS**3, dtype=np.float32)
    weights[space.triples] = into @ w[:-1] @ space.marks
    return StringMachine(weights, float(w[-1]), float(slope), float(start))


def with_gaps(words: list[str]) -> list[str]:
    """Each word with one more letter at every inner place, as writers do to get past word lists."""
    return [f"{w[:i]}{chr(ord('a') + (7 * i + len(w)) % 26)}{w[i:]}" for w in words for i in range(1, len(w))]


def is_held_out() -> Column:
    """Whether a document is in the quarter of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _documents(label: int) -> Column:
    return F.count_if(F.col("toxic") == label)


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``(doc_id, toxic, text)`` of at most ``rows`` labelled documents that are not held out."""
    chosen = (
        labels.where(~is_held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
    return written(texts.repartition(TRAINING_TASKS, "doc_id"), "labelled-texts")


@dataclass(frozen=True)
class Lexicon:
    """Words that tell toxic texts from clean ones.

    ``typical`` ones are at least ``e ** 2`` times as frequent in toxic texts, ``toxic`` has
    the loudest of them in each toxic text, ``hidden`` those in a tenth of all toxic texts,
    which writers know to disguise, and ``common`` the words that most clean texts share.
    """

    typical: list[str]
    toxic: list[str]
    hidden: list[str]
    common: list[str]


def lexicon(texts: DataFrame, count: int = LANDMARKS) -> Lexicon:
    """The lexicon of labelled texts, with at most ``count`` typical and common words."""
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    seen = written(texts.select("doc_id", "toxic", word.alias("word")).where("length(word) > 2").distinct(), "labelled-words")
    bad, good = texts.select("doc_id", "toxic").distinct().agg(_documents(1), _documents(0)).first()
    counts = written(seen.groupBy("word").agg(_documents(1).alias("bad"), _documents(0).alias("good")), "word-counts")
    ratio = F.log((F.col("bad") + 0.5) / (bad + 1) * (good + 1) / (F.col("good") + 0.5))
    loud = counts.where("bad > 2").withColumn("weight", F.col("bad") * ratio).where(f"weight > 2 * bad and weight > {LEAST_EVIDENCE}")
    best = loud.orderBy(F.desc("weight"), "word").limit(count).collect()
    weights = {r.word: r.weight for r in best}
    hits = seen.where("toxic = 1").where(F.col("word").isin(list(weights))).groupBy("doc_id").agg(F.collect_list("word").alias("words"))
    toxic = []
    for row in hits.orderBy("doc_id").collect():
        loudest = max(weights[w] for w in row.words)
        toxic += sorted(w for w in row.words if 2 * weights[w] >= loudest)
    common = counts.where("good > 1").where(~F.col("word").isin(list(weights))).orderBy(F.desc("good"), "word").limit(count)
    return Lexicon(list(weights), toxic, [r.word for r in best if 10 * r.bad >= bad], [r.word for r in common.collect()])


def _telling_words(texts: DataFrame, machine: StringMachine) -> list[str]:
    """The telling word of each text's worst sentence: one short row for every labelled text."""
    sent = texts.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([w.strip(AROUND)[: WINDOW - 2] for w in sent.value.telling(batch.tolist())])

    return sorted(r.word for r in texts.select(read("text").alias("word")).collect())


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, rounds: int = 6) -> StringMachine:
    """A machine for ``labels.toxic`` from the sentences of labelled documents that are not held out.

    Of a toxic document, the sentences with its loudest toxic words are known to be toxic; of
    a clean one, all are clean.  Which of those are hardest to tell is read anew in every
    round with the machine so far.  Without documents of both kinds every text gets the
    share of toxic ones (smoothed).
    """
    bound_batches(docs.sparkSession)
    texts = labelled_texts(docs, labels, rows)
    words = lexicon(texts)
    clean, hardest = dict.fromkeys(words.common), words.common
    if not words.toxic or not clean:
        bad, good = texts.select("doc_id", "toxic").distinct().agg(_documents(1), _documents(0)).first()
        return StringMachine(start=math.log((bad + 1) / (good + 1)))
    toxic = words.toxic + with_gaps(words.hidden)
    for left in range(rounds, -1, -1):
        machine = train(toxic, list(clean), list(dict.fromkeys([*words.typical, *hardest])))
        if left:
            found = _telling_words(texts.where("toxic = 0"), machine)
            clean.update(dict.fromkeys(found))
            hardest = pd.Series(found).value_counts().index[:LANDMARKS].tolist()
    return machine


def with_score(docs: DataFrame, machine: StringMachine, column: str = "score") -> DataFrame:
    """``docs`` with the chance that a document is toxic, from its whole text alone."""
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(sent.value.chance(sent.value.worst(texts.tolist())))

    return docs.withColumn(column, scored("text"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    machine = learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return with_score(docs, machine).select("doc_id", is_held_out().alias("held_out"), "score", predicted)
