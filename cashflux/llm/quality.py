"""Document quality by a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn on one feature at a time, later on pairs.  Their sum
is one lookup table per feature and per pair, so a score is a few table reads.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.llm.texts import bound_batches

#: Documents scoring this much or more are predicted good.
THRESHOLD = 0.3
#: Labelled documents that a model learns from at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
BINS = 32
FEATURES = (
    "words", "word_length", "distinct_words", "top_word", "upper", "digits", "sentence_marks", "other_signs",
    "non_ascii", "lines", "distinct_lines", "mean_spacing",
)
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SENTENCE = np.isin(_BYTES, list(b".,;:?'\""))
_SPACE = np.isin(_BYTES, list(b" \t\n\r\x0b\x0c"))
_OTHER = ~(_LETTER | _DIGIT | _SENTENCE | _SPACE)
_GROUPS = np.stack([_UPPER, _DIGIT, _SENTENCE, _OTHER, _BYTES >= 128, _SPACE, _LETTER]).astype(np.float64)


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one whole text; a null text counts as empty."""
    data = (text or "").encode()
    words = data.split()
    n = max(1, len(words))
    counts = _GROUPS @ np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    upper, digits, sentence, other, non_ascii, space, letters = counts.tolist()
    size = max(1, len(data))
    tally = Counter(words)
    lines = data.split(b"\n")
    return [
        math.log1p(len(words)), (size - space) / n, len(tally) / n, max(tally.values(), default=0) / n,
        upper / max(1.0, letters), digits / size, sentence / n, other / n,
        non_ascii / size, len(lines) / n, len(set(lines)) / len(lines), space / n,
    ]


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of ordered bins with gradient and curvature sums ``g`` and ``h``."""
    left_g, left_h = g.cumsum()[:-1], h.cumsum()[:-1]
    if not len(left_g):
        return 0.0, 0
    total_g, total_h = g.sum(), h.sum()
    gain = left_g**2 / (left_h + 1) + (total_g - left_g) ** 2 / (total_h - left_h + 1) - total_g**2 / (total_h + 1)
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a regression tree over ordered bins."""
    gain, cut = _best_cut(g, h)
    if depth == 0 or gain <= 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts a grid by its first feature and both sides by the second."""
    best = (0.0, np.zeros_like(g))
    for cut in range(1, len(g)):
        gain, values = 0.0, np.empty_like(g)
        for part in (slice(None, cut), slice(cut, None)):
            sums_g, sums_h = g[part].sum(axis=0), h[part].sum(axis=0)
            values[part] = _tree(sums_g, sums_h, 1)
            gain += _best_cut(sums_g, sums_h)[0]
            gain += sums_g.sum() ** 2 / (sums_h.sum() + 1)
        if gain > best[0]:
            best = gain, values
    return best


@dataclass
class AdditiveModel:
    """Bin edges per feature, the log odds at the start, and the tables added to them."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of label 1 for every row of feature values."""
        b = self.bins(values)
        total = self.start + sum(table[b[:, i]] for i, table in enumerate(self.tables))
        total = total + sum(table[b[:, i], b[:, j]] for i, j, table in self.pairs)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 120, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Boost trees feature by feature, then on the pairs that still explain most.

    Without rows, or with one label only, every text gets the share of label 1 (smoothed).
    """
    n = len(labels)
    share = (labels.sum() + 1) / (n + 2)
    edges = [np.unique(np.quantile(values[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.zeros(0) for i in range(len(FEATURES))]
    model = AdditiveModel(edges, math.log(share / (1 - share)), [np.zeros(BINS + 1) for _ in FEATURES], [])
    if not 0 < labels.sum() < n:
        return model
    b = model.bins(values)
    total = np.full(n, model.start)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _tree(*sums(b[:, i], BINS + 1))
            table += step
            total += step[b[:, i]]
    width = BINS + 1
    cells = {(i, j): b[:, i] * width + b[:, j] for i, j in itertools.combinations(range(len(FEATURES)), 2)}
    grid = lambda cell: [x.reshape(width, width) for x in sums(cell, width * width)]
    gains = {pair: _pair_tree(*grid(cell))[0] for pair, cell in cells.items()}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pairs = [(i, j, np.zeros((width, width))) for i, j in chosen]
    for _ in range(rounds // 6):
        for i, j, table in model.pairs:
            step = rate * _pair_tree(*grid(cells[i, j]))[1]
            table += step
            total += step.ravel()[cells[i, j]]
    return model


def features(text: str) -> Column:
    """The feature values of a text column as an array."""

    @F.pandas_udf("array<double>")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_features(t) for t in texts])

    return of_texts(text)


def is_held_out() -> Column:
    """Whether a document is in the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """A model of ``labels.quality`` from at most ``rows`` labelled documents that are not held out.

    Rows with a null id or label are ignored.
    """
    bound_batches(docs.sparkSession)
    chosen = (
        labels.where(~is_held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    seen = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(features("text").alias("x"), "quality", "doc_id")
    frame = seen.toPandas().sort_values("doc_id")
    values = np.array(frame["x"].tolist(), dtype=np.float64).reshape(-1, len(FEATURES))
    return fit(values, frame["quality"].to_numpy(dtype=np.float64))


def with_score(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """``docs`` with the chance that a document is good, from its whole text alone."""
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([text_features(t) for t in texts], dtype=np.float64).reshape(-1, len(FEATURES))
            yield pd.Series(sent.value.score(values))

    return docs.withColumn(column, scored("text"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return with_score(docs, model).select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the model rejects."""
    return with_score(docs, learn(docs, labels), "_score").where(F.col("_score") >= THRESHOLD).drop("_score")
