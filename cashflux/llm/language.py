"""Language of a text by prediction by partial matching.

Every language has a tree of byte contexts.  A byte that followed the last three bytes
in training costs as many bits as its frequency there says; one that did not costs an
escape and is looked up after two bytes, then one, then none.  The language whose tree
codes the whole text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashflux.llm.texts import bound_batches

#: Bytes of context before the coded byte, at most.
ORDER = 3
#: Texts per language that a model learns from at most, chosen by a hash of their id.
TEXTS_PER_LANGUAGE = 1_536
#: Groups by hash that a language's texts are drawn from evenly.
DEALS = 256
UNKNOWN = "und"
#: Bytes scored at a time, which bounds the memory of a very long text.
BYTES_AT_ONCE = 1 << 20
#: Bits of advantage per byte at which the winner's score leaves an even split by a factor of e.
SHARPNESS = 0.1


def _grams(data: np.ndarray, length: int) -> np.ndarray:
    """Each run of ``length`` bytes as one number, the last byte lowest."""
    out = np.zeros(max(0, len(data) - length + 1), dtype=np.uint32)
    for i in range(length):
        out = (out << np.uint32(8)) | data[i : len(data) - length + 1 + i]
    return out


@dataclass
class ContextTrees:
    """Frozen statistics of all languages: bits per byte run, for each context length.

    ``runs[k]`` holds the runs of k context bytes and a coded byte seen in any
    language, sorted; ``bits[k]`` their cost per language, escapes included.  A run that
    no language has seen costs ``escapes[k]`` of its context, plus its cost at k - 1.
    """

    languages: list[str]
    runs: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def cost(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Bits per run and language; ``grams`` are distinct runs of ``order`` + 1 bytes."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8.0)
        at = np.searchsorted(self.runs[order], grams)
        known = self.runs[order][np.minimum(at, len(self.runs[order]) - 1)] == grams
        out = np.empty((len(grams), len(self.languages)))
        out[known] = self.bits[order][at[known]]
        if len(rest := grams[~known]):
            before = rest >> np.uint32(8)
            place = np.minimum(np.searchsorted(self.contexts[order], before), len(self.contexts[order]) - 1)
            seen = (self.contexts[order][place] == before)[:, None]
            shorter = rest & np.uint32((1 << (8 * order)) - 1)
            out[~known] = np.where(seen, self.escapes[order][place], 0) + self.cost(shorter, order - 1)
        return out

    def bits_of(self, data: np.ndarray) -> np.ndarray:
        """Bits that each language's tree needs for all of ``data``."""
        total = sum(self.cost(_grams(data[: k + 1], k + 1), k)[0] for k in range(min(ORDER, len(data))))
        total = total + np.zeros(len(self.languages))
        for at in range(0, len(data), BYTES_AT_ONCE):
            grams, counts = np.unique(_grams(data[at : at + BYTES_AT_ONCE + ORDER], ORDER + 1), return_counts=True)
            total += counts @ self.cost(grams, ORDER)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of a whole text; ``und`` and 0 for one without a letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        bits = self.bits_of(data)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp((bits[best] - bits) / len(data) / SHARPNESS).sum())


def fit(samples: dict[str, list[bytes]]) -> ContextTrees:
    """Context trees of every language from its texts.

    The escape of a context weighs as much as the number of different bytes seen after it.
    """
    languages = sorted(samples)
    trees = ContextTrees(languages, [], [], [], [])
    if not languages:
        return trees
    joined = {name: np.frombuffer(b"\n".join(samples[name]), dtype=np.uint8) for name in languages}
    for order in range(ORDER + 1):
        counted = [np.unique(_grams(joined[name], order + 1), return_counts=True) for name in languages]
        runs = np.unique(np.concatenate([grams for grams, _ in counted]))
        contexts = np.unique(runs >> np.uint32(8))
        seen = np.zeros((len(runs), len(languages)))
        for i, (grams, counts) in enumerate(counted):
            seen[np.searchsorted(runs, grams), i] = counts
        owner = np.searchsorted(contexts, runs >> np.uint32(8))
        total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
        np.add.at(total, owner, seen)
        np.add.at(kinds, owner, seen > 0)
        escapes = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0)
        shorter = trees.cost(runs & np.uint32((1 << (8 * order)) - 1), order - 1)
        direct = -np.log2(np.maximum(seen, 1) / np.maximum(total + kinds, 1)[owner])
        trees.runs.append(runs)
        trees.bits.append(np.where(seen > 0, direct, escapes[owner] + shorter))
        trees.contexts.append(contexts)
        trees.escapes.append(escapes)
    return trees


def is_held_out() -> Column:
    """Whether a document is in the third of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> ContextTrees:
    """Context trees from at most ``texts`` documents per ``lang`` that are not held out.

    Rows with a null id, text or language are ignored.
    """
    usable = docs.where(~is_held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    mixed = F.xxhash64("doc_id")
    # an even draw from every deal, so that no task ranks a whole language
    deal = Window.partitionBy("lang", F.pmod(mixed, F.lit(DEALS))).orderBy(mixed, "doc_id")
    chosen = usable.select("doc_id", F.row_number().over(deal).alias("turn")).where(F.col("turn") <= texts // DEALS)
    ids = chosen.select("doc_id").distinct()
    samples: dict[str, list[bytes]] = {}
    for row in usable.select("doc_id", "lang", "text").join(F.broadcast(ids), "doc_id").toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["text"].encode())
    return fit({name: sorted(found) for name, found in samples.items()})


def with_language(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from the whole text alone."""
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([sent.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_found", predicted("text")).select(*docs.columns, "_found.lang_pred", "_found.score")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = with_language(docs.select("doc_id", "text"), learn(docs))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
