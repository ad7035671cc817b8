"""Documents drawn by importance, so that a corpus comes to resemble a target set of texts.

A text's features are its runs of consecutive words, counted in buckets by their CRC-32.
A bucket's gain is how much more often the target set has it than the corpus; documents
are drawn by their mean gain and a fixed random value (Gumbel top-k).

The checksum is linear: every byte adds a value that depends only on the byte and its
distance from the end of its feature, and the length adds a constant.  So the checksums of
all features of many texts are one table lookup per byte and one XOR over each span.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.llm.texts import bound_batches
from cashflux.operators.occurrences import number_occurrences
from cashflux.session import written

#: Distances from the end of a feature that the position table covers; longer features fold block by block.
DISTANCES = 64
#: Bytes of features whose contributions are in memory at a time.
BYTES_AT_ONCE = 1 << 20
FULL = 0xFFFFFFFF
SPACE = 32


def _position_table() -> np.ndarray:
    """What byte ``b`` adds to a CRC-32 when ``d`` bytes follow it, at ``[d, b]``."""
    after_none = np.array([zlib.crc32(bytes([b])) for b in range(256)], dtype=np.uint32) ^ np.uint32(zlib.crc32(b"\0"))
    rows = [after_none]
    while len(rows) < DISTANCES:
        rows.append((rows[-1] >> 8) ^ after_none[rows[-1] & 255])
    return np.stack(rows)


POSITIONS = _position_table()
#: What the length of a feature adds: the checksum of as many zero bytes.
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(DISTANCES + 1)], dtype=np.uint32)


def _folded_bytes() -> np.ndarray:
    """Each byte as it counts in a word, A-Z in lower case; a space for those that part words."""
    byte = np.arange(256, dtype=np.uint8)
    lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    in_word = ((lower >= 48) & (lower <= 57)) | ((lower >= 97) & (lower <= 122)) | (lower >= 128)
    return np.where(in_word, lower, SPACE).astype(np.uint8)


FOLDED = _folded_bytes()


def word_bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as bytes, each followed by one space, and the number of words of each text."""
    encoded = [(text or "").encode() + b" " for text in texts]
    if not encoded:
        return np.zeros(0, dtype=np.uint8), np.zeros(0, dtype=np.int64)
    data = FOLDED[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
    is_space = data == SPACE
    after_word = is_space.copy()
    after_word[0] = False
    after_word[1:] &= ~is_space[:-1]
    starts = np.cumsum([0, *[len(e) for e in encoded[:-1]]])
    return data[~is_space | after_word], np.add.reduceat(after_word, starts, dtype=np.int64)


def _long_checksum(data: np.ndarray) -> int:
    """CRC-32 of more than ``DISTANCES`` bytes: whole blocks counted from the end, folded from the front."""
    head = len(data) % DISTANCES or DISTANCES
    backwards = np.arange(DISTANCES - 1, -1, -1)
    first = np.bitwise_xor.reduce(POSITIONS[backwards[-head:], data[:head]])
    total = int(first) ^ int(LENGTHS[head]) ^ FULL
    blocks = data[head:].reshape(-1, DISTANCES)
    last = POSITIONS[-1:-5:-1].tolist()
    for at in range(0, len(blocks), BYTES_AT_ONCE // DISTANCES):
        values = np.bitwise_xor.reduce(POSITIONS[backwards, blocks[at : at + BYTES_AT_ONCE // DISTANCES]], axis=1)
        for value in values.tolist():
            total = value ^ last[0][total & 255] ^ last[1][total >> 8 & 255] ^ last[2][total >> 16 & 255] ^ last[3][total >> 24]
    return total ^ FULL


def checksums(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """CRC-32 of every span ``data[first:last]``; spans may overlap, and none is empty."""
    sizes = last - first
    found = np.empty(len(sizes), dtype=np.uint32)
    for i in np.flatnonzero(sizes > DISTANCES):
        found[i] = _long_checksum(data[first[i] : last[i]])
    short = np.flatnonzero(sizes <= DISTANCES)
    upto = np.cumsum(sizes[short])
    cuts = np.searchsorted(upto, np.arange(BYTES_AT_ONCE, upto[-1] if len(upto) else 0, BYTES_AT_ONCE))
    for part in np.split(short, cuts):
        if len(part):
            size = sizes[part]
            ends = np.cumsum(size)
            place = np.arange(ends[-1])
            begin = ends - size
            byte = data[place + np.repeat(first[part] - begin, size)]
            distance = np.repeat(ends - 1, size) - place
            found[part] = np.bitwise_xor.reduceat(POSITIONS[distance, byte], begin) ^ LENGTHS[size]
    return found


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, dealt to ``buckets`` by checksum."""

    longest: int = 1
    buckets: int = 10_000

    def of(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every length of run: the text that each feature is in, and its bucket."""
        data, words = word_bytes(texts)
        ends = np.flatnonzero(data == SPACE)
        starts = np.concatenate([[0], ends[:-1] + 1])[: len(ends)]
        text = np.repeat(np.arange(len(words)), words)
        for more in range(min(self.longest, len(ends))):
            stop = len(ends) - more
            whole = text[:stop] == text[more:]
            yield text[:stop][whole], checksums(data, starts[:stop][whole], ends[more:][whole]) % self.buckets


def bucket_counts(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task counts its own texts, so one row per bucket and task is shuffled.
    """
    bound_batches(texts.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(features.buckets, dtype=np.int64)
        for batch in batches:
            for _, buckets in features.of(batch["text"].tolist()):
                counts += np.bincount(buckets, minlength=features.buckets)
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": seen, "n": counts[seen]})

    found = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(features.buckets, dtype=np.int64)
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio per bucket of its smoothed shares in the target set and the corpus, in whole thousandths."""
    more = len(corpus)
    share = (target + 1.0) * (corpus.sum() + more) / ((corpus + 1.0) * (target.sum() + more))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weighed(docs: DataFrame, gain: np.ndarray, features: Features) -> DataFrame:
    """``(doc_id, n_features, n_words, weight)``: the mean gain of each whole text's features, rounded down."""
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(gain)

    @F.pandas_udf("n_features long, n_words long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            n, total = np.zeros((2, len(texts)), dtype=np.int64)
            words = np.zeros(len(texts), dtype=np.int64)
            for more, (text, buckets) in enumerate(features.of(texts.tolist())):
                found = np.bincount(text, minlength=len(texts))
                words = words if more else found
                n += found
                # gains are small whole numbers, so their sums are exact in doubles
                total += np.bincount(text, sent.value[buckets], len(texts)).astype(np.int64)
            yield pd.DataFrame({"n_features": n, "n_words": words, "weight": total // np.maximum(n, 1)})

    return docs.select("doc_id", weigh("text").alias("_w")).select("doc_id", "_w.*")


def _luck(seed: int) -> Column:
    """A Gumbel value in thousandths, from a hash of ``doc_id`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             features: Features = Features()) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are drawn: those
    with the highest scores, ties to the smaller ``doc_id``.  They are ranked from 1; ``rank``
    is null for the others.  A null text has no features and weighs 0.  A missing id takes
    part like any other and comes first in ties; repeated rows are drawn one by one.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    gain = gains(bucket_counts(docs, features), bucket_counts(target, features))
    scored = written(weighed(docs, gain, features).withColumn("score", F.col("weight") + _luck(seed)), "importance")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    order = ["_fall", "doc_id", "n_features", "weight"]
    ranked = number_occurrences(scored.where(able).select(F.lit(0).alias("_all"), (-F.col("score")).alias("_fall"), *order[1:]), ["_all"], order, "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.withColumn("score", -F.col("_fall")).select(*columns, rank).unionByName(
        scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance for the texts of ``benchmark``, and the tenth that is drawn by it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return resample(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
