"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.llm.components import connected_components
from cashflux.llm.texts import bound_batches
from cashflux.session import written

BITS = 64
HASH_SEED = 42
#: Hashes whose bits are unpacked at a time, which bounds the memory of a very long text.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a whole text as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z in lower case.  A bit is 1 if it
    is set in more than half of the shingles' hashes.  A text with fewer words than
    a shingle is one shingle; a null text, or one without words, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs``; other columns are ignored."""
    bound_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of_texts("text").alias("fp"))


def ring_segments(max_bits: int) -> tuple[list[int], int]:
    """Masks of the segments that a fingerprint is cut into, and the length of the chain that must be equal.

    With m segments and at most t differing bits, some segment starts a chain round
    the ring in which the first l segments differ in at most l * t / m bits, for
    every l.  With m = 2t + 1 that allows no difference at all in the first two, so
    two neighbouring segments together are an exact join key.
    """
    m = 2 * max_bits + 1
    edges = [BITS * i // m for i in range(m + 1)]
    masks = [((1 << b) - 1) & ~((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    equal = max(chain for chain in range(1, m + 1) if chain * max_bits // m == 0)
    return masks, equal


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` between rows of ``prints(node, fp)`` whose fingerprints differ in at most ``max_bits`` bits.

    Every chain budget of the ring is checked before the full distance.  A pair may
    come once per matching start.  ``fp`` must be distinct.
    """
    masks, equal = ring_segments(max_bits)
    m = len(masks)

    def chain(start: int, length: int) -> int:
        return sum(masks[(start + i) % m] for i in range(length))

    keys = F.explode(
        F.array(*[F.struct(F.lit(i).alias("start"), F.col("fp").bitwiseAND(_signed(chain(i, equal))).alias("part")) for i in range(m)])
    )
    sides = prints.select("node", "fp", keys.alias("key")).select("node", "fp", "key.start", "key.part")
    a = sides.select(F.col("node").alias("a"), F.col("fp").alias("fa"), "start", "part")
    b = sides.select(F.col("node").alias("b"), F.col("fp").alias("fb"), "start", "part")
    differ = F.col("fa").bitwiseXOR(F.col("fb"))
    within = F.lit(True)
    for length in range(equal + 1, m):
        budgets = F.lit(False)
        for i in range(m):
            near = F.bit_count(differ.bitwiseAND(_signed(chain(i, length)))) <= length * max_bits // m
            budgets = budgets | ((F.col("start") == i) & near)
        within = within & budgets
    return (
        a.join(b, ["start", "part"])
        .where((F.col("fa") < F.col("fb")) & within & (F.bit_count(differ) <= max_bits))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fp, component_id)`` per row: groups of documents reachable over near fingerprints.

    ``component_id`` is the smallest ``doc_id`` of the group.  Copies share a
    fingerprint and are compared once.  Repeated rows stay and get the same group.
    A null ``doc_id`` cannot name a group: such rows get the group of their
    fingerprint, or null where no row with an id has it.
    """
    each = written(fingerprints(docs, shingle_words), "fingerprints")
    nodes = written(each.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"), "distinct-fingerprints")
    groups = written(connected_components(near_links(nodes, max_bits)), "components")
    named = written(
        nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id")), "groups"
    )
    return each.join(named, "fp", "left").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Of repeated rows one stays.  Rows without a ``doc_id`` are dropped if a document
    with an id is near them, and otherwise only as exact copies of each other.
    """
    kept = (
        near_duplicates(docs, shingle_words, max_bits)
        .where("doc_id = component_id")
        .select(F.col("doc_id").alias("_kept"))
        .distinct()
    )
    # the kept ids grow with the documents, so they are never broadcast; texts move once, for both steps
    ids = written(kept, "kept").hint("merge")
    named = docs.where("doc_id is not null").join(ids, F.col("doc_id") == F.col("_kept"), "left_semi")
    unnamed = docs.where("doc_id is null")
    return named.dropDuplicates(["doc_id"]).unionByName(unnamed.dropDuplicates(["text"]))
