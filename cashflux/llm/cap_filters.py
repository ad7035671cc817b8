"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector belongs to all filters whose directions it comes close
enough to.  The directions are product codes: sums of one codeword from each half of the
rotated space, so that the few close ones among many are listed without trying all.
Near vectors share filters.  Members of a filter are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.llm.components import connected_components
from cashflux.llm.vectors import is_whole
from cashflux.session import written

SEED = 11
#: Independent codes; a near pair is missed only if it shares no filter in any.
CODES = 4
#: Filters that a vector falls into on average, per code.
SHARE = 2.0
#: How far below its best filter a vector still joins others, in standard deviations.
MARGIN = 0.25
#: Members of a filter that are compared at a time; larger filters are cut into chunks.
CHUNK = 1024
#: Rows that a task receives about.
ROWS_PER_TASK = 1 << 15


class ProductCode:
    """Directions of one code for vectors with ``size`` components, ``words`` ** 2 in number."""

    def __init__(self, size: int, words: int, code: int) -> None:
        random = np.random.default_rng((SEED, code, size))
        self.turn = np.linalg.qr(random.normal(size=(size, size)))[0]
        self.half = (size + 1) // 2
        widths = [self.half, max(1, size - self.half)]
        books = [random.normal(size=(words, width)) for width in widths]
        self.books = [book / np.linalg.norm(book, axis=1)[:, None] / math.sqrt(2) for book in books]
        chance = min(0.5, SHARE / words**2)
        self.cap = NormalDist().inv_cdf(1 - chance) / math.sqrt(size)
        self.margin = MARGIN / math.sqrt(size)
        self.words, self.first = words, code * words**2

    def filters(self, units: np.ndarray) -> list[np.ndarray]:
        """Numbers of all filters whose cap holds each unit vector, and of those close to its best."""
        turned = units @ self.turn
        tail = turned[:, self.half :] if turned.shape[1] > self.half else np.zeros((len(units), 1))
        heads, tails = turned[:, : self.half] @ self.books[0].T, tail @ self.books[1].T
        found = []
        for head, rest in zip(heads, tails, strict=True):
            order = np.argsort(-rest)
            cap = min(self.cap, head.max() + rest[order[0]] - self.margin)
            # for each first codeword, as many second ones as keep the sum above the cap
            n = np.searchsorted(-rest[order], head - cap, side="right")
            firsts = np.repeat(np.arange(self.words), n)
            seconds = order[np.arange(n.sum()) - np.repeat(n.cumsum() - n, n)]
            found.append(self.first + firsts * self.words + seconds)
        return found


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``(node, x, copies)``: every different usable vector once, named by its smallest id."""
    x = F.transform("embedding", lambda v: v.cast("double") + F.lit(0.0))
    usable = vectors.where(is_whole("embedding") & F.exists("embedding", lambda v: v != 0) & F.col("vec_id").isNotNull())
    return usable.select("vec_id", x.alias("x")).groupBy("x").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))


def with_filters(nodes: DataFrame, words: int) -> DataFrame:
    """``nodes`` with ``filters``, the sorted numbers of all filters that a vector belongs to."""

    @F.pandas_udf("array<long>")
    def listed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes: dict[int, list[ProductCode]] = {}
        for batch in batches:
            out = [None] * len(batch)
            sizes = batch.map(len).to_numpy()
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                x = np.stack(batch.iloc[at])
                x = x / np.abs(x).max(axis=1)[:, None]
                units = x / np.linalg.norm(x, axis=1)[:, None]
                of_size = codes.setdefault(size, [ProductCode(size, words, c) for c in range(CODES)])
                for i, *parts in zip(at, *(code.filters(units) for code in of_size), strict=True):
                    out[i] = np.sort(np.concatenate(parts))
            yield pd.Series(out)

    return nodes.withColumn("filters", listed("x"))


def _first_shared(a: np.ndarray, b: np.ndarray) -> int:
    return int(np.intersect1d(a, b, assume_unique=True)[0])


def compare(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links within one meeting of two chunks of a filter, as ``(node, n_links, root)``.

    A pair is counted only in the first filter that both share.  ``root`` is the
    smallest node that a vector reaches here, so the links among many near vectors leave
    the task as one row each.
    """
    own = group["own"].to_numpy()
    one_chunk = (group["low"] == group["high"]).to_numpy()[0]
    left = np.flatnonzero(own == group["low"].to_numpy())
    right = left if one_chunk else np.flatnonzero(own != group["low"].to_numpy())
    nodes, copies, filters = (group[c].to_numpy() for c in ("node", "copies", "filters"))
    sizes = group["x"].map(len).to_numpy()
    here = int(group["filter"].iloc[0])
    links, root = np.zeros(len(group), dtype=np.int64), np.arange(len(group))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for size in np.unique(sizes).tolist():
        a, b = left[sizes[left] == size], right[sizes[right] == size]
        if not len(a) or not len(b):
            continue
        unit = []
        for side in (a, b):
            x = np.stack(group["x"].iloc[side])
            x = x / np.abs(x).max(axis=1)[:, None]
            unit.append(x / np.linalg.norm(x, axis=1)[:, None])
        near = unit[0] @ unit[1].T >= least
        if one_chunk:
            near = np.triu(near, 1)
        for i, j in zip(*np.nonzero(near), strict=True):
            i, j = a[i], b[j]
            if _first_shared(filters[i], filters[j]) == here:
                links[i] += copies[j]
                links[j] += copies[i]
                low, high = sorted((find(i), find(j)), key=lambda k: nodes[k])
                root[high] = low
    kept = np.flatnonzero(links)
    return pd.DataFrame({"node": nodes[kept], "n_links": links[kept], "root": [nodes[find(i)] for i in kept]})


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Vectors link if their cosine in double precision is at least ``least``.  Null or zero
    vectors and those with null or non-finite components link with nothing, nor do
    vectors of different sizes.  Equal vectors are compared once and count each other.
    Of rows that repeat an id with the same vector each counts as a vector of its own;
    a null id has no links and no component.
    """
    nodes = written(distinct_vectors(vectors), "distinct-vectors")
    count = nodes.count()
    # as many filters as vectors, so that chance meetings stay few at any size
    words = max(16, math.ceil(math.sqrt(count)))
    listed = written(with_filters(nodes, words), "filters")
    members = listed.select("node", F.explode("filters").alias("filter"))
    chunks = written(
        members.groupBy("filter").agg(F.count("*").alias("members")).where("members > 1")
        .select("filter", F.ceil(F.col("members") / CHUNK).cast("int").alias("chunks")),
        "filter-sizes",
    )
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    met = members.join(chunks, "filter").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    meetings = written(met.select("node", "filter", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")), "meetings")
    tasks = max(1, -(-meetings.count() // ROWS_PER_TASK))

    def compare_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, rest = ["filter", "low", "high"], None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1)
            rest = batch[last]
            yield from (compare(group, least) for _, group in batch[~last].groupby(keys) if len(group) > 1)
        if rest is not None and len(rest) > 1:
            yield compare(rest, least)

    sent = listed.join(meetings, "node").select("node", "x", "copies", "filters", "filter", "own", "low", "high")
    sorted_rows = sent.repartition(tasks, "filter", "low", "high").sortWithinPartitions("filter", "low", "high", "node")
    found = written(sorted_rows.mapInPandas(compare_all, "node long, n_links long, root long"), "near-vectors")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    by_node = written(
        nodes.select("node", "x", "copies").join(links, "node", "left").join(groups, "node", "left")
        .select("x", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")),
        "vector-groups",
    )
    x = F.when(is_whole("embedding") & F.col("vec_id").isNotNull(), F.transform("embedding", lambda v: v.cast("double") + F.lit(0.0)))
    component = F.coalesce("component_id", "vec_id")
    return (
        vectors.select("vec_id", x.alias("x")).join(by_node, "x", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
    )


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
