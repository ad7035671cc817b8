"""Exact search for the largest inner products, with vectors grouped by length.

Only a long vector, or one that points the query's way, can reach a large product.  So
candidates stand in buckets of similar length.  The best products found so far give a
query a threshold, and the threshold a least cosine per bucket: above 1, the whole bucket
is skipped; near 1, one coordinate rules most of it out; otherwise the bucket's length
order does.  What is left is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashflux.llm.vectors import is_whole
from cashflux.session import written

SCALE = 256
#: Vectors whose id is divisible by this are the queries.
QUERY_STEP = 50
#: Lengths in one bucket differ by at most this factor.
LENGTH_STEP = 1.1
#: Candidates and queries that meet in one task.
CANDIDATES_PER_TASK = 1 << 14
QUERIES_PER_TASK = 1 << 11
#: Longest vectors that give every query its first threshold.
FIRST_CANDIDATES = 2048
#: Least cosine from which on one coordinate prunes better than the length.
NARROW = 0.9
#: Share by which the least cosine is lowered against rounding.
SLACK = 1e-9
SCHEMA = "query_id long, vec_id long, score long"


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, x, length)`` with components floor(scale * x); rows with null parts take no part."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("double"))
    usable = vectors.where(is_whole("embedding") & F.col("vec_id").isNotNull()).select("vec_id", x.alias("x"))
    return usable.withColumn("length", F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v)))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def search_bucket(queries: np.ndarray, thresholds: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """``(query_id, vec_id, score)`` of each query's k best among ``x`` that reach its threshold."""
    lengths = np.linalg.norm(x, axis=1)
    order = np.argsort(-lengths, kind="stable")
    x, ids, lengths = x[order], ids[order], lengths[order]
    query_lengths = np.linalg.norm(queries, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        # lowered, so that a query's copies stay in reach where they are the longest vectors
        least = thresholds / (query_lengths * lengths[0]) * (1 - SLACK)
        units = np.nan_to_num(x / lengths[:, None])
    narrow = np.flatnonzero((least > NARROW) & (least <= 1))
    out: list[tuple] = []

    def keep(q: int, places: np.ndarray | slice, scores: np.ndarray) -> None:
        found = ids[places]
        fits = np.flatnonzero((scores >= thresholds[q]) & (found != query_ids[q]))
        for i in fits[_best(scores[fits], found[fits], k)]:
            out.append((query_ids[q], found[i], scores[i]))

    for q in narrow:
        # a unit vector within the angle differs little from the query in its largest coordinate
        unit = queries[q] / query_lengths[q]
        axis = int(np.abs(unit).argmax())
        slack = np.sqrt((1 - least[q] ** 2) * max(0.0, 1 - unit[axis] ** 2)) + 1e-9
        places = np.flatnonzero(units[:, axis] * np.sign(unit[axis]) >= least[q] * abs(unit[axis]) - slack)
        keep(q, places, x[places] @ queries[q])
    wide = np.flatnonzero(~(least > NARROW))
    if len(wide):
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where(thresholds[wide] > 0, thresholds[wide] / query_lengths[wide], -np.inf)
        longest = np.searchsorted(-lengths, -needed * (1 - 1e-12), side="right")
        scores = queries[wide] @ x[: longest.max()].T
        for row, q, n in zip(scores, wide, longest, strict=True):
            keep(q, slice(0, n), row[:n])
    return out


def top_products(vectors: DataFrame, k: int = 5, query_step: int = QUERY_STEP, scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's k largest integer products with all other vectors.

    Ties go to the smaller id; with fewer than k others, all are returned.  Of rows that
    repeat an id each counts.  Vectors of another length than a query have no product
    with it and are not compared.
    """
    every = written(scaled_vectors(vectors, scale).withColumn("n", F.size("x")), "scaled-vectors")
    queries = every.where(F.col("vec_id") % query_step == 0)
    longest = every.orderBy(F.desc("length"), "vec_id").limit(FIRST_CANDIDATES).toPandas()
    first = {n: (np.stack(group["x"]), group["vec_id"].to_numpy()) for n, group in longest.groupby("n")}

    def with_threshold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            limits = []
            for query_id, x, n in zip(batch["vec_id"], batch["x"], batch["n"], strict=True):
                known, ids = first.get(n, (np.zeros((0, n)), np.zeros(0)))
                scores = np.sort((known @ x)[ids != query_id])
                limits.append(scores[-k] if len(scores) >= k else -np.inf)
            yield batch.assign(threshold=limits)

    limited = written(
        queries.mapInPandas(with_threshold, "vec_id long, x array<double>, length double, n int, threshold double")
        .withColumn("query_block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(max(1, -(-queries.count() // QUERIES_PER_TASK))))),
        "queries",
    )
    bucket = F.when(F.col("length") > 0, F.floor(F.log("length") / np.log(LENGTH_STEP))).otherwise(-1).cast("long")
    bucketed = every.withColumn("bucket", bucket)
    buckets = written(
        bucketed.groupBy("n", "bucket").agg(F.max("length").alias("longest"), F.ceil(F.count("*") / CANDIDATES_PER_TASK).alias("splits")), "buckets"
    )
    blocks = limited.groupBy("n", "query_block").agg(F.min(F.col("threshold") / F.greatest("length", F.lit(1e-300))).alias("needs"))
    # a block of queries meets a bucket only if its longest vector can reach some query's threshold
    meetings = written(
        buckets.join(blocks, "n").where("needs <= longest * (1 + 1e-9) or needs <= 0").withColumn("split", F.explode(F.sequence(F.lit(1).cast("long"), "splits"))),
        "meetings",
    )
    splits = buckets.select("n", "bucket", "splits")
    placed = bucketed.join(splits, ["n", "bucket"]).withColumn("split", F.pmod(F.xxhash64("vec_id", F.lit(2)), F.col("splits")) + 1)
    keys = ["n", "bucket", "split", "query_block"]
    right = placed.join(meetings.select(*keys), keys[:3]).select(*keys, "vec_id", "x")
    left = limited.join(meetings.select(*keys), ["n", "query_block"]).select(*keys, "vec_id", "x", "threshold")

    def meet(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or given.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        found = search_bucket(
            np.stack(asked["x"]), asked["threshold"].to_numpy(), asked["vec_id"].to_numpy(), np.stack(given["x"]), given["vec_id"].to_numpy(), k
        )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest products of every fiftieth vector with all others."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
