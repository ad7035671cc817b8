"""Numbering the rows of each key without sorting a whole key in one task.

``row_number()`` over a window partitioned by the key sorts each key in one
task, so a key that carries a third of the rows puts a third of the rows in
one task.  ``number_occurrences`` gives the same numbers with the work spread,
in the same way for keys of every size:

1. rows are counted per distinct (key, order values); the aggregate combines
   map-side, so a run of repeated rows costs one row before any shuffle;
2. the distinct values are range-partitioned over the whole sort order (key,
   then order values), which cuts a large key into slices over many tasks, and
   written to shared storage with the number of their slice.  The borders are
   fixed from then on: whatever reads the slices again, or runs again after a
   lost executor, sees the same ones;
3. each slice is numbered on its own, and a table with one row per slice
   boundary (at most two per slice, so bounded by the number of slices, not
   the data) gives the slices that continue a key their offset;
4. values repeated more than ``chunk`` times are cut into chunks that are
   spread by hash before they are expanded back into rows, so no task
   expands a large group of identical rows alone.

Rows that agree on the key and every order column cannot be told apart, so
which of them gets which number does not change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashflux.session import written

# Occurrences of one distinct value expanded by one task at most.
OCCURRENCE_CHUNK = 1 << 16


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[prefix + c])
        cond = e if cond is None else cond & e
    return cond


def number_occurrences(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "occurrence",
                       chunk: int = OCCURRENCE_CHUNK, partitions: int | None = None) -> DataFrame:
    """Each row of ``df`` with ``out`` = 1, 2, ... within its key, ascending by ``order``, nulls first.

    The result has the key columns, the order columns and ``out`` (long), one
    row per input row; other columns of ``df`` are not kept, since they would
    make rows that tie on the order distinguishable.  ``partitions`` is the
    number of range slices (the session's shuffle partitions by default).
    """
    keys, order = list(keys), list(order)
    df = df.select(*keys, *order)
    by_order = [F.col(c).asc_nulls_first() for c in order]
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    counted = df.groupBy(*keys, *order).agg(F.count(F.lit(1)).alias("_n"))
    by_key = [F.col(k).asc_nulls_first() for k in keys]
    sliced = written(counted.repartitionByRange(n_parts, *by_key, *by_order).withColumn("_slice", F.spark_partition_id()),
                     "slices")
    within = Window.partitionBy("_slice", *keys)
    local = sliced.select(
        *keys, *order, "_n", "_slice",
        F.coalesce(F.sum("_n").over(within.orderBy(*by_order).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_n").over(within).alias("_run"))

    # Only the first key of a slice can continue from earlier slices, and only the
    # last key of a slice can carry on into later ones.
    key = F.struct(*[F.col(k) for k in keys])
    ends = local.groupBy("_slice").agg(F.min(key).alias("_first"), F.max(key).alias("_last"),
                                       F.max_by("_run", key).alias("_last_run"))
    marks = (ends.select("_slice", F.lit(0).alias("_kind"), F.col("_first").alias("_k"), F.lit(0).alias("_add"))
             .unionByName(ends.select("_slice", F.lit(1).alias("_kind"), F.col("_last").alias("_k"),
                                      F.col("_last_run").alias("_add"))))
    carried = Window.partitionBy("_k").orderBy("_slice", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (marks.withColumn("_offset", F.coalesce(F.sum("_add").over(carried), F.lit(0)))
               .where(F.col("_kind") == 0)
               .select(F.col("_slice").alias("_o__slice"), *[F.col(f"_k.{k}").alias(f"_o_{k}") for k in keys],
                       "_offset"))
    # offsets holds one row per slice, so it is broadcast whatever the data size.
    joined = local.join(F.broadcast(offsets), _null_safe(local, offsets, ["_slice", *keys], "_o_"), "left")
    start = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_before")
    numbered = joined.select(*keys, *order, "_n", start.alias("_start"))

    small = numbered.where(F.col("_n") <= chunk).select(
        *keys, *order, F.explode(F.sequence(F.col("_start") + 1, F.col("_start") + F.col("_n"))).alias(out))
    pieces = numbered.where(F.col("_n") > chunk).select(
        *keys, *order, "_start", "_n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / chunk).cast("long"))).alias("_c"))
    lo = F.col("_start") + F.col("_c") * chunk + 1
    hi = F.least(F.col("_start") + F.col("_n"), lo + chunk - 1)
    large = (pieces.repartition(n_parts, *keys, *order, "_c")
             .select(*keys, *order, F.explode(F.sequence(lo, hi)).alias(out)))
    return small.unionByName(large)
