"""Skew-safe occurrence numbering against a plain row_number, on rows built here."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cashflux.operators.occurrences import number_occurrences
from cashflux.plans import reconcile as rec


def _rows():
    rnd = random.Random(7)
    rows = []
    # One hot key with a third of the rows: many distinct amounts and a long run of one amount.
    for _ in range(300):
        rows.append(("HOT", "a", round(rnd.uniform(-5, 5), 1), rnd.choice([None, 1.0, 2.0])))
    rows += [("HOT", "a", 7.0, 0.5)] * 250
    # Odd rows: null keys, null amounts, a NaN amount, exact repeats.
    rows += [(None, None, None, None)] * 3 + [(None, "b", 1.0, None), (None, "b", None, 1.0)]
    rows += [("K", None, float("nan"), 1.0), ("K", None, 1.0, float("nan")), ("K", None, 1.0, 1.0)]
    for i in range(700):
        rows.append((f"k{i % 97}", rnd.choice(["a", "b", None]), float(rnd.randint(0, 3)), None))
    return rows


@pytest.mark.parametrize("chunk,partitions", [(1 << 16, 4), (7, 4), (3, 11)])
def test_numbers_match_row_number(spark, chunk, partitions):
    schema = "k1 string, k2 string, p double, i double"
    df = spark.createDataFrame(_rows(), schema)
    got = number_occurrences(df, ["k1", "k2"], ["p", "i"], chunk=chunk, partitions=partitions)
    w = Window.partitionBy("k1", "k2").orderBy(F.col("p").asc_nulls_first(), F.col("i").asc_nulls_first())
    want = df.withColumn("occurrence", F.row_number().over(w))
    assert got.count() == df.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
    assert dict(got.dtypes)["occurrence"] == "bigint"


def test_a_large_key_is_numbered_once_each_without_exchange_reuse(spark):
    rows = 3_000_000
    df = spark.range(rows).select(F.lit("HOT").alias("k"), (F.col("id") * 7 % rows).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = number_occurrences(df, ["k"], ["v"], partitions=8)
        seen = got.agg(F.count("*").alias("n"), F.count_if(F.col("occurrence") == F.col("v") + 1).alias("right")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (seen.n, seen.right) == (rows, rows)


def test_pairing_of_a_hot_key(spark):
    schema = "product string, subproduct string, currency string, due_date date, installment_no long, " \
             "principal double, interest double"
    left = spark.createDataFrame([("P", None, "CLP", None, 1, float(v), 0.0) for v in range(40)]
                                 + [("P", None, "CLP", None, 1, 100.0, 0.0)] * 30, schema)
    right = spark.createDataFrame([("P", "", "CLP", None, 1, float(v), 0.0) for v in range(1, 40)]
                                  + [("P", " ", "CLP", None, 1, 100.0, 0.001)] * 32, schema)
    kinds = {r["kind"]: r["n"] for r in rec.pair_rows(left, right).groupBy("kind").count()
             .withColumnRenamed("count", "n").collect()}
    # Left 0..39 then 30 x 100; right 1..39 then 32 x 100: occurrences 1..39 pair k-1 with k,
    # occurrence 40 pairs 39 with 100, 41..70 pair 100 with 100, and 71 stays on the right.
    assert kinds == {"mismatch": 40, "match": 30, "right_only": 1}
