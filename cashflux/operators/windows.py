"""Window operators over per-key schedules.

Schedules are reduced to one row per (key, period) before these run, so a
window partition holds at most a few hundred rows (the model horizon), never a
whole fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survival(keys: Sequence[str], order: str, rate: Column | str) -> Column:
    """Exclusive running product ``S_i = prod_{l<i} (1 - s_l)``; the first value is 1."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.coalesce(F.product(F.lit(1.0) - r).over(w), F.lit(1.0))


def remaining(keys: Sequence[str], order: str, amount: Column | str) -> Column:
    """``R_i = sum_{m>i} K_m``; the last value is 0."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1, Window.unboundedFollowing)
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(a).over(w), F.lit(0.0))


def number_dates(df: DataFrame, keys: Sequence[str], date_col: str, out: str = "period") -> DataFrame:
    """Number the distinct dates of each key 1, 2, ... in ascending order."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    return df.withColumn(out, F.dense_rank().over(w))


def fold_tail(schedule: DataFrame, keys: Sequence[str], date_col: str, measures: Sequence[str],
              cap: int) -> DataFrame:
    """Number the dates of each key and add periods after ``cap`` into period ``cap``.

    Period ``cap`` keeps its own (earliest) date.  ``schedule`` has one row per
    (key, date).
    """
    numbered = number_dates(schedule, keys, date_col, "_p")
    return (
        numbered.withColumn("period", F.least(F.col("_p"), F.lit(cap)))
        .groupBy(*keys, "period")
        .agg(F.min(date_col).alias(date_col), *[F.sum(m).alias(m) for m in measures])
    )


def trim_trailing_zeros(schedule: DataFrame, keys: Sequence[str], period: str, measure: str) -> DataFrame:
    """Drop periods after the last non-zero one of each key; all-zero keys vanish."""
    w = Window.partitionBy(*keys)
    last = F.max(F.when(F.col(measure) != 0, F.col(period))).over(w)
    return schedule.withColumn("_last", last).where(F.col(period) <= F.col("_last")).drop("_last")


def share_of_total(value: Column | str, keys: Sequence[str]) -> Column:
    """``value / sum(value)`` over the key; null when the total is 0."""
    v = F.col(value) if isinstance(value, str) else value
    total = F.sum(v).over(Window.partitionBy(*keys))
    return F.when(total != 0, v / total)


def runoff(keys: Sequence[str], order: str, balance: Column | str) -> Column:
    """Flow of each period: previous balance minus the current one (0 for the first)."""
    b = F.col(balance) if isinstance(balance, str) else balance
    w = Window.partitionBy(*keys).orderBy(order)
    return F.coalesce(F.lag(b).over(w) - b, F.lit(0.0))
