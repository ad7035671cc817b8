"""Shared steps of the operators on vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_whole(vector: str) -> Column:
    """Whether a vector is there, is not empty, and has only finite components."""
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce((F.size(x) > 0) & ~bad, F.lit(False))
