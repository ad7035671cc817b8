"""Dealing rows to tasks in parts of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 250_000


def in_parts(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` ordered by ``keys`` and dealt in parts of about ``PART_ROWS`` rows, however many rows share a key.

    Rows with equal keys keep their order.  Each task that writes a folder for each key then
    sorts one part and opens few files.  ``rows`` is read three times, so it should be cheap to read.
    """
    placed = rows.withColumn("_place", F.monotonically_increasing_id())
    return (placed.repartitionByRange(rows.count() // PART_ROWS + 1, *keys, "_place")
            .sortWithinPartitions(*keys, "_place").drop("_place"))
