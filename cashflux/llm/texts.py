"""Shared settings of the operators that read whole texts in Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Texts sent to a Python worker at a time.
TEXTS_PER_BATCH = 1_000


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch where it would hold too many whole texts at once.

    Every row still goes through; only the memory of a Python worker changes.
    """
    now = int(spark.conf.get(BATCH_CONF))
    if now <= 0 or now > TEXTS_PER_BATCH:
        spark.conf.set(BATCH_CONF, TEXTS_PER_BATCH)
