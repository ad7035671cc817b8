"""Daily and history cash-flow tables on Parquet.

The daily table holds one slice per model (partition ``model``); the history
table one slice per model and process date (partitions ``model``, ``as_of``).
Plain Parquet has no transactions, so each write is ordered to be safe to
retry: the change set is materialised before it overwrites what it was read
from, backups are written and verified before a slice is replaced, and only
the touched partitions are overwritten (dynamic partition overwrite).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.session import written

HISTORY_KEYS = ["model", "as_of"]


class EmptySliceError(RuntimeError):
    """A daily slice to consolidate has no rows."""


class BackupError(RuntimeError):
    """The backup of a slice could not be written or verified; nothing was replaced."""


def _dynamic_overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _stage(df: DataFrame, staging_root: str, label: str) -> DataFrame:
    path = os.path.join(staging_root, f"_staging-{label}-{uuid.uuid4().hex[:10]}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path)


def seed_history(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Create a partitioned history table from existing rows unless it already exists."""
    if not exists(spark, path):
        rows.write.mode("overwrite").partitionBy(*HISTORY_KEYS).parquet(path)
    return read_history(spark, path)


def publish_daily(flows: DataFrame, model: str, as_of, daily_path: str) -> DataFrame:
    """Replace ``model``'s slice of the daily table with its rows of ``as_of``.

    Every row is stamped with one load time truncated to the minute.  Errors are
    raised, never reported as success.  Returns the model's slice as stored.
    """
    spark = flows.sparkSession
    loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, second=0, microsecond=0)
    batch = (flows.where((F.col("model") == model) & (F.col("as_of") == F.lit(as_of)))
             .drop("loaded_at")
             .withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")))
    # Writing the model's own folder replaces its slice even when no row is left for the date.
    batch.drop("model").write.mode("overwrite").parquet(f"{daily_path}/model={model}")
    return spark.read.parquet(daily_path).where(F.col("model") == model)


def append_history(daily: DataFrame, history_path: str, model: str, as_of) -> DataFrame:
    """Consolidate a daily slice into history.

    Fails if the daily slice of (model, as_of) is empty; leaves history unchanged
    if it already holds that slice; otherwise appends it.  Running it twice
    changes nothing.  Returns the row count of every history slice.
    """
    spark = daily.sparkSession
    slice_ = daily.where((F.col("model") == model) & (F.col("as_of") == F.lit(as_of)))
    if slice_.limit(1).count() == 0:
        raise EmptySliceError(f"daily slice of {model} at {as_of} is empty")
    present = False
    if exists(spark, history_path):
        hist = read_history(spark, history_path)
        present = hist.where((F.col("model") == model) & (F.col("as_of") == F.lit(as_of))).limit(1).count() > 0
    if not present:
        if exists(spark, history_path):
            slice_ = slice_.select(*read_history(spark, history_path).columns)
        slice_.write.mode("append").partitionBy(*HISTORY_KEYS).parquet(history_path)
    return history_counts(read_history(spark, history_path))


def history_counts(history: DataFrame) -> DataFrame:
    return history.groupBy("model", "as_of").agg(F.count(F.lit(1)).alias("rows"))


def as_stored(rows: DataFrame, history: DataFrame | None) -> DataFrame:
    """``rows`` with the columns of ``history``: those they lack are null, and the load time is now, to the minute."""
    if "loaded_at" not in rows.columns:
        rows = rows.withColumn("loaded_at", F.date_trunc("minute", F.current_timestamp()))
    if history is None:
        return rows
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in history.schema])


def replace_slices(new_rows: DataFrame, history_path: str, backup_path: str) -> DataFrame:
    """Replace every (model, as_of) slice present in ``new_rows``.

    Old slices are backed up first and the backup's row count is verified; if
    that fails nothing is replaced.  Returns ``model, as_of, old_rows, new_rows``
    and appends the same rows to ``<history>_audit``.
    """
    spark = new_rows.sparkSession
    hist = read_history(spark, history_path) if exists(spark, history_path) else None
    staged = _stage(as_stored(new_rows, hist), os.path.dirname(history_path.rstrip("/")) or ".", "slices")
    keys = staged.select(*HISTORY_KEYS).distinct()
    if hist is not None:
        old = hist.join(F.broadcast(keys), HISTORY_KEYS, "left_semi")
    else:
        old = staged.limit(0)
    old_counts = old.groupBy(*HISTORY_KEYS).agg(F.count(F.lit(1)).alias("old_rows"))
    try:
        backup = os.path.join(backup_path, f"backup-{uuid.uuid4().hex[:10]}")
        old.write.mode("overwrite").partitionBy(*HISTORY_KEYS).parquet(backup)
        expected = old.count()
        held = spark.read.parquet(backup).count() if expected else 0
        if held != expected:
            raise BackupError(f"backup holds {held} rows, expected {expected}")
    except BackupError:
        raise
    except Exception as exc:
        raise BackupError(f"backup of history slices failed: {exc}") from exc
    old_counts = _stage(old_counts, backup_path, "old-counts")
    _dynamic_overwrite(staged, history_path, HISTORY_KEYS)
    new_counts = staged.groupBy(*HISTORY_KEYS).agg(F.count(F.lit(1)).alias("new_rows"))
    report = (keys.join(old_counts, HISTORY_KEYS, "left").join(new_counts, HISTORY_KEYS, "left")
              .select("model", "as_of", F.coalesce("old_rows", F.lit(0)).cast("long").alias("old_rows"),
                      F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows")))
    report = _stage(report, backup_path, "report")
    report.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(
        history_path.rstrip("/") + "_audit")
    return report


def replace_history(history_path: str, spark: SparkSession, model: str, as_of, backup_path: str,
                    new_slice: DataFrame | None = None) -> DataFrame:
    """Forced restatement of one history slice.

    Without ``new_slice`` the slice is restated from its own distinct rows
    (ignoring load time), which repairs a date that was loaded twice.
    """
    hist = read_history(spark, history_path)
    old = hist.where((F.col("model") == model) & (F.col("as_of") == F.lit(as_of)))
    if new_slice is None:
        data_cols = [c for c in hist.columns if c != "loaded_at"]
        new_slice = old.groupBy(*data_cols).agg(F.max("loaded_at").alias("loaded_at")).select(*hist.columns)
    return replace_slices(new_slice, history_path, backup_path)


def export_csv(df: DataFrame, path: str, encoding: str = "UTF-8", sep: str = ",",
               single_file: bool = False) -> str:
    """Write a CSV export with a header; Latin-1 is spelled ``ISO-8859-1``.

    ``single_file`` writes one file through one task, which is only for exports
    whose size is bounded (such as the exchange-rate rows); otherwise every
    partition writes its own part file.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("encoding", encoding).option("emptyValue", "").csv(path))
    return path


def add_missing_slices(rows: DataFrame, history_path: str, aside_path: str) -> DataFrame:
    """Append the (model, as_of) slices of ``rows`` that the history lacks, each whole; returns their keys.

    Columns that ``rows`` lack are null.  Rows without a model or date belong to no
    slice: they are written to ``aside_path``.
    """
    spark = rows.sparkSession
    history = read_history(spark, history_path)
    placed = F.col("model").isNotNull() & F.col("as_of").isNotNull()
    rows.where(~placed).write.mode("overwrite").parquet(aside_path)
    lacking = rows.where(placed).select(*HISTORY_KEYS).distinct().join(
        history.select(*HISTORY_KEYS).distinct(), HISTORY_KEYS, "left_anti")
    added = written(lacking, "added-slices")
    new = as_stored(rows.where(placed).join(added, HISTORY_KEYS, "left_semi"), history)
    new.write.mode("append").partitionBy(*HISTORY_KEYS).parquet(history_path)
    return added
