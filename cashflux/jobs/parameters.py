"""Parameter document jobs: cells, snapshots, manifest and cell differences."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.jobs.common import as_date, materialize, param_docs, warehouse_dir
from cashflux.plans import parameter_audit as pa
from cashflux.sources.history import exists
from cashflux.sources.parameters import parameter_cells as cells_of
from cashflux.sources.parameters import sheet_rows
from cashflux.sources.tables import read_table

CELL_COLUMNS = ["doc_id", "model", "version_date", "sheet", "row_no", "col_no", "col_name", "value_text", "value_num"]


def parameter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every parameter document with its sheet, row and column position."""
    return cells_of(param_docs(spark, data_dir)).select(*CELL_COLUMNS)


def snapshot_parameters(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append the parameter manifest and store each model's content once per hash."""
    wh = warehouse_dir(spark, warehouse, "param_snapshots")
    man = pa.manifest(read_table(spark, data_dir, "param_docs"))
    manifest_path = os.path.join(wh, "manifest")
    store_path = os.path.join(wh, "content_store")
    man.drop("content").write.mode("append").partitionBy("as_of").parquet(manifest_path)
    store = spark.read.parquet(store_path) if exists(spark, store_path) else None
    pa.new_contents(man, store).write.mode("append").parquet(store_path)
    return man.select("as_of", "model", "file_name", "sha256", "size", "is_new")


def manifest_diff(spark: SparkSession, data_dir: str, a=dt.date(2026, 4, 30), b=dt.date(2026, 5, 4)) -> DataFrame:
    """Files added, removed or changed between two parameter snapshots."""
    return pa.manifest_diff(pa.manifest(param_docs(spark, data_dir)), as_date(a), as_date(b))


def parameter_diff(spark: SparkSession, data_dir: str, a=dt.date(2026, 3, 31), b=dt.date(2026, 4, 30)) -> DataFrame:
    """Cell-level differences of each model's parameters between two versions."""
    return pa.parameter_diff(cells_of(param_docs(spark, data_dir)), as_date(a), as_date(b))


def parameter_row_changes(spark: SparkSession, data_dir: str, a=dt.date(2026, 3, 31), b=dt.date(2026, 4, 30),
                          warehouse: str | None = None) -> DataFrame:
    """Rows added and removed per sheet between two versions, whatever their order.

    The rows themselves are written to ``parameter_row_changes``.
    """
    wh = warehouse_dir(spark, warehouse, "parameter_rows")
    counts = materialize(pa.row_changes(sheet_rows(param_docs(spark, data_dir)), as_date(a), as_date(b)),
                         os.path.join(wh, "parameter_row_counts"))
    counts.where("removed + added > 0").write.mode("overwrite").parquet(os.path.join(wh, "parameter_row_changes"))
    sums = [F.sum(c).alias(c) for c in ["rows_a", "rows_b", "removed", "added"]]
    return counts.groupBy("model", "sheet").agg(*sums)


def parameter_value_changes(spark: SparkSession, data_dir: str, a=dt.date(2026, 3, 31), b=dt.date(2026, 4, 30)) -> DataFrame:
    """Edited parameter values between two versions, one per changed cell, whatever the order of rows."""
    return pa.value_changes(sheet_rows(param_docs(spark, data_dir)), as_date(a), as_date(b))
