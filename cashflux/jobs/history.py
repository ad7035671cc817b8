"""Publishing and reconciliation jobs over the published cash-flow history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.jobs.common import PREVIOUS_DATE, as_date, warehouse_dir
from cashflux.plans import reconcile as rec
from cashflux.sources import history as hist
from cashflux.sources.tables import read_table
from cashflux.sources.text_files import read_text, write_file_each

DEFAULT_MODEL = "mora_consumo"
DEFAULT_DATE = PREVIOUS_DATE
PUBLISHED_COLUMNS = ["model", "as_of", "product", "subproduct", "currency", "due_date", "principal", "interest",
                     "loaded_at"]


def publish_daily(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, as_of=DEFAULT_DATE,
                  warehouse: str | None = None) -> DataFrame:
    """Publish one model's flows for a date to the daily table, replacing only that model's slice."""
    wh = warehouse_dir(spark, warehouse, "daily")
    batch = read_table(spark, data_dir, "flow_history").where(F.col("model") == model)
    stored = hist.publish_daily(batch, model, as_date(as_of), os.path.join(wh, "daily_flows"))
    return stored.select(*PUBLISHED_COLUMNS)


def conform_legacy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy spreadsheet output conformed to typed columns."""
    return rec.conform_legacy(read_table(spark, data_dir, "legacy_flows"))


def _sides(spark, data_dir, model, as_of):
    d = as_date(as_of)
    left = read_table(spark, data_dir, "flow_history").where(F.col("as_of") == F.lit(d))
    right = rec.conform_legacy(read_table(spark, data_dir, "legacy_flows")).where(F.col("as_of") == F.lit(d))
    if model is not None:
        left = left.where(F.col("model") == model)
        right = right.where(F.col("model") == model)
    return left, right


def reconcile_totals(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, as_of=DEFAULT_DATE) -> DataFrame:
    """Per measure, engine and legacy sums for one model and date."""
    left, right = _sides(spark, data_dir, model, as_of)
    return rec.reconcile_totals(left, right)


def reconcile_groups(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, as_of=DEFAULT_DATE) -> DataFrame:
    """Engine and legacy sums per product and currency."""
    left, right = _sides(spark, data_dir, model, as_of)
    return rec.reconcile_groups(left, right)


def reconcile_rows(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, as_of=DEFAULT_DATE) -> DataFrame:
    """Unmatched rows and mismatching pairs between engine and legacy flows (capped per kind)."""
    left, right = _sides(spark, data_dir, model, as_of)
    return rec.reconcile_rows(rec.pair_rows(left, right))


def reconcile_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_DATE, include=None, exclude=None,
                      candidates=(tuple(rec.ROW_KEY),)) -> DataFrame:
    """Reconciliation scorecard per model for one date."""
    left, right = _sides(spark, data_dir, None, as_of)
    left = rec.filter_products(left, include, exclude)
    right = rec.filter_products(right, include, exclude)
    keys = rec.choose_key(left, right, candidates)
    return rec.reconcile_summary(left, right, keys)


def replace_history(spark: SparkSession, history_path: str, model: str, as_of, backup_path: str) -> DataFrame:
    """Restate one slice of the history at ``history_path`` from its own distinct rows (load time ignored)."""
    report = hist.replace_history(history_path, spark, model, as_date(as_of), backup_path)
    return report


def append_history(daily: DataFrame, history_path: str, model: str, as_of) -> DataFrame:
    """Consolidate a daily slice into the history at ``history_path``; returns rows per slice."""
    return hist.append_history(daily, history_path, model, as_date(as_of))


def load_legacy_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Complete the flow history with the retired process's slices, and compare both sources per slice.

    The history of ``warehouse`` is completed; it starts as a copy of ``flow_history``.
    Legacy rows without a model or date are kept in ``legacy_unplaced``.
    """
    wh = warehouse_dir(spark, warehouse, "legacy_history")
    path = os.path.join(wh, "flow_history")
    hist.seed_history(spark, read_table(spark, data_dir, "flow_history"), path)
    legacy = rec.conform_legacy(read_table(spark, data_dir, "legacy_flows"))
    added = hist.add_missing_slices(legacy, path, os.path.join(wh, "legacy_unplaced"))
    return rec.slice_totals(hist.read_history(spark, path), legacy, added)


def export_history_day(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Write one stored date as a CSV file per model, ordered by product and currency; returns what the files hold."""
    flows = read_table(spark, data_dir, "flow_history")
    day = as_date(as_of) if as_of else flows.agg(F.max("as_of")).first()[0]
    rows = flows.where(F.col("as_of") == F.lit(day))
    if rows.isEmpty():
        return rows
    folder = os.path.join(warehouse_dir(spark, warehouse, "history_export"), f"flows_{day}")
    name = F.concat("model", F.lit(f"_{day}.csv"))
    write_file_each(rows.withColumn("_file", name), "_file", folder, ["product", "currency"])
    return read_text(spark, folder, flows.schema)
