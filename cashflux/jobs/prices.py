"""Price store jobs: merge, fingerprints, profile, exports and snapshot reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.jobs.common import PROCESS_DATE, as_date, warehouse_dir
from cashflux.sources import prices as px
from cashflux.sources.tables import read_table

OUTPUT_COLUMNS = ["file_name", "price_date", "ticker", "instrument", "currency", "rate_mid", "price_mid"]


def _merged(spark, data_dir, warehouse=None):
    wh = warehouse_dir(spark, warehouse, "prices")
    store_path = os.path.join(wh, "price_store")
    audit_path = os.path.join(wh, "price_store_audit")
    store = px.merge_prices(read_table(spark, data_dir, "prices"), store_path, audit_path)
    return store, spark.read.parquet(audit_path)


def merge_prices(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the price batch files into a store; returns the stored rows."""
    store, _ = _merged(spark, data_dir, warehouse)
    return store.select(*OUTPUT_COLUMNS)


def price_fingerprints(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Row count, column sums and fingerprint per stored price date."""
    store, _ = _merged(spark, data_dir, warehouse)
    fp = px.date_fingerprints(store, ["price_date"])
    return fp.select("price_date", "rows", *[F.col(f"sum_{m}").cast("double").alias(f"sum_{m}") for m in px.MEASURES],
                     "fingerprint")


def price_store_profile(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rows, date range, distinct dates and audited changes of the merged store."""
    store, audit = _merged(spark, data_dir, warehouse)
    return px.store_profile(store, audit)


def export_fx(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Exchange-rate rows of the merged store written as a ``;`` file with decimal commas."""
    wh = warehouse_dir(spark, warehouse, "export_fx")
    store, _ = _merged(spark, data_dir, wh)
    path = px.export_fx(store, os.path.join(wh, "tcrc_export"))
    return spark.read.option("header", True).option("sep", ";").schema(
        "FECHA string, NEMOTECNICO string, INSTRUMENTO string, MONEDA string, PRECIO_MID string").csv(path)


def price_window(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Prices from five days before T onwards, with no upper bound."""
    rows = px.price_window(read_table(spark, data_dir, "prices"), as_date(as_of))
    return rows.select("file_name", "price_date", "ticker", "instrument", "currency", "price_mid")
