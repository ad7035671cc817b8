"""The price store: batch files merged per date by fingerprint.

Batch files are applied in name order.  For each price date, a batch whose
fingerprint (row count and eight column sums) differs from the store's replaces
the date whole; an equal fingerprint leaves it alone; a new date is inserted.

Sequential application is expressed as a window over the (date, file)
fingerprints: the stored rows of a date end up being those of the first file of
the last run of equal consecutive fingerprints, and every run start is one
audited change.  Only the per-(date, file) fingerprints - a few rows per date -
take part in the window; the price rows themselves are only scanned,
aggregated with map-side partial sums, and semi-joined.  Sums are taken as
decimals, so fingerprints do not depend on summation order.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashflux.session import written
from cashflux.sources.history import exists

MEASURES = ["term_1", "term_2", "rate_bid", "rate_mid", "rate_offer", "price_bid", "price_mid", "price_offer"]
EARLIEST_DATE = dt.date(2000, 1, 1)
STORE_COLUMNS = ["file_name", "price_date", "ticker", "instrument", "currency", "base", *MEASURES, "issuer", "rating"]
DECIMAL = "decimal(38,12)"


def valid_rows(batch: DataFrame) -> DataFrame:
    """Rows with a price date on or after 2000-01-01 (null and placeholder dates drop)."""
    return batch.where(F.col("price_date").isNotNull() & (F.col("price_date") >= F.lit(EARLIEST_DATE)))


def fingerprint_columns() -> list[Column]:
    return [F.count(F.lit(1)).alias("rows")] + [
        F.coalesce(F.sum(F.col(m).cast(DECIMAL)), F.lit(0).cast(DECIMAL)).alias(f"sum_{m}") for m in MEASURES]


def fingerprint_text() -> Column:
    return F.md5(F.concat_ws("|", F.col("rows").cast("string"), *[F.col(f"sum_{m}").cast("string") for m in MEASURES]))


def date_fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Row count, decimal sums and their MD5 per key (for example price_date, or file and date)."""
    agg = rows.groupBy(*keys).agg(*fingerprint_columns())
    return agg.withColumn("fingerprint", fingerprint_text())


def current_fingerprints(audit: DataFrame) -> DataFrame:
    """``(price_date, rows, fingerprint)`` of the stored dates, which is what the last change of each one left.

    The audit has a row per change, so a merge learns what it needs without reading the store.
    """
    latest = F.max_by(F.struct("new_rows", "new_fingerprint"), F.struct("recorded_at", "file_name"))
    return audit.groupBy("price_date").agg(latest.alias("l")).select(
        "price_date", F.col("l.new_rows").alias("rows"), F.col("l.new_fingerprint").alias("fingerprint"))


def plan_merge(files: DataFrame, current: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Which file each date keeps, and the audit of changes.

    ``files`` holds the fingerprint of every date in every batch file to apply, and
    ``current`` that of every stored date.
    Returns ``(winners, audit)``: ``winners`` has ``price_date, file_name`` for
    dates whose stored rows change; ``audit`` one row per inserted or replaced
    date and file with old and new count and fingerprint.
    """
    files = files.select("price_date", "file_name", "rows", "fingerprint", F.lit(1).alias("_src"))
    seq = files
    if current is not None:
        current = current.join(files.select("price_date").distinct(), "price_date", "left_semi").select(
            "price_date", F.lit(None).cast("string").alias("file_name"), "rows", "fingerprint", F.lit(0).alias("_src"))
        seq = current.unionByName(files)
    w = Window.partitionBy("price_date").orderBy("_src", "file_name")
    seq = (seq.withColumn("_prev_fp", F.lag("fingerprint").over(w))
           .withColumn("_prev_rows", F.lag("rows").over(w))
           .withColumn("_start", F.col("_prev_fp").isNull() | (F.col("_prev_fp") != F.col("fingerprint"))))
    starts = seq.where(F.col("_start"))
    audit = starts.where(F.col("_src") == 1).select(
        "price_date", "file_name",
        F.when(F.col("_prev_fp").isNull(), F.lit("inserted")).otherwise(F.lit("replaced")).alias("action"),
        F.col("_prev_rows").alias("old_rows"), F.col("_prev_fp").alias("old_fingerprint"),
        F.col("rows").alias("new_rows"), F.col("fingerprint").alias("new_fingerprint"))
    last = starts.groupBy("price_date").agg(F.max_by(F.struct("_src", "file_name"), F.struct("_src", "file_name"))
                                            .alias("w"))
    winners = last.where(F.col("w._src") == 1).select("price_date", F.col("w.file_name").alias("file_name"))
    return winners, audit


def merge_prices(batch: DataFrame, store_path: str, audit_path: str, rebuild: bool = False) -> DataFrame:
    """Apply batch files (grouped by ``file_name``, in name order) to the store at ``store_path``.

    Only changed dates are overwritten (dynamic partition overwrite of
    ``price_date``); one audit row per inserted or replaced date is appended.
    What was applied is remembered beside the audit, so the same files can come again
    and change nothing, while a file sent again with other prices counts as new.
    The audit also says what each stored date holds, and is written after the store: a
    merge that fails in between is planned again in the same way, with all of its audit.
    ``rebuild`` starts from an empty store and replaces the one at ``store_path``.
    Returns the store as it is afterwards.
    """
    spark = batch.sparkSession
    applied_path = audit_path.rstrip("/") + "_files"
    batch = batch.select(*STORE_COLUMNS)
    files = date_fingerprints(valid_rows(batch), ["price_date", "file_name"])
    if not rebuild and exists(spark, applied_path):
        files = files.join(spark.read.parquet(applied_path), ["price_date", "file_name", "fingerprint"], "left_anti")
    files = written(files, "price-fingerprints")
    current = None
    if not rebuild and exists(spark, store_path):
        audited = exists(spark, audit_path)
        current = current_fingerprints(spark.read.parquet(audit_path)) if audited else date_fingerprints(read_store(spark, store_path), ["price_date"])
    winners, audit = plan_merge(files, current)
    # both are written before the store that they were computed from changes
    winners, audit = written(winners, "price-winners"), written(audit, "price-audit")
    if rebuild or not winners.isEmpty():
        changed = valid_rows(batch).join(winners, ["price_date", "file_name"], "left_semi").select(*STORE_COLUMNS)
        (changed.write.mode("overwrite").option("partitionOverwriteMode", "static" if rebuild else "dynamic")
         .partitionBy("price_date").parquet(store_path))
    mode = "overwrite" if rebuild else "append"
    audit.withColumn("recorded_at", F.current_timestamp()).write.mode(mode).parquet(audit_path)
    files.select("price_date", "file_name", "fingerprint").write.mode(mode).parquet(applied_path)
    return read_store(spark, store_path)


def read_store(spark, store_path: str) -> DataFrame:
    return spark.read.option("basePath", store_path).parquet(store_path).select(*STORE_COLUMNS)


def price_window(prices: DataFrame, as_of, lookback_days: int = 5) -> DataFrame:
    """Every price row dated ``T - lookback`` or later, with no upper bound (pushed to the scan)."""
    return prices.where(F.col("price_date") >= F.date_sub(F.lit(as_of), lookback_days))


def fx_rows(store: DataFrame) -> DataFrame:
    """Exchange-rate rows (instrument TCRC; USD, CLF, CLP) in the export layout, decimal commas."""
    rows = store.where((F.col("instrument") == "TCRC") & F.col("ticker").isin("USD", "CLF", "CLP"))
    mid = F.when(F.col("price_mid").isNull(), F.lit(None)).otherwise(
        F.translate(F.col("price_mid").cast("decimal(38,10)").cast("string"), ".", ","))
    mid = F.regexp_replace(F.regexp_replace(mid, r",?0+$", ""), r"^$", "0")
    return rows.select(F.date_format("price_date", "yyyy-MM-dd").alias("FECHA"), F.col("ticker").alias("NEMOTECNICO"),
                       F.col("instrument").alias("INSTRUMENTO"), F.col("currency").alias("MONEDA"),
                       mid.alias("PRECIO_MID"))


def export_fx(store: DataFrame, path: str) -> str:
    """One ``;``-separated CSV file with the five upper-case headers and no byte-order mark.

    The file holds three tickers per date, a bound that makes one writer task fine.
    """
    (fx_rows(store).coalesce(1).write.mode("overwrite").option("header", True).option("sep", ";")
     .option("encoding", "UTF-8").option("emptyValue", "").option("nullValue", "").csv(path))
    return path


def store_profile(store: DataFrame, audit: DataFrame) -> DataFrame:
    """Rows, date range, distinct dates and recorded changes of the store, in one aggregate."""
    tagged = store.select("price_date", F.lit(1).alias("_row"), F.lit(0).alias("_change")).unionByName(
        audit.select(F.lit(None).cast("date").alias("price_date"), F.lit(0).alias("_row"), F.lit(1).alias("_change")))
    return tagged.agg(F.sum("_row").cast("long").alias("rows"), F.min("price_date").alias("first_date"),
                      F.max("price_date").alias("last_date"), F.count_distinct("price_date").alias("dates"),
                      F.sum("_change").cast("long").alias("changes"))


def audit_path_of(store_path: str) -> str:
    return os.path.join(os.path.dirname(store_path.rstrip("/")), os.path.basename(store_path.rstrip("/")) + "_audit")
