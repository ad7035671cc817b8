"""Control jobs over the extracts and the published history."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.jobs.common import (
    PREVIOUS_DATE,
    PROCESS_DATE,
    as_date,
    installments_at,
    model_parameters,
    param_docs,
    process_dates,
    warehouse_dir,
)
from cashflux.plans import controls as ctl
from cashflux.plans import deposits as dep
from cashflux.plans import segments as seg
from cashflux.plans.params import ModelParameters
from cashflux.plans.telemetry import KNOWN_MODELS
from cashflux.session import written
from cashflux.sources.tables import read_table

HISTORY_MODEL = "mora_consumo"
HISTORY_DATE = PREVIOUS_DATE


def extract_drift(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, previous=PREVIOUS_DATE) -> DataFrame:
    """Drift of the installment extract per (system, product) between two extract dates."""
    t, p = as_date(as_of), as_date(previous)
    loans = installments_at(spark, data_dir, [p, t])
    return ctl.drift(loans, ["system", "product"], p, t).select(
        "system", "product", "metric", "previous", "current", "pct")


def drift_alerts(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, previous=PREVIOUS_DATE) -> DataFrame:
    """Installment drift graded CRITICAL, WARNING or OK with default and per-system thresholds."""
    graded = ctl.grade(extract_drift(spark, data_dir, as_of, previous), "system")
    return graded.select("system", "product", "metric", "pct", "level")


def _holidays(spark, data_dir):
    docs = param_docs(spark, data_dir).where(F.col("model") == "calendario")
    latest = docs.agg(F.max("version_date").alias("version_date"))
    one = docs.join(latest, "version_date").select(F.col("version_date").alias("as_of"))
    params = ModelParameters(docs, "calendario", one)
    return params.sheet("feriados", ["FECHA"]).select(
        F.try_to_date(F.substring("FECHA", 1, 10), "yyyy-MM-dd").alias("holiday"))


def previous_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each installment extract date, the latest working day before it."""
    dates = read_table(spark, data_dir, "installments", ["as_of"]).distinct()
    return ctl.previous_business_days(dates, _holidays(spark, data_dir))


def input_control(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, strict: bool = False,
                  warehouse: str | None = None) -> DataFrame:
    """Drift alerts of the installment extract against the previous working day.

    The alerts table for T is written; in strict mode a CRITICAL alert fails the job.
    """
    t = as_date(as_of)
    dates = spark.range(1).select(F.lit(t).alias("as_of"))
    prev = ctl.previous_business_days(dates, _holidays(spark, data_dir)).first()["prev_day"]
    drifted = ctl.drift(installments_at(spark, data_dir, [prev, t]), ["system", "product"], prev, t)
    out = ctl.alerts(ctl.grade(drifted, "system")).select(
        "system", "product", "metric", "previous", "current", "pct", "level")
    wh = warehouse_dir(spark, warehouse, "input_control")
    path = os.path.join(wh, "input_alerts", f"as_of={t.isoformat()}")
    out.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    if strict:
        ctl.raise_if(stored, F.col("level") == "CRITICAL", "critical drift in the installment extract")
    return ctl.alerts(stored)


def balance_drift(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, previous=PREVIOUS_DATE) -> DataFrame:
    """Drift of the balances extract per (product, currency), graded with the default thresholds."""
    t, p = as_date(as_of), as_date(previous)
    bal = read_table(spark, data_dir, "balances").where(F.col("as_of").isin(p, t))
    graded = ctl.grade(ctl.drift(bal, ["product", "currency"], p, t), None)
    return graded.select("product", "currency", "metric", "previous", "current", "pct", "level")


def last_business_day(spark: SparkSession, data_dir: str, as_of) -> dt.date:
    """The latest working day before ``as_of``."""
    return ctl.previous_business_days(process_dates(spark, as_of), _holidays(spark, data_dir)).first()["prev_day"]


def installment_movements(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Principal that matured, left, came or changed since the previous working day, per system and currency."""
    t = as_date(as_of)
    previous = last_business_day(spark, data_dir, t)
    return ctl.installment_movements(installments_at(spark, data_dir, [previous, t]), previous, t)


def history_completeness(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Models missing from the flow history, or loaded more than once, per working day; strict fails on a missing one."""
    slices = written(ctl.slice_loads(_history(spark, data_dir)), "slice-loads")
    out = ctl.history_completeness(slices, _holidays(spark, data_dir), KNOWN_MODELS)
    if strict:
        ctl.raise_if(out, F.col("status") == "MISSING", "models missing from the flow history")
    return out


def liquidity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled inflows against outflows of every stored date, per currency and time band, with the running gap."""
    return ctl.liquidity_gap(_history(spark, data_dir))


def survival_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored process date, how many days modelled inflows cover the outflows of all currencies."""
    return ctl.survival_horizon(_history(spark, data_dir), read_table(spark, data_dir, "prices"))


def model_input_checks(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, strict: bool = False) -> DataFrame:
    """Gate before the batch: what in the balances, cards, deposit parameters or classes would stop a model."""
    t = as_date(as_of)
    now = F.col("as_of") == F.lit(t)
    balances = read_table(spark, data_dir, "balances").where(now)
    sums = dep.product_date_sums(dep.classify_daily(spark, balances)).groupBy("product").agg(F.sum("amount").alias("B"))
    dates = process_dates(spark, t)
    decay = model_parameters(spark, data_dir, "nmd", dates).sheet("decaimiento", ["PRODUCTO"])
    class_columns = ["CLASE", "CODIGOS_DISP", "CODIGOS_PCTO", "MONEDA", "SUFIJO"]
    classes = model_parameters(spark, data_dir, "inversiones", dates).sheet("clases", class_columns).select(*class_columns)
    out = ctl.model_input_checks(
        read_table(spark, data_dir, "installments").where(now), balances.where(F.col("product") == "TARJETA DE CREDITO"),
        sums, decay, classes, t, dep.ACCOUNT_PRODUCTS + dep.DECAYED_TERM_PRODUCTS)
    if strict:
        ctl.raise_if(out, F.col("count") > 0, "model inputs that would stop a model")
    return out


def _history(spark, data_dir):
    return read_table(spark, data_dir, "flow_history")


def _change(spark, data_dir, as_of=None):
    hist = _history(spark, data_dir)
    if as_of is None:
        current = hist.agg(F.max("as_of")).first()[0]
    else:
        current = as_date(as_of)
    previous = hist.where(F.col("as_of") < F.lit(current)).agg(F.max("as_of")).first()[0]
    return ctl.output_change(hist, previous, current)


def output_change(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Published principal per currency and product against the previous stored date."""
    return _change(spark, data_dir, as_of)


def change_rollup(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Output change with subtotals per currency and a grand total."""
    return ctl.change_rollup(_change(spark, data_dir, as_of))


def change_pivot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Product by currency grid (CLP, CLF, USD) of the percentage change."""
    return ctl.change_pivot(_change(spark, data_dir, as_of))


def cashflow_summary(spark: SparkSession, data_dir: str, model: str = HISTORY_MODEL, as_of=HISTORY_DATE,
                     products=None, subproducts=None) -> DataFrame:
    """Principal, rows and payment-date range per product and subproduct of one model and date."""
    hist = _history(spark, data_dir).where((F.col("model") == model) & (F.col("as_of") == F.lit(as_date(as_of))))
    return ctl.cashflow_summary(hist, products, subproducts)


def available_dates(spark: SparkSession, data_dir: str, before=PROCESS_DATE, limit: int | None = None) -> DataFrame:
    """Stored process dates before a day, newest first."""
    return ctl.available_dates(_history(spark, data_dir), as_date(before), limit)


def previous_stored_date(spark: SparkSession, data_dir: str, by_model: bool = False) -> DataFrame:
    """For each stored process date, the latest stored date strictly before it."""
    return ctl.previous_stored_dates(_history(spark, data_dir), by_model)


UNMAPPED_MODELS = ("mora_consumo", "mora_cae", "mora_comercial", "mora_hipotecario")


def unmapped_codes(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, strict: bool = False) -> DataFrame:
    """Installment code combinations that no loan model maps, with row counts."""
    loans = installments_at(spark, data_dir, [as_date(as_of)])
    out = ctl.unmapped_codes(loans, seg.rules(spark, *UNMAPPED_MODELS))
    if strict:
        ctl.raise_if(out, F.lit(True), "unmapped installment codes")
    return out


def installment_violations(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, strict: bool = False) -> DataFrame:
    """Validation rules of one extract date as counts with sample values."""
    raw = read_table(spark, data_dir, "installments").where(F.col("as_of") == F.lit(as_date(as_of)))
    out = ctl.installment_violations(raw)
    if strict:
        ctl.raise_if(out, F.col("count") > 0, "installment extract violations")
    return out
