"""Parameters against what happened, and against the parameters before them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.jobs import controls, loans
from cashflux.jobs.common import PROCESS_DATE, as_date, installments_at, model_parameters, param_cells, param_docs, process_dates
from cashflux.plans import controls as ctl
from cashflux.plans import deposits as dep
from cashflux.plans import prepayment as pp
from cashflux.plans import segments as seg
from cashflux.plans.delinquency import delinquency_flows
from cashflux.plans.params import ModelParameters
from cashflux.session import written
from cashflux.sources.tables import read_table

PREPAYMENT_MODELS = {"prepago_consumo": (5, loans.CONSUMER_CAP, None), "prepago_hipotecario": (10, loans.MORTGAGE_CAP, loans.MORTGAGE_CURVES)}
DELINQUENCY_MODELS = ["mora_consumo", "mora_cae", "mora_comercial", "mora_hipotecario"]


def prepayment_backtest(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Principal repaid early since the previous working day, as a monthly rate beside the one the model assumes."""
    t = as_date(as_of)
    previous = controls.last_business_day(spark, data_dir, t)
    rows = installments_at(spark, data_dir, [previous, t])
    dates = process_dates(spark, previous)
    open_rows = seg.classify_loans(rows.where(F.col("as_of") == F.lit(previous)), seg.rules(spark, *PREPAYMENT_MODELS))
    curves, names = None, []
    for model, (_, _, columns) in PREPAYMENT_MODELS.items():
        names += [(model, s) for s in seg.segments_of(model)]
        first = pp.smm_curve(model_parameters(spark, data_dir, model, dates), columns).where("period = 1")
        first = first.select(F.lit(model).alias("model"), "segment", F.col("smm").alias("model_smm"))
        curves = first if curves is None else curves.unionByName(first)
    observed = pp.early_repayment(open_rows, rows.where(F.col("as_of") == F.lit(t)), t, (t - previous).days)
    every = spark.createDataFrame(names, "model string, segment string")
    keys = ["model", "segment"]
    return every.join(observed, keys, "left").join(curves, keys, "left").na.fill(0.0, ["open", "gone"]).select(
        *keys, "open", "gone", "observed_smm", "model_smm")


def parameter_impact(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, a=dt.date(2026, 3, 31), b=dt.date(2026, 4, 30)) -> DataFrame:
    """What new parameters do to expected flows: the contracts of T under the versions of ``a`` and ``b``, per time band."""
    t = as_date(as_of)
    dates = process_dates(spark, t)
    balances = read_table(spark, data_dir, "balances").where(F.col("as_of") == F.lit(t))
    due = loans.contracts_due(spark, data_dir, t, [*DELINQUENCY_MODELS, *PREPAYMENT_MODELS])

    def flows(model: str, params: ModelParameters) -> DataFrame:
        if model in DELINQUENCY_MODELS:
            return delinquency_flows(loans._delinquency(spark, data_dir, model, t, params=params, due=due))
        if model in PREPAYMENT_MODELS:
            day, cap, columns = PREPAYMENT_MODELS[model]
            return pp.prepayment_flows(loans._prepayment_applied(spark, data_dir, model, t, day, cap, columns, params, due))
        return dep.deposits_daily(spark, balances, params, dates).withColumnRenamed("product", "segment")

    sums = None
    for model in [*DELINQUENCY_MODELS, *PREPAYMENT_MODELS, "nmd"]:
        for run, cutoff in (("a", as_date(a)), ("b", as_date(b))):
            docs = param_docs(spark, data_dir).where(F.col("version_date") <= F.lit(cutoff))
            found = flows(model, ModelParameters(docs, model, dates, cells=param_cells(spark, data_dir)))
            scenario = F.col("scenario") if "scenario" in found.columns else F.lit(None).cast("string")
            # a model's sums are a few rows per segment; written, they keep the plans of 14 runs apart
            per_band = written(ctl.band_sums(found.withColumn("scenario", scenario), t).select(
                F.lit(model).alias("model"), F.lit(run).alias("run"), "*"), f"impact-{model}-{run}")
            sums = per_band if sums is None else sums.unionByName(per_band)
    amounts = [F.round(F.coalesce(F.sum(F.when(F.col("run") == run, F.col("amount"))), F.lit(0.0)), 2).alias(f"amount_{run}") for run in "ab"]
    return sums.groupBy("model", "segment", "scenario", "band_no").agg(*amounts).withColumn("diff", F.col("amount_b") - F.col("amount_a"))
