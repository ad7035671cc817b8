"""Deposit and credit-line jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.jobs.common import (
    PROCESS_DATE,
    as_dates,
    materialize,
    model_parameters,
    param_docs,
    process_dates,
    warehouse_dir,
    write_daily_flows,
)
from cashflux.plans import credit_lines as lc
from cashflux.plans import deposits as dep
from cashflux.schemas import modelled_flow_values, to_layout
from cashflux.sources.parameters import parameter_cells
from cashflux.sources.tables import read_table


def _balances(spark, data_dir, as_of):
    return read_table(spark, data_dir, "balances").where(F.col("as_of").isin(as_dates(as_of)))


def deposits_daily(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, warehouse: str | None = None) -> DataFrame:
    """Daily non-maturity deposit flows over 1096 days; all liabilities with null interest."""
    wh = warehouse_dir(spark, warehouse, "nmd")
    dates = process_dates(spark, as_of)
    params = model_parameters(spark, data_dir, "nmd", dates)
    flows = materialize(dep.deposits_daily(spark, _balances(spark, data_dir, as_of), params, dates),
                        os.path.join(wh, "nmd_flows"))
    labels = F.create_map(*[x for k, v in dep.DAILY_LABELS.items() for x in (F.lit(k), F.lit(v))])
    code = labels[F.col("product")]
    currency = F.substring_index(F.col("product"), "_", -1)
    values = modelled_flow_values(F.col("flow_date"), as_of=F.col("as_of"), side="PAS", currency=currency,
                                  settlement_currency=currency, product=code, subproduct=code,
                                  principal=F.col("principal"))
    write_daily_flows(to_layout(flows, values), wh, "nmd")
    return flows


def credit_lines(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, warehouse: str | None = None) -> DataFrame:
    """Credit-line run-off over 1096 days split into asset and liability flows, plus drawdowns."""
    wh = warehouse_dir(spark, warehouse, "lc")
    params = model_parameters(spark, data_dir, "lc", process_dates(spark, as_of))
    flows = materialize(lc.credit_line_flows(_balances(spark, data_dir, as_of), params),
                        os.path.join(wh, "lc_flows"))
    code = F.when(F.col("side") == "ACT", F.lit("ML_C46_Linea_de_Credito_Ingreso_Ajustado")).otherwise(
        F.lit("ML_C46_Linea_de_Credito_Egreso_Ajustado"))
    values = modelled_flow_values(F.col("flow_date"), as_of=F.col("as_of"), side=F.col("side"), currency="CLP",
                                  settlement_currency="CLP", product=F.lit("LC_CLP"), subproduct=code,
                                  principal=F.col("amount"))
    write_daily_flows(to_layout(flows, values), wh, "lc")
    return flows


def deposits_monthly(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, warehouse: str | None = None) -> DataFrame:
    """Monthly deposit view in management and regulatory terms for four products."""
    wh = warehouse_dir(spark, warehouse, "ssv")
    dates = process_dates(spark, as_of)
    params = model_parameters(spark, data_dir, "ssv", dates)
    flows = materialize(dep.deposits_monthly(spark, _balances(spark, data_dir, as_of), params, dates),
                        os.path.join(wh, "ssv_flows"))
    currency = F.when(F.col("product").isin("AGD", "AGI"), F.lit("CLF")).otherwise(F.lit("CLP"))
    code = F.concat(F.lit("MT_R13_"), F.col("product"), F.lit("_"), F.upper(F.col("view")), F.lit("_"),
                    F.upper(F.col("row_role")))
    model_rows = flows.select("*", F.col("k").cast("long").alias("installment_no"))
    # The layout also carries a zero wholesale row for checking accounts in each view, due T+1.
    wholesale = flows.where((F.col("row_role") == "noncore") & (F.col("product") == "CTA_CTE")).select(
        "as_of", "view", "product", F.lit("wholesale").alias("row_role"), F.lit(0).alias("k"), "flow_date",
        F.lit(0.0).alias("principal"), F.lit(None).cast("long").alias("installment_no"))
    values = modelled_flow_values(F.col("flow_date"), as_of=F.col("as_of"), side="PAS", currency=currency,
                                  settlement_currency=currency, product=F.concat(F.lit("MT_R13_"), F.col("product")),
                                  subproduct=code, principal=F.col("principal"),
                                  installment_no=F.col("installment_no"))
    write_daily_flows(to_layout(model_rows.unionByName(wholesale), values), wh, "ssv")
    return flows


def core_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core deposit amounts of every nmd document version, one row per version, date and product."""
    docs = param_docs(spark, data_dir).where(F.col("model") == "nmd")
    return dep.core_history(parameter_cells(docs))
