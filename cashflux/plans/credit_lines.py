"""Credit-line model: the undrawn balance runs off with a seasonal factor.

``kappa = max(0, lambda + z sigma)`` with ``z = 1.6448536269514722`` (the 95%
normal quantile).  The balance of day ``i`` is
``B_i = B_0 A(T+i) / A(T) e^(-kappa i)`` with the seasonal factor ``A``; day ``i``
in 1..H flows ``B_(i-1) - B_i`` and day H+1 releases ``B_H``.  Each day is a
closed form, so no sequential pass is needed.  Non-negative flows are asset
inflows, negative ones liability outflows (absolute value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashflux.functions.dates import seasonal_factor
from cashflux.plans.params import ModelParameters

HORIZON = 1095
Z_95 = 1.6448536269514722
LINE_SUBPRODUCT = "LINEA DE CREDITO"
LINE_CURRENCY = "CLP"


def line_balance(balances: DataFrame) -> DataFrame:
    """``B_0 = sum(principal + interest)`` of CLP credit lines per as_of, nulls 0."""
    amount = F.coalesce("principal", F.lit(0.0)) + F.coalesce("interest", F.lit(0.0))
    return (balances.where((F.col("subproduct") == LINE_SUBPRODUCT) & (F.col("currency") == LINE_CURRENCY))
            .groupBy("as_of").agg(F.sum(amount).alias("B0")))


def line_parameters(params: ModelParameters) -> DataFrame:
    """One row per as_of with g1, d1, g2, d2, lam and sigma from the parametros sheet."""
    p = params.sheet("parametros", ["PARAMETRO", "VALOR"], numeric=["VALOR"])
    names = {"gamma1": "g1", "delta1": "d1", "gamma2": "g2", "delta2": "d2", "lambda": "lam", "sigma": "sigma"}
    return p.groupBy("as_of").agg(*[
        F.max(F.when(F.col("PARAMETRO") == k, F.col("VALOR"))).alias(v) for k, v in names.items()])


def split_by_sign(amount: F.Column) -> tuple[F.Column, F.Column]:
    """Side and absolute amount: ``>= 0`` is an asset (ACT), otherwise a liability (PAS)."""
    return F.when(amount >= 0, F.lit("ACT")).otherwise(F.lit("PAS")), F.abs(amount)


def runoff_flows(b0: DataFrame, lp: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Signed flows per (as_of, day) for days 1..H+1."""
    base = (lp.join(b0, "as_of", "left").withColumn("B0", F.coalesce("B0", F.lit(0.0)))
            .withColumn("kappa", F.greatest(F.lit(0.0), F.col("lam") + Z_95 * F.col("sigma"))))
    days = base.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon + 1))).alias("day"))

    def bal(i):
        a = seasonal_factor(F.date_add("as_of", i), F.col("g1"), F.col("d1"), F.col("g2"), F.col("d2"))
        a0 = seasonal_factor(F.col("as_of"), F.col("g1"), F.col("d1"), F.col("g2"), F.col("d2"))
        return F.col("B0") * a / a0 * F.exp(-F.col("kappa") * i.cast("double"))

    prev = bal(F.col("day") - 1)
    flow = F.when(F.col("day") <= horizon, prev - bal(F.col("day"))).otherwise(prev)
    return days.select("as_of", F.col("day").cast("int").alias("day"), flow.alias("flow"))


def credit_line_flows(balances: DataFrame, params: ModelParameters, horizon: int = HORIZON) -> DataFrame:
    """``as_of, kind, day, flow_date, side, amount``: run-off split by sign plus the drawdown schedule."""
    flows = runoff_flows(line_balance(balances), line_parameters(params), horizon)
    side, amount = split_by_sign(F.col("flow"))
    model = flows.select("as_of", F.lit("model").alias("kind"), "day",
                         F.date_add("as_of", F.col("day")).alias("flow_date"), side.alias("side"),
                         amount.alias("amount"))
    giros = params.sheet("giros", ["DIA", "MONTO"], numeric=["DIA", "MONTO"]).where(F.col("MONTO").isNotNull())
    draws = giros.select("as_of", F.lit("drawdown").alias("kind"), F.col("DIA").cast("int").alias("day"),
                         F.date_add("as_of", F.col("DIA").cast("int")).alias("flow_date"),
                         F.lit("ACT").alias("side"), F.col("MONTO").alias("amount"))
    return model.unionByName(draws)
