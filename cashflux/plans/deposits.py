"""Deposit models: daily non-maturity decay, term deposits, and the monthly view.

Daily view (per product, for days 1..H+1 after T, H = 1095):

* ``f_i = C (e^(-lambda (i-1)) - e^(-lambda i))`` for ``i <= H``, ``f_(H+1) = C e^(-lambda H)``,
  and day 1 adds the non-core part ``B - C`` (which can be negative);
* account products then get a first-band floor: ``Delta = max(0, 0.25 total - f_1)``
  moves to day 1, taken from later days in proportion to their flow;
* CLP term deposits instead take ``max(f_i, 0.25 c_i)`` through day 90 against the
  contractual flow ``c_i``; the added amount comes off the last positive day.

Balances are reduced to one row per (as_of, product) before the day calendar is
generated, so the fan-out is products x 1096 rows, independent of account counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashflux.functions.dates import month_end
from cashflux.plans.params import ModelParameters

HORIZON = 1095
FLOOR_SHARE = 0.25
CONTRACTUAL_DAYS = 90

# (subproduct, currency) of the daily view's products.
DAILY_PRODUCTS = [
    ("CTA. VISTA", "CLP", "CTA_VTA_CLP"),
    ("CTA. CORRIENTE", "CLP", "CTA_CTE_CLP"),
    ("CTA. AHORRO GIRO DIFERIDO", "CLF", "AGD_CLF"),
    ("CTA. AHORRO INCONDICIONAL", "CLF", "AGI_CLF"),
    ("DAP", "CLP", "DAP_CLP"),
    ("DAP", "CLF", "DAP_CLF"),
    ("DAP", "USD", "DAP_USD"),
]
ACCOUNT_PRODUCTS = ["CTA_VTA_CLP", "CTA_CTE_CLP", "AGD_CLF", "AGI_CLF"]
DECAYED_TERM_PRODUCTS = ["DAP_CLP"]
CONTRACTUAL_PRODUCTS = ["DAP_CLF", "DAP_USD"]

# Published product codes of the daily view.
DAILY_LABELS = {
    "DAP_CLP": "ML_C46_Deposito_a_Plazo_Ajustado",
    "DAP_CLF": "ML_C46_Deposito_a_Plazo_Ajustado",
    "DAP_USD": "ML_C46_Deposito_a_Plazo_Ajustado",
    "CTA_CTE_CLP": "ML_C46_Cuenta_Corriente_Ajustado",
    "CTA_VTA_CLP": "ML_C46_Cuenta_Vista_Ajustado",
    "AGD_CLF": "ML_C46_Ahorro_Giro_Diferido_Ajustado",
    "AGI_CLF": "ML_C46_Ahorro_Giro_Incondicional_Ajustado",
}

# Subproduct of the monthly view's products (any currency).
MONTHLY_PRODUCTS = [
    ("CTA. CORRIENTE", "CTA_CTE"),
    ("CTA. VISTA", "CTA_VTA"),
    ("CTA. AHORRO GIRO DIFERIDO", "AGD"),
    ("CTA. AHORRO INCONDICIONAL", "AGI"),
]
REGULATORY_CORE_SHARE = 0.70


class MissingDecayRate(ValueError):
    """An account product has no numeric decay rate."""


def classify_daily(spark: SparkSession, balances: DataFrame) -> DataFrame:
    mapping = spark.createDataFrame(DAILY_PRODUCTS, "subproduct string, currency string, model_product string")
    return balances.join(F.broadcast(mapping), ["subproduct", "currency"])


def product_date_sums(classified: DataFrame) -> DataFrame:
    """``K + I`` per (as_of, product, due_date), nulls 0: the one aggregate of the balance rows.

    Balances and contractual schedules are both derived from it, so the
    balance table is scanned and shuffled once, after a map-side partial sum.
    """
    amount = F.coalesce("principal", F.lit(0.0)) + F.coalesce("interest", F.lit(0.0))
    return (classified.groupBy("as_of", F.col("model_product").alias("product"), "due_date")
            .agg(F.sum(amount).alias("amount")))


def daily_balances(sums: DataFrame, dates: DataFrame, products: list[str]) -> DataFrame:
    """``B = sum(principal + interest)`` per (as_of, product), nulls 0; listed products with no rows get 0."""
    sums = sums.groupBy("as_of", "product").agg(F.sum("amount").alias("B"))
    grid = dates.select("as_of", F.explode(F.array(*[F.lit(p) for p in products])).alias("product"))
    return grid.join(sums, ["as_of", "product"], "left").select(
        "as_of", "product", F.coalesce("B", F.lit(0.0)).alias("B"))


def decay_parameters(params: ModelParameters) -> DataFrame:
    """``(as_of, product, lam, C)``: decay rate (null for NO_APLICA) and the first core row's amount."""
    lam = params.sheet("decaimiento", ["PRODUCTO", "LAMBDA"], numeric=["LAMBDA"]).select(
        "as_of", F.col("PRODUCTO").alias("product"), F.col("LAMBDA").alias("lam"))
    first_row = (params.cells.where(F.col("sheet") == "core").join(params.date_docs, "doc_id")
                 .groupBy("as_of").agg(F.min("row_no").alias("row_no")))
    core = (params.cells.where((F.col("sheet") == "core") & ~F.col("col_name").isin("FECHA", "ACTUALIZADO"))
            .join(params.date_docs, "doc_id").join(first_row, ["as_of", "row_no"])
            .select("as_of", F.col("col_name").alias("product"), F.col("value_num").alias("C")))
    return lam.join(core, ["as_of", "product"], "full")


def check_decay_rates(params: ModelParameters, dates: DataFrame, products: list[str]) -> None:
    """Fail when a decayed product has no numeric decay rate (reads only the parameters)."""
    grid = dates.select("as_of", F.explode(F.array(*[F.lit(p) for p in products])).alias("product"))
    lam = decay_parameters(params).where(F.col("lam").isNotNull())
    missing = grid.join(lam, ["as_of", "product"], "left_anti").select("product").distinct()
    bad = [r["product"] for r in missing.limit(20).collect()]
    if bad:
        raise MissingDecayRate(f"no decay rate for {sorted(bad)}")


def decay_flows(base: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Days 1..H+1 of the decay schedule per (as_of, product) from ``B``, ``C`` and ``lam``."""
    days = base.select("as_of", "product", "B", F.coalesce("C", F.lit(0.0)).alias("C"), "lam",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon + 1))).alias("day"))
    i = F.col("day").cast("double")
    lam = F.col("lam")
    body = F.col("C") * (F.exp(-lam * (i - 1)) - F.exp(-lam * i))
    tail = F.col("C") * F.exp(-lam * horizon)
    flow = F.when(F.col("day") <= horizon, body).otherwise(tail)
    flow = flow + F.when(F.col("day") == 1, F.col("B") - F.col("C")).otherwise(F.lit(0.0))
    return days.select("as_of", "product", F.col("day").cast("int").alias("day"), flow.alias("flow"))


def first_band_floor(flows: DataFrame, share: float = FLOOR_SHARE) -> DataFrame:
    """Move ``Delta = max(0, share * total - f_1)`` to day 1 from later days, pro rata; total is kept."""
    w = Window.partitionBy("as_of", "product")
    total = F.sum("flow").over(w)
    f1 = F.max(F.when(F.col("day") == 1, F.col("flow"))).over(w)
    out = flows.withColumn("_total", total).withColumn("_f1", f1)
    delta = F.greatest(F.lit(0.0), F.lit(share) * F.col("_total") - F.col("_f1"))
    rest = F.col("_total") - F.col("_f1")
    adjusted = F.when(F.col("day") == 1, F.col("flow") + delta).otherwise(
        F.col("flow") - F.coalesce(F.try_divide(delta * F.col("flow"), rest), F.lit(0.0)))
    return out.select("as_of", "product", "day", adjusted.alias("flow"))


def contractual_floor(flows: DataFrame, contractual: DataFrame, days: int = CONTRACTUAL_DAYS,
                      share: float = FLOOR_SHARE) -> DataFrame:
    """Through ``days``, ``max(model, share * contractual)``; the added total comes off the last positive day.

    ``contractual`` has ``as_of, product, day, amount``.  The last positive day is
    floored at 0, so the total can grow.
    """
    j = flows.join(contractual, ["as_of", "product", "day"], "left")
    c = F.coalesce("amount", F.lit(0.0))
    floored = F.when(F.col("day") <= days, F.greatest(F.col("flow"), F.lit(share) * c)).otherwise(F.col("flow"))
    j = j.withColumn("_new", floored)
    w = Window.partitionBy("as_of", "product")
    added = F.sum(F.col("_new") - F.col("flow")).over(w)
    last_pos = F.max(F.when(F.col("_new") > 0, F.col("day"))).over(w)
    j = j.withColumn("_added", added).withColumn("_last", last_pos)
    out = F.when(F.col("day") == F.col("_last"), F.greatest(F.lit(0.0), F.col("_new") - F.col("_added"))).otherwise(
        F.col("_new"))
    return j.select("as_of", "product", "day", out.alias("flow"))


def term_contractual(sums: DataFrame, products: list[str]) -> DataFrame:
    """Contractual ``K + I`` per (as_of, product, due date) of term deposits."""
    return (sums.where(F.col("product").isin(products) & F.col("due_date").isNotNull())
            .withColumn("day", F.datediff("due_date", "as_of")))


def deposits_daily(spark: SparkSession, balances: DataFrame, params: ModelParameters, dates: DataFrame,
                   horizon: int = HORIZON) -> DataFrame:
    """The daily deposit schedule: ``as_of, product, day, flow_date, principal, interest`` (null).

    ``dates`` holds the process dates (column ``as_of``) to produce.
    """
    decayed = ACCOUNT_PRODUCTS + DECAYED_TERM_PRODUCTS
    check_decay_rates(params, dates, decayed)
    # One row per (date, product, due date): bounded by the calendar, shared by two branches.
    sums = product_date_sums(classify_daily(spark, balances)).cache()
    base = daily_balances(sums, dates, decayed).join(decay_parameters(params), ["as_of", "product"], "left")
    flows = decay_flows(base, horizon)
    accounts = first_band_floor(flows.where(F.col("product").isin(ACCOUNT_PRODUCTS)))
    contractual = term_contractual(sums, DECAYED_TERM_PRODUCTS + CONTRACTUAL_PRODUCTS)
    term = contractual_floor(flows.where(F.col("product").isin(DECAYED_TERM_PRODUCTS)),
                             contractual.where(F.col("product").isin(DECAYED_TERM_PRODUCTS))
                             .select("as_of", "product", "day", "amount"))
    modelled = accounts.unionByName(term).select(
        "as_of", "product", "day", F.date_add("as_of", F.col("day")).alias("flow_date"),
        F.col("flow").alias("principal"))
    fixed = contractual.where(F.col("product").isin(CONTRACTUAL_PRODUCTS)).select(
        "as_of", "product", F.col("day").cast("int").alias("day"), F.col("due_date").alias("flow_date"),
        F.col("amount").alias("principal"))
    return modelled.unionByName(fixed).withColumn("interest", F.lit(None).cast("double"))


# ---- monthly view ---------------------------------------------------------

def deposits_monthly(spark: SparkSession, balances: DataFrame, params: ModelParameters,
                     dates: DataFrame) -> DataFrame:
    """Management and regulatory views of four deposit products.

    Non-core ``B - core`` is due T+1 (role noncore, k 0); installment k >= 1 is
    ``core (F_(k-1) - F_k)`` at the month end k-1 months after T.  Management core
    comes from the parameters, regulatory core is 70% of the balance.  The
    regulatory view repeats its totals as rows total_noncore and total_core.
    """
    mapping = spark.createDataFrame(MONTHLY_PRODUCTS, "subproduct string, model_product string")
    sums = (balances.join(F.broadcast(mapping), "subproduct")
            .groupBy("as_of", F.col("model_product").alias("product")).agg(F.sum(F.coalesce("principal", F.lit(0.0))).alias("B")))
    grid = dates.select("as_of", F.explode(F.array(*[F.lit(p) for _, p in MONTHLY_PRODUCTS])).alias("product"))
    base = grid.join(sums, ["as_of", "product"], "left").withColumn("B", F.coalesce("B", F.lit(0.0)))
    mgmt_core = params.sheet("core", ["PRODUCTO", "CORE"], numeric=["CORE"]).select(
        "as_of", F.col("PRODUCTO").alias("product"), F.col("CORE").alias("core"))
    views = (base.join(mgmt_core, ["as_of", "product"], "left")
             .select("as_of", "product", "B", F.explode(F.array(
                 F.struct(F.lit("management").alias("view"), F.coalesce("core", F.lit(0.0)).alias("core")),
                 F.struct(F.lit("regulatory").alias("view"), (F.col("B") * REGULATORY_CORE_SHARE).alias("core")),
             )).alias("v"))
             .select("as_of", "product", "B", "v.view", "v.core"))
    curve = params.long_sheet("curvas", "PERIODO", "F").select(
        "as_of", F.col("key").cast("int").alias("k"), F.col("series").alias("product"), "F")
    w = Window.partitionBy("as_of", "product").orderBy("k")
    steps = curve.withColumn("F_prev", F.lag("F").over(w)).where(F.col("k") >= 1)
    installments = views.join(steps, ["as_of", "product"]).select(
        "as_of", "view", "product", F.lit("installment").alias("row_role"), F.col("k").cast("int").alias("k"),
        month_end(F.col("as_of"), F.col("k") - 1).alias("flow_date"),
        (F.col("core") * (F.col("F_prev") - F.col("F"))).alias("principal"))
    next_day = F.date_add("as_of", 1)
    noncore = views.select("as_of", "view", "product", F.lit("noncore").alias("row_role"), F.lit(0).alias("k"),
                           next_day.alias("flow_date"), (F.col("B") - F.col("core")).alias("principal"))
    reg = views.where(F.col("view") == "regulatory")
    totals = reg.select("as_of", "view", "product", F.lit("total_noncore").alias("row_role"), F.lit(0).alias("k"),
                        next_day.alias("flow_date"), (F.col("B") - F.col("core")).alias("principal")).unionByName(
        reg.select("as_of", "view", "product", F.lit("total_core").alias("row_role"), F.lit(0).alias("k"),
                   next_day.alias("flow_date"), F.col("core").alias("principal")))
    return noncore.unionByName(installments).unionByName(totals)


def core_history(cells: DataFrame) -> DataFrame:
    """The wide core sheet (FECHA, one column per product, ACTUALIZADO) as one row per product."""
    core = cells.where(F.col("sheet") == "core")
    keys = core.groupBy("doc_id", "row_no").agg(
        F.max(F.when(F.col("col_name") == "FECHA", F.col("value_text"))).alias("fecha"),
        F.max(F.when(F.col("col_name") == "ACTUALIZADO", F.col("value_text"))).alias("actualizado"))
    vals = core.where(~F.col("col_name").isin("FECHA", "ACTUALIZADO"))
    return vals.join(keys, ["doc_id", "row_no"]).select(
        "version_date", F.try_to_date(F.substring("fecha", 1, 10), "yyyy-MM-dd").alias("date"),
        F.col("col_name").alias("product"), F.col("value_num").alias("core"),
        F.try_to_date(F.substring("actualizado", 1, 10), "yyyy-MM-dd").alias("updated_at"))
