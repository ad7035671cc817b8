"""Investment jobs: books, weights, haircuts, liquidation and the other investment flows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.jobs.common import (
    PROCESS_DATE,
    as_date,
    materialize,
    model_parameters,
    process_dates,
    warehouse_dir,
    write_daily_flows,
)
from cashflux.plans import investments as inv
from cashflux.schemas import to_layout
from cashflux.sources.history import export_csv
from cashflux.sources.tables import read_table

MODEL = "inversiones"

# Column names of the downstream additional-portfolio layout, in order (54).
ADDITIONAL_PORTFOLIO_COLUMNS = [
    "Fec_Pro", "Cod_Emp", "Moneda", "Cod_A_P", "Fuente", "Sistema", "Cod_Pro", "Cod_Sub_Pro", "Num_Oper",
    "Num_Cup", "Correlativo", "Emisor", "Nemotecnico", "Tasa_Emi", "Tasa_Cont", "Tasa_Transferencia",
    "Compensacion", "Fec_Cre", "Fec_Ini_Cup", "Fec_Vcto_Cup", "Fec_Rep", "Fec_Vcto", "Fec_Pago", "Dias_Liq",
    "Dias_Vcto", "Dias_Pago", "Cap_Amort", "Int_Total_Cont", "Int_Devengado", "VP_Cap_Amort", "VP_Int_Total",
    "Flujo_Liq", "Moneda_Liq", "Tipo_Cupon", "Cod_Area_Neg", "Cod_Estrategia", "Tipo_Book",
    "Clasificacion_Contable", "RUT_cli", "Nombre_Cli", "Dias_Pacto", "Tir_Compra", "VP_Cap_Amort_Comp",
    "VP_Int_Total_Comp", "Tir_Mcdo", "VP_Cap_Amort_TasAnt", "VP_Int_Total_TasAnt", "VP_Int_Total_Cont",
    "Empresa_Relacionada", "Pais", " Renovacion", "Cupo", "Estrategia cobertura", "Tipo cobertura",
]
# Layout columns copied into the additional-portfolio columns.
ADDITIONAL_PORTFOLIO_COPIES = {
    "as_of": "Fec_Pro", "company": "Cod_Emp", "currency": "Moneda", "side": "Cod_A_P", "product": "Cod_Pro",
    "subproduct": "Cod_Sub_Pro", "settlement": "Compensacion", "due_date": "Fec_Vcto_Cup",
    "payment_date": "Fec_Pago", "repricing_date": "Fec_Rep", "principal": "Cap_Amort",
    "interest": "Int_Total_Cont", "accrued_interest": "Int_Devengado", "pv_principal": "VP_Cap_Amort",
    "pv_interest": "VP_Int_Total", "settlement_currency": "Moneda_Liq", "installment_type": "Tipo_Cupon",
    "business_area": "Cod_Area_Neg", "strategy": "Cod_Estrategia", "accounting_class": "Clasificacion_Contable",
    "funding_rate": "Tasa_Cont",
}
ADDITIONAL_PORTFOLIO_ZEROS = [
    "Flujo_Liq", "Dias_Pacto", "Tir_Compra", "VP_Cap_Amort_Comp", "VP_Int_Total_Comp", "Tir_Mcdo",
    "VP_Cap_Amort_TasAnt", "VP_Int_Total_TasAnt", "VP_Int_Total_Cont", "Empresa_Relacionada", "Pais",
    " Renovacion", "Cupo", "Estrategia cobertura", "Tipo cobertura",
]


def _positions(spark, data_dir):
    return read_table(spark, data_dir, "positions")


def _params(spark, data_dir, as_of):
    return model_parameters(spark, data_dir, MODEL, process_dates(spark, as_of))


def _books(spark, data_dir, as_of, params=None):
    as_of = as_date(as_of)
    params = params or _params(spark, data_dir, as_of)
    recent = inv.recent_positions(_positions(spark, data_dir), as_of)
    return inv.books(recent, inv.class_rules(params), as_of), params


def recent_positions(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Positions of the last ten days, without public held-to-maturity rows (key columns shown)."""
    return inv.recent_positions(_positions(spark, data_dir), as_date(as_of)).select(
        "position_id", "as_of", "product", "accounting_class")


def available_book(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Available-for-sale and repo books at T with instrument code and class."""
    b, _ = _books(spark, data_dir, as_of)
    return b.select(*inv.BOOK_COLUMNS)


def _weights(spark, data_dir, as_of, params=None):
    b, params = _books(spark, data_dir, as_of, params)
    return inv.position_weights(b.where(F.col("kind") == "available")), b, params


def position_weights(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Weight of each available position within its class, date, product and currency."""
    w, _, _ = _weights(spark, data_dir, as_of)
    return w.select("position_id", "class", "value", "weight")


def _haircut(spark, data_dir, as_of, params=None):
    w, b, params = _weights(spark, data_dir, as_of, params)
    floors = inv.class_floors(params)
    inv.check_floors(w, floors)
    return inv.haircut_curve(w, inv.haircut_bands(params), floors), w, b, params


def haircut_curve(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Daily haircut curve per instrument class from weighted, floored band haircuts."""
    curve, _, _, _ = _haircut(spark, data_dir, as_of)
    return curve.select("class", "day", "haircut")


def repo_ladder(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Present value of the repo book per class and repo term, payable T plus repo days."""
    b, _ = _books(spark, data_dir, as_of)
    return inv.repo_ladder(b.where(F.col("kind") == "repo")).select(
        "class", "repo_days", "due_date", "principal", "interest", "amount")


def long_repo_flows(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Repos beyond the 90-day liquidation horizon per class, currency and day, without haircut."""
    b, _ = _books(spark, data_dir, as_of)
    return inv.long_repo_flows(b.where(F.col("kind") == "repo")).select(
        "class", "currency", "repo_days", "flow_date", "amount")


def collateral_flows(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Pledged collateral per company, currency and settlement days, paid at T plus those days."""
    return inv.collateral_flows(_positions(spark, data_dir), as_date(as_of)).select(
        "company", "currency", "settlement_days", "payment_date", "principal", "interest", "pv_principal",
        "pv_interest")


def fund_flows(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Mutual-fund positions paid on the coupon date and repriced at maturity."""
    return inv.fund_flows(_positions(spark, data_dir), as_date(as_of)).drop("as_of")


def htm_flows(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Held-to-maturity securities paid at maturity, labelled by issuer family."""
    return inv.htm_flows(_positions(spark, data_dir), as_date(as_of)).drop("as_of")


def rt_flows(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """RT-marked securities paid at maturity."""
    return inv.rt_flows(_positions(spark, data_dir), as_date(as_of)).drop("as_of")


def _rates(spark, data_dir, as_of):
    return inv.exchange_rates(read_table(spark, data_dir, "prices"), as_of)


def _valued_sets(spark, data_dir, as_of):
    as_of = as_date(as_of)
    pos = _positions(spark, data_dir)
    rates = _rates(spark, data_dir, as_of)
    funds = inv.value_in_pesos(inv.fund_flows(pos, as_of), rates, keep_unpriced=True)
    htm = inv.value_in_pesos(inv.htm_flows(pos, as_of), rates, keep_unpriced=False)
    rt = inv.value_in_pesos(inv.rt_flows(pos, as_of), rates, keep_unpriced=False)
    return funds, htm, rt, rates


def value_in_pesos(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Fund, HTM and RT flows valued in pesos at the exchange rates of exactly T."""
    funds, htm, rt, _ = _valued_sets(spark, data_dir, as_of)
    cols = ["position_id", "currency", "rate", "amount_clp"]
    return (funds.select(F.lit("funds").alias("flow_set"), *cols)
            .unionByName(htm.select(F.lit("htm").alias("flow_set"), *cols))
            .unionByName(rt.select(F.lit("rt").alias("flow_set"), *cols)))


def liquidation_limits(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """The daily sale-limit sheet, cleaned: one row per class with its market amount, share and limit."""
    return inv.liquidation_limits(_params(spark, data_dir, as_date(as_of))).drop("as_of")


def _sale_inputs(spark, data_dir, as_of):
    """Openings, haircut curve, limits and repo ladder, and the book they come from.

    Each class is sold whole, so its haircuts are weighted over the class total.
    """
    as_of = as_date(as_of)
    _, w, b, params = _haircut(spark, data_dir, as_of)
    w = inv.position_weights(w.drop("value", "weight"), within=())
    curve = inv.haircut_curve(w, inv.haircut_bands(params), inv.class_floors(params))
    ladder = inv.repo_ladder(b.where(F.col("kind") == "repo"))
    limits = inv.liquidation_limits(params)
    return (inv.openings(w), curve, limits, ladder), b


def _liquidation(spark, data_dir, as_of):
    inputs, b = _sale_inputs(spark, data_dir, as_of)
    return inv.liquidate(*inputs), b


def liquidation_capacity(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """How much of the available book each class turns into cash within 7, 30 and 90 days, and what haircuts cost."""
    inputs, _ = _sale_inputs(spark, data_dir, as_of)
    return inv.capacity(*inputs)


def investment_liquidation(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Daily sale schedule per instrument class under haircuts, weekends, repo inflows and limits.

    Day 0 holds the opening balance, the whole available value of the class.
    """
    sched, _ = _liquidation(spark, data_dir, as_of)
    return sched.select("as_of", "class", "day", "weekday", "haircut", "repo_inflow", "daily_limit", "amount",
                        "loss", "balance")


VALUED_COLUMNS = ["flow_set", "label", "company", "currency", "product", "subproduct", "payment_date",
                  "repricing_date", "pv_principal", "pv_interest", "rate", "amount_clp", "position_id", "ticker"]


def _investment_flows(spark, data_dir, as_of, include_long_repos=True):
    """All investment flow sets in one valued table (14 columns)."""
    as_of = as_date(as_of)
    sched, b = _liquidation(spark, data_dir, as_of)
    funds, htm, rt, rates = _valued_sets(spark, data_dir, as_of)
    pos = _positions(spark, data_dir)
    shares = inv.currency_shares(b.where(F.col("kind") == "available"))
    suffix = F.create_map(*[x for k, v in inv.CLASS_OUTPUT_SUFFIX.items() for x in (F.lit(k), F.lit(v))])
    sales = (sched.where((F.col("day") > 0) & (F.col("amount") > 0)).join(F.broadcast(shares), ["as_of", "class"])
             .select(F.lit("liquidation").alias("flow_set"), F.col("class").alias("label"), F.lit(1).alias("company"),
                     "currency", F.lit("Inversion Financiera").alias("product"),
                     F.concat(F.lit("ML_C46_Inversiones_Financieras_"), suffix[F.col("class")]).alias("subproduct"),
                     F.date_add("as_of", F.col("day")).alias("payment_date"),
                     F.date_add("as_of", F.col("day")).alias("repricing_date"),
                     (F.col("amount") * F.col("share")).alias("pv_principal"), F.lit(0.0).alias("pv_interest"), "as_of"))
    coll = inv.collateral_flows(pos, as_of).select(
        F.lit("collateral").alias("flow_set"), F.lit("Gtia").alias("label"), "company", "currency",
        F.lit("Inversion Financiera").alias("product"), F.lit("ML_C46_Inversiones_Financieras_Gtia").alias("subproduct"),
        "payment_date", F.col("payment_date").alias("repricing_date"), "pv_principal", "pv_interest", "as_of")
    sets = [sales, coll]
    if include_long_repos:
        lr = inv.long_repo_flows(b.where(F.col("kind") == "repo")).select(
            F.lit("long_repo").alias("flow_set"), F.col("class").alias("label"), F.lit(1).alias("company"),
            "currency", F.lit("Inversion Financiera").alias("product"),
            F.concat(F.lit("ML_C46_Inversiones_Financieras_"), suffix[F.col("class")]).alias("subproduct"),
            F.col("flow_date").alias("payment_date"), F.col("flow_date").alias("repricing_date"),
            F.col("amount").alias("pv_principal"), F.lit(0.0).alias("pv_interest"), "as_of")
        sets.append(lr)
    modelled = sets[0]
    for s in sets[1:]:
        modelled = modelled.unionByName(s)
    # A missing rate stays visible as a null rate and amount.
    modelled = (inv.value_in_pesos(modelled, rates, keep_unpriced=True)
                .withColumn("position_id", F.lit(None).cast("long")).withColumn("ticker", F.lit(None).cast("string")))
    f = funds.select(F.lit("funds").alias("flow_set"), F.lit("FFMM").alias("label"), F.lit(1).alias("company"),
                     "currency", F.lit("Inversion Financiera").alias("product"),
                     F.lit("ML_C46_Inversiones_Financieras_FFMM").alias("subproduct"), "payment_date",
                     "repricing_date", "pv_principal", "pv_interest", "rate", "amount_clp", "position_id", "ticker",
                     "as_of")
    h = htm.select(F.lit("htm").alias("flow_set"), "label", F.lit(1).alias("company"), "currency",
                   F.lit("Inversion Financiera").alias("product"),
                   F.concat(F.lit("ML_C46_Inversiones_Financieras_"), F.col("label")).alias("subproduct"),
                   "payment_date", F.col("payment_date").alias("repricing_date"), "pv_principal", "pv_interest",
                   "rate", "amount_clp", "position_id", F.lit(None).cast("string").alias("ticker"), "as_of")
    r = rt.select(F.lit("rt").alias("flow_set"), F.lit("RT").alias("label"), F.lit(1).alias("company"), "currency",
                  F.lit("Inversion Financiera").alias("product"),
                  F.lit("ML_C46_Inversiones_Financieras_RT").alias("subproduct"), "payment_date",
                  F.col("payment_date").alias("repricing_date"), "pv_principal", "pv_interest", "rate", "amount_clp",
                  "position_id", F.lit(None).cast("string").alias("ticker"), "as_of")
    return modelled.unionByName(f).unionByName(h).unionByName(r)


def _investment_layout(valued: DataFrame) -> DataFrame:
    d = F.col("payment_date")
    values = {
        "as_of": F.col("as_of"), "company": F.col("company"), "side": "ACT", "currency": F.col("currency"),
        "settlement_currency": F.col("currency"), "product": F.col("product"), "subproduct": F.col("subproduct"),
        "due_date": d, "payment_date": d, "repricing_date": F.col("repricing_date"),
        "principal": F.col("pv_principal"), "interest": F.col("pv_interest"),
        "pv_principal": F.col("pv_principal"), "pv_interest": F.col("pv_interest"), "installment_type": 1,
        "rate_type": 1, "business_area": "TRADING TASAS", "strategy": "TRADING TASAS", "accounting_class": "P&L",
    }
    return to_layout(valued, values)


def investments(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, warehouse: str | None = None,
                include_long_repos: bool = True) -> DataFrame:
    """All investment flows valued in pesos; also written to the daily table in the shared layout.

    Published subproducts are collapsed to the generic investment code.
    """
    wh = warehouse_dir(spark, warehouse, MODEL)
    valued = materialize(_investment_flows(spark, data_dir, as_of, include_long_repos),
                         os.path.join(wh, "inversiones_valued"))
    write_daily_flows(inv.collapse_subproducts(_investment_layout(valued)), wh, MODEL)
    return valued.select(*VALUED_COLUMNS)


# Ledger categories that the investment models cover; the names match whole, since one begins another.
LEDGER_CATEGORIES = ["Inversion Financiera Privado", "Inversion Financiera Publico", "INVERSIONES FINANCIERAS FONDOS MUTUOS"]


def _ledger_balances(spark, data_dir, as_of) -> DataFrame:
    postings = read_table(spark, data_dir, "ledger").where(F.col("as_of") == F.lit(as_of))
    return inv.ledger_balances(postings, LEDGER_CATEGORIES)


def ledger_check(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Modelled peso total of investments against the ledger's balance of three categories at T."""
    t = as_date(as_of)
    books = _ledger_balances(spark, data_dir, t).agg(F.sum("value_clp").alias("ledger_clp"))
    modelled = _investment_flows(spark, data_dir, t).agg(F.coalesce(F.sum("amount_clp"), F.lit(0.0)).alias("modelled_clp"))
    # both sides are one row
    return modelled.join(books).select(
        F.lit(t).alias("as_of"), "modelled_clp", "ledger_clp", (F.col("modelled_clp") - F.col("ledger_clp")).alias("difference"))


def additional_portfolio_export(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE,
                                warehouse: str | None = None) -> DataFrame:
    """The 54-column additional-portfolio layout of investment flows, written as a dated Latin-1 CSV.

    It is built from the flows before subproduct codes are collapsed.
    """
    as_of = as_date(as_of)
    wh = warehouse_dir(spark, warehouse, "cartera_adicional")
    layout = _investment_layout(_investment_flows(spark, data_dir, as_of))
    cols = []
    copies = {v: k for k, v in ADDITIONAL_PORTFOLIO_COPIES.items()}
    for name in ADDITIONAL_PORTFOLIO_COLUMNS:
        if name in copies:
            c = F.col(copies[name])
        elif name == "Fuente":
            c = F.lit("CARTERA ADICIONAL")
        elif name == "Sistema":
            c = F.lit("RF")
        elif name == "Fec_Vcto":
            c = F.col("due_date")
        elif name == "Tipo_Book":
            c = F.col("strategy")
        elif name in ADDITIONAL_PORTFOLIO_ZEROS:
            c = F.lit(0)
        else:
            c = F.lit(None).cast("string")
        cols.append(c.alias(name))
    out = layout.select(*cols)
    path = os.path.join(wh, f"cartera_adicional_{as_of:%Y%m%d}.csv")
    export_csv(out, path, encoding="ISO-8859-1")
    return out


def investment_code_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published investment flows with subproduct variants reset to the generic code; no re-aggregation."""
    hist = read_table(spark, data_dir, "flow_history").where(F.col("model") == MODEL)
    return inv.collapse_subproducts(hist).select("as_of", "model", "product", "subproduct", "due_date", "principal")


def _flow_sets(spark, data_dir, as_of) -> DataFrame:
    """``(position_id, flow_set)``: every set of flows that takes a position at T."""
    pos = _positions(spark, data_dir)
    b, _ = _books(spark, data_dir, as_of)
    sets = {"collateral": inv.collateral_positions(pos, as_of), "funds": inv.fund_flows(pos, as_of), "htm": inv.htm_flows(pos, as_of),
            "rt": inv.rt_flows(pos, as_of)}
    taken = b.select("position_id", F.col("kind").alias("flow_set"))
    for name, rows in sets.items():
        taken = taken.unionByName(rows.select("position_id", F.lit(name).alias("flow_set")))
    return taken.distinct()


def ledger_difference(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, warehouse: str | None = None) -> DataFrame:
    """What each ledger category, flow set and currency contributes to the difference between models and books.

    ``shared_clp`` is what several sets count, and set ``none`` what no model takes.  The table
    ``ledger_difference_parts`` says what haircuts and sale limits take off the modelled total;
    its parts add up to the difference of ``ledger_check``.
    """
    t = as_date(as_of)
    wh = warehouse_dir(spark, warehouse, "ledger_difference")
    rates = _rates(spark, data_dir, t)
    at_t = inv.value_in_pesos(_positions(spark, data_dir).where(F.col("as_of") == F.lit(t)), rates, keep_unpriced=True)
    held = materialize(inv.held_by_flow_set(at_t, _flow_sets(spark, data_dir, t), LEDGER_CATEGORIES), os.path.join(wh, "held"))
    books = _ledger_balances(spark, data_dir, t)
    sched, b = _liquidation(spark, data_dir, t)
    shares = inv.currency_shares(b.where(F.col("kind") == "available"))
    modelled = _investment_flows(spark, data_dir, t).groupBy("flow_set").agg(F.coalesce(F.sum("amount_clp"), F.lit(0.0)).alias("value_clp"))
    inv.difference_parts(held, modelled, sched, shares, rates, books).write.mode("overwrite").parquet(os.path.join(wh, "ledger_difference_parts"))
    zero = F.lit(0.0)
    return held.unionByName(books.select(
        "category", F.lit("ledger").alias("flow_set"), F.lit("CLP").alias("currency"), F.lit(0).cast("long").alias("positions"), "value_clp", zero.alias("shared_clp")))
