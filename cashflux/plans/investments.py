"""Investment books, haircuts, liquidation schedules and the other investment flows.

The available-for-sale book is sold down day by day under haircuts, weekend
rules, repo inflows and a daily sale limit per instrument class.  Collateral,
long repos, funds, held-to-maturity and RT securities become flows of their own.

Scale notes: position tables are reduced before every fan-out.  Weights are
shares of a (class, date, product, currency) total computed by an aggregate and
joined back (not a window), so a group holding a large share of the rows is
still spread over many tasks.  The band join runs on weights summed per
(class, maturity), at most a few thousand rows per class; the liquidation
recurrence folds an array whose length is the haircut curve (days), not the
number of positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashflux.functions.dates import iso_weekday
from cashflux.plans.params import ModelParameters

RECENT_DAYS = 10
LONG_REPO_DAYS = 90
INVESTMENT_PREFIXES = ["Inversion Financiera", "INVERSIONES FINANCIERAS"]
FUND_PRODUCTS = ["INVERSIONES FINANCIERAS FONDOS MUTUOS", "INVERSIONES FINANCIERAS FONDOS MUTUOS DERIVADOS"]
PRIVATE_PRODUCT = "Inversion Financiera Privado"
FUND_PRODUCT = "INVERSIONES FINANCIERAS FONDOS MUTUOS"
AVAILABLE_SUFFIXES = ["Disp", "Disp_Liq", "MUTUOS"]
REPO_SUFFIXES = ["Pcto", "Pcto_Liq"]
COLLATERAL_SUFFIXES = ["Gtia", "Gtia_Liq"]
HTM_EXCLUDED_SUFFIXES = ["TGR_Pcto", "Gtia", "Gtia_Liq"]
# Classes whose code lists overlap and are told apart by currency.
CURRENCY_FILTERED_CLASSES = ["BBC", "LCH"]
# Published subproduct suffix per class; the sixth class publishes as CORPCLF.
CLASS_OUTPUT_SUFFIX = {"GobCLP": "GOBCLP", "GobCLF": "GOBCLF", "DPF": "DPFCLP", "DPR": "DPRCLF",
                       "BBC": "CORPCLP", "LCH": "CORPCLF"}
# Subproduct suffixes reset to the generic investment code when publishing.
COLLAPSED_SUFFIXES = ["LCHR", "Gob", "BBC", "GOBCLP", "GOBCLF", "DPFCLP", "DPRCLF", "CORPCLP", "CORPCLF"]
GENERIC_INVESTMENT_CODE = "ML_C46_Inversiones_Financieras"


class MissingFloorError(ValueError):
    """A class of the book has no haircut floor."""


def _ends_with_any(c: Column, suffixes) -> Column:
    out = F.lit(False)
    for s in suffixes:
        out = out | c.endswith(s)
    return out


def _contains(c: Column, text: str) -> Column:
    return F.coalesce(c.contains(text), F.lit(False))


def value(c1: str = "pv_principal", c2: str = "pv_interest") -> Column:
    return F.coalesce(F.col(c1), F.lit(0.0)) + F.coalesce(F.col(c2), F.lit(0.0))


def recent_positions(positions: DataFrame, as_of, days: int = RECENT_DAYS) -> DataFrame:
    """Positions with ``as_of > T - days``, without public held-to-maturity rows.

    The public test is case-insensitive on the product; the htm test is lower-case
    only, so ``HTM`` rows stay.  Null product or class counts as not containing.
    """
    public_htm = _contains(F.lower(F.col("product")), "publico") & _contains(F.col("accounting_class"), "htm")
    return positions.where((F.col("as_of") > F.date_sub(F.lit(as_of), days)) & ~public_htm)


def class_rules(params: ModelParameters) -> DataFrame:
    """``(as_of, kind, code, currency_filter, class)`` from the clases sheet's code lists."""
    s = params.sheet("clases", ["CLASE", "CODIGOS_DISP", "CODIGOS_PCTO", "MONEDA"])
    both = s.select("as_of", "CLASE", "MONEDA", F.explode(F.array(
        F.struct(F.lit("available").alias("kind"), F.col("CODIGOS_DISP").alias("codes")),
        F.struct(F.lit("repo").alias("kind"), F.col("CODIGOS_PCTO").alias("codes")))).alias("k"))
    return both.select(
        "as_of", F.col("k.kind").alias("kind"),
        F.explode(F.split(F.col("k.codes"), ",")).alias("code"),
        F.when(F.col("CLASE").isin(CURRENCY_FILTERED_CLASSES), F.col("MONEDA")).alias("currency_filter"),
        F.col("CLASE").alias("class"),
    ).select("as_of", "kind", F.trim("code").alias("code"), "currency_filter", "class")


def books(recent: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Available and repo books at T with instrument code and class (one row per position and kind)."""
    prod = F.col("product")
    is_investment = prod.startswith(INVESTMENT_PREFIXES[0]) | prod.startswith(INVESTMENT_PREFIXES[1])
    at_t = recent.where((F.col("as_of") == F.lit(as_of)) & is_investment)
    sub = F.col("subproduct")
    available = (_ends_with_any(sub, AVAILABLE_SUFFIXES)
                 & F.coalesce(F.upper(F.col("accounting_class")) != "HTM", F.lit(True))
                 & ~F.coalesce(F.col("ticker").startswith("LCH"), F.lit(False)))
    repo = _ends_with_any(sub, REPO_SUFFIXES)
    kinds = F.filter(F.array(F.when(available, F.lit("available")), F.when(repo, F.lit("repo"))),
                     lambda x: x.isNotNull())
    rows = at_t.select("*", F.explode(kinds).alias("kind"))
    rows = rows.withColumn("product", F.when(prod.isin(FUND_PRODUCTS), F.lit(PRIVATE_PRODUCT)).otherwise(prod))
    rows = rows.withColumn("code", F.substring("ticker", 1, 3))
    r = F.broadcast(rules.select(F.col("as_of").alias("_r_as_of"), F.col("kind").alias("_r_kind"),
                                 F.col("code").alias("_r_code"), "currency_filter", "class"))
    cond = ((rows["as_of"] == r["_r_as_of"]) & (rows["kind"] == r["_r_kind"]) & (rows["code"] == r["_r_code"])
            & (r["currency_filter"].isNull() | (rows["currency"] == r["currency_filter"])))
    return rows.join(r, cond).drop("_r_as_of", "_r_kind", "_r_code", "currency_filter")


BOOK_COLUMNS = ["position_id", "kind", "product", "code", "class", "currency", "pv_principal", "pv_interest",
                "days_to_maturity", "repo_days"]


def position_weights(available: DataFrame, within: tuple[str, ...] = ("product", "currency")) -> DataFrame:
    """Each position's value over the total of its class, date and ``within``; null at a zero total.

    Totals are a grouped aggregate (map-side combined) joined back on the group
    keys, so a very large group never has to sit in one window partition.
    """
    keys = ["class", "as_of", *within]
    with_value = available.withColumn("value", value())
    totals = with_value.groupBy(*keys).agg(F.sum("value").alias("_total"))
    return with_value.join(totals, [k for k in keys], "left").withColumn(
        "weight", F.when(F.col("_total") != 0, F.col("value") / F.col("_total"))).drop("_total")


def currency_shares(available: DataFrame) -> DataFrame:
    """``(as_of, class, currency, share)``: what each currency holds of a class, which is sold in that proportion."""
    per_currency = available.groupBy("as_of", "class", "currency").agg(F.sum(value()).alias("held"))
    total = F.sum("held").over(Window.partitionBy("as_of", "class"))
    return per_currency.select("as_of", "class", "currency", F.try_divide("held", total).alias("share"))


def haircut_bands(params: ModelParameters) -> DataFrame:
    b = params.sheet("bandas", ["CLASE", "DESDE", "HASTA", "DIA", "FACTOR"], numeric=["DESDE", "HASTA", "DIA", "FACTOR"])
    return b.select("as_of", F.col("CLASE").alias("class"), F.col("DESDE").alias("lo"), F.col("HASTA").alias("hi"),
                    F.col("DIA").cast("int").alias("day"), F.col("FACTOR").alias("factor"))


def class_floors(params: ModelParameters) -> DataFrame:
    """Largest floor per class; floor rows missing the class or the haircut are dropped."""
    f = params.sheet("fpl", ["INSTRUMENTO", "HAIRCUT"], numeric=["HAIRCUT"])
    return (f.where(F.col("INSTRUMENTO").isNotNull() & F.col("HAIRCUT").isNotNull())
            .groupBy("as_of", F.col("INSTRUMENTO").alias("class")).agg(F.max("HAIRCUT").alias("floor")))


def check_floors(weights: DataFrame, floors: DataFrame) -> None:
    missing = weights.select("as_of", "class").distinct().join(floors, ["as_of", "class"], "left_anti")
    bad = [r["class"] for r in missing.limit(20).collect()]
    if bad:
        raise MissingFloorError(f"no haircut floor for classes {sorted(bad)}")


def haircut_curve(weights: DataFrame, bands: DataFrame, floors: DataFrame) -> DataFrame:
    """``(as_of, class, day, haircut)``: sum of ``weight * max(factor, floor)`` over matching band rows.

    Weights are summed per (class, maturity) first; the band join then uses the
    class as an equi-key with the maturity range as a residual condition, against
    the broadcast band table.
    """
    per_maturity = (weights.groupBy("as_of", "class", "days_to_maturity")
                    .agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("w")))
    banded = per_maturity.join(
        F.broadcast(bands), (per_maturity["as_of"] == bands["as_of"]) & (per_maturity["class"] == bands["class"])
        & (per_maturity["days_to_maturity"] >= bands["lo"]) & (per_maturity["days_to_maturity"] <= bands["hi"])
    ).select(per_maturity["as_of"], per_maturity["class"], bands["day"], bands["factor"], per_maturity["w"])
    with_floor = banded.join(F.broadcast(floors), ["as_of", "class"], "left")
    return (with_floor.groupBy("as_of", "class", "day")
            .agg(F.sum(F.col("w") * F.greatest("factor", "floor")).alias("haircut")))


def repo_ladder(repos: DataFrame) -> DataFrame:
    """Present value per (as_of, class, repo_days), payable ``T + repo_days``; null repo days dropped."""
    return (repos.where(F.col("repo_days").isNotNull())
            .groupBy("as_of", "class", F.col("repo_days").cast("int").alias("repo_days"))
            .agg(F.coalesce(F.sum("pv_principal"), F.lit(0.0)).alias("principal"),
                 F.coalesce(F.sum("pv_interest"), F.lit(0.0)).alias("interest"))
            .withColumn("amount", F.col("principal") + F.col("interest"))
            .withColumn("due_date", F.date_add("as_of", F.col("repo_days"))))


def long_repo_flows(repos: DataFrame, days: int = LONG_REPO_DAYS) -> DataFrame:
    """Repos longer than ``days``, summed per (as_of, class, currency, repo_days), with no haircut."""
    return (repos.where(F.col("repo_days") > days)
            .groupBy("as_of", "class", "currency", F.col("repo_days").cast("int").alias("repo_days"))
            .agg(F.sum(value()).alias("amount"))
            .withColumn("flow_date", F.date_add("as_of", F.col("repo_days"))))


def collateral_positions(positions: DataFrame, as_of) -> DataFrame:
    return positions.where((F.col("as_of") == F.lit(as_of)) & F.col("product").startswith(INVESTMENT_PREFIXES[0])
                           & _ends_with_any(F.col("subproduct"), COLLATERAL_SUFFIXES))


def collateral_flows(positions: DataFrame, as_of) -> DataFrame:
    """Pledged collateral summed per (company, currency, settlement_days), paid at ``T + days``."""
    rows = collateral_positions(positions, as_of)
    z = F.lit(0.0)
    return (rows.groupBy("as_of", "company", "currency", "settlement_days")
            .agg(*[F.sum(F.coalesce(c, z)).alias(c) for c in ["principal", "interest", "pv_principal", "pv_interest"]])
            .withColumn("payment_date", F.date_add("as_of", F.col("settlement_days"))))


def fund_flows(positions: DataFrame, as_of) -> DataFrame:
    """Mutual funds (exact product name, any case): paid on the coupon date, repriced at maturity."""
    rows = positions.where((F.col("as_of") == F.lit(as_of)) & (F.upper(F.col("product")) == FUND_PRODUCT.upper()))
    return rows.select("as_of", "position_id", "currency", "ticker", F.col("coupon_date").alias("payment_date"),
                       F.col("maturity_date").alias("repricing_date"), "principal", "interest", "pv_principal",
                       "pv_interest")


def htm_flows(positions: DataFrame, as_of) -> DataFrame:
    """Held-to-maturity securities paid at maturity, labelled LCHR, BBC or Gob by ticker."""
    p, s = F.col("product"), F.col("subproduct")
    rows = positions.where(
        (F.col("as_of") == F.lit(as_of)) & (F.col("accounting_class") == "HTM") & ~p.isin("Spot", "IRS")
        & ~p.startswith("Venta") & ~s.contains("RT") & ~_ends_with_any(s, HTM_EXCLUDED_SUFFIXES))
    t = F.col("ticker")
    label = F.when(t.startswith("LCH"), F.lit("LCHR")).when(t.startswith("BBC"), F.lit("BBC")).otherwise(F.lit("Gob"))
    return rows.select("as_of", "position_id", label.alias("label"), "currency",
                       F.col("maturity_date").alias("payment_date"), "pv_principal", "pv_interest")


def rt_flows(positions: DataFrame, as_of) -> DataFrame:
    """RT-marked securities (subproduct contains RT in any case, product not Spot), paid at maturity."""
    rows = positions.where((F.col("as_of") == F.lit(as_of)) & (F.col("product") != "Spot")
                           & F.upper(F.col("subproduct")).contains("RT"))
    return rows.select("as_of", "position_id", "currency", F.col("maturity_date").alias("payment_date"),
                       "pv_principal", "pv_interest")


def exchange_rates(prices: DataFrame, as_of) -> DataFrame:
    """``(as_of, currency, rate)``: price_mid of TCRC rows of exactly T, the greatest file_name winning."""
    rows = prices.where((F.col("instrument") == "TCRC") & (F.col("price_date") == F.lit(as_of)))
    return (rows.groupBy(F.col("price_date").alias("as_of"), F.col("ticker").alias("currency"))
            .agg(F.max_by("price_mid", "file_name").alias("rate")))


def value_in_pesos(flows: DataFrame, rates: DataFrame, keep_unpriced: bool) -> DataFrame:
    """Add ``rate`` and ``amount_clp = (pv_principal + pv_interest) * rate``; CLP always has rate 1.

    ``keep_unpriced`` keeps rows without a rate (rate null); otherwise they drop.
    The rate table has a handful of rows per date, so it is broadcast.
    """
    j = flows.join(F.broadcast(rates), ["as_of", "currency"], "left")
    j = j.withColumn("rate", F.when(F.col("currency") == "CLP", F.lit(1.0)).otherwise(F.col("rate")))
    if not keep_unpriced:
        j = j.where(F.col("rate").isNotNull())
    return j.withColumn("amount_clp", value() * F.col("rate"))


def liquidation_limits(params: ModelParameters) -> DataFrame:
    """The sale-limit sheet with its embedded header row promoted and the index column dropped.

    Returns ``(as_of, class, market_amount, share, daily_limit)``.
    """
    cells = params.cells.where(F.col("sheet") == "montos_liquidar").join(params.date_docs, "doc_id")
    first = cells.groupBy("as_of").agg(F.min("row_no").alias("header_row"))
    cells = cells.join(first, "as_of")
    header = cells.where(F.col("row_no") == F.col("header_row")).select(
        "as_of", "col_no", F.col("value_text").alias("name"))
    body = cells.where((F.col("row_no") > F.col("header_row")) & (F.col("col_no") > 0)).join(
        header, ["as_of", "col_no"])
    names = {"Instrumento": "class", "Monto Mercado": "market_amount", "% participacion": "share",
             "Monto a Liquidar": "daily_limit"}
    aggs = []
    for src, dst in names.items():
        col = "value_text" if dst == "class" else "value_num"
        aggs.append(F.max(F.when(F.col("name") == src, F.col(col))).alias(dst))
    return body.groupBy("as_of", "row_no").agg(*aggs).where(F.col("class").isNotNull()).drop("row_no")


# Per-class daily sale recurrence.  Day 0 reports the opening balance; each
# later day applies the haircut loss, the weekday sale plan and repo inflows.
# A balance below 1e-6 in absolute value is treated as 0, a sell-out leaves 0,
# and a repo inflow also re-opens a balance of exactly 0.
_LIQUIDATION_FOLD = """
aggregate(
  days,
  named_struct('b', CAST(opening AS DOUBLE), 'hprev', CAST(0.0 AS DOUBLE),
               'out', CAST(array() AS ARRAY<STRUCT<day: INT, weekday: INT, haircut: DOUBLE, repo_inflow: DOUBLE,
                                                  daily_limit: DOUBLE, sale: DOUBLE, loss: DOUBLE, balance: DOUBLE>>)),
  (acc, d) -> (
    WITH_STATE
  ),
  acc -> acc.out
)
"""


def _let(var: str, fields: dict[str, str], body: str) -> str:
    """``body`` with ``var.<field>`` bound to each expression of ``fields``, each evaluated once.

    SQL lambdas have no local variables; a one-element ``transform`` binds them,
    which keeps the fold's expression linear in size instead of repeating every
    intermediate value wherever it is used.
    """
    struct = ", ".join(f"'{k}', {v}" for k, v in fields.items())
    return f"element_at(transform(array(named_struct({struct})), {var} -> {body}), 1)"


def _fold_expression() -> str:
    b = "acc.b"
    state = ("named_struct('b', s.balance, 'hprev', d.haircut, 'out', concat(acc.out, array(named_struct("
             "'day', d.day, 'weekday', d.weekday, 'haircut', d.haircut, 'repo_inflow', x.inflow, "
             "'daily_limit', d.daily_limit, 'sale', u.sale, 'loss', x.loss, 'balance', s.balance))))")
    snapped = _let("s", {"balance": "CASE WHEN abs(n.next) < 1e-6 THEN 0D ELSE n.next END"}, state)
    nxt = _let("n", {"next": (f"CASE WHEN x.inflow > 0 AND {b} <= 0 THEN x.inflow * exp(-d.haircut) "
                              "WHEN x.inflow > 0 THEN k.kept + x.inflow * exp(-d.haircut) ELSE k.kept END")}, snapped)
    kept = _let("k", {"kept": f"CASE WHEN z.sellout THEN 0D ELSE {b} - u.sale - x.loss END"}, nxt)
    sale = _let("u", {"sale": (f"CASE WHEN y.room >= 0 THEN x.plan WHEN z.sellout THEN greatest(0D, {b} - x.loss) "
                               "ELSE 0D END")}, kept)
    sellout = _let("z", {"sellout": "y.room < 0 AND -y.room < greatest(x.plan, 1D) AND NOT x.weekend"}, sale)
    room = _let("y", {"room": f"{b} - x.plan - x.loss"}, sellout)
    step = _let("x", {
        "weekend": "d.weekday IN (6, 7)",
        "plan": "CASE WHEN d.weekday IN (6, 7) THEN 0D ELSE coalesce(d.daily_limit, 0D) END",
        "loss": f"greatest(0D, {b} * (exp(d.haircut) - exp(acc.hprev)))",
        "inflow": "coalesce(d.repo_inflow, 0D)",
    }, room)
    return _LIQUIDATION_FOLD.replace("WITH_STATE", step)


def liquidate(openings: DataFrame, curve: DataFrame, limits: DataFrame, ladder: DataFrame) -> DataFrame:
    """Daily sale schedule per (as_of, class).

    ``openings``: ``as_of, class, opening``; ``curve``: ``as_of, class, day, haircut``;
    ``limits``: ``as_of, class, daily_limit``; ``ladder``: ``as_of, class, repo_days, amount``.
    Repos on days missing from the curve are not used.  Output: one row per day,
    day 0 holding the opening balance.
    """
    inflows = ladder.select("as_of", "class", F.col("repo_days").alias("day"), F.col("amount").alias("repo_inflow"))
    days = (curve.join(inflows, ["as_of", "class", "day"], "left")
            .join(F.broadcast(limits.select("as_of", "class", "daily_limit")), ["as_of", "class"], "left")
            .withColumn("weekday", iso_weekday(F.col("as_of"), F.col("day"))))
    per_class = days.groupBy("as_of", "class").agg(F.array_sort(F.collect_list(F.struct(
        F.col("day").cast("int").alias("day"), F.col("weekday").cast("int").alias("weekday"),
        F.col("haircut").cast("double").alias("haircut"), F.col("repo_inflow").cast("double").alias("repo_inflow"),
        F.col("daily_limit").cast("double").alias("daily_limit")))).alias("days"))
    folded = per_class.join(openings, ["as_of", "class"]).select(
        "as_of", "class", "opening", F.expr(_fold_expression()).alias("steps"))
    day0 = folded.select("as_of", "class", F.lit(0).alias("day"), F.lit(None).cast("int").alias("weekday"),
                         F.lit(0.0).alias("haircut"), F.lit(0.0).alias("repo_inflow"),
                         F.lit(None).cast("double").alias("daily_limit"), F.col("opening").alias("sale"),
                         F.lit(0.0).alias("loss"), F.col("opening").alias("balance"))
    steps = folded.select("as_of", "class", F.inline("steps"))
    return day0.unionByName(steps).withColumnRenamed("sale", "amount")


def capacity(openings: DataFrame, curve: DataFrame, limits: DataFrame, ladder: DataFrame,
             horizons: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """What each class has sold, lost to haircuts and received from repos by each horizon, and what remains.

    The inputs are those of :func:`liquidate`.  Every day first loses value to the rise
    of the haircut, then sells up to the daily limit on working days, then takes in
    repos that fall due.  Nothing else moves the balance, so the amounts add up.
    """
    inflows = ladder.select("as_of", "class", F.col("repo_days").alias("day"), F.col("amount").alias("repo"))
    grid = openings.select("as_of", "class", F.explode(F.sequence(F.lit(1), F.lit(max(horizons)))).alias("day"))
    zero = F.lit(0.0)
    days = (grid.join(curve, ["as_of", "class", "day"], "left").join(inflows, ["as_of", "class", "day"], "left")
            .join(F.broadcast(limits.select("as_of", "class", "daily_limit")), ["as_of", "class"], "left")
            .withColumn("most", F.when(iso_weekday(F.col("as_of"), F.col("day")) > 5, zero).otherwise(F.coalesce("daily_limit", zero)))
            .groupBy("as_of", "class").agg(F.array_sort(F.collect_list(F.struct(
                "day", F.coalesce("haircut", zero).alias("haircut"), F.coalesce("repo", zero).alias("repo"), "most"))).alias("days")))
    start = F.struct(F.col("opening").alias("balance"), zero.alias("haircut"), zero.alias("sold"), zero.alias("lost"), zero.alias("inflow"))

    def step(s, d):
        loss = F.greatest(zero, s["balance"] * (F.exp(d["haircut"]) - F.exp(s["haircut"])))
        sale = F.least(d["most"], F.greatest(zero, s["balance"] - loss))
        inflow = d["repo"] * F.exp(-d["haircut"])
        return F.struct((s["balance"] - loss - sale + inflow).alias("balance"), d["haircut"].alias("haircut"),
                        (s["sold"] + sale).alias("sold"), (s["lost"] + loss).alias("lost"), (s["inflow"] + inflow).alias("inflow"))

    upto = days.join(openings, ["as_of", "class"]).withColumn("horizon", F.explode(F.array(*map(F.lit, horizons))))
    end = F.aggregate(F.filter("days", lambda d: d["day"] <= F.col("horizon")), start, step)
    return upto.withColumn("end", end).select(
        "as_of", "class", "horizon", "opening", F.col("end.sold").alias("sold"), F.col("end.lost").alias("lost"),
        F.col("end.inflow").alias("repo_inflow"),
        F.when(F.abs("end.balance") < 0.01, zero).otherwise(F.col("end.balance")).alias("remaining"))


def openings(weights: DataFrame) -> DataFrame:
    """Opening balance per (as_of, class): its whole available value."""
    return weights.groupBy("as_of", "class").agg(F.sum("value").alias("opening"))


def collapse_subproducts(flows: DataFrame, suffixes=COLLAPSED_SUFFIXES) -> DataFrame:
    """Reset product and subproduct to the generic investment code for the listed suffixes."""
    hit = _ends_with_any(F.col("subproduct"), suffixes)
    return (flows.withColumn("product", F.when(hit, F.lit(GENERIC_INVESTMENT_CODE)).otherwise(F.col("product")))
            .withColumn("subproduct", F.when(hit, F.lit(GENERIC_INVESTMENT_CODE)).otherwise(F.col("subproduct"))))


def held_by_flow_set(positions: DataFrame, sets: DataFrame, categories: list[str]) -> DataFrame:
    """Positions and their peso value per ledger category, flow set and currency.

    ``positions`` carry ``amount_clp``, 0 without a rate.  ``shared_clp`` is the part that
    another set takes too.  Investments in no set are in set ``none``.
    """
    per_position = sets.groupBy("position_id").agg(F.collect_set("flow_set").alias("sets"))
    is_investment = F.lower("product").startswith("inversion")
    known = positions.join(per_position, "position_id", "left").where(F.col("sets").isNotNull() | is_investment)
    names = F.create_map(*[F.lit(x) for name in categories for x in (name.lower(), name)])
    rows = known.select(
        F.coalesce(F.try_element_at(names, F.lower("product")), F.lit("other")).alias("category"), "currency",
        F.coalesce("amount_clp", F.lit(0.0)).alias("amount"), (F.size("sets") > 1).alias("shared"),
        F.explode(F.coalesce("sets", F.array(F.lit("none")))).alias("flow_set"))
    return rows.groupBy("category", "flow_set", "currency").agg(
        F.count("*").alias("positions"), F.sum("amount").alias("value_clp"),
        F.sum(F.when(F.col("shared"), F.col("amount")).otherwise(0.0)).alias("shared_clp"))


def ledger_balances(postings: DataFrame, categories: list[str]) -> DataFrame:
    """``(category, value_clp)``: the balance of each named category, 0 without postings."""
    every = F.explode(F.array(*map(F.lit, categories))).alias("category")
    names = postings.sparkSession.range(1).select(every)
    sums = postings.groupBy("category").agg(F.sum("amount_clp").alias("value_clp"))
    return names.join(sums, "category", "left").na.fill(0.0, ["value_clp"])


def difference_parts(held: DataFrame, modelled: DataFrame, schedule: DataFrame, shares: DataFrame, rates: DataFrame, books: DataFrame) -> DataFrame:
    """``(flow_set, part, value_clp)`` that add up to the modelled total less the books.

    Each modelled set starts from what its positions hold.  From sales, haircuts and what the
    sale limits leave unsold are taken off; ``inflows`` is the rest: repos that come back.
    For other sets the rest is what they pay beside their positions' value.
    """
    rate = F.when(F.col("currency") == "CLP", 1.0).otherwise(F.coalesce("rate", F.lit(0.0)))
    worth = shares.join(rates, ["as_of", "currency"], "left").groupBy("as_of", "class").agg(F.sum(F.col("share") * rate).alias("rate"))
    per_class = schedule.groupBy("as_of", "class").agg(F.sum("loss").alias("loss"), F.max_by("balance", "day").alias("left"))
    taken = per_class.join(worth, ["as_of", "class"]).select(F.explode(F.array(
        F.struct(F.lit("haircuts").alias("part"), (-F.col("loss") * F.col("rate")).alias("value_clp")),
        F.struct(F.lit("sale limits").alias("part"), (-F.col("left") * F.col("rate")).alias("value_clp")))).alias("p")).select(
        F.lit("liquidation").alias("flow_set"), "p.*")
    start = held.where(~F.col("flow_set").isin("repo", "none")).select(
        F.when(F.col("flow_set") == "available", "liquidation").otherwise(F.col("flow_set")).alias("flow_set"), F.lit("held").alias("part"), "value_clp")
    known = start.unionByName(taken).groupBy("flow_set", "part").agg(F.coalesce(F.sum("value_clp"), F.lit(0.0)).alias("value_clp"))
    rest = known.select("flow_set", (-F.col("value_clp")).alias("value_clp")).unionByName(modelled.select("flow_set", "value_clp")).groupBy("flow_set").agg(
        F.sum("value_clp").alias("value_clp"))
    return known.unionByName(rest.select("flow_set", F.lit("inflows").alias("part"), "value_clp")).unionByName(
        books.select(F.lit("ledger").alias("flow_set"), F.col("category").alias("part"), (-F.col("value_clp")).alias("value_clp")))
