"""Controls: day-over-day drift with graded alerts, calendars, output change and validation.

Drift compares two dates in one pass: rows of both dates are grouped once by
the group keys with conditional sums per side, which needs no join between the
sides and keeps null keys as their own group; the partial aggregate means only
one row per group and task crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashflux.functions.parsing import amount_parse_failed, date_parse_failed, parse_amount, strip_ws

DRIFT_METRICS = ["principal", "interest", "count"]
# Default thresholds in percent: (critical, warning) per metric.
DEFAULT_THRESHOLDS = {"principal": (15.0, 5.0), "interest": (15.0, 5.0), "count": (20.0, 5.0)}
# Principal thresholds (critical, warning) that replace the defaults for these first-key values.
PRINCIPAL_OVERRIDES = {"DAP": (5.0, 2.0), "DAPM": (30.0, 10.0), "BONOS": (5.0, 1.0), "CCT": (10.0, 3.0)}
LEVEL_ORDER = {"CRITICAL": 0, "WARNING": 1, "OK": 2}


class ControlFailure(RuntimeError):
    """A strict control found violations."""


def drift(rows: DataFrame, keys: Sequence[str], previous, current, date_col: str = "as_of") -> DataFrame:
    """Principal, interest and non-null principal count per group on two dates, one row per metric.

    A side with no rows for a group counts 0.  ``pct`` uses the signed base; a zero
    base gives 100 when the value changed, else 0.
    """
    d = F.col(date_col)
    p, c = F.lit(previous), F.lit(current)
    both = rows.where(d.isin(previous, current))
    agg = both.groupBy(*keys).agg(
        F.sum(F.when(d == p, F.col("principal"))).alias("p_principal"),
        F.sum(F.when(d == c, F.col("principal"))).alias("c_principal"),
        F.sum(F.when(d == p, F.col("interest"))).alias("p_interest"),
        F.sum(F.when(d == c, F.col("interest"))).alias("c_interest"),
        F.count_if((d == p) & F.col("principal").isNotNull()).alias("p_count"),
        F.count_if((d == c) & F.col("principal").isNotNull()).alias("c_count"),
    )
    metrics = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"),
                 F.coalesce(F.col(f"p_{m}").cast("double"), F.lit(0.0)).alias("previous"),
                 F.coalesce(F.col(f"c_{m}").cast("double"), F.lit(0.0)).alias("current"))
        for m in DRIFT_METRICS]))
    long = agg.select(*keys, metrics.alias("m")).select(*keys, "m.metric", "m.previous", "m.current")
    return long.withColumn("pct", signed_pct(F.col("previous"), F.col("current")))


def signed_pct(previous: Column, current: Column) -> Column:
    """``(current - previous) / previous * 100``; at a zero base 100 if changed, else 0."""
    return F.when(previous == 0, F.when(current != previous, F.lit(100.0)).otherwise(F.lit(0.0))).otherwise(
        (current - previous) / previous * 100)


def absolute_base_pct(previous: Column, diff: Column) -> Column:
    """``diff / |previous| * 100``, and 0 when previous is 0."""
    return F.when(previous == 0, F.lit(0.0)).otherwise(diff / F.abs(previous) * 100)


def thresholds(spark: SparkSession, overrides: dict | None = PRINCIPAL_OVERRIDES) -> tuple[DataFrame, DataFrame]:
    """Default thresholds per metric and principal overrides per first-key value."""
    defaults = spark.createDataFrame([(m, c, w) for m, (c, w) in DEFAULT_THRESHOLDS.items()],
                                     "metric string, critical double, warning double")
    rows = [(k, "principal", c, w) for k, (c, w) in (overrides or {}).items()]
    over = spark.createDataFrame(rows, "key string, metric string, o_critical double, o_warning double")
    return defaults, over


def grade(drifted: DataFrame, first_key: str | None, overrides: dict | None = PRINCIPAL_OVERRIDES) -> DataFrame:
    """Add ``level``: CRITICAL if ``|pct| >= critical``, else WARNING if ``>= warning``, else OK."""
    spark = drifted.sparkSession
    defaults, over = thresholds(spark, overrides if first_key else None)
    g = drifted.join(F.broadcast(defaults), "metric", "left")
    if first_key:
        o = F.broadcast(over.withColumnRenamed("metric", "_o_metric"))
        g = g.join(o, (g[first_key] == o["key"]) & (g["metric"] == o["_o_metric"]), "left").drop("key", "_o_metric")
        g = g.withColumn("critical", F.coalesce("o_critical", "critical")).withColumn(
            "warning", F.coalesce("o_warning", "warning")).drop("o_critical", "o_warning")
    a = F.abs(F.col("pct"))
    level = F.when(a >= F.col("critical"), F.lit("CRITICAL")).when(a >= F.col("warning"), F.lit("WARNING")).otherwise(
        F.lit("OK"))
    return g.withColumn("level", level).drop("critical", "warning")


def alerts(graded: DataFrame) -> DataFrame:
    """Breached rows only, CRITICAL first, then by larger ``|pct|``."""
    rank = F.when(F.col("level") == "CRITICAL", F.lit(0)).otherwise(F.lit(1))
    return graded.where(F.col("level").isin("CRITICAL", "WARNING")).orderBy(rank, F.abs(F.col("pct")).desc())


def previous_business_days(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """For each ``as_of``, the latest Monday-to-Friday date before it that is not a holiday.

    The candidate window is ``3 H + 3`` days for ``H`` holidays, which is longer
    than any run of weekend days and holidays, so the answer is exact.
    """
    h = holidays.select(F.col("holiday")).where(F.col("holiday").isNotNull()).distinct()
    width = h.agg(F.count(F.lit(1)).alias("n")).select((F.col("n") * 3 + 3).cast("int").alias("w"))
    cand = (dates.select("as_of").distinct().join(F.broadcast(width), how="inner")
            .select("as_of", F.explode(F.sequence(F.date_sub("as_of", F.col("w")), F.date_sub("as_of", 1)))
                    .alias("day")))
    working = cand.where(F.weekday("day") < 5).join(F.broadcast(h), cand["day"] == h["holiday"], "left_anti")
    out = working.groupBy("as_of").agg(F.max("day").alias("prev_day"))
    return dates.select("as_of").distinct().join(out, "as_of", "left")


def output_change(history: DataFrame, previous, current) -> DataFrame:
    """Principal per (currency, product) at ``previous`` and ``current``, with diff and percentage.

    ``previous`` may be None (first stored date), in which case previous values are 0.
    """
    d = F.col("as_of")
    dates = [current] + ([previous] if previous is not None else [])
    rows = history.where(d.isin(*dates))
    prev_sum = F.sum(F.when(d == F.lit(previous), F.col("principal"))) if previous is not None else F.lit(None)
    agg = rows.groupBy("currency", "product").agg(
        F.coalesce(prev_sum.cast("double"), F.lit(0.0)).alias("previous"),
        F.coalesce(F.sum(F.when(d == F.lit(current), F.col("principal"))), F.lit(0.0)).alias("current"))
    agg = agg.withColumn("diff", F.col("current") - F.col("previous"))
    return agg.withColumn("pct", absolute_base_pct(F.col("previous"), F.col("diff")))


def change_rollup(change: DataFrame) -> DataFrame:
    """Detail rows plus subtotals per currency and a grand total; percentages recomputed from sums."""
    r = change.rollup("currency", "product").agg(
        F.sum("previous").alias("previous"), F.sum("current").alias("current"), F.sum("diff").alias("diff"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, F.lit("detail")).when(F.col("_g") == 1, F.lit("currency")).otherwise(
        F.lit("total"))
    return r.select(level.alias("level"), "currency", "product", "previous", "current", "diff",
                    absolute_base_pct(F.col("previous"), F.col("diff")).alias("pct"))


def change_pivot(change: DataFrame, currencies: Sequence[str] = ("CLP", "CLF", "USD")) -> DataFrame:
    """Product by currency grid of the percentage change (null where there is no row)."""
    return change.groupBy("product").pivot("currency", list(currencies)).agg(F.first("pct"))


def cashflow_summary(flows: DataFrame, products: Sequence[str] | None = None,
                     subproducts: Sequence[str] | None = None) -> DataFrame:
    """Principal, rows and first and last payment date per (product, subproduct)."""
    if products:
        flows = flows.where(F.col("product").isin(list(products)))
    if subproducts:
        flows = flows.where(F.col("subproduct").isin(list(subproducts)))
    return flows.groupBy("product", "subproduct").agg(
        F.coalesce(F.sum("principal"), F.lit(0.0)).alias("principal"), F.count(F.lit(1)).alias("rows"),
        F.min("payment_date").alias("first_payment"), F.max("payment_date").alias("last_payment"))


def available_dates(history: DataFrame, before, limit: int | None = None) -> DataFrame:
    """Distinct stored dates before ``before``, newest first, ranked from 1."""
    d = history.where(F.col("as_of") < F.lit(before)).select("as_of").distinct()
    d = d.withColumn("rank", F.row_number().over(Window.orderBy(F.col("as_of").desc())).cast("int"))
    if limit is not None:
        d = d.where(F.col("rank") <= limit)
    return d.orderBy("rank")


def previous_stored_dates(history: DataFrame, by_model: bool = False) -> DataFrame:
    """For each stored date, the greatest smaller stored date (null for the first)."""
    keys = ["model"] if by_model else []
    d = history.select(*keys, "as_of").distinct()
    w = Window.partitionBy(*keys).orderBy("as_of") if keys else Window.orderBy("as_of")
    out = d.withColumn("previous", F.lag("as_of").over(w))
    if not by_model:
        out = out.withColumn("model", F.lit(None).cast("string"))
    return out.select("model", "as_of", "previous")


def unmapped_codes(loans: DataFrame, rule_df: DataFrame) -> DataFrame:
    """Distinct (system, product, subproduct) that no rule maps, with their row counts.

    Rows are counted per combination first, so the anti join against the rules
    runs on distinct combinations only.
    """
    combos = loans.groupBy("system", "product", "subproduct").agg(F.count(F.lit(1)).alias("rows"))
    r = F.broadcast(rule_df.select(F.col("system").alias("_s"), F.col("product").alias("_p"),
                                   F.col("subproduct").alias("_sp")).distinct())
    cond = ((combos["system"] == r["_s"]) & (combos["subproduct"] == r["_sp"])
            & (r["_p"].isNull() | (combos["product"] == r["_p"])))
    return combos.join(r, cond, "left_anti")


def installment_violations(raw: DataFrame, samples: int = 5) -> DataFrame:
    """Rule counts with up to ``samples`` offending raw values each.

    Counts come from one aggregate pass; samples from a bounded ``limit`` per rule.
    """
    counts = raw.agg(
        (F.count_if(amount_parse_failed(F.col("principal"))) + F.count_if(amount_parse_failed(F.col("interest"))))
        .alias("bad_number"),
        F.count_if(date_parse_failed(F.col("due_date"))).alias("bad_date"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(parse_amount(F.col("principal")) > 0).alias("_pos"),
    )
    counts = counts.select(F.explode(F.array(
        F.struct(F.lit("bad_number").alias("rule"), F.col("bad_number").alias("count")),
        F.struct(F.lit("bad_date").alias("rule"), F.col("bad_date").alias("count")),
        F.struct(F.lit("empty_input").alias("rule"), F.when(F.col("_n") == 0, 1).otherwise(0).cast("long")
                 .alias("count")),
        F.struct(F.lit("no_positive_principal").alias("rule"), F.when(F.col("_pos") == 0, 1).otherwise(0)
                 .cast("long").alias("count")),
    )).alias("r")).select("r.rule", F.col("r.count").cast("long").alias("count"))
    bad_p = raw.where(amount_parse_failed(F.col("principal"))).select(F.col("principal").alias("v"))
    bad_i = raw.where(amount_parse_failed(F.col("interest"))).select(F.col("interest").alias("v"))
    bad_n = bad_p.unionByName(bad_i).limit(samples).select(F.lit("bad_number").alias("rule"), "v")
    bad_d = raw.where(date_parse_failed(F.col("due_date"))).select(F.col("due_date").alias("v")).limit(samples) \
        .select(F.lit("bad_date").alias("rule"), "v")
    samp = bad_n.unionByName(bad_d).groupBy("rule").agg(F.collect_list("v").alias("samples"))
    return counts.join(samp, "rule", "left").select(
        "rule", "count", F.coalesce("samples", F.array().cast("array<string>")).alias("samples"))


def raise_if(df: DataFrame, condition: Column, message: str) -> None:
    hits = df.where(condition).limit(5).collect()
    if hits:
        raise ControlFailure(f"{message}: {[r.asDict() for r in hits]}")


def slice_loads(history: DataFrame) -> DataFrame:
    """Rows and distinct load times of every stored (as_of, model)."""
    return history.groupBy("as_of", "model").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("loaded_at").alias("loads"))


def history_completeness(slices: DataFrame, holidays: DataFrame, known: Sequence[str]) -> DataFrame:
    """Every working day and model as MISSING, REPEATED or OK.

    ``slices`` comes from :func:`slice_loads`.  Days run from the first to the last
    stored one; stored days count even if they are no working days.
    """
    span = slices.agg(F.min("as_of").alias("first"), F.max("as_of").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("as_of")).where(F.weekday("as_of") < 5)
    working = calendar.join(F.broadcast(holidays), F.col("as_of") == F.col("holiday"), "left_anti")
    days = working.unionByName(slices.select("as_of")).distinct()
    names = slices.sparkSession.createDataFrame([(m,) for m in known], "model string")
    models = names.unionByName(slices.select("model")).distinct()
    listed = days.join(models.agg(F.collect_list("model").alias("models"))).select("as_of", F.explode("models").alias("model"))
    rows, loads = (F.coalesce(c, F.lit(0)).cast("long") for c in ("rows", "loads"))
    status = F.when(rows == 0, "MISSING").when(loads > 1, "REPEATED").otherwise("OK")
    return listed.join(slices, ["as_of", "model"], "left").select(
        "as_of", "model", rows.alias("rows"), loads.alias("loads"), status.alias("status"))


# First day of each time band after band 0, which holds what is due at once or has no date.
GAP_BANDS = [1, 8, 31, 91, 366]


def time_band(paid: str | Column, as_of: str | Column = "as_of") -> Column:
    """Band 0 for no date or one up to ``as_of``, then 1 to 5 for ever longer terms."""
    days = F.datediff(paid, as_of)
    return sum(F.when(days >= first, 1).otherwise(0) for first in GAP_BANDS)


def liquidity_gap(history: DataFrame) -> DataFrame:
    """Inflows, outflows, gap and running gap per stored date, currency and time band.

    Only the liquidity models' products count; the others serve rate risk.
    """
    band = time_band("payment_date")
    amount = F.coalesce("principal", F.lit(0.0)) + F.coalesce("interest", F.lit(0.0))

    def total(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, amount)), F.lit(0.0))

    sums = history.where(F.col("product").startswith("ML_")).groupBy("as_of", "currency", band.alias("band_no")).agg(
        total("ACT").alias("inflow"), total("PAS").alias("outflow"))
    by_band = sums.groupBy("as_of", "currency").agg(
        F.map_from_entries(F.collect_list(F.struct("band_no", F.struct("inflow", "outflow")))).alias("bands"))
    every = by_band.select("as_of", "currency", "bands", F.explode(F.sequence(F.lit(0), F.lit(len(GAP_BANDS)))).alias("band_no"))
    found = F.try_element_at("bands", F.col("band_no"))
    flows = every.select("as_of", "currency", "band_no", *[F.coalesce(found[c], F.lit(0.0)).alias(c) for c in ("inflow", "outflow")])
    gap = F.col("inflow") - F.col("outflow")
    so_far = Window.partitionBy("as_of", "currency").orderBy("band_no").rowsBetween(Window.unboundedPreceding, 0)
    return flows.select("as_of", "currency", "band_no", F.round("inflow", 2).alias("inflow"), F.round("outflow", 2).alias("outflow"),
                        F.round(gap, 2).alias("gap"), F.round(F.sum(gap).over(so_far), 2).alias("running_gap"))


def band_sums(flows: DataFrame, as_of) -> DataFrame:
    """Principal and interest of ``flows(segment, scenario, flow_date)`` per time band after ``as_of``, nulls 0."""
    amount = F.coalesce("principal", F.lit(0.0)) + F.coalesce("interest", F.lit(0.0))
    return flows.groupBy("segment", "scenario", time_band("flow_date", F.lit(as_of)).alias("band_no")).agg(F.sum(amount).alias("amount"))


def survival_horizon(history: DataFrame, prices: DataFrame) -> DataFrame:
    """How long the bank can pay from each stored date on: when modelled outflows first exceed the inflows until then.

    Amounts of the liquidity models are in pesos at the latest known rate.  Payments
    without a date or before the process date count on that date.  Rows without a rate are
    counted in ``unpriced_rows`` only.  ``lowest`` is the smallest running total.
    """
    flows = history.where(F.col("product").startswith("ML_") & F.col("side").isin("ACT", "PAS")).select(
        "as_of", "currency", "side", "payment_date", "principal", "interest")
    quotes = (prices.where((F.col("instrument") == "TCRC") & F.col("price_mid").isNotNull() & F.col("price_date").isNotNull())
              .groupBy(F.col("ticker").alias("currency"), "price_date").agg(F.max_by("price_mid", "file_name").alias("price")))
    # one row per stored date and currency
    rates = (flows.select("as_of").distinct().join(quotes, F.col("price_date") <= F.col("as_of"))
             .groupBy("as_of", "currency").agg(F.max_by("price", "price_date").alias("rate")))
    priced = flows.join(F.broadcast(rates), ["as_of", "currency"], "left").withColumn(
        "rate", F.when(F.col("currency") == "CLP", F.lit(1.0)).otherwise(F.col("rate")))
    amount = F.coalesce("principal", F.lit(0.0)) + F.coalesce("interest", F.lit(0.0))
    signed = F.when(F.col("side") == "ACT", amount).otherwise(-amount) * F.col("rate")
    paid = F.greatest("as_of", "payment_date")  # greatest skips nulls
    per_day = priced.groupBy("as_of", paid.alias("paid")).agg(
        F.sum(signed).alias("net"), F.count_if(F.col("rate").isNull()).alias("unpriced"))
    so_far = Window.partitionBy("as_of").orderBy("paid").rowsBetween(Window.unboundedPreceding, 0)
    # a day on which nothing has a rate is no payment date
    running = per_day.withColumn("total", F.when(F.col("net").isNotNull(), F.sum("net").over(so_far)))
    return running.groupBy("as_of").agg(
        F.datediff(F.min(F.when(F.col("total") < 0, F.col("paid"))), F.col("as_of")).alias("survival_days"),
        F.min("total").alias("lowest"),
        F.min(F.when(F.col("total").isNotNull(), F.struct("total", "paid")))["paid"].alias("lowest_date"),
        F.sum("unpriced").alias("unpriced_rows"))


CURRENCY_CODES = {"999": "CLP", "998": "CLF", "13": "USD"}


def installment_movements(loans: DataFrame, previous, current) -> DataFrame:
    """How principal went from ``previous`` to ``current`` per system and currency.

    An installment that is gone has matured if it was due by ``current``, else it
    departed.  Installments are reduced to one row each before they are compared.
    """
    was, is_now = (F.col("as_of") == F.lit(d) for d in (previous, current))
    amount = F.coalesce("principal", F.lit(0.0))

    def at(day: Column) -> Column:
        return F.coalesce(F.sum(F.when(day, amount)), F.lit(0.0))

    each = loans.where(was | is_now).groupBy("system", "currency_code", "operation_id", "installment_no").agg(
        at(was).alias("before"), at(is_now).alias("now"), F.max(was).alias("was"), F.max(is_now).alias("is_now"),
        F.max(F.when(was, F.col("due_date"))).alias("due"))
    code = F.col("currency_code")
    names = F.create_map(*[F.lit(x) for pair in CURRENCY_CODES.items() for x in pair])
    due = F.coalesce(F.col("due").between(F.lit(previous), F.lit(current)), F.lit(False))
    gone, new = F.col("was") & ~F.col("is_now"), F.col("is_now") & ~F.col("was")

    def total(value: Column) -> Column:
        return F.round(F.coalesce(F.sum(value), F.lit(0.0)), 2)

    return each.groupBy("system", F.coalesce(F.try_element_at(names, code), code).alias("currency")).agg(
        total(F.col("before")).alias("previous"),
        total(F.when(gone & due, F.col("before"))).alias("matured"),
        total(F.when(gone & ~due, F.col("before"))).alias("departed"),
        total(F.when(new, F.col("now"))).alias("added"),
        F.round(F.max(F.when(new, F.col("now"))), 2).alias("largest_added"),
        total(F.when(F.col("was") & F.col("is_now"), F.col("now") - F.col("before"))).alias("changed"),
        total(F.col("now")).alias("current"))


EMPTY_TEXTS = ["", "nan", "none", "null"]
BILLING_DAYS = [5, 10, 15, 20, 25, 28, 30]
CLASS_CURRENCIES = ["CLP", "CLF", "USD"]


def _offences(rule: str, rows: DataFrame, value: Column, samples: int) -> DataFrame:
    """One row for a rule: how many rows break it, with a few of their values."""
    kept = rows.select(value.cast("string").alias("v"))
    some = kept.limit(samples).agg(F.collect_list("v").alias("samples"))
    return kept.agg(F.count(F.lit(1)).alias("count")).join(some).select(F.lit(rule).alias("rule"), "count", "samples")


def model_input_checks(installments: DataFrame, cards: DataFrame, product_balances: DataFrame, decay: DataFrame,
                       classes: DataFrame, as_of, decayed: Sequence[str], empty_columns: Sequence[str] = ("remarks",),
                       samples: int = 5) -> DataFrame:
    """Counts of what would stop a model, one row per rule.

    ``installments`` and ``cards`` hold the rows of ``as_of``; ``product_balances`` has
    ``product, B`` of the deposit products found, ``decay`` their ``PRODUCTO`` rates and
    ``classes`` the instrument classes.
    """
    spark = installments.sparkSession
    texts = installments.select(F.explode(F.array(*empty_columns)).alias("v")).where(
        F.col("v").isNotNull() & ~F.lower(strip_ws(F.col("v"))).isin(EMPTY_TEXTS))
    found = product_balances.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("product").startswith("DAP")).alias("term"), F.count_if(F.col("B") > 0).alias("positive"))
    flags = found.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), (F.col(c) == 0).cast("long").alias("count"), F.array().cast("array<string>").alias("samples"))
        for rule, c in [("no_deposits", "n"), ("no_term_deposits", "term"), ("no_positive_balance", "positive")]])).alias("r")).select("r.*")
    wanted = spark.createDataFrame([(p,) for p in decayed], "product string")
    undecayed = wanted.join(decay, F.col("product") == F.col("PRODUCTO"), "left_anti")
    day = F.dayofmonth("due_date")
    other_days = [F.dayofmonth(F.date_add(F.lit(as_of), n)) for n in (1, 20)]
    odd_day = cards.where(~day.isin(BILLING_DAYS) & (day != other_days[0]) & (day != other_days[1]))
    blank = F.exists(F.array(*[F.coalesce(F.col(c), F.lit("")) for c in classes.columns]), lambda x: F.trim(x) == "")
    shared = [F.col(c).isNotNull() & (F.count(F.lit(1)).over(Window.partitionBy(c)) > 1) for c in ("CLASE", "SUFIJO")]
    repeated = classes.withColumn("_shared", shared[0] | shared[1]).where("_shared")
    text = F.to_json(F.struct(*classes.columns))
    rules = [
        _offences("must_be_empty", texts, F.col("v"), samples), flags,
        _offences("missing_decay", undecayed, F.col("product"), samples),
        _offences("billing_day", odd_day, F.col("due_date"), samples),
        _offences("bad_class", classes.where(blank | ~F.col("MONEDA").isin(CLASS_CURRENCIES)), text, samples),
        _offences("repeated_class", repeated, text, samples),
    ]
    return reduce(DataFrame.unionByName, rules)
