"""Prepayment models: contractual schedules under prepayment scenarios.

With monthly prepayment rate ``s_i = min(1, phi * smm_i)``, survival
``S_i = prod_{l<i} (1 - s_l)`` and remaining principal ``R_i = sum_{m>i} K_m``,
period ``i`` pays principal ``S_i (K_i + s_i R_i)`` and interest
``max(0, S_i I_i)``.  This closed form equals running the prepayment period by
period, and the principal of each key and scenario sums to its contractual
principal.

Schedules are first reduced to one row per (date, segment, period), so the
windows below hold at most the model horizon per partition; scenarios are a
join on the process date with the (three-row) scenario sheet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashflux.functions.dates import billing_day, snap_due_date
from cashflux.operators.windows import fold_tail, remaining, survival
from cashflux.plans.params import ModelParameters, scenarios


def contractual_schedule(loans: DataFrame, snap_day: int, cap: int) -> DataFrame:
    """Per (as_of, segment, period): the snapped date and summed K and I; periods past ``cap`` fold."""
    snapped = (
        loans.where(F.col("due_date").isNotNull())
        .select("as_of", "segment",
                snap_due_date(F.col("due_date"), F.col("as_of"), snap_day).alias("flow_date"),
                F.coalesce("principal", F.lit(0.0)).alias("k"), F.coalesce("interest", F.lit(0.0)).alias("i"))
        .groupBy("as_of", "segment", "flow_date")
        .agg(F.sum("k").alias("k"), F.sum("i").alias("i"))
    )
    return fold_tail(snapped, ["as_of", "segment"], "flow_date", ["k", "i"], cap)


def smm_curve(params: ModelParameters, column_of_segment: dict[str, str] | None = None) -> DataFrame:
    """``(as_of, segment, period, smm)`` from the smm sheet (a PERIODO column, one column per series).

    With ``column_of_segment`` several segments read the same series.
    """
    long = params.long_sheet("smm", "PERIODO", "smm").select(
        "as_of", F.col("key").cast("int").alias("period"), F.col("series"), "smm")
    if column_of_segment:
        spark = params.cells.sparkSession
        mapping = spark.createDataFrame(list(column_of_segment.items()), "segment string, series string")
        return long.join(F.broadcast(mapping), "series").drop("series")
    return long.withColumnRenamed("series", "segment")


def apply_prepayment(schedule: DataFrame, rates: DataFrame, scen: DataFrame,
                     keys: Sequence[str] = ("as_of", "segment"),
                     rate_keys: Sequence[str] = ("as_of", "segment")) -> DataFrame:
    """Add scenario, ``rate`` (s), ``surv`` (S) and ``rem`` (R) to a numbered schedule.

    ``schedule`` has ``keys, period, flow_date, k, i``; ``rates`` has ``keys, period, smm``;
    ``scen`` has ``as_of, scenario, phi``.  A period without a rate fails the query and is named.
    """
    keys = list(keys)
    named = F.concat_ws(", ", *[F.col(c).cast("string") for c in [*rate_keys, "period"]])
    missing = F.raise_error(F.concat(F.lit("no prepayment rate for "), named)).cast("double")
    with_rates = schedule.join(rates, [*rate_keys, "period"], "left").withColumn("smm", F.coalesce("smm", missing))
    s = with_rates.join(F.broadcast(scen), "as_of").withColumn(
        "rate", F.least(F.lit(1.0), F.col("phi") * F.col("smm")))
    part = [*keys, "scenario"]
    return (s.withColumn("surv", survival(part, "period", "rate"))
            .withColumn("rem", remaining(part, "period", "k")))


def prepayment_flows(applied: DataFrame, keys: Sequence[str] = ("as_of", "segment")) -> DataFrame:
    """Principal ``S (K + s R)`` and interest ``max(0, S I)`` per key, scenario and period."""
    return applied.select(
        *keys, "scenario", F.col("period").cast("int").alias("period"), "flow_date",
        (F.col("surv") * (F.col("k") + F.col("rate") * F.col("rem"))).alias("principal"),
        F.greatest(F.lit(0.0), F.col("i") * F.col("surv")).alias("interest"),
    )


def prepayment_matrix(applied: DataFrame, keys: Sequence[str] = ("as_of", "segment")) -> DataFrame:
    """Audit matrix per key and scenario: cell (i, j), j <= i.

    Off the diagonal the cell is ``K_i S_j (1 - s_j)``; the diagonal holds the
    period's total principal flow.  Each row i generates its j = 1..i with a
    sequence and takes rate and survival of j by an equi-join, so no pairs are
    formed by a range join; the size is bounded by the folded horizon squared.
    """
    keys = list(keys)
    part = [*keys, "scenario"]
    rows = applied.select(*part, F.col("period").alias("period_i"), "k",
                          (F.col("surv") * (F.col("k") + F.col("rate") * F.col("rem"))).alias("flow"))
    factors = applied.select(*part, F.col("period").alias("period_j"),
                             (F.col("surv") * (F.lit(1.0) - F.col("rate"))).alias("sj"))
    cells = rows.select(*part, "period_i", "k", "flow",
                        F.explode(F.sequence(F.lit(1), F.col("period_i"))).alias("period_j"))
    joined = cells.join(factors, [*part, "period_j"], "left")
    return joined.select(
        *part, F.col("period_i").cast("int").alias("period_i"), F.col("period_j").cast("int").alias("period_j"),
        F.when(F.col("period_i") == F.col("period_j"), F.col("flow")).otherwise(F.col("k") * F.col("sj"))
        .alias("value"),
    )


def early_repayment(before: DataFrame, now: DataFrame, as_of, days: int) -> DataFrame:
    """``(model, segment, open, gone, observed_smm)``: principal due after ``as_of`` that left the extract before its time.

    ``before`` holds classified installments of an extract ``days`` earlier, ``now`` all of
    ``as_of``.  Installments without a number can't be followed and don't count.  The rate
    is monthly, and null where what is gone is no share of what was open.
    """
    ids = ["operation_id", "installment_no"]
    principal = F.coalesce("principal", F.lit(0.0))
    # repeated rows and the segments of an installment are summed first
    followed = before.where(F.col("installment_no").isNotNull() & (F.col("due_date") > F.lit(as_of))).groupBy("model", "segment", *ids).agg(F.sum(principal).alias("k"))
    left = followed.join(now.select(*ids).distinct().withColumn("stays", F.lit(True)), ids, "left")
    sums = left.groupBy("model", "segment").agg(F.sum("k").alias("open"), F.sum(F.when(F.col("stays").isNull(), F.col("k")).otherwise(0.0)).alias("gone"))
    share = F.try_divide("gone", "open")
    return sums.withColumn("observed_smm", F.when(share.between(0, 1), 1 - F.pow(1 - share, F.lit(30.0 / days))))


# ---- cards ---------------------------------------------------------------

CARD_PRODUCT = "TARJETA DE CREDITO"


def card_rows(balances: DataFrame) -> DataFrame:
    """Card balances with segment SAV / NO_SAV and billing day.

    A subproduct containing MORA (any case) is NO_SAV and stays even past due;
    other rows need ``due_date >= as_of``; prefix SUPER AVANCE is SAV.  Null due
    dates drop.
    """
    sub = F.col("subproduct")
    in_arrears = F.upper(sub).contains("MORA")
    seg = F.when(in_arrears, F.lit("NO_SAV")).when(sub.startswith("SUPER AVANCE"), F.lit("SAV")).otherwise(
        F.lit("NO_SAV"))
    cards = balances.where((F.col("product") == CARD_PRODUCT) & F.col("due_date").isNotNull())
    cards = cards.where(in_arrears | (F.col("due_date") >= F.col("as_of")))
    return cards.select("as_of", seg.alias("segment"), billing_day(F.col("due_date")).alias("billing_day"),
                        "due_date", "principal", "interest")


def card_schedule(cards: DataFrame) -> DataFrame:
    """Per (as_of, segment, billing_day): K and I summed per due date, dates ranked 1, 2, ..."""
    per_date = (cards.groupBy("as_of", "segment", "billing_day", F.col("due_date").alias("flow_date"))
                .agg(F.sum(F.coalesce("principal", F.lit(0.0))).alias("k"),
                     F.sum(F.coalesce("interest", F.lit(0.0))).alias("i")))
    w = Window.partitionBy("as_of", "segment", "billing_day").orderBy("flow_date")
    return per_date.withColumn("period", F.row_number().over(w))


def flat_card_rates(params: ModelParameters, schedule: DataFrame) -> DataFrame:
    """The card SMM per (as_of, segment, period), extending the last curve value to every period."""
    curve = smm_curve(params)
    last = curve.groupBy("as_of", "segment").agg(F.max_by("smm", "period").alias("smm_last"))
    periods = schedule.select("as_of", "segment", "period").distinct()
    return (periods.join(curve, ["as_of", "segment", "period"], "left")
            .join(last, ["as_of", "segment"], "left")
            .select("as_of", "segment", "period", F.coalesce("smm", "smm_last", F.lit(0.0)).alias("smm")))


def card_flows(applied: DataFrame) -> DataFrame:
    """Card flows: total ``S (K + s R) + S I``; interest ``max(0, S I)``; principal ``max(0, total - interest)``."""
    total = F.col("surv") * (F.col("k") + F.col("rate") * F.col("rem")) + F.col("surv") * F.col("i")
    interest = F.greatest(F.lit(0.0), F.col("surv") * F.col("i"))
    return applied.select(
        "as_of", "segment", F.col("billing_day").cast("int").alias("billing_day"), "scenario",
        F.col("period").cast("int").alias("period"), "flow_date",
        F.greatest(F.lit(0.0), total - interest).alias("principal"), interest.alias("interest"))


# ---- cards on a billing calendar (variant kept but not scheduled) ---------

# Strict map of card subproduct names (upper case) to segment.
CARD_NAME_MAP = {
    "AVANCE": "NO_SAV",
    "AVANCE RENEGOCIADO": "NO_SAV",
    "AVANCE RENEGOCIADO-INCUMPLIMIENTO": "NO_SAV",
    "AVANCE RENEGOCIADO-MORA": "NO_SAV",
    "AVANCE-INCUMPLIMIENTO": "NO_SAV",
    "AVANCE-INCUMPLIMIENTO-MORA": "NO_SAV",
    "AVANCE-MORA": "NO_SAV",
    "COMPRA": "NO_SAV",
    "COMPRA RENEGOCIADO": "NO_SAV",
    "COMPRA RENEGOCIADO-INCUMPLIMIENTO": "NO_SAV",
    "COMPRA RENEGOCIADO-INCUMPLIMIENTO-MORA": "NO_SAV",
    "COMPRA RENEGOCIADO-MORA": "NO_SAV",
    "COMPRA-INCUMPLIMIENTO": "NO_SAV",
    "COMPRA-INCUMPLIMIENTO-MORA": "NO_SAV",
    "COMPRA-MORA": "NO_SAV",
    "REVOLVING": "NO_SAV",
    "REVOLVING RENEGOCIADO-INCUMPLIMIENTO": "NO_SAV",
    "REVOLVING RENEGOCIADO-INCUMPLIMIENTO-MORA": "NO_SAV",
    "REVOLVING RENEGOCIADO-MORA": "NO_SAV",
    "REVOLVING-INCUMPLIMIENTO-MORA": "NO_SAV",
    "SUPER AVANCE": "SAV",
    "SUPER AVANCE RENEGOCIADO": "SAV",
    "SUPER AVANCE RENEGOCIADO-MORA": "NO_SAV",
    "SUPER AVANCE-INCUMPLIMIENTO": "SAV",
    "SUPER AVANCE-INCUMPLIMIENTO-MORA": "NO_SAV",
    "SUPER AVANCE MORA": "NO_SAV",
    "SUPER AVANCE-MORA": "NO_SAV",
}
CALENDAR_MONTHS = 200


class UnmappedCardNames(ValueError):
    """Card subproduct names outside the strict name map."""


def mapped_card_rows(balances: DataFrame, name_map: dict[str, str] = CARD_NAME_MAP) -> tuple[DataFrame, DataFrame]:
    """Card rows with a segment from the strict name map, and the unmapped names with row counts.

    Names are trimmed and upper-cased before lookup.  Unmapped rows keep a null segment.
    """
    spark = balances.sparkSession
    mapping = spark.createDataFrame(list(name_map.items()), "name string, segment string")
    cards = balances.where((F.col("product") == CARD_PRODUCT) & F.col("due_date").isNotNull()).withColumn(
        "name", F.upper(F.trim("subproduct")))
    rows = cards.join(F.broadcast(mapping), "name", "left")
    unmapped = rows.where(F.col("segment").isNull()).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    return rows, unmapped


def with_rule_fallback(rows: DataFrame) -> DataFrame:
    """Give unmapped card rows the scheduled model's segment rule (MORA is NO_SAV, SUPER AVANCE prefix is SAV)."""
    sub = F.col("subproduct")
    rule = F.when(F.upper(sub).contains("MORA"), F.lit("NO_SAV")).when(
        sub.startswith("SUPER AVANCE"), F.lit("SAV")).otherwise(F.lit("NO_SAV"))
    return rows.withColumn("segment", F.coalesce(F.col("segment"), rule))


def card_calendar(keys: DataFrame, months: int = CALENDAR_MONTHS) -> DataFrame:
    """Billing dates of each (as_of, segment, billing_day) for ``months`` months after T.

    The day is capped at the month's length, and at 28 in February.
    """
    m = keys.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("m"))
    first = F.trunc(F.add_months("as_of", F.col("m")), "month")
    cap = F.when(F.month(first) == 2, F.lit(28)).otherwise(F.dayofmonth(F.last_day(first)))
    return m.select("as_of", "segment", "billing_day",
                    F.make_date(F.year(first), F.month(first), F.least(F.col("billing_day"), cap)).alias("flow_date"))


def card_calendar_schedule(rows: DataFrame, cap: int = 90) -> DataFrame:
    """Card flows densified onto the billing calendar, folded at ``cap`` periods, trailing zeros trimmed.

    The billing day is the day of month of the due date, with 28 read as 30 for
    SAV rows due in February.  Past-due and off-calendar flows are dropped.
    """
    from cashflux.operators.windows import trim_trailing_zeros

    day = F.dayofmonth("due_date")
    bday = F.when((F.col("segment") == "SAV") & (F.month("due_date") == 2) & (day == 28), F.lit(30)).otherwise(day)
    live = rows.where(F.col("segment").isNotNull() & (F.col("due_date") >= F.col("as_of"))).withColumn(
        "billing_day", bday)
    per_date = (live.groupBy("as_of", "segment", "billing_day", F.col("due_date").alias("flow_date"))
                .agg(F.sum(F.coalesce("principal", F.lit(0.0))).alias("k"),
                     F.sum(F.coalesce("interest", F.lit(0.0))).alias("i")))
    cal = card_calendar(per_date.select("as_of", "segment", "billing_day").distinct())
    dense = cal.join(per_date, ["as_of", "segment", "billing_day", "flow_date"], "left").select(
        "as_of", "segment", "billing_day", "flow_date", F.coalesce("k", F.lit(0.0)).alias("k"),
        F.coalesce("i", F.lit(0.0)).alias("i"))
    folded = fold_tail(dense, ["as_of", "segment", "billing_day"], "flow_date", ["k", "i"], cap)
    folded = folded.withColumn("_amount", F.abs("k") + F.abs("i"))
    return trim_trailing_zeros(folded, ["as_of", "segment", "billing_day"], "period", "_amount").drop("_amount")
