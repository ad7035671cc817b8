"""Loan model jobs: delinquency, prepayment and the installment extract they read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.jobs.common import (
    PROCESS_DATE,
    as_date,
    as_dates,
    installments_at,
    materialize,
    model_parameters,
    process_dates,
    warehouse_dir,
    write_daily_flows,
)
from cashflux.operators.parts import in_parts
from cashflux.plans import prepayment as pp
from cashflux.plans import segments as seg
from cashflux.plans.delinquency import delinquency_detail, delinquency_flows
from cashflux.plans.params import ModelParameters
from cashflux.schemas import modelled_flow_values, to_layout
from cashflux.session import written
from cashflux.sources.extract import CLEAN_INSTALLMENT_COLUMNS, clean_installments, parse_failures, read_installment_files
from cashflux.sources.tables import read_table

# Output labels: product codes per delinquency model and segment.
DELINQUENCY_PREFIX = "ML_C46_MORA_CREDITO_"
COMMERCIAL_PRODUCT = "ML_C46_MORA_CREDITO_COMERCIAL"


def clean_installments_job(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land the installment extract as a typed table partitioned by as_of.

    Also writes, beside it, the count of unparseable values per column.
    """
    wh = warehouse_dir(spark, warehouse, "installments")
    raw = read_table(spark, data_dir, "installments")
    typed = materialize(clean_installments(in_parts(raw, "as_of")), os.path.join(wh, "installments"), ["as_of"])
    typed = typed.select(*CLEAN_INSTALLMENT_COLUMNS)
    parse_failures(raw).write.mode("overwrite").parquet(os.path.join(wh, "installment_parse_failures"))
    return typed


def land_installment_files(spark: SparkSession, folder: str, names: list[str], warehouse: str | None = None) -> DataFrame:
    """Land the named text files of the installment extract as a typed table partitioned by as_of."""
    wh = warehouse_dir(spark, warehouse, "installment_files")
    typed = materialize(read_installment_files(spark, folder, names), os.path.join(wh, "installments"), ["as_of"])
    return typed.select(*CLEAN_INSTALLMENT_COLUMNS)


def contracts_due(spark: SparkSession, data_dir: str, as_of, models: list[str]) -> DataFrame:
    """What the installments of the process dates hold for ``models``, summed per segment and due date.

    Written once, so that several models or parameter versions share one scan of the extract.
    """
    classified = seg.classify_loans(installments_at(spark, data_dir, as_dates(as_of)), seg.rules(spark, *models))
    return written(seg.sum_by_due_date(classified), "contracts-due")


def _classified(spark: SparkSession, data_dir: str, model: str, as_of, due: DataFrame | None) -> DataFrame:
    """The model's installments with their segment: from ``contracts_due`` if given, else from the extract."""
    if due is not None:
        return due.where(F.col("model") == model)
    return seg.classify_loans(installments_at(spark, data_dir, as_dates(as_of)), seg.rules(spark, model))


def _delinquency(spark: SparkSession, data_dir: str, model: str, as_of, dates: DataFrame | None = None,
                 loans: DataFrame | None = None, params: ModelParameters | None = None, due: DataFrame | None = None) -> DataFrame:
    if dates is None:
        dates = process_dates(spark, as_of)
    if loans is None:
        classified = _classified(spark, data_dir, model, as_of, due)
    else:
        classified = seg.classify_loans(loans, seg.rules(spark, model))
    params = params or model_parameters(spark, data_dir, model, dates)
    return delinquency_detail(classified, params, dates, seg.segments_of(model))


def _delinquency_layout(detail: DataFrame, currency: str, product: F.Column, subproduct: F.Column) -> DataFrame:
    flows = delinquency_flows(detail)
    values = modelled_flow_values(
        F.col("flow_date"), as_of=F.col("as_of"), side="ACT", currency=currency,
        settlement_currency=currency, product=product, subproduct=subproduct,
        principal=F.col("principal"), interest=F.col("interest"))
    return to_layout(flows, values)


def _run_delinquency(spark, data_dir, model, as_of, warehouse, currency, product, subproduct, due):
    wh = warehouse_dir(spark, warehouse, model)
    detail = materialize(_delinquency(spark, data_dir, model, as_of, due=due), os.path.join(wh, f"{model}_detail"))
    write_daily_flows(_delinquency_layout(detail, currency, product, subproduct), wh, model)
    return delinquency_flows(detail)


def delinquency_consumer(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE,
                         warehouse: str | None = None, due: DataFrame | None = None) -> DataFrame:
    """Consumer delinquency flows per (segment, day) for 367 days after T, in CLP.

    Renegotiated loans publish under their own code; the other four segments share
    the consumer code but stay separate rows.
    """
    code = F.when(F.col("segment") == "RENEGOCIADO", F.lit(DELINQUENCY_PREFIX + "RENEGOCIADO")).otherwise(
        F.lit(DELINQUENCY_PREFIX + "CONSUMO"))
    return _run_delinquency(spark, data_dir, "mora_consumo", as_of, warehouse, "CLP", code, code, due)


def delinquency_cae(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, warehouse: str | None = None,
                    due: DataFrame | None = None) -> DataFrame:
    """Student-loan book (system CRUGE) delinquency flows in CLF, under the commercial product code."""
    code = F.lit(COMMERCIAL_PRODUCT)
    return _run_delinquency(spark, data_dir, "mora_cae", as_of, warehouse, "CLF", code,
                            F.lit(DELINQUENCY_PREFIX + "CAE"), due)


def delinquency_commercial(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE,
                           warehouse: str | None = None, due: DataFrame | None = None) -> DataFrame:
    """Commercial sellers book delinquency flows in CLP; subproduct suffix _SELLERS."""
    return _run_delinquency(spark, data_dir, "mora_comercial", as_of, warehouse, "CLP",
                            F.lit(COMMERCIAL_PRODUCT), F.lit(COMMERCIAL_PRODUCT + "_SELLERS"), due)


def delinquency_mortgage(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE,
                         warehouse: str | None = None, due: DataFrame | None = None) -> DataFrame:
    """Mortgage book delinquency flows as one segment, in CLF."""
    code = F.lit(DELINQUENCY_PREFIX + "HIPOTECARIO")
    return _run_delinquency(spark, data_dir, "mora_hipotecario", as_of, warehouse, "CLF", code, code, due)


def _backfill(spark: SparkSession, data_dir: str, model: str, currency: str, product: F.Column,
              subproduct: F.Column, warehouse: str | None) -> DataFrame:
    """One delinquency book for every extract date in one job: ``as_of, segment, day, principal, interest``.

    The process date is a column throughout, so all dates share one scan, one
    aggregate and one matrix join; each date picks its own parameter version, and
    dates with the same version share its matrix.
    Each date's slice of the history table is then replaced.
    """
    from cashflux.sources.history import replace_slices

    wh = warehouse_dir(spark, warehouse, f"{model}_backfill")
    loans = installments_at(spark, data_dir)
    dates = loans.select("as_of").distinct()
    detail = materialize(_delinquency(spark, data_dir, model, None, dates=dates, loans=loans),
                         os.path.join(wh, f"{model}_detail"), ["as_of"])
    layout = _delinquency_layout(detail, currency, product, subproduct).withColumn("model", F.lit(model))
    replace_slices(layout, os.path.join(wh, "flow_history"), os.path.join(wh, "flow_history_backup"))
    return delinquency_flows(detail).drop("flow_date")


def delinquency_backfill(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Consumer delinquency for every extract date in one job; each date equals its single-date run."""
    code = F.when(F.col("segment") == "RENEGOCIADO", F.lit(DELINQUENCY_PREFIX + "RENEGOCIADO")).otherwise(
        F.lit(DELINQUENCY_PREFIX + "CONSUMO"))
    return _backfill(spark, data_dir, "mora_consumo", "CLP", code, code, warehouse)


def delinquency_backfill_mortgage(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mortgage delinquency for every extract date in one job; each date equals its single-date run."""
    code = F.lit(DELINQUENCY_PREFIX + "HIPOTECARIO")
    return _backfill(spark, data_dir, "mora_hipotecario", "CLF", code, code, warehouse)


def delinquency_backfill_commercial(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Commercial and student-loan delinquency for every extract date in one job; each date equals its single-date runs."""
    wh = warehouse_dir(spark, warehouse, "commercial_backfill")
    code = F.lit(COMMERCIAL_PRODUCT)
    sellers = _backfill(spark, data_dir, "mora_comercial", "CLP", code, F.lit(COMMERCIAL_PRODUCT + "_SELLERS"), wh)
    students = _backfill(spark, data_dir, "mora_cae", "CLF", code, F.lit(DELINQUENCY_PREFIX + "CAE"), wh)
    return sellers.unionByName(students)


# ---- prepayment ----------------------------------------------------------


CONSUMER_CAP = 90
MORTGAGE_CAP = 366
CARD_CAP = 90
# All mortgage segments read one prepayment curve.
MORTGAGE_CURVES = {s: "HIPOTECARIO" for s in seg.MORTGAGE_SEGMENTS}


def _prepayment_applied(spark, data_dir, model, as_of, snap_day, cap, column_of_segment=None, params=None, due=None):
    dates = process_dates(spark, as_of)
    loans = _classified(spark, data_dir, model, as_of, due)
    params = params or model_parameters(spark, data_dir, model, dates)
    schedule = pp.contractual_schedule(loans, snap_day, cap)
    rates = pp.smm_curve(params, column_of_segment)
    return pp.apply_prepayment(schedule, rates, pp.scenarios(params))


def _prepayment_layout(flows: DataFrame, currency: str, family: str) -> DataFrame:
    product = F.concat(F.lit(f"MT_R13_{family}_"), F.col("scenario"))
    subproduct = F.concat(F.lit("MT_R13_"), F.col("segment"), F.lit("_"), F.col("scenario"))
    values = modelled_flow_values(
        F.col("flow_date"), as_of=F.col("as_of"), side="ACT", currency=currency, settlement_currency=currency,
        product=product, subproduct=subproduct, principal=F.col("principal"), interest=F.col("interest"))
    return to_layout(flows, values)


def _run_prepayment(spark, data_dir, model, as_of, warehouse, snap_day, cap, currency, family,
                    column_of_segment=None, due=None):
    wh = warehouse_dir(spark, warehouse, model)
    applied = _prepayment_applied(spark, data_dir, model, as_of, snap_day, cap, column_of_segment, due=due)
    flows = materialize(pp.prepayment_flows(applied), os.path.join(wh, f"{model}_flows"))
    write_daily_flows(_prepayment_layout(flows, currency, family), wh, model)
    return flows


def prepayment_consumer(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE,
                        warehouse: str | None = None, due: DataFrame | None = None) -> DataFrame:
    """Consumer prepayment under the DOWN, BASE and UP scenarios; 90 periods, day 5, CLP."""
    return _run_prepayment(spark, data_dir, "prepago_consumo", as_of, warehouse, 5, CONSUMER_CAP, "CLP", "CONSUMO", due=due)


def prepayment_mortgage(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE,
                        warehouse: str | None = None, due: DataFrame | None = None) -> DataFrame:
    """Mortgage prepayment: five segments on the one HIPOTECARIO curve; 366 periods, day 10, CLF."""
    return _run_prepayment(spark, data_dir, "prepago_hipotecario", as_of, warehouse, 10, MORTGAGE_CAP, "CLF",
                           "HIPOTECARIO", MORTGAGE_CURVES, due)


def prepayment_matrix(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Audit matrix of consumer prepayment: prepaid principal of period i at rate period j."""
    applied = _prepayment_applied(spark, data_dir, "prepago_consumo", as_of, 5, CONSUMER_CAP)
    return pp.prepayment_matrix(applied).drop("as_of")


def _card_applied(spark, data_dir, as_of, model="prepago_tarjetas"):
    dates = process_dates(spark, as_of)
    balances = read_table(spark, data_dir, "balances").where(F.col("as_of").isin(as_dates(as_of)))
    cards = pp.card_rows(balances)
    schedule = pp.card_schedule(cards)
    params = model_parameters(spark, data_dir, model, dates)
    rates = pp.flat_card_rates(params, schedule)
    applied = pp.apply_prepayment(schedule, rates, pp.scenarios(params),
                                  keys=("as_of", "segment", "billing_day"), rate_keys=("as_of", "segment"))
    return cards, applied


def prepayment_card(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, warehouse: str | None = None,
                    check: bool = True) -> DataFrame:
    """Card prepayment by segment and billing day on actual due dates; company 3, CLP.

    After writing the flows the principal check runs on the stored result and
    its row is written beside the flows.
    """
    wh = warehouse_dir(spark, warehouse, "prepago_tarjetas")
    cards, applied = _card_applied(spark, data_dir, as_of)
    flows = materialize(pp.card_flows(applied), os.path.join(wh, "prepago_tarjetas_flows"))
    product = F.concat(F.lit("MT_R13_TC_CMR_"), F.col("scenario"))
    subproduct = F.concat(F.lit("MT_R13_TC_CMR_"), F.col("segment"), F.lit("_"), F.col("scenario"))
    values = modelled_flow_values(
        F.col("flow_date"), as_of=F.col("as_of"), company=3, side="ACT", currency="CLP",
        settlement_currency="CLP", product=product, subproduct=subproduct,
        principal=F.col("principal"), interest=F.col("interest"), strategy="CMR_BKG")
    write_daily_flows(to_layout(flows, values), wh, "prepago_tarjetas")
    if check:
        principal_check(cards, flows, process_dates(spark, as_of)).write.mode("overwrite").parquet(
            os.path.join(wh, "prepago_tarjetas_check"))
    return flows


def principal_check(cards: DataFrame, flows: DataFrame, dates: DataFrame, scenarios_count: int = 3) -> DataFrame:
    """Input principal against the scenario-average output principal of each process date; passes within 1."""
    z = F.lit(0.0)
    tagged = cards.select("as_of", F.col("principal").alias("inp"), z.alias("out")).unionByName(
        flows.select("as_of", z.alias("inp"), F.col("principal").alias("out")))
    sums = tagged.groupBy("as_of").agg(F.sum("inp").alias("inp"), (F.sum("out") / scenarios_count).alias("out"))
    both = dates.join(sums, "as_of", "left").select(
        "as_of", F.coalesce("inp", z).alias("input_principal"), F.coalesce("out", z).alias("output_principal"))
    diff = F.col("output_principal") - F.col("input_principal")
    return both.select("*", diff.alias("difference"), (F.abs(diff) < 1).alias("passed"))


def card_principal_check(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE) -> DataFrame:
    """Control that the card model returns its input principal (average over scenarios)."""
    cards, applied = _card_applied(spark, data_dir, as_of)
    return principal_check(cards, pp.card_flows(applied), process_dates(spark, as_of))


def prepayment_card_calendar(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, strict: bool = False,
                             warehouse: str | None = None) -> DataFrame:
    """Card prepayment on a 200-month billing calendar, 90 periods, company 1 (variant not scheduled).

    Subproduct names go through a strict name map.  In strict mode an unmapped
    name fails the job; otherwise unmapped rows take the scheduled card model's
    segment rule, and their names are written with row counts beside the flows.
    """
    as_of = as_date(as_of)
    wh = warehouse_dir(spark, warehouse, "prepago_tarjetas_calendario")
    balances = read_table(spark, data_dir, "balances").where(F.col("as_of") == F.lit(as_of))
    rows, unmapped = pp.mapped_card_rows(balances)
    unmapped = materialize(unmapped, os.path.join(wh, "unmapped_card_names"))
    if strict and unmapped.limit(1).count() > 0:
        names = [r["name"] for r in unmapped.limit(20).collect()]
        raise pp.UnmappedCardNames(f"card names outside the map: {names}")
    params = model_parameters(spark, data_dir, "prepago_tarjetas", process_dates(spark, as_of))
    schedule = pp.card_calendar_schedule(rows if strict else pp.with_rule_fallback(rows))
    rates = pp.smm_curve(params)
    applied = pp.apply_prepayment(schedule, rates, pp.scenarios(params),
                                  keys=("as_of", "segment", "billing_day"), rate_keys=("as_of", "segment"))
    flows = materialize(pp.card_flows(applied), os.path.join(wh, "flows"))
    product = F.concat(F.lit("MT_R13_TC_CMR_"), F.col("scenario"))
    subproduct = F.concat(F.lit("MT_R13_TC_CMR_"), F.col("segment"), F.lit("_"), F.col("scenario"))
    values = modelled_flow_values(
        F.col("flow_date"), as_of=F.col("as_of"), company=1, side="ACT", currency="CLP",
        settlement_currency="CLP", product=product, subproduct=subproduct,
        principal=F.col("principal"), interest=F.col("interest"))
    write_daily_flows(to_layout(flows, values), wh, "prepago_tarjetas_calendario")
    return flows
