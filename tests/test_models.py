"""Worked examples of the cash-flow models on small made-up inputs."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cashflux.plans import deposits as dep
from cashflux.plans import investments as inv
from cashflux.plans import prepayment as pp
from cashflux.plans.params import ModelParameters
from tests.helpers import dates_frame, param_doc

T = dt.date(2026, 1, 15)  # a Thursday


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _prepay(spark, k, i, smm, phi=1.0):
    n = len(k)
    sched = spark.createDataFrame(
        [(T, "S", p + 1, T + dt.timedelta(days=30 * (p + 1)), float(k[p]), float(i[p])) for p in range(n)],
        "as_of date, segment string, period int, flow_date date, k double, i double")
    rates = spark.createDataFrame([(T, "S", p + 1, float(smm[p])) for p in range(n)],
                                  "as_of date, segment string, period int, smm double")
    scen = spark.createDataFrame([(T, "BASE", phi)], "as_of date, scenario string, phi double")
    return pp.apply_prepayment(sched, rates, scen)


def test_prepayment_closed_form_example(spark):
    applied = _prepay(spark, [100, 100, 100], [10, 8, 5], [0.1, 0.1, 0.1])
    out = pp.prepayment_flows(applied).orderBy("period").collect()
    assert [round(r.principal, 9) for r in out] == [120.0, 99.0, 81.0]
    assert [round(r.interest, 9) for r in out] == [10.0, 7.2, 4.05]


def test_period_without_a_prepayment_rate_fails_by_name(spark):
    sched = spark.createDataFrame([(T, "S", 1, T, 5.0, 1.0), (T, "S", 2, T, 5.0, 1.0)],
                                  "as_of date, segment string, period int, flow_date date, k double, i double")
    rates = spark.createDataFrame([(T, "S", 1, 0.1)], "as_of date, segment string, period int, smm double")
    scen = spark.createDataFrame([(T, "BASE", 1.0)], "as_of date, scenario string, phi double")
    with pytest.raises(Exception, match="no prepayment rate for 2026-01-15, S, 2"):
        pp.prepayment_flows(pp.apply_prepayment(sched, rates, scen)).collect()


def test_prepayment_matches_period_by_period_loop_and_conserves(spark):
    k = [50.0, 0.0, 120.0, 30.0, 75.0, 10.0]
    i = [5.0, -2.0, 3.0, 0.0, 1.5, 0.2]
    smm = [0.02, 0.5, 0.0, 0.9, 0.3, 0.1]
    phi = 1.2
    out = pp.prepayment_flows(_prepay(spark, k, i, smm, phi)).orderBy("period").collect()
    # Brute force: carry the outstanding schedule, prepay a share of what remains each period.
    remaining = list(k)
    expected = []
    surv = 1.0
    for p in range(len(k)):
        s = min(1.0, phi * smm[p])
        due = remaining[p]
        later = sum(remaining[p + 1:])
        expected.append((due + s * later, max(0.0, i[p] * surv)))
        for q in range(p + 1, len(k)):
            remaining[q] *= (1 - s)
        surv *= (1 - s)
    for r, (ep, ei) in zip(out, expected):
        assert _close(r.principal, ep) and _close(r.interest, ei)
    assert _close(sum(r.principal for r in out), sum(k))


def test_prepayment_matrix_diagonal_sums_to_principal(spark):
    applied = _prepay(spark, [100, 100, 100], [10, 8, 5], [0.1, 0.1, 0.1])
    cells = pp.prepayment_matrix(applied).collect()
    assert len(cells) == 6
    diag = sum(c.value for c in cells if c.period_i == c.period_j)
    assert _close(diag, 300.0)
    off = {(c.period_i, c.period_j): c.value for c in cells if c.period_i != c.period_j}
    assert _close(off[(2, 1)], 100 * 1.0 * 0.9) and _close(off[(3, 2)], 100 * 0.9 * 0.9)


def test_decay_first_band_and_contractual_floor(spark):
    base = spark.createDataFrame([(T, "P", 1000.0, 800.0, math.log(2))],
                                 "as_of date, product string, B double, C double, lam double")
    flows = dep.decay_flows(base, horizon=2).orderBy("day").collect()
    assert [round(r.flow, 9) for r in flows] == [600.0, 200.0, 200.0]

    f = spark.createDataFrame([(T, "P", d, v) for d, v in [(1, 10.0), (2, 30.0), (3, 60.0)]],
                              "as_of date, product string, day int, flow double")
    banded = dep.first_band_floor(f).orderBy("day").collect()
    assert [round(r.flow, 9) for r in banded] == [25.0, 25.0, 50.0]

    g = spark.createDataFrame([(T, "P", d, v) for d, v in [(1, 10.0), (2, 10.0), (3, 5.0)]],
                              "as_of date, product string, day int, flow double")
    c = spark.createDataFrame([(T, "P", 1, 80.0)], "as_of date, product string, day int, amount double")
    floored = dep.contractual_floor(g, c).orderBy("day").collect()
    assert [round(r.flow, 9) for r in floored] == [20.0, 10.0, 0.0]


def test_monthly_deposits_regulatory_example(spark):
    docs = param_doc(spark, "ssv", {
        "curvas": (["PERIODO", "CTA_CTE", "CTA_VTA", "AGD", "AGI"], [[0, 1, 1, 1, 1], [1, 0.6, 1, 1, 1], [2, 0, 1, 1, 1]]),
        "core": (["PRODUCTO", "CORE"], [["CTA_CTE", 500.0]]),
    })
    bal = spark.createDataFrame([(1, T, "CTA. CORRIENTE", 600.0), (2, T, "CTA. CORRIENTE", 400.0),
                                 (3, T, "CTA. CORRIENTE", None)],
                                "account_id long, as_of date, subproduct string, principal double")
    dates = dates_frame(spark, T)
    out = dep.deposits_monthly(spark, bal, ModelParameters(docs, "ssv", dates), dates)
    reg = {(r.row_role, r.k): (r.flow_date, round(r.principal, 9)) for r in
           out.where((F.col("view") == "regulatory") & (F.col("product") == "CTA_CTE")).collect()}
    assert reg[("noncore", 0)] == (dt.date(2026, 1, 16), 300.0)
    assert reg[("installment", 1)] == (dt.date(2026, 1, 31), 280.0)
    assert reg[("installment", 2)] == (dt.date(2026, 2, 28), 420.0)
    assert reg[("total_noncore", 0)][1] == 300.0 and reg[("total_core", 0)][1] == 700.0
    mgmt = {(r.row_role, r.k): r.principal for r in
            out.where((F.col("view") == "management") & (F.col("product") == "CTA_CTE")).collect()}
    assert mgmt[("noncore", 0)] == 500.0 and round(mgmt[("installment", 1)], 9) == 200.0
    empty = out.where(F.col("product") == "AGD").where(F.col("row_role") == "noncore").collect()
    assert all(r.principal == 0 for r in empty)


def test_liquidation_weekends_and_sell_out(spark):
    openings = spark.createDataFrame([(T, "C", 250.0)], "as_of date, class string, opening double")
    curve = spark.createDataFrame([(T, "C", d, 0.0) for d in range(1, 6)],
                                  "as_of date, class string, day int, haircut double")
    limits = spark.createDataFrame([(T, "C", 100.0)], "as_of date, class string, daily_limit double")
    ladder = spark.createDataFrame([], "as_of date, class string, repo_days int, amount double")
    out = inv.liquidate(openings, curve, limits, ladder).orderBy("day").collect()
    assert [r.amount for r in out] == [250.0, 100.0, 0.0, 0.0, 100.0, 50.0]
    assert [r.weekday for r in out[1:]] == [5, 6, 7, 1, 2]


def test_liquidation_repo_inflow_and_haircut_loss(spark):
    openings = spark.createDataFrame([(T, "C", 1_000_000.0)], "as_of date, class string, opening double")
    curve = spark.createDataFrame([(T, "C", d, 0.01 * d) for d in range(1, 6)],
                                  "as_of date, class string, day int, haircut double")
    limits = spark.createDataFrame([(T, "C", 50_000.0)], "as_of date, class string, daily_limit double")
    ladder = spark.createDataFrame([(T, "C", 4, 1_000_000.0)], "as_of date, class string, repo_days int, amount double")
    out = inv.liquidate(openings, curve, limits, ladder).orderBy("day").collect()
    assert [r.amount for r in out][1:] == [50_000.0, 0.0, 0.0, 50_000.0, 50_000.0]
    b0 = 1_000_000.0
    loss1 = b0 * (math.exp(0.01) - 1)
    assert _close(out[1].loss, loss1)
    assert _close(out[1].balance, b0 - 50_000 - loss1)


@pytest.mark.parametrize("prev,cur,signed,absolute", [(-100.0, -50.0, -50.0, 50.0), (0.0, 5.0, 100.0, 0.0),
                                                      (0.0, 0.0, 0.0, 0.0), (200.0, 100.0, -50.0, -50.0)])
def test_percentage_bases(spark, prev, cur, signed, absolute):
    from cashflux.plans.controls import absolute_base_pct, signed_pct
    row = spark.range(1).select(signed_pct(F.lit(prev), F.lit(cur)).alias("s"),
                                absolute_base_pct(F.lit(prev), F.lit(cur - prev)).alias("a")).first()
    assert _close(row.s, signed) and _close(row.a, absolute)
