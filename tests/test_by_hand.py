"""Small operators with values worked out by hand, on rows made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cashflux.functions.dates import billing_day
from cashflux.operators.windows import trim_trailing_zeros
from cashflux.plans import investments as inv
from cashflux.plans import parameter_audit as pa
from cashflux.plans import reconcile as rec
from cashflux.sources import prices as px
from cashflux.sources.parameters import parameter_cells
from tests.helpers import param_doc

T = dt.date(2026, 5, 4)


def test_billing_days(spark):
    days = [dt.date(2026, 2, 28), dt.date(2028, 2, 29), dt.date(2026, 3, 28), dt.date(2026, 3, 31), dt.date(2026, 3, 5)]
    got = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "i int, d date").orderBy("i").select(billing_day(F.col("d")).alias("b")).collect()
    assert [r.b for r in got] == [30, 30, 30, 31, 5]


def test_trailing_zeros_go_and_inner_ones_stay(spark):
    rows = [("a", 1, 0.0), ("a", 2, 5.0), ("a", 3, 0.0), ("a", 4, 1.0), ("a", 5, 0.0), ("b", 1, 0.0)]
    got = trim_trailing_zeros(spark.createDataFrame(rows, "k string, p int, v double"), ["k"], "p", "v")
    assert sorted(tuple(r) for r in got.collect()) == rows[:4]


def test_haircut_curve_weighs_bands_and_floors(spark):
    weights = spark.createDataFrame([(T, "GOB", 10, 0.25), (T, "GOB", 400, 0.5), (T, "GOB", 9_999, 0.25)], "as_of date, class string, days_to_maturity int, weight double")
    bands = spark.createDataFrame([(T, "GOB", 0.0, 90.0, 1, 0.02), (T, "GOB", 91.0, 400.0, 1, 0.10), (T, "GOB", 0.0, 400.0, 2, 0.08)],
                                  "as_of date, class string, lo double, hi double, day int, factor double")
    floors = spark.createDataFrame([(T, "GOB", 0.04)], "as_of date, class string, floor double")
    got = {r.day: r.haircut for r in inv.haircut_curve(weights, bands, floors).collect()}
    # day 1: 0.25 * 0.04 (the floor) + 0.5 * 0.10; day 2: 0.75 * 0.08; the longest paper is in no band
    assert got == {1: pytest.approx(0.06), 2: pytest.approx(0.06)}


def test_parameter_cells_that_differ_by_place(spark):
    old = param_doc(spark, "m", {"s": (["A", "B"], [[1, "x"], [2, None]])}, dt.date(2026, 1, 31), 1)
    new = param_doc(spark, "m", {"s": (["A", "B"], [[1 + 1e-12, "y"], [2, 0.0], [3, "z"]])}, dt.date(2026, 2, 28), 2)
    got = pa.parameter_diff(parameter_cells(old.unionByName(new)), dt.date(2026, 1, 31), dt.date(2026, 2, 28)).collect()
    assert {(r.row_no, r.col_no, r.kind, r.old_value, r.new_value) for r in got} == {(0, 1, "changed", "x", "y"), (2, 0, "added", None, "3"), (2, 1, "added", None, "z")}


def test_reconciliation_scorecard(spark):
    columns = "model string, product string, subproduct string, currency string, due_date date, installment_no long, principal double, interest double"
    row = lambda model, product, amount: (model, product, None, "CLP", T, 1, amount, None)
    left = spark.createDataFrame([row("m", "p", 1.0), row("m", "p", 2.0), row("m", "q", 5.0), row("only", "p", 1.0)], columns)
    right = spark.createDataFrame([row("m", "p", 1.004), row("m", "p", 3.0), row("m", "p", 4.0), row("m", "r", 5.0)], columns)
    got = {r.model: tuple(r)[1:] for r in rec.reconcile_summary(left, right, rec.ROW_KEY).collect()}
    # rows, rows of repeated keys, one-sided rows and mismatches
    assert got == {"m": (3, 4, 2, 3, 1, 2, 1), "only": (1, 0, 0, 0, 1, 0, 0)}


def test_price_fingerprints_do_not_depend_on_order(spark):
    columns = ", ".join(["price_date date", *[f"{m} double" for m in px.MEASURES]])
    rows = [(T, *[0.1 * i + j for j in range(8)]) for i in range(9)] + [(T, *[None] * 8)]
    prints = [px.date_fingerprints(spark.createDataFrame(r, columns), ["price_date"]).first() for r in (rows, rows[::-1], rows[1:])]
    assert prints[0] == prints[1] and prints[0].rows == 10 and float(prints[0].sum_term_1) == pytest.approx(3.6)
    assert prints[2].fingerprint != prints[0].fingerprint
