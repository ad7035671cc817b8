"""What explains a difference or looks ahead, with values worked out by hand on rows made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cashflux.jobs import backtests, common, investments, loans
from cashflux.plans import controls as ctl
from cashflux.plans import investments as inv
from cashflux.plans import prepayment as pp

T = dt.date(2026, 5, 4)
day = lambda n: T + dt.timedelta(days=n)


def test_survival_horizon(spark):
    history = "as_of date, product string, side string, currency string, payment_date date, principal double, interest double, rate double"
    rows = [
        (T, "ML_A", "ACT", "CLP", day(1), 100.0, None, 9.0), (T, "ML_A", "PAS", "USD", day(3), 0.1, 0.02, None), (T, "ML_A", "PAS", "CLP", day(3), 5.0, 0.0, None),
        (T, "ML_A", "ACT", "CLP", day(9), 500.0, 0.0, None), (T, "ML_A", "PAS", "XXX", day(2), 1e9, 0.0, None), (T, "MT_B", "PAS", "CLP", None, 1e9, 0.0, None),
        (day(1), "ML_A", "PAS", "CLP", None, 1.0, 0.0, None), (day(2), "ML_A", "PAS", "XXX", None, 1.0, 0.0, None), (day(3), "ML_A", None, "CLP", None, 1.0, 0.0, None)]
    prices = spark.createDataFrame(
        [("TCRC", "USD", day(-3), 1000.0, "b"), ("TCRC", "USD", day(-3), 1.0, "a"), ("TCRC", "USD", day(-1), None, "c"), ("TCRC", "USD", day(1), 5.0, "d"), ("X", "USD", T, 7.0, "e")],
        "instrument string, ticker string, price_date date, price_mid double, file_name string")
    got = {r.as_of: tuple(r)[1:] for r in ctl.survival_horizon(spark.createDataFrame(rows, history), prices).collect()}
    # 100 until day 3, when 120 dollars-in-pesos and 5 pesos leave
    assert got == {T: (3, pytest.approx(-25.0), day(3), 1), day(1): (0, -1.0, day(1), 0), day(2): (None, None, None, 1)}


def test_early_repayment(spark):
    columns = "model string, segment string, operation_id long, installment_no long, due_date date, principal double"
    before = [("m", "s", 1, 1, day(5), 60.0), ("m", "s", 1, 1, day(5), 20.0), ("m", "s", 1, 2, day(35), 20.0), ("m", "s", 2, None, day(5), 99.0), ("m", "s", 3, 1, T, 99.0),
              ("m", "zero", 4, 1, day(5), None)]
    now = spark.createDataFrame([(1, 1), (1, 1), (9, 2)], "operation_id long, installment_no long")
    got = {r.segment: tuple(r)[2:] for r in pp.early_repayment(spark.createDataFrame(before, columns), now, T, 15).collect()}
    assert got == {"s": (100.0, 20.0, pytest.approx(1 - 0.8**2)), "zero": (0.0, 0.0, None)}


def test_currency_shares_of_a_class(spark):
    book = spark.createDataFrame([(T, "GOB", "CLP", 60.0, None), (T, "GOB", "CLP", 10.0, 5.0), (T, "GOB", "USD", 20.0, 5.0)],
                                 "as_of date, class string, currency string, pv_principal double, pv_interest double")
    assert {r.currency: r.share for r in inv.currency_shares(book).collect()} == {"CLP": 0.75, "USD": 0.25}


def test_positions_by_flow_set_and_category(spark):
    positions = spark.createDataFrame(
        [(1, "Fondos A", "CLP", 10.0), (2, "FONDOS a", "CLP", 5.0), (3, "Inversion X", "USD", None), (4, "Spot", "CLP", 7.0), (5, "inversion y", "CLP", 1.0)],
        "position_id long, product string, currency string, amount_clp double")
    sets = spark.createDataFrame([(1, "funds"), (1, "htm"), (2, "funds"), (3, "rt")], "position_id long, flow_set string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in inv.held_by_flow_set(positions, sets, ["fondos A"]).collect()}
    assert got == {("fondos A", "funds", "CLP"): (2, 15.0, 10.0), ("fondos A", "htm", "CLP"): (1, 10.0, 10.0), ("other", "rt", "USD"): (1, 0.0, 0.0),
                   ("other", "none", "CLP"): (1, 1.0, 0.0)}


def test_parts_add_up_to_the_ledger_difference(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    found = investments.ledger_difference(spark, folder, warehouse=str(tmp_path))
    check = investments.ledger_check(spark, folder).first()
    parts = spark.read.parquet(str(tmp_path / "ledger_difference_parts"))
    assert parts.agg(F.sum("value_clp")).first()[0] == pytest.approx(check.difference, rel=1e-9)
    books = found.where("flow_set = 'ledger'")
    assert books.count() == 3 and books.agg(F.sum("value_clp")).first()[0] == pytest.approx(check.ledger_clp)
    sizes = {(r.flow_set, r.part): r.value_clp for r in parts.collect()}
    assert sizes["liquidation", "haircuts"] <= 0 and all(abs(sizes[s, "inflows"]) < 1 for s in ("collateral", "funds", "htm", "rt"))


def test_contracts_are_read_once_for_all_models_and_versions(spark, small_dir, monkeypatch):
    read = []
    monkeypatch.setattr(loans, "installments_at", lambda *a: read.append(a) or common.installments_at(*a))
    impact = backtests.parameter_impact(spark, small_dir, as_of=T)
    assert len(read) == 1
    flows = loans.prepayment_mortgage(spark, small_dir, as_of=T)  # this runs on the extract itself, with the version of b
    total = lambda df, *columns: sum(df.agg(*[F.sum(c) for c in columns]).first())
    assert total(impact.where("model = 'prepago_hipotecario'"), "amount_b") == pytest.approx(total(flows, "principal", "interest"), abs=1)
