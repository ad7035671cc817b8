"""Gap, movement, completeness and capacity reports, and the files and loads around them, on small rows."""

import datetime as dt
import math
import os

import pandas as pd
import pytest

from cashflux.jobs import controls, history, loans, parameters
from cashflux.plans import controls as ctl
from cashflux.plans import investments as inv
from cashflux.plans import parameter_audit as pa
from cashflux.sources.extract import ExtractError, read_installment_files
from cashflux.sources.parameters import sheet_rows
from cashflux.sources.text_files import read_text, write_file_each
from tests.helpers import param_doc

T, P = dt.date(2026, 5, 4), dt.date(2026, 4, 30)


def test_liquidity_gap_runs_over_all_bands(spark):
    rows = [(T, "CLP", "ML_A", "ACT", T + dt.timedelta(7), 10.0, None), (T, "CLP", "ML_A", "PAS", T + dt.timedelta(8), 4.0, 1.0),
            (T, "CLP", "ML_A", "ACT", None, 2.0, 0.0), (T, "CLP", "MT_A", "ACT", T, 99.0, 0.0), (T, None, "ML_B", "X", T, 5.0, 0.0),
            (T, "CLP", "ML_A", "PAS", T + dt.timedelta(366), 1.0, 0.0)]
    flows = spark.createDataFrame(rows, "as_of date, currency string, product string, side string, payment_date date, principal double, interest double")
    got = {(r.currency, r.band_no): (r.inflow, r.outflow, r.gap, r.running_gap) for r in ctl.liquidity_gap(flows).collect()}
    assert len(got) == 12 and got[None, 5] == (0, 0, 0, 0)
    assert [got["CLP", b] for b in range(6)] == [
        (2, 0, 2, 2), (10, 0, 10, 12), (0, 5, -5, 7), (0, 0, 0, 7), (0, 0, 0, 7), (0, 1, -1, 6)]


def test_installment_movements_explain_the_change(spark):
    rows = [(P, "A", "999", 1, 1, 10.0, T), (P, "A", "999", 1, 2, 20.0, None), (P, "A", "999", 2, None, 5.0, None),
            (P, "A", "999", 2, None, 5.0, None), (T, "A", "999", 2, None, 12.0, None), (T, "A", "999", 3, 1, 7.0, T), (T, "A", "999", 3, 2, None, T)]
    loans_ = spark.createDataFrame(rows, "as_of date, system string, currency_code string, operation_id long, installment_no long, principal double, due_date date")
    (r,) = ctl.installment_movements(loans_, P, T).collect()
    assert tuple(r) == ("A", "CLP", 40.0, 10.0, 20.0, 7.0, 7.0, 2.0, 19.0)


def test_history_completeness_knows_working_days_and_repeats(spark):
    friday, monday, tuesday = dt.date(2026, 4, 17), dt.date(2026, 4, 20), dt.date(2026, 4, 21)
    once, again = dt.datetime(2026, 4, 21, 1), dt.datetime(2026, 4, 21, 2)
    flows = spark.createDataFrame([(friday, "a", once), (tuesday, "a", once), (tuesday, "a", again)], "as_of date, model string, loaded_at timestamp")
    holidays = spark.createDataFrame([(monday,)], "holiday date")
    got = {(r.as_of, r.model): (r.rows, r.loads, r.status) for r in ctl.history_completeness(ctl.slice_loads(flows), holidays, ["b"]).collect()}
    assert got == {(friday, "a"): (1, 1, "OK"), (friday, "b"): (0, 0, "MISSING"),
                   (tuesday, "a"): (2, 2, "REPEATED"), (tuesday, "b"): (0, 0, "MISSING")}


def test_capacity_matches_a_plain_loop(spark):
    curve = {d: 0.001 * d for d in range(1, 91)}
    repos, limit, opening = {3: 50.0, 40: 20.0}, 7.0, 100.0
    frames = [spark.createDataFrame([(T, "c", *r) for r in rows], f"as_of date, class string, {columns}") for rows, columns in [
        ([(opening,)], "opening double"), (list(curve.items()), "day int, haircut double"), ([(limit,)], "daily_limit double"),
        (list(repos.items()), "repo_days int, amount double")]]
    got = {r.horizon: r for r in inv.capacity(*frames).collect()}
    balance, before, sold, lost, inflow = opening, 0.0, 0.0, 0.0, 0.0
    for day in range(1, 91):
        loss = max(0.0, balance * (math.exp(curve[day]) - math.exp(before)))
        sale = 0.0 if (T + dt.timedelta(day)).weekday() > 4 else min(limit, max(0.0, balance - loss))
        repo = repos.get(day, 0.0) * math.exp(-curve[day])
        balance, before, sold, lost, inflow = balance - loss - sale + repo, curve[day], sold + sale, lost + loss, inflow + repo
        if day in got:
            r = got[day]
            assert (r.sold, r.lost, r.repo_inflow, r.remaining) == pytest.approx((sold, lost, inflow, balance), abs=0.01)
    assert sorted(got) == [7, 30, 90]


def test_row_changes_ignore_order_and_number_form(spark):
    old = param_doc(spark, "m", {"s": (["A", "B"], [[1, "x"], [2.0, None], ["1", "z"]]), "gone": (["A"], [[1]])}, P, 1)
    new = param_doc(spark, "m", {"s": (["B", "A"], [[None, 2], ["x", 1.0000000001], ["z", 1]]), "empty": (["A"], [])}, T, 2)
    got = {}
    for r in pa.row_changes(sheet_rows(old.union(new)), P, T).collect():
        a, b, gone, came = got.get(r.sheet, (0, 0, 0, 0))
        got[r.sheet] = (a + r.rows_a, b + r.rows_b, gone + r.removed, came + r.added)
    assert got == {"s": (3, 3, 1, 1), "gone": (1, 0, 1, 0), "empty": (0, 0, 0, 0)}


def test_text_files_give_back_every_value(spark, tmp_path):
    # made up to hold every sign that a text file could break on
    texts = ['a;"b"', "two\r\nlines\n", " padded\t", "\\", '\\"', "año, x", None, "nan", "#1", "'"]
    rows = spark.createDataFrame([("one + 50%.csv" if i % 2 else "b", i, t, i / 3) for i, t in enumerate(texts)], "f string, i int, t string, x double")
    for sep in (",", ";"):
        folder = str(tmp_path / f"sep{ord(sep)}")
        assert write_file_each(rows, "f", folder, ["i"], sep) == ["b", "one + 50%.csv"]
        assert {"b", "one + 50%.csv"} <= set(os.listdir(folder))
        back = read_text(spark, folder, "i int, t string, x double", sep).orderBy("i").collect()
        assert [tuple(r) for r in back] == [(i, t, i / 3) for i, t in enumerate(texts)]


def test_installment_files_are_read_by_header(spark, tmp_path):
    columns = ["as_of", "system", "product", "subproduct", "purpose", "currency_code", "customer_id", "operation_id", "installment_no",
               "principal", "interest", "due_date", "remarks"]
    values = ["20260504", " CRC ", "1", "2", " ", "999", "7", "8", "", "1,5", "nan", "20260601", "x"]
    (tmp_path / "a.csv").write_text(";".join(columns) + "\n" + ";".join(values) + "\n")
    (tmp_path / "b.csv").write_text(";".join(columns[::-1]) + "\n" + ";".join(values[::-1]) + "\n")
    got = read_installment_files(spark, str(tmp_path), ["a.csv", "b.csv"]).orderBy("file_name").collect()
    expected = (T, "CRC", "1", "2", None, "999", 7, 8, None, 1.5, None, dt.date(2026, 6, 1), "x")
    assert [tuple(r) for r in got] == [("a.csv", *expected), ("b.csv", *expected)]
    (tmp_path / "c.csv").write_text("as_of;system\n20260504;A\n")
    with pytest.raises(ExtractError, match=r"c\.csv lacks.*principal"):
        read_installment_files(spark, str(tmp_path), ["c.csv"])
    with pytest.raises(ExtractError, match=r"d\.csv is absent"):
        read_installment_files(spark, str(tmp_path), ["d.csv"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exported_day_and_input_checks_on_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    source = spark.read.parquet(os.path.join(data_dir, "flow_history.parquet"))
    day = source.agg({"as_of": "max"}).first()[0]
    blank = {c: None for c, t in source.dtypes if t == "string"}
    expected = source.where(source.as_of == day).replace({"": None}, subset=list(blank))
    got = history.export_history_day(spark, data_dir)
    assert got.schema == source.schema
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    checks = {r.rule: r["count"] for r in controls.model_input_checks(spark, data_dir).collect()}
    ins = pd.read_parquet(os.path.join(data_dir, "installments.parquet"))
    remarks = ins[ins.as_of == T].remarks.dropna().str.strip(" \t").str.lower()
    assert len(checks) == 8 and checks["must_be_empty"] == (~remarks.isin(["", "nan", "none", "null"])).sum()
    cards = pd.read_parquet(os.path.join(data_dir, "balances.parquet"))
    due = pd.to_datetime(cards[(cards.as_of == T) & (cards["product"] == "TARJETA DE CREDITO")].due_date.dropna())
    assert checks["billing_day"] == (~due.dt.day.isin([5, 10, 15, 20, 25, 28, 30, 24])).sum()


def test_commercial_backfill_equals_single_dates(spark, small_dir):
    every = loans.delinquency_backfill_commercial(spark, small_dir)
    for segment, job in [("SELLERS", loans.delinquency_commercial), ("CAE", loans.delinquency_cae)]:
        one = {r.day: (r.principal, r.interest) for r in job(spark, small_dir, as_of=T).collect()}
        got = {r.day: (r.principal, r.interest) for r in every.where((every.as_of == T) & (every.segment == segment)).collect()}
        assert sorted(got) == list(range(1, 368)) == sorted(one)
        assert all(got[d] == pytest.approx(one[d]) for d in one)


def test_changed_rows_are_kept(spark, small_dir, tmp_path):
    counts = parameters.parameter_row_changes(spark, small_dir, warehouse=str(tmp_path)).toPandas()
    kept = spark.read.parquet(str(tmp_path / "parameter_row_changes")).toPandas()
    assert kept.removed.sum() == counts.removed.sum() and kept.added.sum() == counts.added.sum()
    assert (counts.rows_a - counts.removed == counts.rows_b - counts.added).all()
