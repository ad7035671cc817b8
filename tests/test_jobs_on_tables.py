"""Jobs on the landed tables, checked against brute-force pandas versions and model laws."""

import datetime as dt
import json
import os
import re

import numpy as np
import pandas as pd
import pytest

from cashflux.jobs import controls, deposits, investments, loans, parameters, prices
from cashflux.sources import history

T = dt.date(2026, 5, 4)
FOLDERS = ["sf0.001", "odd"]
NUMBER = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _strip(s):
    return s.str.replace(r"^[ \t]+|[ \t]+$", "", regex=True)


def _amount(s):
    t = _strip(s.fillna("")).str.replace(",", ".")
    ok = t.map(lambda x: bool(NUMBER.match(x)))
    return pd.to_numeric(t.where(ok), errors="coerce")


def _clean(data_dir):
    ins = pd.read_parquet(os.path.join(data_dir, "installments.parquet"))
    for c in ["system", "product", "subproduct"]:
        ins[c] = _strip(ins[c])
    ins["k"] = _amount(ins["principal"]).fillna(0.0)
    ins["i"] = _amount(ins["interest"]).fillna(0.0)
    d = _strip(ins["due_date"].fillna(""))
    ok = d.str.match(r"^\d{8}$") & (d != "19000101")
    ins["due"] = pd.to_datetime(d.where(ok), format="%Y%m%d", errors="coerce")
    return ins


def _latest_doc(data_dir, model, as_of):
    docs = pd.read_parquet(os.path.join(data_dir, "param_docs.parquet"))
    doc = docs[(docs.model == model) & (docs.version_date <= as_of)].sort_values("version_date").iloc[-1]
    return json.loads(doc.content)["hojas"]


@pytest.mark.parametrize("backfill,single_run", [(loans.delinquency_backfill, loans.delinquency_consumer),
                                                 (loans.delinquency_backfill_mortgage, loans.delinquency_mortgage)])
def test_backfill_equals_single_date_runs(spark, data_root, backfill, single_run):
    data_dir = os.path.join(data_root, "sf0.001")
    back = backfill(spark, data_dir).toPandas()
    assert len(back.as_of.unique()) > 1
    for as_of in sorted(back.as_of.unique()):
        single = single_run(spark, data_dir, as_of=as_of).toPandas()
        part = back[back.as_of == as_of].sort_values(["segment", "day"]).reset_index(drop=True)
        single = single.sort_values(["segment", "day"]).reset_index(drop=True)
        assert np.allclose(part.principal, single.principal) and np.allclose(part.interest, single.interest)


@pytest.mark.parametrize("folder", FOLDERS)
def test_card_principal_check_arithmetic(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    row = loans.card_principal_check(spark, data_dir).first()
    bal = pd.read_parquet(os.path.join(data_dir, "balances.parquet"))
    cards = bal[(bal.as_of == T) & (bal["product"] == "TARJETA DE CREDITO") & bal.due_date.notna()]
    arrears = cards.subproduct.str.upper().str.contains("MORA")
    kept = cards[arrears | (cards.due_date >= T)]
    assert np.isclose(row.input_principal, kept.principal.fillna(0).sum(), rtol=1e-9)
    flows = loans.prepayment_card(spark, data_dir, check=False).toPandas()
    assert np.isclose(row.output_principal, flows.principal.sum() / 3, rtol=1e-9)
    # Without negative amounts nothing is clamped and the model returns its input principal.
    if (kept.principal.fillna(0) >= 0).all() and (kept.interest.fillna(0) >= 0).all():
        assert row.passed


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_deposits_keep_account_balances(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = deposits.deposits_daily(spark, data_dir).toPandas()
    bal = pd.read_parquet(os.path.join(data_dir, "balances.parquet"))
    bal = bal[bal.as_of == T]
    totals = got.groupby("product").principal.sum()
    for sub, ccy, product in [("CTA. VISTA", "CLP", "CTA_VTA_CLP"), ("CTA. CORRIENTE", "CLP", "CTA_CTE_CLP")]:
        b = bal[(bal.subproduct == sub) & (bal.currency == ccy)]
        expected = b.principal.fillna(0).sum() + b.interest.fillna(0).sum()
        assert np.isclose(totals[product], expected, rtol=1e-9, atol=1e-3)
    assert got.groupby("product").day.count().loc["CTA_CTE_CLP"] == 1096


def test_parameter_cells_round_trip_the_documents(spark, small_dir):
    cells = parameters.parameter_cells(spark, small_dir).toPandas()
    index = {(r.doc_id, r.sheet, r.row_no, r.col_no): r for r in cells.itertuples()}
    docs = pd.read_parquet(os.path.join(small_dir, "param_docs.parquet"))
    total = 0
    for doc in docs.itertuples():
        sheets = json.loads(doc.content)["hojas"]
        for name, s in sheets.items():
            for r, row in enumerate(s["data"]):
                for c, v in enumerate(row):
                    total += 1
                    got = index[(doc.doc_id, name, r, c)]
                    assert got.col_name == s["columns"][c]
                    if isinstance(v, (int, float)) and not isinstance(v, bool) and not (isinstance(v, float) and np.isnan(v)):
                        assert np.isclose(got.value_num, v)
                    elif v is None or (isinstance(v, float) and np.isnan(v)):
                        assert got.value_text is None
                    else:
                        assert got.value_text == str(v)
    assert total == len(cells)


def _brute_merge(prices):
    """Apply batch files one at a time in name order, the way the store is defined."""
    rows = prices[prices.price_date.notna() & (prices.price_date >= dt.date(2000, 1, 1))]
    measures = ["term_1", "term_2", "rate_bid", "rate_mid", "rate_offer", "price_bid", "price_mid", "price_offer"]

    def fp(df):
        return (len(df),) + tuple(round(float(df[m].sum()), 6) for m in measures)

    store = {}
    for name in sorted(rows.file_name.unique()):
        batch = rows[rows.file_name == name]
        for d, part in batch.groupby("price_date"):
            if d not in store or fp(store[d]) != fp(part):
                store[d] = part
    return pd.concat(store.values()) if store else rows.iloc[0:0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_prices_matches_sequential_application(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected = _brute_merge(pd.read_parquet(os.path.join(data_dir, "prices.parquet")))
    got = prices.merge_prices(spark, data_dir).toPandas()
    key = ["price_date", "file_name", "ticker"]
    assert len(got) == len(expected)
    a = got.sort_values(key + ["price_mid"]).reset_index(drop=True)
    b = expected.sort_values(key + ["price_mid"]).reset_index(drop=True)
    assert (a.file_name == b.file_name).all() and (a.ticker == b.ticker).all()


def test_merge_prices_twice_changes_nothing(spark, small_dir, tmp_path):
    from cashflux.sources import prices as px
    from cashflux.sources.tables import read_table

    batch = read_table(spark, small_dir, "prices")
    store, audit = str(tmp_path / "store"), str(tmp_path / "audit")
    first = px.merge_prices(batch, store, audit).toPandas()
    changes = spark.read.parquet(audit).count()
    second = px.merge_prices(batch, store, audit).toPandas()
    cols = ["price_date", "file_name", "ticker", "price_mid"]
    assert first.sort_values(cols).reset_index(drop=True).equals(second.sort_values(cols).reset_index(drop=True))
    assert spark.read.parquet(audit).count() == changes


def test_previous_business_day_skips_weekend_and_holiday(spark, small_dir):
    got = {r.as_of: r.prev_day for r in controls.previous_business_day(spark, small_dir).collect()}
    assert got[T] == dt.date(2026, 4, 30)


@pytest.mark.parametrize("folder", FOLDERS)
def test_liquidation_opens_with_the_whole_class(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    opened = investments.investment_liquidation(spark, data_dir).where("day = 0").toPandas().set_index("class")
    values = investments.position_weights(spark, data_dir).toPandas().groupby("class").value.sum()
    for cls, row in opened.iterrows():
        assert np.isclose(row.balance, values[cls], rtol=1e-9, atol=1e-6)


def test_dollar_collateral_is_valued_at_the_rate_of_the_day(spark, small_dir):
    flows = investments.investments(spark, small_dir).where("flow_set = 'collateral'").toPandas()
    rates = investments.value_in_pesos(spark, small_dir).where("currency = 'USD'").toPandas().rate.dropna().unique()
    dollars = flows[flows.currency == "USD"]
    assert len(dollars) == 0 or set(dollars.rate) == set(rates)
    assert np.allclose(flows.amount_clp, (flows.pv_principal.fillna(0) + flows.pv_interest.fillna(0)) * flows.rate)


def test_publishing_an_empty_date_clears_the_slice(spark, tmp_path):
    flows = spark.createDataFrame([(T, "m", 1.0)], "as_of date, model string, principal double")
    assert history.publish_daily(flows, "m", T, f"{tmp_path}/daily").count() == 1
    assert history.publish_daily(flows, "m", dt.date(2026, 5, 5), f"{tmp_path}/daily").count() == 0
