"""Landing installments by date, on a small table made up for the test."""

import datetime as dt

from cashflux.jobs import common, controls, loans
from cashflux.operators import parts

A, B = dt.date(2026, 1, 30), dt.date(2026, 1, 31)
COLUMNS = ("file_name string, as_of date, system string, product string, subproduct string, purpose string, currency_code string, customer_id long, "
           "operation_id long, installment_no long, principal string, interest string, due_date string, remarks string")


def rows(amounts):
    return [("f", day, "CRC", "1", "2", None, "999", 1, 1, 1, amount, "0", "20260301", None) for day, amount in amounts]


def test_dates_land_once_and_a_changed_source_lands_again(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "installments.parquet")
    read = lambda dates=None: sorted((r.as_of, r.principal) for r in common.installments_at(spark, str(tmp_path), dates).collect())
    spark.createDataFrame(rows([(A, "1,5"), (B, "2"), (None, "9")]), COLUMNS).write.parquet(path)
    parsed = []
    clean = common.clean_installments
    monkeypatch.setattr(common, "clean_installments", lambda raw: parsed.append(raw) or clean(raw))
    assert read([A]) == [(A, 1.5)] and read() == [(A, 1.5), (B, 2.0)] and read([B]) == [(B, 2.0)]
    assert [raw.count() for raw in parsed] == [1, 1, 0]
    assert read([dt.date(2020, 1, 1)]) == []
    spark.createDataFrame(rows([(A, "7")]), COLUMNS).write.mode("append").parquet(path)
    assert read([A]) == [(A, 1.5), (A, 7.0)]


def test_drift_lands_a_large_date_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 10)
    amounts = [(A, str(i)) for i in range(100)] + [(B, "1")]
    spark.createDataFrame(rows(amounts), COLUMNS).coalesce(1).write.parquet(str(tmp_path / "installments.parquet"))
    landed = common.installments_at(spark, str(tmp_path), [A])
    assert len(landed.inputFiles()) > 5 and landed.count() == 100
    drift = {r.metric: (r.previous, r.current) for r in controls.extract_drift(spark, str(tmp_path), B, A).collect()}
    assert drift == {"principal": (4950.0, 1.0), "interest": (0.0, 0.0), "count": (100.0, 1.0)}


def test_the_whole_extract_lands_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 10)
    amounts = [(A, str(i)) for i in range(100)] + [(None, "1")]
    spark.createDataFrame(rows(amounts), COLUMNS).coalesce(1).write.parquet(str(tmp_path / "installments.parquet"))
    landed = loans.clean_installments_job(spark, str(tmp_path), str(tmp_path / "landed"))
    assert len(landed.inputFiles()) > 5
    assert sorted(r.principal for r in landed.where("as_of is not null").collect()) == list(range(100)) and landed.count() == 101
