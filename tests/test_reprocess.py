"""Restating the history after the daily batch, on the smallest tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cashflux.jobs import batch, common, deposits, loans
from cashflux.sources import history as hist

T, BEFORE = dt.date(2026, 5, 4), dt.date(2026, 4, 30)


@pytest.mark.parametrize("job", [
    loans.prepayment_mortgage, loans.prepayment_card, deposits.credit_lines, deposits.deposits_monthly])
def test_dates_that_share_a_job_equal_their_own_runs(spark, small_dir, job):
    rounded = lambda df: df.select(*[F.round(c, 4).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    both = rounded(job(spark, small_dir, as_of=[BEFORE, T]))
    one = rounded(job(spark, small_dir, as_of=BEFORE)).unionByName(rounded(job(spark, small_dir, as_of=T)))
    assert both.count() == one.count() > 0 and both.exceptAll(one).isEmpty()


def test_batch_backfills_and_batch_again_in_one_warehouse(spark, small_dir, tmp_path):
    wh = str(tmp_path)
    run = lambda day: batch.daily_model_run(spark, small_dir, as_of=day, models=["mora_consumo", "mora_cae", "mora_comercial", "mora_hipotecario"], warehouse=wh)
    assert {r.status for r in run(T).collect()} == {"OK"}
    counts = lambda: {(r.model, r.as_of): r.rows for r in hist.history_counts(hist.read_history(spark, f"{wh}/flow_history")).collect()}
    first = counts()
    for backfill in (loans.delinquency_backfill, loans.delinquency_backfill_commercial, loans.delinquency_backfill_mortgage):
        assert backfill(spark, small_dir, warehouse=wh).count() > 0
    after = counts()
    assert first.items() <= after.items() and {d for _, d in after} > {T}
    assert {r.status for r in run(T).collect()} == {"OK"} and counts() == after
    assert hist.read_history(spark, f"{wh}/flow_history").where("loaded_at is null").isEmpty()


def test_reprocessing_replaces_slices_once(spark, small_dir, tmp_path, monkeypatch):
    wh, read = str(tmp_path), []
    monkeypatch.setattr(loans, "installments_at", lambda *a: read.append(a) or common.installments_at(*a))
    report = {(r.model, r.as_of): r for r in batch.reprocess_history(spark, small_dir, wh).collect()}
    assert len(read) == 1  # the loan models share one scan of the extract
    assert {m for m, _ in report} == set(batch.ROUND_1 + batch.ROUND_2) - {"inversiones"}
    stored = spark.read.parquet(f"{small_dir}/flow_history.parquet")
    old = {(r.model, r.as_of): r["count"] for r in stored.groupBy("model", "as_of").count().collect()}
    new = {(r.model, r.as_of): r.rows for r in hist.history_counts(hist.read_history(spark, f"{wh}/flow_history")).collect()}
    assert all(r.old_rows == old.get(k, 0) and r.new_rows == new.get(k, 0) for k, r in report.items())
    assert {k: n for k, n in new.items() if k not in report} == {k: n for k, n in old.items() if k not in report}
    flows = loans.delinquency_cae(spark, small_dir, as_of=BEFORE)
    row = report["mora_cae", BEFORE]
    assert row.written and row.new_rows == flows.count() and abs(row.new_principal - flows.agg(F.sum("principal")).first()[0]) < 0.01
    again = {(r.model, r.as_of): r for r in batch.reprocess_history(spark, small_dir, wh).collect()}
    assert all(r.old_rows == r.new_rows == report[k].new_rows for k, r in again.items())
