"""History table writes on small made-up slices."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cashflux.sources import history as hist

D1, D2 = dt.date(2026, 4, 29), dt.date(2026, 4, 30)
SCHEMA = "model string, as_of date, product string, principal double, loaded_at timestamp"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_append_history_is_idempotent_and_fails_on_empty_slice(spark, tmp_path):
    t = dt.datetime(2026, 5, 1, 9, 0)
    path = str(tmp_path / "history")
    hist.seed_history(spark, _rows(spark, [("m", D1, "P", 1.0, t), ("m", D1, "P", 1.0, t)]), path)
    daily = _rows(spark, [("m", D2, "P", 2.0, t), ("m", D2, None, None, t), ("x", D2, "Q", 3.0, t)])
    first = {(r.model, r.as_of): r.rows for r in hist.append_history(daily, path, "m", D2).collect()}
    second = {(r.model, r.as_of): r.rows for r in hist.append_history(daily, path, "m", D2).collect()}
    assert first == second == {("m", D1): 2, ("m", D2): 2}
    with pytest.raises(hist.EmptySliceError):
        hist.append_history(daily, path, "m", dt.date(2026, 5, 4))


def test_replace_history_backs_up_and_dedupes(spark, tmp_path):
    t1, t2 = dt.datetime(2026, 4, 24, 22, 0), dt.datetime(2026, 4, 25, 1, 0)
    path = str(tmp_path / "history")
    rows = [("m", D1, "P", 1.0, t1), ("m", D1, "P", 1.0, t2), ("m", D1, None, 5.0, t1), ("m", D2, "P", 9.0, t1)]
    hist.seed_history(spark, _rows(spark, rows), path)
    out = hist.replace_history(path, spark, "m", D1, str(tmp_path / "backup")).first()
    assert (out.old_rows, out.new_rows) == (3, 2)
    again = hist.replace_history(path, spark, "m", D1, str(tmp_path / "backup")).first()
    assert (again.old_rows, again.new_rows) == (2, 2)
    after = hist.read_history(spark, path)
    assert after.where(F.col("as_of") == D2).count() == 1
    assert after.where(F.col("as_of") == D1).count() == 2
    audit = spark.read.parquet(path + "_audit")
    assert audit.count() == 2


def test_publish_daily_replaces_only_its_model(spark, tmp_path):
    path = str(tmp_path / "daily")
    t = dt.datetime(2026, 5, 1, 9, 0)
    a = _rows(spark, [("a", D2, "P", 1.0, t), ("a", D2, "P", 1.0, t), ("a", D1, "P", 7.0, t)])
    b = _rows(spark, [("b", D2, "Q", 2.0, t)])
    hist.publish_daily(a, "a", D2, path)
    hist.publish_daily(b, "b", D2, path)
    again = hist.publish_daily(a, "a", D2, path)
    assert again.count() == 2
    stamps = {r.loaded_at for r in again.collect()}
    assert len(stamps) == 1 and next(iter(stamps)).second == 0
    assert spark.read.parquet(path).where(F.col("model") == "b").count() == 1
