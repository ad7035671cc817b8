"""Price files that bring earlier prices back, applied at once and in parts."""

import datetime as dt

import pytest

from cashflux.sources.prices import STORE_COLUMNS, merge_prices
from cashflux.streaming.prices import PRICE_SCHEMA

DAY = dt.date(2026, 5, 4)


def _files(spark, prices: dict[str, float]):
    rows = [{"file_name": name, "price_date": DAY, "ticker": "USD", "price_mid": price} for name, price in prices.items()]
    full = [tuple(row.get(c) for c in PRICE_SCHEMA.names) for row in rows]
    return spark.createDataFrame(full, PRICE_SCHEMA).select(*STORE_COLUMNS)


@pytest.mark.parametrize("parts", [["abc"], ["a", "bc"], ["ab", "c"], ["a", "b", "c"], ["abc", "abc"]])
def test_every_split_gives_the_last_file_and_three_changes(spark, tmp_path, parts):
    prices = {"a": 1.0, "b": 2.0, "c": 1.0}
    store, audit = str(tmp_path / "store"), str(tmp_path / "audit")
    for part in parts:
        held = merge_prices(_files(spark, {n: prices[n] for n in part}), store, audit).collect()
    assert [(r.file_name, r.price_mid) for r in held] == [("c", 1.0)]
    assert spark.read.parquet(audit).count() == 3
    rebuilt = merge_prices(_files(spark, {"a": 1.0, "b": 2.0}), store, audit, rebuild=True).collect()
    assert [r.file_name for r in rebuilt] == ["b"] and spark.read.parquet(audit).count() == 2
