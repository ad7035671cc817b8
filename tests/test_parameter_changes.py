"""Edited parameter values, on sheets made up for the tests."""

import datetime as dt
import itertools
import random

import pandas as pd
import pytest

from cashflux.plans import parameter_audit as pa
from cashflux.sources.parameters import parameter_cells, sheet_rows
from tests.helpers import param_doc

A, B = dt.date(2026, 1, 31), dt.date(2026, 2, 28)


def changes(spark, old, new, columns=("SEGMENT", "DAY", "RATE")):
    docs = param_doc(spark, "m", {"s": (list(columns), old)}, A, 1).unionByName(param_doc(spark, "m", {"s": (list(columns), new)}, B, 2))
    found = pa.value_changes(sheet_rows(docs), A, B).drop("model", "sheet").collect()
    return sorted((tuple(r) for r in found), key=str)


def test_one_edit_in_a_sorted_anew_sheet_is_one_change(spark):
    old = [["a", 1, 0.5], ["a", 2, 0.6], ["b", 1, 0.7], ["b", 2, 0.8]]
    assert changes(spark, old, old[::-1]) == []
    new = [["b", 2, 0.8], ["a", 2, 0.65], ["b", 1, 0.7], ["a", 1, 0.5]]
    assert changes(spark, old, new) == [(1, 1, "RATE", "changed", None, 0.6, None, 0.65)]


def test_retyped_added_and_removed_values(spark):
    nan = float("nan")
    assert changes(spark, [["a", 1, 0.5]], [["a", "1", nan]]) == [
        (0, 0, "DAY", "retyped", None, 1.0, "1", None), (0, 0, "RATE", "retyped", None, 0.5, None, None)]
    assert changes(spark, [["a", 1, None]], [["b", 2, None]]) == sorted([
        (0, None, "SEGMENT", "removed", "a", None, None, None), (0, None, "DAY", "removed", None, 1.0, None, None), (0, None, "RATE", "removed", None, None, None, None),
        (None, 0, "SEGMENT", "added", None, None, "b", None), (None, 0, "DAY", "added", None, None, None, 2.0), (None, 0, "RATE", "added", None, None, None, None)], key=str)
    assert changes(spark, [], [["a", 1, None]])[0][:2] == (None, 0) and changes(spark, [], []) == []


@pytest.mark.parametrize("at_once", [0, 12, 4_000_000])
def test_rows_pair_by_shared_values_then_distance(monkeypatch, at_once):
    monkeypatch.setattr(pa, "PAIRS_AT_ONCE", at_once)
    rnd = random.Random(at_once)
    for _ in range(60):
        a, b = (pd.DataFrame([[rnd.choice([None, "x", "y", "z"]) for _ in range(3)] for _ in range(rnd.randint(1, 9))], columns=list("pqr"), dtype=object) for _ in range(2))
        alike = lambda i, j: sum(v is not None and v == w for v, w in zip(a.loc[i], b.loc[j], strict=True))
        want, used = set(), set()
        for n, _, i, j in sorted((-alike(i, j), abs(i - j), i, j) for i, j in itertools.product(a.index, b.index)):
            if n and ("a", i) not in used and ("b", j) not in used:
                want.add((i, j))
                used |= {("a", i), ("b", j)}
        assert set(pa.edited_rows(a, b)) == want


def test_text_cells_keep_the_letters_of_a_missing_number(spark):
    doc = param_doc(spark, "m", {"s": (["T", "X"], [["a, NaN, b", float("nan")], ["NaN", 2.5]])})
    cells = {(r.row_no, r.col_no): (r.value_text, r.value_num) for r in parameter_cells(doc).collect()}
    assert cells == {(0, 0): ("a, NaN, b", None), (0, 1): (None, None), (1, 0): ("NaN", None), (1, 1): ("2.5", 2.5)}
