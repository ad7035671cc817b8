"""Parameter audit: manifests of the parameter documents and cell-level differences.

Both comparisons are a single grouped aggregate over the two versions tagged
by side, which replaces a full outer join and keeps one shuffle.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ABS_TOL = 1e-10
REL_TOL = 1e-10
# Pairs of rows that are compared cell by cell at a time.
PAIRS_AT_ONCE = 4_000_000


def manifest(docs: DataFrame) -> DataFrame:
    """One row per document: ``as_of, model, file_name, sha256, size, is_new``.

    ``is_new`` is true when no earlier version of the same model has the same hash.
    """
    m = docs.select(F.col("version_date").alias("as_of"), "model", "file_name",
                    F.sha2(F.col("content"), 256).alias("sha256"),
                    F.octet_length(F.col("content")).cast("long").alias("size"), "content")
    w = Window.partitionBy("model", "sha256")
    first = F.min("as_of").over(w)
    return m.withColumn("is_new", F.col("as_of") == first)


def new_contents(man: DataFrame, store: DataFrame | None) -> DataFrame:
    """Content rows to add to the store: one per (model, sha256) not stored yet."""
    rows = man.where(F.col("is_new")).select("model", "sha256", "content").dropDuplicates(["model", "sha256"])
    if store is not None:
        rows = rows.join(store.select("model", "sha256"), ["model", "sha256"], "left_anti")
    return rows


def manifest_diff(man: DataFrame, a, b) -> DataFrame:
    """Per (model, file_name) in either snapshot: added, removed, changed (hash) or same."""
    d = F.col("as_of")
    two = man.where(d.isin(a, b))
    g = two.groupBy("model", "file_name").agg(
        F.max(F.when(d == F.lit(a), F.col("sha256"))).alias("sha_a"),
        F.max(F.when(d == F.lit(b), F.col("sha256"))).alias("sha_b"))
    status = (F.when(F.col("sha_a").isNull(), F.lit("added")).when(F.col("sha_b").isNull(), F.lit("removed"))
              .when(F.col("sha_a") != F.col("sha_b"), F.lit("changed")).otherwise(F.lit("same")))
    return g.select("model", "file_name", status.alias("status"))


def parameter_diff(cells: DataFrame, a, b) -> DataFrame:
    """Cells that differ between the versions ``a`` and ``b`` of each model.

    Cells are matched on (model, sheet, row_no, col_no).  When both cells are
    numeric or null (not both null), they differ if ``|x - y| > 1e-10 + 1e-10 |y|``
    with nulls as 0; otherwise their texts are compared.
    """
    v = F.col("version_date")
    two = cells.where(v.isin(a, b))
    g = two.groupBy("model", "sheet", "row_no", "col_no").agg(
        F.max(F.when(v == F.lit(a), F.lit(1))).alias("in_a"), F.max(F.when(v == F.lit(b), F.lit(1))).alias("in_b"),
        F.max(F.when(v == F.lit(a), F.col("value_text"))).alias("old_value"),
        F.max(F.when(v == F.lit(b), F.col("value_text"))).alias("new_value"),
        F.max(F.when(v == F.lit(a), F.col("value_num"))).alias("x"),
        F.max(F.when(v == F.lit(b), F.col("value_num"))).alias("y"))
    num_a = F.col("x").isNotNull() | F.col("old_value").isNull()
    num_b = F.col("y").isNotNull() | F.col("new_value").isNull()
    numeric = num_a & num_b & (F.col("x").isNotNull() | F.col("y").isNotNull())
    x, y = F.coalesce("x", F.lit(0.0)), F.coalesce("y", F.lit(0.0))
    changed = F.when(numeric, F.abs(x - y) > F.lit(ABS_TOL) + F.lit(REL_TOL) * F.abs(y)).otherwise(
        ~F.col("old_value").eqNullSafe(F.col("new_value")))
    kind = (F.when(F.col("in_a").isNull(), F.lit("added")).when(F.col("in_b").isNull(), F.lit("removed"))
            .when(changed, F.lit("changed")))
    return g.select("model", "sheet", "row_no", "col_no", kind.alias("kind"), "old_value", "new_value").where(
        F.col("kind").isNotNull())


def row_changes(rows: DataFrame, a, b) -> DataFrame:
    """How often each different row of a sheet stands in the versions ``a`` and ``b``, and how many have no partner."""
    v = F.col("version_date")
    has_row = F.col("row").isNotNull()
    counts = rows.where(v.isin(a, b)).groupBy("model", "sheet", "row").agg(
        F.count_if(has_row & (v == F.lit(a))).alias("rows_a"), F.count_if(has_row & (v == F.lit(b))).alias("rows_b"))
    return counts.select("*", F.greatest(F.col("rows_a") - F.col("rows_b"), F.lit(0)).alias("removed"),
                         F.greatest(F.col("rows_b") - F.col("rows_a"), F.lit(0)).alias("added"))


def _nearest_pairs(a: np.ndarray, b: np.ndarray, groups: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """Pairs of rows of one group, the nearest row numbers first, then the lower one of ``a`` and of ``b``.

    ``a`` and ``b`` are row numbers; each of ``groups`` deals them to groups, -1 for none.
    A pair counts once neither row has a nearer one left, so rows pair off in few rounds.
    """
    free_a, free_b = np.ones(len(a), dtype=bool), np.ones(len(b), dtype=bool)
    found = []
    while True:
        near = []
        for of_a, of_b in groups:
            i, j = np.flatnonzero(free_a & (of_a >= 0)), np.flatnonzero(free_b & (of_b >= 0))
            order = j[np.lexsort((b[j], of_b[j]))]
            width = int(max(a.max(initial=0), b.max(initial=0))) + 1
            places = np.searchsorted(of_b[order] * width + b[order], of_a[i] * width + a[i])
            for side in (places - 1, places):
                inside = (side >= 0) & (side < len(order))
                mine, other = i[inside], order[side[inside]]
                same = of_a[mine] == of_b[other]
                near.append(np.column_stack([mine[same], other[same]]))
        pairs = np.concatenate(near) if near else np.zeros((0, 2), dtype=np.int64)
        if not len(pairs):
            return found
        mine, other = pairs.T
        order = np.lexsort((b[other], a[mine], abs(a[mine] - b[other])))
        pairs = pairs[order]
        first_a = np.zeros(len(pairs), dtype=bool)
        first_b = first_a.copy()
        first_a[np.unique(pairs[:, 0], return_index=True)[1]] = True
        first_b[np.unique(pairs[:, 1], return_index=True)[1]] = True
        chosen = pairs[first_a & first_b]
        free_a[chosen[:, 0]] = free_b[chosen[:, 1]] = False
        found += map(tuple, chosen.tolist())


def edited_rows(a: pd.DataFrame, b: pd.DataFrame) -> list[tuple[int, int]]:
    """Which rows of ``a`` and ``b`` are one edited row, as pairs of index values.

    Columns hold values that are equal as text, null for none.  Rows that share most values in
    the same column pair first, then those with the nearest index.  Rows that share all but a
    few columns are found by the values of those columns; once few rows are left, all of them
    are compared.
    """
    columns = sorted(set(a.columns) & set(b.columns))
    codes = pd.concat([a[columns], b[columns]]).apply(lambda c: pd.factorize(c)[0]).to_numpy(dtype=np.int64).reshape(len(a) + len(b), len(columns))
    x, y, at_a, at_b = codes[: len(a)], codes[len(a) :], a.index.to_numpy(), b.index.to_numpy()
    found: list[tuple[int, int]] = []
    for shared in range(len(columns), 0, -1):
        if len(x) * len(y) <= PAIRS_AT_ONCE:
            alike = sum(((x[:, None, c] == y[None, :, c]) & (x[:, None, c] >= 0)).astype(np.int16) for c in range(len(columns)))
            levels = [(n, alike == n) for n in range(shared, 0, -1)]
            left_a, left_b = np.ones(len(x), dtype=bool), np.ones(len(y), dtype=bool)
            for _, level in levels:
                i, j = np.nonzero(level & left_a[:, None] & left_b)
                for k in np.lexsort((at_b[j], at_a[i], abs(at_a[i] - at_b[j]))):
                    if left_a[i[k]] and left_b[j[k]]:
                        left_a[i[k]] = left_b[j[k]] = False
                        found.append((int(at_a[i[k]]), int(at_b[j[k]])))
            return found
        groups = []
        for some in itertools.combinations(range(len(columns)), shared):
            both = np.concatenate([x[:, some], y[:, some]])
            group = np.where((both >= 0).all(axis=1), np.unique(both, axis=0, return_inverse=True)[1].ravel(), -1)
            groups.append((group[: len(x)], group[len(x) :]))
        pairs = _nearest_pairs(at_a, at_b, groups)
        found += [(int(at_a[i]), int(at_b[j])) for i, j in pairs]
        gone_a, gone_b = [i for i, _ in pairs], [j for _, j in pairs]
        x, at_a = np.delete(x, gone_a, axis=0), np.delete(at_a, gone_a)
        y, at_b = np.delete(y, gone_b, axis=0), np.delete(at_b, gone_b)
    return found


def value_changes(rows: DataFrame, a, b) -> DataFrame:
    """Edited values between the versions ``a`` and ``b`` of each sheet, whatever the order of its rows.

    Equal rows pair off, the first ones first.  A row left of ``a`` and one of ``b`` are one
    edited row if they share a value in the same column (``edited_rows``), and each value that
    differs is ``changed``, or ``retyped`` where text, number and null replace each other.
    Other rows are ``removed`` or ``added`` value by value.  Row numbers run on over the
    documents of a version.  A sheet is matched in one task: its size is that of a workbook.
    """
    keys = ["model", "sheet"]
    new = F.col("version_date") == F.lit(b)
    placed = rows.where(F.col("version_date").isin(a, b) & F.col("row").isNotNull() & F.col("place").isNotNull())
    by_place = Window.partitionBy(*keys, "version_date").orderBy("doc_id", "place")
    numbered = placed.select(*keys, "version_date", new.alias("new"), "row", "cells", (F.row_number().over(by_place) - 1).alias("row_no"))
    equal = Window.partitionBy(*keys, "row")
    pairs = F.least(F.count_if("new").over(equal), F.count_if(~F.col("new")).over(equal))
    turn = F.row_number().over(Window.partitionBy(*keys, "row", "new").orderBy("row_no"))
    cells = (
        numbered.withColumns({"turn": turn, "pairs": pairs}).where("turn > pairs")
        .select(*keys, "new", "row_no", F.explode("cells").alias("cell")).select(*keys, "new", "row_no", "cell.*")
    )

    def match(sheet: pd.DataFrame) -> pd.DataFrame:
        old, now = (
            sheet[sheet["new"] == side].drop_duplicates(["row_no", "name"]).pivot(index="row_no", columns="name", values="same") for side in (False, True))
        matched = pd.DataFrame(edited_rows(old, now), columns=["row_a", "row_b"])
        return matched.assign(model=sheet["model"].iloc[0], sheet=sheet["sheet"].iloc[0])

    matched = cells.select(*keys, "new", "row_no", "name", "same").groupBy(*keys).applyInPandas(match, "row_a int, row_b int, model string, sheet string")
    sides = F.explode(F.array(
        F.struct(F.lit(False).alias("new"), F.col("row_a").alias("row_no")), F.struct(F.lit(True).alias("new"), F.col("row_b").alias("row_no"))))
    partners = matched.select(*keys, "row_a", "row_b", sides.alias("s")).select(*keys, "row_a", "row_b", "s.*")
    known = cells.join(partners, [*keys, "new", "row_no"], "left")
    row_a = F.coalesce("row_a", F.when(~F.col("new"), F.col("row_no")))
    row_b = F.coalesce("row_b", F.when(F.col("new"), F.col("row_no")))
    values = [F.max(F.when(F.col("new") == side, F.col(c))).alias(f"{name}_{c}") for side, name in ((False, "old"), (True, "new")) for c in ("same", "text", "number")]
    both = known.groupBy(*keys, row_a.alias("row_a"), row_b.alias("row_b"), F.col("name").alias("col_name")).agg(*values)
    kinds = [F.when(F.col(f"{s}_text").isNotNull(), "text").when(F.col(f"{s}_number").isNotNull(), "number").otherwise("null") for s in ("old", "new")]
    kind = F.when(F.col("row_b").isNull(), "removed").when(F.col("row_a").isNull(), "added").when(kinds[0] != kinds[1], "retyped").otherwise("changed")
    differs = F.col("row_a").isNull() | F.col("row_b").isNull() | ~F.col("old_same").eqNullSafe(F.col("new_same"))
    return both.where(differs).select(*keys, "row_a", "row_b", "col_name", kind.alias("kind"), "old_text", "old_number", "new_text", "new_number")
