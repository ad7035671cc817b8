"""Reconciliation of the engine's published flows with the legacy spreadsheet output.

Totals and group sums come from one aggregate over both sides tagged by side,
so a missing side is simply an empty sum and null group keys match each other.
Row pairing numbers duplicate keys by occurrence (sorted by principal, then
interest, nulls first; spread over the cluster even when one key holds a large
share of the rows) and full-joins on key and occurrence with null-safe
equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashflux.functions.parsing import blank_to_null, parse_amount, parse_integer, parse_mixed_date
from cashflux.operators.occurrences import number_occurrences

MEASURES = ["principal", "interest"]
ROW_KEY = ["product", "subproduct", "currency", "due_date", "installment_no"]
TOLERANCE = 0.005
CAPS = {"left_only": 5000, "right_only": 5000, "mismatch": 20000}
LEGACY_TEXT = ["model", "currency", "product", "subproduct"]
LEGACY_INTEGERS = ["company", "operation", "installment_no", "settlement"]
LEGACY_COLUMNS = ["model", "as_of", "company", "operation", "currency", "settlement", "product", "subproduct",
                  "installment_no", "due_date", "principal", "interest"]


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy text rows to the typed layout: trimmed, blanks null, numbers and mixed-format dates coerced."""
    cols = []
    for c in LEGACY_COLUMNS:
        if c in LEGACY_TEXT:
            cols.append(blank_to_null(F.col(c)).alias(c))
        elif c in LEGACY_INTEGERS:
            cols.append(parse_integer(F.col(c)).alias(c))
        elif c in ("as_of", "due_date"):
            cols.append(parse_mixed_date(F.col(c)).alias(c))
        else:
            cols.append(parse_amount(F.col(c)).alias(c))
    return legacy.select(*cols)


def _tagged(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    sel = [*keys, *MEASURES]
    return (left.select(*sel, F.lit("L").alias("_side"))
            .unionByName(right.select(*sel, F.lit("R").alias("_side"))))


def _measure_rows(agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(f"L_{m}"), F.lit(0.0)).alias("left_sum"),
                 F.coalesce(F.col(f"R_{m}"), F.lit(0.0)).alias("right_sum")) for m in MEASURES]))
    out = agg.select(*keys, rows.alias("r")).select(*keys, "r.measure", "r.left_sum", "r.right_sum")
    diff = F.col("left_sum") - F.col("right_sum")
    return out.withColumn("diff", diff).withColumn(
        "pct", F.when(F.col("right_sum") != 0, diff / F.col("right_sum") * 100))


def _side_sums(tagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    aggs = [F.sum(F.when(F.col("_side") == s, F.col(m))).alias(f"{s}_{m}") for s in ("L", "R") for m in MEASURES]
    return tagged.groupBy(*keys).agg(*aggs)


def reconcile_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per measure: both sums (nulls skipped, 0 if none), difference and percentage of the right side."""
    return _measure_rows(_side_sums(_tagged(left, right, []), []), [])


def reconcile_groups(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("product", "currency")) -> DataFrame:
    """The same per group; null keys form their own group and a missing side is 0."""
    keys = list(keys)
    return _measure_rows(_side_sums(_tagged(left, right, keys), keys), keys)


def _blank_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    for k in keys:
        if dict(df.dtypes)[k] == "string":
            df = df.withColumn(k, blank_to_null(F.col(k)))
    return df


def _numbered(df: DataFrame, keys: Sequence[str], part: Sequence[str]) -> DataFrame:
    """Occurrence numbers within each key, without sorting a large key in one task."""
    return number_occurrences(df, [*part, *keys], MEASURES).withColumn("occurrence", F.col("occurrence").cast("int"))


def pair_rows(left: DataFrame, right: DataFrame, keys: Sequence[str] = ROW_KEY,
              part: Sequence[str] = (), tolerance: float = TOLERANCE) -> DataFrame:
    """All rows of both sides paired by key and occurrence, with ``kind``.

    ``kind`` is left_only, right_only, mismatch (some measure differs beyond the
    tolerance, nulls as 0) or match.  ``part`` are extra keys such as the model.
    """
    keys, part = list(keys), list(part)
    l_ = _numbered(_blank_keys(left.select(*part, *keys, *MEASURES), keys), keys, part)
    r_ = _numbered(_blank_keys(right.select(*part, *keys, *MEASURES), keys), keys, part)
    lk = l_.select(*part, *keys, "occurrence", *[F.col(m).alias(f"left_{m}") for m in MEASURES],
                   F.lit(True).alias("_l"))
    rk = r_.select(*[F.col(c).alias(f"_r_{c}") for c in [*part, *keys, "occurrence"]],
                   *[F.col(m).alias(f"right_{m}") for m in MEASURES], F.lit(True).alias("_r"))
    cond = None
    for c in [*part, *keys, "occurrence"]:
        e = lk[c].eqNullSafe(rk[f"_r_{c}"])
        cond = e if cond is None else cond & e
    j = lk.join(rk, cond, "full")
    out_cols = [F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) for c in [*part, *keys, "occurrence"]]
    differs = None
    for m in MEASURES:
        d = F.abs(F.coalesce(F.col(f"left_{m}"), F.lit(0.0)) - F.coalesce(F.col(f"right_{m}"), F.lit(0.0))) > tolerance
        differs = d if differs is None else differs | d
    kind = (F.when(F.col("_r").isNull(), F.lit("left_only")).when(F.col("_l").isNull(), F.lit("right_only"))
            .when(differs, F.lit("mismatch")).otherwise(F.lit("match")))
    return j.select(kind.alias("kind"), *out_cols, "left_principal", "right_principal", "left_interest",
                    "right_interest")


def reconcile_rows(paired: DataFrame, keys: Sequence[str] = ROW_KEY, caps: dict | None = None) -> DataFrame:
    """Unmatched and mismatching rows, the first N of each kind in key and occurrence order.

    Each cap is a top-N taken with a distributed ordered limit.
    """
    caps = caps or CAPS
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("occurrence")]
    parts = [paired.where(F.col("kind") == k).orderBy(*order).limit(n) for k, n in caps.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_counts(df: DataFrame, keys: Sequence[str], part: Sequence[str]) -> DataFrame:
    """Rows whose key occurs more than once, per ``part``."""
    per_key = df.groupBy(*part, *keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy(*part).agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("dups"))


def choose_key(left: DataFrame, right: DataFrame, candidates: Sequence[Sequence[str]]) -> list[str]:
    """The first candidate key whose columns exist on both sides, else all shared non-measure columns."""
    shared = [c for c in left.columns if c in right.columns]
    for cand in candidates:
        if all(c in shared for c in cand):
            return list(cand)
    return [c for c in shared if c not in MEASURES and c not in ("model", "as_of")]


def filter_products(df: DataFrame, include: Sequence[str] | None, exclude: Sequence[str] | None) -> DataFrame:
    if include:
        df = df.where(F.col("product").isin(list(include)))
    if exclude:
        df = df.where(~F.col("product").isin(list(exclude)) | F.col("product").isNull())
    return df


def reconcile_summary(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per model: rows, duplicate-key rows, one-sided rows and mismatches (all before any cap)."""
    part = ["model"]
    paired = pair_rows(left, right, keys, part)
    counts = paired.groupBy("model").agg(
        F.count_if(F.col("kind") == "left_only").alias("left_only"),
        F.count_if(F.col("kind") == "right_only").alias("right_only"),
        F.count_if(F.col("kind") == "mismatch").alias("mismatches"))
    lrows = left.groupBy("model").agg(F.count(F.lit(1)).alias("left_rows"))
    rrows = right.groupBy("model").agg(F.count(F.lit(1)).alias("right_rows"))
    ld = duplicate_counts(_blank_keys(left, keys), keys, part).withColumnRenamed("dups", "left_dups")
    rd = duplicate_counts(_blank_keys(right, keys), keys, part).withColumnRenamed("dups", "right_dups")
    models = left.select("model").unionByName(right.select("model")).distinct()
    out = (models.join(lrows, "model", "left").join(rrows, "model", "left").join(ld, "model", "left")
           .join(rd, "model", "left").join(counts, "model", "left"))
    z = F.lit(0).cast("long")
    return out.select("model", *[F.coalesce(F.col(c).cast("long"), z).alias(c) for c in
                                 ["left_rows", "right_rows", "left_dups", "right_dups", "left_only", "right_only",
                                  "mismatches"]])


def slice_totals(history: DataFrame, legacy: DataFrame, added: DataFrame) -> DataFrame:
    """Rows and principal of every (model, as_of) of ``history``, beside those of the legacy output.

    ``added`` names the slices that came from the legacy output.
    """
    keys = ["model", "as_of"]
    both = (history.select(*keys, "principal", F.lit(True).alias("_own"))
            .unionByName(legacy.select(*keys, "principal", F.lit(False).alias("_own"))))

    def total(side):
        return F.round(F.coalesce(F.sum(F.when(side, F.col("principal"))), F.lit(0.0)), 2)

    own = F.col("_own")
    sums = both.groupBy(*keys).agg(
        F.count_if(own).alias("rows"), total(own).alias("principal"), F.count_if(~own).alias("legacy_rows"),
        total(~own).alias("legacy_principal")).where("rows > 0")
    source = F.when(F.col("_added"), F.lit("legacy")).otherwise(F.lit("history"))
    return sums.join(added.withColumn("_added", F.lit(True)), keys, "left").select(
        *keys, source.alias("source"), "rows", "principal", "legacy_rows", "legacy_principal")
