"""Parameter workbooks, landed as JSON documents, as one long table of cells.

A document is ``{"_meta": {...}, "hojas": {sheet: {"columns": [...], "data": [[...]]}}}``.
Every curve, matrix, scenario list and limit sheet is a view of the cell table, so
models join parameters instead of looping over spreadsheets.  Bare ``NaN``
tokens (not valid JSON) are read as null, and the same letters inside text stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _parsed(content: str) -> Column:
    """The document as a variant.  A bare NaN token becomes a number that is none; text stays as given."""
    return F.from_json(content, "variant", {"allowNonNumericNumbers": "true"})


def _kind(cell: Column) -> Column:
    """``number``, ``null`` (a bare NaN too) or ``text``."""
    number = F.schema_of_variant(cell).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    nothing = F.is_variant_null(cell) | (number & F.isnan(F.try_variant_get(cell, "$", "double")))
    return F.when(F.coalesce(nothing, F.lit(True)), "null").when(number, "number").otherwise("text")


def parameter_cells(docs: DataFrame) -> DataFrame:
    """One row per (document, sheet, data row, column).

    ``row_no`` and ``col_no`` count from 0; ``value_text`` is the text of a string
    cell or the decimal text of a number, null for JSON null and bare NaN;
    ``value_num`` is the numeric value of numeric cells and numeric text.
    The documents are parsed once into a variant and exploded with generators, so
    the work is spread over the partitions of the document table.
    """
    parsed = docs.select(
        "doc_id",
        "model",
        "file_name",
        "version_date",
        _parsed("content").alias("doc"),
    )
    sheets = parsed.select(
        "doc_id", "model", "file_name", "version_date",
        F.explode(F.try_variant_get("doc", "$.hojas", "map<string, variant>")).alias("sheet", "body"),
    ).select(
        "doc_id", "model", "file_name", "version_date", "sheet",
        F.try_variant_get("body", "$.columns", "array<string>").alias("columns"),
        "body",
    )
    rows = sheets.select(
        "doc_id", "model", "file_name", "version_date", "sheet", "columns",
        F.posexplode(F.try_variant_get("body", "$.data", "array<variant>")).alias("row_no", "row"),
    )
    cells = rows.select(
        "doc_id", "model", "file_name", "version_date", "sheet", "row_no", "columns",
        F.posexplode(F.try_variant_get("row", "$", "array<variant>")).alias("col_no", "cell"),
    )
    text = F.when(_kind(F.col("cell")) != "null", F.try_variant_get("cell", "$", "string"))
    kind = F.schema_of_variant("cell")
    num = F.when(~kind.isin("BOOLEAN", "VOID"), F.try_variant_get("cell", "$", "double"))
    return cells.select(
        "doc_id",
        "model",
        "file_name",
        "version_date",
        "sheet",
        F.col("row_no").cast("int").alias("row_no"),
        F.col("col_no").cast("int").alias("col_no"),
        F.try_element_at("columns", (F.col("col_no") + 1).cast("int")).alias("col_name"),
        text.alias("value_text"),
        F.when(F.isnan(num), F.lit(None)).otherwise(num).alias("value_num"),
    )


def latest_documents(docs: DataFrame, model: str, as_of_dates: DataFrame) -> DataFrame:
    """For each process date, the document of ``model`` with the latest version_date <= that date.

    ``as_of_dates`` has one column ``as_of``.  The result has ``as_of`` and ``doc_id``.
    Both sides are small (one row per date and per document version), so the
    range condition runs as a broadcast nested-loop over version rows.
    """
    versions = docs.where(F.col("model") == model).select("doc_id", "version_date")
    joined = as_of_dates.join(F.broadcast(versions), F.col("version_date") <= F.col("as_of"))
    return joined.groupBy("as_of").agg(F.max_by("doc_id", F.struct("version_date", "doc_id")).alias("doc_id"))


def latest_document_id(docs: DataFrame, model: str, as_of) -> DataFrame:
    """The single document of ``model`` with the latest version_date <= ``as_of``; column ``doc_id``."""
    versions = docs.where((F.col("model") == model) & (F.col("version_date") <= F.lit(as_of)))
    return versions.agg(F.max_by("doc_id", F.struct("version_date", "doc_id")).alias("doc_id"))


def sheet_table(cells: DataFrame, sheet: str, columns: Sequence[str], numeric: Sequence[str] = (),
                keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Pivot the cells of one sheet back to a row table with the named columns.

    Columns in ``numeric`` come from ``value_num``; the others from ``value_text``.
    The pivot has a fixed column list, so Spark needs no extra pass to find values.
    """
    sel = cells.where(F.col("sheet") == sheet)
    aggs = []
    for name in columns:
        src = "value_num" if name in numeric else "value_text"
        aggs.append(F.max(F.when(F.col("col_name") == name, F.col(src))).alias(name))
    return sel.groupBy(*keys, "row_no").agg(*aggs)


def cells_of(cells: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Cells of the chosen documents (a semi join on doc_id)."""
    return cells.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")


def num(c: str) -> Column:
    return F.col(c).cast("double")


def sheet_rows(docs: DataFrame) -> DataFrame:
    """``(model, version_date, doc_id, sheet, place, row, cells)`` per data row, whose ``place`` counts from 0.

    ``row`` is the sorted text of its named values: equal rows have equal text, whatever the
    order of columns.  Numbers are rounded to 6 decimals there and differ from text.
    ``cells`` has each value's ``name``, that text as ``same`` (null for null), and the value
    itself as ``text`` or ``number``.  A sheet without data has one null row.
    """
    sheets = docs.select(
        "model", "version_date", "doc_id", F.explode(F.try_variant_get(_parsed("content"), "$.hojas", "map<string, variant>")).alias("sheet", "body"))
    # the sheet is taken apart first, so that its rows don't each carry the whole of it
    keys = ["model", "version_date", "doc_id", "sheet"]
    parts = sheets.select(
        *keys, F.try_variant_get("body", "$.columns", "array<string>").alias("columns"),
        F.try_variant_get("body", "$.data", "array<array<variant>>").alias("data"))
    rows = parts.select(*keys, "columns", F.posexplode_outer("data").alias("place", "values"))

    def cell(name: Column, value: Column) -> Column:
        kind = _kind(value)
        number = F.when(kind == "number", F.try_variant_get(value, "$", "double"))
        text = F.when(kind == "text", F.try_variant_get(value, "$", "string"))
        same = F.coalesce((F.round(number, 6) + F.lit(0.0)).cast("string"), F.to_json(F.array(text)))
        return F.struct(name.alias("name"), F.when(kind != "null", same).alias("same"), text.alias("text"), number.alias("number"))

    named = rows.select(*keys, "place", F.zip_with("columns", "values", cell).alias("cells"))
    texts = F.transform("cells", lambda c: F.to_json(F.array(c["name"], F.coalesce(c["same"], F.lit("null")))))
    return named.select(*keys, "place", F.array_join(F.array_sort(texts), ",").alias("row"), "cells")
