"""Landing the installment extract: raw text to typed columns.

Extracts arrive as ``;``-separated text with a header, decimal commas and
``yyyyMMdd`` dates.  Everything is read as text first and typed with Column
expressions, so a bad cell becomes null instead of failing the load, and the
failures are counted per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cashflux.functions.parsing import (
    amount_parse_failed,
    blank_to_null,
    date_parse_failed,
    parse_amount,
    parse_integer,
    parse_yyyymmdd,
    strip_ws,
)
from cashflux.sources.history import exists
from cashflux.sources.text_files import header_of, read_text

INSTALLMENT_TEXT = ["file_name", "system", "product", "subproduct", "purpose", "currency_code", "remarks"]
INSTALLMENT_AMOUNTS = ["principal", "interest"]
CLEAN_INSTALLMENT_COLUMNS = [
    "file_name", "as_of", "system", "product", "subproduct", "purpose", "currency_code",
    "customer_id", "operation_id", "installment_no", "principal", "interest", "due_date", "remarks",
]


class ExtractError(ValueError):
    """An extract file is absent or lacks a required column."""


def read_extracts(spark: SparkSession, folder: str, names: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Read ``;`` text files by header name, every column as text, with the ``file_name`` of each row.

    Columns may stand in another order in each file.  Files with the same header are
    read in one scan.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for name in names:
        path = f"{folder}/{name}"
        if not exists(spark, path):
            raise ExtractError(f"extract file {name} is absent")
        header = tuple(header_of(spark, path, sep=";"))
        missing = [c for c in columns if c not in header]
        if missing:
            raise ExtractError(f"extract file {name} lacks the columns {missing}")
        by_header.setdefault(header, []).append(path)
    if not by_header:
        raise ExtractError(f"no extract file is expected in {folder}")
    return reduce(DataFrame.unionByName, [
        read_text(spark, paths, StructType([StructField(c, StringType()) for c in header]), ";", "file_name").select("file_name", *columns)
        for header, paths in by_header.items()])


def read_installment_files(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Typed installments from the extract's text files, one row per written row; blank text is null."""
    raw = read_extracts(spark, folder, names, [c for c in CLEAN_INSTALLMENT_COLUMNS if c != "file_name"])
    numbers = {c: parse_integer(F.col(c)) for c in ["customer_id", "operation_id", "installment_no"]}
    typed = clean_installments(raw.withColumns({"as_of": parse_yyyymmdd(F.col("as_of")), **numbers}))
    return typed.withColumns({c: blank_to_null(F.col(c)) for c in INSTALLMENT_TEXT})


def clean_installments(raw: DataFrame) -> DataFrame:
    """Typed installments: trimmed codes, decimal-comma amounts, ``yyyyMMdd`` due dates.

    One row per input row; repeated rows stay.  Case is kept.
    """
    cols = []
    for name in CLEAN_INSTALLMENT_COLUMNS:
        if name in INSTALLMENT_TEXT:
            cols.append(strip_ws(F.col(name)).alias(name))
        elif name in INSTALLMENT_AMOUNTS:
            cols.append(parse_amount(F.col(name)).alias(name))
        elif name == "due_date":
            cols.append(parse_yyyymmdd(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def parse_failures(raw: DataFrame) -> DataFrame:
    """Per column, the number of values that were not blank or null tokens but failed to parse.

    One pass with conditional counts; the result has one row per column.
    """
    counts = raw.agg(
        F.count_if(amount_parse_failed(F.col("principal"))).alias("principal"),
        F.count_if(amount_parse_failed(F.col("interest"))).alias("interest"),
        F.count_if(date_parse_failed(F.col("due_date"))).alias("due_date"),
    )
    return counts.select(F.expr("stack(3, 'principal', principal, 'interest', interest, 'due_date', due_date)")
                         .alias("column", "failed"))
