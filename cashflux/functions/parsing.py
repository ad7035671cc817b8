"""Column expressions that turn landed text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal numbers, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Tokens that mean "no value" in an amount column (compared in lower case).
NULL_TOKENS = ["", "nan", "null"]
# Date texts that mean "no date" in a yyyyMMdd column.
NO_DATE_TOKENS = ["", "0", "19000101"]


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs (plain ``trim`` keeps tabs)."""
    return F.btrim(c, F.lit(" \t"))


def blank_to_null(c: Column) -> Column:
    s = strip_ws(c)
    return F.when(s == "", F.lit(None)).otherwise(s)


def _number_text(c: Column) -> Column:
    return F.replace(strip_ws(c), F.lit(","), F.lit("."))


def is_null_token(c: Column) -> Column:
    """True for blank, ``nan`` and ``null`` in any case, and for a null cell."""
    return c.isNull() | F.lower(strip_ws(c)).isin(NULL_TOKENS)


def parse_amount(c: Column) -> Column:
    """Decimal-comma or decimal-point text to double; null tokens and non-numbers give null."""
    t = _number_text(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def amount_parse_failed(c: Column) -> Column:
    """True when a cell holds something other than a null token and still is not a number."""
    return (~is_null_token(c)) & ~F.coalesce(_number_text(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_yyyymmdd(c: Column) -> Column:
    """``yyyyMMdd`` text to date; ``19000101``, ``0``, blank and invalid dates give null."""
    t = strip_ws(c)
    return F.when(
        t.rlike(r"^[0-9]{8}$") & (t != "19000101"),
        F.try_to_date(t, "yyyyMMdd"),
    )


def date_parse_failed(c: Column) -> Column:
    t = strip_ws(c)
    return c.isNotNull() & ~t.isin(NO_DATE_TOKENS) & parse_yyyymmdd(c).isNull()


def parse_mixed_date(c: Column) -> Column:
    """``yyyy-MM-dd``, ``dd/MM/yyyy`` or ``yyyyMMdd`` text to date; anything else gives null."""
    t = strip_ws(c)
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
        .when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))
    )


def parse_integer(c: Column) -> Column:
    """Integer text to long; anything that is not a plain integer gives null."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))
