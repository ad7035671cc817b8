"""Date rules used by the models, as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def snap_due_date(due: Column, as_of: Column, day: int) -> Column:
    """Past due or in T's month gives T+1; otherwise day ``day`` of the due month."""
    same_month = F.trunc(due, "month") == F.trunc(as_of, "month")
    return F.when((due < as_of) | same_month, F.date_add(as_of, 1)).otherwise(
        F.make_date(F.year(due), F.month(due), F.lit(day)))


def billing_day(due: Column) -> Column:
    """Day of month, with 28 and 29 read as 30 in every month; 31 stays."""
    d = F.dayofmonth(due)
    return F.when(d.isin(28, 29), F.lit(30)).otherwise(d)


def iso_weekday(as_of: Column, day: Column) -> Column:
    """Weekday of ``as_of + day``, Monday 1 to Sunday 7."""
    return F.weekday(F.date_add(as_of, day)) + 1


def month_end(as_of: Column, k: Column) -> Column:
    """Last day of the month ``k`` months after ``as_of``."""
    return F.last_day(F.add_months(as_of, k))


def seasonal_factor(date: Column, g1: Column, d1: Column, g2: Column, d2: Column) -> Column:
    """``exp(g1 cos 2pi mu + d1 sin 2pi mu + g2 cos 4pi mu + d2 sin 4pi mu)``.

    ``mu = (day - 1) / (days in month - 1)`` is the position of the date in its month.
    """
    mu = (F.dayofmonth(date) - 1) / (F.dayofmonth(F.last_day(date)) - 1)
    a = 2 * math.pi * mu
    return F.exp(g1 * F.cos(a) + d1 * F.sin(a) + g2 * F.cos(2 * a) + d2 * F.sin(2 * a))
