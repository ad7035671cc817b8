"""Typed layouts shared by every model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The behavioural cash-flow layout every model publishes, in order.  as_of,
# product and subproduct are required; there is no unique key.
FLOW_LAYOUT = StructType(
    [
        StructField("as_of", DateType(), False),
        StructField("company", LongType()),
        StructField("operation", LongType()),
        StructField("side", StringType()),
        StructField("currency", StringType()),
        StructField("settlement_currency", StringType()),
        StructField("settlement", LongType()),
        StructField("product", StringType(), False),
        StructField("subproduct", StringType(), False),
        StructField("created_date", DateType()),
        StructField("installment_no", LongType()),
        StructField("start_date", DateType()),
        StructField("due_date", DateType()),
        StructField("payment_date", DateType()),
        StructField("repricing_date", DateType()),
        StructField("principal", DoubleType()),
        StructField("interest", DoubleType()),
        StructField("accrued_interest", DoubleType()),
        StructField("pv_principal", DoubleType()),
        StructField("pv_interest", DoubleType()),
        StructField("risk_factor", StringType()),
        StructField("installment_type", LongType()),
        StructField("business_area", StringType()),
        StructField("officer", StringType()),
        StructField("strategy", StringType()),
        StructField("accounting_class", StringType()),
        StructField("rate_type", LongType()),
        StructField("rate_index", StringType()),
        StructField("rate", DoubleType()),
        StructField("funding_rate", DoubleType()),
        StructField("spread", DoubleType()),
    ]
)

FLOW_COLUMNS = [f.name for f in FLOW_LAYOUT.fields]

# Constants most loan and deposit models stamp on their rows.
BALANCE_DEFAULTS = {
    "company": 1,
    "installment_type": 1,
    "rate_type": 1,
    "business_area": "BALANCE TASAS",
    "strategy": "BALANCE TASAS",
    "accounting_class": "HTM",
}


def to_layout(df: DataFrame, values: dict[str, Column | object], model: str | None = None) -> DataFrame:
    """Project a model result onto the cash-flow layout.

    ``values`` maps layout columns to Columns or literals; other columns are typed
    nulls.  With ``model`` a trailing ``model`` column tags the rows.
    """
    cols = []
    for field in FLOW_LAYOUT.fields:
        v = values.get(field.name)
        if v is None:
            c = F.lit(None)
        elif isinstance(v, Column):
            c = v
        else:
            c = F.lit(v)
        cols.append(c.cast(field.dataType).alias(field.name))
    if model is not None:
        cols.append(F.lit(model).alias("model"))
    return df.select(*cols)


def modelled_flow_values(flow_date: Column, **extra) -> dict:
    """Layout values of a modelled flow: one date for due, payment and repricing."""
    values = dict(BALANCE_DEFAULTS)
    values.update(due_date=flow_date, payment_date=flow_date, repricing_date=flow_date)
    values.update(extra)
    return values


PUBLISHED_EXTRA = StructType([StructField("loaded_at", TimestampType()), StructField("model", StringType())])
