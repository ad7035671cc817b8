"""Builders of small made-up inputs for tests."""

from __future__ import annotations

import datetime as dt
import json


def param_doc(spark, model: str, sheets: dict, version: dt.date = dt.date(2026, 1, 1), doc_id: int = 1):
    """A one-document param_docs table whose content holds ``sheets`` ({name: (columns, rows)})."""
    content = json.dumps({"_meta": {"origen": "test"},
                          "hojas": {k: {"columns": c, "data": d} for k, (c, d) in sheets.items()}})
    return spark.createDataFrame([(doc_id, model, f"parametros_{model}.json", version, content)],
                                 "doc_id long, model string, file_name string, version_date date, content string")


def dates_frame(spark, *days: dt.date):
    return spark.createDataFrame([(d,) for d in days], "as_of date")
