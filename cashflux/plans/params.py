"""Model parameters as tables, chosen per process date.

Each model reads the document of its model key with the latest version_date on
or before the process date.  Parameters are small and bounded by the workbook,
not by the positions, so the sheets below are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashflux.sources.parameters import parameter_cells


class ModelParameters:
    """The documents of one model key, parsed into cells, with the per-date choice of version."""

    def __init__(self, docs: DataFrame, model: str, dates: DataFrame, cells: DataFrame | None = None):
        """``dates`` holds the process dates (column ``as_of``) the model runs for.

        ``cells`` may pass the already parsed cells of ``docs`` (for example kept
        for a whole session); otherwise the chosen documents are parsed here.
        """
        self.model = model
        own = docs.where(F.col("model") == model)
        versions = own.select("doc_id", "version_date")
        chosen = dates.select("as_of").distinct().join(
            F.broadcast(versions), F.col("version_date") <= F.col("as_of"))
        self.date_docs = chosen.groupBy("as_of").agg(
            F.max_by("doc_id", F.struct("version_date", "doc_id")).alias("doc_id"))
        # The chosen documents are parsed once and kept: every sheet below reads
        # the same small cell table, whose size is bounded by the workbook.
        self.date_docs = self.date_docs.cache()
        chosen = self.date_docs.select("doc_id").distinct()
        if cells is None:
            self.cells = parameter_cells(own.join(chosen, "doc_id", "left_semi")).cache()
        else:
            self.cells = cells.join(F.broadcast(chosen), "doc_id", "left_semi")

    def sheet(self, sheet: str, columns: Sequence[str], numeric: Sequence[str] = ()) -> DataFrame:
        """Rows of a sheet for every process date: ``as_of``, ``row_no`` and the named columns."""
        return self.sheet_versions(sheet, columns, numeric).join(self.date_docs, "doc_id").drop("doc_id")

    def sheet_versions(self, sheet: str, columns: Sequence[str], numeric: Sequence[str] = ()) -> DataFrame:
        """Rows of a sheet once per document version, for large sheets: ``doc_id``, ``row_no`` and the columns.

        ``date_docs`` says which version each process date takes.
        """
        sel = self.cells.where(F.col("sheet") == sheet)
        aggs = []
        for name in columns:
            src = "value_num" if name in numeric else "value_text"
            aggs.append(F.max(F.when(F.col("col_name") == name, F.col(src))).alias(name))
        return sel.groupBy("doc_id", "row_no").agg(*aggs)

    def long_sheet(self, sheet: str, key_column: str, value_name: str = "value") -> DataFrame:
        """A wide sheet (a key column, then one column per series) as ``(as_of, key, series, value)``."""
        sel = self.cells.where(F.col("sheet") == sheet)
        keys = sel.where(F.col("col_name") == key_column).select(
            "doc_id", "row_no", F.col("value_num").alias("key"))
        vals = sel.where(F.col("col_name") != key_column).select(
            "doc_id", "row_no", F.col("col_name").alias("series"), F.col("value_num").alias(value_name),
            F.col("value_text").alias(value_name + "_text"))
        return keys.join(vals, ["doc_id", "row_no"]).join(self.date_docs, "doc_id").drop("doc_id", "row_no")


def scenarios(params: ModelParameters) -> DataFrame:
    """``(as_of, scenario, phi)`` from the escenarios sheet."""
    s = params.sheet("escenarios", ["ID_ESCENARIO", "PHI"], numeric=["PHI"])
    return s.select("as_of", F.col("ID_ESCENARIO").alias("scenario"), F.col("PHI").alias("phi"))
