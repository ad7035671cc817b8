"""Shared pieces of the runnable jobs: defaults, loading, sinks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.operators.parts import in_parts
from cashflux.plans.params import ModelParameters
from cashflux.schemas import FLOW_COLUMNS
from cashflux.session import run_dir
from cashflux.sources.extract import CLEAN_INSTALLMENT_COLUMNS, clean_installments
from cashflux.sources.parameters import parameter_cells
from cashflux.sources.tables import read_table, table_path

PROCESS_DATE = dt.date(2026, 5, 4)
PREVIOUS_DATE = dt.date(2026, 4, 30)


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def warehouse_dir(spark: SparkSession, warehouse: str | None, label: str = "warehouse") -> str:
    """The folder sinks write to: the given one, else a fresh one under the checkpoint root."""
    return warehouse if warehouse else run_dir(spark, label)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write a result and read it back: cuts the lineage and survives lost executors."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


# Per source table and state of its files: the folder of its typed rows, and the dates that are there.
_LANDED: dict[tuple, tuple[str, set[dt.date]]] = {}


def source_files(spark: SparkSession, path: str) -> tuple:
    """Path, size and modification time of every file of a table, on any file system; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return tuple(sorted(tuple(r) for r in files.select("path", "length", "modificationTime").collect()))


def installments_at(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Typed installments of the given process dates (all dates when None).

    The text of each date is parsed once per session and landed as Parquet partitioned by
    as_of under the checkpoint root; every model then reads typed columns with its filters
    pushed into the scan.  Later calls land only the dates that are missing.  A source whose
    files changed is landed again.
    """
    raw = read_table(spark, data_dir, "installments")
    key = (spark.sparkContext.applicationId, source_files(spark, table_path(data_dir, "installments")))
    path, landed = _LANDED.setdefault(key, (os.path.join(run_dir(spark, "landed-installments"), "installments"), set()))
    wanted = {as_date(d) for d in dates} if dates is not None else {r.as_of for r in raw.select("as_of").distinct().dropna().collect()}
    missing = raw.where(F.col("as_of").isin(list(wanted - landed)))
    to_land = not wanted <= landed or not landed
    typed = clean_installments(in_parts(missing, "as_of") if to_land else missing)
    if to_land:
        # dynamic overwrite: a date that failed half-way is written anew
        typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path)
        landed |= wanted
    return spark.read.schema(typed.schema).parquet(path).where(F.col("as_of").isin(list(wanted))).select(*CLEAN_INSTALLMENT_COLUMNS)


def param_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "param_docs")


_CELLS: dict[tuple, DataFrame] = {}


def param_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed cells of every parameter document, parsed once per session and source file.

    The documents are a fixed-size workbook set, so keeping their cells cached is
    bounded whatever the size of the positions.  For the same reason they are
    spread over the cores by document before parsing (a shuffle of a few dozen
    rows), instead of parsing every document in the task that reads the file.
    """
    source = table_path(data_dir, "param_docs")
    stat = os.stat(source) if os.path.exists(source) else None
    key = (os.path.abspath(source), stat.st_size if stat else None, stat.st_mtime if stat else None,
           id(spark.sparkContext))
    cells = _CELLS.get(key)
    if cells is None:
        docs = param_docs(spark, data_dir).repartition(spark.sparkContext.defaultParallelism, "doc_id")
        cells = parameter_cells(docs).cache()
        _CELLS[key] = cells
    return cells


def model_parameters(spark: SparkSession, data_dir: str, model: str, dates: DataFrame) -> ModelParameters:
    """The parameters of ``model`` chosen per process date, from the session's parsed cells."""
    return ModelParameters(param_docs(spark, data_dir), model, dates, cells=param_cells(spark, data_dir))


def as_dates(as_of) -> list[dt.date]:
    """The process dates of a run: one date, or several that share one job."""
    return [as_date(d) for d in as_of] if isinstance(as_of, list | tuple | set) else [as_date(as_of)]


def process_dates(spark: SparkSession, as_of) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*map(F.lit, as_dates(as_of)))).alias("as_of"))


def write_daily_flows(layout: DataFrame, warehouse: str, model: str) -> str:
    """Replace one model's slice of the daily cash-flow table (partitioned by model), also by no rows."""
    path = os.path.join(warehouse, "daily_flows")
    layout.select(*FLOW_COLUMNS).write.mode("overwrite").parquet(os.path.join(path, f"model={model}"))
    return path
