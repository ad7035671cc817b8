"""The daily batch: run the chosen models in two rounds, publish, consolidate, record the run."""

from __future__ import annotations

import datetime as dt
import json
import os
import socket
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashflux.jobs import deposits, investments, loans
from cashflux.jobs.common import PROCESS_DATE, as_date, warehouse_dir
from cashflux.session import run_dir, written
from cashflux.sources import history as hist
from cashflux.sources.tables import read_table

# The models of each batch round, in run order.
ROUND_1 = ["mora_consumo", "mora_cae", "mora_comercial", "mora_hipotecario", "prepago_consumo",
           "prepago_hipotecario"]
ROUND_2 = ["prepago_tarjetas", "nmd", "lc", "ssv", "inversiones"]
MODEL_JOBS = {
    "mora_consumo": loans.delinquency_consumer,
    "mora_cae": loans.delinquency_cae,
    "mora_comercial": loans.delinquency_commercial,
    "mora_hipotecario": loans.delinquency_mortgage,
    "prepago_consumo": loans.prepayment_consumer,
    "prepago_hipotecario": loans.prepayment_mortgage,
    "prepago_tarjetas": loans.prepayment_card,
    "nmd": deposits.deposits_daily,
    "lc": deposits.credit_lines,
    "ssv": deposits.deposits_monthly,
    "inversiones": investments.investments,
}
RESULT_SCHEMA = "model string, round int, status string, seconds double, rows long, error string"


def daily_model_run(spark: SparkSession, data_dir: str, as_of=PROCESS_DATE, models=None,
                    warehouse: str | None = None) -> DataFrame:
    """Run the models for T, publish their flows, append them to history and record the run.

    Each model writes its slice of the daily cash-flow table.  A failing model is
    recorded as ERROR and the batch goes on; publishing and history errors raise.
    Returns one row per model with its round, status, seconds, published rows and error.
    """
    t = as_date(as_of)
    chosen = list(models) if models else ROUND_1 + ROUND_2
    wh = warehouse_dir(spark, warehouse, f"batch-{t:%Y%m%d}")
    started = time.perf_counter()
    results = []
    for rnd, names in ((1, ROUND_1), (2, ROUND_2)):
        for name in [m for m in names if m in chosen]:
            start = time.perf_counter()
            try:
                MODEL_JOBS[name](spark, data_dir, as_of=t, warehouse=wh)
                results.append([name, rnd, "OK", round(time.perf_counter() - start, 3), None, None])
            except Exception as exc:
                results.append([name, rnd, "ERROR", round(time.perf_counter() - start, 3), None, str(exc)])
    daily_path = os.path.join(wh, "daily_flows")
    history_path = os.path.join(wh, "flow_history")
    published = os.path.join(wh, "published_flows")
    if hist.exists(spark, daily_path):
        flows = spark.read.parquet(daily_path)
        counts = {r["model"]: r["n"] for r in flows.groupBy("model").agg(F.count(F.lit(1)).alias("n")).collect()}
        for res in results:
            if res[2] == "OK":
                res[4] = int(counts.get(res[0], 0))
                hist.publish_daily(flows, res[0], t, published)
                stored = spark.read.parquet(published).where(F.col("model") == res[0])
                if res[4]:
                    hist.append_history(stored, history_path, res[0], t)
    _record_run(spark, wh, t, results, time.perf_counter() - started)
    return spark.createDataFrame(results, RESULT_SCHEMA)


def _record_run(spark, wh, as_of, results, seconds) -> None:
    ok = sum(1 for r in results if r[2] == "OK")
    err = len(results) - ok
    status = "SIN_MODELOS" if not results else ("OK" if err == 0 else ("ERROR" if ok == 0 else "PARCIAL"))
    report = {"fecha": as_of.isoformat(), "estado": status, "duracion_total": round(seconds, 3),
              "modelos": {r[0]: {"status": r[2], "seconds": r[3], "rows": r[4], "error": r[5]} for r in results}}
    row = [(uuid.uuid4().int >> 80, as_of, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            socket.gethostname(), status, float(round(seconds, 3)), ok, err, [], json.dumps(report), "")]
    schema = ("run_id long, as_of date, ts timestamp, host string, status string, seconds double, ok_count long, "
              "error_count long, alerts array<string>, report string, log string")
    spark.createDataFrame(row, schema).write.mode("append").parquet(os.path.join(wh, "run_reports"))


# The extract that each model reads its process dates from; investments are priced by the day and not restated.
BALANCE_MODELS = ["prepago_tarjetas", "nmd", "lc", "ssv"]
INSTALLMENT_MODELS = ROUND_1


def reprocess_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Restate the flow history: rerun every loan, card, deposit and credit-line model for each extract date.

    All dates of a model share one job, and the loan models share one scan of the extract.
    The slices that get rows replace those in the ``flow_history`` of ``warehouse``, which
    starts as a copy of the stored table if there is none; old slices are backed up first,
    and nothing is replaced if that fails.  A slice without new rows stays.  Returns each
    slice's rows and principal before and after.
    """
    wh = warehouse_dir(spark, warehouse, "reprocess")
    rerun = run_dir(spark, "rerun")
    history_path = os.path.join(wh, "flow_history")
    hist.seed_history(spark, read_table(spark, data_dir, "flow_history"), history_path)
    slices = []
    for table, models in (("installments", INSTALLMENT_MODELS), ("balances", BALANCE_MODELS)):
        dates = [r.as_of for r in read_table(spark, data_dir, table).select("as_of").distinct().dropna().orderBy("as_of").collect()]
        shared = {"due": loans.contracts_due(spark, data_dir, dates, models)} if dates and table == "installments" else {}
        for model in models if dates else []:
            MODEL_JOBS[model](spark, data_dir, as_of=dates, warehouse=rerun, **shared)
            slices += [(model, d) for d in dates]
    wanted = spark.createDataFrame(slices, "model string, as_of date")
    before = written(_slice_sums(hist.read_history(spark, history_path), "old"), "slices-before")
    if slices:
        # zero rows that only the daily layout asks for are no part of a model's result
        new = spark.read.parquet(os.path.join(rerun, "daily_flows")).where(~F.col("subproduct").endswith("_WHOLESALE"))
        replaced = hist.replace_slices(new, history_path, os.path.join(wh, "flow_history_backup"))
    else:
        replaced = wanted
    after = _slice_sums(spark.read.parquet(history_path), "new")
    keys = hist.HISTORY_KEYS
    done = replaced.select(*keys, F.lit(True).alias("written"))
    joined = wanted.join(done, keys, "left").join(before, keys, "left").join(after, keys, "left")
    return joined.na.fill(False, ["written"]).na.fill(0, ["old_rows", "old_principal", "new_rows", "new_principal"]).select(
        *keys, "written", "old_rows", "old_principal", "new_rows", "new_principal")


def _slice_sums(history: DataFrame, name: str) -> DataFrame:
    return history.groupBy(*hist.HISTORY_KEYS).agg(
        F.count("*").alias(f"{name}_rows"), F.coalesce(F.sum("principal"), F.lit(0.0)).alias(f"{name}_principal"))
