"""Session helpers: building a session and writing intermediate tables to shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cashflux") -> SparkSession:
    """Session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces partitions from runtime
    sizes, and splits skewed shuffle partitions, which matters for extracts where
    one customer or one ticker carries a large share of the rows.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session that runs in one process (``local[...]``) may leave the setting out:
    driver and executors then see the same disk, and a folder is made for the
    session.  On a cluster a missing setting is an error, because executors could
    not see each other's files.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise ValueError(f"{CHECKPOINT_CONF} is not set: name a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cashflux-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique path under the checkpoint root for one run of a job; writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/cashflux-runs/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    It cuts the lineage: later steps, and tasks repeated after a lost executor,
    read the files instead of computing the rows again.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
