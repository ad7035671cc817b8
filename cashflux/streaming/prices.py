"""Incremental price ingestion with Structured Streaming.

New batch files in a landing folder are picked up once each and merged into
the price store by the same rules as the batch merge.  The stream's checkpoint
records which files were processed, so a restart skips them; inside one
micro-batch the files are applied in name order.  The merge is idempotent for
replays, so the at-least-once delivery of ``foreachBatch`` is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from cashflux.sources.prices import MEASURES, merge_prices, read_store

PRICE_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("price_date", DateType()),
     StructField("ticker", StringType()), StructField("instrument", StringType()),
     StructField("currency", StringType()), StructField("base", StringType())]
    + [StructField(m, DoubleType()) for m in MEASURES]
    + [StructField("issuer", StringType()), StructField("rating", StringType())]
)


def ingest_prices(spark: SparkSession, landing_dir: str, store_path: str, audit_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, force: bool = False) -> DataFrame:
    """Merge every unseen file of ``landing_dir`` into the store and return the store.

    Runs with ``availableNow`` so it processes what has arrived and stops.  ``force``
    applies every file that has arrived to an empty store, which replaces the old one.
    """
    if force:
        return merge_prices(spark.read.schema(PRICE_SCHEMA).parquet(landing_dir), store_path, audit_path, rebuild=True)
    reader = spark.readStream.schema(PRICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_prices(batch, store_path, audit_path)

    query = (stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_store(spark, store_path)
