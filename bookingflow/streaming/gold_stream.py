"""Streaming refresh of the gold fact as sales-channel deliveries arrive.

The source is a folder of bronze channel rows to which each delivery is appended as
its own file. Every micro-batch writes the silver rows of its deliveries (replacing
those files' rows) and rebuilds gold from the whole silver history, stamped with the greatest
delivery date seen. Both steps are idempotent, so a batch replayed after a restart from
the checkpoint gives the same tables. With ``max_files_per_trigger=1`` gold is refreshed
after every single delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bookingflow.operators.momentum import CHANNEL_SLICE
from bookingflow.plans import gold as gold_plan
from bookingflow.plans import silver as silver_plan
from bookingflow.sources.sinks import overwrite_partitions

CHANNEL_BRONZE_SCHEMA = (
    "Vertriebskanal string, Produkttyp string, Fluggesellschaft string, Buchungsmonate string, Reisemonate string, "
    "Personenanzahl string, erloeswert_tsd_eur_raw string, ingestion_date date, input_file string"
)


def read_deliveries(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(CHANNEL_BRONZE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def refresh_batch(batch: DataFrame, batch_id: int, silver_path: str, gold_path: str) -> None:
    spark = batch.sparkSession
    rows = silver_plan.silver_sales_channel(batch)
    if rows.isEmpty():
        return
    # One partition for each delivered file, so that feeds don't replace each other.
    delivery = F.concat(F.lit("d"), F.lower(F.hex(F.xxhash64("input_file"))))
    parts = ["ingestion_date", "delivery"]
    # Neighbours are alike then, and take less room when gold is built.
    alike = rows.withColumn("delivery", delivery).sortWithinPartitions(*parts, *CHANNEL_SLICE)
    overwrite_partitions(alike, silver_path, parts)
    history = gold_plan.read_history(spark, silver_path)
    latest = history.agg(F.max("ingestion_date")).collect()[0][0]
    gold_plan.build_gold(spark, history, gold_path, latest.isoformat())


def start_gold_refresh(deliveries: DataFrame, silver_path: str, gold_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = deliveries.writeStream.foreachBatch(lambda b, i: refresh_batch(b, i, silver_path, gold_path)).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
