"""Streaming intake of the landing zone.

The stream source is a folder of arrival records (the landing-zone columns: file_id,
path, arrived_at, declared_encoding, byte_size, content) to which new arrivals are
appended as Parquet files. Every job keeps its progress in a checkpoint folder, so a
stopped stream restarts where it left off.

* :func:`start_late_arrival_alerts` is stateless: arrivals more than seven days after
  the date in their name go to a Parquet sink (the file sink is exactly-once).
* :func:`start_delivery_metrics` is a running aggregation per dataset whose complete
  result replaces a small table after every micro-batch.
* :func:`start_ingest_new_deliveries` lands each newly seen path once. The stream's state
  store remembers the paths, so a batch looks up its own paths only, however many came
  before. A micro-batch writes the files, skips paths seen in earlier batches, ingests the
  ``ok`` ones into bronze and the quarantine, and records them in an intake log partitioned
  by batch id. All writes replace their own partitions, so a batch replayed after a failure
  gives the same tables. For millions of paths let the session keep state in RocksDB
  (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from bookingflow.plans.pipeline import BRONZE_PARTITIONS, Layout
from bookingflow.plans.workspace import written, written_path
from bookingflow.sources import landing as L
from bookingflow.sources.sinks import overwrite_partitions, write_json_lines

LANDING_SCHEMA = "file_id bigint, path string, arrived_at timestamp, declared_encoding string, byte_size bigint, content binary"

# Arrivals later than this many days after the date in their name raise an alert.
LATE_AFTER_DAYS = 7


def read_arrivals(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The arrivals folder as a stream."""
    r = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def late_arrivals(arrivals: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Arrivals more than ``days`` whole days (rounded down, from 00:00 UTC of the name's
    date) after the date in their name; files without a valid name date are ignored."""
    d = L.name_date()
    lateness = F.floor((F.unix_micros("arrived_at") - F.unix_date(d).cast("long") * 86_400_000_000) / 86_400_000_000).cast("int")
    return arrivals.select("file_id", "path", d.alias("name_date"), "arrived_at", lateness.alias("lateness_days")).filter(
        F.col("name_date").isNotNull() & (F.col("lateness_days") > days)
    )


def start_late_arrival_alerts(arrivals: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = late_arrivals(arrivals).writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return (w.trigger(availableNow=True) if available_now else w).start()


def delivery_metrics(arrivals: DataFrame) -> DataFrame:
    """Running intake totals per dataset: files, ok and skipped files, good and malformed
    records of ok files, bytes and the last arrival."""
    rated = L.with_record_counts(L.rate_files(arrivals))
    is_ok = F.col("status") == "ok"
    return rated.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(is_ok).alias("ok_files"),
        F.count_if(~is_ok).alias("skipped_files"),
        F.sum("ok_rows").cast("long").alias("ok_rows"),
        F.sum("err_rows").cast("long").alias("err_rows"),
        F.sum("byte_size").cast("long").alias("bytes"),
        F.max("arrived_at").alias("last_arrival"),
    )


def start_delivery_metrics(arrivals: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    w = delivery_metrics(arrivals).writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def mark_seen_paths(arrivals: DataFrame) -> DataFrame:
    """The stream with ``seen_before``: whether an earlier batch had the row's path. Rows
    without a path name no file and are left out."""

    def mark(key, frames, state):
        seen = state.exists
        if not seen:
            state.update((True,))
        for frame in frames:
            yield frame.assign(seen_before=seen)

    named = arrivals.filter(F.col("path").isNotNull())
    return named.groupBy("path").applyInPandasWithState(
        mark, f"{LANDING_SCHEMA}, seen_before boolean", "seen boolean", "append", GroupStateTimeout.NoTimeout
    )


def intake_batch(batch: DataFrame, batch_id: int, layout: Layout, landing_root: str) -> None:
    """One micro-batch of :func:`start_ingest_new_deliveries`, marked by
    :func:`mark_seen_paths` and stored as a table, as every action on the batch itself
    would run the stateful step again."""
    if batch.isEmpty():
        return
    L.land_files(batch.drop("seen_before"), landing_root).count()
    log_path = f"{layout.root}/intake_log"
    # The earliest arrival of each path in this batch is the one that counts.
    new = batch.filter(~F.col("seen_before")).drop("seen_before")
    earliest = new.groupBy("path").agg(F.min(F.struct("arrived_at", "file_id")).alias("_first"))
    is_first = F.struct("arrived_at", "file_id").eqNullSafe(F.col("_first"))
    first = new.join(earliest, "path").filter(is_first).dropDuplicates(["path"]).select(*new.columns)
    # Stored, so that all cores share the files and each is decoded once.
    tasks = 4 * batch.sparkSession.sparkContext.defaultParallelism
    ok = written(L.ok_files(written(first.repartition(tasks, "file_id"), "intake-new")).drop("content"), "intake-decoded")
    records = L.split_records(ok).persist(StorageLevel.MEMORY_AND_DISK)
    own_file = F.concat(F.lit("f"), F.lower(F.hex(F.xxhash64("input_file")))).alias("file")
    by = [*BRONZE_PARTITIONS, "file"]
    try:
        overwrite_partitions(L.bronze_rows(records).select(*BRONZE_PARTITIONS, own_file, "input_file", "fields"), layout.bronze, by)
        write_json_lines(L.quarantine_rows(records).select(*BRONZE_PARTITIONS, own_file, "input_file", "raw_record"), layout.quarantine, by)
        counts = L.delivery_row_counts(records, ok).join(ok.select("file_id", "path"), "file_id")
        counts = counts.select("file_id", "path", "dataset", "ingestion_date", "ok_rows", "err_rows", F.lit(batch_id).alias("batch_id"))
        overwrite_partitions(counts, log_path, "batch_id")
    finally:
        records.unpersist()


def start_ingest_new_deliveries(
    arrivals: DataFrame, layout: Layout, landing_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Ingests each newly seen path once, as it arrives (see the module docstring)."""
    spark = arrivals.sparkSession

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # Spark plans streams that keep state without adaptive execution. The batch is a
        # table from here on, so it is read in the caller's session, which may use it.
        intake_batch(spark.read.schema(batch.schema).parquet(written_path(batch, "intake-batch")), batch_id, layout, landing_root)

    w = mark_seen_paths(arrivals).writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_intake_log(spark: SparkSession, layout: Layout) -> DataFrame:
    schema = "file_id bigint, path string, dataset string, ingestion_date date, ok_rows bigint, err_rows bigint, batch_id bigint"
    return spark.read.schema(schema).parquet(f"{layout.root}/intake_log").select("file_id", "path", "dataset", "ingestion_date", "ok_rows", "err_rows")
