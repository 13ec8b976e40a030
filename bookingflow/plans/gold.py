"""Silver to gold: the booking-momentum fact ``fact_booking_momentum``.

The whole silver history is recomputed on every run: a late delivery that fills a month
gap changes the change of the month after it, so an incremental append would be wrong.
:func:`refresh_slices` is the cheaper way when only some slices changed, because a delivery
came (:func:`refresh_gold_for_latest`) or was taken back (:func:`withdraw_deliveries`): it
recomputes these slices and rewrites only their booking months.

:func:`partition_audit` shows what a run wrote, and :func:`change_feed` tells a copy of the
table which rows to remove and to add.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from bookingflow.operators.momentum import CHANNEL_SLICE, GOLD_COLUMNS, month_over_month, null_safe_join_on, revenue_changes, with_previous_revenue
from bookingflow.plans.workspace import written
from bookingflow.sources.sinks import BLANK_PARTITION, clustered, empty_partitions, marked_blanks, overwrite_partitions, read_partitioned, replace_owned

log = logging.getLogger(__name__)

SILVER_CHANNEL_SCHEMA = StructType(
    [
        StructField("vertriebskanal", StringType()),
        StructField("produkttyp", StringType()),
        StructField("fluggesellschaft", StringType()),
        StructField("buchungsmonat", StringType()),
        StructField("reisemonat", StringType()),
        StructField("personenzahl", DecimalType(18, 2)),
        StructField("erloeswert_tsd_eur", DecimalType(18, 3)),
        StructField("input_file", StringType()),
        StructField("ingestion_date", DateType()),
    ]
)

GOLD_SCHEMA = StructType(
    [
        StructField("vertriebskanal", StringType()),
        StructField("produkttyp", StringType()),
        StructField("fluggesellschaft", StringType()),
        StructField("buchungsmonat", StringType()),
        StructField("reisemonat", StringType()),
        StructField("personenzahl", DecimalType(18, 2)),
        StructField("erloeswert_tsd_eur", DecimalType(18, 3)),
        StructField("erloeswert_mom_abs", DecimalType(18, 3)),
        StructField("erloeswert_mom_pct", DecimalType(38, 19)),
        StructField("mom_prev_missing", BooleanType()),
        StructField("input_file", StringType()),
        StructField("data_version", StringType()),
    ]
)

GOLD_TABLE = "fact_booking_momentum"


@dataclass
class GoldRun:
    table: DataFrame
    rows: int


def read_history(spark: SparkSession, silver_path: str) -> DataFrame:
    """Every delivery date of the silver channel table, duplicates across deliveries kept."""
    return spark.read.schema(SILVER_CHANNEL_SCHEMA).parquet(silver_path).select(*SILVER_CHANNEL_SCHEMA.names)


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    return read_partitioned(spark, GOLD_SCHEMA, gold_path, "buchungsmonat")


def build_gold(
    spark: SparkSession,
    history: DataFrame,
    gold_path: str,
    run_id: str,
    max_records_per_file: int | None = None,
    empty_lost_months: bool = False,
) -> GoldRun:
    """Recomputes the fact from the whole silver history and writes it partitioned by
    ``buchungsmonat``: one write task per booking month, or several for a large one, replacing
    the months present and keeping the others, or emptying months that the history lost.

    The gold row count is observed during the write (no second pass) and equals the
    history's row count. It is logged and stored for each run id beside the table, see
    :func:`read_run_metrics`."""
    gold = revenue_changes(clustered(with_previous_revenue(history), "buchungsmonat"), run_id)
    obs = Observation("gold")
    counted = gold.observe(obs, F.count(F.lit(1)).alias("rows"))
    overwrite_partitions(marked_blanks(counted, "buchungsmonat"), gold_path, "buchungsmonat", max_records_per_file)
    if empty_lost_months:
        months = lambda rows: {r[0] or None for r in rows.select("buchungsmonat").distinct().collect()}
        lost = months(read_gold(spark, gold_path)) - months(history)
        empty_partitions(marked_blanks(gold, "buchungsmonat"), gold_path, ["buchungsmonat"], [(m,) for m in lost])
    rows = 0 if history.isEmpty() else int(obs.get["rows"])  # Spark observes nothing on its way to no rows
    log.info("gold run %s: %s rows", run_id, rows)
    overwrite_partitions(spark.range(1).select(F.lit(rows).cast("long").alias("rows"), F.lit(run_id).alias("run_id")), f"{gold_path}_runs", "run_id")
    return GoldRun(read_gold(spark, gold_path), rows)


def read_run_metrics(spark: SparkSession, gold_path: str) -> DataFrame:
    """``run_id`` and the ``rows`` that its latest full build wrote."""
    return spark.read.schema("run_id string, rows long").parquet(f"{gold_path}_runs").select("run_id", "rows")


def touched_slices(history: DataFrame) -> DataFrame:
    """Slices that the newest delivery (greatest ingestion date) has a row in."""
    latest = history.agg(F.max("ingestion_date").alias("_d"))
    newest = history.join(latest, history["ingestion_date"] == latest["_d"]).select(*CHANNEL_SLICE)
    return newest.distinct()


def gold_for_touched_slices(history: DataFrame, run_id: str) -> DataFrame:
    """Gold rows of the slices the newest delivery touches, computed from the whole
    history of just those slices; equal to the same rows of a full rebuild."""
    touched = touched_slices(history)
    part = history.join(touched, null_safe_join_on(history, touched, CHANNEL_SLICE), "left_semi")
    return month_over_month(part, run_id)


def refresh_slices(spark: SparkSession, history: DataFrame, touched: DataFrame, gold_path: str, run_id: str) -> DataFrame:
    """Recomputes the gold rows of the slices in ``touched`` from ``history``.

    Every booking month that held such a slice, or holds it now, is rewritten with the
    recomputed rows and the untouched rows already there; a month left without rows is
    emptied. All other months stay as they are. Returns the recomputed rows.
    """
    touched = written(touched.select(*CHANNEL_SLICE).distinct(), "gold-refresh")
    part = written(history.join(touched, null_safe_join_on(history, touched, CHANNEL_SLICE), "left_semi"), "gold-refresh")
    fresh = written(month_over_month(part, run_id), "gold-refresh")
    # Blank and NULL months share a folder, so one is never rewritten without the other.
    folder = F.nullif("buchungsmonat", F.lit("")).alias("_month")
    old = read_gold(spark, gold_path).select("*", folder)
    stale = old.join(touched, null_safe_join_on(old, touched, CHANNEL_SLICE), "left_semi")
    months = written(fresh.select(folder).union(stale.select("_month")).distinct(), "gold-refresh")
    keep = old.join(months, null_safe_join_on(old, months, ["_month"]), "left_semi").drop("_month")
    keep = keep.join(touched, null_safe_join_on(keep, touched, CHANNEL_SLICE), "left_anti")
    # These rows are read from gold itself, so they are stored before gold is overwritten.
    rewritten = written(clustered(keep.unionByName(fresh), "buchungsmonat"), "gold-refresh")
    owned = months.withColumnRenamed("_month", "buchungsmonat")
    replace_owned(marked_blanks(rewritten, "buchungsmonat"), gold_path, ["buchungsmonat"], owned)
    return fresh


def refresh_gold_for_latest(spark: SparkSession, history: DataFrame, gold_path: str, run_id: str) -> DataFrame:
    """Incremental refresh after the newest delivery: see :func:`refresh_slices`."""
    return refresh_slices(spark, history, touched_slices(history), gold_path, run_id)


def withdraw_deliveries(spark: SparkSession, files: DataFrame, silver_path: str, gold_path: str, run_id: str) -> DataFrame:
    """Takes the deliveries that ``files`` names in ``input_file`` out of silver and gold, as
    if they had never arrived, and returns ``input_file``, ``ingestion_date`` and ``rows``
    of what was withdrawn.

    Only the silver dates and gold months that hold their slices are rewritten; those left
    without rows are emptied. Gold is searched for withdrawn rows too, so a run that stopped
    between the two tables is completed by the next one. Deliveries that were withdrawn
    before, or never loaded, change nothing.
    """
    files = written(files.select("input_file").distinct(), "withdraw")
    silver = read_history(spark, silver_path)
    loaded = silver.join(files, "input_file", "left_semi")
    report = written(loaded.groupBy("input_file", "ingestion_date").agg(F.count(F.lit(1)).alias("rows")), "withdraw")
    # Known before silver changes.
    in_gold = read_gold(spark, gold_path).join(files, "input_file", "left_semi")
    touched = written(loaded.select(*CHANNEL_SLICE).union(in_gold.select(*CHANNEL_SLICE)).distinct(), "withdraw")
    if touched.isEmpty():
        return report
    dates = report.select("ingestion_date").distinct()
    rest = silver.join(dates, "ingestion_date", "left_semi").join(files, "input_file", "left_anti")
    replace_owned(written(rest.select(*SILVER_CHANNEL_SCHEMA.names), "withdraw"), silver_path, ["ingestion_date"], dates)
    refresh_slices(spark, read_history(spark, silver_path), touched, gold_path, run_id)
    for row in report.toLocalIterator():
        log.warning("withdrew %s: %s rows of %s", row["input_file"], row["rows"], row["ingestion_date"])
    return report


def latest_write(spark: SparkSession, gold_path: str):
    """When the table was last written; None if it has no rows."""
    stored = spark.read.schema(GOLD_SCHEMA).parquet(gold_path)
    return stored.agg(F.max("_metadata.file_modification_time")).first()[0]


def partition_audit(spark: SparkSession, gold_path: str, written_before=None) -> DataFrame:
    """What each booking-month partition holds and when its files were written.

    One row per ``buchungsmonat``: ``rows``, its ``data_versions`` in ascending order,
    ``refreshed_rows`` (those with the table's newest version), ``written_at`` and
    ``rewritten``: whether that was after ``written_before``, a time from
    :func:`latest_write`. Times are those of the store, so clocks don't have to agree.
    """
    stored = spark.read.schema(StructType([*GOLD_SCHEMA.fields]).add(BLANK_PARTITION, "string")).parquet(gold_path)
    newest = stored.agg(F.max("data_version")).first()[0]
    written_at = F.max("written_at")
    files = stored.select(F.coalesce("buchungsmonat", BLANK_PARTITION).alias("buchungsmonat"), "data_version", F.col("_metadata.file_modification_time").alias("written_at"))
    return files.groupBy("buchungsmonat").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("data_version")).alias("data_versions"),
        F.count_if(F.col("data_version") == newest).alias("refreshed_rows"),
        written_at.alias("written_at"),
        (F.lit(True) if written_before is None else written_at > F.lit(written_before)).alias("rewritten"),
    )


def change_feed(old: DataFrame, new: DataFrame) -> DataFrame:
    """The difference of two versions of a table, as whole rows with the number of their
    copies before and after. Rows whose number stays the same are left out. Versions are
    combined before the shuffle, so a row with many copies is one row there."""
    columns = [c for c in new.columns if c != "data_version"]
    counted = [df.select(*columns, F.lit(a).alias("_before"), F.lit(b).alias("_after")) for df, a, b in ((old, 1, 0), (new, 0, 1))]
    both = counted[0].unionByName(counted[1]).groupBy(*columns)
    return both.agg(F.sum("_before").cast("long").alias("copies_before"), F.sum("_after").cast("long").alias("copies_after")).filter("copies_before != copies_after")


def apply_change_feed(table: DataFrame, feed: DataFrame) -> DataFrame:
    """The copy ``table`` of the old version, brought to the new one by removing and adding
    rows as :func:`change_feed` lists them."""
    columns = [c for c in feed.columns if c not in ("copies_before", "copies_after")]
    moved = feed.select(*columns, (F.col("copies_after") - F.col("copies_before")).alias("_n"))
    left = table.select(*columns, F.lit(1).cast("long").alias("_n")).unionByName(moved).groupBy(*columns).agg(F.sum("_n").alias("_n"))
    return left.filter("_n > 0").select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy")).drop("_copy")


def latest_change_feed(history: DataFrame) -> DataFrame:
    """How the newest delivery date changes the gold rows. Other slices than those it
    touches can't change, so only these are computed, before and after."""
    latest = history.agg(F.max("ingestion_date")).first()[0]
    newest = history.filter(F.col("ingestion_date") == F.lit(latest)).select(*CHANNEL_SLICE).distinct()
    part = written(history.join(newest, null_safe_join_on(history, newest, CHANNEL_SLICE), "left_semi"), "change-feed")
    before = part.filter(F.col("ingestion_date") < F.lit(latest))
    return change_feed(month_over_month(before, ""), month_over_month(part, ""))
