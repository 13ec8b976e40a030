"""The latest-delivered view of the channel silver data.

A partner re-reports part of a month in a later correction delivery, so one slice and
booking month can occur several times across files. The snapshot keeps, per slice and
booking month, only the most recently delivered row: the latest ``ingestion_date``, then
the greatest ``input_file``, then the largest revenue and passengers (NULL lowest).

The choice is a ``max`` over a struct, for which Spark sorts the rows of a task. How many
rows those are mustn't depend on how well a table is compressed, so the number of tasks
follows from the number of rows. Rows are dealt out in short runs and reduced within these,
which makes a hot group small; then the rows of a slice meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = ("vertriebskanal", "produkttyp", "fluggesellschaft", "reisemonat")
SNAPSHOT_KEY = (*SLICE, "buchungsmonat")
SNAPSHOT_ORDER = ("ingestion_date", "input_file", "erloeswert_tsd_eur", "personenzahl")
SILVER_CHANNEL_COLUMNS = (
    "vertriebskanal",
    "produkttyp",
    "fluggesellschaft",
    "buchungsmonat",
    "reisemonat",
    "personenzahl",
    "erloeswert_tsd_eur",
    "input_file",
    "ingestion_date",
)


# Rows of one run are 2 to the power of this, at most.
RUN_BITS = 14
# Rows that one task sorts, about.
TASK_ROWS = 1 << 19


def sorting_tasks(rows: DataFrame) -> int:
    """Number of tasks that share the sorting of ``rows``. Counting these runs a job, which
    reads no column of a stored table."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))


def numbered_runs(rows: DataFrame, tasks: int) -> DataFrame:
    """The same rows in ``tasks`` partitions of even size, whatever their values: runs of
    neighbouring rows are dealt out, which stay well compressed. ``_run`` numbers them."""
    run = F.shiftright(F.monotonically_increasing_id(), RUN_BITS)
    return rows.withColumn("_run", run).repartition(tasks, "_run")


def dealt_in_runs(rows: DataFrame) -> DataFrame:
    """:func:`numbered_runs` for as many tasks as the rows need, without the numbers."""
    return numbered_runs(rows, sorting_tasks(rows)).drop("_run")


def latest_slice_month_snapshot(silver: DataFrame) -> DataFrame:
    """One row per slice and booking month: the most recently delivered silver row. All rows
    of a slice are in one partition. Counts the rows of ``silver`` first."""
    tasks = sorting_tasks(silver)
    dealt = numbered_runs(silver.select(*SILVER_CHANNEL_COLUMNS), tasks)
    # Sorting by one number first is much faster than by texts that often start alike.
    key = [F.xxhash64(*SNAPSHOT_KEY).alias("_hash"), *SNAPSHOT_KEY]
    in_run = dealt.groupBy("_run", *key).agg(F.max(F.struct(*SNAPSHOT_ORDER)).alias("_best"))
    by_slice = in_run.repartition(tasks, *SLICE)
    picked = by_slice.groupBy("_hash", *SNAPSHOT_KEY).agg(F.max("_best").alias("_best"))
    return picked.select(
        *[F.col(f"_best.{c}").alias(c) if c in SNAPSHOT_ORDER else F.col(c) for c in SILVER_CHANNEL_COLUMNS]
    )


def merge_into_snapshot(snapshot: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert of one delivery's silver rows into a snapshot: every group the delivery
    contains is replaced by its newest row. Merging deliveries one by one in delivery
    order gives the same table as :func:`latest_slice_month_snapshot` over all of them."""
    return latest_slice_month_snapshot(snapshot.select(*SILVER_CHANNEL_COLUMNS).unionByName(delivery.select(*SILVER_CHANNEL_COLUMNS)))
