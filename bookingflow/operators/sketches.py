"""Approximate and sampled summaries, computed in one distributed pass each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingflow.operators.momentum import encoded_key
from bookingflow.sources.sinks import overwrite_partitions

SLICE = ("vertriebskanal", "produkttyp", "fluggesellschaft", "reisemonat")


def approx_distinct_slices(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct slices per booking month (HyperLogLog++, NULL a value)."""
    return silver.groupBy("buchungsmonat").agg(
        F.approx_count_distinct(F.struct(*SLICE), rsd).alias("slices")
    )


# Sketches of 2^14 registers are off by 0.8% on average, however many are merged.
SLICE_SKETCH_BITS = 14


def store_slice_metrics(silver: DataFrame, path: str) -> None:
    """Stores one entry for each ingestion date in ``silver``: its ``rows`` and a sketch of
    the slices among them. Entries of other dates stay, so a new delivery only needs its own
    rows."""
    slice_ = F.xxhash64(F.concat_ws("\0", *[encoded_key(c) for c in SLICE]))
    entries = silver.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(slice_, SLICE_SKETCH_BITS).alias("slices"))
    overwrite_partitions(entries, path, "ingestion_date")


def slices_over_time(spark: SparkSession, path: str) -> DataFrame:
    """Rows and different slices of every delivery date, of the 365 days that end with it and
    of all dates up to it, from the stored metrics alone. Slices are estimates; one that was
    delivered on several dates counts once.

    The windows run over one small entry for each delivery date."""
    entries = spark.read.schema("ingestion_date date, rows long, slices binary").parquet(path)
    dates = Window.orderBy(F.unix_date("ingestion_date"))
    count = lambda frame: F.hll_sketch_estimate(F.hll_union_agg("slices").over(frame))
    return entries.select(
        "ingestion_date",
        "rows",
        F.hll_sketch_estimate("slices").alias("slices"),
        count(dates.rangeBetween(-364, 0)).alias("slices_year"),
        count(dates.rowsBetween(Window.unboundedPreceding, 0)).alias("slices_total"),
    )


def approx_revenue_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate 50th, 90th and 99th revenue percentiles per
    channel; each percentile is an actual revenue value whose rank is within n/accuracy
    of the target."""
    rows = silver.filter(F.col("erloeswert_tsd_eur").isNotNull())
    q = F.percentile_approx("erloeswert_tsd_eur", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("vertriebskanal").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("vertriebskanal", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values of ``column`` that occur in at least ``share`` of all rows (NULL counted in
    the total but never reported), with their counts.

    Counting is a partial aggregation, so it is one pass with map-side combining; the
    counts are exact, which meets any allowed error."""
    per = df.groupBy(column).agg(F.count(F.lit(1)).alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy())
    return per.select(column, "est_rows", total.alias("_n")).filter(
        F.col(column).isNotNull() & (F.col("est_rows") >= F.lit(share) * F.col("_n"))
    ).select(column, "est_rows")


def stratified_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keeps each row independently with probability ``fraction``; as every stratum has
    the same fraction, this is the per-channel stratified draw. The same seed over the
    same input gives the same sample."""
    return df.filter(F.rand(seed) < fraction)
