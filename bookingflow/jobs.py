"""Runnable jobs over a folder of tables.

Each function takes a Spark session and a folder holding the bronze tables
(``channel_rows``, ``route_rows``, ``operator_rows``) and the landing zone
(``landing_files``) as Parquet, and returns the job's result as a DataFrame. Jobs that
write tables write them to a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.operators import analytics, entities, graph, landing_reports, momentum, planning, quality, sketches, snapshot, timeseries
from bookingflow.plans import gold, pipeline, runs, silver
from bookingflow.plans.datasets import AIRPORTS, SALES_CHANNEL, TOUR_OPERATOR, DatasetSpec
from bookingflow.plans.workspace import new_run_dir, written
from bookingflow.sources import landing as landing_source
from bookingflow.sources.sinks import marked_blanks, overwrite_partitions, read_partitioned, write_json_lines


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def channel_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "channel_rows")


def route_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "route_rows")


def operator_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "operator_rows")


def channel_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales-channel silver rows of every delivery (not written)."""
    return silver.silver_sales_channel(channel_bronze(spark, tables_dir))


def airports_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_airports(route_bronze(spark, tables_dir))


def operator_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_tour_operator(operator_bronze(spark, tables_dir))


def today() -> str:
    """The run id of jobs that are given none."""
    return dt.date.today().isoformat()


# --- silver -----------------------------------------------------------------------


def _silver_job(spark: SparkSession, bronze: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Writes a silver table, and beside it the run metrics of each delivery date: rows,
    rows with a missing key and, for routes, bad numbers."""
    root = new_run_dir(spark, "silver")
    path = f"{root}/{spec.table}"
    silver.write_silver(spark, silver.to_silver(bronze, spec), path)
    rows = spark.read.parquet(path).select(*spec.columns)
    silver.silver_metrics(bronze, rows, spec).write.parquet(f"{root}/{spec.table}_metrics")
    return rows


def silver_sales_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the typed sales-channel silver table (partitioned by ingestion date) and
    returns it: keys and months trimmed of spaces, passengers and revenue parsed."""
    return _silver_job(spark, channel_bronze(spark, tables_dir), SALES_CHANNEL)


def silver_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the silver airports table: trimmed keys, blank airports NULL,
    figures as doubles."""
    return _silver_job(spark, route_bronze(spark, tables_dir), AIRPORTS)


def silver_tour_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the silver tour-operator table: untrimmed text, figures parsed."""
    return _silver_job(spark, operator_bronze(spark, tables_dir), TOUR_OPERATOR)


def silver_key_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and rows with a missing key per dataset and delivery date."""
    ch = silver.key_metrics(channel_silver(spark, tables_dir), list(SALES_CHANNEL.null_keys))
    ap = silver.key_metrics(airports_silver(spark, tables_dir), list(AIRPORTS.null_keys))
    return ch.select(F.lit("Vertriebskanal").alias("dataset"), "*").unionByName(
        ap.select(F.lit("Airports").alias("dataset"), "*")
    )


def airports_numeric_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route delivery date: rows, and rows whose passenger or revenue text is not a
    plain number."""
    bronze = silver.prepare_bronze(route_bronze(spark, tables_dir), AIRPORTS)
    return silver.numeric_metrics(bronze, dict(AIRPORTS.number_checks)).select(
        "ingestion_date", "rows", "bad_personen", "bad_revenue"
    )


# --- gold -------------------------------------------------------------------------


def month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue change from the previous booking-month row of each slice, run id ``run-1``."""
    return momentum.month_over_month(channel_silver(spark, tables_dir), "run-1")


def build_gold(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Rebuilds ``fact_booking_momentum`` from the whole silver history, run id ``run_id``
    or today's date, writes it by booking month and returns the written table."""
    root = new_run_dir(spark, "gold")
    silver_path = f"{root}/silver/{SALES_CHANNEL.table}"
    silver.write_silver(spark, silver.silver_sales_channel(channel_bronze(spark, tables_dir)), silver_path)
    history = gold.read_history(spark, silver_path)
    return gold.build_gold(spark, history, f"{root}/gold/{gold.GOLD_TABLE}", run_id or today()).table


def incremental_gold_refresh(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Gold rows of the slices the newest delivery touches, recomputed from the whole
    history; the gold table is rewritten only in the booking months holding them."""
    root = new_run_dir(spark, "gold-refresh")
    silver_path = f"{root}/silver/{SALES_CHANNEL.table}"
    gold_path = f"{root}/gold/{gold.GOLD_TABLE}"
    silver.write_silver(spark, silver.silver_sales_channel(channel_bronze(spark, tables_dir)), silver_path)
    history = gold.read_history(spark, silver_path)
    latest = history.agg({"ingestion_date": "max"}).collect()[0][0]
    # The gold table as it stood before the newest delivery, then the refresh.
    gold.build_gold(spark, history.filter(history["ingestion_date"] < latest), gold_path, "previous")
    return gold.refresh_gold_for_latest(spark, history, gold_path, run_id or today())


def gold_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold rows, with their numbers of copies, that a downstream copy has to remove and
    to add after the newest delivery date."""
    return gold.latest_change_feed(written(channel_silver(spark, tables_dir), "silver"))


def gold_partition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, data versions and write time of every gold partition after the newest delivery
    date came in by a refresh."""
    root = new_run_dir(spark, "audit")
    silver_path, gold_path = f"{root}/silver/{SALES_CHANNEL.table}", f"{root}/gold/{gold.GOLD_TABLE}"
    silver.write_silver(spark, channel_silver(spark, tables_dir), silver_path)
    history = gold.read_history(spark, silver_path)
    dates = history.select("ingestion_date").distinct().orderBy(F.col("ingestion_date").desc()).limit(2).collect()
    if not dates:
        gold.build_gold(spark, history, gold_path, today())
        return gold.partition_audit(spark, gold_path)
    latest, before = dates[0][0], dates[-1][0]
    gold.build_gold(spark, history.filter(F.col("ingestion_date") < F.lit(latest)), gold_path, before.isoformat())
    written_before = gold.latest_write(spark, gold_path)
    gold.refresh_gold_for_latest(spark, history, gold_path, latest.isoformat())
    return gold.partition_audit(spark, gold_path, written_before)


def withdraw_bad_deliveries(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Loads every sales-channel delivery into silver and gold, takes those that the quality
    gate rates ``drop`` out again and returns the gold table. The withdrawn deliveries and
    their row counts are stored beside it."""
    root = new_run_dir(spark, "withdraw")
    silver_path, gold_path = f"{root}/silver/{SALES_CHANNEL.table}", f"{root}/gold/{gold.GOLD_TABLE}"
    run_id = run_id or today()
    silver.write_silver(spark, channel_silver(spark, tables_dir), silver_path)
    gold.build_gold(spark, gold.read_history(spark, silver_path), gold_path, run_id)
    bad = quality_gate(spark, tables_dir).filter("decision = 'drop'")
    gold.withdraw_deliveries(spark, bad, silver_path, gold_path, run_id).write.parquet(f"{root}/withdrawn")
    return gold.read_gold(spark, gold_path)


def route_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold change rule applied to route slices of the airports silver data."""
    return momentum.route_month_over_month(airports_silver(spark, tables_dir))


# --- snapshot and reports over it ---------------------------------------------------



def channel_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.latest_slice_month_snapshot(channel_silver(spark, tables_dir))


def latest_slice_month_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slice and booking month, the most recently delivered channel row."""
    return channel_snapshot(spark, tables_dir)


def channel_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers, revenue and cancellations per channel and booking month."""
    return analytics.channel_monthly_totals(channel_snapshot(spark, tables_dir))


def revenue_rollup_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per booking month for all combinations of channel, product and airline."""
    return analytics.revenue_rollup_cube(channel_snapshot(spark, tables_dir))


def top_airlines_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five airlines with the highest revenue in each booking month."""
    return analytics.top_airlines_per_month(channel_snapshot(spark, tables_dir), 5)


def cancellation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of gross revenue cancelled per channel and booking month."""
    return analytics.cancellation_share(channel_snapshot(spark, tables_dir))


def booking_lead_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, passengers and revenue by product and booking lead in months."""
    return analytics.booking_lead_time_profile(channel_snapshot(spark, tables_dir))


def year_over_year_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel revenue per month against the same month a year earlier."""
    return analytics.year_over_year_revenue(channel_snapshot(spark, tables_dir))


def rolling_three_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing three-month channel revenue."""
    return analytics.rolling_three_month_revenue(channel_snapshot(spark, tables_dir))


def revenue_per_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average revenue per passenger by product and booking month."""
    return analytics.revenue_per_passenger(channel_snapshot(spark, tables_dir))


def route_revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers and revenue per route and booking month."""
    return analytics.route_revenue_totals(airports_silver(spark, tables_dir))


def top_routes_per_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tour operator's three busiest routes by passengers."""
    return analytics.top_routes_per_operator(airports_silver(spark, tables_dir), 3)


def brand_share_within_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's share of its group's revenue per booking month."""
    return analytics.brand_share_within_group(operator_silver(spark, tables_dir))


def monthly_dataset_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers and revenue per booking month as each of the three datasets reports them."""
    return analytics.monthly_dataset_totals(
        channel_silver(spark, tables_dir), airports_silver(spark, tables_dir), operator_silver(spark, tables_dir)
    )


def calendar_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change against the calendar previous booking month on the snapshot."""
    return analytics.calendar_month_over_month(channel_snapshot(spark, tables_dir))


def dense_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free monthly revenue series per slice."""
    return analytics.dense_monthly_series(channel_snapshot(spark, tables_dir))


def slice_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking months missing inside each slice's span."""
    return analytics.slice_month_gaps(channel_silver(spark, tables_dir))


# --- quality ------------------------------------------------------------------------

BRONZE_TABLES = {"Vertriebskanal": "channel_rows", "Airports": "route_rows", "Reiseveranstalter": "operator_rows"}


def fill_and_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver channel rows with missing keys and figures filled and flagged."""
    return quality.fill_and_flag(channel_silver(spark, tables_dir))


def limit_text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver channel rows with over-long keys cut to 100 characters and flagged."""
    return quality.limit_text_length(channel_silver(spark, tables_dir), 100)


def require_critical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The critical-column report of the three bronze tables. The pipeline step
    :func:`bookingflow.operators.quality.require_critical` fails a run on it."""
    out = None
    for table, cols in quality.CRITICAL_COLUMNS.items():
        rep = quality.critical_report(table, read_table(spark, tables_dir, table), cols + quality.CRITICAL_FOR_ALL)
        out = rep if out is None else out.unionByName(rep)
    return out


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept, quarantine or drop decision per sales-channel delivery."""
    bronze = channel_bronze(spark, tables_dir)
    bad = quality.bad_row(["Vertriebskanal", "Fluggesellschaft"], ["Personenanzahl", "erloeswert_tsd_eur_raw"])
    return quality.quality_gate(bronze, bad).select(
        "input_file", "ingestion_date", "rows", "bad_rows", "bad_share", "decision"
    )


def duplicate_slice_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slices and booking months delivered more than once."""
    return quality.duplicate_slice_months(channel_silver(spark, tables_dir))


def repeated_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per delivered file of each bronze table."""
    out = None
    for table in BRONZE_TABLES.values():
        rep = quality.repeated_row_report(table, read_table(spark, tables_dir, table))
        out = rep if out is None else out.unionByName(rep)
    return out


def invalid_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid month texts per bronze table and column."""
    out = None
    for table in BRONZE_TABLES.values():
        rep = quality.invalid_month_report(table, read_table(spark, tables_dir, table))
        out = rep if out is None else out.unionByName(rep)
    return out


def travel_before_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per booking month whose travel month is earlier."""
    return quality.travel_before_booking(channel_silver(spark, tables_dir))


def sign_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per delivery whose passengers and revenue have opposite signs."""
    return quality.sign_mismatch_rows(channel_silver(spark, tables_dir))


def late_row_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of late-reported rows per sales-channel delivery."""
    return quality.late_row_share(channel_silver(spark, tables_dir)).select(
        "input_file", "ingestion_date", "rows", "late_rows", "future_rows", "late_share"
    )


def _all_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for dataset, table in BRONZE_TABLES.items():
        d = quality.deliveries_of(read_table(spark, tables_dir, table), dataset)
        out = d if out is None else out.unionByName(d)
    return out


def delivery_volume_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's row count against the dataset's previous delivery."""
    return quality.delivery_volume_change(_all_deliveries(spark, tables_dir))


def missing_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery months with no or several deliveries per dataset."""
    return quality.missing_deliveries(_all_deliveries(spark, tables_dir))


# --- landing zone -------------------------------------------------------------------


def landing_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrivals, dealt out to all cores: compressed, hundreds of files fit in one part of
    the table, which one task would parse alone."""
    return read_table(spark, tables_dir, "landing_files").repartition(4 * spark.sparkContext.defaultParallelism, "file_id")


def _landed(spark: SparkSession, tables_dir: str, name: str) -> tuple[DataFrame, str]:
    """The landing zone, with each file written to its path under a fresh run folder. It is
    stored as dealt out, or Spark would rate the files before it deals out those that are left."""
    root = new_run_dir(spark, name)
    zone = written(landing_zone(spark, tables_dir), name)
    landing_source.land_files(zone, f"{root}/landing").count()
    return zone, root


def validate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, charset and emptiness status of every landing file."""
    zone, _ = _landed(spark, tables_dir, "validate")
    return landing_source.validate_deliveries(zone)


def parse_landing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every valid landing file with its field count."""
    ok, records = pipeline.parse_landing(landing_zone(spark, tables_dir))
    return records.select("file_id", "record_no", "fields", "n_fields", "header_fields")


def _latest_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return pipeline.parse_landing(landing_source.latest_arrivals(landing_zone(spark, tables_dir)))


def quarantine_malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed records of the landing zone with their raw text and lineage, written to the
    quarantine as JSON lines and read from there."""
    _, records = _latest_records(spark, tables_dir)
    layout, by = pipeline.Layout(new_run_dir(spark, "quarantine")), pipeline.BRONZE_PARTITIONS
    write_json_lines(landing_source.quarantine_rows(records).select(*by, "input_file", "raw_record"), layout.quarantine, by)
    return pipeline.read_quarantine(spark, layout).select("ingestion_date", "input_file", "raw_record")


def delivery_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good and malformed records per ingested file."""
    ok, records = _latest_records(spark, tables_dir)
    return landing_source.delivery_row_counts(records, ok)


def malformed_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed records per ingested file with too few and too many fields."""
    _, records = _latest_records(spark, tables_dir)
    return landing_reports.malformed_reason_counts(records)


def _ok_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_reports.file_headers(landing_source.ok_files(landing_zone(spark, tables_dir)))


def normalize_delivery_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered header name with its snake-cased column name."""
    return landing_reports.normalize_delivery_headers(_ok_headers(spark, tables_dir))


def locate_revenue_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue column each header rule picks, per valid file."""
    return landing_reports.locate_revenue_column(_ok_headers(spark, tables_dir))


def check_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, extra and reordered columns per delivery of a known dataset."""
    return landing_reports.check_schema_drift(_ok_headers(spark, tables_dir))


def identical_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals whose bytes equal an earlier arrival's."""
    return landing_reports.identical_deliveries(landing_zone(spark, tables_dir))


def redelivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records added and removed by each redelivery of a path."""
    ok, records = pipeline.parse_landing(landing_zone(spark, tables_dir))
    return landing_reports.redelivery_diff(records, ok)


def ingest_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands every valid delivery into bronze (and the quarantine) and returns the bronze
    rows written."""
    zone, root = _landed(spark, tables_dir, "ingest")
    bronze = pipeline.ingest_bronze(spark, zone, pipeline.Layout(root))
    return bronze.select("ingestion_date", "input_file", "fields")


def rescue_misencoded_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the valid deliveries, then those rejected for their charset as windows-1252, and
    returns the bronze rows of the latter."""
    zone, root = _landed(spark, tables_dir, "rescue")
    layout = pipeline.Layout(root)
    pipeline.ingest_bronze(spark, zone, layout)
    return pipeline.rescue_misencoded(spark, zone, layout).select("ingestion_date", "input_file", "fields")


def run_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs every valid landing file, in order of arrival, through bronze, silver and, for
    sales channels, gold, and reports the rows that each run found in the tables."""
    zone, root = _landed(spark, tables_dir, "runs")
    return runs.run_report(zone, runs.run_deliveries(spark, zone, pipeline.Layout(root)))


def resume_stopped_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops a run over the landing zone after the bronze stage of the file in its middle,
    completes it with a second run and returns the ledger of finished stages."""
    zone, root = _landed(spark, tables_dir, "resume")
    layout = pipeline.Layout(root)
    ok = [f["file_id"] for f in runs.arrivals(zone) if f["status"] == "ok"]
    if ok:
        runs.run_deliveries(spark, zone, layout, until=(ok[(len(ok) - 1) // 2], "bronze"))
    return runs.run_deliveries(spark, zone, layout).filter("error is null").select("file_id", "stage", "run", "rows")


def gated_landing_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes arriving sales-channel files only if they pass the quality gate, and reports
    the outcome of each with the rows in gold after it."""
    zone, root = _landed(spark, tables_dir, "gated")
    return runs.run_gated(spark, zone, pipeline.Layout(root)).select("file_id", "path", "outcome", "records", "bad_share", "published_rows")


def backfill_landing_zone(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Reprocesses the whole landing zone and returns the silver sales-channel table."""
    zone, root = _landed(spark, tables_dir, "backfill")
    return pipeline.backfill(spark, zone, pipeline.Layout(root), run_id or today())


def landing_folder_to_gold(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Writes the landing zone's files to a folder, starts from that folder alone with the
    charset declared for each file, and returns the gold table of all its deliveries."""
    root = new_run_dir(spark, "folder")
    zone = landing_zone(spark, tables_dir)
    declared = written(landing_source.land_files(zone, f"{root}/landing").join(zone.select("file_id", "path", "declared_encoding"), "file_id"), "declared")
    declared = declared.select(landing_source.local_form(F.col("location")).alias("_at"), F.col("path").alias("_path"), F.col("declared_encoding").alias("_charset"))
    found = landing_source.read_landing_folder(spark, f"{root}/landing").withColumn("_at", landing_source.local_form(F.col("path")))
    files = found.join(declared, "_at").withColumns({"path": F.col("_path"), "declared_encoding": F.col("_charset")})
    return pipeline.run_all(spark, files.select(*landing_source.LANDING_COLUMNS), pipeline.Layout(f"{root}/tables"), run_id or today())


# --- entities, networks, sketches and series ----------------------------------------

KEY_COLUMNS = {
    "channel_rows": ["Vertriebskanal", "Produkttyp", "Fluggesellschaft"],
    "route_rows": ["Reiseveranstalter_X_Trad", "Abflughafen", "Zielflughafen"],
    "operator_rows": ["Reiseveranstalter_Konzern_Ebene", "Reiseveranstalter_Marken_Ebene"],
}


def repair_mojibake_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values whose UTF-8 text was read as Latin-1, with the repaired spelling."""
    out = None
    for table, cols in KEY_COLUMNS.items():
        rep = entities.mojibake_report(table, read_table(spark, tables_dir, table), cols)
        out = rep if out is None else out.unionByName(rep)
    return out


def canonicalize_key_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline spellings grouped into entities with a canonical spelling."""
    return entities.canonicalize_spellings(channel_bronze(spark, tables_dir), "Fluggesellschaft")


def _route_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    ap = airports_silver(spark, tables_dir)
    return ap.filter(ap["abflughafen"].isNotNull() & ap["zielflughafen"].isNotNull())


def route_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of airports linked by any delivered route."""
    comps = graph.connected_components(_route_edges(spark, tables_dir), "abflughafen", "zielflughafen")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("airport"), "component", "component_size")


def airport_hub_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports ranked by a passenger-weighted random-walk score over the route network."""
    from pyspark.sql import Window
    rows = _route_edges(spark, tables_dir)
    pax = F.col("personenanzahl_num")
    rows = rows.filter((pax > 0) & ~F.isnan(pax))
    scores = graph.weighted_pagerank(rows, "abflughafen", "zielflughafen", "personenanzahl_num")
    w = Window.orderBy(F.col("score").desc(), F.col("node").asc())
    return scores.select(F.col("node").alias("airport"), "score", F.row_number().over(w).alias("rank"))


def approx_distinct_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct slices per booking month."""
    return sketches.approx_distinct_slices(channel_silver(spark, tables_dir))


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate revenue median, 90th and 99th percentile per channel."""
    return sketches.approx_revenue_quantiles(channel_silver(spark, tables_dir))


def heavy_hitter_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines with at least one percent of all sales-channel rows."""
    return sketches.heavy_hitters(channel_silver(spark, tables_dir), "fluggesellschaft", 0.01)


def stratified_row_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-percent sample of the sales-channel silver rows per channel (seed 42)."""
    return sketches.stratified_sample(channel_silver(spark, tables_dir), 0.01, 42)


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_channel_revenue(channel_snapshot(spark, tables_dir))


def revenue_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel months whose revenue deviates strongly by a robust z-score."""
    return timeseries.revenue_anomaly_flags(_monthly(spark, tables_dir))


def cancellation_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of the cancellation share per channel."""
    return timeseries.cancellation_trend(analytics.cancellation_share(channel_snapshot(spark, tables_dir)))


def seasonality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal revenue index per product and calendar month."""
    return timeseries.seasonality_profile(channel_snapshot(spark, tables_dir))


def seasonal_naive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next three months' channel revenue, repeating the same months a year earlier."""
    return timeseries.seasonal_naive_forecast(_monthly(spark, tables_dir), 3)


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend-plus-season forecast of the next six months' channel revenue."""
    return timeseries.revenue_forecast(_monthly(spark, tables_dir), 6)


def revenue_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the revenue forecast per channel over the last twelve booking months."""
    return timeseries.revenue_forecast_backtest(_monthly(spark, tables_dir), 12)


def booking_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings so far per product and travel month against a year earlier."""
    return analytics.booking_pace(channel_snapshot(spark, tables_dir))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each delivery changed the revenue already reported for a booking month."""
    return analytics.revenue_restatements(channel_silver(spark, tables_dir))


def travel_month_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers and revenue that coming travel months will end up with, per product."""
    return planning.travel_month_outlook(channel_snapshot(spark, tables_dir))


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, price and mix behind each channel's revenue change within a year."""
    return planning.revenue_change_drivers(channel_snapshot(spark, tables_dir))


def delivered_slices_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different slices per delivery date, year and in total, from stored metrics."""
    path = new_run_dir(spark, "slice-metrics")
    sketches.store_slice_metrics(channel_silver(spark, tables_dir), path)
    return sketches.slices_over_time(spark, path)


def number_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each parsing rule makes of every distinct delivered number text."""
    return quality.number_parse_audit({t: read_table(spark, tables_dir, t) for t in BRONZE_TABLES.values()})


def layer_reconciliation(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Per delivery date, the sales-channel row counts of the written bronze, silver and
    gold tables."""
    root = new_run_dir(spark, "reconcile")
    silver_path = f"{root}/silver/{SALES_CHANNEL.table}"
    gold_path = f"{root}/gold/{gold.GOLD_TABLE}"
    bronze = channel_bronze(spark, tables_dir)
    silver.write_silver(spark, silver.silver_sales_channel(bronze), silver_path)
    history = gold.read_history(spark, silver_path)
    built = gold.build_gold(spark, history, gold_path, run_id or today())
    return quality.layer_reconciliation(bronze, history, built.table)


def star_schema_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the channel snapshot as dimension tables and a fact table partitioned by
    booking month, and returns the fact table."""
    from bookingflow.operators import star

    root = new_run_dir(spark, "star")
    dims, fact = star.star_schema(channel_snapshot(spark, tables_dir))
    for name, d in dims.items():
        d.write.mode("overwrite").parquet(f"{root}/{name}")
    overwrite_partitions(marked_blanks(fact, "buchungsmonat"), f"{root}/fact_booking", "buchungsmonat")
    return read_partitioned(spark, fact.schema, f"{root}/fact_booking", "buchungsmonat")
