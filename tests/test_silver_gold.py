import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bookingflow import jobs
from bookingflow.operators import momentum
from bookingflow.plans import gold, silver
from bookingflow.plans.datasets import AIRPORTS, SALES_CHANNEL

BRONZE = (
    "Vertriebskanal string, Produkttyp string, Fluggesellschaft string, Buchungsmonate string, Reisemonate string, "
    "Personenanzahl string, erloeswert_tsd_eur_raw string, ingestion_date date, input_file string"
)
D1, D2 = dt.date(2025, 2, 3), dt.date(2025, 3, 4)


def bronze_rows(spark, rows):
    return spark.createDataFrame(rows, BRONZE)


def test_channel_silver_cleaning(spark):
    rows = [
        (" Online ", "Nur Flug", "Air\tA", " 202501", "202503 ", "41,35", "87.416", D1, "f1"),
        ("   ", "x", None, "202501", "202503", "5,", "12,5", D1, "f1"),
        ("Reisebüro ", "x", "Air B", "202513", None, "n/a", "1e3", D1, "f1"),
        ("Online", "Nur Flug", "Air A", "202501", "202503", "12345678901234567", "NaN", D1, "f1"),
    ]
    out = silver.silver_sales_channel(bronze_rows(spark, rows)).collect()
    assert [r.vertriebskanal for r in out] == ["Online", "", "Reisebüro ", "Online"]
    assert out[0].fluggesellschaft == "Air\tA" and out[0].buchungsmonat == "202501" and out[0].reisemonat == "202503"
    assert out[0].personenzahl == Decimal("41.35") and out[0].erloeswert_tsd_eur == Decimal("87.416")
    assert out[1].personenzahl == Decimal("5.00") and out[1].erloeswert_tsd_eur == Decimal("12.500")
    assert out[2].personenzahl is None and out[2].erloeswert_tsd_eur == Decimal("1000.000")
    assert out[3].personenzahl is None and out[3].erloeswert_tsd_eur is None
    m = silver.key_metrics(silver.silver_sales_channel(bronze_rows(spark, rows)), list(SALES_CHANNEL.null_keys)).first()
    assert (m.rows, m.null_key_cols) == (4, 1)


def test_airports_and_operator_silver(spark):
    airports = spark.createDataFrame(
        [("Op ", " FRA ", "   ", "202501", "202502", "1,5", "NaN", D1, "f"), ("Op", "\t", None, "202501", "202502", "x", "2", D1, "f")],
        "Reiseveranstalter_X_Trad string, Abflughafen string, Zielflughafen string, Buchungsmonate string, Reisemonate string, "
        "Personenanzahl string, erloeswert_tsd_eur_raw string, ingestion_date date, input_file string",
    )
    out = silver.silver_airports(airports).collect()
    assert out[0].reiseveranstalter_x_trad_ == "Op" and out[0].abflughafen == "FRA" and out[0].zielflughafen is None
    assert out[1].abflughafen == "\t" and out[0].personenanzahl_num == 1.5
    assert out[0].erloeswert_tsd_eur != out[0].erloeswert_tsd_eur  # NaN
    ops = spark.createDataFrame(
        [(" G ", "B", " 202501", "202502", " 2,5 ", "1.0005", D1, "f")],
        "Reiseveranstalter_Konzern_Ebene string, Reiseveranstalter_Marken_Ebene string, Buchungsmonate string, Reisemonate string, "
        "Personenanzahl string, erloeswert_tsd_eur_raw string, ingestion_date date, input_file string",
    )
    r = silver.silver_tour_operator(ops).first()
    assert r.rv_konzern == " G " and r.buchungsmonat == " 202501" and r.personenzahl == Decimal("2.50") and r.erloeswert_tsd_eur == Decimal("1.001")


def test_operator_silver_without_revenue_fails(spark):
    ops = spark.createDataFrame([("G", "B", "202501", "202502", "1")], "Reiseveranstalter_Konzern_Ebene string, Reiseveranstalter_Marken_Ebene string, Buchungsmonate string, Reisemonate string, Personenanzahl string")
    with pytest.raises(ValueError):
        silver.silver_tour_operator(ops)


def test_silver_rerun_replaces_only_its_date(spark, scratch):
    path = f"{scratch}/silver"
    first = bronze_rows(spark, [("A", "p", "x", "202501", "202502", "1", "1", D1, "f1"), ("B", "p", "x", "202502", "202503", "1", "2", D2, "f2")])
    silver.write_silver(spark, silver.silver_sales_channel(first), path)
    redo = bronze_rows(spark, [("C", "p", "x", "202501", "202502", "1", "9", D1, "f1b")])
    silver.write_silver(spark, silver.silver_sales_channel(redo), path, [D1])
    silver.write_silver(spark, silver.silver_sales_channel(redo), path, [D1])  # rerun changes nothing
    got = sorted((r.vertriebskanal, r.ingestion_date) for r in spark.read.parquet(path).collect())
    assert got == [("B", D2), ("C", D1)]
    empty = bronze_rows(spark, [])
    silver.write_silver(spark, silver.silver_sales_channel(empty), path, [D2])
    got = sorted((r.vertriebskanal, r.ingestion_date) for r in spark.read.parquet(path).collect())
    assert got == [("C", D1)]


def test_alike_rows_of_a_date_are_stored_together(spark, scratch):
    rows = [(c, "p", a, "202501", "202502", "1", "1", D1, "f1") for a in "yxz" for c in "BAC"]
    silver.write_silver(spark, silver.silver_sales_channel(bronze_rows(spark, rows).coalesce(1)), f"{scratch}/silver")
    stored = [(r.vertriebskanal, r.fluggesellschaft) for r in spark.read.parquet(f"{scratch}/silver").collect()]
    assert stored == sorted(stored) and len(stored) == len(rows)


def test_gold_build_and_incremental_refresh(spark, scratch):
    rows = [
        ("A", "p", "x", "202501", "202506", "1", "10", D1, "f1"),
        ("A", "p", "x", "202503", "202506", "1", "15", D1, "f1"),
        ("B", "p", "x", "202501", "202506", "1", "3", D1, "f1"),
        ("A", "p", "x", "202502", "202506", "1", "12", D2, "f2"),  # late row fills the gap
    ]
    hist = silver.silver_sales_channel(bronze_rows(spark, rows))
    path = f"{scratch}/gold"
    gold.build_gold(spark, hist.filter(F.col("ingestion_date") == F.lit(D1)), path, "old")
    fresh = gold.refresh_gold_for_latest(spark, hist, path, "new")
    full = momentum.month_over_month(hist, "new")
    table = gold.read_gold(spark, path)
    assert table.count() == 4
    by = {(r.vertriebskanal, r.buchungsmonat): r for r in table.collect()}
    assert by[("A", "202503")].erloeswert_mom_abs == Decimal("3.000") and by[("A", "202503")].data_version == "new"
    assert by[("B", "202501")].data_version == "old"  # untouched slice left as it was
    assert fresh.count() == 3
    assert full.filter(F.col("vertriebskanal") == "A").exceptAll(fresh).count() == 0
    run = gold.build_gold(spark, hist, path, "2025-03-04")
    assert run.rows == 4
    months = {p.name for p in __import__("pathlib").Path(path).iterdir() if p.name.startswith("buchungsmonat=")}
    assert months == {"buchungsmonat=202501", "buchungsmonat=202502", "buchungsmonat=202503"}


def test_run_metrics_of_a_silver_job(spark, tables_dir):
    bronze = jobs.route_bronze(spark, tables_dir)
    found = {r.ingestion_date: r for r in silver.silver_metrics(bronze, silver.silver_airports(bronze), AIRPORTS).collect()}
    bad = {r.ingestion_date: r for r in jobs.airports_numeric_metrics(spark, tables_dir).collect()}
    assert found.keys() == bad.keys() and sum(r.rows for r in found.values()) == bronze.count()
    assert all((r.rows, r.bad_personen, r.bad_revenue) == tuple(bad[d])[1:] and 0 <= r.null_key_cols <= r.rows for d, r in found.items())
