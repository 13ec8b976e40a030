import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from bookingflow.operators import momentum
from bookingflow.plans.gold import SILVER_CHANNEL_SCHEMA

SCHEMA = (
    "vertriebskanal string, produkttyp string, fluggesellschaft string, buchungsmonat string, reisemonat string, "
    "personenzahl decimal(18,2), erloeswert_tsd_eur decimal(18,3), input_file string"
)


def d(x):
    return None if x is None else Decimal(x)


def test_change_within_each_slice(spark):
    # Two products of one channel over three booking months, delivered out of order.
    rows = [
        ("Agency", "Package", "North Air", "202411", "202507", d("4"), d("30.000"), "late.csv"),
        ("Agency", "Package", "North Air", "202409", "202507", d("6"), d("40.000"), "a.csv"),
        ("Agency", "Package", "North Air", "202410", "202507", d("6"), d("24.000"), "a.csv"),
        ("Agency", "Hotel", "North Air", "202410", "202507", d("1"), d("0.000"), "a.csv"),
        ("Agency", "Hotel", "North Air", "202411", "202507", d("2"), d("9.250"), "late.csv"),
    ]
    out = momentum.month_over_month(spark.createDataFrame(rows, SCHEMA), "2024-12-02")
    assert {r.data_version for r in out.collect()} == {"2024-12-02"}
    got = {(r.produkttyp, r.buchungsmonat): (r.erloeswert_mom_abs, r.erloeswert_mom_pct, r.mom_prev_missing) for r in out.collect()}
    assert got == {
        ("Package", "202409"): (None, None, True),
        ("Package", "202410"): (d("-16.000"), d("-0.4"), False),
        ("Package", "202411"): (d("6.000"), d("0.25"), False),
        ("Hotel", "202410"): (None, None, True),
        ("Hotel", "202411"): (d("9.250"), None, False),  # no ratio to a zero base
    }


def test_edge_cases(spark):
    rows = [
        ("A", "p", "x", "202501", "202506", d("1"), d("-10.000"), "f"),
        ("A", "p", "x", "202502", "202506", d("1"), d("-5.000"), "f"),  # negative base keeps its sign
        ("B", "p", "x", "202501", "202506", d("1"), None, "f"),
        ("B", "p", "x", "202502", "202506", d("1"), d("5.000"), "f"),  # previous is NULL
        ("B", "p", "x", "202503", "202506", d("1"), None, "f"),  # current is NULL
        ("C", "p", "x", "202501", "202506", d("1"), d("10.000"), "f"),
        ("C", "p", "x", "202503", "202506", d("1"), d("15.000"), "f"),  # month gap bridged
        (None, None, None, None, None, d("1"), d("1.000"), "f"),  # NULL keys form a slice
        (None, None, None, "202501", None, d("1"), d("2.000"), "f"),
    ]
    out = {(r.vertriebskanal, r.buchungsmonat): r for r in momentum.month_over_month(spark.createDataFrame(rows, SCHEMA), "r").collect()}
    assert out[("A", "202502")].erloeswert_mom_abs == Decimal("5.000") and float(out[("A", "202502")].erloeswert_mom_pct) == -0.5
    assert out[("B", "202502")].erloeswert_mom_abs is None and out[("B", "202502")].mom_prev_missing
    assert out[("B", "202503")].erloeswert_mom_abs is None and not out[("B", "202503")].mom_prev_missing
    assert out[("C", "202503")].erloeswert_mom_abs == Decimal("5.000") and float(out[("C", "202503")].erloeswert_mom_pct) == 0.5
    assert out[(None, None)].mom_prev_missing  # a NULL booking month sorts first
    assert out[(None, "202501")].erloeswert_mom_abs == Decimal("1.000")


def _random_silver(spark, n, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        rev = rnd.choice([None, "0.000", "-3.500", "1.250", "10.000", "7.125"])
        rows.append(
            (
                rnd.choice(["Online", "Reisebüro", None, ""]),
                rnd.choice(["Nur Flug", "Pauschalreise"]),
                rnd.choice(["Air A", "Air B", None]),
                rnd.choice(["202501", "202502", "202503", None, "2025-03"]),
                rnd.choice(["202506", "202507"]),
                d(rnd.choice(["1.00", "2.50", None])),
                d(rev),
                rnd.choice(["f1", "f2"]),
                rnd.choice(["2025-02-01", "2025-03-01"]),
            )
        )
    rows += rows[: n // 5]  # repeated rows
    df = spark.createDataFrame(rows, SCHEMA + ", ingestion_date string")
    return df.withColumn("ingestion_date", F.to_date("ingestion_date")).select(*SILVER_CHANNEL_SCHEMA.fieldNames())


def test_equals_plain_window_lag(spark):
    silver = _random_silver(spark, 400, 7)
    got = momentum.month_over_month(silver, "r")
    w = Window.partitionBy(*momentum.CHANNEL_SLICE).orderBy(*momentum.CHANNEL_SEGMENT, *momentum.CHANNEL_WITHIN)
    prev = F.lag("erloeswert_tsd_eur").over(w)
    want = silver.select(
        "vertriebskanal", "produkttyp", "fluggesellschaft", "buchungsmonat", "reisemonat", "personenzahl", "erloeswert_tsd_eur",
        momentum.change_abs("erloeswert_tsd_eur", prev).alias("erloeswert_mom_abs"),
        momentum.change_ratio("erloeswert_tsd_eur", prev).alias("erloeswert_mom_pct"),
        prev.isNull().alias("mom_prev_missing"), "input_file", F.lit("r").alias("data_version"),
    )
    assert got.count() == silver.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_slices_too_large_for_one_task_change_alike(spark, monkeypatch):
    silver = _random_silver(spark, 400, 11)
    plain = momentum.month_over_month(silver, "r")
    sizes = [r[0] for r in silver.groupBy(*momentum.CHANNEL_SLICE).count().select("count").collect()]
    monkeypatch.setattr(momentum, "HOT_ROWS", sorted(sizes)[len(sizes) // 2])
    mixed = momentum.month_over_month(silver, "r")
    monkeypatch.setattr(momentum, "HOT_ROWS", 0)
    for other in (mixed, momentum.month_over_month(silver, "r")):
        assert other.count() == silver.count()
        assert other.exceptAll(plain).count() == 0 and plain.exceptAll(other).count() == 0


def test_large_copy_group_is_expanded_exactly(spark, monkeypatch):
    monkeypatch.setattr(momentum, "COPY_CHUNK", 3)
    rows = [("A", "p", "x", "202501", "202506", d("1"), d("2.000"), "f")] * 10 + [("A", "p", "x", "202502", "202506", d("1"), d("5.000"), "f")]
    out = momentum.month_over_month(spark.createDataFrame(rows, SCHEMA), "r").collect()
    assert len(out) == 11
    jan = [r for r in out if r.buchungsmonat == "202501"]
    assert sum(r.mom_prev_missing for r in jan) == 1 and all(r.erloeswert_mom_abs in (None, Decimal("0.000")) for r in jan)
    assert [r.erloeswert_mom_abs for r in out if r.buchungsmonat == "202502"] == [Decimal("3.000")]


def test_plan_stays_in_the_jvm(spark):
    plan = momentum.month_over_month(_random_silver(spark, 20, 1), "r")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_route_change_with_nan(spark):
    schema = (
        "reiseveranstalter_x_trad_ string, abflughafen string, zielflughafen string, buchungsmonate string, reisemonate string, "
        "input_file string, personenanzahl_num double, erloeswert_tsd_eur double, ingestion_date date"
    )
    import datetime as dt

    day = dt.date(2025, 2, 1)
    rows = [
        ("T", "A", "B", "202501", "202506", "f", 1.0, 2.0, day),
        ("T", "A", "B", "202502", "202506", "f", 1.0, float("nan"), day),
        ("T", "A", "B", "202503", "202506", "f", 1.0, 4.0, day),
        ("T", "A", None, "202501", "202506", "f", 1.0, 0.0, day),
        ("T", "A", None, "202502", "202506", "f", 1.0, 3.0, day),
    ]
    out = {(r.zielflughafen, r.buchungsmonate): r for r in momentum.route_month_over_month(spark.createDataFrame(rows, schema)).collect()}
    import math

    assert math.isnan(out[("B", "202502")].mom_abs) and math.isnan(out[("B", "202503")].mom_pct)
    assert out[(None, "202502")].mom_abs == 3.0 and out[(None, "202502")].mom_pct is None


def test_plan_scans_once_and_shuffles_three_times(spark, scratch):
    rows = [("A", "p", "x", f"2025{m:02d}", "202601", d("1"), d("2.000"), f"f{m % 3}") for m in range(1, 13) for _ in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/silver")
    out = momentum.month_over_month(spark.read.parquet(f"{scratch}/silver"), "r")
    assert len(out.collect()) == len(rows)
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.split("\n") if " Exchange " in line and "ReusedExchange" not in line]
    assert plan.count("Scan parquet") == 1 and len(shuffles) <= 3, plan


def test_rows_of_ordinary_slices_are_moved_once(spark, scratch):
    _random_silver(spark, 400, 5).write.parquet(f"{scratch}/silver")
    out = momentum.month_over_month(spark.read.parquet(f"{scratch}/silver"), "r")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1, plan
