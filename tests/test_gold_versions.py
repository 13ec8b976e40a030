"""Withdrawn deliveries, change feeds and partition audits of the gold table, against tables
built from scratch. All deliveries are made up for the test."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bookingflow.operators.momentum import month_over_month
from bookingflow.plans import gold, silver
from bookingflow.sources.sinks import clustered

DAYS = [dt.date(2025, m, 1) for m in range(1, 6)]


def made_up(rng, files, rows=60):
    found = []
    for file, day in files:
        for _ in range(rows):
            month = rng.choice(("202501", "202502", "202503", "202504", "", None))
            number = rng.choice((None, Decimal(rng.randrange(9)) / 2))
            found.append((rng.choice(("Online", None, "")), "Flug", rng.choice("ABC"), month, rng.choice(("202506", None)), number, number, file, day))
    return found + found[:5]


@pytest.fixture()
def history(spark):
    files = [(f"f{i}", DAYS[i // 2]) for i in range(8)]
    rows = made_up(random.Random(1), files) + [("Only", "Flug", "Z", "202612", "202701", Decimal(1), Decimal(2), "f3", DAYS[1])]
    return spark.createDataFrame(rows, gold.SILVER_CHANNEL_SCHEMA)


def counted(df, without=()):
    return Counter(tuple(str(v) for c, v in r.asDict().items() if c not in without) for r in df.collect())


def test_withdrawing_equals_never_having_loaded(spark, history, scratch):
    silver_path, gold_path = f"{scratch}/silver", f"{scratch}/gold"
    silver.write_silver(spark, history, silver_path)
    gold.build_gold(spark, history, gold_path, "r1")
    assert [tuple(r) for r in gold.read_run_metrics(spark, gold_path).collect()] == [("r1", history.count())]
    out = spark.createDataFrame([("f3",), ("f6",), ("f7",), ("never came",)], "input_file string")
    report = gold.withdraw_deliveries(spark, out, silver_path, gold_path, "r1")
    assert {(r.input_file, r.rows) for r in report.collect()} == {("f3", 61), ("f6", 60), ("f7", 60)}
    rest = history.filter(~F.col("input_file").isin("f3", "f6", "f7"))
    assert counted(gold.read_history(spark, silver_path)) == counted(rest)
    assert counted(gold.read_gold(spark, gold_path)) == counted(month_over_month(rest, "r1"))

    at = gold.latest_write(spark, gold_path)
    assert gold.withdraw_deliveries(spark, out, silver_path, gold_path, "r1").count() == 0
    assert gold.latest_write(spark, gold_path) == at

    # A run that stopped after silver is completed by the next one.
    last = spark.createDataFrame([("f0",)], "input_file string")
    silver.write_silver(spark, rest.filter("input_file != 'f0'"), silver_path)
    gold.withdraw_deliveries(spark, last, silver_path, gold_path, "r1")
    assert counted(gold.read_gold(spark, gold_path)) == counted(month_over_month(rest.filter("input_file != 'f0'"), "r1"))

    everything = history.select("input_file").distinct()
    gold.withdraw_deliveries(spark, everything, silver_path, gold_path, "r1")
    assert gold.read_gold(spark, gold_path).count() == gold.read_history(spark, silver_path).count() == 0


def test_a_change_feed_turns_the_old_table_into_the_new_one(history):
    old = month_over_month(history.filter(F.col("ingestion_date") < F.lit(DAYS[3])), "old")
    new = month_over_month(history, "new")
    feed = gold.latest_change_feed(history)
    assert feed.filter("copies_before = copies_after").count() == 0
    assert counted(feed) == counted(gold.change_feed(old, new))
    assert counted(gold.apply_change_feed(old, feed)) == counted(new, ("data_version",))
    only = history.filter(F.col("ingestion_date") == F.lit(DAYS[0]))
    assert gold.latest_change_feed(only).agg(F.sum("copies_before"), F.sum("copies_after")).first()[:] == (0, only.count())


def test_an_audit_shows_what_a_refresh_wrote(spark, history, scratch):
    path = f"{scratch}/gold"
    more = spark.createDataFrame([("New", "Flug", "A", "202502", "202506", None, None, "f9", DAYS[4])], gold.SILVER_CHANNEL_SCHEMA)
    gold.build_gold(spark, history, path, "2025-04-01")
    before = gold.latest_write(spark, path)
    gold.refresh_gold_for_latest(spark, history.union(more), path, "2025-05-01")
    found = {r.buchungsmonat: r for r in gold.partition_audit(spark, path, before).collect()}
    assert set(found) == {"202501", "202502", "202503", "202504", "202612", "", None}
    assert sum(r.rows for r in found.values()) == history.count() + 1
    assert [m for m, r in found.items() if r.rewritten] == [m for m, r in found.items() if r.refreshed_rows] == ["202502"]
    assert found["202502"].data_versions == ["2025-04-01", "2025-05-01"] and found["202502"].refreshed_rows == 1
    assert all(r.rewritten for r in gold.partition_audit(spark, path).collect())


def test_a_large_month_is_shared_out_to_several_tasks(spark, scratch):
    rows = spark.range(0, 40_000, 1, 8).select(F.lit("202501").alias("month"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    try:
        spark.conf.set(size, "256k")
        clustered(rows, "month").write.parquet(f"{scratch}/rows")
    finally:
        spark.conf.unset(size)
    files = spark.read.parquet(f"{scratch}/rows").groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1 and sum(r["count"] for r in files) == 40_000
