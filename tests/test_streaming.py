import datetime as dt
import time

import pytest

from bookingflow.plans.gold import read_gold
from bookingflow.streaming import gold_stream

SCHEMA = "file_id bigint, path string, arrived_at timestamp, declared_encoding string, byte_size bigint, content binary"
ROOT = "file:///data/landing/FEED1"
HEADER = "Vertriebskanal;Produkttyp;Fluggesellschaft;Buchungsmonate;Reisemonate;Personenanzahl;Erlöswert (Tsd. EUR)\n"


def arrivals(spark, rows):
    return spark.createDataFrame([(i, p, t, None, len(c), bytearray(c)) for i, p, t, c in rows], SCHEMA)


def test_gold_stream_keeps_feeds_that_deliver_on_one_date(spark, scratch):
    day = dt.date(2025, 3, 1)
    for i, feed in enumerate("AB"):
        rows = [(f"Channel {feed}", "Flug", "Air", "202502", "202503", "1", "2", day, f"file:///{feed}/Vertriebskanal_20250301.csv")]
        batch = spark.createDataFrame(rows, gold_stream.CHANNEL_BRONZE_SCHEMA)
        gold_stream.refresh_batch(batch, i, f"{scratch}/silver", f"{scratch}/gold")
        found = read_gold(spark, f"{scratch}/gold").collect()
        assert sorted(r.vertriebskanal for r in found) == [f"Channel {f}" for f in "AB"[: i + 1]]
        assert {r.data_version for r in found} == {"2025-03-01"}


def test_gold_stream_stores_alike_rows_together(spark, scratch):
    day = dt.date(2025, 2, 3)
    rows = [(c, "p", a, "202501", "202502", "1", "1", day, "f1") for a in "yxz" for c in "BAC"]
    batch = spark.createDataFrame(rows, gold_stream.CHANNEL_BRONZE_SCHEMA).coalesce(1)
    gold_stream.refresh_batch(batch, 0, f"{scratch}/silver", f"{scratch}/gold")
    stored = [(r.vertriebskanal, r.fluggesellschaft) for r in spark.read.parquet(f"{scratch}/silver").collect()]
    assert stored == sorted(stored) and len(stored) == len(rows)
