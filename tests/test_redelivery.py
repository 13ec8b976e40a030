"""The pipeline's entry point when a delivery comes again: every layer holds its latest
arrival alone, and other dates and feeds keep their rows. All deliveries are made up."""

import datetime as dt
import os
from bookingflow.sources.sinks import partition_value

SCHEMA = "file_id bigint, path string, arrived_at timestamp, declared_encoding string, byte_size bigint, content binary"
HEADER = "Vertriebskanal;Produkttyp;Fluggesellschaft;Buchungsmonate;Reisemonate;Personenanzahl;Erlöswert (Tsd. EUR)"
GOOD = ["Online;Nur Flug;Air A;202502;202503;1;2", "Online;Nur Flug;Air A;202501;202503;1;3"]


def test_partition_folders_are_named_as_spark_names_them(spark, scratch):
    values = ["plain", "a b", "file:///x=1%", "q'\"*?\\{[]^#", "ü"]
    spark.createDataFrame([(v, 1) for v in values], "p string, n int").write.partitionBy("p").parquet(f"{scratch}/t")
    assert {f"p={partition_value(v)}" for v in values} <= set(os.listdir(f"{scratch}/t"))
