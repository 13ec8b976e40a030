"""One CSV file read by many tasks, against the parser of whole files. All text is made up."""

import datetime as dt
import random
from pathlib import Path
from bookingflow.sources import landing, large_csv
from tests.test_redelivery import HEADER, SCHEMA


def whole(spark, content, encoding="UTF-8"):
    row = (1, "file:///x/Vertriebskanal_20250301.csv", dt.datetime(2025, 5, 1), encoding, len(content), bytearray(content))
    return landing.split_records(landing.rate_files(spark.createDataFrame([row], SCHEMA)))


def test_any_division_gives_the_records_of_the_whole_file(spark, scratch):
    rng = random.Random(11)
    pieces = ["a", "é€", ";", '"', '""', "\n", "\r\n", " ", "word;word", '"x;\ny"', '"' + "long\n" * 60 + '"', "\n\n"]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        for case, size in enumerate((150, 400, 2500)):
            text = "﻿" * (case % 2) + "h1;h2\n" + "".join(rng.choice(pieces) for _ in range(200))
            with open(f"{scratch}/f{case}.csv", "w", encoding="utf-8", newline="") as file:
                file.write(text)
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
            found = large_csv.read_records(spark, f"{scratch}/f{case}.csv").orderBy("start", "n").collect()
            want = [r.raw_record for r in whole(spark, text.encode()).orderBy("record_no").collect()]
            assert [r.raw_record for r in found] == ["h1;h2", *want]
            assert len({r.start for r in found}) > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
