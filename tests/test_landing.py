import csv
import datetime as dt
import gzip
import io
import time

from pyspark.sql import functions as F

from bookingflow import jobs
from bookingflow.operators import landing_reports
from bookingflow.sources import landing as L

HEADER = "Vertriebskanal;Produkttyp;Fluggesellschaft;Buchungsmonate;Reisemonate;Personenanzahl;Erlöswert (Tsd. EUR)"
ROOT = "file:///data/landing/FEED1"
T0 = dt.datetime(2025, 3, 1, 12, 0, 0)

# Made-up deliveries for the test, with the defects partners send.
GOOD = (
    HEADER + "\n"
    "Online;Nur Flug;Air A;202502;202503;1,5;2.25\n"
    '"Reisebüro;Partner\nPortal";Hotel;Air B;202502;202504;2;3.5\n'
    "\n"
    "Online;Nur Flug;Air A;202502;202503;1,5;2.25\n"
    "Online;;;202502;202503;;\n"
    "short;row\n"
    "too;many;fields;202502;202503;1;2;3\n"
)
FILES = [
    (1, f"{ROOT}/Vertriebskanal_20250301.csv", T0, None, GOOD.encode("utf-8")),
    (2, f"{ROOT}/Vertriebskanal_20250302.csv", T0 + dt.timedelta(hours=1), "UTF-8", ("﻿" + GOOD.replace("\n", "\r\n")).encode("utf-8")),
    (3, f"{ROOT}/Vertriebskanal_20250303.csv", T0 + dt.timedelta(hours=2), "ISO-8859-1", GOOD.encode("latin-1")),
    (4, f"{ROOT}/Vertriebskanal_20250304.csv", T0 + dt.timedelta(hours=3), None, GOOD.encode("latin-1")),
    (5, f"{ROOT}/Vertriebskanal_20250305.csv", T0 + dt.timedelta(hours=4), None, b""),
    (6, f"{ROOT}/Vertriebskanal_20250306.csv", T0 + dt.timedelta(hours=5), None, (HEADER + "\n\n").encode()),
    (7, f"{ROOT}/Vertriebskanal_20250307.csv.gz", T0 + dt.timedelta(hours=6), None, gzip.compress(GOOD.encode())),
    (8, f"{ROOT}/Airports_20250308.csv", T0 + dt.timedelta(hours=7), None, b"%PDF-1.4\n%binary"),
    (9, f"{ROOT}/Reiseveranstalter_2025x308.xlsx", T0 + dt.timedelta(hours=8), None, b"PK\x03\x04rest"),
    (10, f"{ROOT}/Vertriebskanal_20250301.csv", T0 + dt.timedelta(days=2), None, (GOOD + "Online;Pauschalreise;Air C;202502;202505;3;4\n").encode()),
    (11, f"{ROOT}/Vertriebskanal_20250309.csv", T0 + dt.timedelta(days=3), None, GOOD.encode("utf-8").rstrip(b"\n")),
]
SCHEMA = "file_id bigint, path string, arrived_at timestamp, declared_encoding string, byte_size bigint, content binary"


def zone(spark, files=FILES):
    return spark.createDataFrame([(i, p, t, e, len(c), bytearray(c)) for i, p, t, e, c in files], SCHEMA)


def brute_records(text):
    text = text.lstrip("﻿").replace("\r\n", "\n")
    rows = [r for r in csv.reader(io.StringIO(text), delimiter=";", quotechar='"') if r and any(x.strip() for x in r)]
    return rows[0], [[x if x != "" else None for x in r] for r in rows[1:]]


def test_validation_statuses(spark):
    got = {r.file_id: (r.status, r.n_lines, r.dataset, r.delivery_date) for r in L.validate_deliveries(zone(spark)).collect()}
    assert got[1][0] == "ok" and got[1][2] == "Vertriebskanal" and got[1][3] == dt.date(2025, 3, 1)
    assert got[2][0] == "ok" and got[3][0] == "ok"
    assert got[4][0] == "bad_encoding"  # Latin-1 bytes without a declared charset
    assert got[5][:2] == ("empty", 0) and got[6][:2] == ("empty", 0)
    assert got[7][0] == "wrong_type" and got[8][0] == "wrong_type" and got[9][0] == "wrong_type"
    assert got[9][3] is None
    assert got[1][1] == 7  # physical non-blank lines after the header


def test_header_reports(spark):
    files = [
        (1, f"{ROOT}/Vertriebskanal_20250301.csv", T0, None, "Produkttyp;Vertriebskanal;Fluggesellschaft;Buchungsmonate;Reisemonate;Umsatz;Bemerkung\na;b;c;d;e;f;g\n".encode()),
        (2, f"{ROOT}/Airports_20250301.csv", T0, None, "Reiseveranstalter (X-Trad.);Abflughafen;Zielflughafen;Buchungsmonate;Reisemonate;Personenanzahl;Wert Tsd EUR;Wert-Tsd EUR\na;b;c;d;e;f;g;h\n".encode()),
    ]
    headers = landing_reports.file_headers(L.ok_files(zone(spark, files)))
    drift = {r.file_id: r for r in landing_reports.check_schema_drift(headers).collect()}
    assert drift[1].missing == ["Personenanzahl", "Erlöswert (Tsd. EUR)"] and drift[1].extra == ["Umsatz", "Bemerkung"]
    assert drift[1].reordered and drift[1].drift
    names = {(r.file_id, r.position): r for r in landing_reports.normalize_delivery_headers(headers).collect()}
    assert names[(2, 1)].name == "reiseveranstalter_x_trad_" and names[(2, 7)].collision and names[(2, 8)].collision
    rules = {r.file_id: r for r in landing_reports.locate_revenue_column(headers).collect()}
    assert (rules[1].bronze_rule, rules[1].operator_rule, rules[1].channel_rule) == (None, "Umsatz", None)
    assert (rules[2].bronze_rule, rules[2].operator_rule, rules[2].channel_rule) == (None, None, "Wert Tsd EUR")


def test_record_counts_take_time_in_proportion_to_the_file(spark):
    # A made-up delivery of 20,000 records, every tenth of which is too short.
    lines = ["short" if i % 10 == 0 else "Online;Nur Flug;Air A;202502;202503;1,5;2.25" for i in range(20_000)]
    files = zone(spark, [(1, f"{ROOT}/Vertriebskanal_20250301.csv", T0, None, "\n".join([HEADER, *lines]).encode())])
    began = time.monotonic()
    assert L.with_record_counts(L.rate_files(files)).select("ok_rows", "err_rows").first()[:] == (18_000, 2_000)
    assert time.monotonic() - began < 30


def test_records_without_quotes_split_like_others(spark):
    texts = ["", ";", "a", ";a", "a;", "a;;b", " a ;\tb; ", "a\nb;c", ";;", 'a;"b;c";d', '"";x', 'a"b;c']
    df = spark.createDataFrame([(t,) for t in texts], "record string")
    by_pattern = F.transform(F.regexp_extract_all("record", F.lit(L.FIELD_PATTERN), 0), lambda f: F.nullif(L.unquote(f), F.lit("")))
    for row in df.select("record", L.split_fields(F.col("record")).alias("got"), by_pattern.alias("want")).collect():
        assert row.got == row.want, row.record


def test_landed_files_are_rated_after_they_are_dealt_out(spark, scratch):
    files = [(i, f"{ROOT}/Vertriebskanal_2025030{i}.csv", T0, None, len(GOOD), bytearray(GOOD.encode())) for i in range(1, 4)]
    spark.createDataFrame(files, "file_id long, path string, arrived_at timestamp, declared_encoding string, byte_size long, content binary").write.parquet(f"{scratch}/landing_files.parquet")
    zone, _ = jobs._landed(spark, scratch, "case")
    rated = L.ok_files(zone)
    assert "Exchange" not in rated._jdf.queryExecution().executedPlan().toString()
    assert rated.count() == 3
