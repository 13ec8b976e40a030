from decimal import Decimal

import math

from bookingflow.functions.headers import (
    bronze_revenue_header,
    bronze_revenue_header_col,
    channel_revenue_header,
    channel_revenue_header_col,
    normalize_header,
    normalize_header_col,
    operator_revenue_header,
    operator_revenue_header_col,
)
from bookingflow.functions.months import is_valid_month, month_index, month_text
from bookingflow.functions.numbers import is_bad_number, parse_decimal, parse_double
from bookingflow.functions.text import repaired_mojibake
from pyspark.sql import functions as F

NUMBERS = [
    # text, decimal(18,2), double, bad
    ("60,97", Decimal("60.97"), 60.97, False),
    ("160.288", Decimal("160.29"), 160.288, False),
    ("1,005", Decimal("1.01"), 1.005, False),
    ("-1,005", Decimal("-1.01"), -1.005, False),
    (",5", Decimal("0.50"), 0.5, False),
    ("+3", Decimal("3.00"), 3.0, False),
    ("12345678901234567", None, 1.2345678901234568e16, False),
    ("5,", Decimal("5.00"), 5.0, True),
    ("1e3", Decimal("1000.00"), 1000.0, True),
    ("NaN", None, float("nan"), True),
    ("1.234,56", None, None, True),
    ("1_000", None, None, True),
    ("#WERT!", None, None, True),
    ("", None, None, True),
    (None, None, None, True),
    (" 7 ", Decimal("7.00"), 7.0, False),
]


def test_number_rules(spark):
    df = spark.createDataFrame([(t,) for t, *_ in NUMBERS], "t string")
    rows = df.select("t", parse_decimal("t", 18, 2).alias("d"), parse_double("t").alias("f"), is_bad_number("t").alias("bad")).collect()
    for (text, dec, dbl, bad), row in zip(NUMBERS, rows):
        assert row.d == dec, text
        if dbl is not None and math.isnan(dbl):
            assert math.isnan(row.f)
        else:
            assert row.f == dbl, text
        assert row.bad is bad, text


def test_decimal3_overflow_and_rounding(spark):
    df = spark.createDataFrame([("1,0005",), ("-2,0005",), ("123456789012345",), ("1234567890123456",)], "t string")
    got = [r[0] for r in df.select(parse_decimal("t", 18, 3)).collect()]
    assert got == [Decimal("1.001"), Decimal("-2.001"), Decimal("123456789012345.000"), None]


HEADERS = [
    ("Erlöswert (Tsd. EUR)", "erloeswert_tsd_eur"),
    ("Reiseveranstalter (Konzern-Ebene)", "reiseveranstalter_konzern_ebene"),
    ("Reiseveranstalter (X-Trad.)", "reiseveranstalter_x_trad_"),
    ("Größe: a/b", "groesse_a_b"),
    ("Änderung", "änderung"),
    ("  Buchungsmonate ", "buchungsmonate"),
]


def test_header_normalisation_python_and_column_agree(spark):
    for raw, want in HEADERS:
        assert normalize_header(raw) == want
    df = spark.createDataFrame([(r,) for r, _ in HEADERS], "h string")
    got = [r[0] for r in df.select(normalize_header_col("h")).collect()]
    assert got == [w for _, w in HEADERS]


REVENUE = [
    # header, bronze, operator, channel
    ("Erlöswert (Tsd. EUR)", True, True, True),
    ("ErlÃ¶swert (Tsd. EUR)", True, True, True),
    ("Erloeswert", True, True, True),
    ("Umsatz", False, True, False),
    ("Wert Tsd EUR", False, False, True),
]


def test_revenue_rules(spark):
    for header, b, o, c in REVENUE:
        names = ["Vertriebskanal", header]
        assert (bronze_revenue_header(names) == header) is b
        assert (operator_revenue_header(names) == header) is o
        assert (channel_revenue_header([normalize_header(n) for n in names]) == normalize_header(header)) is c
    df = spark.createDataFrame([(["Vertriebskanal", h],) for h, *_ in REVENUE], "names array<string>")
    rows = df.select(
        bronze_revenue_header_col(F.col("names")).alias("b"),
        operator_revenue_header_col(F.col("names")).alias("o"),
        channel_revenue_header_col(F.col("names")).alias("c"),
    ).collect()
    for (header, b, o, c), row in zip(REVENUE, rows):
        assert (row.b == header) is b and (row.o == header) is o and (row.c == header) is c


def test_leftmost_revenue_header_wins():
    assert bronze_revenue_header(["Niederlassung", "Erlöswert (Tsd. EUR)"]) == "Erlöswert (Tsd. EUR)"
    assert bronze_revenue_header(["Niederlassung", "Erloeswert"]) == "Niederlassung"


def test_months(spark):
    df = spark.createDataFrame([("202501",), (" 202512 ",), ("202513",), ("2025-03",), ("Jan 2025",), (None,), ("\t202501",)], "m string")
    rows = df.select(is_valid_month("m").alias("v"), month_index("m").alias("i")).collect()
    assert [r.v for r in rows] == [True, True, False, False, False, False, False]
    assert rows[0].i == 2025 * 12 + 1
    back = spark.range(1).select(month_text(F.lit(2025 * 12 + 12)).alias("t"), month_text(F.lit(2026 * 12 + 1)).alias("u")).first()
    assert (back.t, back.u) == ("202512", "202601")


def test_mojibake_repair(spark):
    # Made-up key values: UTF-8 text read as Latin-1, and correct values.
    rows = [("ReisebÃ¼ro", "Reisebüro"), ("Reisebüro", None), ("Online", None), ("Ã", None), ("Grüße €", None)]
    df = spark.createDataFrame([(r,) for r, _ in rows], "v string")
    got = [r[0] for r in df.select(repaired_mojibake("v")).collect()]
    assert got == [w for _, w in rows]
