"""Reports against values computed by hand, on rows made up for the test."""

import datetime as dt
from decimal import Decimal as D

from bookingflow.operators import analytics, quality

SILVER = (
    "vertriebskanal string, produkttyp string, fluggesellschaft string, buchungsmonat string, reisemonat string, "
    "personenzahl decimal(18,2), erloeswert_tsd_eur decimal(18,3), input_file string, ingestion_date date"
)
FEB24, FEB25 = dt.date(2024, 2, 1), dt.date(2025, 2, 1)
ROWS = [
    ("On", "P", "A", "202401", "202403", D(2), D(10), "f1", FEB24),
    ("On", "P", "A", "202402", "202403", D(1), D(-4), "f1", FEB24),
    ("On", "P", None, "202402", "202402", D(3), D(20), "f1", FEB24),
    ("On", "H", "B", "202501", "202412", D(-1), D(7), "f2", FEB25),
    ("On", "H", "B", "202501", "202412", D(-1), D(7), "f2", FEB25),
    (None, "H", "B", "202501", "x", None, D(5), "f2", FEB25),
    ("", "H", "B", "2025-1", "202502", D(1), None, "f2", FEB25),
    ("On", "P", "A", "202502", "202504", D(0), None, "f2", FEB25),
]


def same(frame, want):
    got = [tuple(r) for r in frame.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def silver(spark):
    return spark.createDataFrame(ROWS, SILVER)


def test_revenue_reports(spark):
    rows = silver(spark)
    same(analytics.cancellation_share(rows), [("On", "202401", 10, 0, 0.0), ("On", "202402", 20, 4, 0.2), ("On", "202501", 14, 0, 0.0), (None, "202501", 5, 0, 0.0)])
    same(analytics.booking_lead_time_profile(rows), [("P", 2, 2, D("2.00"), D("10.000")), ("P", 1, 1, D("1.00"), D("-4.000")), ("P", 0, 1, D("3.00"), D("20.000")), ("H", -1, 2, D("-2.00"), D("14.000"))])
    same(analytics.revenue_per_passenger(rows), [("P", "202401", D("2.00"), D("10.000"), 5.0), ("P", "202402", D("4.00"), D("16.000"), 4.0), ("H", "202501", D("-2.00"), D("14.000"), -7.0)])
    same(
        analytics.year_over_year_revenue(rows),
        [("On", "202401", D("10.000"), None, None), ("On", "202402", D("16.000"), None, None), ("On", "202501", D("14.000"), D("10.000"), 0.4), ("On", "202502", None, D("16.000"), None), (None, "202501", D("5.000"), None, None)],
    )
    same(
        analytics.rolling_three_month_revenue(rows),
        [("On", "202401", D("10.000"), 1), ("On", "202402", D("26.000"), 2), ("On", "202501", D("14.000"), 1), ("On", "202502", D("14.000"), 1), (None, "202501", D("5.000"), 1)],
    )


def test_shares_keep_full_precision(spark):
    rows = spark.createDataFrame([("On", "P", "A", "202401", "202401", D(1), D(x), "f", FEB24) for x in ("700000000000.001", "-0.007")], SILVER)
    share = analytics.cancellation_share(rows).first().share
    assert abs(share / (0.007 / 700000000000.001) - 1) < 1e-12


def test_quality_reports(spark):
    rows = silver(spark)
    same(quality.duplicate_slice_months(rows), [("On", "H", "B", "202412", "202501", 2, 1, FEB25, FEB25, 1)])
    same(quality.sign_mismatch_rows(rows), [("f1", FEB24, 3, 1, D("-4.000")), ("f2", FEB25, 2, 2, D("14.000"))])
    same(quality.late_row_share(rows), [("f1", FEB24, 3, 0, 2, 0.0), ("f2", FEB25, 4, 0, 1, 0.0)])
    same(quality.travel_before_booking(rows), [("202401", 1, 0, 0.0), ("202402", 2, 0, 0.0), ("202501", 2, 2, 1.0), ("202502", 1, 0, 0.0)])


def test_route_and_brand_reports(spark):
    nan = float("nan")
    routes = spark.createDataFrame(
        [("T", "MUC", "PMI", "202401", 3.0, 1.0), ("T", "MUC", "PMI", "202401", nan, nan), ("T", "MUC", None, "202401", None, 2.0), ("T", "BER", "PMI", "202402", 3.0, 1.0), ("T", "BER", "AYT", "202402", 9.0, None), ("T", "BER", "LPA", "202402", 1.0, 1.0)],
        "reiseveranstalter_x_trad_ string, abflughafen string, zielflughafen string, buchungsmonate string, personenanzahl_num double, erloeswert_tsd_eur double",
    )
    same(
        analytics.route_revenue_totals(routes.filter("abflughafen = 'MUC'")),
        [("MUC", "PMI", "202401", 2, 3.0, 1.0), ("MUC", None, "202401", 1, None, 2.0)],
    )
    same(analytics.top_routes_per_operator(routes), [("T", 1, "BER", "AYT", 9.0), ("T", 2, "BER", "PMI", 3.0), ("T", 3, "MUC", "PMI", 3.0)])
    brands = spark.createDataFrame([(" G", "202401", "a", D(1)), ("G", "202401", "a ", D(2)), ("G", "202401", None, D(6)), ("Z", "202401", "z", D(0)), ("G", "202402", "a", None)], "rv_konzern string, buchungsmonat string, rv_marke string, erloeswert_tsd_eur decimal(18,3)")
    same(analytics.brand_share_within_group(brands), [("G", "202401", "a", D("3.000"), 3 / 9), ("G", "202401", None, D("6.000"), 6 / 9), ("Z", "202401", "z", D("0.000"), None)])


def test_booking_pace(spark):
    rows = [("P", "202307", "202301", 2, 10), ("P", "202307", "202303", 1, 30), ("P", "202407", "202402", 5, 20), ("P", "202407", "202403", None, None), ("P", "202407", "bad", 9, 9)]
    frame = spark.createDataFrame([("c", p, str(i), b, r, x and D(x), y and D(y), "f", FEB24) for i, (p, r, b, x, y) in enumerate(rows)], SILVER)
    got = {(r.reisemonat, r.buchungsmonat): tuple(r)[3:] for r in analytics.booking_pace(frame).collect()}
    assert got == {
        ("202307", "202301"): (2, 10, None, None, None),
        ("202307", "202303"): (3, 40, None, None, None),
        ("202407", "202402"): (5, 20, 2, 10, 1.0),
        ("202407", "202403"): (5, 20, 3, 40, -0.5),
    }


def test_revenue_restatements(spark):
    days = [dt.date(2024, m, 1) for m in (2, 3, 4)]
    rows = [("a", days[0], 10), ("b", days[0], None), ("a", days[1], 12), ("b", days[1], None), ("c", days[1], 1), ("a", days[2], 12)]
    frame = spark.createDataFrame([("c", "P", s, "202401", "202407", D(1), v and D(v), f"f{d}", d) for s, d, v in rows], SILVER)
    same(
        analytics.revenue_restatements(frame),
        [("202401", days[0], None, D("10.000"), D("10.000"), 2, 0), ("202401", days[1], D("10.000"), D("13.000"), D("3.000"), 1, 1), ("202401", days[2], D("13.000"), D("13.000"), D("0.000"), 0, 0)],
    )
