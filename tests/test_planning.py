"""Planning reports against their SQL, and slice counts from stored metrics."""

import datetime as dt
import math

import duckdb
import pytest

from bookingflow import jobs
from bookingflow.operators import planning, sketches


def rows_of(df):
    numbers = lambda r: tuple(v if v is None or isinstance(v, str) else float(v) for v in r)
    return sorted(map(numbers, df), key=lambda r: repr(r[:2]))


@pytest.mark.parametrize("report, sql", [(planning.travel_month_outlook, planning.TRAVEL_MONTH_OUTLOOK_SQL), (planning.revenue_change_drivers, planning.REVENUE_CHANGE_DRIVERS_SQL)])
def test_reports_equal_their_sql(spark, tables_dir, report, sql):
    found = jobs.channel_snapshot(spark, tables_dir)
    # Few groups, so that most have figures for both years; one product has no name.
    found = found.replace({"Hotel": None}, subset="produkttyp").persist()
    snapshot = found.toArrow()  # with the types of the columns, which would be guessed from some rows of pandas
    got = rows_of(report(found).collect())
    want = rows_of(duckdb.sql(sql).fetchall())
    assert len(got) == len(want) > 20 and len(snapshot)
    for a, b in zip(got, want):
        assert all(x == y or None not in (x, y) and math.isclose(x, y, rel_tol=1e-9, abs_tol=0.0011) for x, y in zip(a, b)), (a, b)
    assert report(found.limit(0)).count() == 0


def test_slice_counts_from_stored_metrics(spark, tables_dir, scratch):
    silver = jobs.channel_silver(spark, tables_dir).persist()
    dates = sorted(r[0] for r in silver.select("ingestion_date").distinct().collect())
    path = f"{scratch}/metrics"
    sketches.store_slice_metrics(silver.filter(silver["ingestion_date"] < dates[-1]), path)
    before = {r.ingestion_date: tuple(r) for r in sketches.slices_over_time(spark, path).collect()}
    sketches.store_slice_metrics(silver.filter(silver["ingestion_date"] == dates[-1]), path)
    after = {r.ingestion_date: tuple(r) for r in sketches.slices_over_time(spark, path).collect()}
    assert list(sorted(after)) == dates and {d: after[d] for d in before} == before

    slices = {}
    for r in silver.select("ingestion_date", *sketches.SLICE).collect():
        slices.setdefault(r[0], []).append(tuple(r)[1:])
    for date in dates[:: len(dates) // 5] + dates[-1:]:
        year = {s for d, own in slices.items() if date - dt.timedelta(days=365) < d <= date for s in own}
        total = {s for d, own in slices.items() if d <= date for s in own}
        assert after[date][1] == len(slices[date])
        assert after[date][2:] == pytest.approx((len(set(slices[date])), len(year), len(total)), rel=0.05)
