"""Reports over the channel snapshot and the silver tables.

All are grouped aggregations (partial aggregation before the shuffle) or windows over
already aggregated rows, whose groups are bounded by the calendar (months per channel)
or by a top-k limit that Spark applies before the shuffle.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingflow.functions.months import is_valid_month, month_index, month_text
from bookingflow.operators.snapshot import SLICE

REV = "erloeswert_tsd_eur"
PAX = "personenzahl"


def _ratio(part: Column, whole: Column) -> Column:
    """The quotient as a double; NULL for a zero base. Decimals would round it first."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def _sum_dec(c, precision: int, scale: int):
    return F.sum(c).cast(f"decimal({precision},{scale})")


def _zero_if_null(c, precision: int = 28, scale: int = 3):
    return F.coalesce(c, F.lit(0)).cast(f"decimal({precision},{scale})")


def channel_monthly_totals(snapshot: DataFrame) -> DataFrame:
    """Per channel and booking month: rows, passengers, revenue and cancellations.

    NULL and '' channels are groups of their own; sums skip NULL values.
    """
    rev = F.col(REV)
    return snapshot.groupBy("vertriebskanal", "buchungsmonat").agg(
        F.count(F.lit(1)).alias("rows"),
        _sum_dec(F.col(PAX), 28, 2).alias("passengers"),
        _sum_dec(rev, 28, 3).alias("revenue"),
        F.count_if(rev < 0).alias("cancel_rows"),
        _zero_if_null(F.sum(F.when(rev < 0, rev))).alias("cancel_revenue"),
    )


def monthly_channel_revenue(snapshot: DataFrame) -> DataFrame:
    """Monthly revenue per channel for valid booking months, with a month index."""
    totals = channel_monthly_totals(snapshot.filter(is_valid_month("buchungsmonat")))
    return totals.select("vertriebskanal", "buchungsmonat", month_index("buchungsmonat").alias("_m"), "revenue")


def revenue_rollup_cube(snapshot: DataFrame) -> DataFrame:
    """Revenue per booking month for all 8 subsets of channel, product and airline.

    ``grouping_id`` is 4 when the channel is rolled up, plus 2 for product, plus 1 for
    airline, so a NULL value and a rolled-up column stay apart.
    """
    dims = ["vertriebskanal", "produkttyp", "fluggesellschaft"]
    sets = [["buchungsmonat", *c] for r in range(len(dims) + 1) for c in itertools.combinations(dims, r)]
    gid = F.grouping("vertriebskanal") * 4 + F.grouping("produkttyp") * 2 + F.grouping("fluggesellschaft")
    return snapshot.groupingSets(sets, "buchungsmonat", *dims).agg(
        gid.cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("rows"),
        _sum_dec(F.col(REV), 28, 3).alias("revenue"),
    ).select("buchungsmonat", *dims, "grouping_id", "rows", "revenue")


def top_airlines_per_month(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` airlines with the highest revenue per booking month (ties by name)."""
    per = (
        snapshot.filter(F.col("fluggesellschaft").isNotNull() & F.col(REV).isNotNull())
        .groupBy("buchungsmonat", "fluggesellschaft")
        .agg(_sum_dec(F.col(REV), 28, 3).alias("revenue"))
    )
    w = Window.partitionBy("buchungsmonat").orderBy(F.col("revenue").desc(), F.col("fluggesellschaft").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("buchungsmonat", "rank", "fluggesellschaft", "revenue")
    )


def cancellation_share(snapshot: DataFrame) -> DataFrame:
    """Per channel and month: gross (positive) revenue, cancelled (negated negative)
    revenue and their ratio as a double, NULL when gross is 0."""
    rev = F.col(REV)
    agg = (
        snapshot.filter(rev.isNotNull())
        .groupBy("vertriebskanal", "buchungsmonat")
        .agg(
            _zero_if_null(F.sum(F.when(rev > 0, rev))).alias("gross"),
            _zero_if_null(-F.sum(F.when(rev < 0, rev))).alias("cancelled"),
        )
    )
    return agg.select("*", _ratio(F.col("cancelled"), F.col("gross")).alias("share"))


def booking_lead_time_profile(snapshot: DataFrame) -> DataFrame:
    """Rows, passengers and revenue by product and months from booking to travel."""
    valid = snapshot.filter(is_valid_month("buchungsmonat") & is_valid_month("reisemonat"))
    lead = (month_index("reisemonat") - month_index("buchungsmonat")).cast("int")
    return valid.groupBy("produkttyp", lead.alias("lead_months")).agg(
        F.count(F.lit(1)).alias("rows"),
        _sum_dec(F.col(PAX), 28, 2).alias("passengers"),
        _sum_dec(F.col(REV), 28, 3).alias("revenue"),
    )


def year_over_year_revenue(snapshot: DataFrame) -> DataFrame:
    """Monthly channel revenue against the same month one year earlier."""
    cur = monthly_channel_revenue(snapshot)
    prev = cur.select(
        F.col("vertriebskanal").alias("_vk"), (F.col("_m") + 12).alias("_pm"), F.col("revenue").alias("prev_year_revenue")
    )
    j = cur.join(prev, cur["vertriebskanal"].eqNullSafe(prev["_vk"]) & (cur["_m"] == prev["_pm"]), "left")
    pct = _ratio(F.col("revenue") - F.col("prev_year_revenue"), F.col("prev_year_revenue"))
    return j.select("vertriebskanal", "buchungsmonat", "revenue", "prev_year_revenue", pct.alias("yoy_pct"))


def rolling_three_month_revenue(snapshot: DataFrame) -> DataFrame:
    """Trailing three calendar months of channel revenue (absent months count as nothing)."""
    cur = monthly_channel_revenue(snapshot)
    w = Window.partitionBy("vertriebskanal").orderBy("_m").rangeBetween(-2, 0)
    return cur.select(
        "vertriebskanal",
        "buchungsmonat",
        F.sum("revenue").over(w).cast("decimal(38,3)").alias("revenue_3m"),
        F.count("revenue").over(w).cast("int").alias("months_in_window"),
    )


def revenue_per_passenger(snapshot: DataFrame) -> DataFrame:
    """Average revenue per passenger by product and booking month, cancellations included."""
    both = snapshot.filter(F.col(PAX).isNotNull() & F.col(REV).isNotNull())
    agg = both.groupBy("produkttyp", "buchungsmonat").agg(
        _sum_dec(F.col(PAX), 28, 2).alias("passengers"), _sum_dec(F.col(REV), 28, 3).alias("revenue")
    )
    return agg.select("*", _ratio(F.col("revenue"), F.col("passengers")).alias("tsd_eur_per_passenger"))


def _finite_sum(c: str):
    col = F.col(c)
    return F.sum(F.when(~F.isnan(col), col))


def route_revenue_totals(airports: DataFrame) -> DataFrame:
    """Passengers and revenue per route and booking month; NULL and NaN skipped."""
    return airports.groupBy("abflughafen", "zielflughafen", "buchungsmonate").agg(
        F.count(F.lit(1)).alias("rows"),
        _finite_sum("personenanzahl_num").alias("passengers"),
        _finite_sum("erloeswert_tsd_eur").alias("revenue"),
    )


def top_routes_per_operator(airports: DataFrame, k: int = 3) -> DataFrame:
    """Each tour operator's ``k`` busiest routes by passengers over the whole history."""
    keys = ["reiseveranstalter_x_trad_", "abflughafen", "zielflughafen"]
    cond = F.lit(True)
    for c in keys:
        cond = cond & F.col(c).isNotNull()
    per = airports.filter(cond).groupBy(*keys).agg(F.coalesce(_finite_sum("personenanzahl_num"), F.lit(0.0)).alias("passengers"))
    w = Window.partitionBy("reiseveranstalter_x_trad_").orderBy(
        F.col("passengers").desc(), F.col("abflughafen").asc(), F.col("zielflughafen").asc()
    )
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("reiseveranstalter_x_trad_", "rank", "abflughafen", "zielflughafen", "passengers")
    )


def brand_share_within_group(operators: DataFrame) -> DataFrame:
    """Each brand's share of its group's revenue per booking month."""
    rows = operators.filter(F.col(REV).isNotNull()).select(
        F.trim("rv_konzern").alias("rv_konzern"), "buchungsmonat", F.trim("rv_marke").alias("rv_marke"), REV
    )
    per = rows.groupBy("rv_konzern", "buchungsmonat", "rv_marke").agg(_sum_dec(F.col(REV), 28, 3).alias("revenue"))
    w = Window.partitionBy("rv_konzern", "buchungsmonat")
    share = _ratio(F.col("revenue"), F.sum("revenue").over(w))
    return per.select("rv_konzern", "buchungsmonat", "rv_marke", "revenue", share.alias("share"))


def monthly_dataset_totals(channel: DataFrame, airports: DataFrame, operators: DataFrame) -> DataFrame:
    """Rows, passengers and revenue per booking month as each dataset reports them."""

    def dec(df: DataFrame, name: str, month: str) -> DataFrame:
        return df.groupBy(F.trim(month).alias("booking_month")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(PAX).cast("double").alias("passengers"),
            F.sum(REV).cast("double").alias("revenue"),
        ).select(F.lit(name).alias("dataset"), "*")

    ap = airports.groupBy(F.trim("buchungsmonate").alias("booking_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        _finite_sum("personenanzahl_num").alias("passengers"),
        _finite_sum("erloeswert_tsd_eur").alias("revenue"),
    ).select(F.lit("Airports").alias("dataset"), "*")
    return dec(channel, "Vertriebskanal", "buchungsmonat").unionByName(ap).unionByName(
        dec(operators, "Reiseveranstalter", "buchungsmonat")
    )


def calendar_month_over_month(snapshot: DataFrame) -> DataFrame:
    """Change against the calendar previous booking month of the same slice (not the
    previous row). The window holds the booking months of one slice, which the snapshot
    keeps in one partition already."""
    cur = snapshot.filter(is_valid_month("buchungsmonat")).select(*SLICE, "buchungsmonat", REV, month_index("buchungsmonat").alias("_m"))
    month_before = Window.partitionBy(*SLICE).orderBy("_m").rangeBetween(-1, -1)
    j = cur.withColumn("prev_revenue", F.max(REV).over(month_before))
    r, p = F.col(REV), F.col("prev_revenue")
    return j.select(
        *SLICE,
        "buchungsmonat",
        REV,
        "prev_revenue",
        (r - p).try_cast("decimal(18,3)").alias("mom_abs"),
        F.try_divide(r - p, p).alias("mom_pct"),
        p.isNull().alias("prev_missing"),
    )


def dense_monthly_series(snapshot: DataFrame) -> DataFrame:
    """Every calendar month from a slice's first to last booking month, with the snapshot's
    figures where a row exists and ``present`` false where none does. Each row also gives
    the empty months up to the slice's next row."""
    valid = snapshot.filter(is_valid_month("buchungsmonat")).select(*SLICE, month_index("buchungsmonat").alias("_vm"), PAX, REV)
    months = Window.partitionBy(*SLICE).orderBy("_vm")  # the booking months of one slice
    last = F.greatest("_vm", F.lead("_vm").over(months) - 1)  # skips the NULL after the last row
    filled = valid.withColumn("_last", last).select("*", F.explode(F.sequence("_vm", "_last")).alias("_m"))
    present = F.col("_m") == F.col("_vm")
    return filled.select(
        *SLICE,
        month_text("_m").alias("buchungsmonat"),
        present.alias("present"),
        F.when(present, F.col(PAX)).alias("passengers"),
        F.when(present, F.col(REV)).alias("revenue"),
    )


def slice_month_gaps(silver: DataFrame) -> DataFrame:
    """Per slice: first and last booking month, months present and months missing in
    between, the gaps the previous-row rule bridges silently."""
    valid = silver.filter(is_valid_month("buchungsmonat")).select(*SLICE, "buchungsmonat", month_index("buchungsmonat").alias("_m"))
    agg = valid.groupBy(*SLICE).agg(
        F.min("_m").alias("_a"), F.max("_m").alias("_b"), F.count_distinct("_m").alias("months_present")
    )
    return agg.select(
        *SLICE,
        month_text("_a").alias("first_month"),
        month_text("_b").alias("last_month"),
        "months_present",
        ((F.col("_b") - F.col("_a") + 1) - F.col("months_present")).cast("long").alias("months_missing"),
    )


def booking_pace(snapshot: DataFrame) -> DataFrame:
    """Passengers and revenue booked so far for each product and travel month, after every
    booking month, against the same point one year earlier."""
    valid = snapshot.filter(is_valid_month("buchungsmonat") & is_valid_month("reisemonat"))
    sums = valid.groupBy("produkttyp", month_index("reisemonat").alias("_r"), month_index("buchungsmonat").alias("_b")).agg(F.sum(PAX).alias("p"), F.sum(REV).alias("r"))
    none = F.lit(None)
    own = sums.select("produkttyp", "_r", "_b", "p", "r", none.alias("lp"), none.alias("lr"), F.lit(True).alias("own"))
    past = sums.select("produkttyp", F.col("_r") + 12, F.col("_b") + 12, none, none, "p", "r", F.lit(False))
    both = own.union(past).groupBy("produkttyp", "_r", "_b").agg(*[F.sum(c).alias(c) for c in ("p", "r", "lp", "lr")], F.max("own").alias("own"))
    so_far = Window.partitionBy("produkttyp", "_r").orderBy("_b")  # the booking months of one travel month
    total = both.select(
        "produkttyp",
        month_text("_r").alias("reisemonat"),
        month_text("_b").alias("buchungsmonat"),
        _sum_dec_over("p", so_far, 2).alias("passengers"),
        _sum_dec_over("r", so_far, 3).alias("revenue"),
        _sum_dec_over("lp", so_far, 2).alias("passengers_last_year"),
        _sum_dec_over("lr", so_far, 3).alias("revenue_last_year"),
        "own",
    )
    pace = _ratio(F.col("revenue"), F.col("revenue_last_year")) - 1
    return total.filter("own").drop("own").withColumn("pace", pace)


def _sum_dec_over(c: str, window, scale: int) -> Column:
    return F.sum(c).over(window).cast(f"decimal(28,{scale})")


def revenue_restatements(silver: DataFrame) -> DataFrame:
    """How each delivery date changed the revenue known of a booking month: before, after,
    and the slices that it added or revised."""
    slice_month = ["vertriebskanal", "produkttyp", "fluggesellschaft", "reisemonat", "buchungsmonat"]
    # What each date's deliveries say of a slice and month, by the snapshot's order.
    said = silver.groupBy(*slice_month, "ingestion_date").agg(F.max(F.struct("input_file", REV, PAX)).alias("best"))
    said = said.select(*slice_month, "ingestion_date", F.col(f"best.{REV}").alias("now"))
    one = Window.partitionBy(*slice_month).orderBy("ingestion_date")  # delivery dates of one slice and month
    steps = said.select("*", F.lag("now").over(one).alias("was"), F.lag(F.lit(True), 1, False).over(one).alias("known"))
    zero = F.lit(0)
    changes = steps.groupBy("buchungsmonat", "ingestion_date").agg(
        F.sum(F.coalesce("now", zero) - F.coalesce("was", zero)).alias("change"),
        F.count_if(~F.col("known")).alias("added"),
        F.count_if(F.col("known") & ~F.col("now").eqNullSafe(F.col("was"))).alias("revised"),
    )
    month = Window.partitionBy("buchungsmonat").orderBy("ingestion_date")  # delivery dates
    after = F.sum("change").over(month)
    before = F.when(F.lag(F.lit(True)).over(month), after - F.col("change"))
    return changes.select(
        "buchungsmonat",
        "ingestion_date",
        before.cast("decimal(28,3)").alias("revenue_before"),
        after.cast("decimal(28,3)").alias("revenue_after"),
        F.col("change").cast("decimal(28,3)").alias("change"),
        "added",
        "revised",
    )
