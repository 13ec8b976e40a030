"""Reports for planning: how full coming travel months will get, and why revenue moved.

Both reduce the snapshot to sums per month first; all later steps work on these, whose
number is bounded by the calendar and the product range. ``*_SQL`` states the same reports
in DuckDB's SQL over a view named ``snapshot``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingflow.functions.months import is_valid_month, month_index, month_text

REV, PAX = "erloeswert_tsd_eur", "personenzahl"


def travel_month_outlook(snapshot: DataFrame) -> DataFrame:
    """Passengers and revenue that each coming travel month of a product will end up with.

    What is booked so far is multiplied by the product's usual growth over every month that
    is left. The growth of the ``k``-th last month before travel is what travel months had
    booked after it, divided by what they had before it, over all travel months for which
    both are known. The estimate is NULL if one of the divisors is 0.
    """
    valid = snapshot.filter(is_valid_month("buchungsmonat") & is_valid_month("reisemonat"))
    zero = F.lit(0)
    sums = valid.groupBy("produkttyp", month_index("reisemonat").alias("travel"), month_index("buchungsmonat").alias("booked")).agg(
        F.sum(F.coalesce(PAX, zero)).alias("passengers"), F.sum(F.coalesce(REV, zero)).alias("revenue")
    )
    span = sums.agg(F.min("booked").alias("first"), F.max("booked").alias("last"), F.max("travel").alias("furthest"))
    cells = sums.crossJoin(F.broadcast(span))  # one row
    lead = F.col("travel") - F.col("booked")
    # The months k whose growth the bookings of a cell take part in, as divisor up to ``lead``.
    least = F.greatest(F.lit(1), F.col("travel") - F.col("last") + 1)
    most = F.least(lead + 1, F.col("travel") - F.col("first"), F.col("furthest") - F.col("last"))
    parts = cells.filter(least <= most).select("produkttyp", "passengers", "revenue", lead.alias("lead"), F.explode(F.sequence(least, most)).alias("k"))

    def growth(c: str) -> Column:
        before = F.sum(F.when(F.col("k") <= F.col("lead"), F.col(c)).otherwise(zero)).cast("double")
        return F.when(before != 0, F.sum(c).cast("double") / before).alias(c)

    factors = parts.groupBy("produkttyp", "k").agg(growth("passengers"), growth("revenue"))
    by_month = factors.groupBy(F.col("produkttyp").alias("_product")).agg(F.map_from_entries(F.collect_list(F.struct("k", F.struct("passengers", "revenue")))).alias("growth"))
    coming = cells.filter("travel > last").groupBy("produkttyp", "travel", (F.col("travel") - F.col("last")).alias("lead_months")).agg(
        F.sum("passengers").cast("decimal(28,2)").alias("passengers"), F.sum("revenue").cast("decimal(28,3)").alias("revenue")
    )

    def expected(c: str) -> Column:
        months = F.sequence(F.lit(1), F.col("lead_months"))
        return F.aggregate(months, F.col(c).cast("double"), lambda total, k: total * F.col("growth")[k][c]).alias(f"expected_{c}")

    joined = coming.join(by_month, coming["produkttyp"].eqNullSafe(by_month["_product"]), "left")
    return joined.select("produkttyp", month_text("travel").alias("reisemonat"), "lead_months", "passengers", expected("passengers"), "revenue", expected("revenue"))


TRAVEL_MONTH_OUTLOOK_SQL = """
WITH cells AS (
  SELECT produkttyp AS p, reisemonat AS t, left(trim(reisemonat, ' '), 4)::INT * 12 + right(trim(reisemonat, ' '), 2)::INT AS tm,
         left(trim(buchungsmonat, ' '), 4)::INT * 12 + right(trim(buchungsmonat, ' '), 2)::INT AS bm,
         coalesce(personenzahl, 0)::DOUBLE AS pax, coalesce(erloeswert_tsd_eur, 0)::DOUBLE AS rev
  FROM snapshot
  WHERE regexp_full_match(trim(buchungsmonat, ' '), '[0-9]{4}(0[1-9]|1[0-2])') AND regexp_full_match(trim(reisemonat, ' '), '[0-9]{4}(0[1-9]|1[0-2])')
),
span AS (SELECT min(bm) AS f, max(bm) AS b FROM cells),
travel AS (SELECT DISTINCT p, tm FROM cells),
ks AS (SELECT unnest(range(1, 400)) AS k),
factors AS (
  SELECT t.p, k,
         sum(c.pax) FILTER (WHERE c.bm <= t.tm - k + 1) / nullif(coalesce(sum(c.pax) FILTER (WHERE c.bm <= t.tm - k), 0), 0) AS fp,
         sum(c.rev) FILTER (WHERE c.bm <= t.tm - k + 1) / nullif(coalesce(sum(c.rev) FILTER (WHERE c.bm <= t.tm - k), 0), 0) AS fr
  FROM travel t CROSS JOIN span CROSS JOIN ks JOIN cells c ON c.p IS NOT DISTINCT FROM t.p AND c.tm = t.tm
  WHERE t.tm - k >= f AND t.tm - k + 1 <= b GROUP BY t.p, k
),
coming AS (SELECT p, tm, tm - b AS lead, sum(pax) AS pax, sum(rev) AS rev FROM cells CROSS JOIN span WHERE tm > b GROUP BY p, tm, b)
SELECT c.p AS produkttyp, printf('%04d%02d', (tm - 1) // 12, (tm - 1) % 12 + 1) AS reisemonat, lead AS lead_months, pax AS passengers,
       CASE WHEN count(fp) = lead THEN pax * product(fp) END AS expected_passengers, rev AS revenue,
       CASE WHEN count(fr) = lead THEN rev * product(fr) END AS expected_revenue
FROM coming c LEFT JOIN factors f ON f.p IS NOT DISTINCT FROM c.p AND f.k <= c.lead
GROUP BY c.p, tm, lead, pax, rev
"""


def revenue_change_drivers(snapshot: DataFrame) -> DataFrame:
    """Each channel's revenue change against the same month a year earlier, split into

    * volume: more or fewer passengers at last year's revenue per passenger,
    * price: other revenue per passenger in segments (product and airline) of both years,
    * mix: the rest, such as a shift between segments, new ones and ended ones.

    Rows without one of the figures are left out. Volume and mix are NULL if last year's
    passengers don't add up to more than 0.
    """
    rows = snapshot.filter(F.col(PAX).isNotNull() & F.col(REV).isNotNull() & is_valid_month("buchungsmonat"))
    segment = ["vertriebskanal", "month", "produkttyp", "fluggesellschaft"]
    sums = rows.select(segment[0], month_index("buchungsmonat").alias("month"), *segment[2:], PAX, REV).groupBy(*segment).agg(F.sum(PAX).alias("p"), F.sum(REV).alias("r"))
    none = F.lit(None)
    before = sums.select(segment[0], F.col("month") + 12, *segment[2:], none, none, "p", "r")
    both = sums.select(*segment, "p", "r", none.alias("p0"), none.alias("r0")).union(before).groupBy(*segment).agg(*[F.sum(c).alias(c) for c in ("p", "r", "p0", "r0")])
    as_double = lambda c: F.col(c).cast("double")
    price = F.when((F.col("p") > 0) & (F.col("p0") > 0), as_double("r") - as_double("p") * as_double("r0") / as_double("p0"))
    months = both.groupBy("vertriebskanal", "month").agg(*[F.sum(c).alias(c) for c in ("p", "r", "p0", "r0")], F.coalesce(F.sum(price), F.lit(0.0)).alias("price"))
    change = (F.col("r") - F.col("r0")).cast("decimal(28,3)")
    volume = F.when(F.col("p0") > 0, (as_double("p") - as_double("p0")) * as_double("r0") / as_double("p0"))
    return months.filter(F.col("r").isNotNull() & F.col("r0").isNotNull()).select(
        "vertriebskanal",
        month_text("month").alias("buchungsmonat"),
        F.col("r").cast("decimal(28,3)").alias("revenue"),
        F.col("r0").cast("decimal(28,3)").alias("revenue_last_year"),
        change.alias("change"),
        F.round(volume, 3).alias("volume_effect"),
        F.round("price", 3).alias("price_effect"),
        F.round(change.cast("double") - volume - F.col("price"), 3).alias("mix_effect"),
    )


REVENUE_CHANGE_DRIVERS_SQL = """
WITH seg AS (
  SELECT vertriebskanal AS c, left(trim(buchungsmonat, ' '), 4)::INT * 12 + right(trim(buchungsmonat, ' '), 2)::INT AS m,
         produkttyp AS a, fluggesellschaft AS b, sum(personenzahl)::DOUBLE AS p, sum(erloeswert_tsd_eur)::DOUBLE AS r
  FROM snapshot
  WHERE personenzahl IS NOT NULL AND erloeswert_tsd_eur IS NOT NULL AND regexp_full_match(trim(buchungsmonat, ' '), '[0-9]{4}(0[1-9]|1[0-2])')
  GROUP BY ALL
),
tot AS (SELECT c, m, sum(p) AS p, sum(r) AS r FROM seg GROUP BY c, m),
price AS (
  SELECT n.c, n.m, sum(n.r - n.p * o.r / o.p) AS price
  FROM seg n JOIN seg o ON n.c IS NOT DISTINCT FROM o.c AND n.m = o.m + 12 AND n.a IS NOT DISTINCT FROM o.a AND n.b IS NOT DISTINCT FROM o.b
  WHERE n.p > 0 AND o.p > 0 GROUP BY n.c, n.m
)
SELECT n.c AS vertriebskanal, printf('%04d%02d', (n.m - 1) // 12, (n.m - 1) % 12 + 1) AS buchungsmonat, n.r AS revenue, o.r AS revenue_last_year, n.r - o.r AS change,
       round(CASE WHEN o.p > 0 THEN (n.p - o.p) * o.r / o.p END, 3) AS volume_effect, round(coalesce(price, 0), 3) AS price_effect,
       round(n.r - o.r - CASE WHEN o.p > 0 THEN (n.p - o.p) * o.r / o.p END - coalesce(price, 0), 3) AS mix_effect
FROM tot n JOIN tot o ON n.c IS NOT DISTINCT FROM o.c AND n.m = o.m + 12
LEFT JOIN price ON price.c IS NOT DISTINCT FROM n.c AND price.m = n.m
"""
