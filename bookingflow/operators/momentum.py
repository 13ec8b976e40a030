"""Month-over-month change: the previous row's value within a slice.

A slice is a monthly series (for sales channels: channel, product, airline and travel
month) ordered by booking month. "Previous month" is the previous *row* in that order,
whatever the gap, with ties broken by delivery date, file and the figures themselves so
the result is deterministic when a slice and month is delivered twice.

:func:`previous_in_order` moves rows once, to the task that sorts their slice.

Skew. A single slice, or a group of repeated rows, may hold a large share of all rows.
Slices are counted first, and one of more than ``HOT_ROWS`` rows never goes through one
window task as a whole:

1. exact repeats are merged into one row with a count (partial aggregation, so a hot
   group of copies is combined before the shuffle);
2. the order is cut into short segments (booking month, delivery date, file) and the lag
   is taken inside each segment;
3. only the first and last row of each segment meet in a window over the whole slice,
   which hands a segment's last value to the next segment's first row;
4. merged copies are expanded again in bounded chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingflow.operators.columns import stamp_version

# Rows of a slice that one task may sort.
HOT_ROWS = 1 << 20
# Rows one merged copy group expands to per generated chunk.
COPY_CHUNK = 4096

CHANNEL_SLICE = ("vertriebskanal", "produkttyp", "fluggesellschaft", "reisemonat")
CHANNEL_SEGMENT = ("buchungsmonat", "ingestion_date", "input_file")
CHANNEL_WITHIN = ("erloeswert_tsd_eur", "personenzahl")

GOLD_COLUMNS = (
    "vertriebskanal",
    "produkttyp",
    "fluggesellschaft",
    "buchungsmonat",
    "reisemonat",
    "personenzahl",
    "erloeswert_tsd_eur",
    "erloeswert_mom_abs",
    "erloeswert_mom_pct",
    "mom_prev_missing",
    "input_file",
    "data_version",
)


def null_safe_join_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def encoded_key(c: str) -> Column:
    """A non-NULL, order-preserving text form of a key column: ``n`` for NULL, ``v`` and
    the value's text otherwise, so NULL sorts first and NULLs compare equal in a plain
    equi-join. Meant for string and date columns."""
    col = F.col(c)
    return F.when(col.isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), col.cast("string")))


def previous_in_order(
    df: DataFrame,
    group: Sequence[str],
    segment: Sequence[str],
    within: Sequence[str],
    value: str,
    out: str = "prev",
) -> DataFrame:
    """Adds ``out``: ``value`` of the previous row of the same ``group`` when rows are
    ordered by ``segment`` then ``within`` (ascending, NULL first); NULL on a group's
    first row. Equivalent to ``lag(value) over (partition by group order by segment,
    within)``; see the module docstring for how skew is handled. ``group`` and
    ``segment`` columns must be strings or dates. Counting the groups runs a job that reads
    the ``group`` columns of ``df``.

    Rows tied on the whole order are copies in every column used here, so which copy
    comes first does not change the result.
    """
    # Groups that share a hash are counted together; that only makes them hot earlier.
    group_hash = F.xxhash64(*group)
    counts = df.groupBy(group_hash.alias("_group")).count()
    hot = [r["_group"] for r in counts.filter(F.col("count") > HOT_ROWS).collect()]
    order = Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_first() for c in (*segment, *within)])
    lagged = lambda rows: rows.select("*", F.lag(value).over(order).alias(out))
    if not hot:
        return lagged(df)
    in_hot = group_hash.isin(hot)
    return lagged(df.filter(~in_hot)).unionByName(_previous_in_hot_groups(df.filter(in_hot), group, segment, within, value, out))


def _previous_in_hot_groups(df: DataFrame, group: Sequence[str], segment: Sequence[str], within: Sequence[str], value: str, out: str) -> DataFrame:
    """:func:`previous_in_order` for groups of any size, by segments."""
    cols = df.columns
    group, segment, within = list(group), list(segment), list(within)
    gkeys = [f"_g{i}" for i in range(len(group))]
    skeys = [f"_s{i}" for i in range(len(segment))]
    # 1. Merge exact repeats (combined map-side before the shuffle), then add the keys.
    merged = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    merged = merged.select(
        "*", *[encoded_key(c).alias(k) for c, k in zip(group, gkeys)], *[encoded_key(c).alias(k) for c, k in zip(segment, skeys)]
    )

    # 2. Lag inside each segment, and the segment's first and last row.
    w_seg = Window.partitionBy(*gkeys, *skeys).orderBy(*[F.col(c).asc_nulls_first() for c in within])
    ranked = merged.select(
        "*",
        F.lag(value).over(w_seg).alias("_prev"),
        F.lag(F.lit(True), 1, False).over(w_seg).alias("_follows"),
        F.lead(F.lit(True), 1, False).over(w_seg).alias("_leads"),
    )
    kept = [F.col(f"`{c}`") for c in cols]

    # 3. The first row of a segment follows the last one of the segment before it. Both
    # branches read the same shuffled rows, which Spark shuffles once.
    inner = ranked.filter(F.col("_follows") & F.col("_leads")).select(*kept, "_copies", "_prev")
    w_edge = Window.partitionBy(*gkeys).orderBy(*skeys, "_follows")
    before = F.when(F.col("_follows"), F.col("_prev")).otherwise(F.lag(value).over(w_edge))
    edges = ranked.filter(~(F.col("_follows") & F.col("_leads"))).select(*kept, "_copies", before.alias("_prev"))
    both = inner.unionByName(edges)

    # 4. Expand merged copies: the first copy keeps the previous row's value, later copies
    # follow an identical row. Chunks keep every generated array bounded.
    chunked = both.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / COPY_CHUNK).cast("long"))).alias("_chunk")
    )
    expanded = chunked.select(
        "*",
        F.explode(
            F.sequence(F.lit(1).cast("long"), F.least(F.lit(COPY_CHUNK).cast("long"), F.col("_copies") - F.col("_chunk") * COPY_CHUNK))
        ).alias("_i"),
    )
    first_copy = (F.col("_chunk") == 0) & (F.col("_i") == 1)
    return expanded.select(*[F.col(f"`{c}`") for c in cols], F.when(first_copy, F.col("_prev")).otherwise(F.col(value)).alias(out))


def change_abs(cur: str | Column, prev: str | Column, precision: int = 18, scale: int = 3) -> Column:
    """``cur - prev`` at the revenue's type; NULL if either is NULL or on overflow."""
    cur, prev = _c(cur), _c(prev)
    return (cur - prev).try_cast(f"decimal({precision},{scale})")


def change_ratio(cur: str | Column, prev: str | Column) -> Column:
    """``(cur - prev) / prev`` as a fraction; the sign of ``prev`` is kept, so a negative
    base flips the sign. NULL if either is NULL or ``prev`` is 0."""
    cur, prev = _c(cur), _c(prev)
    return F.try_divide(cur - prev, prev)


def previous_missing(prev: str | Column) -> Column:
    """True on a slice's first row and whenever the previous value is NULL."""
    return _c(prev).isNull()


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_over_month(silver: DataFrame, run_id: str) -> DataFrame:
    """Gold booking momentum: one output row per silver channel row, with the revenue
    change from the previous booking-month row of its slice.

    ``ingestion_date`` is used to order ties when present; the result carries the gold
    columns only.
    """
    return revenue_changes(with_previous_revenue(silver), run_id)


def with_previous_revenue(silver: DataFrame) -> DataFrame:
    """The silver channel rows with ``_prev_rev``, the revenue of the row before in their slice."""
    segment = [c for c in CHANNEL_SEGMENT if c in silver.columns]
    base_cols = [
        "vertriebskanal",
        "produkttyp",
        "fluggesellschaft",
        "buchungsmonat",
        "reisemonat",
        "personenzahl",
        "erloeswert_tsd_eur",
        "input_file",
    ] + (["ingestion_date"] if "ingestion_date" in silver.columns else [])
    found = previous_in_order(silver.select(*base_cols), CHANNEL_SLICE, segment, CHANNEL_WITHIN, "erloeswert_tsd_eur", "_prev_rev")
    return found.drop("ingestion_date")


def revenue_changes(with_prev: DataFrame, run_id: str) -> DataFrame:
    """The gold rows of :func:`with_previous_revenue`. These are wider, so rows that are still
    to be moved are moved before."""
    out = with_prev.select(
        "vertriebskanal",
        "produkttyp",
        "fluggesellschaft",
        "buchungsmonat",
        "reisemonat",
        "personenzahl",
        "erloeswert_tsd_eur",
        change_abs("erloeswert_tsd_eur", "_prev_rev").alias("erloeswert_mom_abs"),
        change_ratio("erloeswert_tsd_eur", "_prev_rev").alias("erloeswert_mom_pct"),
        previous_missing("_prev_rev").alias("mom_prev_missing"),
        "input_file",
    )
    return stamp_version(out, run_id).select(*GOLD_COLUMNS)


ROUTE_SLICE = ("reiseveranstalter_x_trad_", "abflughafen", "zielflughafen", "reisemonate")
ROUTE_SEGMENT = ("buchungsmonate", "ingestion_date", "input_file")
ROUTE_WITHIN = ("erloeswert_tsd_eur", "personenanzahl_num")


def route_month_over_month(silver_airports: DataFrame) -> DataFrame:
    """The gold change rule on route slices (operator, both airports, travel month) of the
    airports silver data. Doubles: NaN propagates, a zero base gives NULL ratio."""
    base = silver_airports.select(*ROUTE_SLICE, *ROUTE_SEGMENT, *ROUTE_WITHIN)
    with_prev = previous_in_order(base, ROUTE_SLICE, ROUTE_SEGMENT, ROUTE_WITHIN, "erloeswert_tsd_eur", "_prev")
    cur, prev = F.col("erloeswert_tsd_eur"), F.col("_prev")
    return with_prev.select(
        *ROUTE_SLICE[:3],
        "reisemonate",
        "buchungsmonate",
        "erloeswert_tsd_eur",
        (cur - prev).alias("mom_abs"),
        F.when(prev != 0, (cur - prev) / prev).alias("mom_pct"),
        prev.isNull().alias("prev_missing"),
        "input_file",
        "ingestion_date",
    )
