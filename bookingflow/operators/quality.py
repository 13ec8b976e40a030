"""Data-quality checks and reports over bronze and silver tables.

Checks report; only :func:`require_critical` and :func:`apply_quality_gate` act on
their result. Every report is a grouped aggregation, so a hot key is combined on the
map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingflow.functions.months import date_month_index, is_valid_month, month_index
from bookingflow.functions.numbers import is_bad_number

REV = "erloeswert_tsd_eur"
PAX = "personenzahl"

# Default filled in for a missing key of a channel row.
UNKNOWN_KEY = "UNBEKANNT"

# The critical columns of each bronze table, plus the agency columns configured for all.
CRITICAL_COLUMNS = {
    "channel_rows": ["Vertriebskanal", "Fluggesellschaft"],
    "route_rows": ["Abflughafen", "Zielflughafen"],
    "operator_rows": ["Reiseveranstalter_Marken_Ebene"],
}
CRITICAL_FOR_ALL = ["Agenturnummer", "Agenturname"]

# Bad-row shares above which a delivery is quarantined or dropped.
QUARANTINE_SHARE = 0.05
DROP_SHARE = 0.20


def fill_and_flag(silver: DataFrame) -> DataFrame:
    """Fills missing channel keys with ``UNBEKANNT`` and missing figures with zero, and
    lists the filled columns in ``review_flags`` (empty when none)."""
    keys = ["vertriebskanal", "produkttyp", "fluggesellschaft"]
    missing = {k: F.col(k).isNull() | (F.col(k) == "") for k in keys}
    missing[PAX] = F.col(PAX).isNull()
    missing[REV] = F.col(REV).isNull()
    out = []
    for c in silver.columns:
        if c in keys:
            out.append(F.when(missing[c], F.lit(UNKNOWN_KEY)).otherwise(F.col(c)).alias(c))
        elif c == PAX:
            out.append(F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)")).alias(c))
        elif c == REV:
            out.append(F.coalesce(F.col(c), F.lit(0).cast("decimal(18,3)")).alias(c))
        else:
            out.append(F.col(c))
    flags = F.array_compact(F.array(*[F.when(missing[c], F.lit(c)) for c in silver.columns if c in missing]))
    return silver.select(*out, flags.alias("review_flags"))


def limit_text_length(silver: DataFrame, limit: int = 100, columns: Sequence[str] = ("vertriebskanal", "produkttyp", "fluggesellschaft")) -> DataFrame:
    """Cuts the given text columns to ``limit`` characters and lists the cut columns in
    ``truncated``."""
    too_long = {c: F.coalesce(F.char_length(c) > limit, F.lit(False)) for c in columns}
    out = [F.when(too_long[c], F.substring(c, 1, limit)).otherwise(F.col(c)).alias(c) if c in too_long else F.col(c) for c in silver.columns]
    flags = F.array_compact(F.array(*[F.when(too_long[c], F.lit(c)) for c in silver.columns if c in too_long]))
    return silver.select(*out, flags.alias("truncated"))


BLANK_TEXT = r"^[ \t\x{A0}]*$"


def critical_report(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per critical column: present (names compared exactly), empty values (NULL or only
    spaces, tabs or no-break spaces; NULL when absent) and passed. One aggregation pass
    over the table for all present columns."""
    present = [c for c in columns if c in df.columns]
    if present:
        counts = df.agg(
            *[F.count_if(F.col(f"`{c}`").isNull() | F.col(f"`{c}`").rlike(BLANK_TEXT)).alias(f"_c{i}") for i, c in enumerate(present)]
        )
    else:
        counts = df.sparkSession.range(1)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(c in present).alias("present"),
            (F.col(f"_c{present.index(c)}") if c in present else F.lit(None).cast("bigint")).alias("empty_values"),
        )
        for c in columns
    ]
    rep = counts.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", "e.present", "e.empty_values"
    )
    return rep.select("*", (F.col("present") & F.coalesce(F.col("empty_values") == 0, F.lit(False))).alias("passed"))


class CriticalColumnError(RuntimeError):
    """A critical column is absent or has empty values."""


def require_critical(report: DataFrame) -> DataFrame:
    """Fails the run when any critical column did not pass; returns the report otherwise."""
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r['table_name']}.{r['column_name']}" for r in failed)
        raise CriticalColumnError(f"critical columns failed: {names}")
    return report


def bad_row(keys: Sequence[str], numbers: Sequence[str]) -> Column:
    """A bronze row is bad when a key is NULL or a figure is not a plain number."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(f"`{k}`").isNull()
    for n in numbers:
        cond = cond | is_bad_number(F.col(f"`{n}`"))
    return cond


def gate_decision(bad_share: Column, quarantine: float = QUARANTINE_SHARE, drop: float = DROP_SHARE) -> Column:
    """``drop`` above ``drop``, ``quarantine`` above ``quarantine``, else ``accept``; a share
    at a threshold takes the milder decision."""
    return F.when(bad_share > drop, "drop").when(bad_share > quarantine, "quarantine").otherwise("accept")


def quality_gate(
    bronze: DataFrame,
    is_bad: Column,
    by: Sequence[str] = ("input_file", "ingestion_date"),
    quarantine: float = QUARANTINE_SHARE,
    drop: float = DROP_SHARE,
) -> DataFrame:
    """Per delivery: rows, bad rows, bad share and the decision of :func:`gate_decision`."""
    agg = bronze.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_bad).alias("bad_rows"))
    share = (F.col("bad_rows") / F.col("rows")).cast("double")
    return agg.select("*", share.alias("bad_share"), gate_decision(share, quarantine, drop).alias("decision"))


def apply_quality_gate(bronze: DataFrame, decisions: DataFrame, by: str = "input_file") -> tuple[DataFrame, DataFrame]:
    """Splits bronze rows into those of accepted deliveries (go on to silver) and those of
    quarantined deliveries (kept apart for review); dropped deliveries are in neither."""
    acc = decisions.filter(F.col("decision") == "accept").select(by)
    qua = decisions.filter(F.col("decision") == "quarantine").select(by)
    return bronze.join(acc, by, "left_semi"), bronze.join(qua, by, "left_semi")


def duplicate_slice_months(silver: DataFrame) -> DataFrame:
    """Slices and booking months delivered more than once: the ties of the previous-row
    rule."""
    keys = ["vertriebskanal", "produkttyp", "fluggesellschaft", "reisemonat", "buchungsmonat"]
    agg = silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("input_file").alias("files"),
        F.min("ingestion_date").alias("first_ingestion"),
        F.max("ingestion_date").alias("last_ingestion"),
        F.count_distinct(REV).alias("revenues"),
    )
    return agg.filter(F.col("rows") > 1)


def repeated_row_report(table_name: str, bronze: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct rows (NULL equal to NULL) and repeats."""
    per_row = bronze.groupBy(*[F.col(f"`{c}`") for c in bronze.columns]).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_row.groupBy("input_file").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return agg.select(
        F.lit(table_name).alias("table_name"), "input_file", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated")
    )


def invalid_month_report(table_name: str, bronze: DataFrame, columns: Sequence[str] = ("Buchungsmonate", "Reisemonate")) -> DataFrame:
    """Month texts that are not valid ``YYYYMM`` months, per column, with occurrences.
    One pass over the table: the month columns are unpivoted, then grouped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("raw")) for c in columns])
    long = bronze.select(F.explode(pairs).alias("m")).select("m.column_name", "m.raw")
    bad = long.filter(~is_valid_month("raw"))
    return bad.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("occurrences")).select(
        F.lit(table_name).alias("table_name"), "column_name", "raw", "occurrences"
    )


def travel_before_booking(silver: DataFrame) -> DataFrame:
    """Per booking month: rows with both months valid, and how many travel earlier."""
    valid = silver.filter(is_valid_month("buchungsmonat") & is_valid_month("reisemonat"))
    agg = valid.groupBy("buchungsmonat").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(month_index("reisemonat") < month_index("buchungsmonat")).alias("early_rows"),
    )
    return agg.select("*", (F.col("early_rows") / F.col("rows")).cast("double").alias("early_share"))


def sign_mismatch_rows(silver: DataFrame) -> DataFrame:
    """Per delivery: rows whose passengers and revenue have opposite signs."""
    both = silver.filter(F.col(PAX).isNotNull() & F.col(REV).isNotNull())
    p, r = F.col(PAX), F.col(REV)
    mism = ((p > 0) & (r < 0)) | ((p < 0) & (r > 0))
    return both.groupBy("input_file", "ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(mism).alias("mismatches"),
        F.coalesce(F.sum(F.when(mism, r)), F.lit(0)).cast("decimal(28,3)").alias("mismatch_revenue"),
    )


def late_row_share(silver: DataFrame) -> DataFrame:
    """Per delivery: rows with a valid booking month, and how many are older (late) or
    newer (future) than the month before delivery."""
    m = month_index("buchungsmonat")
    rep = date_month_index("ingestion_date") - 1
    valid = is_valid_month("buchungsmonat")
    agg = silver.groupBy("input_file", "ingestion_date").agg(
        F.count_if(valid).alias("rows"),
        F.count_if(valid & (m < rep)).alias("late_rows"),
        F.count_if(valid & (m > rep)).alias("future_rows"),
    )
    return agg.select("*", F.try_divide(F.col("late_rows"), F.col("rows")).cast("double").alias("late_share"))


def deliveries_of(bronze: DataFrame, dataset: str) -> DataFrame:
    """Deliveries of a bronze table: rows per file and delivery date."""
    return bronze.groupBy("input_file", "ingestion_date").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(dataset).alias("dataset"), "*"
    )


def delivery_volume_change(deliveries: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each delivery's row count against the dataset's previous delivery: the one with
    the greatest earlier delivery date, ties by the greater file name."""
    # The last delivery of each date, then the last one of the previous date.
    per_date = deliveries.groupBy("dataset", "ingestion_date").agg(
        F.max_by("rows", "input_file").alias("_last_rows")
    )
    w = Window.partitionBy("dataset").orderBy("ingestion_date")
    per_date = per_date.select("dataset", "ingestion_date", F.lag("_last_rows").over(w).alias("prev_rows"))
    j = deliveries.join(per_date, ["dataset", "ingestion_date"], "left")
    change = (F.col("rows") / F.col("prev_rows") - 1).cast("double")
    return j.select(
        "dataset",
        "input_file",
        "ingestion_date",
        "rows",
        "prev_rows",
        change.alias("change"),
        F.coalesce(F.abs(change) > threshold, F.lit(False)).alias("flag"),
    )


def missing_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per dataset and calendar month between its first and last delivery: deliveries,
    their rows, and ``missing`` (none), ``multiple`` (more than one) or ``ok``."""
    d = deliveries.select("dataset", F.trunc("ingestion_date", "month").alias("delivery_month"), "rows")
    per = d.groupBy("dataset", "delivery_month").agg(F.count(F.lit(1)).alias("deliveries"), F.sum("rows").alias("rows"))
    span = per.groupBy("dataset").agg(F.min("delivery_month").alias("_a"), F.max("delivery_month").alias("_b"))
    months = span.select("dataset", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("delivery_month"))
    j = months.join(per, ["dataset", "delivery_month"], "left")
    n = F.coalesce(F.col("deliveries"), F.lit(0)).cast("long")
    status = F.when(n == 0, "missing").when(n > 1, "multiple").otherwise("ok")
    return j.select(
        "dataset", "delivery_month", n.alias("deliveries"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), status.alias("status")
    )


def number_parse_audit(tables: Mapping[str, DataFrame], columns: Sequence[str] = ("Personenanzahl", "erloeswert_tsd_eur_raw")) -> DataFrame:
    """For every distinct delivered number text: occurrences, what each parsing rule
    makes of it and whether the validity check calls it bad. Texts are counted first
    (partial aggregation) and each distinct text is parsed once."""
    from bookingflow.functions.numbers import parse_decimal, parse_double

    long = None
    for df in tables.values():
        pairs = F.array(*[F.col(f"`{c}`") for c in columns if c in df.columns])
        part = df.select(F.explode(pairs).alias("raw")).filter(F.col("raw").isNotNull())
        long = part if long is None else long.unionByName(part)
    counted = long.groupBy("raw").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select(
        "raw",
        "occurrences",
        parse_decimal("raw", 18, 2).alias("as_dec2"),
        parse_decimal("raw", 18, 3).alias("as_dec3"),
        parse_double("raw").alias("as_double"),
        is_bad_number("raw").alias("is_bad"),
    )


def layer_reconciliation(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per delivery date: rows in bronze, silver and gold (gold rows counted through
    their ``input_file``), and whether all three agree."""
    files = bronze.groupBy("ingestion_date", "input_file").agg(F.count(F.lit(1)).alias("_b"))
    s = silver.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("silver_rows"))
    g = gold.groupBy("input_file").agg(F.count(F.lit(1)).alias("_g"))
    per_file = files.join(g, "input_file", "left")
    per_date = per_file.groupBy("ingestion_date").agg(
        F.sum("_b").alias("bronze_rows"), F.coalesce(F.sum("_g"), F.lit(0)).cast("long").alias("gold_rows")
    )
    j = per_date.join(s, "ingestion_date", "left").select(
        "ingestion_date", "bronze_rows", F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"), "gold_rows"
    )
    return j.select("*", ((F.col("bronze_rows") == F.col("silver_rows")) & (F.col("silver_rows") == F.col("gold_rows"))).alias("match"))
