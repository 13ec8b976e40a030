"""Reports over the landing zone: header drift and naming, revenue-column rules,
identical arrivals, redelivery diffs and malformed-record reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingflow.functions.headers import (
    bronze_revenue_header_col,
    channel_revenue_header_col,
    normalize_header_col,
    operator_revenue_header_col,
)
from bookingflow.sources.landing import RECORD_PATTERN, header_names

# The header each dataset is expected to deliver, in order.
EXPECTED_HEADERS = {
    "Vertriebskanal": [
        "Vertriebskanal",
        "Produkttyp",
        "Fluggesellschaft",
        "Buchungsmonate",
        "Reisemonate",
        "Personenanzahl",
        "Erlöswert (Tsd. EUR)",
    ],
    "Airports": [
        "Reiseveranstalter (X-Trad.)",
        "Abflughafen",
        "Zielflughafen",
        "Buchungsmonate",
        "Reisemonate",
        "Personenanzahl",
        "Erlöswert (Tsd. EUR)",
    ],
    "Reiseveranstalter": [
        "Reiseveranstalter (Konzern-Ebene)",
        "Reiseveranstalter (Marken-Ebene)",
        "Buchungsmonate",
        "Reisemonate",
        "Personenanzahl",
        "Erlöswert (Tsd. EUR)",
    ],
}


def file_headers(ok: DataFrame) -> DataFrame:
    """The header names of each ``ok`` file, as delivered: ``file_id``, ``dataset``, ``header``."""
    recs = F.filter(F.regexp_extract_all(F.col("text"), F.lit(RECORD_PATTERN), 0), lambda r: ~r.rlike(r"^\s*$"))
    return ok.select("file_id", "path", "dataset", header_names(F.get(recs, 0)).alias("header"))


def trimmed(names):
    return F.transform(names, lambda n: F.trim(n))


def check_schema_drift(headers: DataFrame) -> DataFrame:
    """Missing, extra and reordered columns of each delivery of the three known datasets,
    compared exactly (case included) with the dataset's expected header."""
    expected = F.create_map(
        *[x for name, cols in EXPECTED_HEADERS.items() for x in (F.lit(name), F.array(*[F.lit(c) for c in cols]))]
    )
    known = headers.filter(F.col("dataset").isin(*EXPECTED_HEADERS))
    staged = known.select("file_id", "dataset", trimmed(F.col("header")).alias("_got"), expected[F.col("dataset")].alias("_exp"))
    missing = F.filter("_exp", lambda c: ~F.array_contains("_got", c))
    extra = F.filter("_got", lambda c: ~F.array_contains("_exp", c))
    common_got = F.filter("_got", lambda c: F.array_contains("_exp", c))
    common_exp = F.filter("_exp", lambda c: F.array_contains("_got", c))
    out = staged.select(
        "file_id", "dataset", missing.alias("missing"), extra.alias("extra"), (common_got != common_exp).alias("reordered")
    )
    return out.select("*", ((F.size("missing") > 0) | (F.size("extra") > 0) | F.col("reordered")).alias("drift"))


def normalize_delivery_headers(headers: DataFrame) -> DataFrame:
    """Every delivered header name with its snake-cased column name, and whether another
    position of the same file gets the same name."""
    names = F.transform("header", lambda h: normalize_header_col(h))
    staged = headers.select("file_id", "header", names.alias("_names"))
    exploded = staged.select("file_id", "_names", F.posexplode("header").alias("_pos", "raw"))
    name = F.get(F.col("_names"), F.col("_pos"))
    return exploded.select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw",
        name.alias("name"),
        (F.size(F.filter("_names", lambda n: n == name)) > 1).alias("collision"),
    )


def locate_revenue_column(headers: DataFrame) -> DataFrame:
    """The delivered name each of the three revenue header rules picks, per file."""
    names = trimmed(F.col("header"))
    return headers.select(
        "file_id",
        bronze_revenue_header_col(names).alias("bronze_rule"),
        operator_revenue_header_col(names).alias("operator_rule"),
        channel_revenue_header_col(names).alias("channel_rule"),
    )


def identical_deliveries(landing: DataFrame) -> DataFrame:
    """Arrivals whose bytes equal an earlier arrival's (by ``arrived_at``, then
    ``file_id``), under the same or another name; zero-byte files are left out.

    Contents are compared by their SHA-256 digest and length, so only digests are
    shuffled, never file contents."""
    keyed = landing.filter(F.col("byte_size") > 0).select(
        "file_id", "path", "arrived_at", F.sha2("content", 256).alias("_digest"), "byte_size"
    )
    w = Window.partitionBy("_digest", "byte_size").orderBy("arrived_at", "file_id")
    ranked = keyed.select(
        "file_id",
        "path",
        F.row_number().over(w).alias("_n"),
        F.first("file_id").over(w).alias("first_file_id"),
        F.first("path").over(w).alias("_first_path"),
    )
    return ranked.filter(F.col("_n") > 1).select(
        "file_id", "first_file_id", (F.col("path") == F.col("_first_path")).alias("same_path")
    )


def redelivery_diff(records: DataFrame, ok: DataFrame) -> DataFrame:
    """For each later ``ok`` arrival of a path, the field lists whose count differs from
    the arrival just before it (multiset comparison)."""
    arrivals = ok.select("file_id", "path", "arrived_at")
    w = Window.partitionBy("path").orderBy("arrived_at", "file_id")
    pairs = arrivals.select("file_id", F.lag("file_id").over(w).alias("prev_file_id")).filter(F.col("prev_file_id").isNotNull())
    counts = records.groupBy("file_id", F.to_json("fields").alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), F.first("fields").alias("_fields")
    )
    after = pairs.join(counts, "file_id").select("file_id", "_key", F.col("_n").alias("after"), F.col("_fields").alias("_fa"))
    before = pairs.join(counts.withColumnRenamed("file_id", "prev_file_id"), "prev_file_id").select(
        "file_id", "_key", F.col("_n").alias("before"), F.col("_fields").alias("_fb")
    )
    j = after.join(before, ["file_id", "_key"], "full_outer")
    out = j.select(
        "file_id",
        F.coalesce("_fa", "_fb").alias("fields"),
        F.coalesce("before", F.lit(0)).cast("long").alias("before"),
        F.coalesce("after", F.lit(0)).cast("long").alias("after"),
    )
    return out.filter(F.col("before") != F.col("after"))


def malformed_reason_counts(records: DataFrame) -> DataFrame:
    """Per file with malformed records: records with too few and too many fields."""
    bad = records.filter(F.col("n_fields") != F.col("header_fields"))
    return bad.groupBy("file_id").agg(
        F.first("header_fields").alias("header_fields"),
        F.count_if(F.col("n_fields") < F.col("header_fields")).alias("too_few"),
        F.count_if(F.col("n_fields") > F.col("header_fields")).alias("too_many"),
    )

