"""Bronze to silver: one function, driven by a dataset spec.

Silver keeps one row per bronze row: keys trimmed (for the datasets that do), months as
delivered text, passengers and revenue parsed, lineage kept. Nothing is filtered or
deduplicated here; repeated rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.functions.numbers import is_bad_number, parse_decimal, parse_double
from bookingflow.operators.columns import (
    blank_to_null,
    normalize_headers,
    recover_revenue_column,
    require_revenue_column,
    trim_strings,
)
from bookingflow.plans.datasets import DatasetSpec, Field
from bookingflow.sources.sinks import overwrite_partitions, replace_owned


class MissingColumnError(ValueError):
    """A delivery lacks a column its dataset needs."""


def typed_field(f: Field, raw: Column) -> Column:
    """The silver expression of one field from its delivered text."""
    if f.kind == "decimal":
        c = parse_decimal(raw, f.precision, f.scale)
    elif f.kind == "double":
        c = parse_double(raw)
    elif f.blank_to_null:
        c = blank_to_null(raw)
    else:
        c = raw
    return c.alias(f.name)


def prepare_bronze(bronze: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Resolves delivered names: revenue found by the dataset's rule, names snake-cased,
    strings trimmed where the dataset trims."""
    df = bronze
    if spec.revenue_rule == "operator":
        df = require_revenue_column(df)
    df = normalize_headers(df)
    if spec.revenue_rule == "channel":
        df = recover_revenue_column(df)
    if spec.trim:
        df = trim_strings(df)
    return df


def resolver(df: DataFrame) -> Callable[[Field], Column]:
    def get(f: Field) -> Column:
        for name in f.source_names():
            if name in df.columns:
                return F.col(f"`{name}`")
        raise MissingColumnError(f"column {f.source_names()[0]!r} missing among {df.columns}")

    return get


def to_silver(bronze: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The silver rows of bronze rows with delivered column names (one projection)."""
    df = prepare_bronze(bronze, spec)
    get = resolver(df)
    return df.select(*[typed_field(f, get(f)) for f in spec.fields])


def silver_sales_channel(bronze: DataFrame) -> DataFrame:
    from bookingflow.plans.datasets import SALES_CHANNEL

    return to_silver(bronze, SALES_CHANNEL)


def silver_airports(bronze: DataFrame) -> DataFrame:
    from bookingflow.plans.datasets import AIRPORTS

    return to_silver(bronze, AIRPORTS)


def silver_tour_operator(bronze: DataFrame) -> DataFrame:
    from bookingflow.plans.datasets import TOUR_OPERATOR

    return to_silver(bronze, TOUR_OPERATOR)


def has_null_key(keys: list[str]) -> Column:
    """True if any of the keys is NULL."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def key_metrics(silver: DataFrame, keys: list[str], by: str = "ingestion_date") -> DataFrame:
    """Per ``by``: ``rows`` and ``null_key_cols``, the number of rows with a NULL key."""
    return silver.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_null_key(keys)).alias("null_key_cols"),
    )


def numeric_metrics(bronze: DataFrame, checks: dict[str, str], by: str = "ingestion_date") -> DataFrame:
    """Per ``by``: ``rows`` and, per check, the rows whose text is not a plain number."""
    return bronze.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_bad_number(F.col(f"`{src}`"))).alias(name) for name, src in checks.items()],
    )


def silver_metrics(bronze: DataFrame, silver: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The run metrics of a silver job per ingestion date."""
    m = key_metrics(silver, list(spec.null_keys)) if spec.null_keys else silver.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows")
    )
    if spec.number_checks:
        prepared = prepare_bronze(bronze, spec)
        nm = numeric_metrics(prepared, dict(spec.number_checks)).drop("rows")
        m = m.join(nm, "ingestion_date", "left")
    return m


def write_silver(
    spark: SparkSession,
    silver: DataFrame,
    path: str,
    dates: list | None = None,
) -> None:
    """Writes silver partitioned by ``ingestion_date``, replacing only the dates present.

    ``dates`` names the delivery dates this run is responsible for; a date among them with
    no rows (an empty redelivery) is cleared instead of keeping its old rows.

    Rows of a date are sorted by their first keys. Neighbours are alike then, which keeps
    the files small, and also what later jobs shuffle.
    """
    silver = silver.sortWithinPartitions("ingestion_date", *silver.columns[:3])
    if dates:
        replace_owned(silver, path, ["ingestion_date"], spark.createDataFrame([(d,) for d in dates], "ingestion_date date"))
    else:
        overwrite_partitions(silver, path, "ingestion_date")
