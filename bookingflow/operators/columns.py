"""Projections shared by the jobs: lineage stamps, header handling, trimming, renaming
and the closing select of each table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bookingflow.functions.headers import (
    REVENUE_RAW_COLUMN,
    channel_revenue_header,
    normalized_names,
    operator_revenue_header,
)


def as_date(value: str | dt.date) -> dt.date:
    """An ISO date; anything else fails on the Spark driver before a job starts."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Renames every column to its snake-cased form; colliding names raise."""
    return df.toDF(*normalized_names(df.columns))


def trim_strings(df: DataFrame) -> DataFrame:
    """Trims U+0020 spaces from both ends of every string column; tabs and no-break spaces
    stay. Other types are left alone. One projection driven by the schema."""
    return df.select(
        *[
            F.trim(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def require_revenue_column(df: DataFrame) -> DataFrame:
    """Tour operators: finds revenue despite garbled encoding or a synonym; raises if none."""
    if REVENUE_RAW_COLUMN in df.columns:
        return df
    hit = operator_revenue_header(df.columns)
    if hit is None:
        raise ValueError(f"no revenue column among {df.columns}")
    return df.withColumnRenamed(hit, REVENUE_RAW_COLUMN)


def recover_revenue_column(df: DataFrame) -> DataFrame:
    """Sales channels: finds revenue among snake-cased names if bronze did not tag it."""
    if REVENUE_RAW_COLUMN in df.columns:
        return df
    hit = channel_revenue_header(df.columns)
    return df if hit is None else df.withColumnRenamed(hit, REVENUE_RAW_COLUMN)


def blank_to_null(c: str | Column) -> Column:
    """A value that is NULL or empty after trimming spaces becomes NULL; the row stays."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.trim(col) != "", col)


def stamp_version(df: DataFrame, run_id: str) -> DataFrame:
    """Adds ``data_version``, the id of the run that produced the rows."""
    return df.withColumn("data_version", F.lit(run_id))
