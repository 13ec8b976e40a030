"""Table writers. Every writer replaces only what it owns, so reruns are idempotent."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark names the folder of an empty text as that of NULL. This column of the files tells
# them apart; it is NULL in all other rows.
BLANK_PARTITION = "_blank_partition"


def overwrite_partitions(df: DataFrame, path: str, by: str | Sequence[str], max_records_per_file: int | None = None) -> None:
    """Replaces only the partitions present in ``df``; all others stay.

    Dynamic overwrite is set on the write itself, so the result does not depend on the
    session's default.
    """
    cols = [by] if isinstance(by, str) else list(by)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def marked_blanks(df: DataFrame, by: str) -> DataFrame:
    """Rows to be written partitioned by the text column ``by``, with blank values marked,
    so that :func:`read_partitioned` gives them back."""
    return df.withColumn(BLANK_PARTITION, F.when(F.col(by) == "", ""))


def read_partitioned(spark: SparkSession, schema: StructType, path: str, by: str) -> DataFrame:
    """A table written from :func:`marked_blanks`."""
    stored = spark.read.schema(StructType([*schema.fields]).add(BLANK_PARTITION, "string")).parquet(path)
    return stored.withColumn(by, F.coalesce(by, BLANK_PARTITION)).select(*schema.names)


def clustered(df: DataFrame, by: str) -> DataFrame:
    """Rows moved so that each value of ``by`` is written by one task, or by several if it has
    many rows: Spark keeps tasks near its advisory partition size."""
    return df.hint("rebalance", by)


def replace_owned(rows: DataFrame, path: str, by: Sequence[str], owned: DataFrame, file_format: str = "parquet") -> None:
    """Replaces the partitions that ``owned`` names (a small table of partition values)
    with ``rows``. Those without rows are emptied if the table had any there, which dynamic
    overwrite alone doesn't do; all other partitions stay."""
    by = list(by)
    rows.write.format(file_format).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).save(path)
    values = lambda df: {tuple(v or None for v in r) for r in df.select(*by).distinct().collect()}
    without = values(owned) - values(rows)
    if without:
        # Emptying one takes a job of its own, so only those are that hold rows.
        stored = values(rows.sparkSession.read.format(file_format).schema(rows.schema).load(path))
        # A table without any rows keeps one empty partition, which tells its columns.
        empty_partitions(rows, path, by, without & stored if stored else list(without)[:1], file_format)


def replace_partition(rows: DataFrame, path: str, by: Sequence[str], values: Sequence, file_format: str = "parquet") -> None:
    """Replaces one partition of a table with ``rows``, which may be none and don't have the
    partition columns."""
    folder = "/".join(f"{c}={partition_value(v)}" for c, v in zip(by, values))
    rows.write.format(file_format).mode("overwrite").save(f"{path}/{folder}")


def empty_partitions(like: DataFrame, path: str, by: Sequence[str], partitions: Iterable[tuple], file_format: str = "parquet") -> None:
    """Leaves the given partitions of a table, rows of which look ``like`` these, empty."""
    empty = like.drop(*by).limit(0)
    for values in partitions:
        replace_partition(empty, path, by, values, file_format)


def partition_value(value) -> str:
    """A value as Spark writes it in the name of a partition folder."""
    text = "" if value is None else str(value)
    # Characters that Spark escapes there.
    escaped = re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", text)
    return escaped or "__HIVE_DEFAULT_PARTITION__"


def write_json_lines(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Writes rows as JSON lines, replacing only the partitions present."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).json(path)
