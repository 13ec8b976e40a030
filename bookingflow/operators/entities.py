"""Key spellings: garbled text repair and grouping of spelling variants into entities."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingflow.functions.text import repaired_mojibake, repair_mojibake, strip_outer_whitespace
from bookingflow.operators.graph import connected_components
from bookingflow.plans.workspace import written

# Normal forms at least this long are linked to forms one edit away.
FUZZY_MIN_LENGTH = 6


def mojibake_report(table_name: str, bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Garbled values (UTF-8 read as Latin-1) per key column with their repaired spelling
    and occurrences. Values are counted first (partial aggregation), then each distinct
    value is checked once."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("raw")) for c in columns])
    long = bronze.select(F.explode(pairs).alias("k")).select("k.column_name", "k.raw").filter(F.col("raw").isNotNull())
    counted = long.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("occurrences"))
    fixed = counted.select("*", repaired_mojibake("raw").alias("repaired")).filter(F.col("repaired").isNotNull())
    return fixed.select(F.lit(table_name).alias("table_name"), "column_name", "raw", "repaired", "occurrences")


def _nfc_lower(c):
    """Outer white space removed, Unicode NFC, lower case: a vectorised Python helper
    (Spark has no NFC function), defined here so it ships to workers by value."""

    def normal(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower())

    return F.pandas_udf(normal, "string")(c)


def spelling_links(forms: DataFrame) -> DataFrame:
    """``low`` and ``high``: links that join all normal forms one insertion, deletion or
    substitution apart, both at least ``FUZZY_MIN_LENGTH`` characters, named by the hash in
    ``form``.

    Every form is cut at each place and entered under the hashes of the two parts, once
    whole and once without the character after the cut. Forms that share an entry are one
    edit apart from each other, so a link to the smallest of them is enough; as they differ
    in one character at most, they are few. Texts are confirmed at the end.
    """
    long = forms.filter(F.char_length("normal") >= FUZZY_MIN_LENGTH)
    length = F.char_length("normal")

    def entries(i):
        left = F.substring("normal", F.lit(1), i - 1)
        return F.array(*[F.struct(i.alias("place"), F.xxhash64(left, F.substring("normal", i + skip, length)).alias("parts")) for skip in (0, 1)])

    cut = long.select("form", F.explode(F.flatten(F.transform(F.sequence(F.lit(1), length + 1), entries))).alias("e"))
    shared = cut.groupBy("e.place", "e.parts").agg(F.min("form").alias("low"), F.collect_set("form").alias("all")).filter(F.size("all") > 1)
    links = shared.select("low", F.explode("all").alias("high")).filter("low != high").distinct()
    low = long.select(F.col("form").alias("low"), F.col("normal").alias("_low"))
    high = long.select(F.col("form").alias("high"), F.col("normal").alias("_high"))
    return links.join(low, "low").join(high, "high").filter(F.levenshtein("_low", "_high", 1) == 1).select("low", "high")


def canonicalize_spellings(df: DataFrame, column: str) -> DataFrame:
    """Groups the spellings of ``column`` into entities.

    Normal form: garbled UTF-8 repaired, outer white space removed, NFC, lower case;
    values with an empty normal form are left out. Spellings are linked when their normal
    forms are equal or one edit apart (both at least six characters), transitively. Per
    value: its normal form, the entity's canonical spelling (its most frequent value
    after removing outer white space, ties by code-point order), the entity's number of
    distinct values and the value's occurrences.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    nodes = counts.select("raw", "rows", _nfc_lower(repair_mojibake("raw")).alias("normal")).filter(F.col("normal") != "")
    nodes = written(nodes.withColumn("form", F.xxhash64("normal")), "spellings")
    linked = connected_components(spelling_links(nodes.select("normal", "form").distinct()), "low", "high")
    tagged = nodes.join(linked.withColumnRenamed("node", "form"), "form", "left").withColumn("component", F.coalesce("component", "form"))
    stripped = strip_outer_whitespace("raw")
    freq = tagged.groupBy("component", stripped.alias("_spelling")).agg(F.sum("rows").alias("_freq"))
    w = Window.partitionBy("component").orderBy(F.col("_freq").desc(), F.col("_spelling").asc())
    canon = freq.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select("component", F.col("_spelling").alias("canonical"))
    sizes = tagged.groupBy("component").agg(F.count_distinct("raw").alias("component_size"))
    return tagged.join(canon, "component").join(sizes, "component").select("raw", "normal", "canonical", "component_size", "rows")

