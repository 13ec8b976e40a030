"""Column expressions that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but these: space, tab, line feed, vertical tab, form feed,
# carriage return.
WORD_SPACES = " \t\n\x0b\f\r"
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
