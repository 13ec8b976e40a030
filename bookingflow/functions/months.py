"""Booking and travel months are ``YYYYMM`` text. These helpers validate them and turn
them into a month index (year * 12 + month) for calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookingflow.functions.numbers import as_column

# Six digits whose last two are 01 to 12.
VALID_MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])$"


def is_valid_month(c: str | Column) -> Column:
    """True if the space-trimmed text is a valid ``YYYYMM`` month; never NULL."""
    return F.coalesce(F.trim(as_column(c)).rlike(VALID_MONTH_PATTERN), F.lit(False))


def month_index(c: str | Column) -> Column:
    """year * 12 + month of a valid month text, NULL otherwise."""
    t = F.trim(as_column(c))
    return F.when(
        is_valid_month(t),
        F.substring(t, 1, 4).cast("int") * 12 + F.substring(t, 5, 2).cast("int"),
    )


def month_text(index: str | Column) -> Column:
    """Inverse of :func:`month_index`: ``YYYYMM`` text of a month index."""
    i = as_column(index) - 1
    return F.format_string("%04d%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))


def date_month_index(c: str | Column) -> Column:
    """Month index of a date."""
    d = as_column(c)
    return F.year(d) * 12 + F.month(d)
