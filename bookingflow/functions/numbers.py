"""Parsing of delivered number text.

Partners write passengers with a decimal comma (``41,35``) and revenue mostly with a
decimal point (``87.416``). There is no thousands separator, so every ``,`` is a
decimal separator and is swapped for ``.`` before the value is cast. Casts are
``try_cast`` so that bad text gives NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The validity check of a plain number: optional sign, digits, optional point, at least one digit.
PLAIN_NUMBER_PATTERN = r"^[-+]?[0-9]*\.?[0-9]+$"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def swap_decimal_comma(c: str | Column) -> Column:
    """Replaces every ``,`` with ``.``."""
    return F.translate(as_column(c), ",", ".")


def parse_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Reads text as a decimal in plain or exponent notation, rounded half away from zero.

    Surrounding ASCII white space is ignored. Empty or malformed text, and values that do
    not fit ``precision`` digits at ``scale``, give NULL.
    """
    return swap_decimal_comma(c).try_cast(f"decimal({precision},{scale})")


def parse_double(c: str | Column) -> Column:
    """Reads text as a double; ``NaN`` gives NaN, malformed text gives NULL."""
    return swap_decimal_comma(c).try_cast("double")


def is_bad_number(c: str | Column) -> Column:
    """True when the space-trimmed text is NULL, empty or not a plain number. Never NULL.

    The check is independent of the casts: ``1e3`` parses but is bad, and a 17-digit
    integer is good here although it overflows decimal(18,2).
    """
    text = swap_decimal_comma(F.trim(as_column(c)))
    return F.coalesce(~text.rlike(PLAIN_NUMBER_PATTERN), F.lit(True))
