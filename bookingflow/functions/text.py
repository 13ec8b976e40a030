"""Text repair of delivered key values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookingflow.functions.numbers import as_column

# Characters a Latin-1 reading can produce: U+0000 to U+00FF.
LATIN1_ONLY = r"^[\x{0}-\x{FF}]*$"


def repaired_mojibake(c: str | Column) -> Column:
    """The UTF-8 reading of a value's Latin-1 bytes when the value is garbled, else NULL.

    A value is garbled when all its characters fit Latin-1, those bytes are valid UTF-8,
    and the UTF-8 text differs from the value (``ReisebÃ¼ro`` gives ``Reisebüro``). Plain
    ASCII and correct umlauts give NULL.
    """
    v = as_column(c)
    as_utf8 = F.encode(v, "ISO-8859-1").cast("string")
    # Nested CASE WHEN: the Latin-1 encoding is only evaluated for values that fit it.
    return F.when(v.rlike(LATIN1_ONLY), F.when(F.is_valid_utf8(as_utf8) & (as_utf8 != v), as_utf8))


def repair_mojibake(c: str | Column) -> Column:
    """The value with a garbled UTF-8 reading repaired once, other values unchanged."""
    v = as_column(c)
    return F.coalesce(repaired_mojibake(v), v)


# White space trimmed from both ends of keys when comparing spellings: ASCII white space
# and the no-break space.
OUTER_WHITESPACE = r"^[\s\x{A0}]+|[\s\x{A0}]+$"


def strip_outer_whitespace(c: str | Column) -> Column:
    return F.regexp_replace(as_column(c), OUTER_WHITESPACE, "")
