"""Header names of deliveries: snake-casing and finding the revenue column.

Each rule exists twice: as plain Python for column names of a DataFrame (decided on the
Spark driver from the schema, like any ``select``), and as a Column expression for header
names held as data, e.g. the headers of thousands of landing files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookingflow.functions.numbers import as_column

# Characters whose runs become one underscore when a header is snake-cased.
SEPARATOR_RUN = r"[ .:/\-]+"
# German letters spelled out when a header is snake-cased, in this order.
UMLAUT_SPELLINGS = (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss"))

# Revenue header rules, tried in order; within a rule the leftmost header wins.
REVENUE_UNIT_MARK = "(Tsd. EUR)"  # bronze and tour-operator rule 1, case-sensitive
BRONZE_REVENUE_WORD = "erl"  # bronze rule 2, on the lower-cased name
OPERATOR_REVENUE_WORDS = ("erl", "umsatz")  # tour-operator rule 2, on [a-z0-9] of the lower-cased name
CHANNEL_REVENUE_MARKS = ("tsd_eur", "erloeswert")  # channel rules 1 and 2, on snake-cased names

REVENUE_RAW_COLUMN = "erloeswert_tsd_eur_raw"


def normalize_header(name: str) -> str:
    """Snake-cases one header: trim spaces; drop ``(`` and ``)``; each run of space, ``.``,
    ``:``, ``/`` or ``-`` becomes ``_``; umlauts and ß are spelled out; lower-case last.

    Edge underscores stay (``Reiseveranstalter (X-Trad.)`` gives
    ``reiseveranstalter_x_trad_``), and upper-case umlauts are only lower-cased.
    """
    s = name.strip(" ").replace("(", "").replace(")", "")
    s = re.sub(SEPARATOR_RUN, "_", s)
    for letter, spelling in UMLAUT_SPELLINGS:
        s = s.replace(letter, spelling)
    return s.lower()


def normalize_header_col(c: str | Column) -> Column:
    """Column version of :func:`normalize_header`."""
    s = F.translate(F.trim(as_column(c)), "()", "")
    s = F.regexp_replace(s, SEPARATOR_RUN, "_")
    for letter, spelling in UMLAUT_SPELLINGS:
        s = F.replace(s, F.lit(letter), F.lit(spelling))
    return F.lower(s)


def normalized_names(names: list[str]) -> list[str]:
    """Snake-cases column names and rejects names that collide."""
    out = [normalize_header(n) for n in names]
    seen: dict[str, str] = {}
    for raw, norm in zip(names, out):
        if norm in seen:
            raise ValueError(f"headers {seen[norm]!r} and {raw!r} both normalise to {norm!r}")
        seen[norm] = raw
    return out


def _first(names: list[str], pred) -> str | None:
    return next((n for n in names if pred(n)), None)


def bronze_revenue_header(names: list[str]) -> str | None:
    """Bronze rule: leftmost name containing ``(Tsd. EUR)``, else whose lower case contains ``erl``."""
    return _first(names, lambda n: REVENUE_UNIT_MARK in n) or _first(
        names, lambda n: BRONZE_REVENUE_WORD in n.lower()
    )


def operator_revenue_header(names: list[str]) -> str | None:
    """Tour-operator rule: ``(Tsd. EUR)``, else the lower-cased name stripped to ``[a-z0-9]``
    contains ``erl`` or ``umsatz``. Copes with garbled umlauts and the ``Umsatz`` synonym."""

    def loose(n: str) -> bool:
        s = re.sub(r"[^a-z0-9]", "", n.lower())
        return any(w in s for w in OPERATOR_REVENUE_WORDS)

    return _first(names, lambda n: REVENUE_UNIT_MARK in n) or _first(names, loose)


def channel_revenue_header(normalized: list[str]) -> str | None:
    """Channel rule on snake-cased names: contains ``tsd_eur``, else ``erloeswert``."""
    for mark in CHANNEL_REVENUE_MARKS:
        hit = _first(normalized, lambda n, m=mark: m in n)
        if hit is not None:
            return hit
    return None


def _first_col(names: Column, pred) -> Column:
    return F.get(F.filter(names, pred), 0)


def bronze_revenue_header_col(names: Column) -> Column:
    """Column version of :func:`bronze_revenue_header` over an array of names."""
    return F.coalesce(
        _first_col(names, lambda n: n.contains(REVENUE_UNIT_MARK)),
        _first_col(names, lambda n: F.lower(n).contains(BRONZE_REVENUE_WORD)),
    )


def operator_revenue_header_col(names: Column) -> Column:
    """Column version of :func:`operator_revenue_header` over an array of names."""

    def loose(n: Column) -> Column:
        s = F.regexp_replace(F.lower(n), "[^a-z0-9]", "")
        cond = F.lit(False)
        for w in OPERATOR_REVENUE_WORDS:
            cond = cond | s.contains(w)
        return cond

    return F.coalesce(
        _first_col(names, lambda n: n.contains(REVENUE_UNIT_MARK)), _first_col(names, loose)
    )


def channel_revenue_header_col(names: Column) -> Column:
    """Column version of :func:`channel_revenue_header`: returns the position-aligned
    element of ``names`` whose snake-cased form matches."""
    idx = F.sequence(F.lit(0), F.size(names) - 1)

    def matches(mark: str):
        return lambda i: normalize_header_col(F.get(names, i)).contains(mark)

    hits = [F.get(F.filter(idx, matches(mark)), 0) for mark in CHANNEL_REVENUE_MARKS]
    pos = F.coalesce(*hits)
    return F.when(pos.isNotNull(), F.get(names, pos))
