"""Declarative description of the three delivered datasets.

A spec lists the silver columns, where each comes from (snake-cased delivered names), how
it is typed and which keys are checked. One silver function serves all three datasets,
so a fourth dataset needs a spec, not code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from bookingflow.functions.headers import REVENUE_RAW_COLUMN


@dataclass(frozen=True)
class Field:
    """One silver column."""

    name: str
    sources: tuple[str, ...] = ()
    kind: str = "text"  # text, decimal, double or lineage
    precision: int = 18
    scale: int = 0
    blank_to_null: bool = False

    def source_names(self) -> tuple[str, ...]:
        return self.sources or (self.name,)


@dataclass(frozen=True)
class DatasetSpec:
    """How one delivered dataset becomes its silver table."""

    name: str  # dataset name in the delivery file names
    table: str  # silver table folder
    fields: tuple[Field, ...]
    revenue_rule: str  # bronze, channel or operator
    trim: bool = True
    null_keys: tuple[str, ...] = ()
    number_checks: tuple[tuple[str, str], ...] = field(default=())  # (metric, snake-cased source)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def required_sources(self) -> list[tuple[str, ...]]:
        return [f.source_names() for f in self.fields if f.kind != "lineage"]


LINEAGE_FIELDS = (Field("input_file", kind="lineage"), Field("ingestion_date", kind="lineage"))

SALES_CHANNEL = DatasetSpec(
    name="Vertriebskanal",
    table="vertriebskanal",
    fields=(
        Field("vertriebskanal"),
        Field("produkttyp"),
        Field("fluggesellschaft"),
        Field("buchungsmonat", ("buchungsmonate",)),
        Field("reisemonat", ("reisemonate",)),
        Field("personenzahl", ("personenanzahl",), kind="decimal", precision=18, scale=2),
        Field("erloeswert_tsd_eur", (REVENUE_RAW_COLUMN,), kind="decimal", precision=18, scale=3),
        *LINEAGE_FIELDS,
    ),
    revenue_rule="channel",
    trim=True,
    null_keys=("vertriebskanal", "fluggesellschaft"),
)

AIRPORTS = DatasetSpec(
    name="Airports",
    table="airports",
    fields=(
        Field("reiseveranstalter_x_trad_", ("reiseveranstalter_x_trad_", "reiseveranstalter_x_trad")),
        Field("abflughafen", blank_to_null=True),
        Field("zielflughafen", blank_to_null=True),
        Field("buchungsmonate"),
        Field("reisemonate"),
        Field("input_file", kind="lineage"),
        Field("personenanzahl_num", ("personenanzahl",), kind="double"),
        Field("erloeswert_tsd_eur", (REVENUE_RAW_COLUMN,), kind="double"),
        Field("ingestion_date", kind="lineage"),
    ),
    revenue_rule="bronze",
    trim=True,
    null_keys=("abflughafen", "zielflughafen"),
    number_checks=(("bad_personen", "personenanzahl"), ("bad_revenue", REVENUE_RAW_COLUMN)),
)

TOUR_OPERATOR = DatasetSpec(
    name="Reiseveranstalter",
    table="reiseveranstalter",
    fields=(
        Field("rv_konzern", ("reiseveranstalter_konzern_ebene",)),
        Field("rv_marke", ("reiseveranstalter_marken_ebene",)),
        Field("buchungsmonat", ("buchungsmonate",)),
        Field("reisemonat", ("reisemonate",)),
        Field("input_file", kind="lineage"),
        Field("personenzahl", ("personenanzahl",), kind="decimal", precision=18, scale=2),
        Field("erloeswert_tsd_eur", (REVENUE_RAW_COLUMN,), kind="decimal", precision=18, scale=3),
        Field("ingestion_date", kind="lineage"),
    ),
    revenue_rule="operator",
    trim=False,
)

SPECS = {s.name: s for s in (SALES_CHANNEL, AIRPORTS, TOUR_OPERATOR)}
