"""Domain model for the reports: emission kinds, allowed values, selections and periods."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

# Emission kinds, as stored in the fact table.
TRIP = "mission"
PURCHASE = "materiel_informatique"
KINDS = (TRIP, PURCHASE)

# Allowed values for report forms, as stored in the dimension tables.
OFFICES = ("LOSANGELES", "PARIS", "LONDON", "NEWYORK", "SHANGHAI", "BERLIN")
JOBS = ("Business Executive", "Data Engineer", "Economist", "HRD")
EQUIPMENT_TYPES = (
    "PC fixe sans ecran",
    "PC portable",
    "Serveur",
    "PC fixe tout-en-un",
    "Ecran",
)
MISSION_TYPES = (
    "Vocational Training",
    "Conference",
    "Business Meeting",
    "Development",
    "Team Meeting",
)

# Sentinel value that selects every allowed office.
ALL_OFFICES = "ALL_OFFICES"

# Ranking form choices that filter to a single kind. Any other choice includes all kinds.
ALL_KINDS = "all"
KIND_BY_CHOICE = {"mission": TRIP, "materiel": PURCHASE}

# Display names of the offices and of the ranking form's choices.
OFFICE_LABELS = {
    "LOSANGELES": "Los Angeles",
    "PARIS": "Paris",
    "LONDON": "London",
    "NEWYORK": "New York",
    "SHANGHAI": "Shanghai",
    "BERLIN": "Berlin",
}
CHOICE_LABELS = {ALL_KINDS: "Toutes", "mission": "Missions", "materiel": "Matériel"}

# Default year for annual reports.
REPORT_YEAR = 2024


def resolve_selection(
    selection: Iterable[str | None] | None, allowed_values: Sequence[str]
) -> list[str]:
    """Return the sorted allowed values in ``selection``, or all allowed values if none match."""
    if isinstance(selection, str):
        raise TypeError(
            f"a selection is a list of values, not the single text {selection!r}"
        )
    return sorted(set(allowed_values).intersection(selection or ()) or allowed_values)


@dataclass(frozen=True)
class Scope:
    """Allowed values for report filters. Other values are loaded but are not selectable."""

    offices: tuple[str, ...] = OFFICES
    jobs: tuple[str, ...] = JOBS
    mission_types: tuple[str, ...] = MISSION_TYPES
    equipment_types: tuple[str, ...] = EQUIPMENT_TYPES

    def offices_of_choice(self, office: str) -> list[str]:
        """Resolve a dashboard choice to all offices, one exact match, or none if out of scope."""
        return [code for code in self.offices if office in (code, ALL_OFFICES)]

    def selected_offices(self, selection: Iterable[str | None] | None) -> list[str]:
        """Resolve a form's office selection. Unlike other selections, it is case-insensitive."""
        if selection is not None and not isinstance(selection, str):
            selection = map(str.upper, filter(None, selection))
        return resolve_selection(selection, self.offices)


@dataclass(frozen=True)
class Period:
    """An inclusive date range, which is empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def years(cls, start_year: int, end_year: int | None = None) -> Period:
        return cls(date(start_year, 1, 1), date(end_year or start_year, 12, 31))

    @classmethod
    def month_of(cls, day: date) -> Period:
        _, days_in_month = monthrange(day.year, day.month)
        return cls(
            date(day.year, day.month, 1), date(day.year, day.month, days_in_month)
        )
