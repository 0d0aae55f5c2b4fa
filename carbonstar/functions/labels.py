"""Look up codes in small static mappings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from carbonstar.domain import ALL_KINDS, ALL_OFFICES, KIND_BY_CHOICE, OFFICE_LABELS


def map_value(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    literals = (F.lit(text) for entry in mapping.items() for text in entry)
    return F.try_element_at(F.create_map(*literals), key)


def office_label(office: Column) -> Column:
    """Return the display name of an office, falling back to its code."""
    return F.coalesce(map_value(office, OFFICE_LABELS), office)


def kind_choices(kind: Column) -> Column:
    """Return the ranking form choices that include facts of this kind."""
    kind_choice = map_value(
        kind, {stored_kind: choice for choice, stored_kind in KIND_BY_CHOICE.items()}
    )
    return F.array_compact(F.array(F.lit(ALL_KINDS), kind_choice))


def office_choices(office: Column) -> Column:
    """Return the dashboard choices that include facts from this allowed office."""
    return F.array(office, F.lit(ALL_OFFICES))
