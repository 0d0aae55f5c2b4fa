"""Resolve selection columns using the same rule as ``domain.resolve_selection``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def uppercase_elements(selection: Column) -> Column:
    return F.transform(selection, lambda value: F.upper(value))


def resolve_selection_column(
    selection: Column, allowed_values: Sequence[str]
) -> Column:
    """Return the sorted allowed values in ``selection``, or all allowed values if none match."""
    allowed_array = F.lit(sorted(allowed_values))
    matched_values = F.sort_array(F.array_intersect(allowed_array, selection))
    return F.when(
        _has_listed_value(selection, allowed_array), matched_values
    ).otherwise(allowed_array)


def falls_back_to_all(selection: Column, allowed_values: Sequence[str]) -> Column:
    """Check whether a selection is non-empty but has no allowed value, and so falls back to all."""
    return (
        selection.isNotNull()
        & (F.size(selection) > 0)
        & ~_has_listed_value(selection, F.lit(list(allowed_values)))
    )


def _has_listed_value(selection: Column, allowed_values: Column) -> Column:
    return F.arrays_overlap(allowed_values, selection).eqNullSafe(True)
