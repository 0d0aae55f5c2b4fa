"""Convert exact kilogram sums into report metrics.

Sums stay decimal until the last step, so comparisons, ties and rounding are exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

KG_PER_TONNE = 1000

# Display labels for units.
TONNES_UNIT = "t CO₂e"
YEARS_UNIT = "ans"


def coalesce_zero(measure: Column | str) -> Column:
    return F.coalesce(measure, F.lit(0))


def sum_kg(where: str | None = None, weight: str = "1") -> Column:
    """Return the exact sum of ``kg`` over unaggregated facts, or null if there are no amounts.

    A faster equivalent of ``sum(kg * weight)`` over the rows matching ``where``. Spark sums wide
    decimals as objects, so amounts are summed as integer milligrams in three bit ranges, supporting
    2.8e14 weighted rows and 9e21 kg per group. Use a plain sum for pre-aggregated kg.
    """
    milligrams = "bigint(kg * 1000000)"
    parts_by_shift = {
        30: f"shiftright({milligrams}, 30)",
        15: f"shiftright({milligrams}, 15) & {2**15 - 1}",
        0: f"{milligrams} & {2**15 - 1}",
    }
    weight_sql = f"IF({where}, {weight}, NULL)" if where else weight
    total_sql = " + ".join(
        f"CAST(sum(({part}) * {weight_sql}) AS decimal(19,0)) * {2**shift}BD"
        for shift, part in parts_by_shift.items()
    )
    return F.expr(f"CAST({total_sql} AS decimal(31,0)) * 0.000001BD")


def sum_where(condition: Column, measure: Column | str) -> Column:
    """Sum ``measure`` over the rows matching ``condition``, defaulting to 0."""
    return coalesce_zero(F.sum(F.when(condition, _to_column(measure))))


def kg_to_tonnes(kg: Column | str) -> Column:
    """Convert a kilogram total to tonnes, preserving nulls."""
    return _to_column(kg).cast("double") / KG_PER_TONNE


def kg_to_tonnes_or_zero(kg: Column | str) -> Column:
    return kg_to_tonnes(coalesce_zero(kg))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Return the mean of integers, rounded half-even to two decimals, or 0 if there are none."""
    mean = F.try_divide(
        _to_column(total).cast("decimal(19,0)"), _to_column(count).cast("decimal(19,0)")
    )
    return coalesce_zero(F.bround(mean, 2).cast("double"))


def format_with_unit(value: Column | str, unit: str) -> Column:
    """Text such as ``1,234.50 t CO₂e``: two decimals, halves to even, grouped thousands."""
    return F.concat(F.format_number(F.bround(value, 2), 2), F.lit(f" {unit}"))


def format_tonnes(kg: Column | str) -> Column:
    """Format a kilogram total as tonnes, using exact decimal arithmetic."""
    exact_tonnes = _to_column(kg).cast("decimal(32,6)") * F.lit(
        Decimal(1) / KG_PER_TONNE
    )
    return format_with_unit(exact_tonnes, TONNES_UNIT)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
