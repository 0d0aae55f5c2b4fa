"""Rank by measure descending and break ties by label ascending, with nulls last in both.

Rank aggregates, never raw facts: without a limit, each group is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_rank_order(measure: str, label: str) -> list[Column]:
    return [F.desc_nulls_last(measure), F.asc_nulls_last(label)]


def rank_within_groups(
    totals: DataFrame,
    measure: str,
    label: str,
    *,
    within: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Add ``place``, the 1-based rank in each ``within`` group, and keep its top ``limit`` rows.

    With a limit, each task keeps only its local top rows before the shuffle.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"the length of a ranking cannot be negative, got {limit}")
    order = build_rank_order(measure, label)
    if limit is not None and not within:
        totals = totals.orderBy(*order).limit(limit)
    ranked_df = totals.withColumn(
        "place", F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    )
    return (
        ranked_df.filter(F.col("place") <= limit)
        if within and limit is not None
        else ranked_df
    )


def get_top_label(measure: str, label: str) -> Column:
    """Return an aggregate expression for the top-ranked label. It supports partial aggregation."""
    return F.expr(
        f"min_by({label}, struct({measure} IS NULL, -{measure}, {label} IS NULL, {label}))"
    )


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order``, treating nulls as oldest.

    This uses an aggregation, so hot keys are reduced map-side before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_columns)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*")
