"""Sum daily totals over a large number of date ranges without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonstar.functions.measures import coalesce_zero
from carbonstar.operators.lookup import null_safe_join


def compute_period_totals(
    requests: DataFrame,
    daily_totals: DataFrame,
    *,
    cell: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Sum the measures over the requested ``cell`` keys and date ranges, grouped by ``by``.

    ``requests`` has the ``cell`` columns, ``start_date`` and ``end_date``. A reversed range or a
    null bound yields 0. ``daily_totals`` holds the measures, pre-aggregated by cell and ``day``.

    A period's total is the running total at its end date minus that on the day before its start
    date, so it takes two lookups regardless of length. Running totals are computed per cell and
    distinct day, so the size of each window partition is bounded by the calendar.
    """
    bounds = requests.selectExpr(
        "*", "IF(start_date <= end_date, 1, 0) AS valid"
    ).selectExpr(
        "*", "stack(2, end_date, valid, date_sub(start_date, 1), -valid) AS (day, sign)"
    )
    lookup_dates = (
        bounds.select(*cell, "day").distinct().selectExpr("*", "true AS is_asked")
    )
    timeline = daily_totals.select(*cell, "day", *measures).unionByName(
        lookup_dates, allowMissingColumns=True
    )
    running_window = Window.partitionBy(*cell).orderBy("day")
    running_totals = timeline.withColumns(
        {m: coalesce_zero(F.sum(m).over(running_window)) for m in measures}
    ).filter("is_asked")
    # Spark underestimates the size of exploded arrays and might otherwise broadcast ``requests``.
    return (
        null_safe_join(bounds, running_totals.hint("shuffle_hash"), [*cell, "day"])
        .groupBy(*by)
        .agg(*(F.expr(f"sum(sign * {m}) AS {m}") for m in measures))
    )
