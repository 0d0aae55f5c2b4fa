"""Estimate final totals for recent months, accounting for late-arriving facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.functions.dates import month_label, utc_day
from carbonstar.functions.measures import (
    safe_divide,
    sum_where,
    kg_to_tonnes,
    kg_to_tonnes_or_zero,
    coalesce_zero,
)
from carbonstar.operators.star_join import aggregate_facts
from carbonstar.plans.lineage import materialize_to_parquet
from carbonstar.sources.star import Source, open_star


def open_month_nowcast(
    spark: SparkSession,
    source: Source = None,
    as_of: date = date(2024, 9, 30),
    open_months: int = 6,
) -> DataFrame:
    """Return tonnes known at ``as_of`` and expected final tonnes per listed office and open month.

    The last ``open_months`` up to ``as_of`` are open. A month's ``completeness`` is the share of
    closed months' facts that had arrived within the same number of days from month start, and
    ``expected_t`` is ``known_t`` divided by it. Completeness uses fact counts rather than amounts,
    so a single unit error cannot distort it. Only ``final_t``, used for validation, includes facts
    that arrived after ``as_of``.
    """
    if open_months < 1:
        raise ValueError(f"at least one month must be open, got {open_months}")
    star = open_star(spark, source)
    group_keys = ["office", "month_start", "arrived_on"]
    totals = aggregate_facts(
        star.trips_and_purchases.withColumn("arrived_on", utc_day("loaded_at")),
        group_keys,
        staff=star.listed_staff(),
        days=star.days().filter(F.col("month_start") <= as_of),
    )
    arrivals = materialize_to_parquet(
        totals.select(*group_keys, "facts", "kg"), "arrivals"
    )

    is_known = F.col("arrived_on") <= as_of
    is_open = F.col("month_start") > F.add_months(
        F.lit(as_of.replace(day=1)), -open_months
    )
    open_totals = (
        arrivals.filter(is_open)
        .groupBy("office", "month_start")
        .agg(
            kg_to_tonnes(sum_where(is_known, "kg")).alias("known_t"),
            kg_to_tonnes_or_zero(F.sum("kg")).alias("final_t"),
        )
        .withColumn("age", F.datediff(F.lit(as_of), "month_start"))
    )
    delay_counts = (
        arrivals.filter(is_known & ~is_open)
        .groupBy(F.datediff("arrived_on", "month_start").alias("age"))
        .agg(F.sum("facts").alias("facts"))
    )

    # The unpartitioned windows stay small: one row per day of age, plus one per listed office and
    # open month.
    cumulative_count = coalesce_zero(F.sum("facts").over(Window.orderBy("age")))
    return (
        open_totals.unionByName(delay_counts, allowMissingColumns=True)
        .withColumn(
            "completeness",
            safe_divide(cumulative_count, F.sum("facts").over(Window.partitionBy())),
        )
        .filter("office IS NOT NULL")
        .select(
            "office",
            month_label("month_start").alias("month"),
            "known_t",
            "completeness",
            safe_divide("known_t", "completeness").alias("expected_t"),
            "final_t",
        )
    )
