"""Period-close audits: report reconciliation and data completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import KINDS, REPORT_YEAR
from carbonstar.functions.dates import utc_day
from carbonstar.functions.measures import (
    safe_divide,
    sum_where,
    kg_to_tonnes,
    kg_to_tonnes_or_zero,
)
from carbonstar.operators.lookup import null_safe_join
from carbonstar.operators.star_join import aggregate_facts
from carbonstar.sources.star import Source, open_star


def report_reconciliation(
    spark: SparkSession, source: Source = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Reconcile each office's dashboard footprint with its tonnes in the ranking for ``year``.

    ``ranking_t = footprint_t - undated_t - other_period_t + repeated_t + uncovered_t``. The ranking
    excludes facts that are undated or from other years. It overcounts facts whose date key is
    duplicated, and includes kinds and offices that the dashboard does not cover.
    """
    star = open_star(spark, source)
    date_key_counts = (
        star.days()
        .filter("date_id IS NOT NULL")
        .groupBy("date_id")
        .agg(F.count_if(F.col("year") == year).alias("hits"))
    )
    facts = null_safe_join(star.facts, date_key_counts, ["date_id"], "left")

    is_covered = F.col("kind").isin(*KINDS) & F.col("office").isin(*star.scope.offices)
    is_covered = is_covered.eqNullSafe(True)
    match_count, kg = F.col("hits"), F.col("kg")
    return (
        aggregate_facts(facts, ["office", "kind", "hits"], staff=star.staff)
        .groupBy("office")
        .agg(
            kg_to_tonnes(sum_where(is_covered, kg)).alias("footprint_t"),
            kg_to_tonnes(sum_where(is_covered & match_count.isNull(), kg)).alias(
                "undated_t"
            ),
            kg_to_tonnes(sum_where(is_covered & (match_count == 0), kg)).alias(
                "other_period_t"
            ),
            kg_to_tonnes(
                sum_where(is_covered & (match_count > 1), kg * (match_count - 1))
            ).alias("repeated_t"),
            kg_to_tonnes(sum_where(~is_covered, kg * match_count)).alias("uncovered_t"),
            kg_to_tonnes_or_zero(F.sum(kg * match_count)).alias("ranking_t"),
        )
    )


def month_close_completeness(
    spark: SparkSession,
    source: Source = None,
    wait_days: Sequence[int] = (0, 5, 10, 30, 90),
) -> DataFrame:
    """Return each month's fact count and tonnes loaded within ``wait_days`` of month end."""
    star = open_star(spark, source)
    arrivals = aggregate_facts(
        star.facts.withColumn("arrived_on", utc_day("loaded_at")),
        ["month", "month_start", "arrived_on"],
        days=star.days(),
    )
    arrived_by_cutoff = F.datediff("arrived_on", F.last_day("month_start")) <= F.col(
        "wait_days"
    )
    return (
        arrivals.withColumn("wait_days", F.explode(F.lit(sorted(set(wait_days)))))
        .groupBy("month", "wait_days")
        .agg(
            sum_where(arrived_by_cutoff, "facts").alias("known_facts"),
            F.sum("facts").alias("final_facts"),
            kg_to_tonnes(sum_where(arrived_by_cutoff, "kg")).alias("known_t"),
            kg_to_tonnes_or_zero(F.sum("kg")).alias("final_t"),
        )
        .withColumn("completeness", safe_divide("known_facts", "final_facts"))
    )
