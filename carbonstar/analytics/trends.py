"""Office emission trends. Facts are pre-aggregated, so windows see one row per month or day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.domain import REPORT_YEAR, Period
from carbonstar.functions.dates import month_label
from carbonstar.functions.measures import (
    safe_divide,
    sum_where,
    kg_to_tonnes,
    coalesce_zero,
)
from carbonstar.operators.ranking import rank_within_groups
from carbonstar.operators.star_join import aggregate_facts
from carbonstar.sources.star import Source, Star, open_star


def monthly_emission_trend(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return gap-filled monthly tonnes with YTD, trailing 12-month and year-on-year figures.

    Every office covers the same months, from the first to the last in which any office has a fact.
    """
    monthly = aggregate_listed_offices(
        open_star(spark, source), ["office", "month_start"]
    )
    # Explode each office's first row over the full date range to fill in its missing months.
    gap_filled = (
        monthly.selectExpr(
            "office",
            "month_start AS own_month",
            "kg",
            """IF(month_start = min(month_start) OVER (PARTITION BY office),
                  sequence(min(month_start) OVER (), max(month_start) OVER (), INTERVAL 1 MONTH),
                  array(month_start)) AS months""",
        )
        .withColumn("month_start", F.explode("months"))
        .groupBy("office", "month_start")
        .agg(sum_where(F.expr("month_start = own_month"), "kg").alias("kg"))
    )

    office_window = Window.partitionBy("office").orderBy("month_start")
    ytd_window = Window.partitionBy("office", F.year("month_start")).orderBy(
        "month_start"
    )
    trailing_window = office_window.rowsBetween(-11, 0)
    trailing_kg = F.when(
        F.count("*").over(trailing_window) == 12, F.sum("kg").over(trailing_window)
    )
    return gap_filled.select(
        "office",
        month_label("month_start").alias("month"),
        kg_to_tonnes("kg").alias("total_t"),
        kg_to_tonnes(F.sum("kg").over(ytd_window)).alias("year_to_date_t"),
        kg_to_tonnes(trailing_kg).alias("trailing_12_t"),
        safe_divide("kg", F.lag("kg", 12).over(office_window)).alias("year_on_year"),
    )


def monthly_office_ranks(spark: SparkSession, source: Source = None) -> DataFrame:
    """Rank all offices by monthly emissions, with the rank change from the previous month."""
    star = open_star(spark, source)
    monthly = aggregate_facts(
        star.facts, ["month_start", "office"], staff=star.staff, days=star.days()
    )
    office_window = Window.partitionBy("office").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(office_window) == F.add_months(
        "month_start", -1
    )
    rank_change = F.lag("place").over(office_window) - F.col("place")
    return rank_within_groups(monthly, "kg", "office", within=["month_start"]).select(
        month_label("month_start").alias("month"),
        "office",
        kg_to_tonnes("kg").alias("total_t"),
        "place",
        F.when(is_consecutive_month, rank_change).alias("places_gained"),
    )


def yearly_change_drivers(
    spark: SparkSession, source: Source = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Decompose the year-on-year change into volume and intensity effects.

    The volume effect values the change in fact count at the previous year's mean. The intensity
    effect is the remainder. Only facts with an amount are counted.
    """
    totals = aggregate_listed_offices(
        open_star(spark, source),
        ["office", "kind", "year"],
        Period.years(year - 1, year),
    )
    is_report_year = F.col("year") == year
    comparison = (
        totals.filter("priced > 0")
        .groupBy("office", "kind")
        .agg(
            sum_where(~is_report_year, "priced").alias("facts_then"),
            sum_where(is_report_year, "priced").alias("facts_now"),
            kg_to_tonnes(sum_where(~is_report_year, "kg")).alias("then_t"),
            kg_to_tonnes(sum_where(is_report_year, "kg")).alias("now_t"),
        )
    )
    return comparison.selectExpr(
        "office",
        "kind",
        f"facts_then AS facts_{year - 1}",
        f"facts_now AS facts_{year}",
        f"then_t AS total_{year - 1}_t",
        f"now_t AS total_{year}_t",
        """IF(facts_then = 0, now_t, (facts_now - facts_then) * then_t / facts_then)
            AS volume_effect_t""",
        "now_t - then_t - volume_effect_t AS intensity_effect_t",
    )


def carbon_budget_burn(
    spark: SparkSession, source: Source = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each office's budget usage and the day it first exceeded its previous year's total.

    Later refunds do not change that date.
    """
    daily = aggregate_listed_offices(
        open_star(spark, source), ["office", "day"], Period.years(year - 1, year)
    )
    office_window = Window.partitionBy("office")
    is_report_year = F.year("day") == year
    running_totals = daily.withColumns(
        {
            "budget": coalesce_zero(
                F.sum(F.when(~is_report_year, F.col("kg"))).over(office_window)
            ),
            "so_far": coalesce_zero(
                F.sum(F.when(is_report_year, F.col("kg"))).over(
                    office_window.orderBy("day")
                )
            ),
        }
    )
    budget_kg = sum_where(~is_report_year, "kg")
    used_kg = sum_where(is_report_year, "kg")
    return running_totals.groupBy("office").agg(
        kg_to_tonnes(budget_kg).alias("budget_t"),
        kg_to_tonnes(used_kg).alias("used_t"),
        kg_to_tonnes(budget_kg - used_kg).alias("remaining_t"),
        F.min(F.when(is_report_year & F.expr("so_far > budget"), F.col("day"))).alias(
            "exceeded_on"
        ),
    )


def aggregate_listed_offices(
    star: Star, group_cols: list[str], period: Period | None = None
) -> DataFrame:
    """Aggregate the dated trips and purchases of the listed offices by ``group_cols``."""
    return aggregate_facts(
        star.trips_and_purchases,
        group_cols,
        staff=star.listed_staff(),
        days=star.days(period),
    )
