"""Emissions per employee and their distribution within each office.

An office can have any number of employees, so ranks and shares use
``operators.running.compute_cumulative_distribution`` instead of a window partitioned by office.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import PURCHASE, REPORT_YEAR, TRIP, Period
from carbonstar.functions.measures import (
    safe_divide,
    sum_kg,
    sum_where,
    kg_to_tonnes,
    coalesce_zero,
)
from carbonstar.operators.lookup import null_safe_join
from carbonstar.operators.ranking import get_top_label, rank_within_groups
from carbonstar.operators.running import compute_cumulative_distribution
from carbonstar.operators.star_join import join_dimensions_weighted, aggregate_facts
from carbonstar.plans.lineage import checkpointed
from carbonstar.sources.star import Source, Star, open_star


def per_capita_footprint(
    spark: SparkSession, source: Source = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Return employee and traveller counts and yearly tonnes per employee, by office and job."""
    star = open_star(spark, source)
    employee_totals = _aggregate_member_totals(
        star, star.staff, ["office", "job"], Period.years(year)
    )
    return (
        employee_totals.groupBy("office", "job")
        .agg(
            F.count("*").alias("employees"),
            F.expr("count_if(trips > 0) AS travellers"),
            kg_to_tonnes(F.sum("kg")).alias("total_t"),
        )
        .withColumn("t_per_employee", safe_divide("total_t", "employees"))
    )


def employee_statements(
    spark: SparkSession, source: Source = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Return a yearly statement for every employee of a listed office, with or without facts.

    ``share_below`` is the share of the office's employees who emitted strictly less.
    """
    star = open_star(spark, source)
    employee_totals = checkpointed(
        _aggregate_member_totals(
            star, star.listed_staff(), ["office"], Period.years(year - 1, year)
        )
    )
    percentile_ranks = compute_cumulative_distribution(
        employee_totals, "kg", ["office"]
    ).selectExpr(
        "office", "kg", "(running_members - members) / overall_members AS share_below"
    )
    return null_safe_join(employee_totals, percentile_ranks, ["office", "kg"]).select(
        "id_personnel",
        "office",
        "trips",
        "purchases",
        kg_to_tonnes("kg").alias("total_t"),
        kg_to_tonnes("previous_kg").alias("previous_t"),
        "share_below",
    )


def emission_concentration(
    spark: SparkSession, source: Source = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each office's median employee emissions, top-decile share and Gini coefficient.

    Employees without facts, or with a negative total, count as 0.
    """
    star = open_star(spark, source)
    employee_totals = _aggregate_member_totals(
        star, star.listed_staff(), ["office"], Period.years(year)
    )
    distribution = compute_cumulative_distribution(
        employee_totals.withColumn("kg", F.expr("greatest(kg, 0)")), "kg", ["office"]
    )

    median = F.expr("min(kg) FILTER (WHERE 2 * running_members >= overall_members)")
    num_below_top_decile = "overall_members - (overall_members + 9) div 10"
    num_in_top_decile = (
        f"greatest(0, least(members, running_members - ({num_below_top_decile})))"
    )
    # The Gini weight of rank i is 2i - n - 1. Average it over the ranks tied on the same amount.
    mean_weight = "2 * running_members - members - overall_members"
    return distribution.groupBy("office").agg(
        F.sum("members").alias("employees"),
        kg_to_tonnes(median).alias("median_t"),
        safe_divide(F.expr(f"sum(kg * {num_in_top_decile})"), F.sum("mass")).alias(
            "top_tenth_share"
        ),
        safe_divide(
            F.expr(f"sum(mass * ({mean_weight}))"), F.expr("sum(members) * sum(mass)")
        ).alias("gini"),
    )


def top_emitters(
    spark: SparkSession, source: Source = None, top_n: int = 10
) -> DataFrame:
    """Return the top travellers per office and year with their top destination, by emissions."""
    star = open_star(spark, source)
    traveller_keys = ["office", "year", "id_personnel"]
    destination_totals = aggregate_facts(
        star.trips,
        [*traveller_keys, "destination"],
        staff=star.listed_staff(),
        days=star.days(),
        details=star.missions,
    )
    traveller_totals = (
        destination_totals.filter("priced > 0")
        .groupBy(*traveller_keys)
        .agg(
            F.sum("priced").alias("trips"),
            F.sum("kg").alias("total_kg"),
            get_top_label("kg", "destination").alias("main_destination"),
        )
    )
    top_travellers = rank_within_groups(
        traveller_totals,
        "total_kg",
        "id_personnel",
        within=["office", "year"],
        limit=top_n,
    )
    return top_travellers.select(
        "office",
        "year",
        "place",
        "id_personnel",
        "trips",
        kg_to_tonnes("total_kg").alias("total_t"),
        "main_destination",
    )


def travel_cap_for_target(
    spark: SparkSession,
    source: Source = None,
    year: int = REPORT_YEAR,
    cut: float = 0.2,
) -> DataFrame:
    """Return the yearly per-employee cap that reduces each office's travel emissions by ``cut``.

    The capped total is linear between consecutive amounts, so the cap is solved exactly, without
    iteration: it lies just below the smallest amount that would exceed the target if used as a cap.
    """
    if not 0 < cut < 1:
        raise ValueError(f"the cut must lie strictly between 0 and 1, got {cut}")
    target_num, target_denom = (1 - Decimal(str(cut))).as_integer_ratio()
    star = open_star(spark, source)
    traveller_totals = aggregate_facts(
        star.trips,
        ["office", "id_personnel"],
        staff=star.listed_staff(),
        days=star.days(Period.years(year)),
    )
    capped_total = "running_mass + kg * (overall_members - running_members)"
    office_totals = (
        compute_cumulative_distribution(
            traveller_totals.filter("kg > 0"), "kg", ["office"]
        )
        .withColumn(
            "above",
            F.expr(f"({capped_total}) * {target_denom} > overall_mass * {target_num}"),
        )
        .groupBy("office")
        .agg(
            F.sum("members").alias("travellers"),
            F.sum("mass").alias("kg"),
            sum_where(~F.col("above"), "mass").alias("uncapped_kg"),
            sum_where(F.col("above"), "members").alias("capped"),
        )
    )
    remaining_budget_t = (
        kg_to_tonnes(F.expr(f"kg * {target_num} - uncapped_kg * {target_denom}"))
        / target_denom
    )
    return office_totals.select(
        "office",
        "travellers",
        kg_to_tonnes("kg").alias("total_t"),
        safe_divide(remaining_budget_t, "capped").alias("cap_t"),
        "capped",
    )


def _aggregate_member_totals(
    star: Star, staff: DataFrame, group_cols: list[str], period: Period
) -> DataFrame:
    """Return one row per employee and group, with zeros for employees without facts.

    ``trips``, ``purchases`` and ``kg`` cover the period's final year, ``previous_kg`` the rest.
    """
    in_final_year = f"year = {period.end.year}"
    measures = {
        "trips": F.expr(
            f"sum(weight) FILTER (WHERE {in_final_year} AND kind = '{TRIP}')"
        ),
        "purchases": F.expr(
            f"sum(weight) FILTER (WHERE {in_final_year} AND kind = '{PURCHASE}')"
        ),
        "kg": sum_kg(in_final_year, "weight"),
        "previous_kg": sum_kg(f"NOT {in_final_year}", "weight"),
    }
    totals = (
        join_dimensions_weighted(
            star.trips_and_purchases, ["year"], days=star.days(period)
        )
        .groupBy("id_personnel")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    assignment_counts = (
        staff.filter("id_personnel IS NOT NULL")
        .groupBy("id_personnel", *group_cols)
        .count()
    )
    return assignment_counts.join(totals, "id_personnel", "left").select(
        "id_personnel",
        *group_cols,
        *((coalesce_zero(m) * F.col("count")).alias(m) for m in measures),
    )
