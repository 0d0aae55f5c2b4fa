"""The five query forms, one request per call. Defaults match each form's initial values.

Office selections are case-insensitive, and unlisted values are dropped from every selection. A
selection left empty falls back to all listed values, which still excludes rows with unlisted ones.
Start and end dates are inclusive.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import ALL_KINDS, Period
from carbonstar.functions.dates import age_on
from carbonstar.functions.measures import (
    rounded_mean,
    kg_to_tonnes,
    kg_to_tonnes_or_zero,
)
from carbonstar.operators.ranking import rank_within_groups
from carbonstar.operators.star_join import join_dimensions_weighted, aggregate_facts
from carbonstar.sources.star import Selection, Source, Star, open_star

TOP_MISSION_TYPES = 3


def equipment_impact(
    spark: SparkSession,
    source: Source = None,
    equipment_type: str = "PC fixe sans ecran",
    jobs: Selection = ("Data Engineer",),
    offices: Selection = ("PARIS", "NEWYORK"),
    start: date = date(2024, 5, 1),
    end: date = date(2024, 9, 30),
) -> DataFrame:
    """Return exactly one row with the tonnes from purchases of an equipment type, listed or not."""
    star = open_star(spark, source)
    total = aggregate_facts(
        star.purchases,
        [],
        staff=star.selected_staff(jobs, offices),
        days=star.days(Period(start, end)),
        details=star.equipment_of_type(equipment_type),
        selective=True,
    )
    return total.select(kg_to_tonnes_or_zero("kg").alias("total_t"))


def mission_impact(
    spark: SparkSession,
    source: Source = None,
    mission_types: Selection = ("Vocational Training",),
    jobs: Selection = ("Business Executive",),
    offices: Selection = ("LOSANGELES",),
    start: date = date(2024, 7, 1),
    end: date = date(2024, 7, 31),
) -> DataFrame:
    """Return exactly one row with the tonnes from trips of the selected mission types."""
    star = open_star(spark, source)
    total = aggregate_facts(
        star.trips,
        [],
        staff=star.selected_staff(jobs, offices),
        days=star.days(Period(start, end)),
        details=star.selected_missions(mission_types),
        selective=True,
    )
    return total.select(kg_to_tonnes_or_zero("kg").alias("total_t"))


def top_mission_types(
    spark: SparkSession,
    source: Source = None,
    jobs: Selection = ("Business Executive",),
    offices: Selection = ("PARIS", "LONDON", "BERLIN"),
    start: date = date(2024, 6, 15),
    end: date | None = None,
    top_n: int = TOP_MISSION_TYPES,
) -> DataFrame:
    """Return the highest-emitting mission types, including unlisted ones.

    Without ``end``, the period is the month containing ``start``. A ``top_n`` of 0 returns no rows.
    """
    star = open_star(spark, source)
    totals = aggregate_facts(
        star.trips,
        ["mission_type"],
        staff=star.selected_staff(jobs, offices),
        days=star.days(Period(start, end) if end else Period.month_of(start)),
        details=star.missions,
        selective=True,
    )
    return rank_by_tonnes(totals, "mission_type", top_n)


def mean_traveller_age(
    spark: SparkSession,
    source: Source = None,
    mission_types: Selection = ("Vocational Training",),
    start: date = date(2024, 7, 1),
    end: date = date(2024, 9, 30),
) -> DataFrame:
    """Return the mean age on the travel date over trips, not people, or 0 if no age is known."""
    star = open_star(spark, source)
    age_totals = compute_age_totals(
        star, [], star.selected_missions(mission_types), Period(start, end)
    )
    return age_totals.select(rounded_mean("years", "ages").alias("mean_age"))


def office_ranking(
    spark: SparkSession,
    source: Source = None,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
    emission_type: str | None = ALL_KINDS,
    top_n: int | None = None,
) -> DataFrame:
    """Rank all offices by tonnes, including unlisted ones.

    ``emission_type`` is ``mission`` for trips, ``materiel`` for purchases, or anything else for
    facts of every kind. A ``top_n`` of 0 or ``None`` means no limit.
    """
    star = open_star(spark, source)
    totals = aggregate_facts(
        star.facts_of_choice(emission_type),
        ["office"],
        staff=star.staff,
        days=star.days(Period(start, end)),
    )
    return rank_by_tonnes(totals, "office", top_n or None)


def rank_by_tonnes(totals: DataFrame, label_col: str, limit: int | None) -> DataFrame:
    """Rank totals grouped by ``label_col`` and return sorted ``place, <label_col>, total_t``."""
    ranked = rank_within_groups(
        totals.select(label_col, "kg"), "kg", label_col, limit=limit
    )
    return ranked.select(
        "place", label_col, kg_to_tonnes("kg").alias("total_t")
    ).orderBy("place")


def compute_age_totals(
    star: Star, group_cols: list[str], missions: DataFrame, period: Period | None = None
) -> DataFrame:
    """Count trips with a known traveller age as ``ages`` and sum those ages as ``years``."""
    trips = join_dimensions_weighted(
        star.trips,
        [*group_cols, "day", "birth_date"],
        staff=star.staff.filter("birth_date IS NOT NULL"),
        days=star.days(period),
        details=missions,
        selective=period is not None,
    )
    return trips.groupBy(*group_cols).agg(
        F.sum("weight").alias("ages"),
        F.sum(F.col("weight") * age_on("day", "birth_date")).alias("years"),
    )
