"""Views of the rows that pass each report filter."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import Period
from carbonstar.operators.star_join import join_dimensions
from carbonstar.sources.star import Selection, Source, open_star


def select_view_columns(
    facts_df: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Select the standard fact columns for a view, followed by the given dimension columns."""
    return facts_df.selectExpr(
        "id_emission",
        "kind",
        "id_personnel",
        "date_id",
        "double(kg) AS kg",
        *attributes,
    )


def all_facts(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return all facts with the column names and types that the reports use."""
    return select_view_columns(open_star(spark, source).facts)


def facts_of_kind(
    spark: SparkSession, source: Source = None, emission_type: str = "materiel"
) -> DataFrame:
    """Filter facts by the ranking form's emission type: ``mission``, ``materiel`` or ``all``."""
    return select_view_columns(open_star(spark, source).facts_of_choice(emission_type))


def facts_in_period(
    spark: SparkSession,
    source: Source = None,
    start: date = date(2024, 5, 1),
    end: date = date(2024, 9, 30),
) -> DataFrame:
    """Return facts dated between ``start`` and ``end``, inclusive."""
    star = open_star(spark, source)
    return select_view_columns(
        join_dimensions(star.facts, ["day"], days=star.days(Period(start, end))),
        ["day"],
    )


def staff_in_scope(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return the personnel rows available to forms: those with a listed office and a listed job."""
    return open_star(spark, source).selected_staff(jobs=None, offices=None)


def staff_of_office(
    spark: SparkSession, source: Source = None, office: str = "PARIS"
) -> DataFrame:
    """Return the personnel rows that match the dashboard's office filter."""
    return open_star(spark, source).listed_staff(office)


def staff_of_selection(
    spark: SparkSession,
    source: Source = None,
    jobs: Selection = (),
    offices: Selection = ("paris", "New York", "BERLIN"),
) -> DataFrame:
    """Return the personnel rows that match a form's job and office filters.

    The defaults select all listed jobs in Paris and Berlin. ``New York`` does not match because it
    is a display name, not an office code.
    """
    return open_star(spark, source).selected_staff(jobs, offices)


def activities_of_category(
    spark: SparkSession,
    source: Source = None,
    mission_types: Selection = ("Vocational Training", "Conference"),
    equipment_type: str = "PC fixe sans ecran",
) -> DataFrame:
    """Return the union of missions of the selected types and items of one equipment type."""
    star = open_star(spark, source)
    missions_df = star.selected_missions(mission_types).select(
        "id_emission", F.col("mission_type").alias("category")
    )
    return missions_df.union(star.equipment_of_type(equipment_type))
