"""Views of the joins used by the reports. A fact appears once per matching dimension row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonstar.domain import ALL_OFFICES
from carbonstar.operators.star_join import join_dimensions
from carbonstar.sources.star import Selection, Source, open_star
from carbonstar.views.slices import select_view_columns


def facts_with_listed_office(
    spark: SparkSession, source: Source = None, office: str = ALL_OFFICES
) -> DataFrame:
    """Return the facts used by the dashboard. The staff dimension is broadcast if small enough."""
    star = open_star(spark, source)
    return _build_joined_view(star.facts, ["office"], staff=star.listed_staff(office))


def facts_with_employee(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return facts that match an employee in any office, with the office and job."""
    star = open_star(spark, source)
    return _build_joined_view(star.facts, ["office", "job"], staff=star.staff)


def facts_with_day(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return facts with a known date key. ``day`` is null if the calendar date is unparseable."""
    star = open_star(spark, source)
    return _build_joined_view(star.facts, ["day"], days=star.calendar)


def trips_with_mission(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return trips that match a mission, with the mission type and destination."""
    star = open_star(spark, source)
    return _build_joined_view(
        star.trips, ["mission_type", "destination"], details=star.missions
    )


def trips_of_types(
    spark: SparkSession,
    source: Source = None,
    mission_types: Selection = ("Vocational Training",),
) -> DataFrame:
    """Return trips whose mission has one of the selected types."""
    star = open_star(spark, source)
    return _build_joined_view(
        star.trips, [], details=star.selected_missions(mission_types)
    )


def purchases_with_type(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return all purchases with their equipment type, which is null for unmatched items."""
    star = open_star(spark, source)
    return _build_joined_view(
        star.purchases, ["equipment_type"], details=star.equipment, optional=["details"]
    )


def _build_joined_view(
    facts_df: DataFrame, attributes: list[str], **dimensions: DataFrame | list[str]
) -> DataFrame:
    return select_view_columns(
        join_dimensions(facts_df, attributes, **dimensions), attributes
    )
