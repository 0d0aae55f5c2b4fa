"""Views of the aggregates and rankings used to build the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.measures import (
    safe_divide,
    kg_to_tonnes,
    kg_to_tonnes_or_zero,
)
from carbonstar.operators.ranking import rank_within_groups
from carbonstar.operators.star_join import aggregate_facts
from carbonstar.plans.lineage import checkpointed
from carbonstar.reports import forms, panels
from carbonstar.sources.star import Source, open_star


def office_headcounts(spark: SparkSession, source: Source = None) -> DataFrame:
    """Count distinct employees per listed office."""
    return panels.compute_headcounts(open_star(spark, source))


def headcounts_with_tonnes(spark: SparkSession, source: Source = None) -> DataFrame:
    """Left-join office headcounts to tonnes per kind, before null totals are replaced with 0."""
    star = open_star(spark, source)
    joined_df = panels.compute_headcounts(star).join(
        panels.compute_kind_totals(star), "office", "left"
    )
    return joined_df.select(
        "office", "employees", "kind", kg_to_tonnes("kg").alias("total_t")
    )


def grand_total(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return the overall fact count and tonnes, before any join drops or duplicates rows."""
    total_df = aggregate_facts(open_star(spark, source).facts, [])
    return total_df.select(
        F.expr("coalesce(facts, 0) AS facts"), kg_to_tonnes("kg").alias("total_t")
    )


def office_totals(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return fact counts and tonnes per office for all kinds and dates, to sanity-check a load."""
    star = open_star(spark, source)
    totals_df = aggregate_facts(star.facts, ["office"], staff=star.staff)
    return totals_df.select(
        "office", "facts", kg_to_tonnes_or_zero("kg").alias("total_t")
    )


def tonnes_by_office_and_purpose(
    spark: SparkSession, source: Source = None
) -> DataFrame:
    """Sum trip emissions in tonnes per office and mission type, including unlisted ones."""
    star = open_star(spark, source)
    group_cols = ["office", "mission_type"]
    totals_df = aggregate_facts(
        star.trips, group_cols, staff=star.staff, details=star.missions
    )
    return totals_df.select(*group_cols, kg_to_tonnes("kg").alias("total_t"))


def trips_by_destination(spark: SparkSession, source: Source = None) -> DataFrame:
    """Count trips for every destination. The dashboard shows only the top five."""
    return panels.count_trips(open_star(spark, source), ["destination"])


def mean_age_of_all_trips(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return the unrounded mean age over trips with a known age, or null if there are none."""
    star = open_star(spark, source)
    age_totals_df = forms.compute_age_totals(star, [], star.missions)
    return age_totals_df.select(safe_divide("years", "ages").alias("mean_age"))


def most_purchased_types(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return each listed office's top equipment type by purchase count."""
    return _get_most_purchased_type(
        panels.compute_purchase_totals(open_star(spark, source))
    )


def most_emitting_types(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return each listed office's top equipment type by emissions, with its total in tonnes."""
    return _get_top_emitting_type(
        panels.compute_purchase_totals(open_star(spark, source))
    )


def leading_types_side_by_side(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return each office's top equipment types by purchases and by emissions, with both metrics."""
    totals_df = panels.compute_purchase_totals(open_star(spark, source))
    totals_df = checkpointed(
        totals_df.select("office", "equipment_type", "facts", "kg")
    )
    return _get_most_purchased_type(totals_df).join(
        _get_top_emitting_type(totals_df), "office", "full"
    )


def monthly_tonnes(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return monthly fact counts and tonnes across all kinds, in chronological order."""
    star = open_star(spark, source)
    monthly_df = aggregate_facts(star.facts, ["month"], days=star.days())
    return monthly_df.select(
        "month", "facts", kg_to_tonnes("kg").alias("total_t")
    ).orderBy("month")


def heaviest_destinations(
    spark: SparkSession, source: Source = None, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` destinations ranked by emissions rather than trip count."""
    star = open_star(spark, source)
    totals_df = aggregate_facts(star.trips, ["destination"], details=star.missions)
    return forms.rank_by_tonnes(totals_df, "destination", top_n)


def all_time_travel_ranking(
    spark: SparkSession, source: Source = None, top_n: int | None = None
) -> DataFrame:
    """Rank offices by emissions from all dated trips, optionally limited to ``top_n``."""
    star = open_star(spark, source)
    totals_df = aggregate_facts(
        star.trips, ["office"], staff=star.staff, days=star.days()
    )
    return forms.rank_by_tonnes(totals_df, "office", top_n or None)


def offices_by_footprint(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return the listed offices ranked by footprint, as on the dashboard."""
    return panels.office_footprint(spark, source).select("place", "office", "total_t")


def _get_most_purchased_type(totals_df: DataFrame) -> DataFrame:
    top_df = rank_within_groups(
        totals_df, "facts", "equipment_type", within=["office"], limit=1
    )
    return top_df.selectExpr(
        "office", "equipment_type AS most_purchased", "facts AS purchases"
    )


def _get_top_emitting_type(totals_df: DataFrame) -> DataFrame:
    top_df = rank_within_groups(
        totals_df, "kg", "equipment_type", within=["office"], limit=1
    )
    return top_df.select(
        "office",
        F.col("equipment_type").alias("most_emitting"),
        kg_to_tonnes("kg").alias("total_t"),
    )
