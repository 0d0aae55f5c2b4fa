"""The four panels of the office dashboard.

Each takes ``ALL_OFFICES`` or one exact office code. An unlisted code returns no rows. The panels
intentionally cover different facts, because each joins only the dimensions it displays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.domain import ALL_OFFICES, PURCHASE, TRIP
from carbonstar.functions.labels import office_choices
from carbonstar.functions.measures import (
    safe_divide,
    sum_where,
    kg_to_tonnes,
    coalesce_zero,
)
from carbonstar.operators.ranking import get_top_label, rank_within_groups
from carbonstar.operators.star_join import aggregate_facts
from carbonstar.sources.star import Source, Star, open_star

TOP_DESTINATIONS = 5


def office_footprint(
    spark: SparkSession, source: Source = None, office: str = ALL_OFFICES
) -> DataFrame:
    """Return headcount and trip, purchase and total tonnes per office, highest emissions first.

    Every staffed office has a row. Facts with an unknown date, trip or item are still included.
    """
    star = open_star(spark, source)
    return compute_footprints(
        compute_headcounts(star, office), compute_kind_totals(star, office)
    ).orderBy("place")


def equipment_leaders(
    spark: SparkSession, source: Source = None, office: str = ALL_OFFICES
) -> DataFrame:
    """Return each office's most purchased equipment type, its count and the top-emitting type."""
    return get_top_equipment_types(
        compute_purchase_totals(open_star(spark, source), office)
    ).drop("most_emitting_t")


def equipment_stats(
    spark: SparkSession, source: Source = None, office: str = ALL_OFFICES
) -> DataFrame:
    """Return purchases, kg and share of the office's equipment footprint per office and type."""
    return compute_purchase_totals(open_star(spark, source), office).select(
        "office",
        "equipment_type",
        F.col("facts").alias("purchases"),
        F.col("kg").cast("double").alias("total_kg"),
        safe_divide("kg", "priced").alias("mean_kg"),
        safe_divide("kg", F.sum("kg").over(Window.partitionBy("office"))).alias(
            "kg_share"
        ),
    )


def monthly_missions(
    spark: SparkSession, source: Source = None, office: str = ALL_OFFICES
) -> DataFrame:
    """Count trips per month, oldest first. Unparseable dates are grouped under a null month."""
    return count_trips(open_star(spark, source), ["month"], office).orderBy("month")


def top_destinations(
    spark: SparkSession,
    source: Source = None,
    office: str = ALL_OFFICES,
    top_n: int = TOP_DESTINATIONS,
) -> DataFrame:
    """Return the destinations with the most trips. Spelling variants are not normalized."""
    trip_counts = count_trips(open_star(spark, source), ["destination"], office)
    return rank_destinations(trip_counts, limit=top_n).orderBy("place")


def compute_headcounts(star: Star, office: str = ALL_OFFICES) -> DataFrame:
    """Count distinct employees per office. An employee recorded in two offices counts in both."""
    staff_by_office = star.listed_staff(office).groupBy("office")
    return staff_by_office.agg(F.count_distinct("id_personnel").alias("employees"))


def compute_kind_totals(star: Star, office: str = ALL_OFFICES) -> DataFrame:
    """Aggregate trips and purchases to ``office, kind, kg`` in one pass over the facts."""
    group_cols = ["office", "kind"]
    return aggregate_facts(
        star.trips_and_purchases, group_cols, staff=star.listed_staff(office)
    ).select(*group_cols, "kg")


def compute_footprints(headcounts: DataFrame, kind_totals: DataFrame) -> DataFrame:
    """Combine the results of ``compute_headcounts`` and ``compute_kind_totals``; rank offices."""
    kind = F.col("kind")
    offices = (
        headcounts.unionByName(kind_totals, allowMissingColumns=True)
        .groupBy("office")
        .agg(
            coalesce_zero(F.max("employees")).alias("employees"),
            kg_to_tonnes(sum_where(kind == TRIP, "kg")).alias("mission_t"),
            kg_to_tonnes(sum_where(kind == PURCHASE, "kg")).alias("equipment_t"),
            coalesce_zero(F.sum("kg")).alias("kg"),
        )
    )
    return rank_within_groups(
        offices.withColumn("total_t", kg_to_tonnes("kg")), "kg", "office"
    ).drop("kg")


def compute_purchase_totals(star: Star, office: str = ALL_OFFICES) -> DataFrame:
    """Aggregate purchases by office and type. Unknown items and null types share the null group."""
    return aggregate_facts(
        star.purchases,
        ["office", "equipment_type"],
        staff=star.listed_staff(office),
        details=star.equipment,
        optional=["details"],
    )


def get_top_equipment_types(purchase_totals: DataFrame) -> DataFrame:
    """Return each office's most purchased and highest-emitting types in one aggregation.

    Expects the output of ``compute_purchase_totals``.
    """
    return purchase_totals.groupBy("office").agg(
        get_top_label("facts", "equipment_type").alias("most_purchased"),
        F.max("facts").alias("purchases"),
        get_top_label("kg", "equipment_type").alias("most_emitting"),
        kg_to_tonnes(F.max("kg")).alias("most_emitting_t"),
    )


def count_trips(
    star: Star, group_cols: Sequence[str], office: str = ALL_OFFICES
) -> DataFrame:
    """Count trips with a known mission, employee and date key per group, as ``missions``."""
    trip_counts = aggregate_facts(
        star.trips,
        group_cols,
        staff=star.listed_staff(office),
        days=star.calendar,
        details=star.missions,
    )
    return trip_counts.selectExpr(*group_cols, "facts AS missions")


def roll_up_by_office(trip_counts: DataFrame, label_col: str) -> DataFrame:
    """Sum ``count_trips`` output by office and ``label_col``, adding an ``ALL_OFFICES`` rollup."""
    exploded_counts = trip_counts.withColumn(
        "office", F.explode(office_choices(F.col("office")))
    )
    return exploded_counts.groupBy("office", label_col).agg(
        F.sum("missions").alias("missions")
    )


def rank_destinations(
    trip_counts: DataFrame, within: Sequence[str] = (), limit: int = TOP_DESTINATIONS
) -> DataFrame:
    ranked = rank_within_groups(
        trip_counts, "missions", "destination", within=within, limit=limit
    )
    return ranked.select(*within, "place", "destination", "missions")
