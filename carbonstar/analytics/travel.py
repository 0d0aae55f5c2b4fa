"""Travel patterns: age bands, rolling peaks, repeated trips, group trips and co-travel groups.

Per-employee windows run on daily totals, so their size is bounded by the number of calendar days,
even for a skewed account that books a large share of all trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.functions.dates import age_band, age_on
from carbonstar.functions.measures import (
    sum_kg,
    sum_where,
    kg_to_tonnes,
    kg_to_tonnes_or_zero,
    coalesce_zero,
)
from carbonstar.operators.components import connected_components, build_edges_by_key
from carbonstar.operators.lookup import null_safe_join
from carbonstar.operators.ranking import rank_within_groups
from carbonstar.operators.star_join import join_dimensions_weighted, aggregate_facts
from carbonstar.plans.lineage import checkpointed
from carbonstar.plans.sizing import repartition_by_keys, estimate_num_partitions
from carbonstar.sources.star import Source, open_star


def traveller_age_bands(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return trips, travellers and tonnes per mission type and ten-year age band.

    The band is null if the day or birth date is missing. An employee who ages into the next band
    between trips is counted in both.
    """
    star = open_star(spark, source)
    trips = join_dimensions_weighted(
        star.trips,
        ["mission_type", "id_personnel", "day", "birth_date"],
        staff=star.staff,
        days=star.calendar,
        details=star.missions,
    )
    band = age_band(age_on("day", "birth_date")).alias("age_band")
    return trips.groupBy("mission_type", band).agg(
        F.sum("weight").alias("trips"),
        F.count_distinct("id_personnel").alias("travellers"),
        kg_to_tonnes_or_zero(sum_kg(weight="weight")).alias("total_t"),
    )


def rolling_travel_peak(
    spark: SparkSession, source: Source = None, days: int = 365
) -> DataFrame:
    """Return each traveller's highest-emission rolling window of ``days`` days.

    Windows end on a trip day. Ties are broken by the earliest end date.
    """
    star = open_star(spark, source)
    trips = star.trips.filter("id_personnel IS NOT NULL")
    daily = aggregate_facts(trips, ["id_personnel", "day"], days=star.days()).filter(
        "priced > 0"
    )

    # Spark recomputes a sliding frame for each row. Subtracting two cumulative sums takes one pass.
    employee_window = Window.partitionBy("id_personnel").orderBy(F.unix_date("day"))
    cumulative_window = employee_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = employee_window.rangeBetween(Window.unboundedPreceding, -days)
    rolling_totals = repartition_by_keys(
        daily, ["id_personnel"], estimate_num_partitions(trips)
    ).withColumns(
        {
            m: F.sum(m).over(cumulative_window)
            - coalesce_zero(F.sum(m).over(expired_window))
            for m in ("priced", "kg")
        }
    )
    return rank_within_groups(
        rolling_totals, "kg", "day", within=["id_personnel"], limit=1
    ).select(
        "id_personnel",
        F.col("day").alias("window_end"),
        F.col("priced").alias("trips"),
        kg_to_tonnes("kg").alias("peak_t"),
    )


def back_to_back_trips(
    spark: SparkSession, source: Source = None, max_gap_days: int = 7
) -> DataFrame:
    """Find sequences of trips by one employee to one city, with gaps of at most ``max_gap_days``.

    ``avoidable_t`` is the emissions after the first day, which a single stay would have saved.
    """
    star = open_star(spark, source)
    trips = star.trips
    partition_keys = ["id_personnel", "destination"]
    daily = aggregate_facts(
        trips, [*partition_keys, "day"], days=star.days(), details=star.missions
    )

    trip_window = Window.partitionBy(*partition_keys).orderBy("day")
    gap_days = F.datediff("day", F.lag("day").over(trip_window))
    return (
        repartition_by_keys(daily, partition_keys, estimate_num_partitions(trips))
        .filter("id_personnel IS NOT NULL AND destination IS NOT NULL")
        .withColumn("continues", (gap_days <= max_gap_days).eqNullSafe(True))
        .withColumn(
            "first_day",
            F.max(F.when(~F.col("continues"), F.col("day"))).over(trip_window),
        )
        .groupBy(*partition_keys, "first_day")
        .agg(
            F.max("day").alias("last_day"),
            F.count("*").alias("travel_days"),
            F.sum("facts").alias("trips"),
            kg_to_tonnes_or_zero(F.sum("kg")).alias("total_t"),
            kg_to_tonnes(sum_where(F.col("continues"), "kg")).alias("avoidable_t"),
        )
        .filter("travel_days > 1")
    )


def group_trips(
    spark: SparkSession, source: Source = None, min_travellers: int = 3
) -> DataFrame:
    """Find groups of employees from one office travelling to the same city on the same day."""
    star = open_star(spark, source)
    group_cols = ["office", "destination", "day"]
    trips = join_dimensions_weighted(
        star.trips,
        [*group_cols, "id_personnel", "mission_type"],
        staff=star.listed_staff(),
        days=star.days(),
        details=star.missions.filter("destination IS NOT NULL"),
    )
    return (
        trips.groupBy(*group_cols)
        .agg(
            F.count_distinct("id_personnel").alias("travellers"),
            F.sort_array(F.collect_set("mission_type")).alias("mission_types"),
            kg_to_tonnes_or_zero(sum_kg(weight="weight")).alias("total_t"),
        )
        .filter(F.col("travellers") >= min_travellers)
        .withColumnRenamed("day", "trip_day")
    )


def co_travel_groups(spark: SparkSession, source: Source = None) -> DataFrame:
    """Find the connected components of employees linked by shared trips.

    ``group_id`` is the group's smallest employee ID. ``group_t`` covers all trips of its members.
    """
    trips = open_star(spark, source).trips.filter("id_personnel IS NOT NULL")
    edges = build_edges_by_key(
        trips.filter("id_emission IS NOT NULL"), "id_personnel", "id_emission"
    )
    members = checkpointed(
        connected_components(edges)
        .withColumnRenamed("node", "id_personnel")
        .join(
            aggregate_facts(trips, ["id_personnel"]).select("id_personnel", "kg"),
            "id_personnel",
        )
    )
    groups = members.groupBy("component").agg(
        F.min("id_personnel").alias("group_id"),
        F.count("*").alias("group_size"),
        kg_to_tonnes_or_zero(F.sum("kg")).alias("group_t"),
    )
    return null_safe_join(members, groups, ["component"]).drop("component", "kg")
