"""Mergeable sketches for distinct counts, quantiles and frequent pairs, to avoid shuffling rows.

Spark's sketches do not support weights. Facts that fan out on duplicate keys therefore go into one
sketch per distinct weight (there are few), and the weights are applied when combining the results.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.labels import office_choices
from carbonstar.operators.star_join import join_dimensions_weighted
from carbonstar.plans.lineage import new_scratch_path
from carbonstar.sources.star import Source, Star, open_star
from carbonstar.sources.store import Table

ALL_PERIODS = "ALL"

# A HyperLogLog sketch of 2^15 registers takes at most 32 kB, for a standard error of 0.6%.
_REGISTER_BITS = 15
# A quantile's rank error is at most 1 / _RANK_ACCURACY + 1 / _GRID_POINTS of the group size.
_RANK_ACCURACY = 2_000
_GRID_POINTS = 500
# Pre-merge frequency sketches in this many groups, so no task receives one from every partition.
_MERGE_GROUPS = 256


def approx_distinct_travellers(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Store an HLL sketch of travellers per office and month, and roll them up to every level."""
    sketch_table = Table(spark, out or new_scratch_path(spark, "traveller-sketches"))
    return merge_traveller_sketches(
        sketch_table.replace(traveller_sketches(open_star(spark, source))).read()
    )


def traveller_sketches(star: Star) -> DataFrame:
    trips = join_dimensions_weighted(
        star.trips, ["office", "month"], staff=star.listed_staff(), days=star.days()
    )
    return trips.groupBy("office", "month").agg(
        F.sum("weight").alias("trips"),
        F.hll_sketch_agg(F.xxhash64("id_personnel"), _REGISTER_BITS).alias("sketch"),
    )


def merge_traveller_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up trips and estimated travellers by office or ``ALL_OFFICES``, and month, year or ``ALL``."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit(ALL_PERIODS))
    return (
        sketches.withColumn("office", F.explode(office_choices(F.col("office"))))
        .withColumn("period", F.explode(periods))
        .groupBy("office", "period")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("travellers"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, source: Source = None) -> DataFrame:
    """Estimate p50, p90 and p99 of kg per office, kind and year, within 0.25% rank error."""
    star = open_star(spark, source)
    group_keys = ["office", "kind", "year"]
    percentiles_sql = ", ".join(
        f"{(i + 1) / _GRID_POINTS}D" for i in range(_GRID_POINTS)
    )
    quantile_grids = (
        join_dimensions_weighted(
            star.trips_and_purchases,
            group_keys,
            staff=star.listed_staff(),
            days=star.days(),
        )
        .groupBy(*group_keys, "weight")
        .agg(
            F.expr("count(kg) * weight AS facts"),
            F.expr(
                f"percentile_approx(double(kg), array({percentiles_sql}), {_RANK_ACCURACY}) AS points"
            ),
        )
    )
    # Each grid point represents an equal fraction of the facts that its grid summarises.
    return (
        quantile_grids.withColumn("kg", F.explode("points"))
        .groupBy(*group_keys)
        .agg(
            F.expr(f"sum(facts) div {_GRID_POINTS} AS facts"),
            F.expr("percentile(kg, array(0.5, 0.9, 0.99), facts) AS kg"),
        )
        .selectExpr(
            *group_keys,
            "facts",
            "kg[0] AS p50_kg",
            "kg[1] AS p90_kg",
            "kg[2] AS p99_kg",
        )
    )


def approx_frequent_journeys(
    spark: SparkSession, source: Source = None, share: float = 0.002
) -> DataFrame:
    """Find the (employee ID, destination) pairs that make up at least ``share`` of all trips.

    All such pairs are reported, and none below half that share. A frequent-items sketch tracks a
    fixed number of pairs, with a count error of at most a quarter of ``share`` of all trips.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"the share must lie between 0.0001 and 1, got {share}")
    max_items_tracked = math.ceil(12 / share)
    star = open_star(spark, source)
    trips = join_dimensions_weighted(
        star.trips.filter("id_personnel IS NOT NULL"),
        ["destination"],
        details=star.missions.filter("destination IS NOT NULL"),
    )
    # The sketch takes one string per item, so length-prefix the employee ID to split the pair later.
    journey_key_sql = (
        "concat(lpad(length(id_personnel), 10, '0'), id_personnel, destination)"
    )
    sketches = (
        trips.withColumn("merger", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("weight", "merger")
        .agg(
            F.expr(
                f"approx_top_k_accumulate({journey_key_sql}, {max_items_tracked}) AS sketch"
            ),
            F.sum("weight").alias("trips"),
        )
        .groupBy("weight")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(sum(trips)) OVER () AS all_trips"),
        )
    )
    return (
        sketches.selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))"
        )
        .groupBy("item", "all_trips")
        .agg(F.expr("sum(count * weight) AS trips"))
        .filter(F.col("trips") >= 0.75 * share * F.col("all_trips"))
        .selectExpr(
            "substr(item, 11, int(left(item, 10))) AS id_personnel",
            "substr(item, 11 + int(left(item, 10))) AS destination",
            "trips",
            "all_trips",
        )
    )
