"""Detect outlier amounts within peer groups, such as grams entered as kilograms."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.operators.lookup import null_safe_join
from carbonstar.operators.running import compute_exact_quantiles
from carbonstar.operators.star_join import join_dimensions_weighted, explode_by_weight
from carbonstar.plans.lineage import checkpointed, materialize_to_parquet
from carbonstar.sources.star import Source, open_star

_PEER_GROUP_KEYS = ["kind", "office", "category"]


def amount_outliers(
    spark: SparkSession, source: Source = None, min_peers: int = 20, spreads: int = 3
) -> DataFrame:
    """Find facts more than ``spreads`` interquartile ranges outside their peer group's quartiles.

    Trips are grouped by office and destination, and purchases by equipment type. The quartiles
    are exact and are computed without sorting a whole group in a single task.
    """
    star = open_star(spark, source)
    columns = [*_PEER_GROUP_KEYS, "id_emission", "id_personnel", "kg", "weight"]
    missions = star.missions.withColumnRenamed("destination", "category")
    equipment = star.equipment.withColumnRenamed("equipment_type", "category")
    trips = join_dimensions_weighted(
        star.trips, columns, staff=star.staff, details=missions
    )
    purchases = join_dimensions_weighted(star.purchases, columns, details=equipment)
    joined = trips.unionByName(purchases, allowMissingColumns=True).select(*columns)
    facts_with_amount = checkpointed(joined).filter("kg IS NOT NULL")

    quartiles = compute_exact_quantiles(
        facts_with_amount, "kg", _PEER_GROUP_KEYS, q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    iqr_bounds = quartiles.filter(F.col("members") >= min_peers).selectExpr(
        "*", f"q1 - {spreads} * (q3 - q1) AS low", f"q3 + {spreads} * (q3 - q1) AS high"
    )
    outliers = null_safe_join(
        facts_with_amount,
        materialize_to_parquet(iqr_bounds, "fences"),
        _PEER_GROUP_KEYS,
    ).filter("kg < low OR kg > high")
    return explode_by_weight(outliers).selectExpr(
        "kind",
        "id_emission",
        "id_personnel",
        "office",
        "category",
        "double(kg) AS kg",
        "double(q1) AS q1_kg",
        "double(q3) AS q3_kg",
    )
