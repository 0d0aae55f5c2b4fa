"""Pareto analysis and per-trip emission factors for routes (office and destination pairs)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.measures import safe_divide, kg_to_tonnes
from carbonstar.operators.lookup import null_safe_join
from carbonstar.operators.ranking import build_rank_order
from carbonstar.operators.running import bucket_by_magnitude, add_running_totals
from carbonstar.operators.star_join import aggregate_facts
from carbonstar.plans.lineage import checkpointed, materialize_to_parquet
from carbonstar.sources.star import Source, open_star

ROUTE_KEYS = ["office", "destination"]

MAX_STDDEVS = 3
# The tolerance prevents floating-point error from dropping an amount exactly on the threshold.
_MAX_SQUARED_Z_SCORE = MAX_STDDEVS**2 * (1 + 1e-12)


def route_pareto(
    spark: SparkSession, source: Source = None, core_share: float = 0.8
) -> DataFrame:
    """Rank each office's routes by tonnes; ``core`` flags those needed to reach ``core_share``."""
    share_num, share_denom = Decimal(str(core_share)).as_integer_ratio()
    star = open_star(spark, source)
    totals = aggregate_facts(
        star.trips, ROUTE_KEYS, staff=star.listed_staff(), details=star.missions
    )
    routes = totals.filter("kg > 0").selectExpr(
        *ROUTE_KEYS, "facts AS trips", "kg", "1 AS routes"
    )
    running_totals = add_running_totals(
        checkpointed(routes),
        ["routes", "kg"],
        order=build_rank_order("kg", "destination"),
        block=-bucket_by_magnitude("kg"),
        within=["office"],
    )
    return running_totals.select(
        *ROUTE_KEYS,
        "trips",
        kg_to_tonnes("kg").alias("total_t"),
        F.expr("int(running_routes) AS place"),
        safe_divide("running_kg", "overall_kg").alias("cumulative_share"),
        F.expr(f"(running_kg - kg) * {share_denom} < overall_kg * {share_num} AS core"),
    )


def robust_route_factors(
    spark: SparkSession,
    source: Source = None,
    min_trips: int = 10,
    max_passes: int = 10,
) -> DataFrame:
    """Return the mean kg per trip for each route after iterative sigma clipping.

    Each pass removes amounts more than three standard deviations from the mean of those remaining.
    Trips are first aggregated to a count per amount. These counts stay distributed across the
    cluster, and each pass only narrows the range of amounts retained for each route.
    """
    star = open_star(spark, source)
    counts = aggregate_facts(
        star.trips.withColumn("amount", F.col("kg").cast("double")),
        [*ROUTE_KEYS, "amount"],
        staff=star.listed_staff(),
        details=star.missions.filter("destination IS NOT NULL"),
    )
    amounts = checkpointed(counts.select(*ROUTE_KEYS, "amount", "facts")).filter(
        "amount > 0"
    )
    route_stats = materialize_to_parquet(
        amounts.groupBy(*ROUTE_KEYS)
        .agg(*_summary_aggregates())
        .selectExpr("*", "kept AS trips", "0 AS rounds")
        .filter(F.col("trips") >= min_trips),
        "routes",
    )
    trimmed = _trim_outliers(amounts, route_stats, max_passes)
    return trimmed.select(*ROUTE_KEYS, "trips", "kept", "mean_kg", "rounds")


def _trim_outliers(
    amounts: DataFrame, route_stats: DataFrame, max_passes: int
) -> DataFrame:
    """Trim outliers iteratively, with two aggregations per pass over the unconverged routes."""

    def get_amounts_in_range(bounds: DataFrame) -> DataFrame:
        in_range = null_safe_join(amounts, bounds, ROUTE_KEYS).filter(
            "amount BETWEEN low AND high"
        )
        return in_range.withColumn("square", F.expr("pow(amount - mean_kg, 2)"))

    for iteration in range(max_passes):
        unconverged = route_stats.filter(F.col("rounds") == iteration)
        if unconverged.isEmpty():
            break
        sum_of_squares = F.expr("sum(facts * square) AS squares")
        deviation_stats = materialize_to_parquet(
            get_amounts_in_range(unconverged)
            .groupBy(*route_stats.columns)
            .agg(sum_of_squares),
            "spreads",
        )
        trimmed = (
            get_amounts_in_range(deviation_stats)
            .filter(f"square * (kept - 1) <= {_MAX_SQUARED_Z_SCORE}D * squares")
            .groupBy(*ROUTE_KEYS, "trips")
            .agg(
                *_summary_aggregates(),
                F.expr(f"{iteration} + int(sum(facts) < max(kept)) AS rounds"),
            )
        )
        route_stats = materialize_to_parquet(
            route_stats.filter(F.col("rounds") < iteration).unionByName(trimmed),
            "routes",
        )
    return route_stats


def _summary_aggregates() -> list[Column]:
    return [
        F.expr("sum(facts) AS kept"),
        F.expr("sum(facts * amount) / sum(facts) AS mean_kg"),
        F.expr("min(amount) AS low"),
        F.expr("max(amount) AS high"),
    ]
