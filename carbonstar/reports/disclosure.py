"""Publish detailed travel statistics with small groups generalized or suppressed (k-anonymity)."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.measures import kg_to_tonnes_or_zero
from carbonstar.operators.lookup import null_safe_join
from carbonstar.operators.star_join import aggregate_facts
from carbonstar.plans.lineage import new_scratch_path, scratch, materialize_to_parquet
from carbonstar.sources.star import Source, open_star
from carbonstar.sources.store import Table

# Quasi-identifiers used to group trips, suppressed from last to first.
ATTRIBUTES = ["month", "office", "destination", "job"]


def public_travel_release(
    spark: SparkSession,
    source: Source = None,
    out: str | None = None,
    min_travellers: int = 5,
) -> DataFrame:
    """Write and return trip counts and tonnes for groups of at least ``min_travellers`` people.

    Trips are grouped by month, office, destination and job. Trips in groups below the threshold are
    repeatedly regrouped with one attribute fewer; ``hidden`` counts the suppressed attributes.
    Trips left over after the last level are withheld. The output contains no employee or trip IDs.
    """
    star = open_star(spark, source)
    group_cols = [*ATTRIBUTES, "id_personnel"]
    trips = aggregate_facts(
        star.trips,
        group_cols,
        staff=star.staff,
        days=star.calendar,
        details=star.missions,
    )
    sum_exprs = [F.sum("facts").alias("facts"), F.sum("kg").alias("kg")]
    with scratch():
        # The grain is always one row per group and person, so a row count is a traveller count.
        traveller_totals, level_dfs = trips.select(*group_cols, "facts", "kg"), []
        for num_suppressed in range(len(ATTRIBUTES) + 1):
            disclosed_cols = ATTRIBUTES[: len(ATTRIBUTES) - num_suppressed]
            traveller_totals = materialize_to_parquet(traveller_totals, "travellers")
            groups = traveller_totals.groupBy(*disclosed_cols).agg(
                F.count("*").alias("travellers"), *sum_exprs
            )
            publishable = materialize_to_parquet(
                groups.filter(F.col("travellers") >= max(min_travellers, 1)), "groups"
            )
            level_dfs.append(publishable.withColumn("hidden", F.lit(num_suppressed)))
            if disclosed_cols:
                remaining = null_safe_join(
                    traveller_totals,
                    publishable.select(*disclosed_cols),
                    disclosed_cols,
                    "left_anti",
                )
                traveller_totals = remaining.groupBy(
                    *disclosed_cols[:-1], "id_personnel"
                ).agg(*sum_exprs)

        release = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), level_dfs
        ).select(
            "hidden",
            *ATTRIBUTES,
            "travellers",
            F.col("facts").alias("trips"),
            kg_to_tonnes_or_zero("kg").alias("total_t"),
        )
        return (
            Table(spark, out or new_scratch_path(spark, "travel-release"))
            .replace(release)
            .read()
        )
