"""Point-in-time attribution of emissions to each employee's office."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.functions.measures import kg_to_tonnes_or_zero
from carbonstar.maintenance.personnel import get_latest_daily_assignments
from carbonstar.operators.star_join import join_dimensions_weighted, aggregate_facts
from carbonstar.sources.schemas import PERSONNEL_CHANGES
from carbonstar.sources.star import Source, open_star


def footprint_as_of_assignment(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return yearly tonnes by the office on file and by the actual office as of each day.

    The actual office comes from the employee's latest change on or before the day, even if it is
    null. Before the first change, the office on file applies. The as-of join unions changes with
    daily totals, so even a central booking account has at most two rows per day in its window.
    """
    star = open_star(spark, source)
    daily = aggregate_facts(star.facts, ["id_personnel", "day"], days=star.days())
    office_changes = get_latest_daily_assignments(
        star.table(PERSONNEL_CHANGES)
    ).selectExpr("id_personnel", "effective_date AS day", "struct(office) AS move")
    as_of_window = Window.partitionBy("id_personnel").orderBy("day")
    assignment_totals = (
        daily.unionByName(office_changes, allowMissingColumns=True)
        .withColumn("last_move", F.last("move", ignorenulls=True).over(as_of_window))
        .filter("move IS NULL")
        .groupBy("id_personnel", F.year("day").alias("year"), "last_move")
        .agg(F.sum("kg").alias("kg"))
    )
    attributions = join_dimensions_weighted(
        assignment_totals, ["office"], staff=star.staff
    ).selectExpr(
        "year",
        """stack(2,
            office, kg * weight, NULL,
            IF(last_move IS NULL, office, last_move.office), NULL, kg * weight
        ) AS (office, filed_kg, actual_kg)""",
    )
    return attributions.groupBy("year", "office").agg(
        kg_to_tonnes_or_zero(F.sum("filed_kg")).alias("filed_t"),
        kg_to_tonnes_or_zero(F.sum("actual_kg")).alias("actual_t"),
    )
