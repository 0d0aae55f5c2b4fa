"""Emissions and distinct employees for every combination of office, job, kind and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.measures import kg_to_tonnes_or_zero
from carbonstar.operators.star_join import aggregate_facts
from carbonstar.plans.lineage import new_scratch_path
from carbonstar.plans.sizing import repartition_by_keys, estimate_num_partitions
from carbonstar.sources.star import Source, open_star
from carbonstar.sources.store import Table


def emission_cube(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Write and return the cube with all its subtotals.

    ``rolled_up`` is a bitmask that distinguishes a rolled-up dimension from a stored null: 8 for
    office, 4 for job, 2 for kind and 1 for month.

    A plain cube with a distinct count would shuffle sixteen copies of its input. Office and job
    depend only on the employee, so facts and personnel rows are cubed separately, at four copies
    each. Their join has one row per employee and cell, so a plain count is exact. Both sides are
    partitioned by employee, with the partition count estimated from the facts, and are cubed and
    joined within those partitions.
    """
    star = open_star(spark, source)
    monthly = aggregate_facts(
        star.facts, ["id_personnel", "kind", "month"], days=star.calendar
    )
    num_partitions = estimate_num_partitions(star.facts)
    activity = _cube_per_employee(
        monthly, "kind", "month", "activity_level", num_partitions
    ).agg(
        F.sum("facts").alias("facts"),
        F.sum("kg").alias("kg"),
    )
    assignments = _cube_per_employee(
        star.staff, "office", "job", "assignment_level", num_partitions
    ).agg(
        F.count("*").alias("copies"),
    )
    cube = (
        activity.join(assignments, "id_personnel")
        .withColumn("rolled_up", F.expr("4 * assignment_level + activity_level"))
        .groupBy("rolled_up", "office", "job", "kind", "month")
        .agg(
            F.expr("sum(facts * copies) AS facts"),
            F.count("*").alias("employees"),
            kg_to_tonnes_or_zero(F.expr("sum(kg * copies)")).alias("total_t"),
        )
    )
    return Table(spark, out or new_scratch_path(spark, "cube")).replace(cube).read()


def _cube_per_employee(
    df: DataFrame,
    first_col: str,
    second_col: str,
    level_col: str,
    num_partitions: int | None,
) -> GroupedData:
    """Group each employee's rows by all four grouping sets of two columns.

    ``level_col`` is a bitmask of the rolled-up columns: 2 for ``first_col``, 1 for ``second_col``.
    Spark's built-in grouping sets lose the input partitioning and would shuffle the expanded rows.
    """
    return (
        repartition_by_keys(df, ["id_personnel"], num_partitions)
        .withColumn(level_col, F.explode(F.lit([0, 1, 2, 3])))
        .withColumn(first_col, F.when(F.col(level_col).isin(0, 1), F.col(first_col)))
        .withColumn(second_col, F.when(F.col(level_col).isin(0, 2), F.col(second_col)))
        .groupBy("id_personnel", level_col, first_col, second_col)
    )
