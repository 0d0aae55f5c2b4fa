"""Build each employee's office and job history (SCD Type 2) from the personnel change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.operators.ranking import latest
from carbonstar.plans.lineage import new_scratch_path
from carbonstar.sources.schemas import PERSONNEL_CHANGES
from carbonstar.sources.star import Source, open_star
from carbonstar.sources.store import Table


def personnel_history(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Write and return one row per period in which an employee's office and job were unchanged.

    An employee's periods have no gaps or overlaps, and the last one is open-ended, with a null
    ``valid_to``. Any existing table is overwritten.
    """
    assignments = get_latest_daily_assignments(
        open_star(spark, source).table(PERSONNEL_CHANGES)
    )
    employee_window = Window.partitionBy("id_personnel").orderBy("effective_date")
    assignment = F.struct("office", "job")
    history = (
        assignments.withColumn(
            "same", assignment.eqNullSafe(F.lag(assignment).over(employee_window))
        )
        .filter("NOT same")
        .select(
            "id_personnel",
            F.col("effective_date").alias("valid_from"),
            F.date_sub(F.lead("effective_date").over(employee_window), 1).alias(
                "valid_to"
            ),
            "office",
            "job",
        )
    )
    return (
        Table(spark, out or new_scratch_path(spark, "personnel-history"))
        .replace(history)
        .read()
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return changes with an employee id and effective date. A null office or job means unknown."""
    return changes.dropna(subset=["id_personnel", "effective_date"]).withColumnsRenamed(
        {"office_localisation": "office", "fonction_personnel": "job"}
    )


def get_latest_daily_assignments(changes: DataFrame) -> DataFrame:
    """Return the latest recorded change for each employee and effective date.

    Keeping at most one row per employee and day bounds the size of any per-employee window.
    """
    return latest(
        filter_valid_changes(changes),
        ["id_personnel", "effective_date"],
        ["recorded_at", "change_id"],
    )
