"""Export the office rankings as Parquet and CSV reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import CHOICE_LABELS, Period
from carbonstar.functions.labels import kind_choices, map_value, office_label
from carbonstar.functions.measures import kg_to_tonnes, format_tonnes
from carbonstar.operators.ranking import rank_within_groups
from carbonstar.operators.star_join import roll_up, aggregate_facts
from carbonstar.plans.lineage import new_scratch_path
from carbonstar.sources.csv_folders import write_csv
from carbonstar.sources.star import Source, Star, open_star
from carbonstar.sources.store import new_release


def report_export(
    spark: SparkSession,
    source: Source = None,
    out: str | None = None,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Export the overall, trip and purchase rankings and return the stored result."""
    rankings = build_labelled_rankings(open_star(spark, source), Period(start, end))
    return export_report(
        rankings, out or new_scratch_path(spark, "export"), ["kind_label", "place"]
    )


def build_labelled_rankings(star: Star, period: Period) -> DataFrame:
    """Build the three office rankings in one fact scan, with labels and formatted totals."""
    totals = aggregate_facts(
        star.facts, ["office", "kind"], staff=star.staff, days=star.days(period)
    )
    totals_by_choice = roll_up(
        totals.withColumn("choice", F.explode(kind_choices(F.col("kind")))),
        ["choice", "office"],
    )
    return rank_within_groups(
        totals_by_choice, "kg", "office", within=["choice"]
    ).select(
        map_value(F.col("choice"), CHOICE_LABELS).alias("kind_label"),
        "place",
        office_label(F.col("office")).alias("office_label"),
        kg_to_tonnes("kg").alias("total_t"),
        format_tonnes("kg").alias("total_text"),
    )


def export_report(report: DataFrame, path: str, sort_cols: list[str]) -> DataFrame:
    """Publish a report as ``parquet`` and sorted ``csv``, replacing any previous export.

    The report is computed once, and both formats are published atomically.
    ``sources.store.get_latest_release_path`` returns the folder that contains them.
    """
    spark = report.sparkSession
    with new_release(spark, path) as release_dir:
        report.write.parquet(f"{release_dir}/parquet")
        stored_report = spark.read.schema(report.schema).parquet(
            f"{release_dir}/parquet"
        )
        write_csv(stored_report.orderBy(*sort_cols), f"{release_dir}/csv")
    return stored_report
