"""Estimate the office footprints from a stored sample of the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.measures import kg_to_tonnes, coalesce_zero
from carbonstar.plans.lineage import new_scratch_path
from carbonstar.sources.schemas import FACTS
from carbonstar.sources.star import Source, Star, open_star
from carbonstar.sources.store import Table


def sampled_footprint_estimate(
    spark: SparkSession, source: Source = None, out: str | None = None, one_in: int = 10
) -> DataFrame:
    """Store a sample of one fact in ``one_in``, and estimate each office's tonnes from it."""
    star = open_star(spark, source)
    sample_table = Table(spark, out or new_scratch_path(spark, "sample"))
    sample_table.replace(
        sample_by_hash(star.table(FACTS), one_in), notes={"one_in": one_in}
    )
    return estimate_footprints(sample_table, star)


def sample_by_hash(facts: DataFrame, one_in: int) -> DataFrame:
    """Sample rows by content hash, so the result is independent of row order and task retries."""
    if one_in < 1:
        raise ValueError(f"cannot sample one fact in {one_in}")
    return facts.filter(F.pmod(F.xxhash64(*facts.columns), F.lit(one_in)) == 0)


def estimate_footprints(sample_table: Table, star: Star) -> DataFrame:
    """Compute each office's Horvitz-Thompson estimate and standard error from a stored sample."""
    one_in = sample_table.notes["one_in"]
    employee_totals = (
        star.with_table(FACTS, sample_table.read())
        .trips_and_purchases.groupBy("id_personnel")
        .agg(
            F.count("*").alias("facts"),
            kg_to_tonnes(F.sum("kg")).alias("total"),
            F.sum(kg_to_tonnes("kg") ** 2).alias("squares"),
        )
    )
    staff = star.listed_staff()
    staff_row_counts = staff.groupBy("id_personnel", "office").agg(
        F.count("*").alias("copies")
    )
    variance = (
        one_in * (one_in - 1) * coalesce_zero(F.expr("sum(squares * copies * copies)"))
    )
    return (
        staff_row_counts.join(employee_totals, "id_personnel", "left")
        .groupBy("office")
        .agg(
            coalesce_zero(F.sum("facts")).alias("sampled_facts"),
            (one_in * coalesce_zero(F.expr("sum(total * copies)"))).alias("estimate_t"),
            F.sqrt(variance).alias("std_error_t"),
        )
    )
