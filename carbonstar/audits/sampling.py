"""Systematic audit sampling of facts, with probability proportional to amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.functions.dates import SECONDS_PER_HOUR, time_slot
from carbonstar.operators.running import add_range_buckets, add_running_totals
from carbonstar.plans.lineage import checkpointed, materialize_to_parquet
from carbonstar.sources.star import Source, open_star

_SORT_COLUMNS = ["loaded_at", "id_emission", "kind", "id_personnel", "date_id", "kg"]


def audit_sample(
    spark: SparkSession, source: Source = None, draws: int = 200
) -> DataFrame:
    """Sample facts at fixed intervals along the running total of positive amounts, in load order.

    The sample is deterministic. A fact whose amount exceeds the sampling interval is always
    selected, possibly more than once.

    To avoid a global sort, hourly totals identify the hours that contain a draw, and only those
    hours are sorted. They are split into range buckets, as one hour can still be very large.
    """
    if draws < 1:
        raise ValueError(f"a sample needs at least one draw, got {draws}")
    population = (
        open_star(spark, source)
        .facts.filter("kg > 0")
        .select(*_SORT_COLUMNS, time_slot("loaded_at", SECONDS_PER_HOUR).alias("hour"))
    )
    hourly_totals = (
        population.groupBy("hour")
        .agg(F.sum("kg").alias("kg"))
        .withColumn("reach", F.sum("kg").over(Window.orderBy("hour")))
        .withColumn("total", F.sum("kg").over(Window.partitionBy()))
    )
    sampled_hours = _filter_sampled_intervals(hourly_totals, draws).selectExpr(
        "hour", "reach - kg AS hour_start", "total"
    )
    candidates = checkpointed(
        population.join(materialize_to_parquet(sampled_hours, "sampled-hours"), "hour")
    )

    sort_order = [F.asc_nulls_last(column) for column in _SORT_COLUMNS]
    running_totals = add_running_totals(
        add_range_buckets(candidates, sort_order),
        ["kg"],
        order=sort_order,
        block=F.col("block"),
        within=["hour"],
    )
    return _filter_sampled_intervals(
        running_totals.withColumn("reach", F.expr("hour_start + running_kg")), draws
    ).selectExpr(
        "explode(sequence(draws_before + 1, draws_after)) AS draw_no",
        "id_emission",
        "kind AS type_emission",
        "id_personnel",
        "date_id",
        "double(kg) AS kg",
    )


def _filter_sampled_intervals(intervals: DataFrame, draws: int) -> DataFrame:
    """Keep the intervals that contain a draw. Each has length ``kg`` and ends at ``reach``."""

    def build_draw_count_sql(position: str) -> str:
        """Count draws up to ``position`` in exact arithmetic; draw d is at (d - 1/2) * total / draws."""
        return f"int((({position}) * {2 * draws} + total) div (2 * total))"

    return intervals.selectExpr(
        "*",
        f"{build_draw_count_sql('reach - kg')} AS draws_before",
        f"{build_draw_count_sql('reach')} AS draws_after",
    ).filter("draws_after > draws_before")
