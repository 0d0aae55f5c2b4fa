"""Forecast each office's monthly emissions from trips and from purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.analytics.trends import aggregate_listed_offices
from carbonstar.domain import KINDS
from carbonstar.functions.dates import month_label
from carbonstar.functions.measures import (
    safe_divide,
    kg_to_tonnes_or_zero,
    coalesce_zero,
)
from carbonstar.plans.lineage import materialize_to_parquet
from carbonstar.sources.star import Source, open_star

# The trend is normalized to its peak, so past values never exceed 1 however long the history is.
_TREND_EXPR = "pow(growth, (step - peak) / 12)"


def monthly_emission_forecast(
    spark: SparkSession,
    source: Source = None,
    first_month: date = date(2024, 10, 1),
    months: int = 6,
    half_life_months: float = 60,
) -> DataFrame:
    """Return forecast and actual tonnes per listed office and kind, starting at ``first_month``.

    The model is fitted on all earlier months and no later data. Month weights decay exponentially
    with a half-life of ``half_life_months``. Individual series are noisy, so estimates are pooled:
    yearly growth per office across both kinds, and seasonality per kind across all offices. The
    forecast is the product of the series' level, trend and seasonal factor.
    """
    star = open_star(spark, source)
    start = F.lit(first_month.replace(day=1))
    monthly = aggregate_listed_offices(star, ["office", "kind", "month_start"]).select(
        "office",
        "kind",
        F.months_between("month_start", start).cast("int").alias("step"),
        kg_to_tonnes_or_zero("kg").alias("actual_t"),
    )
    series = materialize_to_parquet(monthly, "series")
    offices = F.explode(F.lit(list(star.scope.offices)))
    # Zero-fill missing offices for each kind and month in which at least one office has data.
    history = (
        series.filter("step < 0")
        .select("kind", "step")
        .distinct()
        .withColumn("office", offices)
        .join(series, ["office", "kind", "step"], "left")
        .selectExpr("office", "kind", "step", "greatest(actual_t, 0D) AS t")
        .withColumn("weight", F.pow(2, F.col("step") / half_life_months))
    )
    fitted = materialize_to_parquet(
        _with_levels(history.join(_compute_yearly_growth(history), "office")), "fitted"
    )
    levels = fitted.groupBy("office", "kind", "growth", "peak").agg(
        F.max("level").alias("level")
    )
    seasonal_factors = fitted.groupBy("kind", F.expr("pmod(step, 12) AS season")).agg(
        F.expr(
            f"try_divide(sum(weight * t), sum(weight * level * {_TREND_EXPR})) AS factor"
        )
    )

    horizon = (
        spark.range(months, numPartitions=1)
        .selectExpr("int(id) AS step", "int(id % 12) AS season")
        .withColumn("kind", F.explode(F.lit(list(KINDS))))
        .withColumn("office", offices)
    )
    return (
        horizon.join(seasonal_factors, ["kind", "season"], "left")
        .join(levels, ["office", "kind"], "left")
        .join(series, ["office", "kind", "step"], "left")
        .select(
            "office",
            "kind",
            month_label(F.add_months(start, "step")).alias("month"),
            coalesce_zero("actual_t").alias("actual_t"),
            coalesce_zero(F.expr(f"level * {_TREND_EXPR} * coalesce(factor, 1)")).alias(
                "forecast_t"
            ),
        )
    )


def _compute_yearly_growth(history: DataFrame) -> DataFrame:
    """Compute year-over-year growth per office, using month pairs where both have emissions.

    Without such a pair, ``growth`` is 1. ``peak`` is the past month in which the trend is highest.
    """
    prior_year_window = (
        Window.partitionBy("office").orderBy("step").rangeBetween(-12, -12)
    )
    growth_expr = """coalesce(
        sum(weight * t) FILTER (WHERE t > 0 AND before > 0)
        / nullif(sum(weight * before) FILTER (WHERE t > 0 AND before > 0), 0), 1)"""
    peak_expr = f"IF({growth_expr} < 1, min(step), max(step))"
    return (
        history.groupBy("office", "step", "weight")
        .agg(F.sum("t").alias("t"))
        .withColumn("before", F.sum("t").over(prior_year_window))
        .groupBy("office")
        .agg(F.expr(f"{growth_expr} AS growth"), F.expr(f"{peak_expr} AS peak"))
    )


def _with_levels(history: DataFrame) -> DataFrame:
    """Add each series' ``level``: its tonnes in an average season, with the trend at its peak."""
    series_window = Window.partitionBy("office", "kind")
    observed, trend = (
        F.sum(F.expr(f"weight * {term}")).over(series_window)
        for term in ("t", _TREND_EXPR)
    )
    return history.withColumn("level", safe_divide(observed, trend))
