"""Impute missing trip amounts, which reports otherwise count as zero."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.measures import (
    safe_divide,
    sum_kg,
    sum_where,
    kg_to_tonnes_or_zero,
)
from carbonstar.operators.lookup import null_safe_join
from carbonstar.operators.star_join import join_dimensions_weighted, explode_by_weight
from carbonstar.plans.lineage import checkpointed, materialize_to_parquet
from carbonstar.sources.star import Source, Star, open_star

# Grouping keys for each effect, in fitting order. The first, ``kind``, covers all trips.
_EFFECT_KEYS = (["kind"], ["destination"], ["office", "destination"], ["job"])
_FEATURES = ["kind", "office", "job", "destination"]
# An effect estimated from n trips is shrunk by a factor of n / (n + _SHRINKAGE).
_SHRINKAGE = 0.25


def trip_amount_imputation(
    spark: SparkSession,
    source: Source = None,
    trained_before: datetime = datetime(2024, 10, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Predict kg for trips without an amount, and for later trips as a holdout set.

    The model is trained on trips with an amount that were loaded before ``trained_before``. It is a
    median polish of ln(1 + kg): overall level, destination, route and job each add the median of
    the residuals from the preceding effects. Medians are robust to refunds and unit errors, and
    unseen values have no effect.
    """
    trips = _join_trip_features(open_star(spark, source))
    is_training = F.col("kg").isNotNull() & (F.col("loaded_at") < trained_before)
    return explode_by_weight(
        _predict_amounts(trips.filter(~is_training), trips.filter(is_training))
    ).selectExpr(
        "id_emission",
        "id_personnel",
        "office",
        "destination",
        "double(kg) AS kg",
        "predicted_kg",
    )


def gap_filled_travel(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return each office's booked travel tonnes and an estimate for its trips without an amount.

    Uses the ``trip_amount_imputation`` model, trained on every trip that has an amount. Medians
    underestimate the sum of skewed amounts, so each office's estimate is calibrated by the ratio of
    booked to predicted totals for its trips with an amount.
    """
    trips = _join_trip_features(open_star(spark, source))
    has_amount = F.col("kg").isNotNull()
    predicted_kg = F.expr("predicted_kg * weight")
    booked_kg = sum_kg(weight="weight")
    factor = F.coalesce(
        safe_divide(
            F.greatest(booked_kg, F.lit(0)), sum_where(has_amount, predicted_kg)
        ),
        F.lit(1),
    )
    return (
        _predict_amounts(trips, trips.filter(has_amount))
        .groupBy("office")
        .agg(
            F.sum("weight").alias("trips"),
            sum_where(~has_amount, "weight").alias("unpriced_trips"),
            kg_to_tonnes_or_zero(booked_kg).alias("booked_t"),
            kg_to_tonnes_or_zero(factor * sum_where(~has_amount, predicted_kg)).alias(
                "estimated_t"
            ),
        )
    )


def _join_trip_features(star: Star) -> DataFrame:
    trips = join_dimensions_weighted(
        star.trips, _FEATURES, staff=star.staff, details=star.missions
    )
    return checkpointed(trips.drop("date_id"))


def _predict_amounts(trips: DataFrame, training_trips: DataFrame) -> DataFrame:
    trips = trips.withColumn("level", F.lit(0.0))
    for keys, effects in zip(_EFFECT_KEYS, _fit_effects(training_trips)):
        trips = _apply_effects(trips, effects, keys, +1)
    return trips.withColumn("predicted_kg", F.expr("greatest(0D, expm1(level))")).drop(
        "level"
    )


def _fit_effects(training_trips: DataFrame) -> list[DataFrame]:
    """Fit one table per effect. Levels are rounded to 0.01 to bound median aggregation state."""
    residuals = checkpointed(
        training_trips.groupBy(
            *_FEATURES, F.expr("rint(100 * log1p(greatest(kg, 0))) / 100 AS level")
        ).agg(F.sum("weight").alias("trips"))
    )
    median_expr = "percentile(int(rint(100 * level)), 0.5, trips) / 100"
    effect = F.expr(
        f"{median_expr} * sum(trips) / (sum(trips) + {_SHRINKAGE}D) AS effect"
    )
    fitted = []
    for keys in _EFFECT_KEYS:
        fitted.append(
            materialize_to_parquet(
                residuals.groupBy(*keys).agg(effect), "amount-effects"
            )
        )
        residuals = _apply_effects(residuals, fitted[-1], keys, -1)
    return fitted


def _apply_effects(
    df: DataFrame, effects: DataFrame, keys: list[str], sign: int
) -> DataFrame:
    level = F.expr(f"level + {sign} * coalesce(effect, 0D)")
    return (
        null_safe_join(df, effects, keys, "left")
        .withColumn("level", level)
        .drop("effect")
    )
