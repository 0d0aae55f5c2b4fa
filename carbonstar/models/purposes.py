"""Predict the mission type of trips where it is missing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.dates import age_band, age_on
from carbonstar.operators.lookup import null_safe_join
from carbonstar.operators.star_join import join_dimensions_weighted, explode_by_weight
from carbonstar.plans.lineage import checkpointed, materialize_to_parquet
from carbonstar.sources.star import Source, open_star

_FEATURES = ["job", "age_band", "season", "destination"]
_OUTPUT_COLUMNS = ["id_emission", "id_personnel", "trip_day", "mission_type"]
# Additive smoothing: pseudo-counts per feature value, distributed according to the class priors.
_SMOOTHING = 4.0


def mission_type_inference(
    spark: SparkSession, source: Source = None, trained_before: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict an in-scope mission type for unlabelled trips and a holdout of later labelled trips.

    The model is naive Bayes on the traveller's job and age band, the month of the year and the
    destination. It is trained in a single aggregation over trips with an in-scope type dated before
    ``trained_before``. Unseen feature values do not affect the prediction.
    """
    star = open_star(spark, source)
    mission_types = star.scope.mission_types
    joined = join_dimensions_weighted(
        star.trips,
        ["job", "birth_date", "day", "destination", "mission_type"],
        staff=star.staff,
        days=star.days(),
        details=star.missions,
    )
    is_unlabelled = F.col("mission_type").isNull()
    trips = checkpointed(
        joined.filter(is_unlabelled | F.col("mission_type").isin(*mission_types))
        .withColumns(
            {
                "trip_day": F.col("day"),
                "age_band": age_band(age_on("day", "birth_date")).cast("string"),
                "season": F.month("day").cast("string"),
            }
        )
        .select(*_OUTPUT_COLUMNS, *_FEATURES, "weight")
    )
    is_training = ~is_unlabelled & (F.col("trip_day") < trained_before)
    counts = materialize_to_parquet(
        _count_types_by_feature(trips.filter(is_training), mission_types), "type-counts"
    )
    return explode_by_weight(
        _classify_trips(trips.filter(~is_training), counts, mission_types)
    )


def _count_types_by_feature(
    training_df: DataFrame, mission_types: Sequence[str]
) -> DataFrame:
    """Return an array of trip counts by mission type for each feature and value."""
    type_counts = (
        F.sum(F.when(F.col("mission_type") == name, F.col("weight")).otherwise(0))
        for name in mission_types
    )
    return (
        training_df.unpivot(["mission_type", "weight"], _FEATURES, "feature", "value")
        .groupBy("feature", "value")
        .agg(F.array(*type_counts).alias("trips"))
    )


def _classify_trips(
    trips: DataFrame, counts: DataFrame, mission_types: Sequence[str]
) -> DataFrame:
    for feature in _FEATURES:
        feature_counts = counts.filter(F.col("feature") == feature)
        feature_counts = feature_counts.selectExpr(
            f"value AS {feature}", f"trips AS {feature}_trips"
        )
        trips = null_safe_join(trips, feature_counts, [feature], "left")

    def build_score_sql(index: int, prior: float) -> str:
        log_likelihood_terms = (
            f"ln(coalesce({feature}_trips[{index}], 0) / {prior}D + {_SMOOTHING}D)"
            for feature in _FEATURES
        )
        return f"ln({prior}D) + {' + '.join(log_likelihood_terms)}"

    scores = (
        F.struct(
            F.expr(build_score_sql(index, prior)).alias("score"),
            F.lit(name).alias("type"),
        )
        for index, (name, prior) in enumerate(
            zip(mission_types, _compute_priors(counts, len(mission_types)))
        )
    )
    prediction = F.array_max(F.array(*scores))["type"]
    return trips.select(*_OUTPUT_COLUMNS, prediction.alias("predicted_type"), "weight")


def _compute_priors(counts: DataFrame, num_types: int) -> list[float]:
    """Return smoothed, non-zero class priors. Any single feature counts every trip exactly once."""
    totals = (
        counts.filter(F.col("feature") == _FEATURES[0])
        .selectExpr(
            *(f"coalesce(sum(trips[{index}]), 0) + 1" for index in range(num_types))
        )
        .first()
    )
    return [total / sum(totals) for total in totals]
