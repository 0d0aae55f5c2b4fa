"""Cluster employees by travel and purchasing behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import PURCHASE, TRIP
from carbonstar.functions.measures import sum_kg, kg_to_tonnes
from carbonstar.plans.lineage import checkpointed
from carbonstar.plans.parallel import run_concurrently
from carbonstar.sources.star import Source, Star, open_star

FEATURE_COLUMNS = ["trips", "purchases", "mission_t", "equipment_t"]


def employee_segments(
    spark: SparkSession, source: Source = None, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return the features and assigned segment of every employee in the staff dimension.

    Features are log-transformed and standardised so that neither their units nor central booking
    accounts dominate. The lowest-cost model of ``num_runs`` k-means runs is used. Segments are
    numbered from 1 in ascending order of activity.
    """
    employees = checkpointed(_build_employee_features(open_star(spark, source)))
    scaled_df = employees.withColumn("point", _standardize_features(employees))
    centroids = sorted(_fit_centroids(scaled_df, num_segments, num_runs), key=sum)
    return scaled_df.withColumn("distances", _squared_distances(centroids)).selectExpr(
        "id_personnel",
        *FEATURE_COLUMNS,
        "int(array_position(distances, array_min(distances))) AS segment",
    )


def _build_employee_features(star: Star) -> DataFrame:
    is_trip = f"kind = '{TRIP}'"
    is_purchase = f"kind = '{PURCHASE}'"
    totals = star.trips_and_purchases.groupBy("id_personnel").agg(
        F.expr(f"count_if({is_trip}) AS trips"),
        F.expr(f"count_if({is_purchase}) AS purchases"),
        kg_to_tonnes(sum_kg(is_trip)).alias("mission_t"),
        kg_to_tonnes(sum_kg(is_purchase)).alias("equipment_t"),
    )
    employee_ids = star.staff.select("id_personnel").dropna().distinct()
    return employee_ids.join(totals, "id_personnel", "left").selectExpr(
        "id_personnel",
        *(f"greatest({feature}, 0) AS {feature}" for feature in FEATURE_COLUMNS),
    )


def _standardize_features(employees: DataFrame) -> Column:
    """Scale ln(1 + feature) to zero mean and unit variance. Constant features become 0."""
    stats = employees.selectExpr(
        *(
            f"struct(avg(log1p({c})), stddev_pop(log1p({c})), min({c}) < max({c}))"
            for c in FEATURE_COLUMNS
        )
    ).first()
    scaled_features = (
        (F.log1p(feature) - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(FEATURE_COLUMNS, stats)
    )
    return F.array(*scaled_features)


def _fit_centroids(
    scaled_df: DataFrame, num_segments: int, num_runs: int
) -> list[list[float]]:
    points = checkpointed(scaled_df.groupBy("point").count())
    first_points = [row.point for row in points.take(num_segments + 1)]
    if len(first_points) <= num_segments:
        return first_points
    features = points.select(array_to_vector("point").alias("features"), "count")

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=1e-3
        ).fit(features)

    models = run_concurrently(scaled_df.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clusters = zip(best_model.clusterCenters(), best_model.summary.clusterSizes)
    centroids = [centroid.tolist() for centroid, size in clusters if size]
    # k-means can leave a cluster empty. Reseed it with the point farthest from its nearest centroid.
    while len(centroids) < num_segments:
        centroids.append(
            points.orderBy(F.array_min(_squared_distances(centroids)).desc())
            .first()
            .point
        )
    return centroids


def _squared_distances(centroids: list[list[float]]) -> Column:
    """Return the squared Euclidean distance from ``point`` to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - {value}D, 2)" for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return F.array(*map(F.expr, distance_exprs)).cast("array<double>")
