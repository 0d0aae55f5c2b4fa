"""Link the vectors near a cluster's centroid without pairwise comparisons.

Angular distance satisfies the triangle inequality, so all vectors within half the maximum allowed
angle of a centroid match each other. Verifying this takes one exact cosine similarity per vector.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonstar.llm.expressions import let
from carbonstar.operators.lookup import null_safe_join
from carbonstar.plans.lineage import materialize_to_parquet

# Well above cosine rounding error. Vectors this close to the threshold are excluded from the core.
_MARGIN = 1e-9
# Fixed-point scale for summing components, so the centroid does not depend on summation order.
_RESOLUTION = 1 << 20


def find_cluster_cores(
    members_df: DataFrame, cluster_keys: Sequence[str], min_cosine: float
) -> DataFrame:
    """Return ``node, core, links`` for members close enough to their centroid to all match.

    ``members_df`` has one row per ``node``, with its finite, non-zero ``embedding`` and the number
    of ``copies`` it represents. ``cluster_keys`` must group vectors of equal dimension. A core is
    identified by its smallest node, and ``links`` is the total ``copies`` of its other nodes.
    """
    unit_vector = _l2_normalize(F.col("embedding")).alias("unit")
    normalized_df = materialize_to_parquet(
        members_df.select(*cluster_keys, "node", "copies", unit_vector), "crowds"
    )
    in_core = (
        _dot(F.col("unit"), F.col("centre"))
        >= math.sqrt((1 + min_cosine) / 2) + _MARGIN
    )
    cores_df = null_safe_join(
        normalized_df,
        materialize_to_parquet(
            _compute_centroids(normalized_df, cluster_keys), "centres"
        ),
        cluster_keys,
    ).filter(in_core)
    cores_df = materialize_to_parquet(cores_df.drop("unit", "centre"), "cores")
    totals_df = cores_df.groupBy(*cluster_keys).agg(
        F.min("node").alias("core"), F.sum("copies").alias("total")
    )
    return null_safe_join(cores_df, totals_df, cluster_keys).selectExpr(
        "node", "core", "total - copies AS links"
    )


def _compute_centroids(
    normalized_df: DataFrame, cluster_keys: Sequence[str]
) -> DataFrame:
    """Return each cluster's normalized centroid, dropping clusters whose vectors sum to zero."""
    sums_df = (
        normalized_df.select(
            *cluster_keys, F.posexplode("unit").alias("place", "value")
        )
        .groupBy(*cluster_keys, "place")
        .agg(F.sum((F.col("value") * _RESOLUTION).cast("bigint")).alias("value"))
        .groupBy(*cluster_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
                "centre"
            )
        )
    )
    nonzero_df = sums_df.filter(F.exists("centre", lambda value: value != 0))
    return nonzero_df.withColumn("centre", _l2_normalize(F.col("centre")))


def _l2_normalize(vector: Column) -> Column:
    """Normalize to unit length, rescaling first to avoid overflow and underflow when squaring."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda scale: F.transform(values, lambda value: value / scale)
        )

    doubles = vector.cast("array<double>")
    scaled = divide(doubles, F.greatest(F.array_max(doubles), -F.array_min(doubles)))
    return let(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
