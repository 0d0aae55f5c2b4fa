"""Compute an anomaly score for every fact to prioritize audit review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import TRIP
from carbonstar.functions.dates import utc_day
from carbonstar.operators.lookup import null_safe_join
from carbonstar.plans.lineage import checkpointed, materialize_to_parquet
from carbonstar.plans.sizing import prevent_broadcast
from carbonstar.sources.star import Source, Star, open_star

# For each aspect: the peer group keys, and the features compared within that group.
ASPECTS = {
    "amount": (["kind"], ["sign(kg)", "doublings_from_typical"]),
    "traveller": (["kind"], ["on_file", "office", "job"]),
    "destination": (["kind", "office"], ["destination"]),
    "day": (["kind"], ["weekday(day)"]),
    "delay": (
        ["kind", "isnull(day)"],
        ["sign(delay_days) * ceil(log2(1 + abs(delay_days)))"],
    ),
}

_FACT_COLUMNS = ["id_emission", "kind", "id_personnel", "date_id", "loaded_at", "kg"]
_CONTEXT_COLUMNS = ["typical_kg", "office", "destination", "day", "delay_days"]


def fact_anomaly_scores(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return one row per fact with its total ``score``, per-aspect scores and ``main_reason``.

    A value's surprisal is the negative log of its relative frequency in the fact's peer group. An
    aspect's score is the number of standard deviations by which that exceeds the group mean, so a
    rare city scores low where rare cities are normal. Aspect scores are summed, so several moderate
    anomalies can outrank a single extreme one. Nulls are scored by frequency like any other value.
    """
    facts = _with_typical_amount(
        checkpointed(_join_dimensions(open_star(spark, source)))
    )
    for aspect, (peer_keys, features) in ASPECTS.items():
        facts = facts.selectExpr(
            "*",
            f"{_hash_expr(peer_keys)} AS {aspect}_peers",
            f"{_hash_expr(peer_keys + features)} AS {aspect}_cell",
        )
    scores = materialize_to_parquet(_compute_aspect_scores(facts), "anomaly-parts")
    for aspect in ASPECTS:
        aspect_scores = scores.filter(F.col("aspect") == aspect).selectExpr(
            f"cell AS {aspect}_cell", f"part AS {aspect}_part"
        )
        facts = facts.join(aspect_scores, f"{aspect}_cell", "left")

    score_columns = [f"{aspect}_part" for aspect in ASPECTS]
    score_structs = ", ".join(
        f"struct({aspect}_part AS part, '{aspect}' AS aspect)" for aspect in ASPECTS
    )
    return facts.fillna(0.0, subset=score_columns).selectExpr(
        *_FACT_COLUMNS,
        *_CONTEXT_COLUMNS,
        f"{' + '.join(score_columns)} AS score",
        f"IF(score > 0, greatest({score_structs}).aspect, NULL) AS main_reason",
        *score_columns,
    )


def _join_dimensions(star: Star) -> DataFrame:
    """Enrich facts with their dimension attributes, keeping one row per fact."""
    facts = star.facts.withColumn("kg", F.col("kg").cast("double"))
    facts = _join_deduplicated(facts, star.days(), ["date_id"], ["day"])
    staff = star.staff.withColumn("on_file", F.lit(True))
    facts = _join_deduplicated(
        facts, staff, ["id_personnel"], ["office", "job", "on_file"]
    )
    activities = prevent_broadcast(star.activities)
    facts = _join_deduplicated(
        facts, activities, ["id_emission", "kind"], ["category", "destination"]
    )
    return facts.withColumn("delay_days", F.datediff(utc_day("loaded_at"), "day"))


def _with_typical_amount(facts: DataFrame) -> DataFrame:
    """Compare each amount with the median for its route or equipment type.

    Amounts are bucketed into sixteen bins per log2 unit to bound the median's aggregation state.
    """
    route_hash = _hash_expr(["office", "destination"])
    item_hash = _hash_expr(["kind", "category"])
    facts = facts.selectExpr(
        "*", f"IF(kind = '{TRIP}', {route_hash}, {item_hash}) AS product"
    )
    medians = facts.groupBy("product").agg(
        F.expr("pow(2, median(int(rint(16 * log2(kg)))) / 16) AS typical_kg")
    )
    return facts.join(
        materialize_to_parquet(medians, "typical-amounts"), "product"
    ).selectExpr("*", "int(log2(abs(kg) / typical_kg)) AS doublings_from_typical")


def _compute_aspect_scores(facts: DataFrame) -> DataFrame:
    """Return ``aspect, cell, part`` for cells whose surprisal exceeds their peer group's mean."""
    stack_args = ", ".join(
        f"'{aspect}', {aspect}_peers, {aspect}_cell" for aspect in ASPECTS
    )
    cell_counts = (
        facts.selectExpr(
            f"stack({len(ASPECTS)}, {stack_args}) AS (aspect, peers, cell)"
        )
        .groupBy("aspect", "peers", "cell")
        .agg(F.count("*").alias("n"))
    )
    peer_stats = cell_counts.groupBy("aspect", "peers").agg(
        F.expr("sum(n * log2(n)) / sum(n) AS mean"),
        F.expr("sum(n * pow(log2(n), 2)) / sum(n) AS mean_square"),
    )
    # Floor the standard deviation at 1, so low-variance peer groups are scored in unscaled bits.
    stddev_expr = "sqrt(greatest(1, mean_square - mean * mean))"
    return (
        null_safe_join(cell_counts, peer_stats, ["aspect", "peers"])
        .selectExpr(
            "aspect", "cell", f"bround((mean - log2(n)) / {stddev_expr}, 4) AS part"
        )
        .filter("part > 0")
    )


def _join_deduplicated(
    facts: DataFrame, dimension: DataFrame, keys: list[str], attributes: list[str]
) -> DataFrame:
    """Left join attributes without fan-out, using the first dimension row per key in sort order."""
    first_row = F.min(F.struct(*attributes)).alias("first")
    deduplicated = dimension.dropna(subset=keys).groupBy(*keys).agg(first_row)
    return null_safe_join(facts, deduplicated.select(*keys, "first.*"), keys, "left")


def _hash_expr(exprs: list[str]) -> str:
    """Build a SQL hash expression, including null indicators because ``xxhash64`` skips nulls."""
    return f"xxhash64({', '.join(f'{expr}, isnull({expr})' for expr in exprs)})"
