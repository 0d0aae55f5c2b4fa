"""Canonicalize destination spellings, so that case, accents or typos do not split counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import ALL_OFFICES
from carbonstar.functions.text import normalize_text, wildcard_keys
from carbonstar.operators.components import connected_components, build_edges_by_key
from carbonstar.operators.lookup import null_safe_join
from carbonstar.operators.ranking import get_top_label, rank_within_groups
from carbonstar.plans.lineage import checkpointed, new_scratch_path
from carbonstar.reports.panels import TOP_DESTINATIONS, count_trips
from carbonstar.sources.star import Source, open_star
from carbonstar.sources.store import Table


def destination_spelling_groups(
    spark: SparkSession,
    source: Source = None,
    out: str | None = None,
    min_typo_length: int = 6,
) -> DataFrame:
    """Write and return the mapping from each spelling to the most frequent one in its group.

    Spellings are grouped if they normalize to the same letters and digits, or if their normalized
    forms have at least ``min_typo_length`` characters and are one edit apart, directly or
    transitively. Forms are matched on shared wildcard keys to avoid pairwise comparison.
    """
    mapping = _build_spelling_groups(open_star(spark, source).missions, min_typo_length)
    return (
        Table(spark, out or new_scratch_path(spark, "spellings"))
        .replace(mapping)
        .read()
    )


def merged_top_destinations(
    spark: SparkSession,
    source: Source = None,
    office: str = ALL_OFFICES,
    top_n: int = TOP_DESTINATIONS,
    mapping: str | None = None,
) -> DataFrame:
    """Return the dashboard's top destinations, grouped by canonical spelling.

    ``mapping`` is the output path of ``destination_spelling_groups``. If it is omitted, that job
    runs first.
    """
    star = open_star(spark, source)
    groups = (
        Table(spark, mapping).read()
        if mapping
        else destination_spelling_groups(spark, star)
    )
    destination_counts = (
        count_trips(star, ["destination"], office)
        .join(
            groups.selectExpr("spelling AS destination", "canonical"),
            "destination",
            "left",
        )
        .groupBy(F.col("canonical").alias("destination"))
        .agg(F.sum("missions").alias("missions"), F.count("*").alias("spellings"))
    )
    top_destinations = rank_within_groups(
        destination_counts, "missions", "destination", limit=top_n
    )
    return top_destinations.select(
        "place", "destination", "missions", "spellings"
    ).orderBy("place")


def _build_spelling_groups(missions: DataFrame, min_typo_length: int) -> DataFrame:
    spellings = checkpointed(
        missions.filter("destination IS NOT NULL")
        .groupBy(F.col("destination").alias("spelling"))
        .agg(F.count("*").alias("missions"))
        .withColumn("form", normalize_text("spelling"))
        # Use a hash as the node ID, so that a long itinerary is not copied to each wildcard key.
        .withColumn("node", F.unhex(F.sha2("form", 256)))
    )
    normalized_forms = (
        spellings.filter(F.length("form") >= min_typo_length)
        .select("node", "form")
        .distinct()
    )
    node_keys = checkpointed(
        normalized_forms.select("node", F.explode(wildcard_keys("form")).alias("key"))
    )
    components = connected_components(build_edges_by_key(node_keys, "node", "key"))

    members = checkpointed(
        null_safe_join(spellings, components, ["node"], "left").select(
            "spelling", "missions", F.coalesce("component", "node").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        get_top_label("missions", "spelling").alias("canonical"),
        F.sum("missions").alias("group_missions"),
    )
    return null_safe_join(members, groups, ["component"]).drop("component")
