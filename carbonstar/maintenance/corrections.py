"""Apply a feed of upserts and deletes to the fact table, or preview its impact.

The latest correction per booking is selected by issue time, with ties broken by highest id. A
delete removes all of the booking's facts. An upsert leaves exactly one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.measures import sum_where, kg_to_tonnes
from carbonstar.operators.lookup import flag_matched_keys
from carbonstar.operators.ranking import latest
from carbonstar.operators.star_join import aggregate_facts
from carbonstar.plans.lineage import new_scratch_path
from carbonstar.sources.fact_store import FactStore, upserts_to_facts
from carbonstar.sources.schemas import BOOKING_KEYS, CORRECTIONS, FACT_COLUMNS, FACTS
from carbonstar.sources.star import Source, open_star, parse_facts


def fact_corrections_merge(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Merge the corrections into the stored fact table, and return that table.

    ``correction_id`` identifies the correction that produced a fact, and is null for unchanged
    facts. A merge writes only the latest correction per booking. These are retained across feeds,
    so a late-arriving older correction cannot overwrite a newer one.
    """
    star = open_star(spark, source)
    store = open_fact_store(spark, out, star).correct(
        get_latest_corrections(star.table(CORRECTIONS))
    )
    return store.read().select(*FACT_COLUMNS, "correction_id")


def open_fact_store(spark: SparkSession, path: str | None, star: Star) -> FactStore:
    """Open the fact store at ``path``, initializing it from the star's facts if it is missing."""
    store = FactStore(spark, path or new_scratch_path(spark, "facts"))
    return store if store.exists else store.add(star.table(FACTS))


def restatement_report(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return the offices and months whose fact count or tonnes pending corrections would change.

    Before and after totals are computed in one pass by tagging each fact as kept, removed or added.
    """
    star = open_star(spark, source)
    corrections = filter_valid_corrections(star.table(CORRECTIONS))
    existing = flag_matched_keys(
        star.table(FACTS), corrections, BOOKING_KEYS, "corrected", selective=True
    ).withColumn("fate", F.expr("IF(corrected, 'removed', 'kept')"))
    added = upserts_to_facts(get_latest_corrections(corrections)).withColumn(
        "fate", F.lit("added")
    )
    facts = parse_facts(existing.unionByName(added, allowMissingColumns=True))

    in_before = F.col("fate") != "added"
    in_after = F.col("fate") != "removed"
    return (
        aggregate_facts(
            facts, ["office", "month", "fate"], staff=star.staff, days=star.days()
        )
        .groupBy("office", "month")
        .agg(
            sum_where(in_before, "facts").alias("facts_before"),
            sum_where(in_after, "facts").alias("facts_after"),
            sum_where(in_before, "kg").alias("kg_before"),
            sum_where(in_after, "kg").alias("kg_after"),
        )
        .filter("facts_before != facts_after OR kg_before != kg_after")
        .select(
            "office",
            "month",
            "facts_before",
            "facts_after",
            kg_to_tonnes("kg_before").alias("before_t"),
            kg_to_tonnes("kg_after").alias("after_t"),
            kg_to_tonnes(F.expr("kg_after - kg_before")).alias("change_t"),
        )
    )


def filter_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the upserts and deletes whose booking keys are all non-null."""
    return corrections.filter(F.col("change_kind").isin("upsert", "delete")).dropna(
        subset=BOOKING_KEYS
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    return latest(
        filter_valid_corrections(corrections),
        BOOKING_KEYS,
        ["issued_at", "correction_id"],
    )
