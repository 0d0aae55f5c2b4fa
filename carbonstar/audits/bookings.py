"""Find duplicate bookings and measure how much they inflate the reports.

A booking is one trip or item charged to one employee. Its original is the earliest-loaded fact,
with ties broken by the smallest amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.measures import (
    sum_kg,
    kg_to_tonnes,
    kg_to_tonnes_or_zero,
    coalesce_zero,
)
from carbonstar.operators.lookup import null_safe_join
from carbonstar.sources.schemas import BOOKING_KEYS
from carbonstar.sources.star import Source, open_star


def double_booking_audit(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return bookings with more than one fact, and their tonnes excluding the original."""
    duplicates = _find_duplicate_bookings(open_star(spark, source).facts)
    return duplicates.withColumn("excess_t", kg_to_tonnes_or_zero("excess_kg")).drop(
        "excess_kg"
    )


def footprint_overstatement(spark: SparkSession, source: Source = None) -> DataFrame:
    """Measure how much of each office's dashboard footprint comes from duplicate records.

    ``cleaned_t = reported_t - repeated_staff_t - double_booked_t`` counts an employee once per
    office, and a booking once.
    """
    star = open_star(spark, source)
    facts = star.trips_and_purchases
    booked_totals = facts.groupBy("id_personnel").agg(sum_kg().alias("kg"))
    excess_totals = (
        _find_duplicate_bookings(facts)
        .groupBy("id_personnel")
        .agg(F.sum("excess_kg").alias("excess"))
    )
    assignment_counts = star.listed_staff().groupBy("id_personnel", "office").count()

    reported_kg, distinct_staff_kg, excess_kg = (
        coalesce_zero(F.expr(f"sum({kg_expr})"))
        for kg_expr in ("kg * count", "kg", "excess")
    )
    return (
        assignment_counts.join(booked_totals, "id_personnel", "left")
        .join(excess_totals, "id_personnel", "left")
        .groupBy("office")
        .agg(
            kg_to_tonnes(reported_kg).alias("reported_t"),
            kg_to_tonnes(reported_kg - distinct_staff_kg).alias("repeated_staff_t"),
            kg_to_tonnes(excess_kg).alias("double_booked_t"),
            kg_to_tonnes(distinct_staff_kg - excess_kg).alias("cleaned_t"),
        )
    )


def _find_duplicate_bookings(facts: DataFrame) -> DataFrame:
    bookings = (
        facts.withColumnRenamed("kind", "type_emission")
        .dropna(subset=BOOKING_KEYS)
        .withColumn("digest", F.xxhash64(*BOOKING_KEYS))
    )
    # Duplicates are rare, so find candidates by counting key hashes, which keeps the shuffle small.
    # Grouping by the full key below removes false positives from hash collisions.
    duplicate_hashes = bookings.groupBy("digest").count().filter("count > 1")
    variants = (
        null_safe_join(bookings, duplicate_hashes, ["digest"], "left_semi")
        .groupBy(*BOOKING_KEYS, "date_id", "kg")
        .agg(
            F.count("*").alias("copies"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
    )
    original_kg = coalesce_zero(F.expr("min_by(kg, struct(first, kg IS NULL, kg))"))
    return (
        variants.groupBy(*BOOKING_KEYS)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
            (F.expr("sum(kg * copies)") - original_kg).alias("excess_kg"),
        )
        .filter("copies > 1")
    )
