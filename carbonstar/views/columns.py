"""Views of column parsing and conversion, with input and output values side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import CHOICE_LABELS, KIND_BY_CHOICE, PURCHASE, TRIP
from carbonstar.functions import measures
from carbonstar.functions.dates import age_on, month_bounds, month_label
from carbonstar.functions.labels import map_value, office_label
from carbonstar.functions.parsing import parse_kg
from carbonstar.functions.selections import uppercase_elements
from carbonstar.operators.star_join import join_dimensions_weighted, aggregate_facts
from carbonstar.reports.forms import compute_age_totals
from carbonstar.sources.schemas import FACTS, REQUESTS
from carbonstar.sources.star import Source, open_star


def amount_readings(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return each distinct raw amount with its fact count and parsed value in kg."""
    facts_df = open_star(spark, source).table(FACTS)
    raw_amounts_df = facts_df.groupBy("kg_co2e").agg(F.count("*").alias("facts"))
    return raw_amounts_df.withColumn("kg", parse_kg("kg_co2e").cast("double"))


def kind_weights(spark: SparkSession, source: Source = None) -> DataFrame:
    """Sum emissions per fact kind, in kilograms as stored and in tonnes as reported."""
    return aggregate_facts(open_star(spark, source).facts, ["kind"]).select(
        "kind",
        F.expr("double(kg) AS total_kg"),
        measures.kg_to_tonnes("kg").alias("total_t"),
    )


def employee_tonnes(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return total tonnes per employee in the personnel dimension, or 0 if they have no amounts."""
    star = open_star(spark, source)
    employee_ids_df = star.staff.select("id_personnel").dropna().distinct()
    totals_df = employee_ids_df.join(
        aggregate_facts(star.facts, ["id_personnel"]), "id_personnel", "left"
    )
    return totals_df.select(
        "id_personnel", measures.kg_to_tonnes_or_zero("kg").alias("total_t")
    )


def account_footprints(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return trip, purchase and total tonnes for each account with a trip or purchase."""
    trip_kg, purchase_kg = (
        measures.coalesce_zero(measures.sum_kg(f"kind = '{kind}'"))
        for kind in (TRIP, PURCHASE)
    )
    by_account = open_star(spark, source).trips_and_purchases.groupBy("id_personnel")
    return by_account.agg(
        measures.kg_to_tonnes(trip_kg).alias("mission_t"),
        measures.kg_to_tonnes(purchase_kg).alias("equipment_t"),
        measures.kg_to_tonnes(trip_kg + purchase_kg).alias("total_t"),
    )


def daily_fact_counts(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return the fact count and reporting month for each day."""
    star = open_star(spark, source)
    daily_df = aggregate_facts(star.facts, ["day"], days=star.calendar)
    return daily_df.select("day", month_label("day").alias("month"), "facts")


def trips_by_age(spark: SparkSession, source: Source = None) -> DataFrame:
    """Count trips by traveller age on the trip date, to help detect implausible birth dates."""
    star = open_star(spark, source)
    trips_df = join_dimensions_weighted(
        star.trips, ["day", "birth_date"], staff=star.staff, days=star.calendar
    )
    by_age = trips_df.groupBy(age_on("day", "birth_date").alias("age"))
    return by_age.agg(F.sum("weight").alias("trips"))


def mean_age_by_purpose(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return the mean traveller age per mission type, rounded and formatted as on the form."""
    star = open_star(spark, source)
    return (
        compute_age_totals(star, ["mission_type"], star.missions)
        .select(
            "mission_type", measures.rounded_mean("years", "ages").alias("mean_age")
        )
        .withColumn(
            "age_text", measures.format_with_unit("mean_age", measures.YEARS_UNIT)
        )
    )


def requested_offices(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return each request's offices, both as entered and uppercased to match office codes."""
    requests_df = open_star(spark, source).table(REQUESTS)
    return requests_df.select(
        "request_id", "offices", uppercase_elements(F.col("offices")).alias("codes")
    )


def requested_months(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return the month bounds of each request's start date, as used by month-based forms."""
    first_day, last_day = month_bounds("start_date")
    requests_df = open_star(spark, source).table(REQUESTS)
    return requests_df.select(
        "request_id",
        "start_date",
        first_day.alias("first_day"),
        last_day.alias("last_day"),
    )


def office_totals_as_text(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return total tonnes per office, as a number and as a formatted string."""
    star = open_star(spark, source)
    return aggregate_facts(star.facts, ["office"], staff=star.staff).select(
        "office",
        measures.kg_to_tonnes("kg").alias("total_t"),
        measures.format_tonnes("kg").alias("text"),
    )


def display_names(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return display names for the offices and kinds in the facts. Unmapped kinds get null."""
    star = open_star(spark, source)
    kind_labels = {
        kind: CHOICE_LABELS[choice] for choice, kind in KIND_BY_CHOICE.items()
    }
    return aggregate_facts(star.facts, ["office", "kind"], staff=star.staff).select(
        "office",
        office_label(F.col("office")).alias("office_label"),
        "kind",
        map_value(F.col("kind"), kind_labels).alias("kind_label"),
        "facts",
    )
