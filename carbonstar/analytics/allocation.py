"""Allocate all emissions to offices, so that office totals sum to the company total."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.measures import (
    sum_kg,
    kg_to_tonnes,
    kg_to_tonnes_or_zero,
    coalesce_zero,
)
from carbonstar.operators.lookup import null_safe_join
from carbonstar.plans.lineage import materialize_to_parquet
from carbonstar.sources.star import Source, open_star

# Accounts used to book travel and equipment for the whole company.
CENTRAL_ACCOUNTS = ("EMP-000000077",)

_EMPLOYEE = ["id_personnel"]
_TRIP = ["id_emission"]


def shared_emission_allocation(
    spark: SparkSession,
    source: Source = None,
    central_accounts: Sequence[str] = CENTRAL_ACCOUNTS,
) -> DataFrame:
    """Return each staffed office's direct tonnes and its share of unassigned emissions.

    Staff are employees with an office, excluding ``central_accounts``. Each is counted once, in the
    office that sorts first. Their facts are ``direct``. A trip booked to any other account is
    ``traced`` if staff were on it, and is split equally among them. The remainder is ``spread``
    equally over all staff.
    """
    star = open_star(spark, source)
    assignments = star.staff.dropna(subset=["id_personnel", "office"])
    staff = materialize_to_parquet(
        assignments.filter(~F.col("id_personnel").isin(list(central_accounts)))
        .groupBy("id_personnel")
        .agg(F.min("office").alias("office")),
        "staff",
    )
    # Pre-aggregate to one row per account before the join. Unmatched accounts get a null office.
    account_totals = star.trips_and_purchases.groupBy("id_personnel").agg(
        sum_kg().alias("booked_kg")
    )
    measure_dfs = [
        staff.selectExpr("office", "1 AS employees"),
        null_safe_join(account_totals, staff, _EMPLOYEE, "left").drop("id_personnel"),
        _allocate_traced_trips(star.trips.filter("id_emission IS NOT NULL"), staff),
    ]
    measures = ["employees", "booked_kg", "traced_t", "traced_kg"]
    office_totals = materialize_to_parquet(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), measure_dfs)
        .groupBy("office")
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in measures)),
        "offices",
    )
    unallocated_kg = F.expr("sum(IF(office IS NULL, booked_kg, 0)) - sum(traced_kg)")
    tonnes_per_employee = office_totals.agg(
        F.try_divide(kg_to_tonnes(unallocated_kg), F.sum("employees"))
    ).scalar()
    return (
        office_totals.filter("office IS NOT NULL")
        .select(
            "office",
            "employees",
            kg_to_tonnes_or_zero("booked_kg").alias("direct_t"),
            "traced_t",
        )
        .withColumn("spread_t", F.col("employees") * tonnes_per_employee)
        .withColumn("total_t", F.expr("direct_t + traced_t + spread_t"))
    )


def _allocate_traced_trips(trips: DataFrame, staff: DataFrame) -> DataFrame:
    """Return each office's share of each traced trip as ``traced_t``.

    ``traced_kg`` holds the trip's exact total on one office's row only, to avoid double counting.
    """
    non_staff_trips = null_safe_join(
        trips.filter("kg IS NOT NULL"), staff, _EMPLOYEE, "left_anti"
    )
    shared_trips = materialize_to_parquet(
        non_staff_trips.groupBy("id_emission").agg(sum_kg().alias("kg")), "shared-trips"
    )
    bookings = null_safe_join(
        trips, shared_trips.select(*_TRIP), _TRIP, "left_semi"
    ).select(*_TRIP, *_EMPLOYEE)
    office_counts = materialize_to_parquet(
        null_safe_join(bookings.distinct(), staff, _EMPLOYEE)
        .groupBy("id_emission", "office")
        .agg(F.count("*").alias("travellers")),
        "seats",
    )
    trip_sizes = office_counts.groupBy("id_emission").agg(
        F.sum("travellers").alias("party"), F.min("office").alias("first_office")
    )
    return null_safe_join(
        office_counts, trip_sizes.join(shared_trips, _TRIP), _TRIP
    ).select(
        "office",
        (kg_to_tonnes("kg") * F.col("travellers") / F.col("party")).alias("traced_t"),
        F.expr("IF(office = first_office, kg, NULL) AS traced_kg"),
    )
