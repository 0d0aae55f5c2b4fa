"""Data quality audits for dimensions: duplicate keys, rows without facts, and disallowed values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import KINDS, PURCHASE, TRIP, Scope
from carbonstar.functions.labels import map_value
from carbonstar.functions.measures import kg_to_tonnes_or_zero, coalesce_zero
from carbonstar.functions.text import fold, normalize_text
from carbonstar.operators.lookup import null_safe_join
from carbonstar.plans.lineage import materialize_to_parquet
from carbonstar.plans.sizing import prevent_broadcast
from carbonstar.sources.schemas import (
    CALENDAR,
    EQUIPMENT,
    FACTS,
    MISSIONS,
    PERSONNEL,
    get_text_columns,
)
from carbonstar.sources.star import Source, Star, open_star

_TABLE_BY_KIND = {TRIP: MISSIONS, PURCHASE: EQUIPMENT}


def dimension_key_audit(spark: SparkSession, source: Source = None) -> DataFrame:
    """Report duplicate dimension keys and the excess tonnes each causes through join fan-out.

    ``variants`` above 1 means the duplicates have conflicting attributes, so one must be chosen.
    """
    star = open_star(spark, source)
    join_keys = ["table_name", "key_value"]
    duplicate_keys = materialize_to_parquet(_find_duplicate_keys(star), "repeated-keys")
    foreign_keys = star.facts.withColumn(
        "details", map_value(F.col("kind"), _TABLE_BY_KIND)
    ).selectExpr(
        "kg",
        f"""stack(3, '{PERSONNEL}', id_personnel, '{CALENDAR}', date_id, details, id_emission)
            AS (table_name, key_value)""",
    )
    facts_by_key = null_safe_join(
        foreign_keys, duplicate_keys, join_keys, "left_semi"
    ).groupBy(*join_keys)
    return duplicate_keys.join(
        facts_by_key.agg(F.count("*").alias("facts"), F.sum("kg").alias("kg")),
        join_keys,
        "left",
    ).select(
        *join_keys,
        "copies",
        "variants",
        coalesce_zero("facts").alias("facts"),
        kg_to_tonnes_or_zero(F.expr("kg * (copies - 1)")).alias("excess_t"),
    )


def unbooked_activity(spark: SparkSession, source: Source = None) -> DataFrame:
    """Count known trips and items with no recorded amount, per mission type and equipment type.

    Both sides are deduplicated before the join.
    """
    star = open_star(spark, source)
    join_keys = ["id_emission", "kind"]
    activities = (
        star.activities.filter("id_emission IS NOT NULL")
        .select(*join_keys, "category")
        .distinct()
    )
    amount_counts = star.trips_and_purchases.groupBy(*join_keys).agg(
        F.count("kg").alias("amounts")
    )
    return (
        activities.join(prevent_broadcast(amount_counts), join_keys, "left")
        .groupBy(
            map_value(F.col("kind"), _TABLE_BY_KIND).alias("table_name"), "category"
        )
        .agg(
            F.expr("count(*) AS known"),
            F.expr("count_if(amounts IS NULL) AS no_fact"),
            F.expr("count_if(amounts = 0) AS no_amount"),
            F.expr("count_if(amounts > 0) / count(*) AS coverage"),
        )
    )


def unlisted_value_audit(spark: SparkSession, source: Source = None) -> DataFrame:
    """Report values outside the forms' allowed lists, with suggested corrections.

    A suggestion is an allowed value that differs only in case, accents, spaces and punctuation.
    """
    star = open_star(spark, source)
    audited_columns = [
        (table, column, allowed_values)
        for table, columns in get_allowed_values(star.scope).items()
        for column, allowed_values in columns.items()
    ]
    invalid_dfs = [
        star.table(table)
        .filter(F.col(column).isNull() | ~F.col(column).isin(*allowed_values))
        .selectExpr(f"'{column}' AS column_name", f"{column} AS found_value")
        for table, column, allowed_values in audited_columns
    ]
    suggestions = {
        f"{column}:{fold(value)}": value
        for _, column, allowed_values in audited_columns
        for value in allowed_values
    }
    lookup_key = F.concat("column_name", F.lit(":"), normalize_text("found_value"))
    return (
        reduce(DataFrame.union, invalid_dfs)
        .groupBy("column_name", "found_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("suggestion", map_value(lookup_key, suggestions))
    )


def get_allowed_values(scope: Scope) -> dict[str, dict[str, tuple[str, ...]]]:
    """Return the allowed values of each constrained raw column, keyed by table and column."""
    return {
        PERSONNEL: {
            "office_localisation": scope.offices,
            "fonction_personnel": scope.jobs,
        },
        MISSIONS: {"type_mission": scope.mission_types},
        EQUIPMENT: {"type_materiel": scope.equipment_types},
        FACTS: {"type_emission": KINDS},
    }


def _find_duplicate_keys(star: Star) -> DataFrame:
    dimension_dfs = []
    for table in (PERSONNEL, MISSIONS, EQUIPMENT, CALENDAR):
        key, *attributes = get_text_columns(table)
        dimension_dfs.append(
            star.table(table)
            .filter(F.col(key).isNotNull())
            .select(F.lit(table), key, F.array(*attributes))
            .toDF("table_name", "key_value", "attributes")
        )
    return (
        reduce(DataFrame.union, dimension_dfs)
        .groupBy("table_name", "key_value")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("attributes").alias("variants"),
        )
        .filter("copies > 1")
    )
