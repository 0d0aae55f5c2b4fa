"""Publish a copy of the star schema with rule-based data quality fixes applied.

The audits report untrimmed keys, misspelt values, duplicate keys and duplicate bookings. The copy
shows what the reports would return without these issues. The source is not modified.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.audits.dimensions import get_allowed_values, unlisted_value_audit
from carbonstar.functions.parsing import parse_kg
from carbonstar.operators.lookup import null_safe_join
from carbonstar.plans.lineage import new_scratch_path, materialize_to_parquet
from carbonstar.plans.parallel import run_concurrently
from carbonstar.sources.catalog import DERIVED_TYPED_COLUMNS
from carbonstar.sources.schemas import (
    BOOKING_KEYS,
    FACTS,
    STAR_TABLES,
    get_text_columns,
)
from carbonstar.sources.star import Source, Star, open_star
from carbonstar.sources.store import new_release

_FACT_KEYS = ["id_emission", "id_personnel", "date_id"]


def star_repair(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Publish a repaired star, and return per-table counts of rows read, written and dropped.

    Keys are trimmed, and blank keys become null. A value that differs from an allowed value only in
    case, accents, spaces or punctuation is standardized to it. Dimensions are deduplicated to the
    most complete row per key, dropping rows with a null key. Bookings are deduplicated to their
    original fact, while facts with an incomplete booking key are all kept.

    ``sources.store.get_latest_release_path(spark, out)`` is a data root that any report can read.
    """
    star = open_star(spark, source)
    suggestions = unlisted_value_audit(spark, star).filter("suggestion IS NOT NULL")
    suggestions = materialize_to_parquet(suggestions, "suggestions")
    with new_release(
        spark, out or new_scratch_path(spark, "repaired-star")
    ) as release_path:

        def repair_table(table: str) -> None:
            keys = _FACT_KEYS if table == FACTS else get_text_columns(table)[:1]
            df = _standardize_values(star, table, suggestions).withColumns(
                {key: F.nullif(F.trim(key), F.lit("")) for key in keys}
            )
            df = (
                _deduplicate_bookings(df)
                if table == FACTS
                else _deduplicate_by_completeness(df, keys)
            )
            df.write.parquet(f"{release_path}/{table}.parquet")

        run_concurrently(spark, repair_table, STAR_TABLES)
    return _summarize_row_counts(star, open_star(spark, release_path))


def _standardize_values(star: Star, table: str, suggestions: DataFrame) -> DataFrame:
    df = star.table(table)
    for column in get_allowed_values(star.scope).get(table, ()):
        replacements = suggestions.filter(F.col("column_name") == column)
        replacements = replacements.selectExpr(f"found_value AS {column}", "suggestion")
        df = null_safe_join(df, replacements, [column], "left")
        df = df.withColumn(column, F.coalesce("suggestion", column)).drop("suggestion")
    return df


def _deduplicate_by_completeness(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the row with the fewest null or unparseable values per key. Sort order breaks ties."""
    attributes = [name for name in df.columns if name not in keys]
    values = (
        (
            DERIVED_TYPED_COLUMNS[name][1](name)
            if name in DERIVED_TYPED_COLUMNS
            else F.col(name)
        )
        for name in attributes
    )
    null_count = sum(value.isNull().cast("int") for value in values)
    most_complete = F.min(F.struct(null_count.alias("gaps"), *attributes)).alias("best")
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(most_complete)
        .select(*keys, "best.*")
        .drop("gaps")
    )


def _deduplicate_bookings(facts: DataFrame) -> DataFrame:
    """Keep the earliest loaded fact per booking, breaking ties by smallest amount.

    Duplicates are rare, so they are found by counting key hashes and only their rows are shuffled
    in full. Grouping by the booking keys then resolves any hash collisions.
    """
    has_booking_key = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in BOOKING_KEYS)
    )
    hashed_facts = facts.withColumn(
        "digest", F.when(has_booking_key, F.xxhash64(*BOOKING_KEYS))
    )
    duplicate_hashes = (
        hashed_facts.filter(has_booking_key)
        .groupBy("digest")
        .count()
        .filter("count > 1")
    )
    duplicate_hashes = materialize_to_parquet(duplicate_hashes, "repeated-bookings")
    earliest = F.expr(
        "min(struct(loaded_at, kg IS NULL, kg, date_id IS NULL, date_id, kg_co2e))"
    )
    originals = (
        null_safe_join(hashed_facts, duplicate_hashes, ["digest"], "left_semi")
        .withColumn("kg", parse_kg("kg_co2e"))
        .groupBy(*BOOKING_KEYS)
        .agg(earliest.alias("first"))
        .select(*BOOKING_KEYS, "first.date_id", "first.kg_co2e", "first.loaded_at")
    )
    return (
        null_safe_join(hashed_facts, duplicate_hashes, ["digest"], "left_anti")
        .drop("digest")
        .unionByName(originals)
    )


def _summarize_row_counts(original: Star, repaired: Star) -> DataFrame:
    def count_rows(table: str) -> DataFrame:
        before = original.table(table).selectExpr("false AS is_repaired")
        return before.union(repaired.table(table).selectExpr("true")).selectExpr(
            f"'{table}' AS table_name",
            "count_if(NOT is_repaired) AS rows_read",
            "count_if(is_repaired) AS rows_written",
        )

    summary = reduce(DataFrame.union, map(count_rows, STAR_TABLES))
    return summary.withColumn("rows_dropped", F.expr("rows_read - rows_written"))
