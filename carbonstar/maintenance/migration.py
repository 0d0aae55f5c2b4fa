"""Convert a source system's export into typed tables, with control totals for reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import PURCHASE, TRIP
from carbonstar.functions.measures import (
    sum_kg,
    sum_where,
    kg_to_tonnes_or_zero,
    coalesce_zero,
)
from carbonstar.operators.star_join import DIMENSION_JOIN_KEYS, join_dimensions_weighted
from carbonstar.plans.lineage import new_scratch_path
from carbonstar.plans.parallel import run_concurrently
from carbonstar.sources.catalog import DERIVED_TYPED_COLUMNS
from carbonstar.sources.csv_folders import CsvFormat
from carbonstar.sources.schemas import MISSIONS, STAR_TABLES
from carbonstar.sources.star import Source, Star, filter_by_kind, open_star
from carbonstar.sources.store import Table, new_release


def migrate_star(
    spark: SparkSession,
    source: Source = None,
    out: str | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Write the five tables with typed amounts and dates, and return their control totals.

    ``csv_format`` specifies the export's header names and escape character. All rows are preserved,
    and unparseable amounts or dates become null. The tables replace those of an earlier run
    atomically, and only if every row count matches its source. ``out`` can then be used as the data
    root for any report.
    """
    star = open_star(spark, source, csv_format)
    out = out or new_scratch_path(spark, "typed-star")
    tables = dict(zip(STAR_TABLES, run_concurrently(spark, star.table, STAR_TABLES)))
    with new_release(spark, out) as release_path:
        run_concurrently(
            spark,
            lambda name: _write_and_verify(tables[name], f"{release_path}/{name}"),
            STAR_TABLES,
        )
    return control_totals(spark, out)


def control_totals(spark: SparkSession, source: Source = None) -> DataFrame:
    """Compute control totals per kind, category, office and year to detect conversion errors.

    Facts without a matching dimension row are kept. ``with_birth_date`` counts the facts whose
    employee has a birth date, and ``text_chars`` sums the length of trip destinations and comments.
    """
    star = open_star(spark, source)
    group_keys = ["kind", "category", "office", "year"]
    joined = join_dimensions_weighted(
        star.facts,
        [*group_keys, "has_birth_date", "chars"],
        staff=star.staff.withColumn("has_birth_date", F.isnotnull("birth_date")),
        days=star.calendar,
        details=_join_dimensions(star),
        optional=DIMENSION_JOIN_KEYS,
    )
    return joined.groupBy(*group_keys).agg(
        F.sum("weight").alias("facts"),
        sum_where(F.col("has_birth_date"), "weight").alias("with_birth_date"),
        kg_to_tonnes_or_zero(sum_kg(weight="weight")).alias("total_t"),
        coalesce_zero(F.expr("sum(weight * chars)")).alias("text_chars"),
    )


def _write_and_verify(df: DataFrame, path: str) -> None:
    typed_columns = {
        name: DERIVED_TYPED_COLUMNS[name][1](name)
        for name in df.columns
        if name in DERIVED_TYPED_COLUMNS
    }
    input_metrics = Observation()
    converted = df.observe(input_metrics, F.count("*").alias("rows")).withColumns(
        typed_columns
    )
    stored_count = Table(df.sparkSession, path).replace(converted).read().count()
    if stored_count != input_metrics.get["rows"]:
        raise RuntimeError(
            f"read {input_metrics.get['rows']} rows but stored {stored_count} under {path}"
        )


def _join_dimensions(star: Star) -> DataFrame:
    missions = star.table(MISSIONS).selectExpr(
        f"'{TRIP}' AS kind",
        "id_mission AS id_emission",
        "type_mission AS category",
        "length(concat_ws('', ville_destination, commentaire)) AS chars",
    )
    items = filter_by_kind(star.activities, PURCHASE).drop("destination")
    return missions.unionByName(items, allowMissingColumns=True)
