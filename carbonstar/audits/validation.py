"""Find facts with invalid keys or amounts that cause reports to drop or miscount them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import KINDS
from carbonstar.functions.parsing import parse_kg
from carbonstar.operators.lookup import flag_matched_keys
from carbonstar.plans.lineage import new_scratch_path
from carbonstar.plans.sizing import prevent_broadcast
from carbonstar.sources.schemas import FACT_COLUMNS, FACTS, SCHEMAS
from carbonstar.sources.star import Source, Star, open_star
from carbonstar.sources.store import get_latest_release_path, new_release


def fact_validation(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Split the facts into clean and quarantine tables, and return the quarantined rows.

    Both tables are written in one pass and can be read with ``read_validated``. They are published
    together, and only if their combined row count matches the input.
    """
    star = open_star(spark, source)
    validated = with_faults(star).withColumn(
        "verdict", F.expr("IF(size(faults) = 0, 'clean', 'quarantine')")
    )
    with new_release(spark, out or new_scratch_path(spark, "validation")) as folder:
        validated.write.parquet(folder, partitionBy="verdict")
        clean, quarantine = _read_validation_tables(spark, folder)
        input_count = star.table(FACTS).count()
        output_count = clean.count() + quarantine.count()
        if input_count != output_count:
            raise RuntimeError(
                f"validation read {input_count} facts but stored {output_count} in {folder}"
            )
    return quarantine.drop("loaded_at")


def read_validated(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the clean and quarantine tables from the latest validation run."""
    return _read_validation_tables(spark, get_latest_release_path(spark, path))


def _read_validation_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    schema = f"{SCHEMAS[FACTS].toDDL()}, faults array<string>, verdict string"
    validated = spark.read.schema(schema).parquet(folder)
    clean = validated.filter("verdict = 'clean'").drop("verdict", "faults")
    return clean, validated.filter("verdict = 'quarantine'").drop("verdict")


def with_faults(star: Star, *passthrough_columns: str) -> DataFrame:
    """Return each raw fact exactly once, with its failed validation checks in ``faults``."""
    activities = prevent_broadcast(
        star.activities.selectExpr("id_emission", "kind AS type_emission")
    )
    facts = flag_matched_keys(star.table(FACTS), star.days(), ["date_id"], "has_day")
    facts = flag_matched_keys(facts, star.staff, ["id_personnel"], "has_employee")
    facts = flag_matched_keys(
        facts, activities, ["id_emission", "type_emission"], "has_source"
    )

    is_known_kind = F.col("type_emission").isin(*KINDS).eqNullSafe(True)
    checks = {
        "bad_amount": parse_kg("kg_co2e").isNull(),
        "no_day": ~F.col("has_day"),
        "no_employee": ~F.col("has_employee"),
        "no_source": is_known_kind & ~F.col("has_source"),
        "unknown_kind": ~is_known_kind,
    }
    failures = (
        F.when(failed, F.lit([name])).otherwise(F.array())
        for name, failed in checks.items()
    )
    return facts.select(
        *FACT_COLUMNS,
        "loaded_at",
        *passthrough_columns,
        F.concat(*failures).alias("faults"),
    )
