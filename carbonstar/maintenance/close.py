"""Reporting close: merge stored facts, delivered files and corrections into a validated release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.audits.validation import with_faults
from carbonstar.functions.measures import kg_to_tonnes_or_zero
from carbonstar.maintenance.corrections import get_latest_corrections
from carbonstar.maintenance.deliveries import parse_deliveries
from carbonstar.operators.lookup import flag_matched_keys, aggregate_new_keys
from carbonstar.operators.star_join import DIMENSION_JOIN_KEYS, roll_up, aggregate_facts
from carbonstar.plans.lineage import new_scratch_path, scratch, materialize_to_parquet
from carbonstar.sources.fact_store import upserts_to_facts
from carbonstar.sources.schemas import (
    BOOKING_KEYS,
    CORRECTIONS,
    DELIVERED_LINES,
    FACT_COLUMNS,
    FACTS,
    SCHEMAS,
)
from carbonstar.sources.star import Source, Star, open_star, parse_facts
from carbonstar.sources.store import get_latest_release_path, new_release

STAGES = ["opening", "delivered", "corrected", "published"]
_OPENING, _DELIVERED, _CORRECTED, _PUBLISHED = range(len(STAGES))


def reporting_close(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Publish the validated facts and return total tonnes by office and year after each stage.

    New ``delivered`` facts are appended to the ``opening`` facts. The result is ``corrected``, and
    facts that pass validation are ``published``. Facts with an unknown employee or day are totalled
    under a null office or year, so that the stages can be reconciled.

    Each close is fully recomputed from the sources, so it does not depend on earlier runs and a
    redelivered file cannot undo a correction. Use ``read_close`` to read the release.
    """
    star = open_star(spark, source)
    out = out or new_scratch_path(spark, "close")
    with scratch(), new_release(spark, out) as release_path:
        parsed = parse_deliveries(star.table(DELIVERED_LINES))
        invalid_line_text = F.expr("IF(status = 'ok', NULL, line_text)")
        lines = materialize_to_parquet(
            parsed.withColumn("line_text", invalid_line_text), "lines"
        )
        lines.filter("status != 'ok'").drop(*FACT_COLUMNS).write.parquet(
            f"{release_path}/lines"
        )
        history = _build_fact_history(
            star, lines.filter("status = 'ok'").select(*FACT_COLUMNS)
        )
        history.write.parquet(f"{release_path}/facts", partitionBy="last_stage")
        _aggregate_by_stage(
            star, _read_fact_history(spark, release_path)
        ).write.parquet(f"{release_path}/totals")
    return read_close(spark, out)["totals"]


def read_close(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the last close's ``facts``, ``quarantined_facts``, ``quarantined_lines`` and ``totals``.

    Delivered lines have no ingestion timestamp, so their facts have a null ``loaded_at``.
    """
    release_path = get_latest_release_path(spark, path)
    history = _read_fact_history(spark, release_path)
    columns = SCHEMAS[FACTS].names
    published, quarantined = (
        history.filter(f"last_stage = {n}") for n in (_PUBLISHED, _CORRECTED)
    )
    return {
        "facts": published.select(*columns),
        "quarantined_facts": quarantined.select(*columns, "faults"),
        "quarantined_lines": spark.read.parquet(f"{release_path}/lines"),
        "totals": spark.read.parquet(f"{release_path}/totals"),
    }


def _build_fact_history(star: Star, delivered: DataFrame) -> DataFrame:
    """Return one row per fact in any stage, with its first and last stage and validation errors."""
    opening = star.table(FACTS).withColumn("first_stage", F.lit(_OPENING))
    new_facts = aggregate_new_keys(delivered, opening, FACT_COLUMNS).withColumn(
        "first_stage", F.lit(_DELIVERED)
    )
    latest_corrections = materialize_to_parquet(
        get_latest_corrections(star.table(CORRECTIONS)), "winners"
    )
    upserts = upserts_to_facts(latest_corrections).withColumn(
        "first_stage", F.lit(_CORRECTED)
    )

    base_facts = opening.unionByName(new_facts, allowMissingColumns=True)
    flagged = flag_matched_keys(
        base_facts, latest_corrections, BOOKING_KEYS, "replaced", selective=True
    )
    facts = flagged.unionByName(upserts, allowMissingColumns=True)
    last_stage = F.when(F.col("replaced"), _DELIVERED).when(
        F.size("faults") > 0, _CORRECTED
    )
    validated = with_faults(star.with_table(FACTS, facts), "first_stage", "replaced")
    return validated.withColumn("last_stage", last_stage.otherwise(_PUBLISHED)).drop(
        "replaced"
    )


def _aggregate_by_stage(star: Star, history: DataFrame) -> DataFrame:
    """Join and aggregate the facts once, then explode only the totals across their stages."""
    group_cols = ["office", "year", "first_stage", "last_stage"]
    facts = parse_facts(history)
    stage_range_totals = aggregate_facts(
        facts,
        group_cols,
        staff=star.staff,
        days=star.calendar,
        optional=DIMENSION_JOIN_KEYS,
    )
    stages = F.transform(
        F.sequence("first_stage", "last_stage"), lambda n: F.get(F.lit(STAGES), n)
    )
    totals = roll_up(
        stage_range_totals.withColumn("stage", F.explode(stages)),
        ["stage", "office", "year"],
    )
    return totals.select(
        "stage", "office", "year", "facts", kg_to_tonnes_or_zero("kg").alias("total_t")
    )


def _read_fact_history(spark: SparkSession, release_path: str) -> DataFrame:
    schema = f"{SCHEMAS[FACTS].toDDL()}, faults array<string>, first_stage int, last_stage int"
    return spark.read.schema(schema).parquet(f"{release_path}/facts")
