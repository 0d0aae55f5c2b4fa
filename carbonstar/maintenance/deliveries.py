"""Ingest delivered fact files from a table of their raw lines.

Lines are parsed in their existing partitions. Only one header per file is aggregated and joined
back, so there is no limit on file length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.delimited import split_fields
from carbonstar.functions.measures import kg_to_tonnes_or_zero
from carbonstar.functions.parsing import parse_kg
from carbonstar.maintenance.corrections import open_fact_store
from carbonstar.operators.lookup import null_safe_join, aggregate_new_keys
from carbonstar.plans.lineage import (
    checkpointed,
    new_scratch_path,
    materialize_to_parquet,
)
from carbonstar.sources.csv_folders import BYTE_ORDER_MARK
from carbonstar.sources.fact_store import FactStore
from carbonstar.sources.schemas import DELIVERED_LINES, FACT_COLUMNS
from carbonstar.sources.star import Source, open_star
from carbonstar.sources.store import get_latest_release_path, new_release

_INGESTED_SCHEMA = """
    file_name string, line_no bigint, status string, line_text string, id_emission string,
    type_emission string, id_personnel string, date_id string, kg decimal(18,6), verdict string"""


def fact_file_ingest(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Parse valid lines into typed facts, quarantine the rest, and publish both tables together.

    Returns every stored data line with its status. An unparseable amount becomes null and does not
    invalidate its line. Both tables are written in one pass and can be read with ``read_ingested``.
    """
    out = out or new_scratch_path(spark, "ingest")
    parsed = parse_deliveries(open_star(spark, source).table(DELIVERED_LINES))
    classified = parsed.filter("status IS NOT NULL").withColumns(
        {
            "line_text": F.expr("IF(status = 'ok', NULL, line_text)"),
            "kg": parse_kg("kg_co2e"),
            "verdict": F.expr("IF(status = 'ok', 'facts', 'quarantine')"),
        }
    )
    with new_release(spark, out) as release_path:
        classified.drop("kg_co2e").write.parquet(release_path, partitionBy="verdict")
    facts, quarantine = read_ingested(spark, out)
    return facts.withColumn("kg", F.col("kg").cast("double")).unionByName(
        quarantine.drop("line_text"), allowMissingColumns=True
    )


def read_ingested(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the typed facts and quarantined lines from the latest ingest."""
    stored = spark.read.schema(_INGESTED_SCHEMA).parquet(
        get_latest_release_path(spark, path)
    )
    facts = stored.filter("verdict = 'facts'").drop("verdict", "line_text")
    quarantine = stored.filter("verdict = 'quarantine'")
    return facts, quarantine.select("file_name", "line_no", "status", "line_text")


def fact_delivery_append(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Append delivered facts to the stored fact table, and return a load summary per file."""
    star = open_star(spark, source)
    return append_deliveries(
        open_fact_store(spark, out, star), star.table(DELIVERED_LINES)
    )


def append_deliveries(store: FactStore, lines: DataFrame) -> DataFrame:
    """Deduplicate the delivered facts and append those never stored before, in a single commit.

    Facts are compared by exact, null-safe string equality. Facts that a correction has replaced or
    deleted are also skipped. If several files contain the same new fact, the load summary
    attributes it to the first file by name.
    """
    parsed = materialize_to_parquet(
        parse_deliveries(lines).select("file_name", "status", *FACT_COLUMNS), "lines"
    )
    valid_facts = parsed.filter("status = 'ok'").drop("status")
    stored = store.ever_held(valid_facts)
    new_facts = checkpointed(
        aggregate_new_keys(
            valid_facts, stored, FACT_COLUMNS, F.min("file_name").alias("file_name")
        )
    )
    store.add(new_facts.withColumn("loaded_at", F.current_timestamp()))

    appended = new_facts.select(
        "file_name", F.lit("appended").alias("status"), parse_kg("kg_co2e").alias("kg")
    )
    return (
        parsed.unionByName(appended, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.expr("count_if(status = 'appended') AS appended"),
            F.expr(
                "count_if(status = 'ok') - count_if(status = 'appended') AS skipped"
            ),
            F.expr("count_if(status IN ('bad_header', 'malformed')) AS rejected"),
            kg_to_tonnes_or_zero(F.sum("kg")).alias("appended_t"),
        )
    )


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Return every line with its ``status`` and, if ``ok``, the five fact columns as strings.

    The status is ``bad_header`` if the file's first line does not contain each of those columns
    exactly once, and ``malformed`` for invalid quoting or a wrong field count. It is null for
    non-data lines: headers, repeated headers and blank lines.
    """
    classified = (
        null_safe_join(
            lines,
            materialize_to_parquet(_parse_file_headers(lines), "headers"),
            ["file_name"],
        )
        .withColumn("fields", split_fields(F.col("line_text")))
        .selectExpr(
            "*",
            """CASE WHEN line_text = header OR trim(line_text) = '' THEN NULL
                    WHEN width IS NULL THEN 'bad_header'
                    WHEN size(fields) = width THEN 'ok'
                    ELSE 'malformed' END AS status""",
        )
    )
    field_exprs = (
        f"IF(status = 'ok', nullif(element_at(fields, {column}_at), ''), NULL) AS {column}"
        for column in FACT_COLUMNS
    )
    return classified.selectExpr(
        "file_name", "line_no", "status", "line_text", *field_exprs
    )


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header, column positions and, if the header is valid, field count."""
    header = F.regexp_replace("header", rf"\A{BYTE_ORDER_MARK}", "")
    is_valid_header = " AND ".join(
        f"size(names) - size(array_remove(names, '{column}')) = 1"
        for column in FACT_COLUMNS
    )
    return (
        lines.groupBy("file_name")
        .agg(F.min_by("line_text", "line_no").alias("header"))
        .withColumn("names", split_fields(F.lower(header)))
        .selectExpr(
            "file_name",
            "header",
            f"IF({is_valid_header}, size(names), NULL) AS width",
            *(
                f"int(array_position(names, '{column}')) AS {column}_at"
                for column in FACT_COLUMNS
            ),
        )
    )
