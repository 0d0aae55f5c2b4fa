"""Streaming file readers for the source tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from carbonstar.functions.dates import utc_day
from carbonstar.operators.differences import diff_row_counts
from carbonstar.operators.star_join import explode_by_weight
from carbonstar.plans.lineage import scratch, materialize_to_parquet
from carbonstar.sources.csv_folders import CsvFormat, map_header_to_schema
from carbonstar.sources.files import Location, list_input_files
from carbonstar.sources.parquet_files import read_parquet_table
from carbonstar.sources.schemas import FACT_COLUMNS, FACTS, SCHEMAS, SourceError
from carbonstar.sources.star import Star

_FILES_PER_BATCH = 4
# By default Spark ignores a file that was last modified over a week before the newest one.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "100000d"}


def read_feed(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        **_NO_FILE_AGE_LIMIT_OPTIONS, maxFilesPerTrigger=files_per_batch
    ).parquet(input_dir)


def read_csv_feed(
    spark: SparkSession,
    input_dir: str,
    header: Sequence[str] = tuple(FACT_COLUMNS),
    csv_format: CsvFormat = CsvFormat(),
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream fact CSV files from ``input_dir``, using file modification time as the load time.

    A stream has one schema, so all files must match ``header`` (case-insensitively). A mismatch
    fails the stream before the batch is applied, rather than mapping columns by position.
    """
    schema, columns = map_header_to_schema(
        FACTS, tuple(map(str.lower, header)), csv_format, input_dir
    )
    reader = spark.readStream.schema(schema).options(
        **csv_format.options(),
        **_NO_FILE_AGE_LIMIT_OPTIONS,
        multiLine=bool(csv_format.multi_line),
        enforceSchema=False,
        maxFilesPerTrigger=files_per_batch,
    )
    return reader.csv(input_dir).select(*columns)


def replay_table(
    spark: SparkSession, star: Star, table: str, staging: str, num_batches: int
) -> DataFrame:
    """Stream all rows of a stored table, unchanged, in about ``num_batches`` micro-batches.

    A Parquet directory is streamed in place. Any other source, such as a single file, CSV or a
    published table, is split into files under ``staging``, which each call updates incrementally.
    Either way, a resumed stream picks up all newly added rows. Retractions are not supported, so a
    staged row that has been updated or deleted in the source raises ``SourceError``.
    """
    input_dir = star.root.parquet_path(table) if star.root else None
    if (
        not input_dir
        or not Location(spark, input_dir).is_folder()
        or Location(spark, staging).exists()
    ):
        _stage_missing_rows(
            star.reopened().table(table), table, staging, num_batches * _FILES_PER_BATCH
        )
        input_dir = staging
    num_files = len(list_input_files(read_parquet_table(spark, input_dir, table)))
    # Distribute files evenly, capping the batch size so the last batch gets at least one file.
    files_per_batch = min(
        math.ceil(num_files / num_batches), (num_files - 1) // max(1, num_batches - 1)
    )
    return read_feed(spark, table, input_dir, max(1, files_per_batch))


@scratch()
def _stage_missing_rows(
    source: DataFrame, table: str, staging: str, files: int
) -> None:
    """Append source rows missing from ``staging``, including any an interrupted run left out."""
    spark = source.sparkSession
    schema = SCHEMAS[table]
    df = source.select(*schema.names)
    rows_per_file = math.ceil(df.count() / files)
    if Location(spark, staging).exists():
        (timestamp_col,) = (
            field.name for field in schema if field.dataType == TimestampType()
        )
        staged_df = read_parquet_table(spark, staging, table)
        diff_df = materialize_to_parquet(
            diff_row_counts(df, staged_df, utc_day(timestamp_col)), "changes"
        )
        if not diff_df.filter("weight < 0").isEmpty():
            raise SourceError(
                f"table {table}: rows staged under {staging} have since been changed or removed; "
                "run the stream into a new folder"
            )
        if diff_df.isEmpty():
            return
        df = explode_by_weight(diff_df)
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(staging)
