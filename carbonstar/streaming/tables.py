"""Streaming jobs that maintain large keyed tables incrementally, writing only changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.parsing import parse_kg
from carbonstar.maintenance.personnel import filter_valid_changes
from carbonstar.operators.lookup import aggregate_new_keys
from carbonstar.operators.ranking import latest
from carbonstar.sources.schemas import FACT_COLUMNS, PERSONNEL_CHANGES
from carbonstar.sources.shards import ShardedTable
from carbonstar.sources.star import Source
from carbonstar.streaming.job import StreamJob, build_batch_metadata, lacks
from carbonstar.streaming.keyed import KeyedTable


class FactIngest(StreamJob):
    """Ingests and deduplicates facts, regardless of how often or how late they are redelivered.

    Rows are duplicates if their five string columns are equal. Duplicates therefore share a date
    key, so each batch is compared only with the stored facts for the dates that it contains.
    """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._facts()
        if lacks(table, batch_id):
            incoming_df = batch_df.select(*FACT_COLUMNS)
            existing_df = (
                table.read(table.touched_by(incoming_df))
                if table.exists
                else incoming_df.limit(0)
            )
            new_df = aggregate_new_keys(incoming_df, existing_df, FACT_COLUMNS)
            table.append(
                new_df.withColumn("kg", parse_kg("kg_co2e")),
                build_batch_metadata(batch_id),
            )

    def stored_result(self) -> DataFrame:
        return self._facts().read().withColumn("kg", F.col("kg").cast("double"))

    def _facts(self) -> ShardedTable:
        return ShardedTable(self.spark, f"{self.path}/facts", key="date_id")


class PersonnelUpsert(StreamJob):
    """Upserts each employee's latest office and job, seeded from the personnel dimension.

    Each row stores the ordering columns of its change, so stale or duplicate changes have no
    effect. After the first batch, only the employees present in a batch are written.
    """

    feeds = (PERSONNEL_CHANGES,)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        employees = self._employees()
        if lacks(employees.table, batch_id):
            changes_df = filter_valid_changes(batch_df)
            if not employees.table.exists:
                changes_df = changes_df.unionByName(
                    self._on_file(), allowMissingColumns=True
                )
            employees.upsert(
                latest(changes_df, employees.keys, employees.order),
                build_batch_metadata(batch_id),
            )

    def stored_result(self) -> DataFrame:
        employees_df = self._employees().read()
        return employees_df.select(
            "id_personnel", "office", "job", "effective_date", "change_id"
        )

    def _employees(self) -> KeyedTable:
        order_cols = ["effective_date", "recorded_at", "change_id"]
        return KeyedTable(self.table("employees"), ["id_personnel"], order_cols)

    def _on_file(self) -> DataFrame:
        """Return the first personnel row per employee, ordered by office then job, nulls last."""
        return (
            self.star.staff.filter("id_personnel IS NOT NULL")
            .groupBy("id_personnel")
            .agg(
                F.expr("min(struct(office IS NULL, office, job IS NULL, job)) AS first")
            )
            .select("id_personnel", "first.office", "first.job")
        )


def stream_fact_ingest(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Ingest the fact stream into a typed, deduplicated table."""
    return FactIngest.backfill(spark, source, out)


def stream_personnel_upsert(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Upsert the personnel change stream and return each employee's latest office and job."""
    return PersonnelUpsert.backfill(spark, source, out)
