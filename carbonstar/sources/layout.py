"""Bucket the star schema so that its one large join needs no shuffle.

Most reports join facts to missions or equipment, shuffling both sides. For read-heavy workloads,
bucketing the three tables identically on their join keys incurs that shuffle once, at write time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.plans.parallel import run_concurrently
from carbonstar.sources.schemas import EQUIPMENT, FACTS, MISSIONS
from carbonstar.sources.star import Star

_BUCKET_KEYS = {
    FACTS: "id_emission",
    MISSIONS: "id_mission",
    EQUIPMENT: "id_materielinfo",
}


def store_bucketed(
    spark: SparkSession,
    star: Star,
    database: str,
    num_buckets: int,
    partition_facts_by: Sequence[str] = ("type_emission",),
) -> Star:
    """Save facts, missions and equipment as new bucketed tables in an existing ``database``.

    Add ``date_id`` to ``partition_facts_by`` if one day of data fills a file per bucket, so that
    date range reports can prune partitions. Each bucket is joined in a single task and cannot be
    split, so prefer the unbucketed layout if the data is heavily skewed toward one trip or item.
    """

    def write_bucketed_table(table: str) -> None:
        bucket_key = _BUCKET_KEYS[table]
        writer = star.table(table).repartition(num_buckets, F.col(bucket_key)).write
        writer.bucketBy(num_buckets, bucket_key).sortBy(bucket_key).saveAsTable(
            f"{database}.{table}",
            format="parquet",
            partitionBy=list(partition_facts_by) if table == FACTS else None,
        )

    run_concurrently(spark, write_bucketed_table, _BUCKET_KEYS)
    return open_bucketed(spark, star, database)


def open_bucketed(spark: SparkSession, star: Star, database: str) -> Star:
    """Return a copy of ``star`` that reads its three bucketed tables from ``database``."""

    def load_table(table: str) -> DataFrame:
        return (
            spark.table(f"{database}.{table}")
            if table in _BUCKET_KEYS
            else star.table(table)
        )

    return Star(load_table, star.scope)
