"""Detect changes in a table without shuffling the rows of unchanged partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonstar.operators.lookup import null_safe_join
from carbonstar.plans.lineage import materialize_to_parquet


def fingerprint(df: DataFrame) -> Column:
    """Build an order-independent checksum aggregate that detects inserts, updates and deletes."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(28,0)")))


def diff_row_counts(
    current_df: DataFrame, baseline_df: DataFrame, partition_expr: Column
) -> DataFrame:
    """Return distinct rows whose counts differ, with ``weight`` as current minus baseline count.

    The tables are first compared by fingerprint for each value of ``partition_expr``. Only the
    partitions that differ are compared row by row.
    """
    fingerprints = [
        df.groupBy(partition_expr.alias("part")).agg(fingerprint(df))
        for df in (current_df, baseline_df)
    ]
    fingerprint_counts = (
        fingerprints[0]
        .union(fingerprints[1])
        .toDF("part", "mark")
        .groupBy("part", "mark")
        .count()
    )
    changed_partitions = materialize_to_parquet(
        fingerprint_counts.filter("count = 1").select("part"), "changed-parts"
    )
    signed_df = current_df.withColumn("weight", F.lit(1)).unionByName(
        baseline_df.withColumn("weight", F.lit(-1))
    )
    return (
        null_safe_join(
            signed_df.withColumn("part", partition_expr),
            changed_partitions,
            ["part"],
            "left_semi",
        )
        .groupBy(*current_df.columns)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )
