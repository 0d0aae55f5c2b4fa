"""Exact running totals and quantiles for groups that are too large to sort in one task.

A window partitioned by office would put all of an office's employees in one task. Instead, each
group is split into ordered range buckets (the ``block`` column). Each bucket is summed separately
and offset by the total of the preceding buckets. Group-wide windows see only one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonstar.functions.measures import coalesce_zero
from carbonstar.operators.lookup import null_safe_join
from carbonstar.plans.lineage import checkpointed, materialize_to_parquet


def add_running_totals(
    df: DataFrame,
    measures: Sequence[str],
    *,
    order: Sequence[Column | str],
    block: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running total ``running_<m>`` and group total ``overall_<m>``.

    The bucket expression ``block`` must be non-decreasing along ``order``. Measures must not be
    null. ``df`` is read twice, so checkpoint it if it is expensive to compute.
    """
    keys = [*within, "block"]
    df = df.withColumn("block", block)
    group_window = Window.partitionBy(*within).orderBy("block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        df.groupBy(*keys)
        .agg(*(F.sum(m).alias(m) for m in measures))
        .select(
            *keys,
            *(
                coalesce_zero(F.sum(m).over(preceding_window)).alias(f"running_{m}")
                for m in measures
            ),
            *(F.sum(m).over(full_window).alias(f"overall_{m}") for m in measures),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"running_{m}": F.col(f"running_{m}") + F.sum(m).over(running_window)
        for m in measures
    }
    return null_safe_join(df, bucket_offsets, keys).withColumns(totals).drop("block")


def bucket_by_magnitude(amount_col: str, width: float = 0.002) -> Column:
    """Assign amounts to ascending log-scale buckets of relative ``width``.

    Amounts have six decimal places, so the number of distinct amounts per bucket is bounded
    regardless of row count. Group equal amounts first, as ``compute_cumulative_distribution`` does.
    """
    value = F.col(amount_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) / width)


def add_range_buckets(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a ``block`` bucket ID by range partitioning on ``order`` into roughly equal sizes.

    Checkpointing fixes the sampled range boundaries, so every later read sees the same buckets.
    """
    return checkpointed(
        df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def compute_cumulative_distribution(
    df: DataFrame, amount_col: str, within: Sequence[str]
) -> DataFrame:
    """Return each group's distinct amounts with frequencies and ascending cumulative totals.

    ``members`` is the row count for an amount, and ``mass`` is the amount times that count. Both
    have ``running_`` and ``overall_`` totals, from which ranks and shares can be derived without
    sorting a group in one task.
    """
    frequencies = checkpointed(
        df.groupBy(*within, amount_col).agg(F.count("*").alias("members"))
    )
    return add_running_totals(
        frequencies.withColumn("mass", F.col(amount_col) * F.col("members")),
        ["members", "mass"],
        order=[amount_col],
        block=bucket_by_magnitude(amount_col),
        within=within,
    )


def compute_exact_quantiles(
    df: DataFrame, amount_col: str, within: Sequence[str], **fractions: Fraction
) -> DataFrame:
    """Return each group's size n (``members``) and the amount at each rank ceil(n * fraction).

    Rows are weighted by ``weight``. Bucket counts locate the bucket containing each target rank,
    and only those buckets are sorted. ``df`` is read twice, and its amounts must not be null.
    """
    keys = [*within, "block"]
    df = df.select(
        *within,
        amount_col,
        "weight",
        bucket_by_magnitude(amount_col, 0.02).alias("block"),
    )
    group_window = Window.partitionBy(*within)
    buckets = (
        df.groupBy(*keys)
        .agg(F.sum("weight").alias("size"))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("block")) - F.col("size")
        )
        .withColumn("members", F.sum("size").over(group_window))
    )

    def reaches_quantile(rank_sql: str, fraction: Fraction) -> str:
        return (
            f"({rank_sql}) * {fraction.denominator} >= members * {fraction.numerator}"
        )

    contains_quantile = " OR ".join(
        f"{reaches_quantile('before + size', f)} AND NOT {reaches_quantile('before', f)}"
        for f in fractions.values()
    )
    bucket_window = Window.partitionBy(*keys).orderBy(amount_col)
    ranked_df = (
        null_safe_join(
            df,
            materialize_to_parquet(buckets.filter(contains_quantile), "blocks"),
            keys,
        )
        .groupBy(*keys, "before", "members", amount_col)
        .agg(F.sum("weight").alias("weight"))
        .withColumn("place", F.col("before") + F.sum("weight").over(bucket_window))
    )
    return ranked_df.groupBy(*within, "members").agg(
        *(
            F.expr(
                f"min({amount_col}) FILTER (WHERE {reaches_quantile('place', fraction)}) AS {name}"
            )
            for name, fraction in fractions.items()
        )
    )
