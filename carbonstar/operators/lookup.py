"""Joins and prefilters for matching rows to group aggregates, dimension keys or stored records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonstar.plans.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    can_broadcast,
)

_MIN_SIZE_RATIO = 8
# A broadcast bitmap row holds a 64-bit word and its index. Too few rows would filter nothing out.
_BITMAP_ROW_BYTES, _LEAST_BITMAP_ROWS = 24, 64


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching how ``groupBy`` treats nulls.

    Also use this join directly before or after an aggregation on the same keys. A plain join would
    share the aggregation's partitioning, which prevents Spark from splitting hot keys. This join
    has its own shuffles, so adaptive query execution (AQE) can spread a hot key over many tasks.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def flag_matched_keys(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    selective: bool = False,
) -> DataFrame:
    """Add ``flag_col``, true where the row's keys exist in ``dimension``. Null keys never match.

    Set ``selective`` when few rows are expected to match. If the join would shuffle, rows rejected
    by a bitmap filter then bypass it, at the cost of computing ``df`` twice.
    """
    if (
        selective
        and not can_broadcast(dimension)
        and _can_use_bitmap_filter(df, dimension, keys)
    ):
        candidates_df = flag_matched_keys(
            prefilter_by_bitmap(df, dimension, keys), dimension, keys, flag_col
        )
        unmatched_df = _join_bitmap(df, dimension, keys, "left_anti")
        return candidates_df.unionByName(
            unmatched_df.withColumn(flag_col, F.lit(False))
        )
    dimension_keys = (
        dimension.select(*keys).dropna().distinct().withColumn(flag_col, F.lit(True))
    )
    return null_safe_join(df, dimension_keys, keys, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows of ``df`` with no match in ``keys_df`` ahead of a shuffle, when it is cheap to.

    A semi join is applied if ``keys_df`` can be broadcast and is much smaller than ``df``, as a
    streaming micro-batch often is. Otherwise ``df`` is returned unchanged.
    """
    if can_broadcast(keys_df) and _is_much_smaller(keys_df, df):
        return null_safe_join(
            df, F.broadcast(keys_df.select(*keys).distinct()), keys, "left_semi"
        )
    return df


def prefilter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``prefilter_by_keys``, for a ``keys_df`` of unknown size that is expected to be small.

    Its keys are hashed into a bitmap sized to the session's broadcast threshold. There are no false
    negatives, regardless of the number of keys. This computes ``keys_df`` one extra time.
    """
    return (
        _join_bitmap(df, keys_df, keys, "left_semi")
        if _can_use_bitmap_filter(df, keys_df, keys)
        else df
    )


def aggregate_new_keys(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per key in ``incoming_df`` but not in ``stored_df``. Nulls compare equal.

    A union and one aggregation replace a join, so partial aggregation deduplicates both sides
    before the shuffle. ``aggregates`` define how duplicates in ``incoming_df`` are combined. If
    ``stored_df`` is much larger, it is prefiltered to drop rows that cannot match.
    """
    candidates_df = prefilter_by_keys(stored_df, incoming_df, keys)
    if candidates_df is stored_df and _is_much_smaller(incoming_df, stored_df):
        candidates_df = prefilter_by_bitmap(stored_df.select(*keys), incoming_df, keys)
    stored_keys = candidates_df.selectExpr(*keys, "true AS is_stored")
    return (
        incoming_df.unionByName(stored_keys, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("is_stored").alias("is_stored"), *aggregates)
        .filter("is_stored IS NULL")
        .drop("is_stored")
    )


def _is_much_smaller(df: DataFrame, other_df: DataFrame) -> bool:
    return _MIN_SIZE_RATIO * estimate_size_bytes(df) < estimate_size_bytes(other_df)


def _can_use_bitmap_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> bool:
    """Check that the bitmap can be broadcast and key types match, since hashes depend on type."""
    bitmap_fits = (
        get_broadcast_threshold(keys_df) >= _LEAST_BITMAP_ROWS * _BITMAP_ROW_BYTES
    )
    return bitmap_fits and df.select(*keys).dtypes == keys_df.select(*keys).dtypes


def _join_bitmap(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    num_words = get_broadcast_threshold(keys_df) // _BITMAP_ROW_BYTES
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {num_words})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys_df.groupBy(F.expr(f"{word_index} AS word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    is_set = F.expr(f"word = {word_index} AND (bits & {bit_mask}) != 0")
    return df.join(F.broadcast(bitmap), is_set, how)
