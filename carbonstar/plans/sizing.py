"""Size estimation and skew detection. These checks guard every broadcast hint in this library."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Sequence
from functools import wraps
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

Finding = TypeVar("Finding")

# Fraction of rows sampled to estimate key frequencies.
_SAMPLE_FRACTION = 0.01
# A task can sort or aggregate this many fact rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, based on file sizes, without triggering a job.

    The estimate is very large when Spark has no statistics for an input.
    """
    return int(rows._jdf.queryExecution().withCachedData().stats().sizeInBytes())


def get_broadcast_threshold(rows: DataFrame) -> int:
    """The ``spark.sql.autoBroadcastJoinThreshold`` of the session of ``rows``, in bytes."""
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def can_broadcast(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows)


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Avoid broadcasting a join side that has about as many keys as the other side.

    A few megabytes of compressed keys can be millions of rows. A broadcast would collect them on
    the driver, whereas a shuffled hash join builds the hash table in parallel. A large side gets no
    hint, so it uses a sort-merge join, which can spill to disk.
    """
    return rows.hint("shuffle_hash") if can_broadcast(rows) else rows


def once_per_table(probe: Callable[..., Finding]) -> Callable[..., Finding]:
    """Memoize ``probe`` by DataFrame and arguments, for the lifetime of the DataFrame object.

    A ``Star`` always returns the same object for a dimension, so its reports share cached results.
    """
    cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()

    @wraps(probe)
    def wrapper(rows: DataFrame, *args: Hashable) -> Finding:
        table_cache = cache.setdefault(rows, {})
        if args not in table_cache:
            table_cache[args] = probe(rows, *args)
        return table_cache[args]

    return wrapper


@once_per_table
def has_frequent_key(rows: DataFrame, key: str, copies: int = 500) -> bool:
    """Estimate whether any non-null key occurs at least ``copies`` times.

    This scans only the key column and shuffles a sample of it.
    """
    sampled = rows.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0)
    counts = sampled.groupBy(key).count()
    return not counts.filter(f"count >= {copies * _SAMPLE_FRACTION}").isEmpty()


def estimate_num_partitions(rows: DataFrame) -> int | None:
    """Return the partition count needed to bound rows per task, or None if the default suffices.

    The session's shuffle partition count is fixed, so partition size grows with the input. Because
    compression ratios vary widely, rows are counted unless the files are too small to matter.
    """
    # Adaptive query execution may coalesce shuffle partitions down to one per core.
    default_partitions = min(
        _get_shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )
    if estimate_size_bytes(rows) <= default_partitions * ROWS_PER_TASK:
        return None
    required_partitions = math.ceil(_count_rows(rows) / ROWS_PER_TASK)
    return required_partitions if required_partitions > default_partitions else None


def has_skewed_key(rows: DataFrame, key: str) -> bool:
    """Estimate whether any key exceeds both ``ROWS_PER_TASK`` and the average partition size.

    Adding partitions cannot fix this kind of skew.
    """
    avg_partition_rows = _count_rows(rows) // _get_shuffle_partitions(rows)
    return has_frequent_key(rows, key, max(avg_partition_rows, ROWS_PER_TASK))


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``keys`` so aggregations, windows and joins on them need no extra shuffle."""
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@once_per_table
def _count_rows(rows: DataFrame) -> int:
    return rows.count()
