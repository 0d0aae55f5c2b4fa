"""Join facts to the dimensions a report requires and aggregate them.

A fact counts once for every combination of dimension rows it matches. To avoid join fan-out on
heavily duplicated keys, the dimension is deduplicated and its duplicate count is used to weight the
fact. Any fact column whose name ends in ``_copies`` is also multiplied into the weight.

Callers pass prefiltered dimensions and omit those that must not restrict the facts. ``details`` is
the missions dimension, the equipment dimension, or their union with a ``kind`` column. Dimensions
listed in ``optional`` are left joined; the rest are inner joined. Set ``selective`` when the days
and staff joins filter out most facts, so that most detail rows need not be shuffled.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonstar.functions.measures import sum_kg
from carbonstar.operators.lookup import (
    null_safe_join,
    prefilter_by_keys,
    prefilter_by_bitmap,
)
from carbonstar.plans.sizing import (
    can_broadcast,
    has_skewed_key,
    has_frequent_key,
    prevent_broadcast,
    once_per_table,
    repartition_by_keys,
    estimate_num_partitions,
)

# Join key between the fact table and each dimension.
DIMENSION_JOIN_KEYS = {
    "staff": "id_personnel",
    "days": "date_id",
    "details": "id_emission",
}

# Maximum number of date keys to push down as an IN filter (a little over two years).
_MAX_PUSHDOWN_DATE_KEYS = 800
# Columns with low cardinality within an employee's facts.
_COARSE_GRAIN_COLUMNS = {"kind", "year"}
# Columns with only a few facts per employee for each value.
_FINE_GRAIN_COLUMNS = {"day", "month", "month_start"}
# Rows with a large weight are exploded in chunks of this size.
_MAX_COPIES_PER_CHUNK = 4_096


def aggregate_facts(
    facts: DataFrame,
    by: Sequence[str],
    *,
    staff: DataFrame | None = None,
    days: DataFrame | None = None,
    details: DataFrame | None = None,
    optional: Collection[str] = (),
    selective: bool = False,
) -> DataFrame:
    """Aggregate facts on the ``by`` columns, which may come from the facts or any dimension.

    In the output, ``facts`` counts the joined rows, ``priced`` counts those with a non-null amount,
    and ``kg`` is their exact sum, or null if there are none. ``last_loaded_at`` is the latest load
    timestamp. Spark prunes measures that the caller does not use.

    If a large staff dimension is the only shuffle join and the grain is coarse, facts are
    pre-aggregated by employee, so the join sees only a few rows for each.

    Grouping by employee and day or month barely reduces the row count, so partial aggregation would
    only waste memory. In that case the rows are repartitioned first, based on the number of facts.
    """
    employee_keys = ["id_personnel"]
    if (
        staff is not None
        and details is None
        and not optional
        and not can_broadcast(staff)
    ):
        non_staff_columns = [name for name in by if name not in staff.columns]
        if _COARSE_GRAIN_COLUMNS.issuperset(non_staff_columns):
            staff_counts = _count_dimension_duplicates(
                prefilter_by_keys(staff, facts, employee_keys), employee_keys, by
            )
            totals = _aggregate_measures(
                join_dimensions_weighted(facts, non_staff_columns, days=days),
                [*employee_keys, *non_staff_columns],
            )
            weighted_measures = {
                m: F.expr(f"{m} * id_personnel_copies")
                for m in ("facts", "priced", "kg")
            }
            return roll_up(
                totals.join(staff_counts, employee_keys).withColumns(weighted_measures),
                by,
            )
    dimensions = {"staff": staff, "days": days, "details": details}
    tasks = (
        estimate_num_partitions(facts)
        if "id_personnel" in by and _FINE_GRAIN_COLUMNS.intersection(by)
        else None
    )
    df = join_dimensions_weighted(
        facts, by, **dimensions, optional=optional, selective=selective, tasks=tasks
    )
    return _aggregate_measures(repartition_by_keys(df, by, tasks) if tasks else df, by)


def roll_up(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up the output of ``aggregate_facts`` to a coarser grain."""
    return totals.groupBy(*by).agg(
        F.expr("sum(facts) AS facts"),
        F.expr("sum(priced) AS priced"),
        F.expr("sum(kg) AS kg"),
        F.expr("max(last_loaded_at) AS last_loaded_at"),
    )


def join_dimensions_weighted(
    facts: DataFrame,
    columns: Sequence[str],
    *,
    staff: DataFrame | None = None,
    days: DataFrame | None = None,
    details: DataFrame | None = None,
    optional: Collection[str] = (),
    selective: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add the given dimension columns to the facts. Each row represents ``weight`` joined rows.

    The date and staff dimensions are joined first to filter the facts before the large join. Each
    is broadcast if it is small, or if adaptive query execution (AQE) finds it small after
    filtering. AQE splits hot keys in shuffle joins. If ``tasks`` is set, an inner join to the
    details uses that many partitions, unless the facts have a skewed key that AQE needs to split.
    """
    df, join_types = facts, {
        name: "left" if name in optional else "inner" for name in DIMENSION_JOIN_KEYS
    }
    if days is not None:
        df = facts if "days" in optional else _push_down_date_filter(days, facts)
        df = _join_dimension(df, days, ["date_id"], columns, join_types["days"])
    if staff is not None:
        staff = (
            staff
            if can_broadcast(staff)
            else prefilter_by_keys(staff, facts, ["id_personnel"])
        )
        df = _join_dimension(df, staff, ["id_personnel"], columns, join_types["staff"])
    if details is not None:
        df = _join_details(
            df, facts, details, columns, join_types["details"], selective, tasks
        )
    count_columns = [name for name in df.columns if name.endswith("_copies")]
    weight_sql = " * ".join(f"coalesce({name}, 1)" for name in count_columns) or "1L"
    return df.selectExpr(
        *(n for n in df.columns if n not in count_columns), f"{weight_sql} AS weight"
    )


def explode_by_weight(df: DataFrame, rebalance: bool = True) -> DataFrame:
    """Repeat each row ``weight`` times, exploding in chunks of bounded size.

    With ``rebalance``, chunks are first distributed evenly across partitions so that no single task
    generates every copy of a high-weight row. This costs a shuffle.
    """
    chunks = df.withColumn(
        "done", F.expr(f"explode(sequence(0L, weight - 1, {_MAX_COPIES_PER_CHUNK}))")
    )
    chunks = chunks.hint("rebalance") if rebalance else chunks
    explode_sql = (
        f"explode(sequence(1L, least(weight - done, {_MAX_COPIES_PER_CHUNK}))) AS copy"
    )
    return chunks.selectExpr("*", explode_sql).drop("weight", "done", "copy")


def join_dimensions(
    facts: DataFrame, columns: Sequence[str], **options: Any
) -> DataFrame:
    """Like ``join_dimensions_weighted``, but return one row per match.

    This adds a shuffle only when a large dimension has a hot key.
    """
    needs_rebalance = any(
        not can_broadcast(options[name]) and has_frequent_key(options[name], key)
        for name, key in DIMENSION_JOIN_KEYS.items()
        if name in options
    )
    return explode_by_weight(
        join_dimensions_weighted(facts, columns, **options), needs_rebalance
    )


def _aggregate_measures(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        F.expr("sum(weight) AS facts"),
        F.expr("sum(IF(kg IS NULL, 0, weight)) AS priced"),
        sum_kg(weight="weight").alias("kg"),
        F.expr("max(loaded_at) AS last_loaded_at"),
    )


def _push_down_date_filter(days: DataFrame, facts: DataFrame) -> DataFrame:
    """Apply a short period's date keys as an IN filter, which, unlike a join, is pushed down.

    Facts are stored roughly in ingestion order, so the scan can skip most Parquet row groups.
    Collecting the keys from the date dimension is only worthwhile when the fact table is large.
    """
    if (
        can_broadcast(facts)
        or len(keys := _take_date_keys(days)) > _MAX_PUSHDOWN_DATE_KEYS
    ):
        return facts
    return facts.filter(F.col("date_id").isin([key for key in keys if key is not None]))


@once_per_table
def _take_date_keys(days: DataFrame) -> list[str | None]:
    return [key for (key,) in days.select("date_id").take(_MAX_PUSHDOWN_DATE_KEYS + 1)]


def _join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    columns: Sequence[str],
    how: str,
) -> DataFrame:
    dimension_counts = _count_dimension_duplicates(dimension, keys, columns)
    if can_broadcast(dimension):
        return df.join(F.broadcast(dimension_counts), keys, how)
    return null_safe_join(df, dimension_counts.dropna(subset=keys), keys, how)


def _join_details(
    df: DataFrame,
    facts: DataFrame,
    details: DataFrame,
    columns: Sequence[str],
    how: str,
    selective: bool,
    tasks: int | None,
) -> DataFrame:
    """Join the details dimension, avoiding an extra shuffle to count duplicates where possible.

    The details have about as many rows as the facts. For small inputs, duplicates are counted
    within the join's partitions, one per core. For large inputs that would prevent Spark from
    splitting hot keys, so they are joined without deduplication, unless few rows can match or a
    sample (taken once per table) shows that the extra shuffle is needed.
    """
    keys = [name for name in ("id_emission", "kind") if name in details.columns]
    projected_df = details.select(*_get_required_columns(details, keys, columns))
    if can_broadcast(facts) and can_broadcast(projected_df):
        partitioned_df = projected_df.repartition(
            details.sparkSession.sparkContext.defaultParallelism, *keys
        )
        return df.join(
            _count_dimension_duplicates(partitioned_df, keys, columns).hint(
                "shuffle_hash"
            ),
            keys,
            how,
        )

    candidates_df = (
        prefilter_by_bitmap(projected_df, df, keys)
        if selective
        else prefilter_by_keys(projected_df, facts, keys)
    )
    should_deduplicate = (
        selective
        or candidates_df is not projected_df
        or has_frequent_key(details, "id_emission")
    )
    if tasks and how == "inner" and not has_skewed_key(facts, "id_emission"):
        partitioned_df = repartition_by_keys(candidates_df, keys, tasks)
        right_df = (
            _count_dimension_duplicates(partitioned_df, keys, columns)
            if should_deduplicate
            else partitioned_df
        )
        return repartition_by_keys(df, keys, tasks).join(
            prevent_broadcast(right_df), keys
        )
    if should_deduplicate:
        detail_counts = _count_dimension_duplicates(
            candidates_df.dropna(subset=keys), keys, columns
        )
        return null_safe_join(df, prevent_broadcast(detail_counts), keys, how)
    return df.join(prevent_broadcast(projected_df), keys, how)


def _count_dimension_duplicates(
    dimension: DataFrame, keys: list[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on the required columns, recording each row's count in ``<key>_copies``."""
    grouped = dimension.groupBy(*_get_required_columns(dimension, keys, columns))
    return grouped.agg(F.expr(f"count(*) AS {keys[0]}_copies"))


def _get_required_columns(
    dimension: DataFrame, keys: list[str], columns: Sequence[str]
) -> list[str]:
    return [name for name in dimension.columns if name in keys or name in columns]
