"""Column-level data profiling of the source tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.measures import sum_where
from carbonstar.sources.catalog import DERIVED_TYPED_COLUMNS
from carbonstar.sources.schemas import STAR_TABLES, get_text_columns
from carbonstar.sources.star import Source, open_star

_COLUMNS = [
    (table, column) for table in STAR_TABLES for column in get_text_columns(table)
]


def star_profile(spark: SparkSession, source: Source = None) -> DataFrame:
    """Count rows, nulls, distinct values, characters and unparseable values per string column.

    Empty strings count as null, so the profile is independent of the file format. Values are
    grouped first, so each distinct value is measured and parsed only once.
    """
    star = open_star(spark, source)
    unpivoted_df = reduce(
        DataFrame.union,
        (_unpivot_text_columns(star.table(table), table) for table in STAR_TABLES),
    )
    value = F.col("value")
    index_by_column = {column: index for index, (_, column) in enumerate(_COLUMNS)}
    parse_failure_conditions = [
        (F.col("number") == index_by_column[column])
        & value.isNotNull()
        & parse("value").isNull()
        for column, (_, parse) in DERIVED_TYPED_COLUMNS.items()
    ]
    stats_df = (
        unpivoted_df.groupBy("number", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("number")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_where(value.isNull(), "rows").alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.expr("sum(length(value) * rows) AS char_count"),
            sum_where(reduce(or_, parse_failure_conditions), "rows").alias(
                "unreadable"
            ),
        )
    )
    values_sql = ", ".join(str((index, *names)) for index, names in enumerate(_COLUMNS))
    columns_df = spark.sql(
        f"VALUES {values_sql} AS columns (number, table_name, column_name)"
    )
    return columns_df.join(stats_df, "number", "left").drop("number").fillna(0)


def _unpivot_text_columns(df: DataFrame, table: str) -> DataFrame:
    """Unpivot string columns to one row per cell, keyed by column index to reduce shuffle size."""
    stack_args = [
        f"{index}, nullif({column}, '')"
        for index, (source_table, column) in enumerate(_COLUMNS)
        if source_table == table
    ]
    return df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, value)"
    )
