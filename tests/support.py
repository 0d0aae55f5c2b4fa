"""Helpers for building small star schemas and comparing results with SQL definitions."""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from carbonstar import Star
from carbonstar.definitions import with_typed_tables
from carbonstar.sources import schemas
from carbonstar.sources.files import Location

TABLE_BY_ARGUMENT = {
    "facts": schemas.FACTS,
    "staff": schemas.PERSONNEL,
    "missions": schemas.MISSIONS,
    "equipment": schemas.EQUIPMENT,
    "calendar": schemas.CALENDAR,
    "lines": schemas.DELIVERED_LINES,
    "corrections": schemas.CORRECTIONS,
    "changes": schemas.PERSONNEL_CHANGES,
    "requests": schemas.REQUESTS,
}

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_test_data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows in schema order to Arrow. Omitted trailing columns are null, except loaded_at."""
    schema = to_arrow_schema(schemas.SCHEMAS[table])
    records = [
        {"loaded_at": parse_utc("2024-01-01"), **dict(zip(schema.names, row))}
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), schemas.SCHEMAS[table])


def make_star(spark: SparkSession, **tables: Iterable[Sequence]) -> Star:
    """Build an in-memory star schema. Omitted tables are empty."""
    rows_by_table = {
        table: tables.pop(argument, []) for argument, table in TABLE_BY_ARGUMENT.items()
    }
    assert not tables, f"unknown tables {sorted(tables)}"
    return Star(lambda table: make_dataframe(spark, table, rows_by_table[table]))


def write_data_root(root: Path, **tables: Iterable[Sequence]) -> str:
    """Write the tables as Parquet under ``root`` and return its path. Omitted tables are empty."""
    root.mkdir(parents=True, exist_ok=True)
    for argument, table in TABLE_BY_ARGUMENT.items():
        pq.write_table(
            make_arrow_table(table, tables.pop(argument, [])), root / f"{table}.parquet"
        )
    assert not tables, f"unknown tables {sorted(tables)}"
    return str(root)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def no_jobs(spark: SparkSession) -> Iterator[None]:
    """Assert that the block triggers no Spark jobs."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    yield
    assert scheduler.numTotalJobs() == initial_job_count


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.toArrow()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def run_sql(root: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(root).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table | list[tuple],
    expected: DataFrame | pa.Table | list[tuple],
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(
            result if isinstance(result, list) else collect_rows(result), key=_sort_key
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row}; {len(actual_rows)} rows against {len(expected_rows)}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, root: str, statement: str) -> None:
    """Assert that columns, types and rows match ``statement`` run on the tables under ``root``."""
    actual = result.toArrow()
    expected = run_sql(root, statement)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def query_typed_tables(root: str, statement: str) -> list[tuple]:
    """Run a statement against the typed tables of the SQL definitions and return its rows."""
    return collect_rows(run_sql(root, with_typed_tables(statement)))


def edit_distance(first: str, second: str) -> int:
    previous = list(range(len(second) + 1))
    for row, left in enumerate(first, start=1):
        current = [row]
        for column, right in enumerate(second):
            current.append(
                min(
                    previous[column] + (left != right),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Find the connected components of an edge list by merging node sets."""
    component_by_node: dict = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_commit(number: int = 1) -> Iterator[None]:
    """Inject a crash just before the nth commit, after data is written, and expect the failure."""
    commit_counter = itertools.count(1)
    create_text = Location.create_text

    def create_text_or_crash(location: Location, text: str) -> None:
        if next(commit_counter) == number:
            raise SimulatedCrash("stopped before a commit")
        create_text(location, text)

    with mock.patch.object(Location, "create_text", create_text_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped before a commit"
        ):
            yield


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_base_type(data_type: pa.DataType) -> str:
        return str(data_type).removeprefix("large_").split("<")[0].split("[")[0]

    return [(field.name, get_base_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(v.timestamp() if isinstance(v, datetime) else v)
        for v in row
        if not _is_float(v)
    ]
    return non_float_key, [float(f"{value:.9g}") for value in row if _is_float(value)]


def _is_float(value: object) -> bool:
    return isinstance(value, float)


def _values_match(found: object, wanted: object) -> bool:
    if _is_float(found) and _is_float(wanted):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
