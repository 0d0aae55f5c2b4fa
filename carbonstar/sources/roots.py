"""Read source tables from a data root directory, detecting each table's storage format."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.sources.csv_folders import CsvFormat, read_csv_table
from carbonstar.sources.fact_store import FactStore
from carbonstar.sources.files import Location
from carbonstar.sources.parquet_files import read_parquet_table
from carbonstar.sources.schemas import SCHEMAS, STAR_TABLES, SourceError
from carbonstar.sources.store import Table, find_latest_release

DATA_ROOT_ENV_VAR = "CARBONSTAR_DATA_ROOT"
DEFAULT_ROOT = "data"


def resolve_root_path(path: str | os.PathLike | None) -> str:
    """Resolve the data root from ``path``, then the environment variable, then the default."""
    return os.fspath(path or os.environ.get(DATA_ROOT_ENV_VAR) or DEFAULT_ROOT).rstrip(
        "/"
    )


@dataclass(frozen=True)
class DataRoot:
    spark: SparkSession
    path: str
    csv_format: CsvFormat
    pin_files: bool = False

    def read(self, table: str) -> DataFrame:
        """Read ``<table>.parquet``, falling back to a published table or CSV files in ``<table>``.

        A root that contains published releases resolves to the latest release.
        """
        if parquet_path := self.parquet_path(table):
            return read_parquet_table(self.spark, parquet_path, table, self.pin_files)
        table_dir = f"{self.path}/{table}"
        for store in (Table(self.spark, table_dir), FactStore(self.spark, table_dir)):
            if store.exists:
                typed_columns = (
                    F.col(column.name).cast(column.dataType)
                    for column in SCHEMAS[table]
                )
                return store.read().select(*typed_columns)
        if table in STAR_TABLES and Location(self.spark, table_dir).exists():
            return read_csv_table(self.spark, table_dir, table, self.csv_format)
        if self._release:
            return self._release.read(table)
        raise SourceError(
            f"table {table} is missing: {self.path} has neither {table}.parquet nor {table}/"
        )

    def parquet_path(self, table: str) -> str | None:
        path = f"{self.path}/{table}.parquet"
        return path if Location(self.spark, path).exists() else None

    @cached_property
    def _release(self) -> DataRoot | None:
        """The latest release, cached so that all tables are read from the same one."""
        release = find_latest_release(self.spark, self.path)
        return release and replace(self, path=release.folder)
