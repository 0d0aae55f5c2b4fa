"""Publish results atomically, so that an interrupted job never exposes a partial table.

Every write goes to a new folder and is committed by a small versioned manifest that references it.
Readers use the latest manifest. Nothing is overwritten or deleted, so a job can read the version
that it is replacing. Only one writer per path is supported at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carbonstar.sources.files import Location

# Hive-style partition naming lets Spark read folders from multiple writes as one table.
_FOLDER_PREFIX = "write="
_WHOLE = f"{_FOLDER_PREFIX}whole-"
_APPENDED = f"{_FOLDER_PREFIX}appended-"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    schema: dict[str, Any] | None = None
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> _Manifest:
        """Load the latest manifest by exponential search, which relies on contiguous versions."""
        version, step = 0, 1
        while step:
            if cls._file(spark, path, version + step).exists():
                version, step = version + step, 2 * step
            else:
                step //= 2
        return (
            cls(**json.loads(cls._file(spark, path, version).read_text()))
            if version
            else cls()
        )

    def publish(self, spark: SparkSession, path: str) -> None:
        self._file(spark, path, self.version).create_text(json.dumps(asdict(self)))

    @staticmethod
    def _file(spark: SparkSession, path: str, version: int) -> Location:
        return Location(spark, f"{path}/_versions/{version:012d}.json")


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.rpartition("=")[2])
    return None if value == _NULL_PARTITION else value


class Release(NamedTuple):
    folder: str
    notes: Mapping[str, Any]


@contextmanager
def new_release(
    spark: SparkSession, path: str, notes: Mapping[str, Any] | None = None
) -> Iterator[str]:
    """Yield a folder that atomically replaces the previous release when the block succeeds."""
    version = _Manifest.latest(spark, path).version + 1
    folder = _WHOLE + uuid4().hex
    yield f"{path}/{folder}"
    _Manifest(version, [folder], notes=dict(notes or {})).publish(spark, path)


def find_latest_release(spark: SparkSession, path: str) -> Release | None:
    """Return the latest committed release under ``path``, or ``None`` if there is none."""
    manifest = _Manifest.latest(spark, path)
    return (
        Release(f"{path}/{manifest.folders[0]}", manifest.notes)
        if manifest.folders
        else None
    )


def get_latest_release_path(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed release under ``path``."""
    if (release := find_latest_release(spark, path)) is None:
        raise FileNotFoundError(f"nothing is published under {path}")
    return release.folder


class Table:
    """A snapshot of a Parquet table, as of when this instance opened it or last wrote to it.

    A write can include commit metadata in ``notes``, such as its batch ID. The metadata is
    committed atomically with the data, so a retried job can detect work that is already done.
    """

    appends_per_merge = 64

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.partition_by = partition_by
        self.sort_by = sort_by
        self._manifest = _Manifest.latest(spark, self.path)

    @property
    def exists(self) -> bool:
        return self._manifest.version > 0

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._manifest.notes

    @property
    def added(self) -> list[str | None]:
        """The partition values that received rows in the latest write, as strings."""
        return [_parse_partition_value(folder) for folder in self._manifest.added]

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        folders = self._manifest.folders
        return self._read(
            folders if partitions is None else self._among(folders, partitions)
        )

    def read_added(self) -> DataFrame:
        """Read the rows added by the latest write."""
        return self._read(self._manifest.added)

    def append(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> Table:
        self._require_same_columns(df)
        self._merge_appends()
        return self._publish(
            df, self._manifest.folders, self._write(df, _APPENDED), notes
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Any] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Table:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        if partitions is None:
            return self._publish(df, [], self._write(df), notes)
        self._require_same_columns(df)
        current_folders = self._manifest.folders
        new_folders = self._write(df)
        if new_folders != self._among(new_folders, partitions):
            raise ValueError(f"some rows lie outside the partitions {list(partitions)}")
        retained_folders = set(current_folders).difference(
            self._among(current_folders, partitions)
        )
        return self._publish(df, sorted(retained_folders), new_folders, notes)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites or incomplete writes, for retention cleanup."""
        referenced, orphaned = set(self._manifest.folders), []
        referenced_parents = {
            folder.partition("/")[0] for folder in referenced if "/" in folder
        }
        for folder in Location(self.spark, self.path).names():
            if folder in referenced_parents:
                orphaned += [
                    part
                    for part in self._partitions_in(folder)
                    if part not in referenced
                ]
            elif folder.startswith(_FOLDER_PREFIX) and folder not in referenced:
                orphaned.append(folder)
        return [f"{self.path}/{folder}" for folder in orphaned]

    def _read(self, folders: list[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table is published under {self.path}")
        schema = StructType.fromJson(self._manifest.schema)
        if not folders:
            null_columns = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).select(
            *schema.names
        )

    def _among(self, folders: list[str], partitions: Collection[Any]) -> list[str]:
        if self.partition_by is None:
            raise ValueError(
                f"the table under {self.path} was opened without a partition column"
            )
        partition_values = {
            None if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in folders
            if _parse_partition_value(folder) in partition_values
        ]

    def _merge_appends(self) -> None:
        """Compact small files from streaming appends. Each appended row is rewritten only once."""
        appended_folders = [
            folder for folder in self._manifest.folders if folder.startswith(_APPENDED)
        ]
        if (
            len({folder.partition("/")[0] for folder in appended_folders})
            >= self.appends_per_merge
        ):
            df = self._read(appended_folders).hint(
                "rebalance", *filter(None, [self.partition_by])
            )
            retained_folders = [
                folder for folder in self._manifest.folders if folder.startswith(_WHOLE)
            ]
            self._publish(df, retained_folders, self._write(df), notes=None)

    def _write(self, df: DataFrame, prefix: str = _WHOLE) -> list[str]:
        folder = prefix + uuid4().hex
        if self.sort_by:
            df = df.sortWithinPartitions(
                *filter(None, [self.partition_by, self.sort_by])
            )
        df.write.parquet(f"{self.path}/{folder}", partitionBy=self.partition_by)
        return self._partitions_in(folder) if self.partition_by else [folder]

    def _partitions_in(self, folder: str) -> list[str]:
        names = Location(self.spark, f"{self.path}/{folder}").names()
        return [f"{folder}/{name}" for name in names]

    def _publish(
        self,
        df: DataFrame,
        retained_folders: list[str],
        new_folders: list[str],
        notes: Mapping[str, Any] | None,
    ) -> Table:
        manifest = _Manifest(
            version=self._manifest.version + 1,
            folders=retained_folders + new_folders,
            added=new_folders,
            schema=df.schema.toNullable().jsonValue(),
            notes={**self.notes, **(notes or {})},
        )
        manifest.publish(self.spark, self.path)
        self._manifest = manifest
        return self

    def _require_same_columns(self, df: DataFrame) -> None:
        table_schema = (
            StructType.fromJson(self._manifest.schema) if self.exists else df.schema
        )
        if {c.simpleString() for c in df.schema} != {
            c.simpleString() for c in table_schema
        }:
            raise ValueError(
                f"rows of {df.schema.simpleString()} do not fit the table under {self.path}, "
                f"which holds {table_schema.simpleString()}"
            )
