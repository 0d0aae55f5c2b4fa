"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
_CODEC_FACTORY_CLASS = "org.apache.hadoop.io.compress.CompressionCodecFactory"
_PARQUET_READER_CLASS = "org.apache.parquet.hadoop.ParquetFileReader"


def list_input_files(df: DataFrame) -> Sequence[str]:
    """Return ``df.inputFiles()`` without copying a potentially huge list of paths into Python."""
    return df._jdf.inputFiles()


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


class Location:
    """A file or directory path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, _HADOOP_PATH_CLASS)(path)
        self._system = self._path.getFileSystem(self._configuration)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the directory's sorted non-hidden entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def remove_at_exit(self) -> None:
        """Schedule deletion on exit. Use only for temp directories this application created."""
        self._system.deleteOnExit(self._path)

    def remove_early(self) -> None:
        """Delete the path now if ``remove_at_exit`` scheduled it; otherwise do nothing."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)

    def first_line(self) -> str | None:
        """Return the first non-empty line of a UTF-8 file, decompressing it if needed."""
        codec = getattr(self._jvm, _CODEC_FACTORY_CLASS)(self._configuration).getCodec(
            self._path
        )
        stream = self._system.open(self._path)
        java_io = self._jvm.java.io
        decoder = java_io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        with closing(java_io.BufferedReader(decoder)) as reader:
            return next(filter(None, iter(reader.readLine, None)), None)

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def parquet_columns(self) -> list[str]:
        reader_class = getattr(self._jvm, _PARQUET_READER_CLASS)
        with closing(reader_class.open(self._configuration, self._path)) as reader:
            schema = reader.getFileMetaData().getSchema()
            return [
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            ]

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = getattr(self._jvm, _HADOOP_PATH_CLASS)(
            self._path.getParent(), f"_draft-{uuid4().hex}"
        )
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())
