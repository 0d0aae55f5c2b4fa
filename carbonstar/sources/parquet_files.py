"""Read source tables from Parquet files."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from carbonstar.sources.files import Location, list_input_files, escape_glob_path
from carbonstar.sources.schemas import SCHEMAS, require_columns


def read_parquet_table(
    spark: SparkSession, path: str, table: str, pin_files: bool = False
) -> DataFrame:
    """Read a Parquet file or directory using the table's declared schema.

    The columns of one sample file are validated first. Otherwise Spark would fill missing columns
    with nulls, and reports would silently show zeros.

    Spark refreshes a cached directory's file listing whenever the session writes to it. With
    ``pin_files``, the files are listed explicitly so that the DataFrame remains a fixed snapshot.
    """
    schema = SCHEMAS[table]
    reader = spark.read.schema(schema)
    df = reader.parquet(path)
    files = list_input_files(df)
    if len(files):
        sample_file = unquote(files[0])
        columns = {
            *Location(spark, sample_file).parquet_columns(),
            *re.findall(r"/(\w+)=", sample_file),
        }
        require_columns(table, [name.lower() for name in columns], sample_file)
        if pin_files and Location(spark, path).is_folder():
            paths = (escape_glob_path(unquote(uri)) for uri in files)
            df = reader.option("basePath", path).parquet(*paths)
    return df if df.columns == schema.names else df.select(*schema.names)
