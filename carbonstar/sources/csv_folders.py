"""Read and write star schema tables as folders of semicolon-separated UTF-8 CSVs with headers."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carbonstar.plans.parallel import run_concurrently
from carbonstar.sources.files import Location, list_input_files, escape_glob_path
from carbonstar.sources.schemas import (
    SCHEMAS,
    SourceError,
    require_columns,
    get_text_columns,
)

SEPARATOR = ";"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

Header = tuple[str, ...]


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect options that vary between producers.

    ``aliases`` maps header names to this library's column names. ``escape`` is the character that
    escapes a quote inside a quoted value. ``multi_line`` indicates whether values contain line
    breaks, which prevents Spark from splitting a file across tasks. If unset, it is detected with
    an extra pass over the files.
    """

    aliases: Mapping[str, str] = field(default_factory=dict)
    escape: str = '"'
    multi_line: bool | None = None

    def columns_of(self, header: Header) -> list[str]:
        aliases = {name.lower(): column for name, column in self.aliases.items()}
        return [aliases.get(name, name) for name in header]

    def names_of(self, column: str) -> list[str]:
        return [
            column,
            *(
                name.lower()
                for name, target in self.aliases.items()
                if target == column
            ),
        ]

    def may_continue(self, line: Column) -> Column:
        """Return whether a quoted value may continue onto the next line."""
        escape = re.escape(self.escape)
        escape_pattern = '""' if self.escape == '"' else f"{escape}."
        field_pattern = f'(?:"(?:[^"{escape}]++|{escape_pattern})*+"|[^";][^;]*+)?+'
        return line.contains('"') & ~line.rlike(
            rf"(?s)\A{field_pattern}(?:;{field_pattern})*+\z"
        )

    def options(self) -> dict[str, str | bool]:
        return {
            "sep": SEPARATOR,
            "header": True,
            "encoding": "UTF-8",
            "escape": self.escape,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


def write_csv(df: DataFrame, folder: str, csv_format: CsvFormat = CsvFormat()) -> None:
    """Append ``df`` to a folder as new CSV files. Strings are written unchanged."""
    df.write.mode("append").options(**csv_format.options()).csv(folder)


def read_csv_table(
    spark: SparkSession, folder: str, table: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read a star schema table, resolving each file's columns from its own header.

    Spark resolves CSV columns by position, so files are grouped by layout and each group is read
    separately. Extra columns are ignored and empty strings become null. A fact's ``loaded_at`` is
    the modification time of its file.
    """
    files_by_layout = _group_files_by_layout(
        spark, folder, get_text_columns(table)[0], csv_format
    )
    if not files_by_layout:
        raise SourceError(f"table {table}: {folder} holds no CSV file with a header")
    layout_dfs = []
    for (header, multi_line), paths in files_by_layout.items():
        schema, columns = map_header_to_schema(table, header, csv_format, paths[0])
        reader = spark.read.schema(schema).options(
            **csv_format.options(), multiLine=multi_line
        )
        layout_dfs.append(
            reader.csv([escape_glob_path(path) for path in paths]).select(*columns)
        )
    return reduce(DataFrame.unionByName, layout_dfs)


def map_header_to_schema(
    table: str, header: Header, csv_format: CsvFormat, path: str
) -> tuple[StructType, list[Column]]:
    """Return the read schema for a lowercase header and its projection onto the table's columns."""
    columns = csv_format.columns_of(header)
    require_columns(table, columns, path, but_not=["loaded_at"])
    field_names = [
        name if header.count(name) == 1 else f"{name} {i}"
        for i, name in enumerate(header)
    ]
    column_exprs = {
        column: F.lit(None).cast("string") for column in get_text_columns(table)
    }
    for name, column in zip(field_names, columns):
        column_exprs[column] = F.nullif(
            F.col(f"`{name.replace('`', '``')}`"), F.lit("")
        )
    column_exprs["loaded_at"] = F.col("_metadata.file_modification_time")

    schema = StructType([StructField(name, StringType()) for name in field_names])
    return schema, [
        column_exprs[column].alias(column) for column in SCHEMAS[table].names
    ]


def _group_files_by_layout(
    spark: SparkSession, folder: str, key_col: str, csv_format: CsvFormat
) -> dict[tuple[Header, bool], list[str]]:
    lines = spark.read.text(folder)

    def read_declared_layout(uri: str) -> tuple[str, str | None, bool]:
        return uri, Location(spark, unquote(uri)).first_line(), csv_format.multi_line

    if csv_format.multi_line is None:
        layouts = _detect_file_layouts(lines, key_col, csv_format).collect()
    else:
        layouts = run_concurrently(spark, read_declared_layout, list_input_files(lines))
    files_by_layout = defaultdict(list)
    for uri, first_line, multi_line in sorted(layouts):
        if first_line is not None:
            header_line = first_line.lower().removeprefix(BYTE_ORDER_MARK)
            (header,) = csv.reader([header_line], delimiter=SEPARATOR)
            files_by_layout[tuple(header), multi_line].append(unquote(uri))
    return files_by_layout


def _detect_file_layouts(
    lines: DataFrame, key_col: str, csv_format: CsvFormat
) -> DataFrame:
    """Detect, on the executors, each file's first line and whether it has multiline values.

    Returns one small row per file, comparable in size to a file listing. Lines that lack the key
    column's name cannot be headers and are collapsed into a single empty line.
    """
    line = F.lower("value")
    in_first_block = F.expr("_metadata.file_block_start = 0")
    is_header_candidate = in_first_block & reduce(
        or_, map(line.contains, csv_format.names_of(key_col))
    )
    return (
        lines.filter("value != ''")
        .select(
            "_metadata.file_path",
            F.when(is_header_candidate, line).otherwise("").alias("line"),
            F.when(in_first_block, F.monotonically_increasing_id()).alias("position"),
            csv_format.may_continue(F.col("value")).alias("continues"),
        )
        .groupBy("file_path", "line")
        .agg(F.min("position").alias("position"), F.max("continues").alias("continues"))
        .groupBy("file_path")
        .agg(F.coalesce(F.min_by("line", "position"), F.lit("")), F.max("continues"))
    )
