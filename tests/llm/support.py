"""Helpers for building small synthetic corpora with realistic edge cases."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.llm.batches import ddl_to_arrow_type
from carbonstar.llm.inputs import TOKENIZER_FOLDER_VARIABLE

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba de fi go ku la mé ni or pu ra sü ti ve wo yz".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading,   inner  and trailing   ",
    "lines\n\n\nand\r\nends \n ",
    "ÉCOLE İstanbul ΟΔΟΣ straße 漢字かな 😀🎉 e\u0301",
    "no\u00a0break \u00a0 thin\u2009space \u3000wide \u0085next \u2028line",
    "\ufeffmark\x00nul\x1f\x7f \ufffd",
    "it's they're I'LL 'quoted' 12,345.67 a1b2",
]


def prose(seed: int, words: int = 80) -> str:
    """Generate synthetic sentences with no repeated word 5-grams."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choice([*" " * 9, ", ", ". ", ".\n"]) for word in random_words
    ).strip()


def make_rows_with_edge_case_ids(texts: Sequence[str | None]) -> list[tuple]:
    """Return one row per text, plus a duplicate row, a duplicate ID and two rows with null IDs."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (0, texts[-1]), (None, texts[-1]), (None, None)]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    arrow_table = pa.Table.from_struct_array(
        pa.array(list(rows), ddl_to_arrow_type(schema))
    )
    return spark.createDataFrame(arrow_table, schema)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in ("record_0", "a.b", *names)}
    )


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ[TOKENIZER_FOLDER_VARIABLE], name)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
