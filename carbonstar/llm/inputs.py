"""Readers for corpus tables and tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the file or directory ``<root>/<name>.parquet`` from any storage Spark supports."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``.

    The file is read on the driver and its contents are shipped with the tasks.
    """
    return Path(
        path or Path(os.environ[TOKENIZER_FOLDER_VARIABLE], default_name)
    ).read_bytes()
