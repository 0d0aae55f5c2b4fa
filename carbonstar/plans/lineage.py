"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from carbonstar.sources.files import Location

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_dirs: ContextVar[list[Location]] = ContextVar("scratch_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's configured checkpoint directory.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="carbonstar-")
    Location(spark, temp_dir).remove_at_exit()
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/carbonstar/{prefix}-{uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputing a result that is read multiple times."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, for use in a join with a large table.

    Unlike a checkpoint, the files have a known size, so Spark can broadcast a small result without
    first shuffling the large side. The output goes to a new, randomly named directory that is
    deleted when the application or the enclosing ``scratch`` block exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    directory = Location(spark, path)
    directory.remove_at_exit()
    _scratch_dirs.get([]).append(directory)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch() -> Iterator[None]:
    """Delete this block's ``materialize_to_parquet`` output on exit. Use in long-running jobs."""
    directories: list[Location] = []
    token = _scratch_dirs.set(directories)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for directory in directories:
            directory.remove_early()
