"""Tables hash-partitioned on one column, so that key lookups skip unrelated data."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.sources.store import Table

# Enough slots to make hash collisions between calendar days uncommon.
NUM_SLOTS = 8_192
NUM_SHARDS = 16


class ShardedTable:
    """A ``Table`` that hashes each ``key`` value to a fixed slot, regardless of table size.

    Slots are distributed across a few partitions (shards), and files are sorted by slot. Reading
    specific slots prunes the other shards and uses Parquet statistics to skip the pages of other
    slots. This avoids the many small files that partitioning directly by key would create.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self._table = Table(spark, path, partition_by="shard", sort_by="slot")
        self._key = key

    @property
    def exists(self) -> bool:
        return self._table.exists

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._table.notes

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct slots that the keys in ``df`` hash to."""
        return [slot for (slot,) in df.select(self._slot()).distinct().collect()]

    def read(self, slots: Collection[int] | None = None) -> DataFrame:
        if slots is None:
            return self._table.read().drop("shard", "slot")
        df = self._table.read({slot % NUM_SHARDS for slot in slots})
        slot_filter = f"slot IN ({', '.join(map(str, slots))})" if slots else "false"
        return df.filter(slot_filter).drop("shard", "slot")

    def append(
        self, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> ShardedTable:
        self._table.append(self._laid_out(df), notes)
        return self

    def replace(
        self, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> ShardedTable:
        self._table.replace(self._laid_out(df), notes=notes)
        return self

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(NUM_SLOTS)).cast("int")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        # Rebalance to limit the files per shard and split large shards across tasks.
        sharded_df = df.withColumn("slot", self._slot()).withColumn(
            "shard", F.col("slot") % NUM_SHARDS
        )
        return sharded_df.hint("rebalance", "shard")
