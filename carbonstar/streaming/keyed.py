"""Merge-on-read table with one current row per key. Each batch appends only its changed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from carbonstar.operators.lookup import null_safe_join
from carbonstar.operators.ranking import latest
from carbonstar.plans.sizing import estimate_size_bytes
from carbonstar.sources.store import Table


@dataclass(frozen=True)
class KeyedTable:
    """A table deduplicated by ``keys`` on read, keeping the latest row by ``order``.

    Changes are appended. Once they outgrow the base data, the table is compacted to its current
    rows. This keeps it within about twice its compacted size, and compaction costs no more than
    the appends.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in ``keys_df``."""
        df = self.table.read()
        if keys_df is not None:
            df = null_safe_join(df, keys_df.select(*self.keys), self.keys, "left_semi")
        return latest(df, self.keys, self.order)

    def upsert(self, changes_df: DataFrame, metadata: Mapping[str, Any]) -> None:
        if not self.table.exists:
            self.table.replace(changes_df, notes={**metadata, "room": None})
            return
        # Measure only the latest write to avoid listing the table's other files on every batch.
        remaining_bytes = self.table.notes["room"]
        last_write_bytes = estimate_size_bytes(self.table.read_added())
        remaining_bytes = (
            last_write_bytes
            if remaining_bytes is None
            else remaining_bytes - last_write_bytes
        )
        if remaining_bytes > 0:
            self.table.append(changes_df, {**metadata, "room": remaining_bytes})
        else:
            compacted_df = latest(
                self.table.read().unionByName(changes_df), self.keys, self.order
            )
            self.table.replace(compacted_df, notes={**metadata, "room": None})
