"""Compare the members of hash buckets (cells) in tiles of bounded size, and group the matches.

A cell of any size is split into blocks, and each pair of blocks forms a tile that one task compares
independently. Instead of every matching pair, a tile emits one edge per member, to a member that it
is connected to within the tile. These edges yield the same connected components as the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonstar.llm.batches import sizes_to_offsets
from carbonstar.operators.components import connected_components
from carbonstar.operators.lookup import null_safe_join
from carbonstar.plans.lineage import materialize_to_parquet


@dataclass(frozen=True)
class Tile:
    """A tile's ``row`` index in its batch, and its slice of the batch's flattened members.

    ``left`` and ``right`` hold the tile-local indices of its two blocks, which may be the same.
    """

    row: int
    members: slice
    left: np.ndarray
    right: np.ndarray

    def pairs(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a ``left`` by ``right`` match matrix to unique pairs of tile-local indices."""
        rows, columns = np.nonzero(matches)
        if self.left is self.right:
            upper_triangle = rows < columns
            rows = rows[upper_triangle]
            columns = columns[upper_triangle]
        return self.left[rows], self.right[columns]

    def roots(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Return the smallest batch index in each member's component, using union-find."""
        parent = np.arange(self.members.stop - self.members.start)
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            unmerged = parent[src] != parent[dst]
            src = parent[src[unmerged]]
            dst = parent[dst[unmerged]]
        return parent + self.members.start


def filter_shared_cells(entries: DataFrame, having: Column | None = None) -> DataFrame:
    """Keep entries whose ``cell`` has more than one member, and add ``cell_size``.

    ``having`` is an additional aggregate condition that each cell must satisfy.
    """
    size = F.count("*")
    condition = size > 1 if having is None else (size > 1) & having
    cell_sizes = entries.groupBy("cell").agg(F.when(condition, size).alias("cell_size"))
    return null_safe_join(
        entries, materialize_to_parquet(cell_sizes.dropna(), "cells"), ["cell"]
    )


def build_tiles(
    entries: DataFrame,
    block_size: int,
    payload: Sequence[str] = (),
    shared: Sequence[str] = (),
) -> DataFrame:
    """Return one row per tile, with the ``shared`` columns and an array of its ``members``.

    ``entries`` come from ``filter_shared_cells``. Each member holds its ``node``, which must be
    unique within its cell, and the ``payload`` columns. Members are hash-partitioned into blocks of
    about ``block_size``.

    Members may be flagged as ``settled``, with their count per cell in ``settled_size``. They are
    compared with all other members, but not with each other.
    """
    if "settled" not in entries.columns:
        entries = entries.withColumns(
            {"settled": F.lit(False), "settled_size": F.lit(0)}
        )
    is_settled = F.col("settled")
    node_hash = F.xxhash64("node")
    unsettled_blocks = F.ceil((F.col("cell_size") - F.col("settled_size")) / block_size)
    settled_blocks = F.ceil(F.col("settled_size") / block_size)
    block_offset = F.when(is_settled, unsettled_blocks).otherwise(0)
    num_blocks = F.when(is_settled, settled_blocks).otherwise(unsettled_blocks)
    num_replicas = unsettled_blocks + F.when(is_settled, 0).otherwise(settled_blocks)
    replicated = entries.withColumn(
        "block", block_offset + F.pmod(node_hash, num_blocks)
    ).withColumn(
        "other",
        F.explode(F.when(num_replicas > 0, F.sequence(F.lit(0), num_replicas - 1))),
    )
    low = F.least("block", "other")
    high = F.greatest("block", "other")
    return replicated.groupBy(
        "cell", *shared, low.alias("low"), high.alias("high")
    ).agg(F.collect_list(F.struct("node", "block", *payload)).alias("members"))


def unpack_tiles(batch: pa.RecordBatch) -> tuple[pa.StructArray, Iterator[Tile]]:
    """Unpack a batch of ``build_tiles`` rows into flattened members and an iterator of tiles."""
    members = batch["members"].flatten()
    offsets = sizes_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
    block_ids = members.field("block").to_numpy()

    def iter_tiles() -> Iterator[Tile]:
        for row, (low, high) in enumerate(
            zip(batch["low"].to_pylist(), batch["high"].to_pylist())
        ):
            tile_slice = slice(offsets[row], offsets[row + 1])
            left = np.flatnonzero(block_ids[tile_slice] == low)
            yield Tile(
                row,
                tile_slice,
                left,
                left if low == high else np.flatnonzero(block_ids[tile_slice] == high),
            )

    return members, iter_tiles()


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component`` and ``component_id``, the component's minimum ``first_id``.

    ``edges`` has the endpoint columns ``a`` and ``b``. An isolated node is its own component.
    """
    connected_nodes = connected_components(edges).join(
        nodes.select("node", "first_id"), "node"
    )
    connected_nodes = materialize_to_parquet(connected_nodes, "components")
    component_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = null_safe_join(
        connected_nodes.drop("first_id"), component_ids, ["component"]
    )
    return nodes.join(assignments, "node", "left").withColumns(
        {
            "component": F.coalesce("component", "node"),
            "component_id": F.coalesce("component_id", "first_id"),
        }
    )
