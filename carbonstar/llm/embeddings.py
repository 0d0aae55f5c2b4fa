"""Group near-duplicate embeddings using Euclidean p-stable locality-sensitive hashing (LSH).

Follows Datar, Immorlica, Indyk and Mirrokni (2004). Unit vectors with cosine similarity c are
``sqrt(2 - 2c)`` apart. Each hash table projects them onto a few Gaussian directions and divides
each projection into fixed-width bins. Vectors in the same bins share a bucket, and candidates
within a bucket are verified exactly.

Exact duplicates are hashed once. Only ids are shuffled to find buckets with multiple members, and
vectors are joined back for those buckets alone. Near-duplicates collide in most tables, so a bucket
is skipped if its members all share another primary bucket (``home``, the largest bucket containing
a vector). In oversized buckets, vectors near a common centroid are compared with that centroid
instead of pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonstar.llm.cores import find_cluster_cores
from carbonstar.llm.tiles import (
    filter_shared_cells,
    build_tiles,
    unpack_tiles,
    with_components,
)
from carbonstar.operators.lookup import null_safe_join
from carbonstar.plans.lineage import materialize_to_parquet

BLOCK_SIZE = 512

# Vectors and directions are quantized to multiples of this for hashing. Their dot products are then
# exact in any summation order, so bucket assignment is deterministic across batches and machines.
_GRID = 2.0**-18


@dataclass(frozen=True)
class StableHashing:
    """LSH tables in which a pair at ``min_cosine`` collides with probability ``recall``.

    More similar pairs are more likely to collide. With the defaults, two unrelated vectors collide
    in a given table about twice in a million. Each additional projection divides that rate by 3.7
    and requires 20% more tables.
    """

    min_cosine: float = 0.98
    recall: float = 0.999
    projections: int = 10
    step: float = 1.0
    seed: int = 0
    _drawn: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @property
    def tables(self) -> int:
        collision_prob = self._same_step(self.min_cosine) ** self.projections
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))

    def sized_for(self, vectors: int) -> StableHashing:
        """Return a copy sized for at most about one random collision per vector and table.

        Recall is unchanged. With a fixed projection count, random collisions grow quadratically.
        """
        min_projections = math.ceil(
            math.log(max(vectors, 1)) / -math.log(self._same_step(0.0))
        )
        return replace(self, projections=max(self.projections, min_projections))

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit bucket id in each table for each row of ``unit_vectors``."""
        directions, shifts, multipliers = self._functions(unit_vectors.shape[1])
        projected = (_quantize(unit_vectors) @ directions).reshape(
            len(unit_vectors), *shifts.shape
        )
        return (
            np.floor(projected / self.step + shifts).astype(np.int64) * multipliers
        ).sum(axis=2)

    def _same_step(self, cosine: float) -> float:
        """Return the collision probability of a single projection at this cosine similarity."""
        ratio = self.step / max(math.sqrt(2 - 2 * cosine), _GRID)
        correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
        return math.erf(ratio / math.sqrt(2)) - correction

    def _functions(self, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng(self.seed)
            shape = (self.tables, self.projections)
            self._drawn[dimensions] = (
                _quantize(rng.standard_normal((dimensions, math.prod(shape)))),
                rng.random(shape),
                rng.integers(1 << 63, size=shape) | 1,
            )
        return self._drawn[dimensions]


def embedding_groups(
    vectors: DataFrame,
    hashing: StableHashing | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding, label`` row.

    Two rows are linked if they have the same label and dimension, share a bucket or cluster core,
    and have a double-precision cosine similarity of at least ``hashing.min_cosine``. ``n_links``
    counts the other rows linked directly. ``component_id`` is the smallest id in the connected
    component, and rows with that id are marked ``kept``.

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or
    non-finite element. Duplicate rows are linked to each other. A null id links like any other, but
    becomes the component id only if the component has no other id. Other columns are ignored.

    ``hashing`` is sized for the largest label. Candidate pairs are never emitted. A group of n
    distinct near-duplicates takes O(n) work as long as they lie within half the allowed angle of
    its centroid. To keep counts exact, each remaining member is compared with its whole bucket, in
    tiles of ``block_size``.
    """
    rows_df = vectors.select(
        "vec_id", "label", "embedding", _embedding_digest().alias("digest")
    )
    distinct_df = materialize_to_parquet(
        rows_df.filter(_is_comparable())
        .groupBy("digest")
        .agg(
            F.any_value("label").alias("label"),
            F.any_value("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    (max_label_size,) = distinct_df.groupBy("label").count().agg(F.max("count")).first()
    hashing = (hashing or StableHashing()).sized_for(max_label_size or 0)
    embeddings_df = distinct_df.select(
        "node", "label", "embedding", "copies"
    ).withColumn("dimensions", F.size("embedding"))
    entries_df = (
        embeddings_df.select(
            "node", "embedding", F.xxhash64("label", "dimensions").alias("space")
        )
        .mapInArrow(
            partial(_hash_batches, hashing),
            "node long, space long, buckets array<long>",
        )
        .select("node", "space", F.posexplode("buckets").alias("table", "bucket"))
        .select("node", "table", F.xxhash64("space", "table", "bucket").alias("cell"))
    )
    edges_df = materialize_to_parquet(
        _build_edges(
            prune_redundant_cells(entries_df), embeddings_df, hashing, block_size
        ),
        "links",
    )

    degrees_df = edges_df.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes_df = with_components(
        distinct_df.drop("label", "embedding"), edges_df.select("a", "b")
    )
    joined_df = null_safe_join(
        rows_df.select("vec_id", "digest"),
        nodes_df.join(degrees_df, "node", "left"),
        ["digest"],
        "left",
    )
    return joined_df.selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    ).withColumn("kept", F.expr("vec_id <=> component_id"))


def prune_redundant_cells(entries_df: DataFrame) -> DataFrame:
    """Return entries of shared cells, with each ``node``'s largest cell as ``home, home_size``.

    A cell is dropped if all its members have the same other cell as ``home``, since they are
    compared there. Any two nodes that shared a cell still share one after pruning.
    """
    largest_cell = F.max(F.struct("cell_size", "cell")).over(Window.partitionBy("node"))
    assigned_df = (
        filter_shared_cells(entries_df)
        .withColumn("largest", largest_cell)
        .selectExpr(
            *entries_df.columns,
            "largest.cell AS home",
            "largest.cell_size AS home_size",
        )
    )
    is_needed = F.expr("min(home) != max(home) OR min(home) = cell")
    return filter_shared_cells(
        materialize_to_parquet(assigned_df, "entries"), having=is_needed
    )


def _build_edges(
    entries_df: DataFrame, vectors: DataFrame, hashing: StableHashing, block_size: int
) -> DataFrame:
    """Return ``a, b, links`` edges spanning each group. ``links`` sums to each ``a``'s degree."""
    oversized_df = entries_df.filter(
        f"cell_size > {block_size} AND home_size > {block_size}"
    )
    edge_dfs = []
    if oversized_df.isEmpty():
        members_df = entries_df.join(vectors, "node").withColumn("core", F.col("node"))
    else:
        clusters_df = _assign_candidate_clusters(oversized_df).join(vectors, "node")
        cores_df = find_cluster_cores(
            clusters_df, ["crowd", "label", "dimensions"], hashing.min_cosine
        )
        edge_dfs.append(cores_df.selectExpr("node AS a", "core AS b", "links"))
        members_df = _with_cores(entries_df, oversized_df, cores_df.drop("links")).join(
            vectors, "node"
        )
    tiles_df = build_tiles(
        members_df,
        block_size,
        payload=["embedding", "copies", "home", "core"],
        shared=["label", "dimensions", "table"],
    )
    edge_dfs.append(
        tiles_df.mapInArrow(
            partial(_link_similar_vectors, hashing), "a long, b long, links long"
        )
    )
    return (
        reduce(DataFrame.union, edge_dfs)
        .groupBy("a", "b")
        .agg(F.sum("links").alias("links"))
    )


def _assign_candidate_clusters(oversized_df: DataFrame) -> DataFrame:
    """Assign each ``node`` a cluster id, ``crowd``: the largest ``home`` among its bucket's nodes.

    The bucket used is the node's own primary bucket. This regroups near-duplicates that bin
    boundaries split across several primary buckets.
    """
    cluster_id = F.max(F.struct("home_size", "home"))["home"].alias("crowd")
    primary_df = oversized_df.filter("cell = home")
    return null_safe_join(
        primary_df, oversized_df.groupBy("cell").agg(cluster_id), ["cell"]
    ).select("node", "crowd")


def _with_cores(
    entries_df: DataFrame, oversized_df: DataFrame, cores_df: DataFrame
) -> DataFrame:
    """Add ``core`` (default: the node) and flag each oversized cell's largest as ``settled``."""
    core_sizes_df = oversized_df.join(cores_df, "node").groupBy("cell", "core").count()
    largest_cores_df = core_sizes_df.groupBy("cell").agg(
        F.max(F.struct("count", "core")).alias("main")
    )
    joined_df = null_safe_join(
        entries_df,
        materialize_to_parquet(largest_cores_df, "main-cores"),
        ["cell"],
        "left",
    )
    return joined_df.join(cores_df, "node", "left").selectExpr(
        *entries_df.columns,
        "coalesce(core, node) AS core",
        "coalesce(core = main.core, false) AS settled",
        "coalesce(main.count, 0) AS settled_size",
    )


def _is_comparable() -> Column:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _embedding_digest() -> Column:
    """Return a null-aware 128-bit hash of the label and vector. Spark's hash alone skips nulls."""
    parts = (F.isnull("label"), "label", F.size("embedding"), "embedding")
    return F.struct(
        *(F.xxhash64(F.lit(half), *parts).alias(half) for half in ("high", "low"))
    )


def _hash_batches(
    hashing: StableHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            sub_batch = batch.filter(lengths == length)
            values = sub_batch["embedding"].flatten().to_numpy().reshape(-1, length)
            buckets = hashing.buckets(_l2_normalize_rows(values))
            offsets = np.arange(0, buckets.size + 1, buckets.shape[1], dtype=np.int32)
            bucket_lists = pa.ListArray.from_arrays(offsets, buckets.ravel())
            yield sub_batch.select(["node", "space"]).append_column(
                "buckets", bucket_lists
            )


def _link_similar_vectors(
    hashing: StableHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked member ``a`` of a tile with its root ``b`` and link count in that tile.

    Each pair is counted once: in its primary bucket if both nodes have the same one, otherwise in
    the first table where they collide. Pairs within a core are counted by ``find_cluster_cores``.
    """
    for batch in batches:
        members, tiles = unpack_tiles(batch)
        nodes = members.field("node").to_numpy()
        copies = members.field("copies").to_numpy()
        vectors = members.field("embedding")
        tables = batch["table"].to_pylist()
        primary_cells = members.field("home").to_numpy()
        cells = batch["cell"].to_pylist()
        cores = members.field("core").to_numpy()
        roots = np.arange(len(nodes))
        links = np.zeros(len(nodes), np.int64)
        for tile in tiles:
            tile_vectors = vectors[tile.members]
            tile_cores = cores[tile.members]
            unit_vectors = _l2_normalize_rows(
                tile_vectors.flatten().to_numpy().reshape(len(tile_vectors), -1)
            )
            is_similar = (
                unit_vectors[tile.left] @ unit_vectors[tile.right].T
                >= hashing.min_cosine
            )
            left, right = tile.pairs(
                is_similar & (tile_cores[tile.left, None] != tile_cores[tile.right])
            )
            if not len(left):
                continue
            tile_primary_cells = primary_cells[tile.members]
            same_primary = tile_primary_cells[left] == tile_primary_cells[right]
            should_count = same_primary & (tile_primary_cells[left] == cells[tile.row])
            if len(unseen := np.flatnonzero(~same_primary)):
                for prior_buckets in hashing.buckets(unit_vectors).T[
                    : tables[tile.row]
                ]:
                    unseen = unseen[
                        prior_buckets[left[unseen]] != prior_buckets[right[unseen]]
                    ]
                should_count[unseen] = True
            left = left[should_count]
            right = right[should_count]
            for src, dst in ((left, right), (right, left)):
                np.add.at(links[tile.members], src, copies[tile.members][dst])
            roots[tile.members] = tile.roots(left, right)
        yield pa.record_batch({"a": nodes, "b": nodes[roots], "links": links}).filter(
            links > 0
        )


def _l2_normalize_rows(values: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, rescaling first so squares do not overflow or underflow."""
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _GRID) * _GRID
