from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from carbonstar.llm.cores import find_cluster_cores
from carbonstar.llm.embeddings import (
    StableHashing,
    embedding_groups,
    prune_redundant_cells,
)
from carbonstar.llm.tiles import build_tiles
from tests.llm.support import add_conflicting_columns, table
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_same_rows,
    find_connected_components,
    collect_rows,
    settings,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_expected_groups(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    groups = find_connected_components(np.argwhere(adjacency).tolist())
    group_ids = {member: min(group) for group in groups for member in group}
    return [
        (n, int(adjacency[n].sum()) - 1, group_ids[n], n == group_ids[n])
        for n in group_ids
    ]


@pytest.mark.parametrize("block_size", [512, 16])
def test_links_and_groups_match_brute_force(spark, block_size):
    rng = np.random.default_rng(3)
    random_vectors = rng.standard_normal((80, 24))
    cluster = random_vectors[0] + 0.13 * rng.standard_normal((70, 24))
    angles = 0.15 * np.arange(25)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 22)])
    duplicates = [cluster[[0] * 20], 3 * cluster[:5]]
    vectors = rng.permutation(np.vstack([random_vectors, cluster, *duplicates, chain]))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    high_recall_lsh = StableHashing(recall=1 - 1e-7)
    groups_df = embedding_groups(
        table(spark, rows, VECTOR_SCHEMA), high_recall_lsh, block_size
    )
    assert_same_rows(groups_df, compute_expected_groups(vectors, labels))


def test_clusters_with_dense_core_and_outliers_match_brute_force(spark):
    rng = np.random.default_rng(5)
    random_vectors = rng.standard_normal((40, 24))
    noise_scales = np.repeat([0.01, 0.08, 0.16], [120, 50, 30])[:, None]
    cluster = random_vectors[0] + noise_scales * rng.standard_normal((200, 24))
    vectors = rng.permutation(
        np.vstack([random_vectors, cluster, cluster[[0, 0, 150, 199]]])
    )
    labels = (rng.random(len(vectors)) < 0.3).astype(int)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    groups_df = embedding_groups(
        table(spark, rows, VECTOR_SCHEMA), StableHashing(recall=1 - 1e-7), 32
    )
    assert_same_rows(groups_df, compute_expected_groups(vectors, labels))


def test_links_all_near_duplicates_in_skewed_input_without_broadcast(spark):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((3_000, 32))
    vectors[::3] = vectors[0] + 0.02 * rng.standard_normal((1_000, 32))
    vectors_df = table(
        spark,
        [(n, vector, 1) for n, vector in enumerate(vectors.tolist())],
        VECTOR_SCHEMA,
    )
    expected = [
        (n, 0, n, True) if n % 3 else (n, 999, 0, n == 0) for n in range(len(vectors))
    ]
    with settings(spark, NO_BROADCAST_CONFIG):
        assert_same_rows(embedding_groups(vectors_df), expected)


def test_core_radius_is_half_the_threshold_angle(spark):
    def make_vector(angle_fraction: float, magnitude: float) -> list[float]:
        angle = angle_fraction * math.acos(0.98)
        return [magnitude * math.cos(angle), magnitude * math.sin(angle)]

    vector_specs = [
        (1, 0.0, 1.0),
        (2, 0.49, 1e300),
        (3, -0.49, 1e-300),
        (4, 0.51, 1.0),
        (5, -0.51, 1.0),
    ]
    rows = [
        ("fan", node, make_vector(angle_fraction, magnitude), node)
        for node, angle_fraction, magnitude in vector_specs
    ]
    rows += [("opposed", 6, [1.0, 0.0], 1), ("opposed", 7, [-1.0, 0.0], 1)]
    members_df = table(
        spark, rows, "crowd string, node long, embedding array<double>, copies long"
    )
    assert_same_rows(
        find_cluster_cores(members_df, ["crowd"], 0.98),
        [(1, 1, 5), (2, 1, 4), (3, 1, 3)],
    )


def test_tiles_cover_each_pair_once_unless_both_members_are_settled(spark):
    rows = [(1, 30, node, node >= 6, 24) for node in range(30)]
    rows += [(2, 20, node, True, 20) for node in range(30, 50)]
    schema = "cell int, cell_size int, node int, settled boolean, settled_size int"
    candidate_pairs = [
        tuple(sorted((left.node, right.node)))
        for tile in build_tiles(table(spark, rows, schema), block_size=4).collect()
        for left, right in combinations(tile.members, 2)
        if {left.block, right.block} == {tile.low, tile.high}
    ]
    assert sorted(candidate_pairs) == [
        (a, b) for a, b in combinations(range(30), 2) if a < 6
    ]


def test_projections_scale_with_vector_count_and_preserve_recall():
    assert (
        StableHashing().sized_for(0)
        == StableHashing().sized_for(100_000)
        == StableHashing()
    )
    rng = np.random.default_rng(6)
    lsh = StableHashing(projections=2).sized_for(5_000)
    vectors = normalize_vectors(rng.standard_normal((5_000, 256)))
    near_duplicates = normalize_vectors(
        vectors + 0.19 * normalize_vectors(rng.standard_normal(vectors.shape))
    )
    buckets = lsh.buckets(vectors)
    assert (buckets == lsh.buckets(near_duplicates)).any(axis=1).mean() > 0.995
    bucket_sizes = np.concatenate(
        [np.unique(table_buckets, return_counts=True)[1] for table_buckets in buckets.T]
    )
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / buckets.size < 1


def test_default_lsh_meets_recall_at_threshold_and_separates_orthogonal_vectors():
    rng = np.random.default_rng(4)
    lsh = StableHashing()
    vectors = normalize_vectors(rng.standard_normal((5_000, 64)))
    noise = rng.standard_normal((5_000, 64))
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    near_duplicates = 0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal
    assert (lsh.buckets(vectors) == lsh.buckets(near_duplicates)).any(
        axis=1
    ).mean() > 0.995
    assert (lsh.buckets(vectors) == lsh.buckets(orthogonal)).any(axis=1).mean() < 0.002


def test_prunes_cell_only_if_members_share_a_home_cell(spark):
    cells = {10: [1, 2, 3], 11: [1, 2, 3], 12: [1, 2], 13: [3, 4], 14: [4, 5], 15: [6]}
    rows = [(node, cell) for cell, nodes in cells.items() for node in nodes]
    retained_df = prune_redundant_cells(table(spark, rows, "node bigint, cell bigint"))
    expected = [(11, node, 11) for node in (1, 2, 3)] + [
        (14, node, 14) for node in (4, 5)
    ]
    assert_same_rows(
        retained_df.select("cell", "node", "home"),
        [*expected, (13, 3, 11), (13, 4, 14)],
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singleton_rows = [
        (10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 2),
    ]
    singleton_rows += [(33, [1.0, 2.0, 0.0], 1), (34, [1.0], 1), (None, [-1.0, 0.0], 1)]
    linked_rows = [(5, [1.0, 2.0], 1)] * 2 + [
        (None, [1e300, 2e300], 1),
        (7, [1e-300, 2e-300], 1),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, singleton_rows + linked_rows, VECTOR_SCHEMA),
        "node",
        "digest",
        "n_links",
    )
    expected = [(5, 3, 5, True)] * 2 + [(None, 3, 5, False), (7, 3, 5, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, *_ in singleton_rows]
    assert_same_rows(embedding_groups(vectors_df), expected)


def test_handles_empty_input(spark):
    assert collect_rows(embedding_groups(table(spark, [], VECTOR_SCHEMA))) == []
