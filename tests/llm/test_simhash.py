from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carbonstar.llm import queries
from carbonstar.llm.pigeonhole import (
    Partition,
    optimize_thresholds,
    build_hamming_edges,
    plan_partitions,
)
from carbonstar.llm.simhash import simhash_groups, without_near_copies
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    add_conflicting_columns,
    prose,
    table,
    make_rows_with_edge_case_ids,
)
from tests.support import assert_same_rows, find_connected_components, collect_rows


def compute_expected_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(values, distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def fingerprints(spark, values):
    return table(spark, [(value,) for value in values], "node bigint")


@pytest.fixture(scope="module")
def clustered() -> list[int]:
    """Generate clustered signed fingerprints by repeatedly flipping bits from three seed values."""
    rng = random.Random(7)
    values = [0, 2**64 - 1, 0x0123456789ABCDEF]
    while len(values) < 400:
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return sorted({value - 2**63 for value in values})


def test_duplicate_report_matches_brute_force(spark, tmp_path):
    near_duplicates = [f"{prose(1, 600)} {prose(seed, seed % 5)}" for seed in range(40)]
    long_text = "a b " * 40_000
    rows = make_rows_with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            long_text,
            *map(prose, range(20)),
            *near_duplicates,
            *near_duplicates[:1] * 30,
        ]
    )
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    doc_fingerprints = [
        (doc_id, compute_expected_fingerprint(text)) for doc_id, text in rows
    ]
    distinct = {value for _, value in doc_fingerprints}
    assert find_pairs_within_distance(distinct, 2)
    min_doc_ids = {
        value: min(
            id_
            for id_, fingerprint in doc_fingerprints
            if fingerprint in component and id_ is not None
        )
        for component in find_connected_components(
            [*find_pairs_within_distance(distinct, 2), *zip(distinct, distinct)]
        )
        for value in component
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[value])
        for doc_id, value in doc_fingerprints
    ]
    assert_same_rows(queries.simhash_duplicates(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("distance, count", [(0, 1), (2, 2), (2, 5), (3, 2), (5, 3)])
def test_planned_partitions_yield_same_components_as_brute_force(
    spark, clustered, distance, count
):
    nodes = fingerprints(spark, clustered)
    partitions = plan_partitions(nodes, distance, count)
    assert sorted(bit for part in partitions for bit in part.bits) == list(range(64))
    assert sum(part.threshold for part in partitions) == distance - count + 1
    edges = collect_rows(build_hamming_edges(nodes, distance, partitions, block_size=4))
    assert find_connected_components(edges) == find_connected_components(
        find_pairs_within_distance(clustered, distance)
    )


@pytest.mark.parametrize("thresholds", [(0, 0, 0), (1, -1, 0), (-1, -1, 2)])
def test_any_threshold_allocation_preserves_components(spark, clustered, thresholds):
    partitions = [
        Partition(tuple(range(n, 64, 3)), threshold)
        for n, threshold in enumerate(thresholds)
    ]
    edges = collect_rows(
        build_hamming_edges(fingerprints(spark, clustered), 2, partitions)
    )
    assert find_connected_components(edges) == find_connected_components(
        find_pairs_within_distance(clustered, 2)
    )


def test_correlated_bits_share_partition_with_lower_threshold(spark):
    rng = random.Random(8)
    even_mask = 0x5555555555555555
    values = {
        rng.getrandbits(64) & ~even_mask | rng.choice([0, even_mask])
        for _ in range(20_000)
    }
    partitions = plan_partitions(fingerprints(spark, [v - 2**63 for v in values]), 2, 2)
    assert {frozenset(part.bits): part.threshold for part in partitions} == {
        frozenset(range(0, 64, 2)): -1,
        frozenset(range(1, 64, 2)): 2,
    }


@pytest.mark.parametrize("seed", range(5))
def test_threshold_allocation_minimizes_cost(seed):
    costs = np.random.default_rng(seed).exponential(size=(4, 6)).cumsum(axis=1).tolist()
    candidates = (
        allocation
        for allocation in product(range(-1, 6), repeat=4)
        if sum(allocation) == 5 - 4 + 1
    )
    best = min(
        candidates,
        key=lambda allocation: sum(c[t] for c, t in zip(costs, allocation) if t >= 0),
    )
    assert optimize_thresholds(costs, 5) == best


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [
        (1, prose(1)),
        (2, prose(2)),
        (2, prose(3)),
        (None, prose(4)),
        (4, None),
    ]
    duplicates = [
        expected[0],
        expected[3],
        (3, prose(1) + " "),
        (None, prose(2)),
        (4, prose(3)),
        (5, " "),
    ]
    documents = add_conflicting_columns(
        table(spark, duplicates + expected), "node", "identity_0", "component", "wins"
    )
    deduplicated = without_near_copies(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert collect_rows(simhash_groups(table(spark, []))) == []


def test_tie_break_for_same_id_and_text_ignores_row_order(spark):
    rows = [(1, prose(1), source) for source in ("news", None, "forum", "books")]
    tags = F.create_map(F.lit("from"), "source")
    dfs = (
        table(spark, ordered_rows, f"{DOCUMENT_SCHEMA}, source string")
        for ordered_rows in (rows, rows[::-1])
    )
    forward_df, reversed_df = (
        without_near_copies(df.withColumn("tags", tags)) for df in dfs
    )
    assert len(forward_rows := forward_df.collect()) == 1
    assert forward_rows == reversed_df.collect()
