"""Link 64-bit fingerprints within a Hamming distance using the generalized pigeonhole principle.

Follows Qin et al. ("GPH: Similarity Search in Hamming Space", 2018). The bits are split into m
partitions, with thresholds of at least -1 that sum to ``distance - m + 1``. Any two fingerprints
within the distance are then within the threshold on at least one partition. Every valid allocation
finds all edges; dataset statistics are only used to minimize the number of candidates to verify.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonstar.llm.tiles import filter_shared_cells, build_tiles, unpack_tiles

BITS = 64
BLOCK_SIZE = 1_024

# Width of the bit slices whose exact histograms are used to estimate candidate counts.
_SLICE_BITS = 8


@dataclass(frozen=True)
class Partition:
    """Bit positions and their Hamming distance threshold. A threshold of -1 skips the partition."""

    bits: tuple[int, ...]
    threshold: int


def plan_partitions(
    fingerprints: DataFrame, distance: int, num_partitions: int
) -> list[Partition]:
    """Choose bit partitions and their thresholds for the distinct fingerprints in ``node``."""
    if not 0 <= distance < BITS or not 1 <= num_partitions <= BITS:
        raise ValueError(
            f"the distance must be below {BITS}, with 1 to {BITS} partitions"
        )
    cooccurrences = _sum_over_batches(
        fingerprints, _count_bit_cooccurrences, (BITS + 1, BITS + 1)
    )
    row_count = cooccurrences[BITS, BITS]
    groups = group_correlated_bits(cooccurrences / max(row_count, 1), num_partitions)
    slices = [
        (group_idx, bits[start : start + _SLICE_BITS])
        for group_idx, bits in enumerate(groups)
        for start in range(0, len(bits), _SLICE_BITS)
    ]
    histogram_fn = partial(_compute_histograms, [bits for _, bits in slices])
    histograms = _sum_over_batches(
        fingerprints, histogram_fn, (len(slices), 1 << _SLICE_BITS)
    ) / max(row_count, 1)

    costs = []
    for i, bits in enumerate(groups):
        distributions = (
            _distance_distribution(h)
            for (group_idx, _), h in zip(slices, histograms)
            if group_idx == i
        )
        # Assume slices are independent, which is most accurate when correlated bits share a slice.
        distance_probs = np.pad(reduce(np.convolve, distributions), (0, distance))[
            : distance + 1
        ]
        probe_counts = [
            float(math.comb(len(bits), num_flips)) for num_flips in range(distance + 1)
        ]
        costs.append(np.cumsum(row_count * distance_probs + probe_counts).tolist())
    return [
        Partition(*pair) for pair in zip(groups, optimize_thresholds(costs, distance))
    ]


def group_correlated_bits(
    cooccurrence_rates: np.ndarray, num_groups: int
) -> list[tuple[int, ...]]:
    """Split bits into groups of roughly equal size by greedily adding the most correlated bit.

    ``cooccurrence_rates[i, j]`` is the fraction of fingerprints with both bits i and j set.
    """
    joint_probs = cooccurrence_rates[:BITS, :BITS]
    mean = joint_probs.diagonal()
    std = np.maximum(np.sqrt(mean * (1 - mean)), 1e-9)
    abs_corr = np.abs(joint_probs - np.outer(mean, mean)) / np.outer(std, std)
    np.fill_diagonal(abs_corr, 0)
    unassigned, groups = list(range(BITS)), []
    for remaining in range(num_groups, 0, -1):
        size = len(unassigned) // remaining
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].max(axis=1).argmax())
            )
        groups.append(tuple(group))
    return groups


def optimize_thresholds(
    costs: Sequence[Sequence[float]], distance: int
) -> tuple[int, ...]:
    """Find the thresholds that minimize total cost using dynamic programming.

    ``costs[i][t]`` is the cost of threshold t on partition i. Threshold t uses t + 1 units of a
    budget of ``distance + 1``, and -1 costs nothing. The table stores the optimal allocation of
    each budget across the partitions processed so far.
    """
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for partition_costs in costs:
        cost_by_units = [0.0, *partition_costs]
        best = {
            budget: min(
                (
                    cost + cost_by_units[budget - spent],
                    (*thresholds, budget - spent - 1),
                )
                for spent, (cost, thresholds) in best.items()
                if spent <= budget
            )
            for budget in range(distance + 2)
        }
    return best[distance + 1][1]


def build_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    partitions: Sequence[Partition],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges ``a, b`` between the distinct fingerprints in ``node``.

    The edges produce the same connected components as linking every pair within ``distance``.

    For each partition, a fingerprint is indexed in the cell keyed by its bits and probes the cells
    within the threshold. Only the higher cell of each pair probes the lower, halving the probes.
    """
    probes = ", ".join(
        f"named_struct('mask', {_to_bitmask(part.bits)}L, 'flip', {_to_bitmask(flipped_bits)}L)"
        for part in partitions
        for num_flips in range(part.threshold + 1)
        for flipped_bits in combinations(part.bits, num_flips)
    )
    entries = (
        fingerprints.selectExpr("node", f"inline(array({probes}))")
        .filter("((node & mask) ^ flip) <= (node & mask)")
        .selectExpr(
            "node", "xxhash64(mask, (node & mask) ^ flip) AS cell", "flip = 0 AS lives"
        )
    )
    tiles = build_tiles(
        filter_shared_cells(entries, having=F.bool_or("lives")), block_size
    )
    return tiles.mapInArrow(partial(_verify_candidates, distance), "a long, b long")


def _verify_candidates(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, tiles = unpack_tiles(batch)
        nodes = members.field("node").to_numpy()
        roots = np.arange(len(nodes))
        for tile in tiles:
            tile_nodes = nodes[tile.members].view(np.uint64)
            is_match = (
                np.bitwise_count(tile_nodes[tile.left, None] ^ tile_nodes[tile.right])
                <= distance
            )
            roots[tile.members] = tile.roots(*tile.pairs(is_match))
        yield pa.record_batch({"a": nodes, "b": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _sum_over_batches(
    fingerprints: DataFrame,
    aggregate_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``aggregate_fn`` to each batch's bit matrix and sum the results, each of ``shape``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            sums += aggregate_fn(
                batch["node"].to_numpy()[:, None] >> np.arange(BITS) & 1
            )
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": indices, "amount": sums.ravel()[indices]})

    partial_sums_df = fingerprints.select("node").mapInArrow(
        compute_partial_sums, "place long, amount double"
    )
    totals = np.zeros(shape)
    for flat_idx, amount in partial_sums_df.groupBy("place").sum("amount").collect():
        totals.flat[flat_idx] = amount
    return totals


def _count_bit_cooccurrences(bits: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set. An extra all-ones column gives the row count."""
    padded = np.column_stack([bits, np.ones(len(bits))])
    return padded.T @ padded


def _compute_histograms(
    slices: Sequence[Sequence[int]], bits: np.ndarray
) -> np.ndarray:
    values = (
        bits[:, list(bit_slice)] @ (1 << np.arange(len(bit_slice)))
        for bit_slice in slices
    )
    return np.stack(
        [np.bincount(value, minlength=1 << _SLICE_BITS) for value in values]
    )


def _distance_distribution(histogram: np.ndarray) -> np.ndarray:
    """Return the distribution of pairwise Hamming distances for a bit slice."""
    values = np.arange(len(histogram))
    distances = np.bitwise_count(values[:, None] ^ values)
    return np.bincount(distances.ravel(), np.outer(histogram, histogram).ravel())


def _to_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)
