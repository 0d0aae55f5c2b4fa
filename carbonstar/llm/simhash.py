"""Group near copies by SimHash (Charikar, 2002), and keep one document of each group.

Texts are read once to make their fingerprints. Equal fingerprints then collapse into one, so any
number of exact copies costs the search nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carbonstar.llm.batches import apply_text_kernel
from carbonstar.llm.expressions import text_or_empty, unique_column_name
from carbonstar.llm.pigeonhole import (
    BITS,
    BLOCK_SIZE,
    build_hamming_edges,
    plan_partitions,
)
from carbonstar.llm.tiles import with_components
from carbonstar.operators.lookup import null_safe_join
from carbonstar.plans.lineage import materialize_to_parquet

HASH_SEED = 42

# So many shingles vote at a time, which keeps their counts within 16 bits.
_VOTE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimHash:
    """Texts are near copies if their fingerprints differ in at most ``max_distance`` bits.

    ``partitions`` and ``block_size`` only change the cost of the search. By default there are as
    few partitions as keep each threshold at 1 or less: two of 32 bits, for a distance of 2.
    """

    shingle_words: int = 3
    max_distance: int = 2
    partitions: int | None = None
    block_size: int = BLOCK_SIZE


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The signed 64-bit number whose bits are set in over half of the shingles' XXH64 hashes.

    Words are separated by ASCII white space and have A-Z in lower case. Shingles are joined by one
    space, and repeats count. Fewer words make one shingle, and none the fingerprint 0.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([_fingerprint(one, shingle_words) for one in raw], pa.int64())

    return apply_text_kernel(text, lambda: kernel, "long")


def simhash_groups(documents: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    No link is missed. Every row is returned, repeated ones too, and further columns are ignored.
    Null and blank texts have the fingerprint 0, which links like any other. So does a null id, but
    it names a component only if that has no other id.
    """
    return _group_near_duplicates(documents, settings).select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_copies(
    documents: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Exactly one row of each group, with its own columns only: one that has the smallest id.

    Null ids come last. Between different texts under one id, their hash decides, and between rows
    that differ only in other columns, a hash of the whole row. Partitioning changes neither.
    """
    name = unique_column_name(documents, "identity")
    identity = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("hash"),
    )
    versions = materialize_to_parquet(
        _group_near_duplicates(documents, settings, identity.alias(name))
        .groupBy("component", name)
        .agg(F.count("*").alias("copies")),
        "versions",
    )
    winners = versions.groupBy("component").agg(F.min(name).alias("winner"))
    judged = null_safe_join(versions, winners, ["component"]).withColumn(
        "wins", F.expr(f"{name} = winner")
    )
    # Most rows win and are alone. Stored, the others are broadcast if they are few, and then no
    # text is shuffled.
    exceptions = materialize_to_parquet(
        judged.filter("NOT wins OR copies > 1").select(name, "wins"), "exceptions"
    )
    repeated = materialize_to_parquet(
        exceptions.filter("wins").select(name), "repeated"
    )

    rows = documents.withColumn(name, identity)
    alone = null_safe_join(rows, exceptions.select(name), [name], "left_anti")
    twins = null_safe_join(rows, repeated, [name], "left_semi").select(
        F.struct("*").alias("row")
    )
    first = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    once = twins.groupBy(F.col("row")[name]).agg(first).select("row.*")
    return alone.unionByName(once).drop(name)


def _group_near_duplicates(
    documents: DataFrame, settings: SimHash, *carried: Column
) -> DataFrame:
    node = fingerprint(text_or_empty(), settings.shingle_words).alias("node")
    rows = materialize_to_parquet(
        documents.select("doc_id", *carried, node), "fingerprints"
    )
    nodes = materialize_to_parquet(
        rows.groupBy("node").agg(F.min("doc_id").alias("first_id")), "distinct"
    )
    distance = settings.max_distance
    partitions = plan_partitions(
        nodes, distance, settings.partitions or distance // 2 + 1
    )
    links = build_hamming_edges(nodes, distance, partitions, settings.block_size)
    return null_safe_join(
        rows, with_components(nodes, links), ["node"]
    ).withColumnRenamed("node", "fingerprint")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, both case and white space are those of ASCII.
    words = text.lower().split()
    runs = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )
