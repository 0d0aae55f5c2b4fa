"""Bloom filter cascade for exact membership tests over a known universe of keys.

Follows Larisch et al. ("CRLite", 2017). The first level stores the included keys. The second stores
the first level's false positives from the rest of the universe, the third stores the included keys
that are false positives of the second, and so on until a level has no false positives. The first
level that rejects a key determines its membership. Filters are built with aggregations and queried
with column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonstar.llm.expressions import let
from carbonstar.operators.lookup import aggregate_new_keys
from carbonstar.plans.lineage import materialize_to_parquet

# A false positive rate of 1/2 would minimize the cascade, but each level costs a few Spark jobs.
LEVEL_ERROR_RATE = 1 / 64
# Fits about five million keys. A cascade takes ten times its size in the query plan's text.
MAX_CASCADE_BYTES = 16 << 20


class CascadeTooLarge(ValueError):
    """Raised when the included keys do not fit in one cascade within the size limit."""


@dataclass(frozen=True)
class HashPartition:
    """The keys whose hash modulo ``parts`` equals ``remainder``. Defaults to all keys."""

    parts: int = 1
    remainder: int = 0

    def holds(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)) == self.remainder

    def halves(self) -> list[HashPartition]:
        return [
            HashPartition(2 * self.parts, self.remainder + offset)
            for offset in (0, self.parts)
        ]


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    hashes: int
    words: tuple[int, ...]

    def might_contain(self, key: Column) -> Column:
        # A single string literal needs only one JVM call, and Spark constant-folds it to an array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_set(bit: Column) -> Column:
            return (
                F.getbit(F.get(words, F.shiftright(bit, 6).cast("int")), bit % 64) == 1
            )

        return F.forall(
            F.sequence(F.lit(1), F.lit(self.hashes)),
            lambda hash_index: let(
                _bit_index(key, self.seed, hash_index, len(self.words)), is_set
            ),
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    levels: tuple[BloomFilter, ...]
    share: HashPartition = HashPartition()

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is included. Keys outside the universe may be false positives."""
        is_member = F.lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = F.when(level.might_contain(key), is_member).otherwise(
                depth % 2 == 1
            )
        return self.share.holds(key) & is_member


def build_cascades(
    included_df: DataFrame,
    universe_df: DataFrame,
    error_rate: float = LEVEL_ERROR_RATE,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> Iterator[BloomFilterCascade]:
    """Yield size-bounded cascades for any number of keys. Each included key is in exactly one.

    Most key sets need only one cascade. Larger sets are repeatedly halved by hash until every
    partition fits. The cascades are built lazily, one at a time.
    """
    partitions = [HashPartition()]
    while partitions:
        partition = partitions.pop()
        in_partition = partition.holds(F.col("key"))
        try:
            cascade = build_cascade(
                included_df.filter(in_partition),
                universe_df.filter(in_partition),
                error_rate,
                max_bytes,
            )
        except CascadeTooLarge:
            partitions += partition.halves()
        else:
            yield replace(cascade, share=partition)


def build_cascade(
    included_df: DataFrame,
    universe_df: DataFrame,
    error_rate: float = LEVEL_ERROR_RATE,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> BloomFilterCascade:
    """Build a cascade separating ``key`` values in ``included_df`` from others in ``universe_df``.

    Nulls are ignored. The first level is sized to produce about as many false positives as there
    are included keys. Only those are shuffled, and the cascade takes about
    ``1.44 * log2(universe / included) + 9`` bits per included key, so it scales with the key set
    rather than the corpus. It is shipped with every task, so ``CascadeTooLarge`` is raised if there
    is more than one key and the cascade would exceed ``max_bytes``.
    """
    positives_df = materialize_to_parquet(
        included_df.select("key").dropna().distinct(), "listed"
    )
    included_count = positive_count = positives_df.count()
    negatives_df = universe_df.select("key").dropna()
    rate = min(error_rate, positive_count / max(negatives_df.count(), 1))
    levels: list[BloomFilter] = []
    while positive_count:
        word_count = math.ceil(positive_count * -math.log2(rate) / math.log(2) / 64)
        size_bytes = 8 * (word_count + sum(len(level.words) for level in levels))
        if size_bytes > max_bytes and included_count > 1:
            raise CascadeTooLarge(f"the list needs a cascade of over {max_bytes} bytes")
        level = _build_bloom_filter(
            positives_df, len(levels), math.ceil(-math.log2(rate)), word_count
        )
        false_positives_df = negatives_df.filter(level.might_contain(F.col("key")))
        if not levels:
            false_positives_df = aggregate_new_keys(
                false_positives_df, positives_df, ["key"]
            )
        levels.append(level)
        positives_df, negatives_df = (
            materialize_to_parquet(false_positives_df, "mistaken"),
            positives_df,
        )
        positive_count = positives_df.count()
        rate = error_rate
    return BloomFilterCascade(tuple(levels))


def _build_bloom_filter(
    keys_df: DataFrame, seed: int, hash_count: int, word_count: int
) -> BloomFilter:
    exploded_df = keys_df.select(
        "key", F.explode(F.sequence(F.lit(1), F.lit(hash_count))).alias("number")
    )
    bits_df = exploded_df.select(
        _bit_index(F.col("key"), seed, F.col("number"), word_count).alias("bit")
    )
    words_df = bits_df.groupBy(F.shiftright("bit", 6)).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    words_by_index = dict(words_df.collect())
    return BloomFilter(
        seed, hash_count, tuple(words_by_index.get(i, 0) for i in range(word_count))
    )


def _bit_index(key: Column, seed: int, hash_index: Column, word_count: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), hash_index, key), F.lit(64 * word_count))
