"""Split documents into training sequences with power-of-two lengths.

Follows Pouransari et al. ("Dataset Decomposition", 2024). Each document yields as many full-length
sequences as possible, and the remainder is split by the binary decomposition of its length.
Sequences are bucketed by length, need no padding and never cross document boundaries.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carbonstar.llm.batches import Kernel, sizes_to_offsets, apply_text_kernel
from carbonstar.llm.byte_pairs import BytePairEncoder
from carbonstar.llm.expressions import text_or_empty, unique_column_name
from carbonstar.llm.inputs import BYTE_PAIR_FILE, read_tokenizer_file
from carbonstar.operators.running import add_range_buckets, add_running_totals
from carbonstar.plans.lineage import materialize_to_parquet

MAX_LENGTH = 1_024
BATCH_TOKENS = 1 << 19
END_ID = 0

_PIECES_SCHEMA = (
    "array<struct<start:bigint,length:bigint,doc_tokens:bigint,token_ids:binary>>"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = MAX_LENGTH,
    end_id: int = END_ID,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Return one row per training sequence, using ``decompose`` and ``assign_length_buckets``."""
    return assign_length_buckets(
        decompose(documents, tokenizer_path, max_length, end_id), batch_tokens
    )


def decompose(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = MAX_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces without a shuffle.

    Returns one row per piece with ``doc_id, start, length, doc_tokens, token_ids, ids_crc32``.

    Each text is tokenized in full and terminated with ``end_id``. Special token strings in the text
    are encoded as those tokens, matching the ``tokenizers`` library. Every token belongs to exactly
    one piece, and longer pieces come first. ``token_ids`` stores the IDs as little-endian uint32.

    Null or empty text produces one single-token piece. Rows with a null or duplicate ``doc_id`` are
    processed normally, and extra columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    tokenizer_bytes = read_tokenizer_file(tokenizer_path, BYTE_PAIR_FILE)

    def build_kernel() -> Kernel:
        encoder = BytePairEncoder(Tokenizer.from_buffer(tokenizer_bytes))
        return lambda texts: _split_into_pieces(
            encoder.encode(texts, end_id), max_length
        )

    pieces = documents.select(
        "doc_id",
        apply_text_kernel(text_or_empty(), build_kernel, _PIECES_SCHEMA).alias("own"),
    )
    return pieces.select("doc_id", F.inline("own")).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


def assign_length_buckets(
    pieces: DataFrame, batch_tokens: int = BATCH_TOKENS, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` (always 0), ``bucket`` and ``batch`` to each piece.

    ``bucket`` is log2 of ``length``. Sequence IDs are contiguous from 0 and assigned bucket by
    bucket, in a pseudorandom order determined only by the pieces and ``seed``. Within a bucket,
    every ``batch`` except the last contains ``batch_tokens`` tokens.

    The longest bucket holds most of the corpus, so it is not sorted in a single task. Instead, the
    sort keys are range-partitioned and numbered, and the pieces are shuffled at most once to join
    with their row numbers.
    """
    key_col, hash_col, position_col = (
        unique_column_name(pieces, prefix) for prefix in ("key", "draw", "place")
    )
    temp_cols = {
        key_col: F.monotonically_increasing_id(),
        hash_col: F.xxhash64(F.lit(seed), F.struct("*")),
    }
    materialized_df = materialize_to_parquet(pieces.withColumns(temp_cols), "pieces")
    sort_keys = [F.col("length"), F.col(hash_col), F.col(key_col)]
    bucketed_df = add_range_buckets(
        materialized_df.select(*sort_keys), sort_keys
    ).withColumn("pieces", F.lit(1))
    running_counts_df = add_running_totals(
        bucketed_df,
        ["pieces"],
        order=sort_keys,
        block=F.col("block"),
        within=["length"],
    )
    positions_df = running_counts_df.select(
        key_col, (F.col("running_pieces") - 1).alias(position_col)
    )

    counts_by_length = dict(materialized_df.groupBy("length").count().collect())
    buckets = range(max(counts_by_length, default=1).bit_length())
    bucket_offsets = F.lit(
        [0, *accumulate(counts_by_length.get(1 << bucket, 0) for bucket in buckets)]
    )
    bucket = F.bit_count(F.col("length") - 1)
    sequence_cols = {
        "sequence_id": F.get(bucket_offsets, bucket) + F.col(position_col),
        "offset": F.lit(0).cast("bigint"),
        "bucket": bucket,
        "batch": F.expr(f"{position_col} * length div {batch_tokens}"),
    }
    return (
        materialized_df.drop(hash_col)
        .join(positions_df, key_col)
        .withColumns(sequence_cols)
        .drop(key_col, position_col)
    )


def _split_into_pieces(documents: pa.LargeListArray, max_length: int) -> pa.Array:
    """Split tokenized documents into pieces, which are contiguous and so share one buffer."""
    doc_lengths = documents.value_lengths().to_numpy()
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] &= 1
    lengths = np.repeat(np.tile(powers, len(doc_lengths)), counts.ravel())
    offsets = sizes_to_offsets(lengths)
    pieces_per_doc = counts.sum(axis=1)
    token_ids = documents.values.to_numpy().astype("<u4")
    buffers = [
        None,
        pa.py_buffer(token_ids.itemsize * offsets),
        pa.py_buffer(token_ids),
    ]
    fields = {
        "start": offsets[:-1]
        - np.repeat(sizes_to_offsets(doc_lengths)[:-1], pieces_per_doc),
        "length": lengths,
        "doc_tokens": np.repeat(doc_lengths, pieces_per_doc),
        "token_ids": pa.Array.from_buffers(
            pa.large_binary(), len(lengths), buffers
        ).cast("binary"),
    }
    pieces = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(sizes_to_offsets(pieces_per_doc), pieces)
