"""Fuzzy string matching helpers, implemented as Arrow UDFs as Spark lacks Unicode normalisation.

Apply them to distinct values only, after grouping.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The shifts and multipliers of the SplitMix64 hash.
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def fold(texts: pa.Array) -> pa.Array:
    """Lowercase strings, strip accents and non-alphanumerics, and map Greek final sigma to sigma."""
    lowercased = pc.replace_substring(
        pc.utf8_lower(pc.utf8_normalize(texts, "NFKD")), "ς", "σ"
    )
    return pc.replace_substring_regex(lowercased, r"[^\p{L}\p{N}]+", "")


def normalize_text(text: Column | str) -> Column:
    """Apply ``fold`` to a column.

    The UDF is marked nondeterministic. Otherwise, Spark would push a filter on its result below
    the aggregation and call Python for every row.
    """
    return F.arrow_udf(fold, "string").asNondeterministic()(text)


def keys_one_edit_away(texts: pa.Array) -> pa.Array:
    """Generate 128-bit blocking keys. Two strings share a key iff their edit distance is at most 1.

    Each key represents the string with a wildcard substituted or inserted at one position. It sums
    the hash of each character and its offset, measured from the start for characters before the
    wildcard and from the end otherwise. Prefix sums produce all keys in linear time.
    Nulls are treated as empty strings.
    """
    texts = texts.fill_null("")
    # Append a sentinel to each string. A wildcard before it represents an insertion at the end.
    code_points = np.frombuffer(
        "\0".join([*texts.to_pylist(), ""]).encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
    idx = np.arange(len(code_points))
    end_idx = np.repeat(np.cumsum(lengths) - 1, lengths)
    start_idx = end_idx - np.repeat(lengths - 1, lengths)
    prefix_hashes = _compute_prefix_hashes(code_points, idx - start_idx)
    suffix_hashes = _compute_prefix_hashes(code_points, idx - end_idx - 1)

    base_hashes = prefix_hashes[idx] - prefix_hashes[start_idx] + suffix_hashes[end_idx]
    edit_hashes = np.stack(
        [base_hashes - suffix_hashes[idx], base_hashes - suffix_hashes[idx + 1]], axis=1
    )
    keys = edit_hashes[np.column_stack([idx <= end_idx, idx < end_idx])]
    values = pa.Array.from_buffers(
        pa.binary(16), len(keys), [None, pa.py_buffer(keys.tobytes())]
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *(2 * lengths - 1)]), values.cast(pa.binary())
    )


def wildcard_keys(text: Column | str) -> Column:
    """Apply ``keys_one_edit_away`` to a column."""
    return F.arrow_udf(keys_one_edit_away, "array<binary>")(text)


def _compute_prefix_hashes(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return exclusive prefix sums of two independent hashes of each (character, offset) pair."""
    hashes = ((offsets << 23 | code_points + 1)[:, None] | [0, 1 << 22]).view(np.uint64)
    for shift, multiplier in _HASH_MIX_STEPS:
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(multiplier)
    return np.pad(hashes, [(1, 0), (0, 0)]).cumsum(axis=0)
