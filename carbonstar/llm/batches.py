"""Apply Python functions to text columns in Arrow batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20

Kernel = Callable[[pa.Array], pa.Array]


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous slices of ``texts``, each under ``target_bytes`` excluding its last element."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def apply_text_kernel(
    text: Column,
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each string to one ``return_type`` value using an Arrow UDF. Inputs must not be null.

    Each task calls ``kernel_factory`` once and applies the kernel to slices of about
    ``target_bytes``, so its working memory is independent of Spark's batch size.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, target_bytes):
                yield kernel(texts[batch_slice])
                # Arrow's pool would otherwise retain freed memory, even while the worker is idle.
                pa.default_memory_pool().release_unused()

    # Spark would duplicate a deterministic UDF into inferred filters and evaluate it twice.
    return F.arrow_udf(map_batches, return_type).asNondeterministic()(text)


def ddl_to_arrow_type(sql_type: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(sql_type))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
