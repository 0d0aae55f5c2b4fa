"""Cached tokenization: split texts at safe token boundaries and tokenize each distinct chunk once.

Words repeat so often that looking up their token ids is several times faster than running a
tokenizer over the full text. The ids are then reassembled in the original chunk order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.large_list(pa.int32())
# Each task caches new chunks until its lookup table reaches this size.
TASK_TABLE_BYTES = 32 << 20


def split_into_chunks(
    texts: pa.Array, is_boundary: Callable[[np.ndarray], np.ndarray]
) -> pa.LargeListArray:
    """Split each text into a list of chunks without copying. An empty text has no chunks.

    ``is_boundary`` receives the concatenated UTF-8 bytes of all texts and returns whether a chunk
    may end between each pair of adjacent bytes. It may look ahead one more byte, possibly into the
    next text, so the last byte of a text is never split off.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_boundary(np.frombuffer(data, np.uint8))
    is_start[offsets - 1] = False
    is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(boundaries, offsets), chunks)


class ChunkTable:
    """Cache of token ids by chunk, seeded from ``precomputed``. ``tokenize`` handles misses."""

    def __init__(
        self,
        tokenize: Callable[[pa.Array], pa.Array],
        precomputed: pa.Table | None = None,
    ) -> None:
        self._segment = tokenize
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        if precomputed:
            self._chunks = precomputed["chunk"].combine_chunks().cast(pa.large_string())
            self._ids = precomputed["ids"].combine_chunks().cast(TOKEN_IDS_TYPE)

    def encode(self, texts: pa.LargeListArray, eos_id: int | None) -> pa.LargeListArray:
        """Encode each text from ``split_into_chunks``, appending ``eos_id`` if given."""
        dict_encoded = texts.values.dictionary_encode()
        chunk_ids, indices = self._ids_of(dict_encoded.dictionary)
        ordered = chunk_ids.take(indices[dict_encoded.indices.to_numpy()])
        ids = ordered.values.to_numpy()
        offsets = ordered.offsets.take(texts.offsets).to_numpy()
        if eos_id is not None:
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _ids_of(
        self, distinct_chunks: pa.Array
    ) -> tuple[pa.LargeListArray, np.ndarray]:
        """Return the token id lists in arbitrary order, and each chunk's index into them."""
        # Build the hash table on the few requested chunks and probe it with the many cached ones.
        matches = (
            pc.index_in(self._chunks, value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        indices = np.full(len(distinct_chunks), -1, np.int32)
        indices[matches[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(indices < 0)
        indices[misses] = np.arange(len(hits), len(distinct_chunks))
        new_chunks = distinct_chunks.take(misses)
        new_ids = self._segment(new_chunks)
        chunk_ids = pa.concat_arrays([self._ids.take(hits), new_ids])
        if self._chunks.nbytes + self._ids.nbytes < TASK_TABLE_BYTES:
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return chunk_ids, indices
