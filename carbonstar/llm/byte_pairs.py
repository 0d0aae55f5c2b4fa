"""Byte-level BPE encoding with a chunk cache. Output matches the tokenizers library."""

from __future__ import annotations

from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from carbonstar.llm.batches import sizes_to_offsets
from carbonstar.llm.chunks import TOKEN_IDS_TYPE, ChunkTable, split_into_chunks

# Maximum number of uncached chunks concatenated into one tokenizer call.
_CHUNKS_PER_RUN = 200
# The vocabulary represents printable bytes as themselves and the rest as code points from 256 up.
_UNPRINTABLE = dict(
    enumerate(sorted({*range(256)} - {*map(ord, ByteLevel.alphabet())}), 256)
)


class BytePairEncoder:
    """Encodes full texts with ``tokenizer`` without adding special tokens.

    Texts are split into chunks only for a plain byte-level tokenizer, whose pre-tokenization regex
    is known. Any other tokenizer receives each text as a single chunk.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._table = ChunkTable(self._segmented)
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._added = {
            id_: token.content.encode() for id_, token in added_tokens.items()
        }
        self._is_plain = _is_plain(tokenizer)

    def encode(self, texts: pa.Array, eos_id: int | None = None) -> pa.LargeListArray:
        return self._table.encode(split_into_chunks(texts, self._borders), eos_id)

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids``, including special tokens. Invalid UTF-8 is replaced with U+FFFD."""
        return b"".join(self._tokens[ids].tolist()).decode(errors="replace")

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's starting UTF-8 byte offset, followed by the last token's end."""
        return sizes_to_offsets(self._token_bytes[ids])

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.fromiter(map(len, self._tokens), np.int64)

    @cached_property
    def _tokens(self) -> np.ndarray:
        """The bytes of each token, indexed by token id."""
        if not self._is_plain:
            raise ValueError(
                "offsets need a plain byte-level tokenizer, which loses no text"
            )
        tokens = {
            id_: self._added.get(id_)
            or token.translate(_UNPRINTABLE).encode("latin-1", "replace")
            for token, id_ in self._tokenizer.get_vocab().items()
        }
        return np.array(
            [tokens.get(id_, b"") for id_ in range(max(tokens) + 1)], object
        )

    def _borders(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the boundaries where the pre-tokenizer splits regardless of context.

        A boundary lies between an ASCII letter and a following non-letter ASCII byte, or before a
        space that precedes a visible character. Added tokens are never split.
        """
        if not self._is_plain:
            return np.zeros_like(data[1:], bool)
        is_letter = (data | 0x20) - ord("a") < 26
        # Non-ASCII whitespace starts with byte C2, E1, E2 or E3.
        is_visible = (data > ord(" ")) & (data != 0xC2) & (data - 0xE1 > 2)
        is_boundary = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[:-1] |= (data[1:-1] == ord(" ")) & is_visible[2:]
        raw = data.tobytes()
        for token in self._added.values():
            start = -1
            while (start := raw.find(token, start + 1)) >= 0:
                is_boundary[max(start - 2, 0) : start + len(token) - 1] = False
        return is_boundary

    def _segmented(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks, concatenating neighbors wherever they meet at a safe boundary.

        The library is twice as fast on continuous text as on single words. Token offsets are used
        to map the ids back to their chunks.
        """
        texts = chunks.to_numpy(zero_copy_only=False)
        if not self._is_plain:
            return pa.array(map(self._ids_of, texts), TOKEN_IDS_TYPE)
        data = "".join(texts).encode()
        sizes = pc.binary_length(chunks).to_numpy()
        offsets = sizes_to_offsets(sizes)
        can_join = self._borders(np.frombuffer(data, np.uint8))[offsets[1:-1] - 1] & (
            sizes[1:] > 1
        )
        can_join[_CHUNKS_PER_RUN::_CHUNKS_PER_RUN] = False
        run_offsets = [0, *offsets[1:-1][~can_join].tolist(), len(data)]
        runs = (
            self._ids_of(data[start:end].decode())
            for start, end in pairwise(run_offsets)
        )
        ids = np.fromiter(chain.from_iterable(runs), np.int32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(self.offsets(ids), offsets), ids
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _is_plain(tokenizer: Tokenizer) -> bool:
    """Check for a lossless byte-level BPE tokenizer with the standard pre-tokenization regex."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
