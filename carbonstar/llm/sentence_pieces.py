"""Encode a corpus with SentencePiece using a lookup table of its distinct words, and decode it.

SentencePiece replaces each space with a marker, and in most models no piece extends from a word
into the next marker. A text's token ids are therefore the concatenated ids of its marked words.
Spark counts these words across the corpus and tokenizes each once. The table is broadcast, and
ids are reassembled by position within each partition, so neither texts nor ids are shuffled.

The table has a byte limit and holds the most frequent words. Tasks tokenize the remaining words on
first use. The ids are the same either way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carbonstar.llm.batches import Kernel, apply_text_kernel, slice_by_bytes
from carbonstar.llm.chunks import TOKEN_IDS_TYPE, ChunkTable, split_into_chunks
from carbonstar.llm.expressions import text_or_empty, with_struct_fields
from carbonstar.llm.inputs import SENTENCE_PIECE_FILE, read_tokenizer_file
from carbonstar.plans.lineage import materialize_to_parquet

TABLE_BYTES = 24 << 20

_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Word counts are pre-aggregated in slices of this size before Spark sums them.
_COUNT_SLICE_BYTES = 8 << 20
# Longer chunks, such as whole paragraphs of a script without spaces, are too rare to count.
_MAX_COUNTED_WORD_LENGTH = 64


def encode_pieces(
    documents: DataFrame,
    model_path: str | None = None,
    add_end: bool = True,
    with_decoded: bool = False,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Add ``ids``: the SentencePiece token ids of the whole text, plus the EOS id if ``add_end``.

    ``with_decoded`` also adds ``decoded``, the text decoded from those ids. All rows are kept,
    regardless of document id. A null or empty text yields only the EOS id. A model is rejected if
    its normalizer rewrites text, or if it has a piece that crosses a word boundary.
    """
    model = read_tokenizer_file(model_path, SENTENCE_PIECE_FILE)
    _validate_normalizer(SentencePieceProcessor(model_proto=model))
    table = build_word_table(documents, model, table_bytes).toArrow()
    broadcast_table = documents.sparkSession.sparkContext.broadcast(table)

    def create_kernel() -> Kernel:
        processor = SentencePieceProcessor(model_proto=model)
        word_table = ChunkTable(partial(_segmented, processor), broadcast_table.value)

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = word_table.encode(
                _split_marked_words(texts), processor.eos_id() if add_end else None
            )
            fields = {"ids": ids.cast(pa.list_(pa.int32()))}
            if with_decoded:
                fields["decoded"] = _decode_ids(processor, ids)
            return pa.record_batch(fields).to_struct_array()

        return encode_batch

    output_schema = "ids array<int>" + (", decoded string" if with_decoded else "")
    return with_struct_fields(
        documents, apply_text_kernel(text_or_empty(), create_kernel, output_schema)
    )


def decode_pieces(ids: Column, model_path: str | None = None) -> Column:
    """Decode an array of token ids with SentencePiece. Null arrays and elements yield no text."""
    model = read_tokenizer_file(model_path, SENTENCE_PIECE_FILE)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        yield from (_decode_ids(processor, batch) for batch in batches)

    return F.arrow_udf(decode_batches, "string")(
        F.array_compact(ids).cast("array<int>")
    )


def build_word_table(
    documents: DataFrame, model: bytes, max_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Return ``chunk, ids`` for the most frequent marked words that fit in ``max_bytes``."""
    counts = materialize_to_parquet(
        documents.select(text_or_empty())
        .mapInArrow(_count_words, "chunk string, occurrences long")
        .groupBy("chunk")
        .agg(F.sum("occurrences").alias("occurrences")),
        "words",
    )
    # Rank words by log2 of their count, with a hash as tie-breaker: at most 4,096 ranks.
    rank = 64 * F.floor(F.log2("occurrences")) + F.pmod(F.xxhash64("chunk"), F.lit(64))
    # An entry stores two offsets, the word's bytes, and at most one 32-bit id per byte.
    bytes_by_rank = counts.groupBy(rank).agg(F.sum(16 + 5 * F.octet_length("chunk")))
    cutoff_rank = -1
    for current_rank, size in sorted(bytes_by_rank.collect(), reverse=True):
        if (max_bytes := max_bytes - size) < 0:
            cutoff_rank = current_rank
            break

    def create_kernel() -> Kernel:
        processor = SentencePieceProcessor(model_proto=model)
        return lambda chunks: _segmented(processor, chunks).cast(pa.list_(pa.int32()))

    ids = apply_text_kernel(F.col("chunk"), create_kernel, "array<int>")
    return counts.filter(rank > cutoff_rank).select("chunk", ids.alias("ids"))


def _validate_normalizer(processor: SentencePieceProcessor) -> None:
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if multiword_piece := next(
        filter(re.compile(f"[^{_MARKER}]{_MARKER}").search, pieces), None
    ):
        raise ValueError(
            f"the model's piece {multiword_piece!r} runs from one word into the next"
        )
    probe = "  a  " + "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)])) + " "
    if processor.normalize(probe) != _MARKER + probe.replace(" ", _MARKER):
        raise ValueError(
            "the model must mark the start of a text and leave the rest as it is"
        )


def _split_marked_words(texts: pa.Array) -> pa.LargeListArray:
    """Split texts into words with their leading markers as spaces, adding one at the text start."""
    spaced = pc.replace_substring(texts, _MARKER, " ")
    prefixed = pc.if_else(
        pc.equal(spaced, ""), spaced, pc.binary_replace_slice(spaced, 0, 0, " ")
    )
    return split_into_chunks(
        prefixed, lambda data: (data[:-1] != ord(" ")) & (data[1:] == ord(" "))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slice_by_bytes(batch[0], _COUNT_SLICE_BYTES):
            chunks, counts = pc.value_counts(
                _split_marked_words(batch[0][part]).values
            ).flatten()
            word_counts = pa.record_batch(
                {"chunk": chunks.cast(pa.string()), "occurrences": counts}
            )
            yield word_counts.filter(
                pc.less_equal(pc.binary_length(chunks), _MAX_COUNTED_WORD_LENGTH)
            )


def _segmented(processor: SentencePieceProcessor, chunks: pa.Array) -> pa.Array:
    """Tokenize chunks without their first marker, which SentencePiece adds to non-empty input."""
    marker_only_ids = [processor.piece_to_id(_MARKER)]
    unprefixed = pc.utf8_slice_codeunits(chunks, 1).to_pylist()
    return pa.array(
        [ids or marker_only_ids for ids in processor.encode(unprefixed, num_threads=1)],
        TOKEN_IDS_TYPE,
    )


def _decode_ids(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    rows = (np.asarray(row.values) if row.is_valid else () for row in ids)
    return pa.array(
        [processor.decode(row) if len(row) else "" for row in rows], pa.string()
    )
