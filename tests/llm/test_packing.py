from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carbonstar.llm import queries
from carbonstar.llm.byte_pairs import BytePairEncoder
from carbonstar.llm.inputs import BYTE_PAIR_FILE, read_table
from carbonstar.llm.packing import decompose, pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    prose,
    table,
    get_tokenizer_path,
    make_rows_with_edge_case_ids,
)
from tests.support import assert_same_rows, get_test_data_dir, collect_rows

PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
FRAGMENTS = [
    *" \n\t'.1é漢\u00a0\u2003\u3000\u0085\x1c\x00",
    "  ",
    "a",
    "s",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> BytePairEncoder:
    return BytePairEncoder(tokenizer)


def compute_expected_pieces(tokenizer: Tokenizer, rows: list[tuple]) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        while start < len(ids):
            length = min(1_024, 1 << (len(ids) - start).bit_length() - 1)
            token_bytes = np.array(ids[start : start + length], "<u4").tobytes()
            pieces.append(
                (doc_id, start, length, zlib.crc32(token_bytes), len(ids), token_bytes)
            )
            start += length
    return pieces


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoded = BytePairEncoder(Tokenizer.from_file(path)).encode(pa.array(texts))
    assert encoded.to_pylist() == [encoding.ids for encoding in expected]


def test_packs_each_token_once_with_one_sequence_per_piece(spark, tokenizer):
    boundary_texts = [" a" * count for count in (1_022, 1_023, 1_024, 2_047)]
    rows = (
        make_rows_with_edge_case_ids(
            [*EDGE_CASE_TEXTS, prose(1, 60_000), *boundary_texts]
        )
        + [(3, "again")] * 200
    )
    documents_df = add_conflicting_columns(table(spark, rows), "start", "length", "own")
    packed = (
        pack_documents(documents_df, batch_tokens=4_096)
        .toArrow()
        .sort_by("sequence_id")
    )
    assert_same_rows(
        packed.select([*PIECE_COLUMNS, "token_ids"]),
        compute_expected_pieces(tokenizer, rows),
    )

    assert packed["sequence_id"].to_pylist() == list(range(len(packed)))
    assert packed["length"].to_pylist() == sorted(
        1 << n for n in packed["bucket"].to_pylist()
    )
    assert set(packed["offset"].to_pylist()) == {0}
    batch_sizes = Counter(collect_rows(packed.select(["length", "batch"])))
    for (length, batch), count in batch_sizes.items():
        is_last = (length, batch + 1) not in batch_sizes
        assert count * length == 4_096 or (is_last and count * length < 4_096)

    repacked_df = pack_documents(documents_df.repartition(3), batch_tokens=4_096)
    assert_same_rows(repacked_df, packed)


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    assert collect_rows(pack_documents(table(spark, []))) == []
    with pytest.raises(ValueError, match="power of two"):
        decompose(table(spark, []), max_length=1_000)


def test_packing_plan_matches_reference_on_sample_corpus(spark, tokenizer):
    data_dir = get_test_data_dir("sf0.001")
    rows = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [piece[:-1] for piece in compute_expected_pieces(tokenizer, rows)]
    assert_same_rows(
        queries.packing_plan(spark, data_dir).select(PIECE_COLUMNS), expected
    )
