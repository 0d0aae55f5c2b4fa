from __future__ import annotations

import hashlib
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carbonstar.llm import queries
from carbonstar.llm.inputs import SENTENCE_PIECE_FILE, read_table, read_tokenizer_file
from carbonstar.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    build_word_table,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    get_physical_plan,
    prose,
    table,
    get_tokenizer_path,
    make_rows_with_edge_case_ids,
)
from tests.support import assert_same_rows, get_test_data_dir, collect_rows

FRAGMENTS = [*" \n\r▁aé漢😀1", "the", "  ", " " * 17, "</s>", "<0x41>"]


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(SENTENCE_PIECE_FILE))


@pytest.mark.parametrize("table_bytes", [0, 20_000, 1 << 24])
def test_ids_and_decoded_text_match_sentencepiece_for_any_table_size(
    spark, processor, table_bytes
):
    rng = random.Random(6)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=i % 12)) for i in range(1_500)]
    rows = make_rows_with_edge_case_ids(
        [*EDGE_CASE_TEXTS, prose(1, 30_000), "漢字" * 20_000, *random_texts]
    )
    documents = add_conflicting_columns(table(spark, rows), "ids", "chunk")
    encoded = encode_pieces(documents, with_decoded=True, table_bytes=table_bytes)
    assert "Exchange" not in get_physical_plan(encoded)
    expected = [
        (doc_id, processor.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert_same_rows(
        encoded.select("doc_id", "ids", "decoded"),
        [(doc_id, ids, processor.decode(ids)) for doc_id, ids in expected],
    )


def test_encode_decode_round_trip(spark):
    encoded = encode_pieces(table(spark, enumerate(EDGE_CASE_TEXTS)), add_end=False)
    decoded = encoded.select(
        decode_pieces(F.when(F.col("text").isNotNull(), F.col("ids")))
    )
    assert_same_rows(decoded, [(text or "",) for text in EDGE_CASE_TEXTS])


def test_word_table_deduplicates_and_prioritizes_frequent_words(spark):
    documents = table(spark, [(1, "often often  often rare"), (2, "often")])
    model = read_tokenizer_file(None, SENTENCE_PIECE_FILE)
    full, truncated = (
        build_word_table(documents, model, size).select("chunk") for size in (1_000, 50)
    )
    assert_same_rows(full, [(" often",), ("  often",), (" rare",)])
    assert collect_rows(truncated) == [(" often",)]


@pytest.mark.parametrize(
    "method, value", [("id_to_piece", "of▁the"), ("normalize", "▁a")]
)
def test_rejects_model_that_cannot_encode_words_independently(spark, method, value):
    with mock.patch.object(SentencePieceProcessor, method, return_value=value):
        with pytest.raises(ValueError, match="the model"):
            encode_pieces(table(spark, []))


def test_empty_input(spark):
    assert collect_rows(encode_pieces(table(spark, []))) == []


def test_sample_corpus_digests_match_sentencepiece(spark, processor):
    root, expected = get_test_data_dir("sf0.001"), []
    for doc_id, text in collect_rows(
        read_table(spark, root, "documents").select("doc_id", "text")
    ):
        ids = processor.encode(text, add_eos=True)
        payloads = (" ".join(map(str, ids)), processor.decode(ids))
        digests = (hashlib.sha256(payload.encode()).hexdigest() for payload in payloads)
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.sentence_piece_digests(spark, root), expected)
