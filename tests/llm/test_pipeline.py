from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from carbonstar.llm.inputs import BYTE_PAIR_FILE, read_table
from tests.llm.support import add_conflicting_columns, prose, table, get_tokenizer_path
from tests.llm.test_toxicity import LABEL_SCHEMA, LABELS, TEXTS, generate_toxic_text
from tests.support import assert_same_rows, collect_rows


def write_corpus(spark, data_dir, rows, labels) -> str:
    documents_df = table(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    add_conflicting_columns(documents_df, "score", "kept", "length").write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, labels, LABEL_SCHEMA).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    # The low-quality text, toxic text and password are synthetic test data.
    low_quality = [(300, None), (301, ""), (302, "buy now " * 40), (None, None)]
    toxic = [row for row, (_, label) in zip(TEXTS, LABELS) if label] + [
        (310, generate_toxic_text(310))
    ]
    duplicates = [(320, prose(1)), (321, prose(2).replace(" ", "  ")), TEXTS[3]]
    clean = [row for row in TEXTS if row not in toxic]
    clean += [(None, prose(400)), (401, prose(401, 20_000))]
    secret_row = (330, f"{prose(330)} password=made-up-value {prose(331)}")
    redacted_row = (330, f"{prose(330)} password=[REDACTED] {prose(331)}")
    data_dir = write_corpus(
        spark, tmp_path, [*low_quality, *toxic, *duplicates, *clean, secret_row], LABELS
    )

    expected_by_stage = [
        [*toxic, *duplicates, *clean, secret_row],
        [*duplicates, *clean, secret_row],
        [*clean, secret_row],
        [*clean, redacted_row],
    ]
    documents_df = original_df = read_table(spark, data_dir, "documents")
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, documents_df, data_dir).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        assert documents_df.schema == original_df.schema
        expected = [(doc_id, text, len(text)) for doc_id, text in rows]
        assert_same_rows(documents_df.select("doc_id", "text", "n_chars"), expected)

    token_ids_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.pack(spark, documents_df, data_dir).orderBy("start").collect()
    ):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    decode = Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_FILE)).decode
    assert {
        doc_id: decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == dict(expected_by_stage[-1])


def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert collect_rows(packed_df) == [] and "token_ids" in packed_df.columns
