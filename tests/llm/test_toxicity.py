from __future__ import annotations

import random
import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carbonstar.llm import queries, toxicity
from carbonstar.llm.inputs import read_table
from carbonstar.llm.toxicity import (
    SampleLimits,
    fit_toxicity,
    score_toxicity,
    drop_toxic_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    get_physical_plan,
    prose,
    table,
    make_rows_with_edge_case_ids,
)
from tests.support import assert_same_rows, get_test_data_dir, collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
# The insults and their misspellings are synthetic test data.
INSULTS = ["snarglewump", "blorthead", "quibbledork"]
MISSPELT_INSULTS = ["SNARGLEWUMPP!", "bl0rthead", "quibledorks"]


def generate_toxic_text(seed: int, insults=INSULTS) -> str:
    words = [*prose(seed).split(" "), *random.Random(seed).choices(insults, k=4)]
    return " ".join(random.Random(seed).sample(words, len(words)))


LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]
TEXTS = [
    (doc_id, generate_toxic_text(doc_id) if toxic else prose(doc_id))
    for doc_id, toxic in LABELS
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(table(spark, TEXTS), table(spark, LABELS, LABEL_SCHEMA))


def test_generalizes_to_unseen_texts_and_misspellings(model):
    seeds = range(1_000, 1_040)
    assert model.probabilities(pa.array([prose(seed) for seed in seeds])).max() < 0.5
    assert (
        model.probabilities(
            pa.array([generate_toxic_text(seed) for seed in seeds])
        ).min()
        > 0.5
    )
    assert (
        np.mean(
            model.probabilities(
                pa.array([generate_toxic_text(s, MISSPELT_INSULTS) for s in seeds])
            )
            > 0.5
        )
        > 0.9
    )


def test_scores_long_text_without_truncation(model):
    clean_prefix = prose(1, 100_000)
    assert model.probabilities(pa.array([clean_prefix]))[0] < 0.5
    assert (
        model.probabilities(pa.array([f"{clean_prefix} {' '.join(INSULTS * 3_000)}"]))[
            0
        ]
        > 0.5
    )


def test_held_out_labels_and_partitioning_do_not_affect_model(spark, model):
    flipped_labels = [
        (n, toxic ^ (zlib.crc32(str(n).encode()) % 5 == 0)) for n, toxic in LABELS
    ]
    edge_case_labels = [(None, 1), (1, None), (9_999, 1), *flipped_labels[:20]]
    retrained = fit_toxicity(
        add_conflicting_columns(
            table(spark, [*TEXTS, *TEXTS[:9], (None, "x")]), "toxic", "draw"
        ).repartition(5),
        add_conflicting_columns(
            table(spark, flipped_labels + edge_case_labels, LABEL_SCHEMA), "text"
        ),
    )
    assert np.array_equal(retrained.buckets, model.buckets)
    assert np.array_equal(retrained.vectors, model.vectors)


@pytest.mark.parametrize("bound", [SampleLimits(rows=7), SampleLimits(size=4_000)])
def test_training_sample_respects_limits_without_truncating_texts(spark, bound):
    with mock.patch.object(toxicity, "train") as mock_train:
        fit_toxicity(table(spark, TEXTS), table(spark, LABELS, LABEL_SCHEMA), bound)
    texts, labels = mock_train.call_args.args[:2]
    assert set(texts.to_pylist()) < {text for _, text in TEXTS}
    for label in (0, 1):
        class_texts = texts.filter(labels == label).to_pylist()
        assert (
            0 < len(class_texts) <= bound.rows
            and len("".join(class_texts).encode()) <= bound.size
        )


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    rows = make_rows_with_edge_case_ids([*EDGE_CASE_TEXTS, generate_toxic_text(7)])
    documents = add_conflicting_columns(table(spark, rows), "score")
    scored = score_toxicity(documents, model).select("doc_id", "score", "predicted")
    expected_scores = {
        text: float(model.probabilities(pa.array([text or ""]))[0]) for _, text in rows
    }
    assert "Exchange" not in get_physical_plan(scored)
    assert_same_rows(
        scored,
        [
            (id_, expected_scores[text], int(text == generate_toxic_text(7)))
            for id_, text in rows
        ],
    )
    filtered = drop_toxic_documents(documents, model)
    assert filtered.columns == documents.columns
    assert_same_rows(
        filtered.select("doc_id", "text"),
        [r for r in rows if r[1] != generate_toxic_text(7)],
    )


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_scores_are_zero_when_a_training_class_is_missing(spark, labels):
    documents = table(spark, TEXTS[:5])
    untrained_model = fit_toxicity(documents, table(spark, labels, LABEL_SCHEMA))
    assert (
        collect_rows(score_toxicity(documents, untrained_model).select("score"))
        == [(0.0,)] * 5
    )
    assert collect_rows(score_toxicity(table(spark, []), untrained_model)) == []


def test_held_out_accuracy_on_sample_corpus(spark):
    root = get_test_data_dir("sf0.01")
    scores = queries.toxicity_scores(spark, root).filter("held_out")
    labeled_scores = scores.join(read_table(spark, root, "labels"), "doc_id")
    positive_rates = dict(
        labeled_scores.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.7 and positive_rates[0] < 0.05
