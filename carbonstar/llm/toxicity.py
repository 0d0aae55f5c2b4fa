"""Score documents for toxicity with a subword model fitted on a bounded sample of labelled data.

Scoring takes one pass and no shuffle. The model is serialized with the tasks, and its size is
bounded by its settings: at most 24 MB by default, and usually under 100 kB.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonstar.llm.batches import apply_text_kernel
from carbonstar.llm.expressions import text_or_empty
from carbonstar.llm.subwords import FeatureConfig, SubwordModel, TrainingConfig, train
from carbonstar.plans.lineage import materialize_to_parquet

THRESHOLD = 0.5
FOLDS = 5


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and bytes of text per class in the training sample."""

    rows: int = 3_000
    size: int = 8 << 20


def is_held_out(doc_id: Column) -> Column:
    """Flag a deterministic fifth of the ids as the evaluation set. Null ids are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    features: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train on the full texts of a sample of ``labels``, which has ``doc_id`` and ``toxic``.

    Held-out ids, null ids and null labels are excluded. An id is toxic if any of its labels is.
    Sampling is hash-based, so it does not depend on partitioning. The sample has one text per id
    and no duplicate texts within a class. If either class is missing, all scores are 0.
    """
    train_labels = (
        labels.filter(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    train_labels = materialize_to_parquet(train_labels, "labels")
    negatives, positives = (
        train_labels.filter(F.col("toxic") == label).orderBy("draw").limit(limits.rows)
        for label in (False, True)
    )
    candidates = materialize_to_parquet(
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("draw", "toxic")
        .agg(F.min("text").alias("text")),
        "examples",
    )
    sample_keys = _select_within_budget(candidates, limits.size)
    sample = candidates.filter(
        F.expr(f"draw IN ({', '.join(['NULL', *map(str, sample_keys)])})")
    )
    examples = sample.toArrow().sort_by("draw")
    targets = examples["toxic"].to_numpy().astype(int)
    return train(examples["text"].combine_chunks(), targets, features, training)


def toxicity(model: SubwordModel, column: str = "text") -> Column:
    """Return the probability that a text is toxic, using all its words and no other features.

    A null or empty text gets the same score as a text with no known features.
    """
    return apply_text_kernel(
        text_or_empty(column),
        lambda: lambda texts: pa.array(model.probabilities(texts)),
        "double",
    )


def score_toxicity(
    documents: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0), keeping all rows."""
    scored = documents.withColumn("score", toxicity(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic_documents(
    documents: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``. The schema is unchanged."""
    return documents.filter(toxicity(model) < threshold)


def _select_within_budget(candidates: DataFrame, size: int) -> list[int]:
    """Greedily pick ``draw`` keys in order, up to ``size`` bytes of distinct texts per class."""
    metadata = candidates.select(
        "draw", "toxic", F.xxhash64("text"), F.octet_length("text")
    )
    remaining_bytes = {False: size, True: size}
    selected = {}
    for sample_key, label, text_hash, length in sorted(metadata.collect()):
        if length <= remaining_bytes[label] and (label, text_hash) not in selected:
            remaining_bytes[label] -= length
            selected[label, text_hash] = sample_key
    return list(selected.values())
