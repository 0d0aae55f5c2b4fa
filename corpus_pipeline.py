"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to later stages. Secrets are redacted after
near-duplicate removal and before tokenisation. Each stage's output is materialised as Parquet in
the session's shared directory, so losing an executor recomputes only part of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonstar.llm import packing, quality, secrets, simhash, toxicity
from carbonstar.llm.inputs import read_table
from carbonstar.plans.lineage import materialize_to_parquet


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents under ``sf_dir``.

    If either class is missing from the training data, all documents are kept.
    """
    training_dfs = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return toxicity.drop_toxic_documents(docs, toxicity.fit_toxicity(*training_dfs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group, even with duplicate rows or null IDs."""
    return simhash.without_near_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``, keeping all documents."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token IDs into one row per training sequence. Each document adds at least one token."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", drop_junk),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir``. Empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
