"""Compact reports that run each corpus operator on its full input table under a data root."""

from __future__ import annotations

import operator
from dataclasses import replace
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.llm import (
    embeddings,
    licenses,
    packing,
    quality,
    secrets,
    sentence_pieces,
    simhash,
    toxicity,
    urls,
)
from carbonstar.llm.inputs import read_table
from carbonstar.llm.license_texts import BASE_PHRASES

# Default URL policy, as (host, path, verdict) tuples.
URL_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def get_report_sql(name: str) -> str:
    """Load the DuckDB query for a SQL-expressible report. It reads views named after the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's generic secret counts by kind, a hash of those spans, and all spans.

    Generic spans cover the whole match, so an assignment's span starts at its keyword.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    generic_kinds = [rule.kind for rule in secrets.GENERIC_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in generic_kinds) for rule in secrets.RULES
    ]
    return secrets.scan_secrets(read_table(spark, root, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    documents = read_table(spark, root, "documents")
    model = toxicity.fit_toxicity(documents, read_table(spark, root, "labels"))
    held_out = toxicity.is_held_out(F.col("doc_id")).alias("held_out")
    scored_df = toxicity.score_toxicity(documents, model)
    return scored_df.select("doc_id", held_out, "score", "predicted")


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Return each vector's near-duplicate links, group and keep flag.

    Vectors are compared within their label, using a cosine similarity threshold of 0.98.
    """
    return embeddings.embedding_groups(read_table(spark, root, "embeddings"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    verdicts_df = urls.apply_url_rules(
        read_table(spark, root, "pages"), urls.create_rule_table(spark, URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's main measures and flags for failing a base rule and passing all."""
    verdicts_df = quality.apply_quality_rules(
        read_table(spark, root, "documents"), report=REPORTED_MEASURES
    )
    measures = {name: F.col(name) for name in REPORTED_MEASURES}
    base_failed = reduce(
        operator.or_, (rule.rejects(measures) for rule in quality.BASE_RULES)
    )
    return verdicts_df.select(
        "doc_id", *REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def packing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Return each document piece's source position, token ID checksum and sequence assignment."""
    pieces = packing.decompose(read_table(spark, root, "documents"))
    return packing.assign_length_buckets(
        pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    )


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's ``BASE_PHRASES`` match summary, license labels and score."""
    base_mentions = F.filter(
        "mentions",
        lambda mention: mention.phrase.isin([text for _, text in BASE_PHRASES]),
    )
    findings_df = licenses.scan_licenses(
        read_table(spark, root, "documents")
    ).withColumn("base", base_mentions)
    return findings_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(licenses.sorted_set(F.col("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def sentence_piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token IDs and decoded text."""
    documents = read_table(spark, root, "documents")
    return sentence_pieces.encode_pieces(documents, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 2."""
    groups = simhash.simhash_groups(read_table(spark, root, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
