"""Detect and redact credentials, using a trigram index to prefilter documents for each pattern.

All document processing uses built-in Spark functions.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonstar.llm import trigrams
from carbonstar.llm.expressions import (
    let,
    prefix_scan,
    text_or_empty,
    unique_column_name,
)
from carbonstar.plans.lineage import materialize_to_parquet


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on a Java regex, which must not match the empty string.

    Matches are found left to right without overlap. The secret is capture group ``group``, which
    must end where the match ends. Secrets shorter than ``min_length`` are dropped after matching.
    A span covers only the secret, unless ``whole_match`` is set to include its prefix, such as the
    key name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Provider-agnostic secret patterns.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"(?<!\w)[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)
RULES = GENERIC_RULES + FORMAT_RULES

_SPANS_SCHEMA = "array<struct<start:bigint,rule:int,end:bigint,kind:string>>"


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    into: str = "secrets",
) -> DataFrame:
    """Add an array column ``into`` of secret spans with ``start``, ``rule``, ``end`` and ``kind``.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then
    by the rule's position in ``rules``. Each rule runs only on documents matching its trigram
    query, or on all documents if it has no required trigrams. ``index`` may be the precomputed
    output of ``trigrams.build_inverted_index`` for these documents. If omitted, only the posting
    lists the rules need are built.

    Every row is returned exactly once, even with a null or duplicate ID. Null or empty text has no
    spans, and long text is scanned without truncation.
    """
    queries = {rule: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    index_queries = {
        rule: query for rule, query in queries.items() if query != trigrams.MATCH_ALL
    }
    key_col = unique_column_name(documents, "document")
    flags_col = unique_column_name(documents, "satisfies")
    if index_queries:
        if index is None:
            index = trigrams.build_inverted_index(
                documents, trigrams.collect_trigrams(index_queries.values())
            )
        # Materialize so that a small candidate set is broadcast, avoiding a shuffle of the texts.
        candidates_df = materialize_to_parquet(
            trigrams.candidates(index, list(index_queries.values())), "candidates"
        )
        documents = documents.join(
            candidates_df.toDF(key_col, flags_col),
            trigrams.document_key() == F.col(key_col),
            "left",
        )

    is_candidate = {rule: F.col(flags_col)[i] for i, rule in enumerate(index_queries)}
    spans = [
        F.when(
            is_candidate.get(rule, F.lit(True)),
            _find_spans(text_or_empty(), rule, rule_idx),
        )
        for rule_idx, rule in enumerate(rules)
    ]
    spans_by_rule = F.array_compact(F.array(*spans).cast(f"array<{_SPANS_SCHEMA}>"))
    return documents.withColumn(into, F.sort_array(F.flatten(spans_by_rule))).drop(
        key_col, flags_col
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with ``placeholder``, preserving all rows and columns.

    Overlapping spans share one placeholder. If an ``n_chars`` column exists, it is recomputed for
    redacted rows. All other rows, including those with null text, are unchanged.
    """
    spans_col = unique_column_name(documents, "secrets")
    has_secrets = F.size(spans_col) > 0
    redacted_text = _replace_spans(F.col("text"), F.col(spans_col), placeholder)
    redacted_df = scan_secrets(documents, rules, into=spans_col).withColumn(
        "text", F.when(has_secrets, redacted_text).otherwise(F.col("text"))
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        redacted_df = redacted_df.withColumn(
            "n_chars", F.when(has_secrets, length).otherwise(F.col("n_chars"))
        )
    return redacted_df.drop(spans_col)


def _find_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return the spans matched by a rule, or null if its pattern has no matches.

    Spark returns matched strings but not their offsets. Splitting on the same pattern gives the
    gaps between matches, and the cumulative sum of gap and match lengths gives each end offset.
    """
    span_field = "match" if rule.whole_match else "value"

    def build_spans(matches: Column) -> Column:
        segment_lengths = F.zip_with(
            F.split(text, rule.pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        match_structs = F.arrays_zip(
            matches.alias("match"),
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group).alias("value"),
            prefix_scan(segment_lengths, operator.add).alias("end"),
        ).cast("array<struct<match:string,value:string,end:bigint>>")
        return F.transform(
            F.filter(
                match_structs, lambda match: F.length(match["value"]) >= rule.min_length
            ),
            lambda match: F.struct(
                (match["end"] - F.length(match[span_field])).alias("start"),
                F.lit(rule_idx).alias("rule"),
                match["end"].alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0),
        lambda matches: F.when(F.size(matches) > 0, build_spans(matches)),
    )


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace sorted ``spans`` with ``placeholder``, merging overlapping or adjacent spans."""
    gap_starts = F.array_prepend(
        prefix_scan(spans["end"], F.greatest), F.lit(0).cast("bigint")
    )
    gap_ends = F.array_append(spans["start"], F.length(text).cast("bigint"))
    gaps = F.filter(
        F.zip_with(
            gap_starts,
            gap_ends,
            lambda a, b: F.struct(a.alias("start"), (b - a).alias("length")),
        ),
        lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == F.size(spans)),
    )

    # UTF-32 is fixed-width, so offset lookups take constant time. The decoder strips a leading
    # byte-order mark, so prepend one to each segment to preserve any in the original text.
    def extract_gap(utf32: Column, gap: Column) -> Column:
        segment = F.substr(
            utf32, (4 * gap["start"] + 1).cast("int"), (4 * gap["length"]).cast("int")
        )
        return F.decode(
            F.concat(F.lit("\ufeff".encode("utf-32-be")), segment), "UTF-32"
        )

    segments = let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(gaps, lambda gap: extract_gap(utf32, gap)),
    )
    return F.array_join(segments, placeholder)
