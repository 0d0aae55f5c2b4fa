from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbonstar.llm import queries, trigrams
from carbonstar.llm.inputs import read_table
from carbonstar.llm.secrets import RULES, SecretRule, redact_secrets, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    table,
    uses_python_udf,
    make_rows_with_edge_case_ids,
)
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_same_rows,
    get_test_data_dir,
    collect_rows,
)
from tests.support import settings as session_settings

# All credentials in this module are fake test values.
HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
SAMPLES = {
    "assign": f'😀é Api_Key" = "{HEX_SECRET}"',
    "access": f"x{AWS_ACCESS_KEY}x",
    "hex": HEX_SECRET[:24],
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-made-up-token",
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 16,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "url_login": "ftp://user:madeup@example.org/",
}
NEAR_MISSES = [
    "secret=token:abcdefgh",
    "token=short",
    AWS_ACCESS_KEY[:19],
    HEX_SECRET[:23],
    "to\u212aen=abcdefgh",
]


def compute_expected_spans(text: str | None, rules=RULES, whole=()) -> list[tuple]:
    return sorted(
        (
            match.start(0 if rule.kind in whole else rule.group),
            rule_index,
            match.end(),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def found(scanned_df) -> list[tuple]:
    rows = scanned_df.select("doc_id", "secrets").collect()
    return [(doc_id, [tuple(span) for span in spans]) for doc_id, spans in rows]


def satisfies(query: trigrams.Query, text: str) -> bool:
    term_matches = (
        t in text.lower() if isinstance(t, str) else satisfies(t, text)
        for t in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    fragments = [*SAMPLES.values(), *NEAR_MISSES, " ", "\n", "漢"]
    random_texts = ["".join(rng.choices(fragments, k=6)) for _ in range(60)]
    return make_rows_with_edge_case_ids(
        [*EDGE_CASE_TEXTS, *NEAR_MISSES, *SAMPLES.values(), *random_texts]
    )


@pytest.mark.parametrize("kind", SAMPLES)
def test_each_rule_detects_its_secret_format(kind):
    assert kind in {span[-1] for span in compute_expected_spans(SAMPLES[kind])}


def test_spans_match_full_scan(spark, rows):
    documents_df = add_conflicting_columns(
        table(spark, rows), "secrets", "document", "document_0", "satisfies_0"
    )
    scanned_df = scan_secrets(documents_df)
    assert scanned_df.columns == documents_df.columns and not uses_python_udf(
        scanned_df
    )
    assert_same_rows(
        found(scanned_df), [(id_, compute_expected_spans(text)) for id_, text in rows]
    )


def test_full_index_with_shuffle_join_matches_full_scan(spark, rows):
    documents_df = table(spark, rows)
    with session_settings(spark, NO_BROADCAST_CONFIG):
        actual = found(
            scan_secrets(
                documents_df, index=trigrams.build_inverted_index(documents_df)
            )
        )
    assert_same_rows(
        actual, [(id_, compute_expected_spans(text)) for id_, text in rows]
    )


def test_only_rules_without_trigrams_apply_to_unindexed_documents(spark):
    documents_df = table(spark, [(1, SAMPLES["assign"])])
    ((_, spans),) = found(
        scan_secrets(
            documents_df, index=trigrams.build_inverted_index(documents_df.limit(0))
        )
    )
    assert [kind for *_, kind in spans] == ["hex"]


def test_scans_and_redacts_long_text_with_many_secrets(spark):
    text = f"é token={HEX_SECRET} " * 30_000
    assert found(scan_secrets(table(spark, [(1, text)]))) == [
        (1, compute_expected_spans(text))
    ]
    redacted_df = redact_secrets(table(spark, [(1, text)]))
    assert collect_rows(redacted_df) == [(1, "é token=[REDACTED] " * 30_000)]


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(spark):
    rows = [
        (1, f"{AWS_ACCESS_KEY}\ufeff😀 token={HEX_SECRET}", 0),
        (2, "clean", 99),
        (None, None, None),
    ]
    documents_df = table(spark, rows, "doc_id bigint, text string, n_chars bigint")
    redacted_df = redact_secrets(documents_df, placeholder="_")
    assert_same_rows(redacted_df, [(1, "_\ufeff😀 token=_", 11), *rows[1:]])


def test_handles_empty_input_and_rules_without_trigrams(spark):
    assert collect_rows(redact_secrets(table(spark, []))) == []
    digit_rules = [SecretRule("digits", r"\d+", min_length=2)]
    assert found(scan_secrets(table(spark, [(1, "1 22")]), digit_rules)) == [
        (1, [(2, 0, 4, "digits")])
    ]


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24}", "ab", "abc|d", "(abc)*", "(abc)?", r"\p{L}abc", "[a[b]]cd", "éèê"],
)
def test_patterns_without_required_trigrams_yield_match_all(pattern):
    assert trigrams.build_trigram_query(pattern) == trigrams.MATCH_ALL


def test_query_requires_all_trigrams_of_one_alternative():
    query = trigrams.build_trigram_query("(?i)(Token|api_?key)=.*end")
    assert satisfies(query, "APIKEY= end") and satisfies(query, "end en= tok oke ken")
    assert not satisfies(query, "token=") and not satisfies(query, "tok key= end")


PATTERN_STRATEGY = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", ".", r"\d"]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "({}|{})", "({})?{}", "({})+{}", "({})*{}", "({}){{2}}{}"]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(PATTERN_STRATEGY, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcB01 "))
    assert satisfies(trigrams.build_trigram_query(pattern), text)


def test_report_starts_assignment_span_at_keyword(spark, tmp_path):
    rows = [(1, f'😀 Token = "{HEX_SECRET}"'), (2, "password = short"), (3, None)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:43,hex:11:43"
    digest, empty_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (spans, "")
    )
    assert_same_rows(
        queries.secret_findings(spark, str(tmp_path)),
        [
            (1, 1, 0, 1, digest, spans),
            (2, 0, 0, 0, empty_digest, ""),
            (3, 0, 0, 0, empty_digest, ""),
        ],
    )


def test_report_matches_reference_on_sample_corpus(spark):
    data_dir = get_test_data_dir("sf0.01")
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        spans = compute_expected_spans(text, whole=["assign"])
        formatted_spans = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        generic_spans = ",".join(
            formatted for formatted, span in zip(formatted_spans, spans) if span[1] < 3
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        digest = hashlib.sha256(generic_spans.encode()).hexdigest()
        expected.append((doc_id, *counts, digest, ",".join(formatted_spans)))
    assert any(row[1] for row in expected)
    assert_same_rows(queries.secret_findings(spark, data_dir), expected)
