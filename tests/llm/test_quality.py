from __future__ import annotations

import random
import re
from collections import Counter
from unittest import mock

from pyspark.sql import functions as F

from carbonstar.llm import queries
from carbonstar.llm.inputs import read_table
from carbonstar.llm.quality import (
    QualityRule,
    estimate_rules,
    apply_quality_rules,
    filter_by_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    prose,
    table,
    uses_python_udf,
    make_rows_with_edge_case_ids,
)
from tests.support import assert_same_rows, get_test_data_dir, collect_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Synthetic low-quality texts, each designed to trigger exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 9),
    "repeated_passages": " ".join(prose(2, 20).split() * 2),
    "symbols": " | ".join(prose(3).split()),
    "repeated_lines": "\nmenu\n".join(prose(4).split()),
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(word * 8 for word in prose(5).split()),
    "capitals": prose(6).upper(),
    "digits": " ".join(map(str, range(1_000, 1_050))),
}


def compute_expected_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(5)
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<# ", " \n"], k=n)) for n in range(90)
    ]
    long_texts = [prose(7, 40_000) + " a b c d e" * 4_000, "same " * 50_000]
    rows = make_rows_with_edge_case_ids(
        [*EDGE_CASE_TEXTS, "a " * 5, "a " * 6, *long_texts, *noisy_texts]
    )
    documents_df = add_conflicting_columns(table(spark, rows), "n_words", "kept")
    result_df = apply_quality_rules(
        documents_df, rules=[], report=queries.REPORTED_MEASURES
    )
    expected = [
        (doc_id, *compute_expected_metrics(text), True) for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", *queries.REPORTED_MEASURES, "kept"), expected
    )


def test_each_rule_rejects_low_quality_text_and_keeps_valid_text(spark):
    boundary_texts = [prose(8, 10), f"va vb vc vd ve {prose(9, 40)} va vb vc vd ve"]
    reasons = {
        None: "too_short",
        **{text: name for name, text in LOW_QUALITY_TEXTS.items()},
    }
    rows = make_rows_with_edge_case_ids([*reasons, *boundary_texts, prose(10)])
    documents_df = add_conflicting_columns(table(spark, rows), "rejected_by")
    result_df = apply_quality_rules(documents_df).select(
        "doc_id", "rejected_by", "kept"
    )
    assert_same_rows(
        result_df, [(id_, reasons.get(text), text not in reasons) for id_, text in rows]
    )
    filtered_df = filter_by_quality(documents_df)
    assert filtered_df.columns == documents_df.columns and not uses_python_udf(
        filtered_df
    )
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if row[1] not in reasons],
    )


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def slow_sum(metrics):
        sequence = F.sequence(metrics["n_words"], F.lit(400_000))
        return F.aggregate(sequence, F.lit(0).cast("long"), lambda acc, x: acc + x)

    rules = [
        QualityRule("useless", lambda m: m["n_words"] < 0),
        QualityRule("costly", lambda m: slow_sum(m) > 0),
        QualityRule("cheap", lambda m: m["n_words"] > 4),
    ]
    estimates = estimate_rules(
        table(spark, [(n, "w " * (n + 1)) for n in range(40)]), rules
    )
    assert [(estimate.rule.name, estimate.rejected) for estimate in estimates] == [
        ("cheap", 0.9),
        ("costly", 1.0),
        ("useless", 0.0),
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    # With an empty sample, the rules tie and keep their order, so the second is never evaluated.
    rules = [
        QualityRule("all", lambda m: m["n_words"] >= 0),
        QualityRule("failing", lambda m: F.assert_true(m["n_words"] < 0).isNull()),
    ]
    with mock.patch("carbonstar.llm.quality._LEAST_SECONDS", 60):
        assert (
            collect_rows(
                filter_by_quality(table(spark, [(1, "a b")]), rules, sample_rows=0)
            )
            == []
        )


def test_handles_empty_input(spark):
    assert collect_rows(apply_quality_rules(table(spark, []))) == []


def test_report_keeps_documents_labelled_good_in_sample_corpus(spark):
    data_dir = get_test_data_dir("sf0.01")
    results_by_id = {
        row[0]: row[1:]
        for row in collect_rows(queries.quality_verdicts(spark, data_dir))
    }
    for doc_id, text in collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        metrics = compute_expected_metrics(text)
        failed = metrics[0] < 10 or 5 * metrics[-1] > metrics[0]
        assert results_by_id[doc_id][:-1] == (*metrics, failed) and not (
            failed and results_by_id[doc_id][-1]
        )
    labels = collect_rows(
        read_table(spark, data_dir, "labels").select("doc_id", "quality")
    )
    bad_keep_flags, good_keep_flags = (
        [results_by_id[id_][-1] for id_, quality in labels if quality == label]
        for label in (0, 1)
    )
    assert sum(good_keep_flags) > 0.97 * len(good_keep_flags) and sum(
        bad_keep_flags
    ) < 0.2 * len(bad_keep_flags)
