from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from carbonstar.llm import queries
from carbonstar.llm.automaton import SuffixAutomaton
from carbonstar.llm.inputs import read_table
from carbonstar.llm.license_texts import BASE_PHRASES, TEMPLATES
from carbonstar.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    get_physical_plan,
    prose,
    table,
    make_rows_with_edge_case_ids,
)
from tests.support import assert_same_rows, get_test_data_dir, collect_rows

MIT_LICENSE_TEXT = dict(TEMPLATES)["mit"]


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_expected_phrase_matches(text: str | None) -> tuple:
    words = split_words(text)
    matches = [
        (start, label)
        for label, phrase in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def notices(spark, *texts: str) -> list[list[tuple]]:
    scanned_df = scan_licenses(table(spark, enumerate(texts))).orderBy("doc_id")
    return [[tuple(notice) for notice in row.notices] for row in scanned_df.collect()]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=14))
def test_matching_statistics_match_brute_force_suffix_search(texts, document):
    automaton = SuffixAutomaton(texts)
    stats_by_end = {
        end: stats for end, *stats in automaton.matching_statistics(document)
    }
    for end in range(1, len(document) + 1):
        suffixes = (document[start:end] for start in range(end))
        longest_match = next(
            (suffix for suffix in suffixes if any(suffix in text for text in texts)), ""
        )
        if not longest_match:
            assert end not in stats_by_end
            continue
        length, state = stats_by_end[end]
        prefixes = {
            (n, offset): text[:offset]
            for n, text in enumerate(texts)
            for offset in range(len(text) + 1)
        }
        assert length == len(longest_match)
        assert sorted(automaton.ends[state]) == [
            position
            for position in prefixes
            if prefixes[position].endswith(longest_match)
        ]
        full_matches = {n for n in automaton.whole[state] if len(texts[n]) <= length}
        assert full_matches == {
            n for n, text in enumerate(texts) if text and longest_match.endswith(text)
        }


def test_distinguishes_similar_license_templates(spark):
    actual = notices(
        spark, *(f"{prose(1, 30)} {text} {prose(2)}" for _, text in TEMPLATES)
    )
    sizes = [(label, len(split_words(text))) for label, text in TEMPLATES]
    assert actual == [[(label, 30, 30 + size, 0, size, 1.0)] for label, size in sizes]


def test_chains_matches_across_edits_but_not_reordering_or_large_gaps(spark):
    # These notices are deliberately altered for the test.
    words = split_words(MIT_LICENSE_TEXT)
    size = len(split_words(MIT_LICENSE_TEXT))
    edited_words = [
        *words[:20],
        "acme",
        "corp",
        *words[20:70],
        "x",
        *words[71:120],
        *words[123:],
    ]
    chunks = [" ".join(words[start : start + 60]) for start in (0, 60, 120)]
    actual = notices(
        spark,
        " ".join(edited_words),
        " x ".join(reversed(chunks)),
        f" {prose(3)} ".join(chunks),
        MIT_LICENSE_TEXT * 2,
    )
    assert actual[0] == [("mit", 0, len(edited_words), 0, size, (size - 4) / size)]
    assert actual[1] == actual[2] == []
    assert actual[3] == [
        ("mit", 0, size, 0, size, 1.0),
        ("mit", size, 2 * size, 0, size, 1.0),
    ]


def test_assigns_labels_and_scores_without_shuffle(spark):
    rows = [
        (1, "Under CC BY-NC 4.0"),
        (2, MIT_LICENSE_TEXT),
        (3, prose(4)),
        (None, None),
    ]
    scanned_df = scan_licenses(
        add_conflicting_columns(table(spark, rows), "labels", "mentions", "score")
    )
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert_same_rows(
        scanned_df.select("doc_id", "labels", "score"),
        [
            (1, ["cc-by", "cc-by-nc"], 0.5),
            (2, ["mit"], 1.0),
            (3, [], 0.0),
            (None, [], 0.0),
        ],
    )
    assert collect_rows(scan_licenses(table(spark, []))) == []


def test_report_matches_brute_force_phrase_search(spark, tmp_path):
    sample_df = read_table(spark, get_test_data_dir("sf0.001"), "documents")
    word_boundary_texts = [
        "CC_BY cc\ncc-by",
        "écc by, cc byé",
        "all rights:RESERVED",
        "general public licenses",
    ]
    long_text = (
        f"{prose(5, 50_000)} {dict(TEMPLATES)['lgpl'] * 200} all rights reserved"
    )
    rows = make_rows_with_edge_case_ids(
        [
            *(row.text for row in sample_df.collect()),
            *EDGE_CASE_TEXTS,
            long_text,
            *word_boundary_texts,
        ]
    )
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.license_findings(spark, str(tmp_path)).drop("labels", "score")
    assert_same_rows(
        report_df,
        [(doc_id, *compute_expected_phrase_matches(text)) for doc_id, text in rows],
    )
