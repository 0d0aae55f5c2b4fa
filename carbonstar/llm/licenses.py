"""Detect license notices in documents, even if names, years or clauses differ from the template.

All templates and phrases share one suffix automaton, so each text is scanned in a single pass.
Long matches are chained when they appear in the same order in the text and in a template. A chain
that covers enough of its template is reported as a notice. The scan requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonstar.llm.automaton import SuffixAutomaton
from carbonstar.llm.batches import Kernel, ddl_to_arrow_type, apply_text_kernel
from carbonstar.llm.expressions import text_or_empty, with_struct_fields
from carbonstar.llm.license_texts import BASE_PHRASES, NAME_PHRASES, TEMPLATES

# Score for a text that mentions a license without quoting it.
MENTION_SCORE = 0.5

# Lowercases ASCII letters and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code) in ascii_letters + digits else ord(" ")
    for code in range(256)
).lower()
_FINDINGS_SCHEMA = """
    n_words bigint,
    mentions array<struct<label: string, phrase: string, start: bigint>>,
    notices array<struct<
        label: string, start: bigint, end: bigint,
        template_start: int, template_end: int, coverage: double>>"""


@dataclass(frozen=True)
class LicenseScan:
    """Scan configuration: phrases and templates as (label, text) pairs, plus match thresholds.

    Phrases must match in full. Template matches of at least ``min_match`` words are chained across
    gaps of up to ``max_gap`` words, and a chain must cover ``min_coverage`` of its template.
    """

    phrases: Sequence[tuple[str, str]] = BASE_PHRASES + NAME_PHRASES
    templates: Sequence[tuple[str, str]] = TEMPLATES
    min_match: int = 4
    max_gap: int = 60
    min_coverage: float = 0.5


class _MatchChain(NamedTuple):
    covered: int
    template: int
    start: int
    end: int
    template_start: int
    template_end: int


def scan_licenses(documents: DataFrame, scan: LicenseScan = LicenseScan()) -> DataFrame:
    """Scan for licenses and add ``n_words``, ``mentions``, ``notices``, ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Offsets
    are zero-based word positions with exclusive ends. When notices overlap, the one covering the
    most words is kept. ``score`` is the greater of the best coverage and ``MENTION_SCORE`` (if a
    phrase matched), or 0 if nothing matched.

    Every row is preserved regardless of its ID and scanned in full. Null text is treated as empty.
    """
    arrow_type = ddl_to_arrow_type(_FINDINGS_SCHEMA)

    def build_kernel() -> Kernel:
        scanner = _Scanner(scan)
        return lambda texts: pa.array(
            [
                scanner.findings(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            arrow_type,
        )

    findings_df = with_struct_fields(
        documents, apply_text_kernel(text_or_empty(), build_kernel, _FINDINGS_SCHEMA)
    )
    mention_score = F.when(F.size("mentions") > 0, MENTION_SCORE).otherwise(0.0)
    return findings_df.withColumns(
        {
            "labels": sorted_set(F.concat("mentions.label", "notices.label")),
            "score": F.greatest(F.array_max("notices.coverage"), mention_score),
        }
    )


def sorted_set(labels: Column) -> Column:
    return F.sort_array(F.array_distinct(labels))


class _Scanner:
    def __init__(self, scan: LicenseScan) -> None:
        self._scan = scan
        self._entries = [*scan.templates, *scan.phrases]
        entry_words = [_words(text.encode()) for _, text in self._entries]
        self._sizes = [len(words) for words in entry_words]
        self._shortest = min([scan.min_match, *self._sizes])
        self._automaton = SuffixAutomaton(entry_words)

    def findings(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        words, mentions, matches = _words(text), [], []
        for end, length, state in self._automaton.matching_statistics(words):
            if length < self._shortest:
                continue
            for entry in self._automaton.whole[state]:
                if entry >= len(self._scan.templates) and self._sizes[entry] <= length:
                    mentions.append((*self._entries[entry], end - self._sizes[entry]))
            if length >= self._scan.min_match:
                if matches and matches[-1][0] == end - length:
                    matches.pop()
                matches.append((end - length, end, state))
        return len(words), mentions, self._notices(self._chains(matches))

    def _chains(self, matches: Iterable[tuple[int, int, int]]) -> Iterator[_MatchChain]:
        """Yield the best chain ending at each occurrence of a maximal match in a template."""
        max_gap, active_chains = self._scan.max_gap, []
        for start, end, state in matches:
            active_chains = [
                chain for chain in active_chains if start - chain.end <= max_gap
            ]
            new_chains = []
            for template, template_end in self._automaton.ends[state]:
                if template >= len(self._scan.templates):
                    continue
                template_start = template_end - (end - start)
                candidates = [
                    _MatchChain(
                        end - start, template, start, end, template_start, template_end
                    )
                ]
                for chain in (c for c in active_chains if c.template == template):
                    # Don't double-count words the chain already covers in the text or template.
                    gain = min(
                        end - start, end - chain.end, template_end - chain.template_end
                    )
                    if gain > 0 and template_start - chain.template_end <= max_gap:
                        updates = {
                            "covered": chain.covered + gain,
                            "end": end,
                            "template_end": template_end,
                        }
                        candidates.append(chain._replace(**updates))
                new_chains.append(max(candidates))
            active_chains += new_chains
            yield from new_chains

    def _notices(self, chains: Iterable[_MatchChain]) -> list[tuple]:
        """Return non-overlapping notices for the chains that meet the coverage threshold.

        Chains are ordered by end offset, so each can only overlap the most recently selected ones.
        """
        selected: list[_MatchChain] = []
        for chain in chains:
            if chain.covered >= self._scan.min_coverage * self._sizes[chain.template]:
                first_overlap = len(selected)
                while first_overlap and selected[first_overlap - 1].end > chain.start:
                    first_overlap -= 1
                if all(
                    other.covered < chain.covered for other in selected[first_overlap:]
                ):
                    selected[first_overlap:] = [chain]
        return [
            (self._entries[template][0], *offsets, covered / self._sizes[template])
            for covered, template, *offsets in selected
        ]


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()
