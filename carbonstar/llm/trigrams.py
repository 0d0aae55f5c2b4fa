"""A trigram index that narrows regular-expression searches to the documents that can match.

The method is Cox's ("Regular Expression Matching with a Trigram Index", 2012). A pattern implies
a Boolean query over the trigrams that any match must contain. Only printable ASCII trigrams are
indexed, in lowercase, so one index serves both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import operator
import re
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonstar.llm.expressions import let, text_or_empty

# Maximum number of strings tracked in a subpattern's exact match set.
_MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over ``terms``. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[str | Query]

    def trigrams(self) -> set[str]:
        nested = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*nested)

    def holds(self, doc_trigrams: Column) -> Column:
        """Return whether a document's ``doc_trigrams`` array satisfies the query."""
        predicates = (
            (
                term.holds(doc_trigrams)
                if isinstance(term, Query)
                else F.array_contains(doc_trigrams, term)
            )
            for term in self.terms
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, predicates, F.lit(self.needs_all))


MATCH_ALL = Query(True, frozenset())

# Analysis result for a subpattern: its exact match set, or a query that every match satisfies.
_MatchInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build the query that any text matching ``pattern`` must satisfy.

    Returns ``MATCH_ALL`` if no trigram is required, or if the pattern uses Java syntax that
    Python's parser does not support.
    """
    try:
        with warnings.catch_warnings(action="error", category=FutureWarning):
            return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def document_key() -> Column:
    """Return a row's index key. Rows with equal keys merge their trigrams, so no match is lost."""
    return F.xxhash64("doc_id", text_or_empty())


def build_inverted_index(
    documents: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Build the inverted index as ``trigram, document`` rows.

    If ``trigrams`` is omitted, the index is complete and can be stored for any later search,
    ideally sorted by trigram. Otherwise, only the posting lists of those trigrams are built.
    """
    lowercased = F.lower("text")
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all(lowercased, F.lit("(?=([ -~]{3}))"), 1)
        )
    else:
        requested = F.lit(sorted(trigrams)).cast("array<string>")
        doc_trigrams = let(
            lowercased,
            lambda text: F.filter(requested, lambda gram: text.contains(gram)),
        )
    keyed = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    return keyed.select(F.explode(doc_trigrams).alias("trigram"), "document")


def candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``document, satisfies`` (one flag per query) for documents that satisfy any query.

    All posting lists are intersected in a single aggregation by document. A trigram found in every
    document is therefore not a hot key, and each group holds only trigrams used by the queries.
    """
    postings = index.filter(F.col("trigram").isin(sorted(collect_trigrams(queries))))
    doc_trigrams = postings.groupBy("document").agg(
        F.collect_set("trigram").alias("present")
    )
    flags = F.array(*(query.holds(F.col("present")) for query in queries))
    return doc_trigrams.select("document", flags.alias("satisfies")).filter(
        F.array_max("satisfies")
    )


def collect_trigrams(queries: Iterable[Query]) -> set[str]:
    return Query(False, frozenset(queries)).trigrams()


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    segments: list[_MatchInfo] = []
    exact_set = {""}
    for known in (_analyze_item(*item) for item in items):
        if isinstance(known, Query):
            segments += [exact_set, known]
            exact_set = {""}
        elif len(exact_set) * len(known) > _MAX_EXACT_STRINGS:
            segments.append(exact_set)
            exact_set = known
        else:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in known}
    return _all_of(map(_as_query, [*segments, exact_set])) if segments else exact_set


def _analyze_item(opcode: object, value: object) -> _MatchInfo:
    if opcode is syntax.LITERAL:
        return _analyze_characters([value])
    if opcode is syntax.IN:
        return _analyze_char_class(value)
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in value[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _any_of(map(_as_query, branches))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        return _analyze_repeat(*value)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    return MATCH_ALL


def _analyze_repeat(
    min_count: int, max_count: int, body: Iterable[tuple]
) -> _MatchInfo:
    if (min_count, max_count) == (0, 1):
        body_info = _analyze_sequence(body)
        return body_info | {""} if isinstance(body_info, set) else MATCH_ALL
    # Three repetitions cover every trigram that further repetitions could produce.
    prefix_info = _analyze_sequence(list(body) * min(min_count, 3))
    return prefix_info if min_count == max_count <= 3 else _as_query(prefix_info)


def _analyze_char_class(members: Sequence[tuple]) -> _MatchInfo:
    if (syntax.LITERAL, ord("[")) in members:
        raise re.error("Java may read this bracket as a nested class")
    code_points: list[int] = []
    for opcode, value in members:
        if opcode is syntax.LITERAL:
            code_points.append(value)
        elif opcode is syntax.RANGE and value[1] - value[0] < _MAX_EXACT_STRINGS:
            code_points += range(value[0], value[1] + 1)
        else:
            return MATCH_ALL
    return _analyze_characters(code_points)


def _analyze_characters(code_points: Sequence[int]) -> _MatchInfo:
    lowercased = {chr(code).lower() for code in code_points}
    is_indexable = all(" " <= chr(code) <= "~" for code in code_points)
    return (
        lowercased
        if is_indexable and len(lowercased) <= _MAX_EXACT_STRINGS
        else MATCH_ALL
    )


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    clauses = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    }
    return _any_of(
        Query(True, clause)
        for clause in clauses
        if not any(other < clause for other in clauses)
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = (query.terms if query.needs_all else {query} for query in queries)
    return Query(True, frozenset().union(*terms))


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else Query(False, alternatives)
    )
