"""Filter low-quality documents with rules ordered by rejection rate and cost.

Each rule is timed on a sample, and the rules are sorted by rejections per second. They run as a
single CASE expression, which short-circuits at the first rejection and skips the remaining
measures. Rule order affects the cost and the reported rule, but never which documents pass. All
document processing uses built-in Spark functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonstar.llm.expressions import let, text_or_empty, with_struct_fields
from carbonstar.plans.lineage import materialize_to_parquet

WINDOW_WORDS = 5
SAMPLE_ROWS = 1_000

_SPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"
# Lower bound on a rule's estimated cost, since jobs cannot be timed more precisely.
_LEAST_SECONDS = 0.005

Measures = Mapping[str, Column]


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate over ``build_text_measures`` columns. A null result passes."""

    name: str
    rejects: Callable[[Measures], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and runtime in seconds, measured in isolation on a sample."""

    rule: QualityRule
    rejected: float
    seconds: float


# Baseline rules that apply to any corpus.
BASE_RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 10),
    QualityRule(
        "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
    ),
)
# Heuristics for menus, tables, spam and encoded data, with thresholds that prose easily passes.
PROSE_RULES = (
    QualityRule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    QualityRule(
        "repeated_lines",
        lambda m: m["n_dup_lines"] > F.greatest(0.3 * m["n_lines"], F.lit(2)),
    ),
    QualityRule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    QualityRule("long_words", lambda m: m["word_chars"] > 20 * m["n_words"]),
    QualityRule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    QualityRule("digits", lambda m: 2 * m["n_digits"] > m["word_chars"]),
)
RULES = BASE_RULES + PROSE_RULES


def build_text_measures(text: Column, words: Column) -> dict[str, Column]:
    """Build the text measures available to rules. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total code points;
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and ``n_digits``: character counts;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier one;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def estimate_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile rules on up to ``sample_rows`` random documents and rank by rejections per second.

    A rule's cost excludes the time to split texts into words, which all rules share. Rules that
    reject nothing are ranked last, in ascending order of cost.
    """
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample_df = (
        documents.select("text")
        .sample(fraction, seed=0)
        .repartition(1)
        .limit(sample_rows)
    )
    # Read the sample in a single task so that wall-clock time reflects the total work.
    materialized_df = materialize_to_parquet(sample_df, "sample").coalesce(1)

    def profile_rule(predicate: Callable[[Measures], Column]) -> tuple[float, float]:
        rate_df = materialized_df.agg(
            F.avg(
                F.coalesce(_evaluate_with_measures(predicate), F.lit(False)).cast("int")
            )
        )
        start_time = time.perf_counter()
        return rate_df.collect()[0][0] or 0.0, time.perf_counter() - start_time

    baseline_seconds = min(
        profile_rule(lambda m: m["n_words"] < 0)[1] for _ in range(2)
    )
    estimates = []
    for rule in rules:
        rejection_rate, seconds = profile_rule(rule.rejects)
        estimates.append(
            RuleEstimate(
                rule, rejection_rate, max(seconds - baseline_seconds, _LEAST_SECONDS)
            )
        )
    return sorted(estimates, key=lambda e: (-e.rejected / e.seconds, e.seconds))


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the first evaluated rule that rejects the text.

    Measures listed in ``report`` are added to every row and reused by the rules. Each row is
    evaluated on its full text regardless of its ID. Null text is treated as empty, so all of its
    measures are 0.
    """
    ordered_rules = [
        estimate.rule for estimate in estimate_rules(documents, rules, sample_rows)
    ]

    def evaluate_rules(measures: Measures) -> Column:
        def build_result(values: Column) -> Column:
            precomputed = {name: values[i] for i, name in enumerate(report)}
            reason = _first_rejection(ordered_rules, {**measures, **precomputed}).alias(
                "rejected_by"
            )
            return F.struct(
                *(value.alias(name) for name, value in precomputed.items()), reason
            )

        return let(F.array(*(measures[name] for name in report)), build_result)

    return with_struct_fields(
        documents, _evaluate_with_measures(evaluate_rules)
    ).withColumn("kept", F.isnull("rejected_by"))


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, preserving the input schema."""
    ordered_rules = [
        estimate.rule for estimate in estimate_rules(documents, rules, sample_rows)
    ]
    return documents.filter(
        _evaluate_with_measures(lambda m: _first_rejection(ordered_rules, m)).isNull()
    )


def _evaluate_with_measures(build_expr: Callable[[Measures], Column]) -> Column:
    text = text_or_empty()
    words = F.array_remove(F.split(text, f"[{_SPACE}]"), "")
    return let(
        words, lambda bound_words: build_expr(build_text_measures(text, bound_words))
    )


def _first_rejection(rules: Sequence[QualityRule], measures: Measures) -> Column:
    reason = F.lit(None).cast("string")
    for rule in reversed(rules):
        reason = F.when(rule.rejects(measures), rule.name).otherwise(reason)
    return reason


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams in O(n log n), sorting to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["window"] == prev_ngram["window"]) | (
                ngram["window"] == next_ngram["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # Count each n-gram's words only up to the start of the next. The last one counts in full.
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        starts = let(F.sort_array(indexed_ngrams), find_duplicate_starts)
        return F.when(
            _count_duplicates(ngrams) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), build_ngram
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(ngrams, count_from_ngrams)
    ).otherwise(0)
