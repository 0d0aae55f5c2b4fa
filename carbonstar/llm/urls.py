"""Allow or block pages by host and path, without joining them to the rules table.

Each URL expands to a few lookup keys: the combinations of host suffix and path prefix that could
match a rule. A Bloom filter cascade built over all keys in the corpus determines exactly which of
them are rules. Pages are processed with built-in Spark functions only.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carbonstar.llm.bloom import (
    LEVEL_ERROR_RATE,
    MAX_CASCADE_BYTES,
    BloomFilterCascade,
    build_cascades,
)
from carbonstar.llm.expressions import ascii_lower, text_or_empty, unique_column_name
from carbonstar.plans.lineage import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RULES_SCHEMA = "array<struct<host:string,path:string,verdict:string>>"
_CANDIDATES_SCHEMA = (
    "array<struct<length:int,host_length:int,verdict:string,rule:string>>"
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(host, path, verdict)`` rules. Read long lists from files."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules)).cast(_RULES_SCHEMA)
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    error_rate: float = LEVEL_ERROR_RATE,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and the ``verdict``.

    The host follows the first ``://``, with A-Z lowercased. The path ends at ``?`` or ``#``.
    Both are empty for a null URL or one without ``://``. All rows are kept, including duplicates.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path (null, empty or starting with a slash) is a prefix of the URL's path. The longest rule
    takes precedence, then the one with the longer host, then ``block``. Rules without a host or a
    verdict are ignored. If no rule matches, ``rule`` is null and the verdict is ``default``.

    ``pages`` is read again after the cascade is built, and must not contain new URLs by then.
    ``error_rate`` and ``max_bytes`` size the cascade and never change a verdict. A rule list too
    large for one cascade is split across several, and each extra one materializes the pages once.
    """
    rules = rules.select(
        ascii_lower(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    ).filter("host != '' AND verdict IS NOT NULL")
    # Even a long rule list has few distinct shapes, bounded by max host depth * max path length.
    shapes = rules.select(
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("length"),
        "verdict",
    )
    candidates = _build_candidate_rules(shapes.distinct().collect())

    url = text_or_empty("url")
    parsed = pages.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    key = _key(F.col("verdict"), F.col("rule")).alias("key")
    cascades = build_cascades(
        rules.withColumn("rule", F.concat("host", "path")).select(key),
        parsed.select(F.inline(candidates)).select(key),
        error_rate,
        max_bytes,
    )

    def find_best_match(cascade: BloomFilterCascade) -> Column:
        matches = F.filter(
            candidates,
            lambda candidate: cascade.contains(_key(candidate.verdict, candidate.rule)),
        )
        return F.array_max(matches)

    match_col = unique_column_name(parsed, "best")
    evaluated = parsed.withColumn(match_col, find_best_match(next(cascades)))
    for cascade in cascades:
        evaluated = materialize_to_parquet(evaluated, "pages").withColumn(
            match_col, F.greatest(match_col, find_best_match(cascade))
        )
    verdict = F.coalesce(F.col(match_col).verdict, F.lit(default))
    return evaluated.withColumns(
        {"rule": F.col(match_col).rule, "verdict": verdict}
    ).drop(match_col)


def _build_candidate_rules(shapes: Sequence[Row]) -> Column:
    """Build the one rule per shape that would match the row, as a struct sortable by precedence."""

    def build_candidate(shape: Column) -> Column:
        host = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        rule = F.concat(host, F.left("path", shape["length"]))
        return F.struct(F.length(rule), F.length(host), shape["verdict"], rule)

    shape_array = F.array(*(F.struct(*map(F.lit, shape)) for shape in shapes))
    typed_shapes = shape_array.cast(
        "array<struct<labels:int,length:int,verdict:string>>"
    )
    return F.transform(typed_shapes, build_candidate).cast(_CANDIDATES_SCHEMA)


def _key(verdict: Column, rule: Column) -> Column:
    return F.concat_ws(" ", verdict, rule)
