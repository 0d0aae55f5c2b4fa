from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from carbonstar.llm import queries
from carbonstar.llm.bloom import MAX_CASCADE_BYTES, build_cascade, build_cascades
from carbonstar.llm.inputs import read_table
from carbonstar.llm.urls import apply_url_rules, create_rule_table
from tests.llm.support import (
    add_conflicting_columns,
    get_physical_plan,
    table,
    uses_python_udf,
)
from tests.support import assert_same_rows, get_test_data_dir, collect_rows

PAGE_SCHEMA = "page_id bigint, url string"
RESULT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def compute_expected_verdict(url: str, rules) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_default_rules_on_edge_case_urls(spark):
    long_host = "a." * 50_000 + "com"
    long_path = "/fr/" + "x/" * 50_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "HTTP://É.Example.ORG/es/A#b": (
            "É.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "://example.org/en/19?u=x://y": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://a.com/de/\n": ("a.com", "/de/\n", "com/de/", "block"),
        f"ftp://{long_host}{long_path}": (long_host, long_path, "com/fr/", "allow"),
    }
    rows = [*enumerate(expected), (5, "http://org/"), (None, "http://org/")]
    pages = add_conflicting_columns(
        table(spark, rows, PAGE_SCHEMA), "host", "rule", "verdict", "key"
    )
    verdicts = apply_url_rules(pages, create_rule_table(spark, queries.URL_RULES))
    assert_same_rows(
        verdicts.select(RESULT_COLUMNS), [(id_, *expected[url]) for id_, url in rows]
    )


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 200])
def test_large_rule_list_verdicts_match_brute_force(spark, max_bytes):
    rng = random.Random(2)

    def generate_host_and_path(depth: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcde", k=rng.randint(2, depth)))
        return (
            host,
            "".join(["/", *rng.choices("xy/", k=depth)])[: rng.randint(0, depth)],
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    rows = [
        (page_id, "http://" + "".join(generate_host_and_path(5)))
        for page_id in range(2_000)
    ]
    invalid_rules = [(None, "/", "block"), ("", "/", "block"), ("a", None, None)]
    rules_df = table(
        spark, rules + invalid_rules, "host string, path string, verdict string"
    )
    pages = add_conflicting_columns(table(spark, rows, PAGE_SCHEMA), "best_0", "rule")
    verdicts = apply_url_rules(
        pages, rules_df, error_rate=0.25, max_bytes=max_bytes
    ).select(RESULT_COLUMNS)
    assert bool(verdicts.inputFiles()) == (max_bytes < MAX_CASCADE_BYTES)
    assert "Join" not in get_physical_plan(verdicts)
    assert_same_rows(
        verdicts, [(id_, *compute_expected_verdict(url, rules)) for id_, url in rows]
    )


def test_oversized_key_set_is_sharded_into_size_limited_cascades(spark):
    universe = spark.range(2_000, numPartitions=2).selectExpr("id", "string(id) AS key")
    cascades = list(
        build_cascades(universe.filter("id % 4 = 0"), universe, max_bytes=400)
    )
    sizes = [
        8 * sum(len(level.words) for level in cascade.levels) for cascade in cascades
    ]
    assert len(sizes) > 1 and max(sizes) <= 400
    match_count = sum(
        cascade.contains(F.col("key")).cast("int") for cascade in cascades
    )
    assert universe.filter(match_count != F.expr("int(id % 4 = 0)")).isEmpty()


def test_deeper_cascade_levels_eliminate_false_positives(spark):
    universe = spark.range(4_000, numPartitions=2).selectExpr("id", "string(id) AS key")
    cascade = build_cascade(universe.filter("id % 4 = 0"), universe, error_rate=0.1)
    assert len(cascade.levels) > 3
    assert (
        universe.filter(cascade.levels[0].might_contain(F.col("key"))).count() > 1_100
    )
    assert universe.filter(
        cascade.contains(F.col("key")) != F.expr("id % 4 = 0")
    ).isEmpty()
    with pytest.raises(ValueError, match="over 100 bytes"):
        build_cascade(universe, universe, max_bytes=100)


def test_empty_pages_and_empty_rules(spark):
    assert (
        collect_rows(
            apply_url_rules(
                table(spark, [], PAGE_SCHEMA),
                create_rule_table(spark, queries.URL_RULES),
            )
        )
        == []
    )
    verdicts = apply_url_rules(
        table(spark, [(1, "x://a/b")], PAGE_SCHEMA),
        create_rule_table(spark, []),
        "block",
    )
    assert collect_rows(verdicts.select(RESULT_COLUMNS)) == [
        (1, "a", "/b", None, "block")
    ]


def test_sample_pages_are_classified_without_join(spark):
    root = get_test_data_dir("sf0.01")
    verdicts = queries.url_verdicts(spark, root)
    assert not re.search(
        "Join|Exchange|html", get_physical_plan(verdicts)
    ) and not uses_python_udf(verdicts)
    pages = collect_rows(read_table(spark, root, "pages").select("page_id", "url"))
    expected = [
        (id_, *compute_expected_verdict(url, queries.URL_RULES)) for id_, url in pages
    ]
    assert_same_rows(verdicts, expected)
