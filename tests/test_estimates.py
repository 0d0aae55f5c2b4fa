"""Check that approximate results stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from carbonstar.domain import TRIP
from carbonstar.estimates.samples import sample_by_hash, sampled_footprint_estimate
from carbonstar.estimates.sketches import (
    approx_amount_quantiles,
    approx_distinct_travellers,
    approx_frequent_journeys,
    merge_traveller_sketches,
)
from carbonstar.sources.schemas import FACTS
from carbonstar.sources.store import Table
from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    query_typed_tables,
    collect_rows,
    settings,
    make_star,
    write_data_root,
)


@pytest.fixture(params=["sample", "awkward"])
def root(request, awkward_root) -> str:
    return get_test_data_dir("sf0.01") if request.param == "sample" else awkward_root


def test_distinct_travellers_are_within_three_percent(spark, root, tmp_path):
    exact = query_typed_tables(
        root,
        """SELECT choice, period, count(*), count(DISTINCT id_personnel)
           FROM trips JOIN listed_staff USING (id_personnel) JOIN calendar USING (date_id),
                unnest([office, 'ALL_OFFICES']) AS choices (choice),
                unnest([month, year::VARCHAR, 'ALL']) AS periods (period)
           WHERE day IS NOT NULL GROUP BY ALL""",
    )
    actual = collect_rows(approx_distinct_travellers(spark, root, str(tmp_path)))
    pairs = zip(sorted(actual), sorted(exact), strict=True)
    for (*group, estimate), (*exact_group, traveller_count) in pairs:
        assert group == exact_group
        assert abs(estimate - traveller_count) <= max(1, 0.03 * traveller_count)
    assert_same_rows(merge_traveller_sketches(Table(spark, tmp_path).read()), actual)


def test_quantile_rank_error_is_within_half_a_percent(spark, root):
    exact = query_typed_tables(
        root,
        """SELECT office, kind, year, list(kg::DOUBLE ORDER BY kg)
           FROM trips_and_purchases JOIN listed_staff USING (id_personnel)
           JOIN calendar USING (date_id)
           WHERE day IS NOT NULL AND kg IS NOT NULL GROUP BY ALL""",
    )
    actual = collect_rows(approx_amount_quantiles(spark, root))
    for row, (*group, amounts) in zip(sorted(actual), sorted(exact), strict=True):
        n = len(amounts)
        assert row[:4] == (*group, n)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = max(1, math.floor((quantile - 0.005) * n))
            max_rank = min(n, math.ceil((quantile + 0.005) * n))
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def assert_frequent_journeys(spark, root: str) -> None:
    journey_counts = query_typed_tables(
        root,
        """SELECT id_personnel, destination, count(*) FROM trips JOIN missions USING (id_emission)
           WHERE id_personnel IS NOT NULL AND destination IS NOT NULL GROUP BY ALL""",
    )
    exact = {(employee, city): trips for employee, city, trips in journey_counts}
    total = sum(exact.values())
    actual = {
        row[:2]: row[2:] for row in collect_rows(approx_frequent_journeys(spark, root))
    }
    assert {
        journey for journey, trips in exact.items() if trips >= 0.002 * total
    } <= set(actual)
    for journey, (estimate, reported_total) in actual.items():
        assert exact[journey] >= 0.001 * total
        assert abs(estimate - exact[journey]) <= 0.001 * total
        assert reported_total == total


def test_finds_all_frequent_journeys(spark, root):
    assert_frequent_journeys(spark, root)


def test_frequent_journeys_handles_empty_partitions(spark, awkward_root, empty_root):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_frequent_journeys(spark, awkward_root)
    assert_frequent_journeys(spark, empty_root)


def test_finds_scattered_heavy_hitter_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    facts = [
        ("M", TRIP, "regular" if n % 500 == 0 else f"P{n}") for n in range(100_000)
    ]
    root = write_data_root(tmp_path, facts=facts, missions=[("M", None, "Lima")])
    assert_frequent_journeys(spark, root)


def test_sampled_footprint_is_within_six_standard_errors(spark, root):
    exact = query_typed_tables(
        root,
        """SELECT office, count(kind), coalesce(sum(x), 0), coalesce(sum(x * x), 0)
           FROM (
               SELECT office, kind, kg * copies / 1000 AS x
               FROM (SELECT id_personnel, office, count(*) AS copies FROM listed_staff GROUP BY ALL)
               LEFT JOIN trips_and_purchases USING (id_personnel)
           ) GROUP BY office""",
    )
    actual = collect_rows(sampled_footprint_estimate(spark, root))
    for row, (office, fact_count, total, sum_of_squares) in zip(
        sorted(actual), sorted(exact), strict=True
    ):
        assert row[0] == office
        assert abs(row[1] - fact_count / 10) <= 1.5 * math.sqrt(fact_count) + 1
        assert abs(row[2] - total) <= 18 * math.sqrt(sum_of_squares)


def test_estimate_and_standard_error_match_stored_sample(spark, tmp_path):
    facts = [(f"M{n}", TRIP, "P", "D", "1500") for n in range(400)]
    star = make_star(
        spark, facts=facts, staff=[("P", "PARIS"), ("P", "PARIS"), ("Q", "BERLIN")]
    )
    actual = sampled_footprint_estimate(spark, star, str(tmp_path))
    stored_sample = Table(spark, tmp_path).read()
    n = stored_sample.count()
    expected = [
        ("PARIS", n, 10 * 3.0 * n, math.sqrt(90 * 3.0**2 * n)),
        ("BERLIN", 0, 0.0, 0.0),
    ]
    assert_same_rows(actual, expected)
    assert_same_rows(
        sample_by_hash(star.table(FACTS).repartition(7), 10), stored_sample
    )
