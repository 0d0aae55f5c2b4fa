"""Check iterative analyses against brute force and others for invariants. Place names are made up."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, combinations_with_replacement
from unittest import mock

import pytest

from carbonstar.analytics.cube import emission_cube
from carbonstar.analytics.employees import travel_cap_for_target
from carbonstar.analytics.routes import robust_route_factors, route_pareto
from carbonstar.analytics.spellings import (
    destination_spelling_groups,
    merged_top_destinations,
)
from carbonstar.analytics.travel import co_travel_groups
from carbonstar.definitions import get_job_sql
from carbonstar.domain import PURCHASE, TRIP
from carbonstar.sources.store import Table
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    assert_same_rows,
    get_test_data_dir,
    edit_distance,
    find_connected_components,
    query_typed_tables,
    collect_rows,
    settings,
    make_star,
    write_data_root,
)


def compute_expected_circles(root: str) -> list[tuple]:
    trips = query_typed_tables(
        root,
        "SELECT id_emission, id_personnel, kg FROM trips WHERE id_personnel IS NOT NULL",
    )
    employees_by_trip = defaultdict(set)
    kg_by_employee = Counter()
    for trip, employee, kg in trips:
        employees_by_trip[trip].add(employee)
        kg_by_employee[employee] += kg or 0
    employees_by_trip.pop(None, None)
    components = find_connected_components(
        pair for group in employees_by_trip.values() for pair in combinations(group, 2)
    )
    return [
        (
            employee,
            min(component),
            len(component),
            float(sum(map(kg_by_employee.get, component))) / 1000,
        )
        for component in components
        for employee in component
    ]


def normalize_text(text: str) -> str:
    return "".join(filter(str.isalnum, unicodedata.normalize("NFKD", text).lower()))


def test_co_travel_groups_match_brute_force_on_sample_data(spark):
    root = get_test_data_dir("sf0.001")
    assert_same_rows(co_travel_groups(spark, root), compute_expected_circles(root))


def test_nulls_purchases_and_duplicates_create_no_co_travel_edges(spark, tmp_path):
    chain = [
        (f"M{n + step}", TRIP, f"P{n}", "D", "1") for n in range(12) for step in (0, 1)
    ]
    edge_cases = [
        (None, TRIP, "P0", "D", "7"),
        (None, TRIP, "loner", "D", "7"),
        ("M0", TRIP, None),
    ]
    edge_cases += [
        ("M0", PURCHASE, "buyer"),
        ("solo", TRIP, "twice"),
        ("solo", TRIP, "twice"),
    ]
    edge_cases += [("", TRIP, ""), ("", TRIP, " ")]
    root = write_data_root(tmp_path, facts=chain + edge_cases)
    actual = co_travel_groups(spark, root)
    assert_same_rows(actual, compute_expected_circles(root))
    assert {row[1:] for row in collect_rows(actual)} == {
        ("P0", 12, 0.031),
        ("", 2, 0.0),
    }


def test_spelling_groups_match_brute_force(spark):
    rng = random.Random(2)
    itinerary = "Valdorne - Kestravik - " * 20
    spellings = [
        "Valdorne",
        "VALDORNE ",
        "Valdôrne",
        "Valdorme",
        "Valdormes",
        "Vladorne",
        "Osk",
    ]
    spellings += [
        "Ösk",
        "Oslo",
        "Tavik",
        "Taviks",
        "",
        "?",
        "--",
        itinerary,
        itinerary + "x",
    ]
    spellings += ["".join(rng.choices("abc", k=rng.randint(5, 7))) for _ in range(150)]
    spellings += rng.choices(spellings, k=200)
    counts = Counter(spellings)

    def is_fuzzy_match(first: str, second: str) -> bool:
        a = normalize_text(first)
        b = normalize_text(second)
        is_candidate = min(len(a), len(b)) >= 6 and abs(len(a) - len(b)) <= 1
        return a == b or (is_candidate and edit_distance(a, b) == 1)

    expected = [
        (spelling, counts[spelling], min(group, key=lambda s: (-counts[s], s)), size)
        for group in find_connected_components(
            p for p in combinations_with_replacement(counts, 2) if is_fuzzy_match(*p)
        )
        for size in [sum(map(counts.get, group))]
        for spelling in group
    ]
    star = make_star(
        spark, missions=[(None, None, spelling) for spelling in [*spellings, None]]
    )
    assert_same_rows(destination_spelling_groups(spark, star), expected)


def test_merging_spelling_variants_improves_destination_rank(spark, tmp_path):
    visits = {"Lima": 4, "Valdorne": 3, "VALDORNE": 1, "Valdorme": 1, None: 2}
    star = make_star(
        spark,
        facts=[
            (str(city), TRIP, "P", "D")
            for city, trips in visits.items()
            for _ in range(trips)
        ],
        staff=[("P", "PARIS")],
        missions=[(str(city), None, city) for city in visits]
        + [("unbooked", None, "Valdorne")],
        calendar=[("D", None)],
    )
    destination_spelling_groups(spark, star, str(tmp_path))
    assert collect_rows(
        merged_top_destinations(spark, star, mapping=str(tmp_path))
    ) == [
        (1, "Valdorne", 5, 3),
        (2, "Lima", 4, 1),
        (3, None, 2, 1),
    ]


def compute_expected_trimmed_mean(amounts: list[str]) -> tuple[int, int, float, int]:
    retained, trim_rounds = [Fraction(amount) for amount in amounts], 0
    for _ in range(10):
        mean = sum(retained) / len(retained)
        variance = sum((amount - mean) ** 2 for amount in retained) / (
            len(retained) - 1
        )
        inliers = [
            amount for amount in retained if (amount - mean) ** 2 <= 9 * variance
        ]
        trim_rounds += len(inliers) < len(retained)
        retained = inliers
    return (
        len(amounts),
        len(retained),
        float(sum(retained) / len(retained)),
        trim_rounds,
    )


def test_route_factors_match_exact_trimmed_mean(spark):
    rng = random.Random(4)
    routes = {
        "all equal": ["0.1"] * 30,
        "exactly three deviations": ["10.1"] * 17 + ["9.4", "10.8"],
        "never settles": ["1"] * 40 + [str(5**power) for power in range(1, 16)],
        "long tail": [f"{rng.lognormvariate(5, 1.2):.2f}" for _ in range(300)],
        "too few": ["5"] * 9,
    }
    facts = [(city, TRIP, "P", "D", kg) for city, kgs in routes.items() for kg in kgs]
    facts += [(city, TRIP, "P", "D", kg) for city in routes for kg in ("0", "-3", None)]
    star = make_star(
        spark,
        facts=facts + [("nowhere", TRIP, "P", "D", "1")] * 12,
        staff=[("P", "PARIS"), ("P", "BERLIN"), ("P", "BERLIN"), ("P", "MADRID")],
        missions=[(city, None, city) for city in routes] + [("nowhere", None, None)],
    )
    expected = [
        (office, city, *compute_expected_trimmed_mean(amounts * copies))
        for office, copies in (("PARIS", 1), ("BERLIN", 2))
        for city, amounts in routes.items()
        if len(amounts) * copies >= 10
    ]
    assert_same_rows(robust_route_factors(spark, star), expected)


def test_route_starting_exactly_at_pareto_threshold_is_not_core(spark):
    amounts = {"a": "0.7", "b": "0.1", "c": "0.1", "d": "0.1", "refunded": "-5"}
    star = make_star(
        spark,
        facts=[(city, TRIP, "P", "D", kg) for city, kg in amounts.items()],
        staff=[("P", "PARIS")],
        missions=[(city, None, city) for city in amounts],
    )
    assert_same_rows(
        route_pareto(spark, star).select("place", "destination", "core"),
        [(1, "a", True), (2, "b", True), (3, "c", False), (4, "d", False)],
    )


@pytest.mark.parametrize("cut", [0.2, 0.75])
def test_travel_cap_meets_reduction_target(spark, cut):
    tonnes = [1, 3, 3, 3, 5, 10]
    star = make_star(
        spark,
        facts=[
            ("M", TRIP, f"P{n}", "D", f"{t}000") for n, t in enumerate([*tonnes, 0, -4])
        ],
        staff=[(f"P{n}", "PARIS") for n in range(8)],
        calendar=[("D", "2024-03-01")],
    )
    ((_, traveller_count, total, cap, capped_count),) = collect_rows(
        travel_cap_for_target(spark, star, cut=cut)
    )
    assert (traveller_count, total) == (6, 25)
    assert sum(min(t, cap) for t in tonnes) == pytest.approx((1 - cut) * total)
    assert capped_count == sum(t > cap for t in tonnes)


def test_large_cube_uses_many_partitions_without_shuffling_by_level(
    spark, awkward_root, monkeypatch, capsys
):
    monkeypatch.setattr("carbonstar.plans.sizing.ROWS_PER_TASK", 100)
    replace_patch = mock.patch.object(
        Table, "replace", autospec=True, side_effect=Table.replace
    )
    with settings(spark, NO_BROADCAST_CONFIG), replace_patch as replace_spy:
        cube = emission_cube(spark, awkward_root)
        replace_spy.call_args.args[1].explain()
    assert_matches_sql(cube, awkward_root, get_job_sql("analytics", "emission_cube"))
    plan = capsys.readouterr().out
    shuffles = re.findall(
        r"Exchange hashpartitioning\((id_personnel.*?), (\d+)\)", plan
    )
    assert len(shuffles) == 3
    assert all(
        int(num_partitions) >= 15 and "level" not in keys
        for keys, num_partitions in shuffles
    )
