"""Tests for drill-down views on a synthetic 20-fact star schema, with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from carbonstar import Star
from carbonstar.domain import PURCHASE, TRIP
from carbonstar.views import columns, joins, loaded, slices, summaries
from tests.support import assert_same_rows, collect_rows, make_star, parse_utc

TRAINING = "Vocational Training"
EQUIPMENT_IDS = "E1 E2 E3 E4 E5 X1 E404"

# M3 is booked twice, once to an unknown employee. M8 belongs to Madrid; M9 has no matching date.
EXPECTED_KEYS = {
    slices.all_facts: f"M1 M2 M3 M3 M4 M5 M6 M7 M8 M9 X1 M404 {EQUIPMENT_IDS} Z1",
    slices.facts_of_kind: EQUIPMENT_IDS,
    slices.facts_in_period: "M1 M2 M3 M3 M4 M5 M6 M8 M404 E1 E3 E4 E5 X1 E404 Z1",
    slices.staff_in_scope: "P1 P2 P3 P4 P5",
    slices.staff_of_office: "P1 P2",
    slices.staff_of_selection: "P1 P2",
    slices.activities_of_category: "M1 M2 M3 M6 M8 X1",
    joins.facts_with_listed_office: f"M1 M2 M3 M4 M5 M6 M7 M9 X1 M404 {EQUIPMENT_IDS} Z1",
    joins.facts_with_employee: f"M1 M2 M3 M4 M5 M6 M7 M8 M9 X1 M404 {EQUIPMENT_IDS} Z1",
    joins.facts_with_day: f"M1 M2 M3 M3 M4 M5 M6 M7 M8 X1 M404 {EQUIPMENT_IDS} Z1",
    joins.trips_with_mission: "M1 M2 M3 M3 M4 M5 M6 M7 M8 M9 X1",
    joins.trips_of_types: "M1 M2 M6 M8",
    joins.purchases_with_type: EQUIPMENT_IDS,
}

# Age uses 365.25-day years, so P7 still counts as 22 for a trip on their 23rd birthday.
ROWS = {
    summaries.grand_total: [(20, 23.5)],
    summaries.mean_age_of_all_trips: [((2 * 44 + 3 * 38 + 22 + 54 + 34) / 8,)],
    summaries.office_headcounts: [
        ("PARIS", 2),
        *((office, 1) for office in ("LOSANGELES", "NEWYORK", "LONDON", "BERLIN")),
    ],
    summaries.headcounts_with_tonnes: [
        ("PARIS", 2, TRIP, 4.25),
        ("PARIS", 2, PURCHASE, 2.0),
        ("LOSANGELES", 1, TRIP, 1.5),
        ("LOSANGELES", 1, PURCHASE, 0.125),
        ("NEWYORK", 1, TRIP, 0.25),
        ("NEWYORK", 1, PURCHASE, 0.75),
        ("BERLIN", 1, TRIP, 0.125),
        ("BERLIN", 1, PURCHASE, 0.625),
        ("LONDON", 1, None, None),
    ],
    summaries.tonnes_by_office_and_purpose: [
        ("PARIS", "Conference", 2.0),
        ("PARIS", "Business Meeting", 0.75),
        ("PARIS", "Offsite", 0.75),
        ("PARIS", "Team Meeting", 0.5),
        ("LOSANGELES", TRAINING, 1.5),
        ("NEWYORK", TRAINING, 0.25),
        ("MADRID", TRAINING, 4.0),
        ("BERLIN", "Development", 0.125),
    ],
    summaries.trips_by_destination: [
        *((city, 2) for city in ("Tokyo", "Lima")),
        *((city, 1) for city in ("Oslo", "Bogotá", "Quito", "Dakar")),
    ],
    summaries.most_purchased_types: [
        ("PARIS", "PC portable", 2),
        ("NEWYORK", "Ecran", 1),
        ("LOSANGELES", "Imprimante", 1),
        ("BERLIN", None, 1),
    ],
    summaries.most_emitting_types: [
        ("PARIS", "Serveur", 1.5),
        ("NEWYORK", "Ecran", 0.375),
        ("LOSANGELES", "Imprimante", 0.125),
        ("BERLIN", None, 0.625),
    ],
    summaries.leading_types_side_by_side: [
        ("PARIS", "PC portable", 2, "Serveur", 1.5),
        ("NEWYORK", "Ecran", 1, "Ecran", 0.375),
        ("LOSANGELES", "Imprimante", 1, "Imprimante", 0.125),
        ("BERLIN", None, 1, None, 0.625),
    ],
    columns.kind_weights: [
        (TRIP, 19_125.0, 19.125),
        (PURCHASE, 3_500.0, 3.5),
        ("autre", 875.0, 0.875),
    ],
    columns.account_footprints: [
        ("P1", 0.75, 0.5, 1.25),
        ("P2", 3.5, 1.5, 5.0),
        ("P3", 1.5, 0.125, 1.625),
        ("P4", 0.25, 0.75, 1.0),
        ("P6", 4.0, 0.0, 4.0),
        ("P7", 0.125, 0.625, 0.75),
        ("P404", 9.0, 0.0, 9.0),
    ],
    columns.daily_fact_counts: [
        (date(2024, 2, 1), "2024-02", 1),
        (date(2024, 5, 1), "2024-05", 2),
        (date(2024, 6, 15), "2024-06", 6),
        (date(2024, 6, 30), "2024-06", 2),
        (date(2024, 7, 1), "2024-07", 3),
        (date(2024, 7, 31), "2024-07", 1),
        (date(2024, 9, 30), "2024-09", 2),
        (date(2024, 10, 1), "2024-10", 2),
    ],
    columns.trips_by_age: [(22, 1), (34, 2), (38, 3), (44, 2), (54, 1), (None, 1)],
    columns.mean_age_by_purpose: [
        (TRAINING, 47.33, "47.33 ans"),
        ("Conference", 36.0, "36.00 ans"),
        ("Business Meeting", 38.0, "38.00 ans"),
        ("Offsite", 38.0, "38.00 ans"),
        ("Development", 22.0, "22.00 ans"),
    ],
    columns.office_totals_as_text: [
        ("PARIS", 6.25, "6.25 t CO₂e"),
        ("MADRID", 4.0, "4.00 t CO₂e"),
        ("LOSANGELES", 1.625, "1.62 t CO₂e"),
        ("NEWYORK", 1.0, "1.00 t CO₂e"),
        ("LONDON", 0.875, "0.88 t CO₂e"),
        ("BERLIN", 0.75, "0.75 t CO₂e"),
    ],
    loaded.fully_matched_totals: [(TRIP, 9, 9.375), (PURCHASE, 6, 2.875)],
    loaded.reload_receipt: [
        ("emission_fact", 20, 20),
        ("mission", 10, 10),
        ("materiel", 6, 6),
        ("personnel", 7, 7),
        ("date", 8, 8),
    ],
}

EXPECTED_RANKINGS = {
    summaries.heaviest_destinations: (
        "Tokyo Bogotá Lima Oslo Rome Quito Dakar",
        [16.0, 0.75, 0.75, 0.75, 0.5, 0.125, None],
    ),
    summaries.all_time_travel_ranking: (
        "MADRID PARIS LOSANGELES NEWYORK BERLIN",
        [4.0, 3.75, 1.5, 0.25, 0.125],
    ),
    summaries.offices_by_footprint: (
        "PARIS LOSANGELES NEWYORK BERLIN LONDON",
        [6.25, 1.625, 1.0, 0.75, 0.0],
    ),
}


def parametrize_views(views: dict):
    return pytest.mark.parametrize("view", list(views), ids=lambda view: view.__name__)


@pytest.fixture(scope="module")
def star(spark, small_root) -> Star:
    return Star.at(spark, small_root)


@parametrize_views(EXPECTED_KEYS)
def test_filters_and_joins_return_expected_keys(spark, star, view):
    assert sorted(row[0] for row in collect_rows(view(spark, star))) == sorted(
        EXPECTED_KEYS[view].split()
    )


@parametrize_views(ROWS)
def test_aggregations_return_expected_rows(spark, star, view):
    assert_same_rows(view(spark, star), ROWS[view])


@parametrize_views(EXPECTED_RANKINGS)
def test_rankings_are_sorted_with_ties_broken_by_name(spark, star, view):
    labels, tonnes = EXPECTED_RANKINGS[view]
    expected = [
        (rank, *row) for rank, row in enumerate(zip(labels.split(), tonnes), start=1)
    ]
    assert collect_rows(view(spark, star)) == expected


def test_unparseable_amounts_are_null_and_employee_totals_default_to_zero(spark):
    amounts = [("A", " 1.5E3 "), ("B", "12,5"), ("B", "12,5"), ("B", None)]
    star = make_star(
        spark,
        facts=[("M", TRIP, employee_id, "D", kg) for employee_id, kg in amounts],
        staff=[("A",), ("A",), ("B",), ("C",), (None,)],
    )
    expected_amounts = [(" 1.5E3 ", 1, 1_500.0), ("12,5", 2, None), (None, 1, None)]
    assert_same_rows(columns.amount_readings(spark, star), expected_amounts)
    assert_same_rows(
        columns.employee_tonnes(spark, star), [("A", 1.5), ("B", 0.0), ("C", 0.0)]
    )


def test_display_name_is_code_for_unmapped_office_and_null_for_unmapped_kind(spark):
    facts = [("E", PURCHASE, "A"), ("E", PURCHASE, "A"), ("Z", "autre", "B")]
    star = make_star(spark, facts=facts, staff=[("A", "NEWYORK"), ("B", "MADRID")])
    assert_same_rows(
        columns.display_names(spark, star),
        [
            ("NEWYORK", "New York", PURCHASE, "Matériel", 2),
            ("MADRID", "MADRID", "autre", None, 1),
        ],
    )


def test_request_offices_are_uppercased_and_dates_expand_to_month_bounds(spark):
    common_fields = (parse_utc("2025-01-01"), "top_mission_types", None, None)
    requests = [
        (1, *common_fields, ["paris", "New York"], date(2024, 2, 10)),
        (2, *common_fields),
    ]
    star = make_star(spark, requests=requests)
    assert_same_rows(
        columns.requested_offices(spark, star).drop("offices"),
        [(1, ["PARIS", "NEW YORK"]), (2, None)],
    )
    assert_same_rows(
        columns.requested_months(spark, star).drop("start_date"),
        [(1, date(2024, 2, 1), date(2024, 2, 29)), (2, None, None)],
    )
