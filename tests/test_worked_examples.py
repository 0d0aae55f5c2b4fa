"""Edge-case tests for each job's business rules, using synthetic rows and hand-computed results."""

from __future__ import annotations

from datetime import date

from carbonstar import Star
from carbonstar.analytics import (
    allocation,
    attribution,
    cube,
    employees,
    equipment,
    travel,
    trends,
)
from carbonstar.audits import bookings, closing, dimensions
from carbonstar.domain import JOBS, MISSION_TYPES, OFFICES, PURCHASE, TRIP
from carbonstar.maintenance import corrections
from carbonstar.reports import batches, disclosure, panels
from carbonstar.views import summaries
from tests.support import assert_same_rows, collect_rows, make_star, parse_utc

SENT_AT = parse_utc("2025-01-01")


def make_trip(
    date_id: str,
    kg: float | None,
    employee_id: str | None = "P",
    to: str = "Lima",
    *extra_fields,
) -> tuple:
    return (
        to,
        TRIP,
        employee_id,
        date_id,
        None if kg is None else str(kg),
        *extra_fields,
    )


def make_purchase(
    date_id: str, kg: float | None, employee_id: str = "P", item: str = "Ecran"
) -> tuple:
    return (item, PURCHASE, employee_id, date_id, None if kg is None else str(kg))


def star(spark, facts: list[tuple], **tables) -> Star:
    """Build a Star with dates, cities and equipment types as keys. Staff defaults to P in Paris."""
    default_tables = {
        "staff": [("P", "PARIS", "HRD")],
        "calendar": [(date_id, date_id) for date_id in {fact[3] for fact in facts}],
        "missions": [(city, "Conference", city) for city in ("Lima", "Oslo")],
        "equipment": [(item, item) for item in ("Ecran", "Serveur")],
    }
    return make_star(spark, facts=facts, **(default_tables | tables))


def test_equipment_with_null_amount_is_counted_but_excluded_from_mean(spark):
    facts = [make_purchase("D", kg) for kg in (100, 200, None)]
    facts += [
        make_purchase("D", None, item="Serveur"),
        make_purchase("D", 100, item="unknown"),
    ]
    assert_same_rows(
        panels.equipment_stats(spark, star(spark, facts)),
        [
            ("PARIS", "Ecran", 3, 300.0, 150.0, 0.75),
            ("PARIS", "Serveur", 1, None, None, None),
            ("PARIS", None, 1, 100.0, 100.0, 0.25),
        ],
    )


def test_request_is_flagged_widened_only_when_nonempty_filter_has_no_valid_values(
    spark,
):
    leap_month_date = date(2024, 2, 10)
    requests = [
        (
            1,
            SENT_AT,
            "mission_impact",
            [],
            None,
            ["paris", "PARIS", None],
            leap_month_date,
            None,
        ),
        (
            2,
            SENT_AT,
            "top_mission_types",
            ["Conference"],
            ["hrd"],
            [" PARIS"],
            leap_month_date,
            None,
        ),
        (
            3,
            SENT_AT,
            "equipment_impact",
            ["Tablette", "Ecran"],
            ["HRD"],
            [],
            None,
            leap_month_date,
        ),
    ]
    jobs, offices = sorted(JOBS), sorted(OFFICES)
    assert_same_rows(
        batches.request_resolution(spark, make_star(spark, requests=requests)),
        [
            (1, sorted(MISSION_TYPES), jobs, ["PARIS"], leap_month_date, None, False),
            (2, None, jobs, offices, date(2024, 2, 1), date(2024, 2, 29), True),
            (3, ["Tablette"], ["HRD"], offices, None, leap_month_date, False),
        ],
    )


def test_restatement_moves_booking_and_omits_unchanged_months(spark):
    facts = [make_trip("2024-01-31", 500)] * 2 + [
        make_trip("2024-02-01", 9, "Q"),
        make_purchase("2024-03-01", 7),
    ]
    correction_rows = [
        (2, SENT_AT, "upsert", *make_trip("2024-02-01", 250)),
        (1, SENT_AT, "delete", *make_trip("2024-01-31", None)),
        (3, SENT_AT, "upsert", *make_purchase("2024-03-01", 7.0)),
    ]
    assert_same_rows(
        corrections.restatement_report(
            spark, star(spark, facts, corrections=correction_rows)
        ),
        [
            ("PARIS", "2024-01", 2, 0, 1.0, 0.0, -1.0),
            ("PARIS", "2024-02", 0, 1, 0.0, 0.25, 0.25),
        ],
    )


def test_duplicate_employees_and_bookings_overstate_footprint(spark):
    facts = [make_trip("D", 1_000)] * 2 + [make_purchase("D", 500)]
    source = star(spark, facts, staff=[("P", "PARIS")] * 2)
    assert collect_rows(bookings.footprint_overstatement(spark, source)) == [
        ("PARIS", 5, 2.5, 1, 1.5)
    ]


def test_activity_stays_unbooked_when_fact_kind_does_not_match(spark):
    facts = [
        make_trip("D", None),
        make_trip("D", 1, to="Ecran"),
        make_purchase("D", 0, item="Serveur"),
    ]
    assert_same_rows(
        dimensions.unbooked_activity(spark, star(spark, facts)),
        [
            ("dim_mission", "Conference", 2, 1, 1, 0.0),
            ("dim_materiel", "Ecran", 1, 1, 0, 0.0),
            ("dim_materiel", "Serveur", 1, 0, 0, 1.0),
        ],
    )


def test_month_close_includes_last_second_of_cutoff_day(spark):
    load_times = ["2024-01-01", "2024-03-05 23:59:59", "2024-03-06", "2024-05-30"]
    facts = [
        make_trip("2024-02-10", 1_000, "P", "Lima", parse_utc(ts)) for ts in load_times
    ]
    counts_by_wait_days = {0: 1, 5: 2, 10: 3, 30: 3, 90: 3}
    assert_same_rows(
        closing.month_close_completeness(spark, star(spark, facts)),
        [
            ("2024-02", wait_days, n, 4, float(n), 4.0, n / 4)
            for wait_days, n in counts_by_wait_days.items()
        ],
    )


def test_cube_distinguishes_nulls_from_subtotals_and_counts_distinct_employees(spark):
    staff = [("P", "PARIS", "HRD"), ("P", None, "HRD")]
    cube_df = cube.emission_cube(
        spark, star(spark, [make_trip("2024-01-01", 500)], staff=staff)
    )
    assert cube_df.count() == 24
    assert_same_rows(
        cube_df.filter("rolled_up IN (7, 15)").drop("job", "kind", "month"),
        [(7, "PARIS", 1, 1, 0.5), (7, None, 1, 1, 0.5), (15, None, 2, 1, 1.0)],
    )


def test_office_change_applies_from_effective_date_even_if_office_is_null(spark):
    changes = [
        (1, SENT_AT, "P", date(2024, 3, 1), "BERLIN"),
        (2, SENT_AT, "P", date(2024, 6, 1), None),
    ]
    facts = [
        make_trip("2024-02-29", 1_000),
        make_trip("2024-03-01", 2_000),
        make_trip("2024-06-01", 4_000),
    ]
    assert_same_rows(
        attribution.footprint_as_of_assignment(
            spark, star(spark, facts, changes=changes)
        ),
        [(2024, "PARIS", 7.0, 1.0), (2024, "BERLIN", 0.0, 2.0), (2024, None, 0.0, 4.0)],
    )


def test_trailing_year_total_starts_in_twelfth_month(spark):
    facts = [
        make_trip("2023-01-15", 2_000),
        make_purchase("2024-01-15", 3_000),
        make_trip("2024-02-01", 1_000),
    ]
    trend_df = trends.monthly_emission_trend(spark, star(spark, facts)).drop("office")
    assert collect_rows(trend_df.orderBy("month"))[10:] == [
        ("2023-11", 0, 2, None, None),
        ("2023-12", 0, 2, 2, None),
        ("2024-01", 3, 3, 3, 1.5),
        ("2024-02", 1, 4, 4, None),
    ]


def test_rank_change_compares_only_consecutive_months(spark):
    facts = [
        make_trip("2023-12-01", 2_000),
        make_trip("2023-12-01", 2_000, "Q"),
        make_trip("2024-01-01", None),
    ]
    facts += [make_trip("2024-01-01", -1_000, "Q"), make_trip("2024-03-01", 1_000)]
    assert_same_rows(
        trends.monthly_office_ranks(
            spark, star(spark, facts, staff=[("P", "PARIS"), ("Q", None)])
        ),
        [
            ("2023-12", "PARIS", 2.0, 1, None),
            ("2023-12", None, 2.0, 2, None),
            ("2024-01", None, -1.0, 1, 1),
            ("2024-01", "PARIS", None, 2, -1),
            ("2024-03", "PARIS", 1.0, 1, None),
        ],
    )


def test_yearly_change_decomposes_into_volume_and_intensity_effects(spark):
    facts = [make_trip("2023-12-31", 1_000)] * 2 + [make_trip("2024-01-01", 2_000)] * 3
    facts += [make_trip("2024-01-01", None), make_purchase("2024-01-01", 500)]
    assert_same_rows(
        trends.yearly_change_drivers(spark, star(spark, facts)),
        [
            ("PARIS", TRIP, 2, 3, 2.0, 6.0, 1.0, 3.0),
            ("PARIS", PURCHASE, 0, 1, 0.0, 0.5, 0.5, 0.0),
        ],
    )


def test_later_refund_does_not_clear_budget_breach_date(spark):
    facts = [
        make_trip("2023-05-01", 1_000),
        make_trip("2024-01-01", 1_500),
        make_trip("2024-01-01", -500),
    ]
    facts += [
        make_purchase("2024-02-01", 0.000001),
        make_trip("2024-03-01", -750.000001),
    ]
    assert collect_rows(trends.carbon_budget_burn(spark, star(spark, facts))) == [
        ("PARIS", 1, 0.25, 0.75, date(2024, 2, 1))
    ]


def test_per_capita_footprint_and_statements_include_employees_without_facts(spark):
    facts = [make_trip("2024-01-01", None), make_purchase("2024-12-31", 3_000, "Q")]
    facts.append(make_trip("2023-01-01", 500, "R"))
    source = star(
        spark, facts, staff=[(employee_id, "PARIS", "HRD") for employee_id in "PQRS"]
    )
    per_capita_df = employees.per_capita_footprint(spark, source)
    assert collect_rows(per_capita_df) == [("PARIS", "HRD", 4, 1, 3, 0.75)]
    assert sorted(
        collect_rows(employees.employee_statements(spark, source).drop("office"))
    ) == [
        ("P", 1, 0, 0, 0, 0),
        ("Q", 0, 1, 3, 0, 0.75),
        ("R", 0, 0, 0, 0.5, 0),
        ("S", 0, 0, 0, 0, 0),
    ]


def test_emission_concentration_computes_gini_coefficient(spark):
    # Sorted and floored at zero, the tonnes are 0, 1, 3 and 6.
    # The Gini coefficient is (-3*0 - 1*1 + 1*3 + 3*6) / (4*10).
    facts = [
        make_trip("2024-01-01", kg, employee_id)
        for employee_id, kg in zip("PQRS", (6_000, -500, 3_000, 1_000))
    ]
    source = star(
        spark,
        facts,
        staff=[(employee_id, "PARIS") for employee_id in "PQRS"] + [("T", "BERLIN")],
    )
    assert_same_rows(
        employees.emission_concentration(spark, source),
        [("PARIS", 4, 1.0, 0.6, 0.5), ("BERLIN", 1, 0.0, None, None)],
    )


def test_top_emitters_breaks_employee_and_destination_ties_alphabetically(spark):
    employee_ids = "ABCDEFGHIJK"
    facts = [
        make_trip("2024-01-01", 500, employee_id, city)
        for employee_id in employee_ids
        for city in ("Oslo", "Lima")
    ]
    facts += [
        make_trip("2024-01-01", 250, "K", "Oslo"),
        make_trip("2024-01-01", None, "K"),
    ]
    source = star(
        spark, facts, staff=[(employee_id, "PARIS") for employee_id in employee_ids]
    )
    tied_rows = [
        (rank, employee_id, 2, 1.0, "Lima")
        for rank, employee_id in enumerate("ABCDEFGHI", start=2)
    ]
    top_emitters_df = employees.top_emitters(spark, source).drop("office", "year")
    assert_same_rows(top_emitters_df, [(1, "K", 3, 1.25, "Oslo"), *tied_rows])


def test_age_bands_use_elapsed_days_rather_than_birthdays(spark):
    # Thirty 365.25-day years are 10,957.5 days, but the 30th birthday falls on day 10,957.
    facts = [
        make_trip("2024-01-01", 1_000),
        make_trip("2024-01-02", None),
        make_trip("2024-01-02", 500, "Q"),
    ]
    source = star(spark, facts, staff=[("P", None, None, "1994-01-01"), ("Q",)])
    assert_same_rows(
        travel.traveller_age_bands(spark, source).drop("mission_type"),
        [(20, 1, 1, 1.0), (30, 1, 1, 0.0), (None, 1, 1, 0.5)],
    )


def test_rolling_window_includes_day_365_and_excludes_day_366(spark):
    facts = [make_trip("2023-01-01", 1_000, employee_id) for employee_id in "PQ"]
    facts += [make_trip("2023-12-31", 1_000, "P"), make_trip("2024-01-01", 1_000, "Q")]
    assert_same_rows(
        travel.rolling_travel_peak(spark, star(spark, facts)),
        [("P", date(2023, 12, 31), 2, 2.0), ("Q", date(2023, 1, 1), 1, 1.0)],
    )


def test_back_to_back_trips_allow_gaps_of_at_most_seven_days(spark):
    facts = [make_trip(f"2024-01-{day:02}", 1_000) for day in (1, 1, 8, 15, 23, 23)]
    facts.append(make_trip("2024-01-19", 1_000, to="Oslo"))
    assert collect_rows(travel.back_to_back_trips(spark, star(spark, facts))) == [
        ("P", "Lima", date(2024, 1, 1), date(2024, 1, 15), 3, 4, 4, 2)
    ]


def test_group_trip_requires_three_distinct_employees(spark):
    facts = [make_trip("2024-01-01", 500, employee_id) for employee_id in "PQR"]
    facts += [make_trip("2024-01-02", 500, employee_id) for employee_id in "PPQ"]
    source = star(spark, facts, staff=[(employee_id, "PARIS") for employee_id in "PQR"])
    assert collect_rows(travel.group_trips(spark, source)) == [
        ("PARIS", "Lima", date(2024, 1, 1), 3, ["Conference"], 1.5)
    ]


def test_equipment_is_amortized_over_48_months_from_purchase_month(spark):
    facts = [make_purchase("2022-01-31", 48_000), make_purchase("2022-02-01", None)]
    amortization_df = equipment.equipment_amortization(spark, star(spark, facts))
    monthly_rows = collect_rows(
        amortization_df.select("month", "in_service", "amortized_t").orderBy("month")
    )
    assert len(monthly_rows) == 49
    assert monthly_rows[:2] == [("2022-01", 1, 1), ("2022-02", 2, 1)]
    assert monthly_rows[-2:] == [("2025-12", 2, 1), ("2026-01", 1, 0)]


def test_renewal_is_early_after_364_days_but_not_365(spark):
    facts = [make_purchase("2022-01-02", 1, employee_id) for employee_id in "PPQ"]
    facts += [
        make_purchase("2023-01-01", None, "P"),
        make_purchase("2023-01-02", 1, "Q"),
    ]
    assert collect_rows(
        equipment.equipment_renewal_intervals(spark, star(spark, facts))
    ) == [("Ecran", 2023, 2, 364.5, 364, 1)]


def test_monthly_tonnes_are_sorted_chronologically(spark):
    months = ["2024-10", "2022-12", "2024-02", "2023-01", "2025-03", "2023-11"]
    facts = [make_trip(f"{month}-01", 1) for month in months]
    monthly_rows = collect_rows(summaries.monthly_tonnes(spark, star(spark, facts)))
    assert [month for month, *_ in monthly_rows] == sorted(months)


def test_shared_emissions_are_allocated_by_traveller_count_with_headcount_fallback(
    spark,
):
    staff = [
        ("P", "PARIS"),
        ("Q", "PARIS"),
        ("R", "PARIS"),
        ("R", "BERLIN"),
        ("S", "PARIS"),
    ]
    facts = [make_trip("D", None, employee_id) for employee_id in "PPQ"] + [
        make_trip("D", 1_000, "R")
    ]
    facts += [make_trip("D", 6_000, "hub"), make_trip("D", 3_000, None, "Oslo")]
    facts.append(make_purchase("D", 1_000, "X", "Lima"))
    source = star(spark, facts, staff=[*staff, ("hub", "LONDON"), ("X", None)])
    assert_same_rows(
        allocation.shared_emission_allocation(spark, source, ["hub"]),
        [("PARIS", 3, 0.0, 4.0, 3.0, 7.0), ("BERLIN", 1, 1.0, 2.0, 1.0, 4.0)],
    )


def test_groups_below_anonymity_threshold_are_generalized_or_suppressed(spark):
    staff = [
        (employee_id, "PARIS", job)
        for employee_id, job in zip("PQRS", ["HRD", "HRD", "Economist", None])
    ]
    facts = [make_trip("2024-01-01", 500, employee_id) for employee_id in "PPQRS"]
    facts += [
        make_trip("2024-02-01", 500, "P", "Oslo"),
        make_trip("2024-02-01", None, "R"),
    ]
    facts += [make_trip("2024-03-01", 500), make_trip("2024-04-01", 500)]
    source = star(spark, facts, staff=staff)
    assert_same_rows(
        disclosure.public_travel_release(spark, source, min_travellers=2),
        [
            (0, "2024-01", "PARIS", "Lima", "HRD", 2, 3, 1.5),
            (1, "2024-01", "PARIS", "Lima", None, 2, 2, 1.0),
            (2, "2024-02", "PARIS", None, None, 2, 2, 0.5),
        ],
    )
