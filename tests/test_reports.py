"""Tests for reports against hand-computed results on a small star schema."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest

from carbonstar import ALL_OFFICES, Scope, Star
from carbonstar.domain import TRIP
from carbonstar.plans.parallel import run_concurrently
from carbonstar.reports import batches, dashboard, export, forms, panels
from carbonstar.sources.csv_folders import write_csv
from carbonstar.sources.schemas import FACTS, REQUESTS, STAR_TABLES
from carbonstar.sources.store import get_latest_release_path
from tests.datasets import SMALL_STAR
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    make_star,
    stopped_at_commit,
    parse_utc,
    write_data_root,
)

FULL_YEAR_PERIOD = {"start": date(2024, 1, 1), "end": date(2024, 12, 31)}


@pytest.fixture
def star(spark, small_root) -> Star:
    return Star.at(spark, small_root)


def scalar(df) -> float:
    ((value,),) = collect_rows(df)
    return value


def test_footprint_includes_offices_without_facts_and_facts_without_dates(spark, star):
    assert collect_rows(panels.office_footprint(spark, star)) == [
        ("PARIS", 2, 4.25, 2.0, 6.25, 1),
        ("LOSANGELES", 1, 1.5, 0.125, 1.625, 2),
        ("NEWYORK", 1, 0.25, 0.75, 1.0, 3),
        ("BERLIN", 1, 0.125, 0.625, 0.75, 4),
        ("LONDON", 1, 0.0, 0.0, 0.0, 5),
    ]


def test_equipment_leaders_include_unknown_items_and_break_ties_by_type(spark, star):
    assert_same_rows(
        panels.equipment_leaders(spark, star),
        [
            ("BERLIN", None, 1, None),
            ("LOSANGELES", "Imprimante", 1, "Imprimante"),
            ("NEWYORK", "Ecran", 1, "Ecran"),
            ("PARIS", "PC portable", 2, "Serveur"),
        ],
    )


def test_months_and_destinations_are_sorted(spark, star):
    months = [
        ("2024-02", 1),
        ("2024-06", 3),
        ("2024-07", 2),
        ("2024-09", 1),
        ("2024-10", 1),
    ]
    cities = [
        (1, "Lima", 2),
        (2, "Tokyo", 2),
        (3, "Bogotá", 1),
        (4, "Dakar", 1),
        (5, "Oslo", 1),
    ]
    assert collect_rows(panels.monthly_missions(spark, star)) == months
    assert collect_rows(panels.top_destinations(spark, star)) == cities


def test_panels_filter_by_office(spark, star):
    assert collect_rows(panels.office_footprint(spark, star, "NEWYORK")) == [
        ("NEWYORK", 1, 0.25, 0.75, 1.0, 1)
    ]
    assert collect_rows(panels.equipment_leaders(spark, star, "LONDON")) == []
    assert collect_rows(panels.monthly_missions(spark, star, "LOSANGELES")) == [
        ("2024-07", 2)
    ]
    assert collect_rows(panels.top_destinations(spark, star, "BERLIN")) == [
        (1, "Quito", 1)
    ]


@pytest.mark.parametrize("office", ["MADRID", "paris"])
def test_unlisted_office_code_returns_empty_panels(spark, star, office):
    for panel in (
        panels.office_footprint,
        panels.top_destinations,
        dashboard.office_dashboard,
    ):
        assert collect_rows(panel(spark, star, office)) == []


def test_office_scope_is_configurable(spark, small_root):
    star = Star.at(spark, small_root, Scope(offices=("MADRID",)))
    assert collect_rows(panels.office_footprint(spark, star)) == [
        ("MADRID", 1, 4.0, 0.0, 4.0, 1)
    ]


def test_duplicate_employee_key_fans_out_tonnes_but_not_headcount(spark):
    star = make_star(
        spark,
        facts=[("M1", TRIP, "P1", "D1", "100")],
        staff=[("P1", "PARIS"), ("P1", "PARIS"), ("P1", "BERLIN"), (None, "LONDON")],
    )
    footprint_df = panels.office_footprint(spark, star)
    assert collect_rows(footprint_df.select("office", "employees", "total_t")) == [
        ("PARIS", 1, 0.2),
        ("BERLIN", 1, 0.1),
        ("LONDON", 0, 0.0),
    ]


def test_impact_date_range_is_inclusive(spark, star):
    assert scalar(forms.equipment_impact(spark, star, "PC portable")) == 0.625
    assert scalar(forms.mission_impact(spark, star)) == 1.5


def test_equipment_impact_accepts_unlisted_type(spark, star):
    assert (
        scalar(forms.equipment_impact(spark, star, "Imprimante", [], ["losangeles"]))
        == 0.125
    )


def test_empty_or_invalid_selections_fall_back_to_all_listed_values(spark, star):
    assert (
        scalar(forms.mission_impact(spark, star, [], [], [], **FULL_YEAR_PERIOD)) == 4.5
    )
    assert (
        scalar(
            forms.mission_impact(
                spark, star, ["Offsite"], None, ["MADRID"], **FULL_YEAR_PERIOD
            )
        )
        == 4.5
    )


def test_adjacent_periods_are_additive_and_reversed_period_is_empty(spark, star):
    def get_impact(start: date, end: date) -> float:
        return scalar(forms.mission_impact(spark, star, [], [], [], start, end))

    assert (
        get_impact(FULL_YEAR_PERIOD["start"], date(2024, 6, 30))
        + get_impact(date(2024, 7, 1), FULL_YEAR_PERIOD["end"])
        == 4.5
    )
    assert get_impact(FULL_YEAR_PERIOD["end"], FULL_YEAR_PERIOD["start"]) == 0.0


def test_top_mission_types_include_unlisted_types(spark, star):
    expected = [
        (1, "Conference", 2.0),
        (2, "Business Meeting", 0.75),
        (3, "Offsite", 0.75),
    ]
    assert collect_rows(forms.top_mission_types(spark, star)) == expected
    assert collect_rows(forms.top_mission_types(spark, star, top_n=0)) == []
    early_june_df = forms.top_mission_types(
        spark, star, start=date(2024, 6, 1), end=date(2024, 6, 15)
    )
    assert collect_rows(early_june_df) == [(1, "Conference", 2.0), (2, "Offsite", 0.75)]


def test_mission_type_without_amounts_has_null_tonnes(spark, star):
    october_df = forms.top_mission_types(spark, star, jobs=[], start=date(2024, 10, 20))
    assert collect_rows(october_df) == [(1, "Conference", None)]


def test_mean_age_averages_over_trips_from_all_offices(spark, star):
    assert scalar(forms.mean_traveller_age(spark, star)) == 47.33
    assert (
        scalar(
            forms.mean_traveller_age(spark, star, ["Development"], **FULL_YEAR_PERIOD)
        )
        == 22.0
    )
    assert (
        scalar(
            forms.mean_traveller_age(spark, star, ["Team Meeting"], **FULL_YEAR_PERIOD)
        )
        == 0.0
    )


@pytest.mark.parametrize(
    ("choice", "top_n", "expected"),
    [
        (
            "all",
            0,
            {"PARIS": 5.75, "MADRID": 4.0, "LOSANGELES": 1.625, "NEWYORK": 1.0}
            | {"LONDON": 0.875, "BERLIN": 0.75},
        ),
        ("mission", 2, {"MADRID": 4.0, "PARIS": 3.75}),
        (
            "materiel",
            None,
            {"PARIS": 2.0, "NEWYORK": 0.75, "BERLIN": 0.625, "LOSANGELES": 0.125},
        ),
        ("materiel_informatique", 1, {"PARIS": 5.75}),
    ],
)
def test_office_ranking_applies_emission_type_and_top_n(
    spark, star, choice, top_n, expected
):
    ranking_df = forms.office_ranking(spark, star, emission_type=choice, top_n=top_n)
    assert collect_rows(ranking_df) == [
        (rank, *entry) for rank, entry in enumerate(expected.items(), start=1)
    ]


@pytest.mark.parametrize("form", [forms.office_ranking, forms.top_mission_types])
def test_rejects_negative_top_n(spark, star, form):
    with pytest.raises(ValueError, match="negative"):
        form(spark, star, top_n=-1)


def test_batch_results_match_single_request_reports(spark, star):
    submitted_at = parse_utc("2025-01-01")
    period = tuple(FULL_YEAR_PERIOD.values())
    requests = [
        (1, submitted_at, "mission_impact", [], None, ["New York"], *period),
        (
            2,
            submitted_at,
            "equipment_impact",
            ["Imprimante", "Serveur"],
            [],
            [],
            *period,
        ),
        (3, submitted_at, "equipment_impact", [], [], [], *period),
        (4, submitted_at, "mission_impact", [], [], [], *reversed(period)),
        (
            5,
            submitted_at,
            "top_mission_types",
            None,
            ["Business Executive"],
            ["paris"],
            date(2024, 6, 9),
        ),
        (6, submitted_at, "mean_traveller_age", ["Development"], None, None, *period),
        (7, submitted_at, "office_ranking", None, None, None, *period, "mission", 2),
    ]
    star = star.with_table(REQUESTS, make_dataframe(spark, REQUESTS, requests))
    assert_same_rows(
        batches.impact_batch(spark, star), [(1, 4.5), (2, 0.125), (3, 0.0), (4, 0.0)]
    )
    assert_same_rows(
        batches.top_mission_types_batch(spark, star).drop("request_id"),
        forms.top_mission_types(spark, star),
    )
    assert collect_rows(batches.traveller_age_batch(spark, star)) == [(6, 1, 22.0)]
    assert_same_rows(
        batches.office_ranking_batch(spark, star),
        [(7, 1, "MADRID", 4.0), (7, 2, "PARIS", 3.75)],
    )


def test_all_offices_dashboard_lists_each_office_and_aggregates_trips(spark, star):
    rows = collect_rows(dashboard.office_dashboard(spark, star))
    metrics = {(panel, rank): tuple(values) for panel, rank, *values in rows}
    assert len(metrics) == len(rows)
    assert metrics["total_t", 2] == ("LOSANGELES", None, 1.625)
    assert metrics["most_purchased", 2] == ("LOSANGELES", "Imprimante", 1.0)
    assert metrics["destination", 1] == (ALL_OFFICES, "Lima", 2.0)


def test_dashboard_scans_facts_once(spark, star):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for batch in record_batches:
            rows_read.add(len(batch))
            yield batch

    facts_df = star.table(FACTS)
    instrumented_star = star.with_table(
        FACTS, facts_df.mapInArrow(count_rows, facts_df.schema)
    )
    dashboard.office_dashboard(spark, instrumented_star).collect()
    assert rows_read.value == len(SMALL_STAR["facts"])


def test_snapshot_matches_live_dashboard_without_reading_source(spark, star, tmp_path):
    dashboard.write_snapshot(spark, star, str(tmp_path))

    def assert_matches_live(office: str) -> None:
        served_df = dashboard.serve_dashboard(
            spark, "no such root", str(tmp_path), office
        )
        assert_same_rows(
            served_df.drop("built_at"), dashboard.office_dashboard(spark, star, office)
        )

    run_concurrently(
        spark, assert_matches_live, [ALL_OFFICES, *star.scope.offices, "MADRID"]
    )


def test_snapshot_refreshes_when_stale_and_survives_interrupted_refresh(
    spark, tmp_path
):
    def get_paris_total(now: int) -> list[tuple]:
        served_df = dashboard.serve_dashboard(
            spark, source, str(tmp_path / "pages"), "PARIS", now, 60
        )
        return collect_rows(
            served_df.filter("panel = 'total_t'").select("built_at", "figure")
        )

    source = Star.at(spark, write_data_root(tmp_path / "root", **SMALL_STAR))
    assert get_paris_total(100) == [(100, 6.25)]
    write_data_root(
        tmp_path / "root", **SMALL_STAR | {"facts": SMALL_STAR["facts"] * 2}
    )
    with stopped_at_commit():
        get_paris_total(160)
    assert get_paris_total(159) == [(100, 6.25)]
    assert get_paris_total(160) == [(160, 12.5)]


def test_dashboard_from_csv_returns_same_rows_without_reparsing_facts(
    spark, star, tmp_path
):
    for table in STAR_TABLES:
        write_csv(star.table(table), str(tmp_path / table))
    csv_dashboard_df = dashboard.office_dashboard(spark, tmp_path)
    assert not [path for path in csv_dashboard_df.inputFiles() if f"/{FACTS}/" in path]
    assert_same_rows(csv_dashboard_df, dashboard.office_dashboard(spark, star))


def test_snapshot_is_replaced_atomically(spark, star, tmp_path):
    def get_paris_total() -> float:
        footprint_df = dashboard.read_snapshot(spark, str(tmp_path), "PARIS")[
            "footprint"
        ]
        return scalar(footprint_df.select("total_t"))

    dashboard.write_snapshot(spark, star, str(tmp_path))
    doubled_star = star.with_table(
        FACTS, make_dataframe(spark, FACTS, SMALL_STAR["facts"] * 2)
    )
    with stopped_at_commit():
        dashboard.write_snapshot(spark, doubled_star, str(tmp_path))
    assert get_paris_total() == 6.25
    dashboard.write_snapshot(spark, doubled_star, str(tmp_path))
    assert get_paris_total() == 12.5


def test_export_writes_matching_csv_and_replaces_previous_release(
    spark, star, tmp_path
):
    export.report_export(spark, star, str(tmp_path), end=date(2024, 3, 1))
    exported_rows = collect_rows(export.report_export(spark, star, str(tmp_path)))
    assert ("Toutes", 3, "Los Angeles", 1.625, "1.62 t CO₂e") in exported_rows

    (path,) = Path(get_latest_release_path(spark, str(tmp_path)), "csv").glob("*.csv")
    header, *csv_rows = csv.reader(
        path.read_text(encoding="utf-8").splitlines(), delimiter=";"
    )
    assert header == ["kind_label", "place", "office_label", "total_t", "total_text"]
    assert csv_rows == [list(map(str, row)) for row in sorted(exported_rows)]
