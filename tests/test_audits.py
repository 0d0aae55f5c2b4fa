"""Test audit guarantees not covered by the SQL definitions. The misspellings are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from carbonstar.audits import validation
from carbonstar.audits.closing import report_reconciliation
from carbonstar.audits.dimensions import unlisted_value_audit
from carbonstar.audits.outliers import amount_outliers
from carbonstar.audits.sampling import audit_sample
from carbonstar.audits.validation import fact_validation, read_validated, with_faults
from carbonstar.domain import PURCHASE, TRIP
from carbonstar.reports.forms import office_ranking
from carbonstar.reports.panels import office_footprint
from tests.support import assert_same_rows, collect_rows, make_star


def test_validation_splits_facts_into_valid_and_quarantine_tables(
    spark, small_root, tmp_path
):
    quarantine = fact_validation(spark, small_root, str(tmp_path))
    assert_same_rows(
        quarantine.select("id_emission", "faults"),
        [
            ("M9", ["no_day"]),
            ("X1", ["bad_amount"]),
            ("M404", ["no_source"]),
            ("M3", ["no_employee"]),
            ("E404", ["no_source"]),
            ("Z1", ["unknown_kind"]),
        ],
    )
    assert [table.count() for table in read_validated(spark, str(tmp_path))] == [14, 6]


def test_validation_is_not_published_on_row_count_mismatch(
    spark, small_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        validation, "with_faults", lambda star: with_faults(star).limit(19)
    )
    with pytest.raises(RuntimeError, match="read 20 facts but stored 19"):
        fact_validation(spark, small_root, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_validated(spark, str(tmp_path))


def test_suggestions_use_only_allowed_values_of_same_column(spark):
    star = make_star(
        spark,
        staff=[
            ("1", "Los-Angeles", "H.R.D."),
            ("2", "Los-Angeles", "HRD"),
            ("3", None, "paris"),
        ],
        missions=[("M1", "Conference"), ("M2", "Séminaire")],
        equipment=[("E1", "E\N{COMBINING ACUTE ACCENT}cran "), ("E2", "")],
        facts=[("M1", TRIP), ("E1", "Matériel informatique"), ("E2", "materiel")],
    )
    assert_same_rows(
        unlisted_value_audit(spark, star),
        [
            ("office_localisation", "Los-Angeles", 2, "LOSANGELES"),
            ("office_localisation", None, 1, None),
            ("fonction_personnel", "H.R.D.", 1, "HRD"),
            ("fonction_personnel", "paris", 1, None),
            ("type_mission", "Séminaire", 1, None),
            ("type_materiel", "E\N{COMBINING ACUTE ACCENT}cran ", 1, "Ecran"),
            ("type_materiel", "", 1, None),
            ("type_emission", "Matériel informatique", 1, PURCHASE),
            ("type_emission", "materiel", 1, None),
        ],
    )


def test_reconciliation_explains_difference_between_footprint_and_ranking(
    spark, awkward_root
):
    footprints = dict(
        collect_rows(office_footprint(spark, awkward_root).select("office", "total_t"))
    )
    rankings = dict(
        collect_rows(office_ranking(spark, awkward_root).select("office", "total_t"))
    )
    for office, *line_items, ranking in collect_rows(
        report_reconciliation(spark, awkward_root)
    ):
        footprint, undated, other_period, duplicated, uncovered = line_items
        assert footprint == pytest.approx(footprints.get(office, 0))
        assert ranking == pytest.approx(rankings.get(office, 0))
        assert ranking == pytest.approx(
            footprint - undated - other_period + duplicated + uncovered
        )


def test_sample_point_on_boundary_selects_earlier_fact(spark):
    amounts = {"a": "0.1", "b": "0.2", "c": "0.5", "refund": "-9", "nothing": "0"}
    star = make_star(
        spark, facts=[(name, TRIP, "P", "D", kg) for name, kg in amounts.items()]
    )
    sample = audit_sample(spark, star, draws=4).select("draw_no", "id_emission")
    assert_same_rows(sample, [(1, "a"), (2, "b"), (3, "c"), (4, "c")])


def test_sampling_is_proportional_to_amount_when_timestamps_tie(spark):
    facts = [(f"M{n}", TRIP, "P", "D", "1") for n in range(3_000)]
    facts.append(("M5x", TRIP, "P", "D", "1000"))
    sample = collect_rows(audit_sample(spark, make_star(spark, facts=facts)))
    assert sorted(row[0] for row in sample) == list(range(1, 201))
    assert Counter(row[1] for row in sample).most_common(2)[0] == ("M5x", 50)


def test_amount_exactly_on_iqr_fence_is_not_outlier(spark):
    amounts = ["10"] * 9 + ["20"] * 9 + ["50", "50.000001", "-20", "-20.000001"]
    star = make_star(
        spark,
        facts=[("E", PURCHASE, "P", "D", kg) for kg in amounts],
        equipment=[("E", "Ecran")],
    )
    assert_same_rows(
        amount_outliers(spark, star).select("kg", "q1_kg", "q3_kg"),
        [(50.000001, 10.0, 20.0), (-20.000001, 10.0, 20.0)],
    )
