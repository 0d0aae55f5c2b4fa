"""Test that models outperform simple baselines on holdout data without target leakage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from carbonstar import open_star
from carbonstar.domain import MISSION_TYPES, PURCHASE, TRIP
from carbonstar.functions.parsing import parse_kg
from carbonstar.models.anomalies import fact_anomaly_scores
from carbonstar.models.effects import trip_emission_drivers
from carbonstar.models.forecast import monthly_emission_forecast
from carbonstar.models.imputation import gap_filled_travel, trip_amount_imputation
from carbonstar.models.nowcast import open_month_nowcast
from carbonstar.models.purposes import mission_type_inference
from carbonstar.models.segments import employee_segments
from carbonstar.sources.schemas import FACTS
from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    query_typed_tables,
    collect_rows,
    make_star,
    parse_utc,
)

JOINED_TRIPS_SQL = (
    "trips JOIN staff USING (id_personnel) JOIN missions USING (id_emission)"
)


@pytest.fixture(params=["sf0.001", "sf0.01"])
def root(request) -> str:
    return get_test_data_dir(request.param)


def test_imputation_outperforms_median_baseline(spark, root):
    rows = collect_rows(trip_amount_imputation(spark, root))
    train_filter = "kg IS NOT NULL AND loaded_utc < '2024-10-01'"
    columns = "id_emission, id_personnel, office, destination, kg::DOUBLE"
    expected = query_typed_tables(
        root, f"SELECT {columns} FROM {JOINED_TRIPS_SQL} WHERE NOT ({train_filter})"
    )
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row[-1] < math.inf for row in rows)

    ((median,),) = query_typed_tables(
        root, f"SELECT median(kg::DOUBLE) FROM {JOINED_TRIPS_SQL} WHERE {train_filter}"
    )
    actual, predicted = np.array([row[-2:] for row in rows if row[-2] is not None]).T
    assert np.abs(actual - predicted).mean() <= 0.8 * np.abs(actual - median).mean()


def test_imputation_ignores_holdout_amounts(spark, awkward_root):
    star = open_star(spark, awkward_root)
    is_holdout = F.col("loaded_at") >= parse_utc("2024-10-01")
    amounts = F.when(is_holdout, "123456").otherwise(F.col("kg_co2e"))
    modified_star = star.with_table(
        FACTS, star.table(FACTS).withColumn("kg_co2e", amounts)
    )
    assert_same_rows(
        *(trip_amount_imputation(spark, s).drop("kg") for s in (star, modified_star))
    )


def test_gap_filling_approximates_masked_amounts(spark):
    star = open_star(spark, get_test_data_dir("sf0.01"))
    priced_df = star.table(FACTS).where(parse_kg("kg_co2e").isNotNull())
    masked_kg = F.when(
        F.pmod(F.xxhash64("id_emission"), F.lit(5)) > 0, F.col("kg_co2e")
    )
    complete, masked = (
        gap_filled_travel(spark, star.with_table(FACTS, facts_df))
        .drop("office")
        .toPandas()
        .sum()
        for facts_df in (priced_df, priced_df.withColumn("kg_co2e", masked_kg))
    )
    assert (complete.unpriced_trips, complete.estimated_t, complete.trips) == (
        0,
        0,
        masked.trips,
    )
    assert masked.estimated_t == pytest.approx(
        complete.booked_t - masked.booked_t, rel=0.1
    )


def test_mission_type_inference_outperforms_majority_class_baseline(spark, root):
    rows = collect_rows(mission_type_inference(spark, root))
    dated_trips_sql = (
        f"{JOINED_TRIPS_SQL} JOIN calendar USING (date_id) WHERE day IS NOT NULL"
    )
    valid_type_filter = f"mission_type IN {MISSION_TYPES}"
    expected = query_typed_tables(
        root,
        f"""SELECT id_emission, id_personnel, day, mission_type FROM {dated_trips_sql}
            AND (mission_type IS NULL OR {valid_type_filter} AND day >= '2024-10-01')""",
    )
    assert_same_rows([row[:-1] for row in rows], expected)
    assert {row[-1] for row in rows} <= set(MISSION_TYPES)

    ((majority_class,),) = query_typed_tables(
        root,
        f"SELECT mode(mission_type) FROM {dated_trips_sql} AND {valid_type_filter} AND day < '2024-10-01'",
    )
    actual, predicted = np.array([row[-2:] for row in rows if row[-2] is not None]).T
    assert (actual == predicted).mean() >= (actual == majority_class).mean() + 0.12


def test_mission_type_inference_ignores_holdout_labels(spark):
    star = make_star(
        spark,
        facts=[("early", TRIP, "P", "D1")] * 3 + [("late", TRIP, "P", "D2")] * 50,
        staff=[("P",)],
        missions=[("early", "Conference", "Lima"), ("late", "Development", "Oslo")],
        calendar=[("D1", "2024-09-30"), ("D2", "2024-10-01")],
    )
    assert {row[-1] for row in collect_rows(mission_type_inference(spark, star))} == {
        "Conference"
    }


def test_segmentation_converges_to_compact_clusters(spark, root):
    rows = collect_rows(employee_segments(spark, root))
    expected = query_typed_tables(
        root,
        """SELECT id_personnel, count(*) FILTER (kind = 'mission'),
                  count(*) FILTER (kind <> 'mission'),
                  greatest(sum(kg) FILTER (kind = 'mission'), 0) / 1000,
                  greatest(sum(kg) FILTER (kind <> 'mission'), 0) / 1000
           FROM (SELECT DISTINCT id_personnel FROM staff WHERE id_personnel IS NOT NULL)
           LEFT JOIN trips_and_purchases USING (id_personnel) GROUP BY id_personnel""",
    )
    assert_same_rows([row[:-1] for row in rows], expected)

    segments = np.array([row[-1] for row in rows]) - 1
    features = np.log1p([row[1:-1] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (
        squared_distances[range(len(features)), segments].sum()
        <= 0.45 * (features**2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 4, 5])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, distinct):
    facts = [("M", TRIP, f"P{n}") for n in range(distinct) for _ in range(n)]
    star = make_star(spark, facts=facts, staff=[(f"P{n}",) for n in range(300)])
    segments = {
        (row[1], row[-1]) for row in collect_rows(employee_segments(spark, star))
    }
    assert len(segments) == distinct
    assert {segment for _, segment in segments} == set(range(1, min(distinct, 4) + 1))


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.001", 1.6), ("sf0.1", 0.7)])
def test_forecast_error_is_bounded_relative_to_prior_year_mean_baseline(
    spark, scale, allowed
):
    root = get_test_data_dir(scale)
    monthly_totals = query_typed_tables(
        root,
        """SELECT office, kind, month, coalesce(sum(kg), 0) / 1000
           FROM trips_and_purchases JOIN listed_staff USING (id_personnel)
           JOIN calendar USING (date_id) WHERE day IS NOT NULL GROUP BY ALL""",
    )
    actuals = {row[:3]: row[3] for row in monthly_totals}
    baseline = Counter()
    for office, kind, month, tonnes in monthly_totals:
        baseline[office, kind] += tonnes / 12 * ("2023-10" <= month <= "2024-09")

    rows = collect_rows(monthly_emission_forecast(spark, root))
    assert len({row[:3] for row in rows}) == len(rows) == 72
    assert all(
        row[3] == pytest.approx(actuals.get(row[:3], 0)) and row[4] >= 0 for row in rows
    )
    total_error = sum(abs(row[3] - row[4]) for row in rows)
    assert total_error <= allowed * sum(abs(row[3] - baseline[row[:2]]) for row in rows)


def test_forecast_extrapolates_seasonality_and_trend_and_ignores_holdout_data(spark):
    def expected_tonnes(year: int, month: int) -> float:
        return month * 1.5 ** (year - 2022)

    months = [(year, month) for year in (2022, 2023, 2024) for month in range(1, 13)]
    star = make_star(
        spark,
        facts=[
            (
                "M",
                TRIP,
                "P",
                str(period),
                str(1000 * expected_tonnes(*period) if period < (2024, 10) else 1),
            )
            for period in months
        ],
        staff=[("P", "PARIS")],
        calendar=[(str(period), str(date(*period, 5))) for period in months],
    )
    forecast_df = monthly_emission_forecast(spark, star).where("forecast_t > 0")
    forecast_months = [
        (2024, 10),
        (2024, 11),
        (2024, 12),
        (2025, 1),
        (2025, 2),
        (2025, 3),
    ]
    assert_same_rows(
        forecast_df.select("month", "forecast_t"),
        [
            (f"{year}-{month:02}", expected_tonnes(year, month))
            for year, month in forecast_months
        ],
    )


def forecast_from_history(spark, kg_by_year: dict[int, float]) -> float:
    """Return the October 2024 forecast in tonnes, given one October trip per year."""
    star = make_star(
        spark,
        facts=[("M", TRIP, "P", str(year), str(kg)) for year, kg in kg_by_year.items()],
        staff=[("P", "PARIS")],
        calendar=[(str(year), f"{year}-10-05") for year in kg_by_year],
    )
    return max(
        row[-1]
        for row in collect_rows(monthly_emission_forecast(spark, star, months=1))
    )


def test_forecast_uses_oldest_year_of_six_year_history(spark):
    flat_history = dict.fromkeys(range(2018, 2024), 1_000)
    assert forecast_from_history(spark, flat_history) == pytest.approx(1)
    assert forecast_from_history(spark, flat_history | {2018: 200}) > 1.05


def test_forecast_extrapolates_steep_trend_without_overflow_on_outlier_date(spark):
    assert forecast_from_history(
        spark, {1024: 5, 2022: 1_000, 2023: 5_000}
    ) == pytest.approx(25)
    assert 0 <= forecast_from_history(spark, {1024: 5, 2022: 5_000, 2023: 1_000}) < 1


def test_effects_match_trip_level_least_squares(spark, awkward_root):
    trips = query_typed_tables(
        awkward_root,
        f"""SELECT office, job, mission_type, (day - DATE '2022-01-01') / 365.25, ln(kg)
            FROM {JOINED_TRIPS_SQL} JOIN calendar USING (date_id), listed
            WHERE kg > 0 AND day IS NOT NULL AND office IN all_offices AND job IN all_jobs
              AND mission_type IN all_mission_types""",
    )
    rows = collect_rows(trip_emission_drivers(spark, awkward_root))
    categories = {value for trip in trips for value in trip[:3]}
    assert [row[:2] for row in rows[:2]] == [("intercept", None), ("years", None)]
    assert {row[1] for row in rows[2:]} == categories - {
        "PARIS",
        "Data Engineer",
        "Team Meeting",
    }

    design_matrix = [
        [1, trip[3], *(row[1] in trip[:3] for row in rows[2:])] for trip in trips
    ]
    coefficients, *_ = np.linalg.lstsq(
        np.array(design_matrix, float), [trip[4] for trip in trips]
    )
    assert [row[2] for row in rows] == pytest.approx(np.exp(coefficients), rel=1e-8)


def test_effects_fit_trips_with_collinear_features(spark):
    star = make_star(
        spark,
        facts=[("M", TRIP, "P", "D", "50"), ("M", TRIP, "P", "D", "200")],
        staff=[("P", "BERLIN", "HRD")],
        missions=[("M", "Conference")],
        calendar=[("D", "2022-01-01")],
    )
    factors = [row[2] for row in collect_rows(trip_emission_drivers(spark, star))]
    assert len(factors) == 5 and math.prod(factors) == pytest.approx(100)


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    def trip(emission_id, employee="P", day="monday", kg="500", delay=2):
        return (
            emission_id,
            TRIP,
            employee,
            day,
            kg,
            parse_utc("2024-06-03") + timedelta(days=delay),
        )

    anomalies = [
        trip("amount", kg="500000"),
        trip("traveller", employee="stranger"),
        trip("destination"),
        trip("day", day="sunday"),
        trip("delay", delay=200),
    ]
    normal_facts = [trip("usual", kg=str(400 + n)) for n in range(200)] + [
        ("E", PURCHASE)
    ]
    facts = [
        *normal_facts,
        *anomalies,
        trip("several", day="sunday", kg="5", delay=200),
    ]
    emission_ids = {fact[0] for fact in facts}
    star = make_star(
        spark,
        facts=facts,
        staff=[("P", "PARIS", "HRD")] * 2,
        missions=[
            (key, "Conference", "Oslo" if key == "destination" else "Lima")
            for key in emission_ids
        ],
        calendar=[("monday", "2024-06-03"), ("sunday", "2024-06-02")],
    )
    scores_df = fact_anomaly_scores(spark, star).orderBy(F.desc("score"))
    ranked_rows = collect_rows(scores_df.select("id_emission", "main_reason"))
    assert len(ranked_rows) == len(facts)
    assert ranked_rows[0][0] == "several"
    assert sorted(ranked_rows[1:6]) == sorted((fact[0], fact[0]) for fact in anomalies)


def test_nowcast_outperforms_known_totals_baseline(spark):
    rows = open_month_nowcast(spark, get_test_data_dir("sf0.01")).collect()
    assert len(rows) == 36
    baseline_error = sum(abs(row.final_t - row.known_t) for row in rows)
    assert sum(abs(row.final_t - row.expected_t) for row in rows) < baseline_error


def test_nowcast_estimates_delays_only_from_facts_loaded_by_cutoff(spark):
    load_dates = {
        "January": [
            "2024-01-10",
            "2024-01-11",
            "2024-02-01",
            "2024-03-10",
            "2024-03-11",
        ],
        "March": ["2024-03-10", "2024-03-11"],
        "unreadable": ["2024-01-01"],
        None: ["2024-01-01"],
    }
    star = make_star(
        spark,
        facts=[
            ("M", TRIP, "P", key, "500", parse_utc(day))
            for key in load_dates
            for day in load_dates[key]
        ],
        staff=[("P", "PARIS"), ("P", None)],
        calendar=[
            ("January", "2024-01-05"),
            ("March", "2024-03-05"),
            ("unreadable", "5/3/24"),
        ],
    )
    assert collect_rows(
        open_month_nowcast(spark, star, date(2024, 3, 10), open_months=2)
    ) == [("PARIS", "2024-03", 0.5, 0.25, 2.0, 1.0)]
