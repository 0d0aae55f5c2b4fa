"""Tests for column expressions. The malformed amounts, dates and lines are synthetic."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carbonstar.domain import JOBS, OFFICES, Period, Scope, resolve_selection
from carbonstar.functions import dates, measures, selections
from carbonstar.functions.delimited import split_fields
from carbonstar.functions.parsing import parse_day, parse_kg
from carbonstar.functions.text import fold, keys_one_edit_away
from tests.support import edit_distance, settings, parse_utc


def evaluate_column(spark, column, inputs, input_type="string") -> list:
    df = spark.createDataFrame(list(enumerate(inputs)), f"n int, x {input_type}")
    return [value for _, value in sorted(df.select("n", column).collect())]


def assert_column_outputs(spark, column, expected: dict, input_type="string") -> None:
    assert (
        dict(zip(expected, evaluate_column(spark, column, expected, input_type)))
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_kg_is_strict_and_returns_null_for_invalid_input(spark, ansi):
    valid = {
        " 470.35 ": "470.35",
        "+1.": "1",
        "-.5": "-0.5",
        "1.9504E3": "1950.4",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "5e-7": "0.000001",
        "242.020000000001": "242.02",
        "999999999999.999999": "999999999999.999999",
        "0e50": "0",
        "1e-999999999": "0",
    }
    invalid = [
        None,
        "",
        " ",
        "-",
        ".",
        "12,5",
        "NaN",
        "3 kg",
        "1e12",
        "1e999999999",
        "1e",
    ]
    invalid += [
        "\t3",
        "3\n",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "1 000",
        "0x10",
        "1d",
        "1.2.3",
    ]
    expected = {text: Decimal(kg) for text, kg in valid.items()} | dict.fromkeys(
        invalid
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_outputs(spark, parse_kg("x"), expected)


def test_parse_day_accepts_only_valid_iso_dates(spark):
    valid = ["2024-02-29", " 2024-02-29 ", "2024-02-29T09:30:00", "2024-02-29 whenever"]
    invalid = [None, "", "2023-02-29", "29/02/2024", "2024-2-29", "2024-02-29x", "2024"]
    invalid += ["0000-01-01", "2024-02-29\n", "12024-02-29"]
    expected = dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid)
    assert_column_outputs(spark, parse_day("x"), expected)


def test_sum_kg_is_exact_beyond_long_range(spark):
    rng = random.Random(3)
    milligrams = [rng.randrange(-(10**17), 10**18) for _ in range(500)]
    rows = [(Decimal(mg).scaleb(-6), rng.randint(1, 9)) for mg in milligrams]
    facts_df = spark.createDataFrame(
        [*rows, (None, 5)], "kg decimal(18,6), weight long"
    )
    sums_df = facts_df.agg(
        measures.sum_kg(weight="weight"),
        measures.sum_kg("kg < 0"),
        measures.sum_kg("kg IS NULL"),
    )
    assert tuple(sums_df.first()) == (
        sum(kg * weight for kg, weight in rows),
        sum(kg for kg, _ in rows if kg < 0),
        None,
    )


def test_sum_kg_does_not_overflow_at_two_hundred_trillion_facts(spark):
    kg, weight = Decimal("1073.741823"), 2 * 10**14
    facts_df = spark.createDataFrame([(kg, weight)], "kg decimal(18,6), weight long")
    assert facts_df.agg(measures.sum_kg(weight="weight")).first()[0] == kg * weight


def test_format_tonnes_rounds_half_to_even(spark):
    expected = {
        Decimal("1234500"): "1,234.50 t CO₂e",
        Decimal("2675"): "2.68 t CO₂e",
        Decimal("2665"): "2.66 t CO₂e",
        Decimal("2665.000001"): "2.67 t CO₂e",
        Decimal("-1000125"): "-1,000.12 t CO₂e",
        None: None,
    }
    assert_column_outputs(spark, measures.format_tonnes("x"), expected, "decimal(38,6)")


def test_rounded_mean_rounds_half_to_even(spark):
    expected = {8025: 40.12, 8027: 40.14, 535: 2.68, None: 0.0}
    assert_column_outputs(
        spark, measures.rounded_mean("x", F.lit(200)), expected, "long"
    )


def test_age_counts_years_of_365_and_a_quarter_days(spark):
    expected = {
        date(2001, 2, 1): 22,
        date(2000, 2, 1): 24,
        date(2024, 2, 2): -1,
        None: None,
    }
    assert_column_outputs(
        spark, dates.age_on(F.lit(date(2024, 2, 1)), "x"), expected, "date"
    )


def test_utc_day_converts_timestamp_to_utc_date(spark):
    expected = {
        parse_utc("2024-06-30 23:59:59.999999"): date(2024, 6, 30),
        parse_utc("2024-07-01"): date(2024, 7, 1),
        parse_utc("1969-12-31 23:59:59.500"): date(1969, 12, 31),
    }
    assert_column_outputs(spark, dates.utc_day("x"), expected, "timestamp")


def test_split_fields_enforces_strict_quoting(spark):
    expected = {
        "a;;b ": ["a", "", "b "],
        '"a;b";"";c;': ["a;b", "", "c", ""],
        "": [""],
        'a"b;c': None,
        '"a""b"': None,
        ' "a"': None,
        '"open;b': None,
        '"x";' * 20_000: ["x"] * 20_000 + [""],
    }
    assert_column_outputs(spark, split_fields(F.col("x")), expected)


def test_selections_resolve_identically_in_python_and_spark(spark):
    inputs = [None, [], [None], ["hrd"], ["HRD", None, "Economist", "HRD", "Intern"]]
    assert evaluate_column(
        spark,
        selections.resolve_selection_column(F.col("x"), JOBS),
        inputs,
        "array<string>",
    ) == [resolve_selection(selection, JOBS) for selection in inputs]
    fallback_flags = evaluate_column(
        spark, selections.falls_back_to_all(F.col("x"), JOBS), inputs, "array<string>"
    )
    assert fallback_flags == [False, False, True, True, False]


def test_selected_offices_normalizes_case_only():
    assert Scope().selected_offices(["paris", "New York", None]) == ["PARIS"]
    assert Scope().selected_offices(["New York", " PARIS"]) == sorted(OFFICES)
    with pytest.raises(TypeError):
        Scope().selected_offices("PARIS")


def test_month_of_returns_full_calendar_month():
    assert Period.month_of(date(2024, 2, 10)) == Period(
        date(2024, 2, 1), date(2024, 2, 29)
    )


def test_folding_ignores_case_accents_spaces_and_punctuation():
    spellings = [
        " Saint-Étienne 2",
        "SAINT E\N{COMBINING ACUTE ACCENT}TIENNE²",
        "ΟΔΟΣ",
        "οδός",
    ]
    expected = ["saintetienne2"] * 2 + ["οδοσ"] * 2 + ["łodz", "", None]
    assert fold(pa.array([*spellings, "Łódź", "--", None])).to_pylist() == expected


@hypothesis.settings(deadline=None, derandomize=True, max_examples=500)
@hypothesis.given(st.text("ab\0é", max_size=5), st.text("ab\0é", max_size=5))
def test_strings_share_wildcard_key_iff_edit_distance_is_at_most_one(first, second):
    left_keys, _, right_keys = keys_one_edit_away(
        pa.array([first, None, second])
    ).to_pylist()
    assert (not set(left_keys).isdisjoint(right_keys)) == (
        edit_distance(first, second) <= 1
    )
