"""Tests for table reruns, interrupted commits and partial rebuilds. Malformed lines are synthetic."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from carbonstar import Star, open_star
from carbonstar.audits.bookings import double_booking_audit
from carbonstar.audits.dimensions import dimension_key_audit, unlisted_value_audit
from carbonstar.definitions import get_job_sql
from carbonstar.domain import TRIP
from carbonstar.maintenance.close import read_close, reporting_close
from carbonstar.maintenance.corrections import fact_corrections_merge, open_fact_store
from carbonstar.maintenance.deliveries import (
    fact_delivery_append,
    fact_file_ingest,
    read_ingested,
)
from carbonstar.maintenance.increments import incremental_monthly_totals
from carbonstar.maintenance.ledger import emission_ledger
from carbonstar.maintenance.migration import migrate_star
from carbonstar.maintenance.personnel import personnel_history
from carbonstar.maintenance.repairs import star_repair
from carbonstar.reports.forms import mean_traveller_age, office_ranking
from carbonstar.sources.csv_folders import CsvFormat, write_csv
from carbonstar.sources.fact_store import FactStore
from carbonstar.sources.schemas import (
    CALENDAR,
    CORRECTIONS,
    EQUIPMENT,
    FACT_COLUMNS,
    FACTS,
    MISSIONS,
    PERSONNEL,
    STAR_TABLES,
    SourceError,
)
from carbonstar.sources.store import Table, get_latest_release_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    settings,
    make_star,
    stopped_at_commit,
    parse_utc,
)


@pytest.fixture
def star(spark, awkward_root) -> Star:
    return open_star(spark, awkward_root)


@pytest.fixture
def sharded_store(spark, star, tmp_path) -> str:
    path = str(tmp_path / FACTS)
    open_fact_store(spark, path, star)
    return path


def make_csv_line_rows(file_name: str, *facts: tuple) -> list[tuple]:
    return [
        (file_name, n, ";".join(fields))
        for n, fields in enumerate([FACT_COLUMNS, *facts])
    ]


def test_ingest_preserves_raw_text_of_quarantined_lines(spark, tmp_path):
    header = "kg_co2e;ID_EMISSION;type_emission;id_personnel;date_id"
    raw_lines = [
        header,
        '12,5;"M;1";mission; P1;""',
        "",
        header,
        "1;2",
        '1;M"2;mission;P1;D1',
    ]
    lines = [
        ("a.csv", line_number, text)
        for line_number, text in enumerate(raw_lines, start=7)
    ]
    lines += [("b.csv", 1, "id_emission"), ("b.csv", 2, "M3")]
    fact_file_ingest(spark, make_star(spark, lines=lines), str(tmp_path))
    with stopped_at_commit():
        fact_file_ingest(spark, make_star(spark), str(tmp_path))
    facts_df, quarantine_df = read_ingested(spark, str(tmp_path))
    assert collect_rows(facts_df) == [
        ("a.csv", 8, "ok", "M;1", "mission", " P1", None, None)
    ]
    assert_same_rows(
        quarantine_df,
        [
            ("a.csv", 11, "malformed", raw_lines[4]),
            ("a.csv", 12, "malformed", raw_lines[5]),
            ("b.csv", 2, "bad_header", "M3"),
        ],
    )


def test_delivery_appends_exactly_once_across_failures_and_reruns(
    spark, star, awkward_root, sharded_store, tmp_path
):
    with stopped_at_commit():
        fact_delivery_append(spark, star, sharded_store)
    summary_df = fact_delivery_append(spark, star, sharded_store)
    assert_matches_sql(
        summary_df, awkward_root, get_job_sql("maintenance", "fact_delivery_append")
    )

    rerun_df = fact_delivery_append(spark, star, sharded_store)
    appended, rerun_appended = (
        df.agg(F.sum("appended")).first()[0] for df in (summary_df, rerun_df)
    )
    assert appended > 0 and rerun_appended == 0
    assert open_star(spark, tmp_path).facts.count() == star.facts.count() + appended


def test_merge_is_atomic_and_idempotent(spark, star, awkward_root, sharded_store):
    with stopped_at_commit():
        fact_corrections_merge(spark, star, sharded_store)
    stored_df = open_fact_store(spark, sharded_store, star).read()
    assert_same_rows(
        stored_df.select(*FACT_COLUMNS), star.table(FACTS).select(*FACT_COLUMNS)
    )

    reference_sql = get_job_sql("maintenance", "fact_corrections_merge")
    for _ in range(2):
        merged_df = fact_corrections_merge(spark, star, sharded_store)
        assert_matches_sql(merged_df, awkward_root, reference_sql)
        compacted_df = FactStore(spark, sharded_store).settle().read().drop("loaded_at")
        assert not [path for path in compacted_df.inputFiles() if "/decisions/" in path]
        assert_matches_sql(compacted_df, awkward_root, reference_sql)


@pytest.mark.parametrize("job", [fact_corrections_merge, emission_ledger])
def test_task_retry_does_not_change_result(spark, star, awkward_root, tmp_path, job):
    failure_marker = tmp_path / "a task was lost"

    def fail_once(batches):
        for batch in batches:
            yield batch.slice(0, 500)
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise RuntimeError("the executor is gone")
            yield batch.slice(500)

    facts_df = star.table(FACTS)
    result_df = job(
        spark, star.with_table(FACTS, facts_df.mapInArrow(fail_once, facts_df.schema))
    )
    assert_matches_sql(
        result_df, awkward_root, get_job_sql("maintenance", job.__name__)
    )
    assert failure_marker.exists()


def test_merging_scattered_corrections_rewrites_no_files(spark, star, sharded_store):
    files_before = set(open_fact_store(spark, sharded_store, star).read().inputFiles())
    files_after = set(fact_corrections_merge(spark, star, sharded_store).inputFiles())
    assert files_before < files_after
    assert (
        spark.read.parquet(*files_after - files_before).count()
        <= star.table(CORRECTIONS).count()
    )


def test_redelivery_does_not_restore_corrected_or_deleted_facts(spark, tmp_path):
    original = ("M1", TRIP, "P", "D1", "5000")
    cancelled = ("M2", TRIP, "P", "D1", "7")
    corrected = ("M1", TRIP, "P", "D2", "500")
    final = ("M1", TRIP, "P", "D2", "50")
    store_path = str(tmp_path / FACTS)

    def append_delivery(*facts: tuple) -> list[tuple]:
        source = make_star(spark, lines=make_csv_line_rows("a.csv", *facts))
        return collect_rows(
            fact_delivery_append(spark, source, store_path).select(
                "appended", "skipped"
            )
        )

    assert append_delivery(original, cancelled) == [(2, 0)]
    changes = [("upsert", *corrected), ("delete", *cancelled), ("upsert", *final)]
    for correction_id, change in enumerate(changes):
        feed = [(correction_id, parse_utc("2024-01-01"), *change)]
        fact_corrections_merge(spark, make_star(spark, corrections=feed), store_path)
    assert append_delivery(original, cancelled, corrected, final) == [(0, 4)]
    FactStore(spark, store_path).settle()
    rebooked = (*cancelled[:-1], "8")
    assert append_delivery(original, cancelled, corrected, rebooked) == [(1, 3)]
    assert_same_rows(
        open_star(spark, tmp_path).table(FACTS).drop("loaded_at"), [final, rebooked]
    )


def test_out_of_order_upsert_does_not_undo_newer_delete(spark, tmp_path):
    booking_key = ("M1", TRIP, "P1")
    facts = [(*booking_key, "D1", "1"), ("M2", TRIP, "P1", "D1", "2")]
    for correction in [
        (2, parse_utc("2024-02-01"), "delete"),
        (1, parse_utc("2024-01-01"), "upsert"),
    ]:
        star = make_star(
            spark, facts=facts, corrections=[(*correction, *booking_key, "D1", "9")]
        )
        merged_df = fact_corrections_merge(spark, star, str(tmp_path))
        assert collect_rows(merged_df) == [("M2", TRIP, "P1", "D1", "2", None)]


def test_incremental_totals_resume_and_add_new_facts_once(
    spark, star, awkward_root, tmp_path
):
    partial_star = star.with_table(
        FACTS, star.table(FACTS).filter(F.col("loaded_at") < parse_utc("2024-05-01"))
    )
    with stopped_at_commit(2):
        incremental_monthly_totals(spark, partial_star, str(tmp_path))
    assert list(Table(spark, tmp_path).notes["increments"]) == ["2023"]
    incremental_monthly_totals(spark, partial_star, str(tmp_path))

    reference_sql = get_job_sql("maintenance", "incremental_monthly_totals")
    for _ in range(2):
        totals_df = incremental_monthly_totals(spark, star, str(tmp_path))
        assert_matches_sql(totals_df, awkward_root, reference_sql)


def test_tied_late_and_deleted_facts_update_only_their_increment(spark, tmp_path):
    def update_totals(office: str, *load_times: str) -> tuple[list[tuple], set[str]]:
        facts = [("M", TRIP, "P", "D", "1000", parse_utc(ts)) for ts in load_times]
        source = make_star(
            spark, facts=facts, staff=[("P", office)], calendar=[("D", "2023-01-01")]
        )
        totals_df = incremental_monthly_totals(spark, source, str(tmp_path))
        return collect_rows(totals_df.select("office", "total_t", "increments")), set(
            totals_df.inputFiles()
        )

    _, files_before = update_totals("PARIS", "2023-12-31 23:59:59", "2024-06-01")
    rows, files_after = update_totals(
        "PARIS", "2023-12-31 23:59:59", "2024-06-01", "2024-06-01", "2024-01-01"
    )
    assert rows == [("PARIS", 4.0, 2)]
    assert (
        files_before & files_after
        == {path for path in files_before if "increment=2023" in path}
        != set()
    )
    assert update_totals("PARIS", "2023-12-31 23:59:59") == (
        [("PARIS", 1.0, 1)],
        files_before & files_after,
    )
    assert update_totals("BERLIN", "2023-12-31 23:59:59")[0] == [("BERLIN", 1.0, 1)]


def test_changing_csv_mtime_does_not_double_count_facts(spark, small_root, tmp_path):
    root = tmp_path / "root"
    output_path = str(tmp_path / "out")
    for table in (FACTS, PERSONNEL, CALENDAR):
        write_csv(open_star(spark, small_root).table(table), str(root / table))
    rows_before = collect_rows(
        incremental_monthly_totals(spark, root, output_path).drop("last_loaded_at")
    )
    for path in (root / FACTS).glob("*.csv"):
        os.utime(path, (1e9, 1e9))
    assert_same_rows(
        incremental_monthly_totals(spark, root, output_path).drop("last_loaded_at"),
        rows_before,
    )


def test_close_reconciles_all_facts_and_lines_and_publishes_atomically(spark, tmp_path):
    existing = ("M1", TRIP, "P", "D", "9000")
    new = ("M2", TRIP, "P", "D", "2000")
    corrected = ("M1", TRIP, "P", "D", "1000")
    orphan = ("M2", TRIP, "nobody", "D", "500")
    source = make_star(
        spark,
        facts=[existing],
        lines=make_csv_line_rows("a.csv", existing, new, new, orphan, ("torn",)),
        corrections=[(1, parse_utc("2024-02-01"), "upsert", *corrected)],
        staff=[("P", "PARIS")],
        missions=[("M1",), ("M2",), ("M2",)],
        calendar=[("D", "2024-01-01")],
    )
    paris_totals = {
        "opening": 9.0,
        "delivered": 11.0,
        "corrected": 3.0,
        "published": 3.0,
    }
    expected_totals = [
        (stage, "PARIS", tonnes) for stage, tonnes in paris_totals.items()
    ]
    expected_totals += [("delivered", None, 0.5), ("corrected", None, 0.5)]
    reporting_close(spark, source, str(tmp_path))
    with stopped_at_commit():
        reporting_close(spark, make_star(spark), str(tmp_path))
    release = read_close(spark, str(tmp_path))
    assert_same_rows(
        release["totals"].select("stage", "office", "total_t"), expected_totals
    )
    assert_same_rows(release["facts"].drop("loaded_at"), [corrected, new])
    assert collect_rows(release["quarantined_facts"].drop("loaded_at")) == [
        (*orphan, ["no_employee"])
    ]
    assert collect_rows(release["quarantined_lines"]) == [
        ("a.csv", 5, "malformed", "torn")
    ]


def test_migration_casts_types_and_preserves_report_results(
    spark, small_root, tmp_path
):
    source = open_star(spark, small_root)
    export_path = tmp_path / "export"
    output_path = str(tmp_path / "out")
    csv_format = CsvFormat({"AMOUNT": "kg_co2e"}, escape="\\", multi_line=False)
    for table in STAR_TABLES:
        renamed_df = source.table(table).withColumnRenamed("kg_co2e", "AMOUNT")
        write_csv(renamed_df, str(export_path / table), csv_format)
    with pytest.raises(SourceError, match="lacks the required column kg_co2e"):
        migrate_star(spark, export_path, output_path)

    migrate_star(spark, make_star(spark), output_path)
    migrate_star(spark, export_path, output_path, csv_format)
    stored_df = Table(
        spark, f"{get_latest_release_path(spark, output_path)}/{FACTS}"
    ).read()
    assert isinstance(stored_df.agg(F.max("kg_co2e")).first()[0], Decimal)
    for report in (office_ranking, mean_traveller_age):
        assert_same_rows(report(spark, output_path), report(spark, source))


def test_ledger_rebuild_overwrites_only_selected_months(spark, small_root, tmp_path):
    star = open_star(spark, small_root)
    before_df = emission_ledger(spark, star, str(tmp_path))
    modified_star = star.with_table(
        FACTS, star.table(FACTS).withColumn("kg_co2e", F.lit("1"))
    )
    after_df = emission_ledger(
        spark, modified_star, str(tmp_path), months=["2024-06", None]
    )

    is_rebuilt = F.expr("month IS NULL OR month = '2024-06'")
    assert_same_rows(
        after_df,
        before_df.withColumn("kg", F.when(is_rebuilt, 1.0).otherwise(F.col("kg"))),
    )
    assert len(set(before_df.inputFiles()) - set(after_df.inputFiles())) == 2


@pytest.mark.parametrize("months", ["2024-06", ["June"]])
def test_ledger_rejects_invalid_months_argument(spark, small_root, months):
    with pytest.raises(ValueError, match="yyyy-MM"):
        emission_ledger(spark, small_root, months=months)


def test_personnel_history_drops_no_op_changes(spark):
    entered_at = parse_utc("2024-01-01")
    changes = [
        (1, entered_at, "P1", date(2023, 1, 1), None, None),
        (2, entered_at, "P1", date(2023, 2, 1), None, None),
        (4, entered_at, "P1", date(2023, 3, 1), "PARIS", "HRD"),
        (3, entered_at, "P1", date(2023, 3, 1), "BERLIN", "HRD"),
        (5, entered_at, "P1", None, "LONDON", "HRD"),
    ]
    assert_same_rows(
        personnel_history(spark, make_star(spark, changes=changes * 2)),
        [
            ("P1", date(2023, 1, 1), date(2023, 2, 28), None, None),
            ("P1", date(2023, 3, 1), None, "PARIS", "HRD"),
        ],
    )


def test_repair_keeps_original_facts_and_most_complete_dimension_rows(spark, tmp_path):
    early = parse_utc("2024-01-01")
    late = parse_utc("2024-02-01")
    original_fact = ("M", TRIP, "P", "D", "9", early)
    other_employee_fact = ("M", TRIP, "Q", None, "x", late)
    null_key_facts = [(None, TRIP, "P", "D", "1", early)] * 2 + [
        ("M", None, "P", "D", "1", early)
    ]
    star = make_star(
        spark,
        facts=[
            ("M", TRIP, "P", "D", "1", late),
            ("M", TRIP, "P", "D", "10", early),
            ("M", TRIP, "P", "D", None, early),
            (" M", "Mission ", "P ", " D ", "9", early),
            ("M", TRIP, "Q", " ", "x", late),
            *null_key_facts,
        ],
        staff=[
            ("P", "BERLIN", "HRD", "31/01/90"),
            ("P ", "New York", "cook", "1990-01-31"),
            ("",),
        ],
        equipment=[("E", "Serveur"), ("E", "écran"), (None, "Ecran")],
        calendar=[("D", "01/02/2024"), ("D", "2024-02-01"), ("D", "2024-02-01")],
    )
    expected_counts = [(FACTS, 8, 5, 3), (PERSONNEL, 3, 1, 2), (MISSIONS, 0, 0, 0)]
    expected_counts += [(EQUIPMENT, 3, 1, 2), (CALENDAR, 3, 1, 2)]
    assert_same_rows(star_repair(spark, star, str(tmp_path)), expected_counts)

    repaired_star = open_star(spark, get_latest_release_path(spark, str(tmp_path)))
    assert_same_rows(
        repaired_star.table(FACTS),
        [original_fact, other_employee_fact, *null_key_facts],
    )
    assert collect_rows(repaired_star.table(PERSONNEL)) == [
        ("P", "NEWYORK", "cook", "1990-01-31")
    ]
    assert collect_rows(repaired_star.table(EQUIPMENT)) == [("E", "Ecran")]
    assert collect_rows(repaired_star.table(CALENDAR)) == [("D", "2024-02-01")]


def test_audits_find_no_fixable_issues_after_repair(spark, star, tmp_path):
    def count_findings(source) -> list[int]:
        typos_df = unlisted_value_audit(spark, source).filter("suggestion IS NOT NULL")
        audits = [
            typos_df,
            dimension_key_audit(spark, source),
            double_booking_audit(spark, source),
        ]
        return [audit.count() for audit in audits]

    star_repair(spark, star, str(tmp_path))
    assert all(count_findings(star))
    assert count_findings(get_latest_release_path(spark, str(tmp_path))) == [0, 0, 0]


def test_close_totals_match_when_corrections_exceed_broadcast_threshold(
    spark, awkward_root
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        totals_df = reporting_close(spark, awkward_root)
    assert_matches_sql(
        totals_df, awkward_root, get_job_sql("maintenance", "reporting_close")
    )
