"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import os
import random
import shutil
from datetime import timedelta
from itertools import accumulate
from pathlib import Path
from unittest import mock
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from carbonstar import open_star
from carbonstar.definitions import get_job_sql
from carbonstar.domain import TRIP
from carbonstar.plans.lineage import get_checkpoint_dir
from carbonstar.plans.parallel import run_concurrently
from carbonstar.plans.sizing import can_broadcast
from carbonstar.sources.csv_folders import write_csv
from carbonstar.sources.schemas import (
    CORRECTIONS,
    FACTS,
    PERSONNEL_CHANGES,
    SourceError,
)
from carbonstar.sources.store import Table
from carbonstar.streaming.allowances import AllowanceAlerts
from carbonstar.streaming.feeds import read_csv_feed, read_feed
from carbonstar.streaming.matching import CorrectionMatch
from carbonstar.streaming.tables import FactIngest, PersonnelUpsert, stream_fact_ingest
from carbonstar.streaming.totals import (
    FeedHealth,
    MonthlyMissions,
    OfficeFootprint,
    TopDestinations,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    collect_rows,
    settings,
    count_shuffled_rows,
    make_star,
    stopped_at_commit,
    parse_utc,
)


def write_feed_file(feed_dir: Path, table: str, rows: list[tuple]) -> None:
    """Write a hidden Parquet file, then rename it so a stream never reads a partial file."""
    feed_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table, rows), feed_dir / f".{filename}")
    (feed_dir / f".{filename}").rename(feed_dir / filename)


STREAM_JOB_CASES = [
    (OfficeFootprint, "stream_office_footprint", 1),
    (MonthlyMissions, "stream_monthly_missions", 1),
    (TopDestinations, "stream_top_destinations", 2),
    (FeedHealth, "stream_feed_health", 1),
    (FactIngest, "stream_fact_ingest", 1),
    (PersonnelUpsert, "stream_personnel_upsert", 1),
    (AllowanceAlerts, "stream_allowance_alerts", 2),
    (CorrectionMatch, "stream_correction_match", 3),
]


@pytest.mark.parametrize(("job_class", "name", "stop_at"), STREAM_JOB_CASES)
def test_stream_recovers_from_mid_batch_failure(
    spark, awkward_root, tmp_path, job_class, name, stop_at
):
    """Fail just before the first batch's last commit, then resume with a small second batch."""

    def run_job():
        job = job_class(spark, open_star(spark, awkward_root), tmp_path / "out")
        return job.catch_up(
            *(read_feed(spark, feed, str(tmp_path / feed)) for feed in job.feeds)
        )

    def write_batch(first: bool) -> None:
        for feed in job_class.feeds:
            rows = collect_rows(pq.read_table(f"{awkward_root}/{feed}.parquet"))
            random.Random(8).shuffle(rows)
            split_index = len(rows) * 4 // 5
            write_feed_file(
                tmp_path / feed,
                feed,
                rows[:split_index] if first else rows[split_index:],
            )

    write_batch(first=True)
    with stopped_at_commit(stop_at):
        run_job()
    write_batch(first=False)
    assert_matches_sql(run_job(), awkward_root, get_job_sql("streaming", name))


@pytest.mark.parametrize("job_class", [OfficeFootprint, AllowanceAlerts])
def test_replaying_committed_batch_is_idempotent(
    spark, awkward_root, tmp_path, job_class
):
    star = open_star(spark, awkward_root)
    job = job_class(spark, star, tmp_path)
    job.apply(star.table(FACTS), 0)
    files_before = set(tmp_path.rglob("*"))
    job.apply(star.table(FACTS), 0)
    assert set(tmp_path.rglob("*")) == files_before


def test_hourly_aggregation_of_skewed_accounts_preserves_alerts(
    spark, awkward_root, tmp_path
):
    star = open_star(spark, awkward_root)
    job = AllowanceAlerts(spark, star, tmp_path)
    job.arrivals_per_task = 3
    job.apply(star.table(FACTS), 0)
    reference_sql = get_job_sql("streaming", "stream_allowance_alerts")
    assert_matches_sql(job.result(), awkward_root, reference_sql)


def test_late_data_updates_then_retracts_alert(spark, tmp_path):
    job = AllowanceAlerts(
        spark, make_star(spark, calendar=[("D", "2024-01-01")]), tmp_path / "out"
    )

    def process_events(*events: tuple[str, str]) -> list[tuple]:
        facts = [("M", TRIP, "P", "D", kg, parse_utc(day)) for day, kg in events]
        write_feed_file(tmp_path / "feed", FACTS, facts)
        return collect_rows(
            job.catch_up(read_feed(spark, FACTS, str(tmp_path / "feed")))
        )

    assert process_events(
        ("2024-03-01", "20000"), ("2024-04-01", "1"), ("2024-05-01", "-9000")
    ) == [("P", 2024, parse_utc("2024-04-01"), 20.001)]
    assert process_events(("2024-02-01", "500")) == [
        ("P", 2024, parse_utc("2024-03-01"), 20.5)
    ]
    assert process_events(("2024-03-01", "-501")) == []


@pytest.mark.parametrize("arrivals_per_task", [4, 100_000])
def test_alerts_match_full_recompute_after_each_overlapping_batch(
    spark, tmp_path, arrivals_per_task
):
    job = AllowanceAlerts(
        spark, make_star(spark, calendar=[("D", "2024-01-01")]), tmp_path
    )
    job.arrivals_per_task = arrivals_per_task
    rng, facts = random.Random(3), []

    def make_fact(hour: int) -> tuple:
        kg = rng.randint(-6, 10) * 1_000
        ts = parse_utc("2024-01-01") + timedelta(hours=hour)
        return ("M", TRIP, f"P{rng.randrange(60)}", "D", str(kg), ts)

    def get_expected_alerts(employee_id: str) -> list[tuple]:
        events = sorted(
            (ts, int(kg))
            for _, _, fact_employee_id, _, kg, ts in facts
            if fact_employee_id == employee_id
        )
        running_totals = dict(
            zip((ts for ts, _ in events), accumulate(kg for _, kg in events))
        )
        return [
            (employee_id, 2024, ts, kg / 1000)
            for ts, kg in running_totals.items()
            if kg > 20_000
        ][:1]

    for batch_id, hours in enumerate(
        [range(10), range(7, 17), range(0), range(17, 27), range(3, 9)]
    ):
        batch = [make_fact(hour) for hour in hours for _ in range(25)]
        facts += batch
        job.apply(make_dataframe(spark, FACTS, batch), batch_id)
        assert_same_rows(
            job.result(),
            [row for n in range(60) for row in get_expected_alerts(f"P{n}")],
        )


def test_csv_feed_ingests_new_files_and_fails_on_header_mismatch(spark, tmp_path):
    job = OfficeFootprint(
        spark, make_star(spark, staff=[("P", "PARIS")]), tmp_path / "out"
    )
    header = [
        "KG_CO2E",
        "note",
        "id_emission",
        "type_emission",
        "id_personnel",
        "date_id",
    ]
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def ingest_csv(columns: list[str], line: str) -> list[tuple]:
        (feed_dir / f"{uuid4().hex}.csv").write_text(
            f"{';'.join(columns)}\n{line}\n", "utf-8-sig"
        )
        return collect_rows(job.catch_up(read_csv_feed(spark, str(feed_dir), header)))

    assert ingest_csv(header, '1500;"a;b";M;mission;P;D') == [
        ("PARIS", 1, 1.5, 0.0, 1.5)
    ]
    assert ingest_csv(header, "500;;M;mission;P;D") == [("PARIS", 1, 2.0, 0.0, 2.0)]
    with pytest.raises(StreamingQueryException, match="CSV header does not conform"):
        ingest_csv(header[::-1], "D;P;mission;M;;500")
    assert collect_rows(job.result()) == [("PARIS", 1, 2.0, 0.0, 2.0)]


def test_correction_matches_fact_once_regardless_of_arrival_order(spark, tmp_path):
    job = CorrectionMatch(spark, make_star(spark), tmp_path)
    load_times = [parse_utc("2024-01-01") + timedelta(days=10 * n) for n in range(20)]
    facts = [(f"M{n}", TRIP, "P", "D", "1", ts) for n, ts in enumerate(load_times)]
    corrections = [
        (n, ts + timedelta(hours=720), "delete", f"M{n}", TRIP, "P")
        for n, ts in enumerate(load_times)
    ]
    late_correction = (
        99,
        load_times[0] + timedelta(hours=720, microseconds=1),
        "delete",
        "M0",
        TRIP,
        "P",
    )
    batches = [
        (facts[::2], corrections[1::2]),
        (facts[1::2], []),
        ([], [*corrections, late_correction]),
    ]
    for batch_id, (fact_rows, correction_rows) in enumerate(batches):
        batch_df = make_dataframe(spark, FACTS, fact_rows).unionByName(
            make_dataframe(spark, CORRECTIONS, correction_rows), True
        )
        job.apply(batch_df, batch_id)
    assert sorted(row.correction_id for row in job.result().collect()) == list(
        range(20)
    )


def test_facts_without_corrections_are_not_shuffled(spark, tmp_path):
    job = CorrectionMatch(spark, make_star(spark), tmp_path)
    ts = parse_utc("2024-01-01")
    facts = [(f"M{n}", TRIP, "P", "D", "1", ts) for n in range(20_000)]
    corrections = [(n, ts, "delete", f"M{n}", TRIP, "P") for n in range(0, 20_000, 100)]
    batches = [(facts[:10_000], corrections[::2]), (facts[10_000:], corrections[1::2])]
    append_patch = mock.patch.object(
        Table, "append", autospec=True, side_effect=Table.append
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}
    ), append_patch as append_spy:
        for batch_id, (fact_rows, correction_rows) in enumerate(batches):
            batch_df = make_dataframe(spark, FACTS, fact_rows).unionByName(
                make_dataframe(spark, CORRECTIONS, correction_rows), True
            )
            job.apply(batch_df, batch_id)
        shuffled_row_count = sum(
            count_shuffled_rows(call.args[1]) for call in append_spy.call_args_list
        )
    assert shuffled_row_count < len(facts) / 4
    assert_same_rows(
        job.result().select("correction_id"), [row[:1] for row in corrections]
    )


def test_small_batch_is_broadcastable_and_has_aqe_enabled(spark, tmp_path):
    write_feed_file(tmp_path / "feed", FACTS, [("M1",)])
    job = OfficeFootprint(spark, make_star(spark), tmp_path / "out")
    observations = []
    job.apply = lambda batch_df, batch_id: observations.append(
        (
            can_broadcast(batch_df),
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
        )
    )
    job.start(read_feed(spark, FACTS, str(tmp_path / "feed"))).awaitTermination()
    assert observations == [(True, "true")]


def test_running_stream_evicts_outranked_city_from_top_destinations(spark, tmp_path):
    star = make_star(
        spark,
        staff=[("P", "PARIS")],
        calendar=[("D", None)],
        missions=[(city, None, city) for city in "abcdef"],
    )
    job = TopDestinations(spark, star, tmp_path / "out")
    feed_dir = tmp_path / "feed"

    def get_top_destinations() -> str:
        query.processAllAvailable()
        ranking_df = job.result().filter("office = 'PARIS'").orderBy("place")
        return "".join(row.destination for row in ranking_df.collect())

    write_feed_file(feed_dir, FACTS, [(city, TRIP, "P", "D") for city in "abcdef"])
    query = job.start(read_feed(spark, FACTS, str(feed_dir)), every="200 milliseconds")
    try:
        assert get_top_destinations() == "abcde"
        write_feed_file(feed_dir, FACTS, [("f", TRIP, "P", "D")])
        assert get_top_destinations() == "fabcd"
    finally:
        query.stop()


@pytest.mark.parametrize("files", [1, 2, 3, 4])
def test_backfill_reads_directory_in_place_and_picks_up_new_files(
    spark, tmp_path, files
):
    table_dir = tmp_path / f"{FACTS}.parquet"
    output_dir = tmp_path / "out"
    for i in range(files):
        write_feed_file(table_dir, FACTS, [(f"M{i}",), ("again",)])
    assert stream_fact_ingest(spark, tmp_path, str(output_dir)).count() == files + 1
    assert not (output_dir / "feeds").exists()
    assert len(list((output_dir / "checkpoint" / "commits").glob("[0-9]*"))) == files

    existing_files = set(table_dir.iterdir())
    write_feed_file(table_dir, FACTS, [("M9",), ("again",)])
    (backdated_file,) = set(table_dir.iterdir()) - existing_files
    os.utime(backdated_file, (1e9, 1e9))
    assert stream_fact_ingest(spark, tmp_path, str(output_dir)).count() == files + 2


def test_each_backfill_of_growing_file_matches_full_recompute(
    spark, awkward_root, tmp_path
):
    def check_backfills(job_case: tuple) -> None:
        job_class, name, _ = job_case
        root = str(shutil.copytree(awkward_root, tmp_path / name))
        for fraction in (0, 0.6, 1):
            for feed in job_class.feeds:
                arrow_table = pq.read_table(f"{awkward_root}/{feed}.parquet")
                pq.write_table(
                    arrow_table.slice(0, int(fraction * len(arrow_table))),
                    f"{root}/{feed}.parquet",
                )
            result_df = job_class.backfill(spark, root, f"{root}/out", batches=1)
            assert_matches_sql(result_df, root, get_job_sql("streaming", name))

    run_concurrently(spark, check_backfills, STREAM_JOB_CASES)


@pytest.mark.parametrize("stored_as", ["csv", "table"])
def test_backfill_ingests_csv_and_table_appends_including_duplicates(
    spark, tmp_path, stored_as
):
    root = tmp_path / "root"
    write_feed_file(root / "dim_personnel.parquet", "dim_personnel", [("P", "PARIS")])
    facts_df = make_dataframe(spark, FACTS, [("M", TRIP, "P", "D", "1000")])
    star = open_star(spark, root)

    def backfill_and_get_total() -> float:
        return (
            OfficeFootprint.backfill(spark, star, str(tmp_path / "out")).first().total_t
        )

    for expected_tonnes in (1, 2):
        if stored_as == "csv":
            write_csv(facts_df, str(root / FACTS))
        else:
            Table(spark, root / FACTS).append(facts_df)
        assert backfill_and_get_total() == expected_tonnes
    assert backfill_and_get_total() == 2


def test_backfill_rejects_changes_to_already_ingested_rows(spark, tmp_path):
    stream_fact_ingest(spark, make_star(spark, facts=[("M1",), ("M2",)]), str(tmp_path))
    with pytest.raises(SourceError, match="changed or removed"):
        stream_fact_ingest(
            spark, make_star(spark, facts=[("M1",), (None, "M2")]), str(tmp_path)
        )


def test_empty_feed_returns_initial_result(spark, tmp_path):
    job = OfficeFootprint(
        spark, make_star(spark, staff=[("P", "PARIS")]), tmp_path / "out"
    )
    (tmp_path / "feed").mkdir()
    assert collect_rows(
        job.catch_up(read_feed(spark, FACTS, str(tmp_path / "feed")))
    ) == [("PARIS", 1, 0, 0, 0)]
    for job_class, *_ in STREAM_JOB_CASES[1:]:
        expected = (
            [("P", "PARIS", None, None, None)] if job_class is PersonnelUpsert else []
        )
        assert (
            collect_rows(job_class(spark, job.star, tmp_path / "unused").result())
            == expected
        )


def test_small_upsert_batches_are_appended_and_periodically_compacted(spark, tmp_path):
    staff = [(uuid4().hex, "PARIS") for _ in range(300)]
    job = PersonnelUpsert(spark, make_star(spark, staff=staff), tmp_path)
    compaction_flags = []
    changed_at = parse_utc("2024-01-01")
    current_files = set()
    for batch_id in range(10):
        changes = [
            (batch_id, changed_at, employee_id, changed_at.date(), f"to {batch_id}")
            for employee_id, _ in staff[::30]
        ]
        job.apply(make_dataframe(spark, PERSONNEL_CHANGES, changes), batch_id)
        previous_files = current_files
        current_files = set(job.result().inputFiles())
        compaction_flags.append(not previous_files <= current_files)
    assert 1 <= sum(compaction_flags) <= 2
    assert_same_rows(
        job.result().groupBy("office").count(), [("PARIS", 290), ("to 9", 10)]
    )


def test_late_row_rewrites_only_affected_account_and_cleans_up_checkpoints(
    spark, tmp_path
):
    job = AllowanceAlerts(
        spark, make_star(spark, calendar=[("D", "2024-01-01")]), tmp_path
    )
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).glob("carbonstar/*"))
    facts = [
        ("M", TRIP, f"P{n}", "D", "20000", parse_utc("2024-06-01")) for n in range(200)
    ]
    job.apply(make_dataframe(spark, FACTS, facts), 0)
    job.apply(
        make_dataframe(
            spark, FACTS, [("M", TRIP, "P7", "D", "1", parse_utc("2024-01-01"))]
        ),
        1,
    )
    assert collect_rows(job.result()) == [("P7", 2024, parse_utc("2024-06-01"), 20.001)]
    assert job.table("accounts").read_added().count() == 1
    assert (
        set(Path(get_checkpoint_dir(spark)).glob("carbonstar/*")) == checkpoints_before
    )
