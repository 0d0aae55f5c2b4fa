from __future__ import annotations

import pytest

from carbonstar import cli
from tests.support import collect_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_options_are_passed_as_job_arguments(small_root, capsys):
    options = (
        "--equipment-type Imprimante --jobs --offices losangeles --start 2024-06-30"
    )
    cli.main(["equipment_impact", "--root", small_root, *options.split()])
    assert "0.125" in capsys.readouterr().out


def test_save_option_writes_result_as_parquet(spark, small_root, tmp_path):
    output_dir = str(tmp_path / "ranking")
    cli.main(
        ["office_ranking", "--root", small_root, "--top-n", "1", "--save", output_dir]
    )
    assert collect_rows(spark.read.parquet(output_dir)) == [(1, "PARIS", 5.75)]


def test_missing_table_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["office_ranking", "--root", str(tmp_path)])
    assert "is missing" in capsys.readouterr().err


def test_help_lists_jobs():
    help_text = cli.build_parser().format_help()
    assert "office_footprint" in help_text and "stream_feed_health" in help_text
