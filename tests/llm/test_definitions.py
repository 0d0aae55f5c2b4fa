"""Check that reports expressible in plain SQL exactly match their reference queries."""

from __future__ import annotations

import pytest

from carbonstar.llm import queries
from tests.support import assert_matches_sql, get_test_data_dir


@pytest.mark.parametrize("report", [queries.url_verdicts, queries.quality_verdicts])
def test_report_matches_sql_on_sample_corpus(spark, report):
    data_dir = get_test_data_dir("sf0.001")
    assert_matches_sql(
        report(spark, data_dir), data_dir, queries.get_report_sql(report.__name__)
    )
