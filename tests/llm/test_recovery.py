"""Test that multi-stage operators recover from mid-task failures under large-table query plans."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from carbonstar.llm.embeddings import embedding_groups
from carbonstar.llm.inputs import read_table
from carbonstar.llm.packing import pack_documents
from carbonstar.llm.simhash import without_near_copies
from tests.llm.support import get_physical_plan
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_same_rows,
    get_test_data_dir,
    settings,
)


@pytest.mark.parametrize(
    ("operator", "name"),
    [
        (without_near_copies, "documents"),
        (pack_documents, "documents"),
        (embedding_groups, "embeddings"),
    ],
)
def test_result_is_unchanged_after_task_retries(spark, tmp_path, operator, name):
    failure_marker = tmp_path / "a task was lost"

    def fail_once(batches):
        for batch in batches:
            yield batch.slice(0, 20)
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise RuntimeError("the executor is gone")
            yield batch.slice(20)

    sample_df = read_table(spark, get_test_data_dir("sf0.001"), name)
    duplicates_df = sample_df.filter(sample_df[0] == 1).selectExpr(
        "*", "explode(sequence(1, 250)) AS copy"
    )
    input_df = sample_df.union(duplicates_df.drop("copy"))
    expected = operator(input_df).toArrow()
    with settings(spark, NO_BROADCAST_CONFIG):
        recovered_df = operator(input_df.mapInArrow(fail_once, input_df.schema))
        assert_same_rows(recovered_df, expected)
    assert failure_marker.exists()
    assert not any(
        keyword in get_physical_plan(recovered_df)
        for keyword in ("Broadcast", "Cartesian")
    )
