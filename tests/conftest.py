from __future__ import annotations

import pytest

from carbonstar import build_session
from tests import datasets
from tests.support import write_data_root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks, as on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler to speed up the many short queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset with DST to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root(tmp_path_factory) -> str:
    return write_data_root(tmp_path_factory.mktemp("small"), **datasets.SMALL_STAR)


@pytest.fixture(scope="session")
def awkward_root(tmp_path_factory) -> str:
    return write_data_root(
        tmp_path_factory.mktemp("awkward"), **datasets.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_root(tmp_path_factory) -> str:
    return write_data_root(tmp_path_factory.mktemp("empty"))
