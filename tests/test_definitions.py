"""Every job with a SQL definition returns exactly what that definition states.

On small data a job leaves most cores idle, so the jobs of a package are checked side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from carbonstar.definitions import get_job_sql
from carbonstar.jobs import PACKAGES, Job, discover_jobs
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    get_test_data_dir,
    settings,
)

SQL_FILES = {
    path.stem
    for package in PACKAGES
    for path in files("carbonstar").glob(f"{package}/sql/*.sql")
} - {"typed_star"}
SQL_DEFINED_JOBS = {
    package: defined
    for package in PACKAGES
    if (defined := [job for job in discover_jobs(package) if job.__name__ in SQL_FILES])
}


def assert_package_matches_sql(spark, subtests, package: str, root: str) -> None:
    def check(job: Job) -> None:
        assert_matches_sql(job(spark, root), root, get_job_sql(package, job.__name__))

    # Jobs that register views under fixed names have to take turns.
    with ThreadPoolExecutor(4) as together, ThreadPoolExecutor(1) as in_turn:
        checks = {
            job: (in_turn if job.__module__.endswith(".loaded") else together).submit(
                check, job
            )
            for job in SQL_DEFINED_JOBS[package]
        }
    for job, outcome in checks.items():
        with subtests.test(job.__name__):
            outcome.result()


@pytest.mark.parametrize("package", SQL_DEFINED_JOBS)
def test_on_the_sample_data(spark, subtests, package):
    assert_package_matches_sql(spark, subtests, package, get_test_data_dir("sf0.001"))


@pytest.mark.parametrize("package", SQL_DEFINED_JOBS)
def test_on_awkward_data_planned_as_if_every_table_were_large(
    spark, subtests, awkward_root, package
):
    with settings(spark, NO_BROADCAST_CONFIG):
        assert_package_matches_sql(spark, subtests, package, awkward_root)


def test_every_definition_belongs_to_a_job():
    assert {
        job.__name__ for jobs in SQL_DEFINED_JOBS.values() for job in jobs
    } == SQL_FILES
