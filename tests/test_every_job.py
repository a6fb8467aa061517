"""Checks applied to all jobs: agreement with their SQL, sound plans, and surviving empty tables.

On small tables a job spends its time on planning, in one thread. So each class starts all its
selected jobs side by side, and a test waits for its own.
"""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pyarrow as pa
import pytest

from deskmetrics.jobs import JOBS, Job, get_equivalent_sql
from tests.support import (
    assert_same_rows,
    expected_rows,
    large_table_plans,
    recorded_plans,
)

# Plan nodes that compare all pairs of rows, or call Python once per row.
FORBIDDEN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

each_job = pytest.mark.parametrize("job", JOBS)
each_job_with_sql = pytest.mark.parametrize(
    "job", [job for job in JOBS if get_equivalent_sql(job)]
)


def start_jobs(request, spark, data_dir: str) -> Iterator[dict[Job, Future[pa.Table]]]:
    def run(job: Job) -> pa.Table:
        # Jobs that save catalog tables of the same name get a database each.
        has_database = "database" in inspect.signature(job).parameters
        result = job(
            spark, data_dir, **({"database": job.__name__} if has_database else {})
        )
        return result.toArrow()

    tests = [item for item in request.session.items if item.cls is request.cls]
    selected = {
        test.callspec.params["job"] for test in tests if hasattr(test, "callspec")
    } or JOBS
    with ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(run, job) for job in JOBS if job in selected}
        pool.shutdown(cancel_futures=True)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def runs(request, spark, small_desk):
        yield from start_jobs(request, spark, small_desk)

    @each_job_with_sql
    def test_agrees_with_its_sql(self, runs, job, small_desk):
        assert_same_rows(runs[job].result(), expected_rows(job, small_desk))


class TestOnOddRowsWithLargeTablePlans:
    @pytest.fixture(scope="class")
    @staticmethod
    def plans():
        with recorded_plans() as plans:
            yield plans

    @pytest.fixture(scope="class")
    @staticmethod
    def runs(request, spark, odd_desk, plans):
        with large_table_plans(spark):
            yield from start_jobs(request, spark, odd_desk)

    @each_job_with_sql
    def test_agrees_with_its_sql(self, runs, job, odd_desk):
        assert_same_rows(runs[job].result(), expected_rows(job, odd_desk))

    @each_job
    def test_is_no_error(self, runs, job):
        assert runs[job].result().num_columns

    def test_nothing_written_or_collected_has_a_quadratic_or_row_wise_step(
        self, runs, plans
    ):
        wait(runs.values())
        assert len(plans) >= len(runs)
        assert not [
            plan for plan in plans if any(node in plan for node in FORBIDDEN_NODES)
        ]
