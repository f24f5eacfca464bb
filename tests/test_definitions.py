"""Tests that each job matches its SQL definition on realistic, dirty and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from fareloom.definitions import is_defined
from fareloom.jobs import JOBS
from tests.support import STREAM_DEFINITIONS, assert_same, expected_result, rows_of

JOBS_WITH_SQL = [
    name for name in JOBS if is_defined(STREAM_DEFINITIONS.get(name, name))
]
SORTED_JOBS = (
    "daily_city_revenue",
    "outcomes_by_surge_band",
    "top_drivers_by_revenue",
    "driver_churn_tracking",
    "fraud_monitoring",
)


@pytest.fixture(scope="module")
def raw_dirs(samples, messy_dir, empty_dir):
    return {"sample": str(samples / "sf0.001"), "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, raw_dirs):
    """Run the selected jobs concurrently ahead of their tests, as one job on so few rows leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_job(name: str, data: str):
        return JOBS[name](spark, raw_dirs[data]).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(results, raw_dirs, name, data):
    actual = results[name, data].result()
    expected = expected_result(raw_dirs[data], name)
    assert_same(actual, expected)
    if name in SORTED_JOBS:
        assert rows_of(actual) == rows_of(expected)
    if data == "messy":
        assert (
            expected.num_rows
        ), "the made-up rows should give every job something to do"


def test_only_jobs_with_dedicated_tests_lack_sql_definition():
    assert JOBS.keys() - JOBS_WITH_SQL == {
        "approx_city_surge_and_fare_percentiles",
        "approx_daily_active_riders",
        "fraud_model_scores",
        "fraud_anomaly_scores",
        "driver_churn_prediction",
        "rider_segments",
        "warehouse_gated_build",
        "warehouse_incremental_refresh",
    }
