"""Test that every job expressible in SQL matches its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from nearvote.plans.registry import JOBS
from nearvote.workspace import get_shared_folder
from tests.comparison import REFERENCE_QUERIES, assert_same_table, run_sql


@pytest.fixture(scope="module")
def results(request, spark, medium_data, scalable_plans):
    """Yield a future for each selected job. Jobs run concurrently because one small job leaves most cores idle."""
    get_shared_folder(spark)
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, medium_data).toArrow(), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(results, medium_data, name):
    assert_same_table(
        results[name].result(), run_sql(REFERENCE_QUERIES[name], medium_data)
    )
