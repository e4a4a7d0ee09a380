"""Test each job against its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.plain_sql import has_sql_definition
from tests.support import assert_same_rows, run_sql_definition


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Jobs run concurrently because query planning dominates on small tables."""

    def run_job(name, tables):
        return JOBS[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_definition(name)])
def test_job_matches_sql_definition(results, folders, name, tables):
    assert_same_rows(
        results[name, tables].result(), run_sql_definition(folders[tables], name)
    )
