"""Test that each job with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lendhall.cli import JOBS
from lendhall.jobs import sql
from tests.support import (
    assert_same_rows,
    documented_columns,
    run_sql,
    sample_data_path,
    collect_tuples,
)

STATEMENTS = sql.statements()


@pytest.fixture(scope="module")
def folders(odd_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_data_path("sf0.001"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs concurrently, since query planning dominates their runtime."""

    def run_job(job: str, data: str) -> tuple[list[tuple], list[tuple]]:
        result = JOBS[job](spark, folders[data])
        return result.dtypes, collect_tuples(result)

    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in items]
    pool = ThreadPoolExecutor(6)
    yield {(case["job"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(results, folders, job, data):
    columns, rows = results[job, data].result()
    expected_columns, expected_rows = run_sql(folders[data], STATEMENTS[job])
    assert columns == documented_columns(job)
    assert [name for name, _ in columns] == expected_columns
    assert_same_rows(rows, expected_rows)
