"""Compare each SQL-expressible job with its reference SQL on typical, edge-case and empty input."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmill.cli import get_jobs
from reelmill.plans import shared_sql
from tests.expected import assert_matches_sql

JOBS = get_jobs()


def get_reference_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    if not importlib.util.find_spec(module):
        return None
    return getattr(importlib.import_module(module), job_name.upper(), None)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(job_name: str, data_dir: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, data_dir), get_reference_sql(job_name), data_dir
        )

    items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected_cases = [item.callspec.params for item in items]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_a_matching_job():
    modules = {f"{job.__module__}_sql" for job in JOBS.values()}
    for module in map(
        importlib.import_module, filter(importlib.util.find_spec, modules)
    ):
        str_attrs = {
            name for name, value in vars(module).items() if isinstance(value, str)
        }
        sql_names = {
            name
            for name in str_attrs - set(vars(shared_sql))
            if not name.startswith("_")
        }
        assert sql_names and all(get_reference_sql(name.lower()) for name in sql_names)
