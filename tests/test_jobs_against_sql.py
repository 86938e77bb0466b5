"""Every job that can be expressed in SQL must match its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from eventlearn.catalog import JOBS
from tests.helpers import assert_matches_sql, override_limits


def get_job_sql(name: str) -> str | None:
    """Return the SQL constant named after the job from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]

SETUPS = {
    "sample tables": ("small_dir", {}),
    "awkward tables": ("awkward_dir", {}),
    "hot keys and no broadcasts": (
        "awkward_dir",
        {"rows_per_task": 50, "broadcast_rows": 8},
    ),
}


@pytest.fixture(scope="module", params=SETUPS)
def comparisons(request, spark):
    """Run the selected comparisons in background threads, since a single job on small tables leaves most cores idle."""
    fixture_name, limit_overrides = SETUPS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def assert_job_matches_sql(name):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, get_job_sql(name))

    with override_limits(spark, **limit_overrides), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(assert_job_matches_sql, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
