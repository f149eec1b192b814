"""Parity tests: every job expressible in SQL must return the same rows as its SQL definition."""

from functools import partial

import pytest

from strikewise import definitions
from strikewise.cli import discover_jobs
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    run_concurrently,
)

JOBS_WITH_SQL = sorted(set(discover_jobs()) & set(definitions.names()))
# Together, these jobs cover every lookup type.
JOBS_WITH_LOOKUPS = ("prepare_legs", "score_stored_models", "recommended_contracts")


@pytest.fixture(scope="module", params=["awkward_data", "small_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the jobs selected in this pytest session and return their futures by job name."""
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_job_matches_its_definition.__name__
    }
    job_names = sorted(selected_jobs, reverse=True)
    return run_concurrently(
        {name: partial(discover_jobs()[name], spark, data_dir) for name in job_names}
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_definition(name, data_dir, results):
    assert_same_rows(results[name].result(), run_sql_definition(name, data_dir))


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_results_are_the_same_without_broadcasts(
    name, spark, awkward_data, without_broadcasts
):
    assert_same_rows(
        collect_rows(discover_jobs()[name](spark, awkward_data)),
        run_sql_definition(name, awkward_data),
    )


def test_dirty_market_covers_every_status_and_trade(awkward_data):
    recommendations = run_sql_definition("recommend_from_stored_models", awkward_data)
    files = run_sql_definition("check_vendor_files", awkward_data)
    assert len({row["status"] for row in recommendations}) == 5
    assert len({row["trade"] for row in recommendations} - {None}) == 5
    assert len({file["status"] for file in files}) == 5
