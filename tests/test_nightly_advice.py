"""The nightly advice refresh matches a full rebuild while processing only changed data."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from strikewise.plans import nightly_advice
from tests.markets import node, make_request
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    list_file_names,
    run_concurrently,
)

REBUILDS = {
    nightly_advice.recommend_from_refreshed_advice: "advice_after_deliveries",
    nightly_advice.revised_advice: "advice_changed_by_deliveries",
    nightly_advice.trade_sheet_changes: "trade_sheet_changed_by_deliveries",
}


@pytest.mark.parametrize("tables", ["awkward_data", "empty_data"])
def test_refreshed_advice_and_diffs_match_full_rebuild(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    nightly_advice.refresh_advice(spark, data_dir, str(tmp_path))
    files_before = list_file_names(tmp_path / "nightly_advice")
    tasks = {
        name: partial(job, spark, data_dir, str(tmp_path))
        for job, name in REBUILDS.items()
    }
    for name, future in run_concurrently(tasks).items():
        assert_same_rows(future.result(), run_sql_definition(name, data_dir))
        assert bool(future.result()) == (tables == "awkward_data")
    assert list_file_names(tmp_path / "nightly_advice") == files_before
