"""Tests for screening, pinning and auditing nightly versions."""

import shutil
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strikewise.domain import TradingRules
from strikewise.plans import nightly_control
from strikewise.sources import vendor
from strikewise.sources.market_store import MarketStore
from strikewise.sources.tables import input_path
from tests.markets import make_delivery, make_indicators, node, make_quote, make_request
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    list_file_names,
    collect_rows,
    run_concurrently,
    write_tables,
)

OLD_DAY = date(2021, 12, 1)
NEW_DAY = date(2021, 12, 2)


@pytest.fixture(scope="module")
def folders(tmp_path_factory, awkward_data, empty_data):
    """Return the input and store directories for each market.

    In `restated`, a vendor file zeroes out one day and adds another.
    """
    lines = [
        ",".join(vendor.CHAIN.headers.values()),
        f"{OLD_DAY},2021-12-31,30,100,100" + ",0" * 6,
        f"{NEW_DAY},2022-01-01,30,100,100" + ",1" * 6,
    ]
    restated_dir = tmp_path_factory.mktemp("restated")
    write_tables(
        restated_dir,
        option_chain=[make_quote(1), make_quote(2, symbol="OTHER")],
        macro_daily=[make_indicators(str(day), 1.0) for day in (OLD_DAY, NEW_DAY)],
        vendor_files=[make_delivery(1, "chain", "\n".join(lines))],
        forest_nodes=[node("long_call", 1, shares=(0.0, 0.0, 1.0))],
        requests=[make_request(1, str(OLD_DAY))],
    )
    return {
        "awkward": (awkward_data, tmp_path_factory.mktemp("store")),
        "empty": (empty_data, tmp_path_factory.mktemp("store")),
        "restated": (str(restated_dir), restated_dir),
    }


@pytest.fixture(scope="module")
def screened(spark, folders):
    screen = partial(nightly_control.screen_deliveries, spark)
    tasks = {
        name: partial(screen, data_dir, str(store_dir))
        for name, (data_dir, store_dir) in folders.items()
    }
    return {name: future.result() for name, future in run_concurrently(tasks).items()}


@pytest.fixture
def restated(folders, screened, tmp_path):
    """Copy the restated market and its screened store so that a test can modify them."""
    return shutil.copytree(folders["restated"][1], tmp_path / "copy")


@pytest.mark.parametrize("market", ["awkward", "empty"])
def test_screening_and_audit_match_full_rebuild(spark, folders, screened, market):
    data_dir, store_dir = folders[market]
    files_before = list_file_names(store_dir)
    assert_same_rows(
        screened[market], run_sql_definition("restatements_by_deliveries", data_dir)
    )
    assert bool(screened[market]) == (market == "awkward")
    audit_df = nightly_control.audit_after_deliveries(spark, data_dir, str(store_dir))
    assert_same_rows(
        collect_rows(audit_df), run_sql_definition("audit_of_a_sound_store", data_dir)
    )
    assert list_file_names(store_dir) == files_before


def test_hold_requires_published_version_and_ignores_truncated_marker(spark, restated):
    store = MarketStore(spark, str(restated))
    with pytest.raises(FileNotFoundError, match="no published version 3"):
        store.hold(3)
    # Deliberately corrupted: simulate a partially written hold marker.
    (restated / "nightly/holds/2").write_text('{"version": nu')
    assert store.in_service() == 1
    store.hold(None)
    assert store.in_service() == 2


def test_correction_is_applied_while_serving_version_stays_pinned(
    spark, restated, tmp_path
):
    header = ",".join(vendor.CHAIN.headers.values())
    correction = make_delivery(
        2, "chain", f"{header}\n{OLD_DAY},2021-12-31,30,100,100" + ",1" * 6
    )
    path = input_path(
        write_tables(tmp_path / "next", vendor_files=[correction]), "vendor_files"
    )
    data_dir = str(restated)
    store = MarketStore(spark, str(restated))
    restatements_df = nightly_control.screen_deliveries(
        spark, data_dir, data_dir, deliveries_path=path
    )
    assert restatements_df.collect() == [("ACME", 4, 4, 0, 0, 0, 0.0, False)]
    assert (store.latest(), store.in_service()) == (3, 1)


def test_audit_detects_each_corruption_type(spark, restated, tmp_path):
    parts_dir = restated / "nightly/features/parts"
    stored = pq.read_table(parts_dir / "1-1", filters=[("symbol", "=", "OTHER")])
    deleted, relabelled, rescored, redated = (
        row | {"version": 2} for row in stored.to_pylist()
    )
    # Deliberately corrupted: change records with no corresponding delivery.
    corrupt_rows = [
        deleted | {"after": None},
        relabelled | {"after": relabelled["after"] | {"label": 7}},
        rescored | {"after": rescored["after"] | {"prediction": 7}},
        redated | {"quote_date": date(2021, 1, 4)},
    ]
    pq.write_table(
        pa.Table.from_pylist(corrupt_rows, stored.schema),
        parts_dir / "2-2/damage.parquet",
    )
    other_models_dir = write_tables(
        tmp_path / "new", forest_nodes=[node("long_put", 1)]
    )
    audit = partial(nightly_control.audit_published, spark, str(restated), version=2)
    audit_symbol = partial(
        audit, symbol="OTHER", forests_path=input_path(other_models_dir, "forest_nodes")
    )
    full_report, report_without_predictions = (
        sorted(tuple(row.values()) for row in future.result())
        for future in run_concurrently({"all": audit, "one": audit_symbol}).values()
    )
    assert full_report == [
        ("ACME", 4, 0, 0, 0, None),
        ("OTHER", 4, 1, 2, 1, date(2021, 1, 4)),
    ]
    assert report_without_predictions == [("OTHER", 4, 1, 1, 1, date(2021, 1, 4))]
    with pytest.raises(ValueError, match="other rules"):
        audit(rules=TradingRules(min_dte=7.0))
