"""Tests for repeated, interrupted and incremental upserts into stored tables."""

from datetime import date, datetime
from string import ascii_uppercase

import pytest
from pyspark.sql.types import StructType

from strikewise.domain import EXAMPLE_KEY
from strikewise.operators.slices import slice_totals
from strikewise.plans import deliveries, features
from strikewise.sources import change_table, slice_store, versions
from strikewise.sources.change_table import ChangeTable, add_up
from strikewise.sources.feature_store import FeatureStore
from strikewise.sources.tables import read_input
from tests.markets import generate_dirty_market, close, make_indicators, make_quote
from tests.support import (
    Crash,
    assert_same_rows,
    collect_by_key,
    crash_on_write,
    run_sql_definition,
    list_file_names,
    create_df,
    collect_rows,
    get_values,
    write_tables,
)

JANUARY = date(2021, 1, 5)
FEBRUARY = date(2021, 2, 5)
TOTALS_SCHEMA = "symbol string, day date, amount bigint"


class DailyTotalsTable(ChangeTable):
    """A table that sums amounts per symbol and day."""

    def __init__(self, spark, table_dir):
        schema = StructType.fromDDL(TOTALS_SCHEMA)
        super().__init__(spark, str(table_dir), schema, ["symbol", "day"], add_up)

    def add(self, change_id, amounts, symbols="A"):
        rows = [(symbol, *entry) for symbol in symbols for entry in amounts.items()]
        self.merge(change_id, create_df(self._spark, rows, TOTALS_SCHEMA))

    def totals(self):
        return dict(self.read().groupBy("day").sum("amount").collect())


@pytest.fixture
def tally(spark, tmp_path):
    table = DailyTotalsTable(spark, tmp_path)
    table.add("first", {JANUARY: 1, FEBRUARY: 1})
    return table


def test_merge_is_idempotent_and_writes_only_changed_rows(spark, tmp_path):
    table = DailyTotalsTable(spark, tmp_path)
    table.add("first", {JANUARY: 1, FEBRUARY: 1}, symbols=ascii_uppercase)
    files_before = list_file_names(tmp_path)
    for change_id in ("second", "second", "first"):
        table.add(change_id, {JANUARY: 10}, symbols="Q")
    assert table.totals() == {JANUARY: 36, FEBRUARY: 26} and table.read().count() == 52
    new_files = [
        str(file)
        for file in list_file_names(tmp_path) - files_before
        if file.suffix == ".parquet"
    ]
    assert files_before < list_file_names(tmp_path)
    assert spark.read.parquet(*new_files).collect() == [("Q", JANUARY, 10)]


def test_failed_merge_is_not_visible_and_can_be_retried(tally, tmp_path):
    with crash_on_write(change_table, "write_marker", "second"), pytest.raises(Crash):
        tally.add("second", {FEBRUARY: 10})
    (tmp_path / "log" / f"{2:012}_second").write_text('{"parts": [[1, ')
    assert tally.totals() == {JANUARY: 1, FEBRUARY: 1}
    tally.add("third", {JANUARY: 100})
    tally.add("second", {FEBRUARY: 10})
    assert tally.totals() == {JANUARY: 101, FEBRUARY: 11}


def test_parts_are_compacted_and_interrupted_compaction_loses_no_data(
    tally, monkeypatch
):
    monkeypatch.setattr(change_table, "FAN_IN", 2)
    tally.add("second", {FEBRUARY: 10})
    tally.add("third", {FEBRUARY: 10})
    with crash_on_write(change_table, "write_table", "parts/1-4"), pytest.raises(Crash):
        tally.add("fourth", {JANUARY: 100})
    assert tally.totals() == {JANUARY: 1, FEBRUARY: 21}
    tally.add("fourth", {JANUARY: 100})
    assert tally.totals() == {JANUARY: 101, FEBRUARY: 21}
    assert all("/parts/1-4/" in file for file in tally.read().inputFiles())


@pytest.mark.parametrize(
    "job, reasons",
    [
        (
            deliveries.merge_chain_deliveries,
            {"no_quote_date", "no_expire_date", "no_strike"},
        ),
        (deliveries.merge_price_deliveries, {"no_price_date", "no_close_price"}),
    ],
)
def test_merging_deliveries_is_idempotent(spark, awkward_data, tmp_path, job, reasons):
    job(spark, awkward_data, str(tmp_path))
    files_before = list_file_names(tmp_path)
    rerun_rows = collect_rows(job(spark, awkward_data, str(tmp_path)))
    assert_same_rows(rerun_rows, run_sql_definition(job.__name__, awkward_data))
    assert list_file_names(tmp_path) == files_before
    quarantined = collect_rows(spark.read.parquet(f"{tmp_path}/*/quarantine/*"))
    assert {row["reason"] for row in quarantined} == reasons


def test_refreshed_features_match_rebuild_and_include_previous_values(
    spark, awkward_data, tmp_path
):
    market = generate_dirty_market()
    initial_quotes = [
        row for row in market["option_chain"] if row["loaded_at"] < datetime(2022, 2, 1)
    ]
    initial_dir = write_tables(tmp_path, **market | {"option_chain": initial_quotes})
    initial_features = collect_by_key(
        run_sql_definition("build_features", initial_dir), *EXAMPLE_KEY
    )
    expected = run_sql_definition("build_features", awkward_data)
    for row in expected:
        previous = initial_features.get(get_values(row, *EXAMPLE_KEY), {})
        row |= {
            "previous_label": previous.get("label"),
            "previous_iv_flag": previous.get("iv_flag"),
        }
    assert any(row["previous_label"] not in (None, row["label"]) for row in expected)
    output_dir = str(tmp_path / "out")
    with crash_on_write(versions, "write_marker", "published/2"), pytest.raises(Crash):
        features.refresh_features(spark, awkward_data, output_dir)
    for _ in ("restarted after the merge", "run again"):
        assert_same_rows(
            collect_rows(features.refresh_features(spark, awkward_data, output_dir)),
            expected,
        )


def test_feature_store_updates_incrementally_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    def update_store(name, chain, **extra_tables):
        data_dir = write_tables(tmp_path / name, option_chain=chain, **extra_tables)
        tables = ("option_chain", "underlying_prices", "macro_daily")
        store.update(*(read_input(spark, data_dir, table) for table in tables))
        return data_dir

    def spy_slice_totals(legs_df, *measures):
        recomputed_slices.update(legs_df.select("quote_date", "dte").collect())
        return slice_totals(legs_df, *measures)

    store = FeatureStore(spark, str(tmp_path / "store"))
    recomputed_slices = set()
    chain = [
        make_quote(1),
        make_quote(2, quote_date="2021-06-01", expire_date="2021-07-01"),
    ]
    chain.append(make_quote(3, dte=60.0, expire_date="2022-01-30"))
    update_store("first", chain)

    # The new quote date also settles the first quote. The other two slices are unaffected.
    monkeypatch.setattr(slice_store, "slice_totals", spy_slice_totals)
    chain.append(make_quote(4, quote_date="2021-12-31", underlying_last=150.0))
    with crash_on_write(versions, "write_marker", "ledger"), pytest.raises(Crash):
        update_store("stopped", chain)
    data_dir = update_store("again", chain)
    assert_same_rows(
        collect_rows(store.read()), run_sql_definition("build_features", data_dir)
    )
    written_df = spark.read.parquet(f"{tmp_path}/store/features/parts/[23]-*")
    assert recomputed_slices == {(date(2021, 12, 1), 30), (date(2021, 12, 31), 30)}
    assert set(written_df.select("quote_date", "dte").collect()) == recomputed_slices

    files_before = list_file_names(tmp_path / "store")
    update_store("nothing_new", chain)
    assert list_file_names(tmp_path / "store") == files_before

    # Backfill: this quote's `loaded_at` is much earlier than the last update.
    chain.append(make_quote(5, quote_date="2021-07-01", loaded_at=datetime(2021, 7, 1)))
    extra_tables = {}
    for table, row in (
        ("underlying_prices", close("2021-07-01", 200.0)),
        ("macro_daily", make_indicators("2021-06-01", 3.0)),
    ):
        extra_tables[table] = [row]
        data_dir = update_store(table, chain, **extra_tables)
        assert_same_rows(
            collect_rows(store.read()), run_sql_definition("build_features", data_dir)
        )
