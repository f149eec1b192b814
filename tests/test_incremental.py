"""Incremental stores match a full rebuild while reading and writing only changed data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from strikewise.domain import INDICATORS, SLICE_KEY
from strikewise.operators.history import (
    HISTORY_KEY,
    fill_context,
    fill_from_daily_context,
)
from strikewise.runtime import BROADCAST_BYTES
from strikewise.sources import carry_store, change_table
from strikewise.sources.carry_store import CarryForwardStore
from strikewise.sources.key_sets import KeySet
from strikewise.sources.mean_index import MeanIndex
from strikewise.sources.tables import SCHEMAS
from strikewise.sources.versioned_table import VersionedTable
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    count_scanned_rows,
    count_shuffled_rows,
    session_settings,
)

TOTALS_SCHEMA = "symbol string, side string, total double, counted bigint"
SLICES_SCHEMA = "symbol string, side string, quote_date date, dte double"


def march(day: int) -> date:
    return date(2021, 3, day)


def test_all_versions_remain_readable_after_deletes_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_table, "FAN_IN", 2)
    table = VersionedTable(spark, str(tmp_path), "symbol string", "price double")
    snapshots = [
        {},
        {"A": 1.0, "B": None},
        {"A": 1.0, "C": 3.0},
        {"A": None, "B": 2.0, "C": 3.0},
    ]
    for version, snapshot in enumerate(snapshots[1:], 1):
        df = create_df(spark, snapshot.items(), "symbol string, price double")
        table.write(
            version, lambda: table.differences(table.read_some(version - 1), df)
        )
    assert [
        dict(table.read_some(version).collect()) for version in range(4)
    ] == snapshots
    assert dict(table.read(3).collect()) == snapshots[3]
    existing_changes_df = table.write(2, pytest.fail)
    assert sorted(existing_changes_df.collect()) == [
        ("B", (None,), None),
        ("C", None, (3,)),
    ]
    with pytest.raises(ValueError, match="cannot follow"):
        table.write(5, pytest.fail)


@pytest.mark.parametrize("limits", ["spark", "without_broadcasts"])
def test_key_set_matches_nulls_and_prunes_parquet_pages_by_date(
    spark, tmp_path, request, limits
):
    request.getfixturevalue(limits)
    day_expr = "date_from_unix_date(nullif(int(id DIV 1000), 0)) AS day"
    symbol_expr = "if(id % 2 = 0, 'A', \"é'\") AS symbol"
    df = spark.range(30_000, numPartitions=1).selectExpr(symbol_expr, day_expr)
    df.write.option("parquet.page.row.count.limit", 1000).parquet(
        str(tmp_path / "rows")
    )
    stored_df = spark.read.parquet(str(tmp_path / "rows"))
    keys_df = create_df(
        spark, [("A", None), ("é'", date(1970, 1, 8))], "symbol string, day date"
    )
    keys = KeySet.of(["symbol", "day"], keys_df, keys_df)
    matched_df = keys.pick(stored_df)
    assert (
        set(matched_df.collect()) == set(keys_df.collect())
        and count_scanned_rows(matched_df) <= 4000
    )
    assert keys.omit(stored_df).count() == 29_000


def test_key_filter_is_applied_before_versions_are_merged(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "symbol string, day date", "price double"
    )
    df = create_df(
        spark, [("A", march(1), 1.0)], "symbol string, day date, price double"
    )
    for version in (1, 2):
        table.write(version, lambda: table.paired(df, df))
    matched_df = table.read_some(2, KeySet.of(["symbol", "day"], df).pick)
    pre_shuffle_plan = (
        matched_df._jdf.queryExecution().simpleString().partition("Exchange hash")[2]
    )
    assert "LeftSemi" in pre_shuffle_plan and "2021-03-01" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("limit", "folded"), [(10**6, 50), (500, 500), (50, 2000), (-1, 4000)], ids=str
)
def test_changes_over_broadcast_limit_shuffle_only_affected_days(
    spark, tmp_path, limit, folded
):
    key = ["symbol", "day", "strike"]
    df = spark.range(4000, numPartitions=1).selectExpr(
        "chr(65 + id DIV 2000) symbol",
        "id DIV 100 % 20 day",
        "id % 100 strike",
        "1L volume",
    )
    table = change_table.ChangeTable(
        spark, str(tmp_path), df.schema, key, change_table.add_up
    )
    table.merge("history", df)
    table.merge("night", df.filter("symbol = 'A' AND day < 5 AND strike < 10"))
    with session_settings(spark, {BROADCAST_BYTES: str(limit)}):
        merged_df = table.read()
    expected = [
        (s, d, k, 1 + (s == "A" and d < 5 and k < 10)) for s, d, k, _ in df.collect()
    ]
    assert sorted(merged_df.collect()) == expected
    assert folded <= count_shuffled_rows(merged_df) <= folded + 55


def test_mean_update_scans_only_values_between_old_and_new_mean(spark, tmp_path):
    def make_totals_loader(*means):
        rows = [(symbol, "call", mean, 1) for symbol, mean in zip("ABC", means)]
        return lambda: create_df(spark, rows, TOTALS_SCHEMA)

    # Three series with widely separated base values, each spanning offsets 0 to 39,999.
    entries_df = spark.range(120_000).selectExpr(
        *(
            "chr(65 + id % 3) AS symbol",
            "'call' AS side",
            "DATE '2021-03-01' AS quote_date",
        ),
        *(
            "double(id DIV 3 % 2) AS dte",
            "double(id % 3 * 1e6 + id DIV 3) AS value",
            "1 AS weight",
        ),
    )
    index = MeanIndex(spark, str(tmp_path))
    index.add(
        1,
        index.move_means(1, make_totals_loader(20_000.0, 1_020_000.0, 2_020_000.0)),
        entries_df,
    )
    mean_changes = index.move_means(
        2, make_totals_loader(20_004.0, 1_019_996.5, 2_020_000.0)
    )
    crossings_df = index.crossings(2, mean_changes).select("symbol", "dte", "gained")
    assert sorted(crossings_df.collect()) == [
        ("A", 0, -2),
        ("A", 1, -2),
        ("B", 0, 2),
        ("B", 1, 2),
    ]
    assert count_scanned_rows(crossings_df) <= 4 * change_table.PAGE_ROWS

    index.add(
        2,
        mean_changes,
        entries_df.filter("value = 30000").withColumn("weight", F.lit(-1)),
    )
    null_mean_df = index.crossings(3, index.move_means(3, make_totals_loader(None)))
    assert null_mean_df.groupBy(*HISTORY_KEY).sum("gained").collect() == [
        ("A", "call", -19_994)
    ]


def test_forward_fill_resumes_from_earliest_changed_date(spark, tmp_path, monkeypatch):
    def spy_resume_fill(days_df, *args):
        refilled[:] = (
            days_df.filter("year(quote_date) = 2021")
            .select("symbol", "quote_date")
            .collect()
        )
        return resume_fill(days_df, *args)

    def update_and_verify(version):
        rows = [
            (s, "call", march(day), 30.0, price) for (s, day), price in prices.items()
        ]
        slices_df = create_df(spark, rows, f"{SLICES_SCHEMA}, underlying_last double")
        macro_rows = [
            (march(day), *[value] * len(INDICATORS))
            for day, value in indicators.items()
        ]
        macro_df = create_df(spark, macro_rows, SCHEMAS["macro_daily"])
        changes_df = table.differences(
            snapshots[-1] if snapshots else slices_df.limit(0), slices_df
        )
        snapshots.append(slices_df)
        changed_keys_df = store.update(
            version, slices_df.transform, changes_df, macro_df
        ).drop("side")
        columns = [*SLICE_KEY, "underlying_last", *INDICATORS]
        filled_df = fill_from_daily_context(slices_df, store.read_some(version)).select(
            columns
        )
        assert_same_rows(
            collect_rows(filled_df),
            collect_rows(fill_context(slices_df, macro_df).select(columns)),
        )
        return {(symbol, day.day) for symbol, day in changed_keys_df.collect()}

    resume_fill = carry_store.resume_fill
    refilled = []
    snapshots = []
    store = CarryForwardStore(spark, str(tmp_path))
    table = VersionedTable(
        spark, str(tmp_path / "unused"), SLICES_SCHEMA, "underlying_last double"
    )
    prices = {
        ("A", 1): None,
        ("A", 2): 2.0,
        ("A", 4): 4.0,
        ("A", 6): None,
        ("B", 4): 9.0,
    }
    indicators = {2: 20.0, 3: 30.0, 4: 40.0}
    update_and_verify(1)

    monkeypatch.setattr(carry_store, "resume_fill", spy_resume_fill)
    prices["A", 9] = None
    assert update_and_verify(2) == {("A", 9)} and refilled == [("A", march(9))]

    # Delete a symbol's quote date with its values, and retract a day's indicators.
    del prices["A", 4], indicators[4]
    assert update_and_verify(3) == {("A", 4), ("A", 6), ("A", 9), ("B", 4)}
    assert min(day for _, day in refilled) == march(4)
