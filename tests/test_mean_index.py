"""Tests for the initial load of the mean index."""

from datetime import date
from unittest import mock

from strikewise.sources import mean_index
from tests.support import create_df

ENTRY_SCHEMA = "symbol string, side string, quote_date date, dte double, value double, weight bigint"
TOTALS_SCHEMA = "symbol string, side string, total double, counted bigint"


def test_initial_load_skips_aggregation_and_counts_duplicate_entries(spark, tmp_path):
    entries = [
        ("A", "call", date(2021, 1, 5), 30.0, value, 1) for value in (1.0, 4.0, 4.0)
    ]
    with mock.patch.object(mean_index, "_net", side_effect=AssertionError):
        index = mean_index.MeanIndex(spark, str(tmp_path))
    initial_means = index.move_means(
        1, lambda: create_df(spark, [("A", "call", 9.0, 3)], TOTALS_SCHEMA)
    )
    index.add(1, initial_means, create_df(spark, entries, ENTRY_SCHEMA))
    updated_means = index.move_means(
        2, lambda: create_df(spark, [("A", "call", 20.0, 4)], TOTALS_SCHEMA)
    )
    assert [row.gained for row in index.crossings(2, updated_means).collect()] == [-2]
