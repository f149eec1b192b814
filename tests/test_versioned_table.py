"""Tests for the shuffle cost of comparing versions of a keyed table."""

from datetime import date

import pytest

from strikewise.sources.versioned_table import VersionedTable
from tests.support import create_df, count_shuffles

KEY_SCHEMA = "symbol string, quote_date date"


def create_prices_df(spark, **prices):
    rows = [(symbol, date(2021, 1, 5), price) for symbol, price in prices.items()]
    return create_df(spark, rows, f"{KEY_SCHEMA}, price int")


def collect_price_pairs(paired_df) -> list[tuple]:
    return sorted(
        map(tuple, paired_df.select("symbol", "before.price", "after.price").collect())
    )


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_SCHEMA, "price int")
    table.write(1, lambda: table.paired_with(0, create_prices_df(spark, A=1, B=1, C=1)))
    table.write(
        2,
        lambda: table.differences(
            table.read(1), create_prices_df(spark, A=2, B=1, D=2)
        ),
    )
    return table


def test_comparing_new_rows_with_stored_versions_uses_one_shuffle(spark, table):
    new_df = create_prices_df(spark, A=3, E=3)
    assert count_shuffles(table.paired_with(0, new_df)) == 0
    assert count_shuffles(table.paired_with(2, new_df)) == 1
    expected = [("A", 2, 3), ("B", 1, None), ("D", 2, None), ("E", None, 3)]
    assert collect_price_pairs(table.paired_with(2, new_df)) == expected


def test_comparing_with_previous_version_uses_one_shuffle(table):
    assert count_shuffles(table.beside_previous(2)) == 1
    expected = [("A", 1, 2), ("B", 1, 1), ("C", 1, None), ("D", None, 2)]
    assert collect_price_pairs(table.beside_previous(2)) == expected
    assert collect_price_pairs(table.beside_previous(1)) == [
        ("A", 1, 1),
        ("B", 1, 1),
        ("C", 1, 1),
    ]
