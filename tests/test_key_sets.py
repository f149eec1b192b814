"""Tests for filtering rows by key set."""

from datetime import date, timedelta

from strikewise.runtime import BROADCAST_BYTES
from strikewise.sources.key_sets import KeySet
from tests.support import create_df, session_settings, count_shuffles

DAY_KEY_SCHEMA = "symbol string, quote_date date"


def test_date_keys_over_broadcast_limit_filter_exactly_without_shuffle(spark):
    days = [None, *(date(1969, 6, 1) + timedelta(offset) for offset in range(400))]
    all_keys = [(symbol, day) for symbol in "ABC" for day in days]
    selected_keys = all_keys[: 2 * len(days) : 3]
    conf = {BROADCAST_BYTES: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, conf):
        df = create_df(spark, all_keys, DAY_KEY_SCHEMA)
        keys = KeySet(create_df(spark, selected_keys, DAY_KEY_SCHEMA), df.columns)
        assert count_shuffles(keys.pick(df)) == count_shuffles(keys.omit(df)) == 0
        assert set(keys.pick(df).collect()) == set(selected_keys)
        assert set(keys.omit(df).collect()) == set(all_keys) - set(selected_keys)
        assert set(keys.pick(df, ["symbol"]).collect()) == set(
            all_keys[: 2 * len(days)]
        )
