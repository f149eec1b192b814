"""Tests for deduplicating quotes to the latest record per key."""

from datetime import date

from pyspark.sql import functions as F

from strikewise.operators.deliveries import to_initial_load_rows, most_recent
from tests.support import create_df, session_settings

KEY_COLUMNS = ["quote_date", "symbol", "strike"]


def test_deduplicated_quotes_for_same_day_share_a_partition(spark):
    quotes = [(i, date(2021, 1, 5), "A", i % 50) for i in range(100)]
    df = create_df(
        spark, quotes, "id bigint, quote_date date, symbol string, strike double"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        latest_df = most_recent(to_initial_load_rows(df, df.columns, "id"), KEY_COLUMNS)
        partition_by_id = dict(latest_df.select("id", F.spark_partition_id()).collect())
    assert (
        set(partition_by_id) == set(range(50, 100))
        and len(set(partition_by_id.values())) == 1
    )
