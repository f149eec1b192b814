"""Tests for joining quotes to a large settlement price history."""

from strikewise.operators.market import join_settlement_prices
from strikewise.runtime import BROADCAST_BYTES
from tests.support import session_settings, count_shuffles


def test_settlement_join_avoids_shuffle_when_quotes_have_few_expiries(spark):
    expiry_expr = "date_from_unix_date(int({})) AS expire_date".format
    prices_df = spark.range(500).selectExpr(
        "'A' AS symbol",
        expiry_expr("id"),
        "double(id) AS settle_price",
        "true AS from_chain",
    )
    quotes_df = spark.range(6).selectExpr(
        "id", "'A' AS symbol", expiry_expr("id % 3 * 300")
    )
    conf = {BROADCAST_BYTES: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, conf):
        settled_df = join_settlement_prices(quotes_df, prices_df).select(
            "id", "settle_price"
        )
        assert count_shuffles(settled_df) == 0
        assert sorted(settled_df.collect()) == list(enumerate([0.0, 300.0, None] * 2))
