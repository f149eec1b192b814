"""Tests for partition sizing in the moneyness band sweep."""

from strikewise.operators import diagnostics
from tests.support import assert_same_rows, collect_rows, count_shuffles


def test_partitions_scale_with_quote_count_without_extra_shuffle(spark):
    legs_df = spark.range(300).selectExpr(
        *("string(id % 2) AS symbol", "if(id % 3 = 0, 'put', 'call') AS side"),
        *(
            "date_from_unix_date(int(id % 5)) AS quote_date",
            "double(30 + id % 2) AS dte",
        ),
        *(
            "double(85 + id % 31) AS strike",
            "100D AS underlying_last",
            "100D AS settle_price",
        ),
        *("int(id % 7 < 3) AS long_win", "int(id % 7 > 3) AS short_win"),
    )
    num_partitions = spark.sparkContext.defaultParallelism + 3
    repartitioned_df = diagnostics.repartition_for_sweep(
        legs_df, num_partitions * diagnostics.QUOTES_PER_SWEEP_TASK - 1
    )
    assert repartitioned_df.rdd.getNumPartitions() == num_partitions
    actual_df, expected_df = map(
        diagnostics.moneyness_band_sweep, (repartitioned_df, legs_df)
    )
    assert count_shuffles(actual_df) == count_shuffles(expected_df)
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
