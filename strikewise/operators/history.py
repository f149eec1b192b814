"""Time series transforms over a history: the slices of one underlying and side, by day and tenor.

To avoid loading a whole history into one task, slices are aggregated to one row per day. Windows
run over these daily rows, whose count is bounded by the date range, and the results are joined
back to the slices. Each step reads the slices twice, so they should be stored or materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strikewise.domain import DEFAULT_RULES, INDICATORS, TradingRules
from strikewise.functions.options import flag_above, is_train, split_name
from strikewise.operators.market import attach_macro, get_daily_indicators
from strikewise.operators.ordered import preceding_rows_window, add_running_totals
from strikewise.runtime import join_lookup

HISTORY_KEY = ("symbol", "side")
DAY_KEY = (*HISTORY_KEY, "quote_date")


def time_split(rows: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Add a `split` column (`train` or `test`) based only on the quote date."""
    return rows.withColumn(
        "split", split_name(F.col("quote_date"), rules.last_train_date)
    )


def binarize_iv_share(slices: DataFrame) -> DataFrame:
    """Add `iv_flag`: 1 where `iv_share` exceeds `threshold`, the history's training-set mean."""
    share = F.col("iv_share")
    thresholds = (
        slices.filter(is_train())
        .groupBy(*HISTORY_KEY)
        .agg(F.avg(share).alias("threshold"))
    )
    with_threshold = join_lookup(slices, thresholds, HISTORY_KEY)
    return with_threshold.withColumn("iv_flag", flag_above(share, F.col("threshold")))


def add_slice_row_ids(slices: DataFrame) -> DataFrame:
    """Add `row_id`, a zero-based row number within each history."""
    numbered = add_running_totals(
        slices, HISTORY_KEY, ["quote_date"], ["dte"], {"slices": F.lit(1)}
    )
    return numbered.withColumnRenamed("slices_before", "row_id").drop("slices_total")


def fill_context(slices: DataFrame, macro: DataFrame) -> DataFrame:
    """Join the macro indicators, then forward-fill them and `underlying_last`.

    Fill values come only from earlier slices, so indicators on days without a slice are ignored
    and leading nulls remain. `filled_values` counts the values filled in each row.
    """
    preceding_days = preceding_rows_window(HISTORY_KEY, ["quote_date"])
    daily_context = (
        get_last_daily_prices(slices)
        .transform(attach_macro, macro)
        .select(
            *DAY_KEY,
            *(forward_fill(name, preceding_days).alias(name) for name in INDICATORS),
            _count_non_null(INDICATORS).alias("published"),
            F.last("final_price", ignorenulls=True)
            .over(preceding_days)
            .alias("earlier_price"),
        )
    )
    non_null_before_fill = F.col("published") + _count_non_null(["own_price"])
    return (
        fill_from_daily_context(
            slices.withColumn("own_price", F.col("underlying_last")), daily_context
        )
        .withColumn(
            "filled_values",
            _count_non_null(["underlying_last", *INDICATORS]) - non_null_before_fill,
        )
        .drop("own_price", "published")
    )


def get_last_daily_prices(slices: DataFrame) -> DataFrame:
    """Return `final_price`, the last non-null underlying price by `dte`, per history and day."""
    price = F.col("underlying_last")
    last_price = F.max_by(price, F.when(price.isNotNull(), F.col("dte")))
    return slices.groupBy(*DAY_KEY).agg(last_price.alias("final_price"))


def fill_from_daily_context(slices: DataFrame, daily_context: DataFrame) -> DataFrame:
    """Join the daily context and forward-fill `underlying_last` within each day.

    Leading nulls in a day fall back to `earlier_price`.
    """
    same_day_price = forward_fill(
        "underlying_last", preceding_rows_window(DAY_KEY, ["dte"])
    )
    return (
        slices.join(daily_context, list(DAY_KEY), "left")
        .withColumn("underlying_last", F.coalesce(same_day_price, "earlier_price"))
        .drop("earlier_price")
    )


def forward_fill_daily_indicators(macro: DataFrame) -> DataFrame:
    """Forward-fill the indicators over every calendar day from the first to the last `macro_date`.

    There is no staleness limit, and an indicator is null before its first observation.
    `carried_values` counts the filled values in a row; `stalest_days` is the age of the oldest.
    """
    macro_date = F.col("macro_date")
    value = F.col("value")
    indicator_window = Window.partitionBy("indicator").orderBy(macro_date)
    last_observation = F.last(
        F.when(value.isNotNull(), F.struct(macro_date, value)), ignorenulls=True
    )
    validity_intervals = (
        get_daily_indicators(macro)
        .unpivot("macro_date", list(INDICATORS), "indicator", "value")
        .withColumn("latest", last_observation.over(indicator_window))
        .withColumn(
            "until",
            F.coalesce(
                F.date_sub(F.lead(macro_date).over(indicator_window), 1), macro_date
            ),
        )
    )
    age_days = F.datediff(macro_date, "latest.macro_date")
    pivot_exprs = (
        F.when(F.col("indicator") == name, F.col("latest.value")) for name in INDICATORS
    )
    return (
        validity_intervals.withColumn(
            "macro_date", F.explode(F.sequence(macro_date, "until"))
        )
        .groupBy("macro_date")
        .agg(
            *(F.max(expr).alias(name) for expr, name in zip(pivot_exprs, INDICATORS)),
            F.count_if(age_days > 0).cast("int").alias("carried_values"),
            F.coalesce(F.max(age_days), F.lit(0)).alias("stalest_days"),
        )
    )


def forward_fill(column: str, preceding_window: WindowSpec) -> Column:
    """Fill nulls in `column` with its last non-null value in `preceding_window`."""
    return F.coalesce(column, F.last(column, ignorenulls=True).over(preceding_window))


def _count_non_null(columns: Sequence[str]) -> Column:
    return F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in columns))
