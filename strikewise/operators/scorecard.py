"""The 16 metrics logged for each run and the scorecard derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.domain import STRATEGIES
from strikewise.functions.options import map_values
from strikewise.functions.parsing import finite_or_null
from strikewise.functions.text import percent_text

# Maps each backtest metric column to its name prefix in the run log.
METRIC_PREFIXES = {
    "train_accuracy": "train_accuracy",
    "test_accuracy": "test_accuracy",
    "p_random": "random",
    "p_model": "probability_of_profit",
}
METRIC_COLUMNS = tuple(METRIC_PREFIXES)
TEXT_WIDTH = 4


def metric_name(metric_column: str, strategy: str) -> str:
    """Return the run log name of a strategy's metric, such as `random_shortput`."""
    return f"{METRIC_PREFIXES[metric_column]}_{strategy.replace('_', '')}"


def metric_strategy(metric: Column) -> Column:
    """Map a logged metric name to its strategy, or null if the name is unknown."""
    return map_values(
        metric,
        {
            metric_name(column, strategy): strategy
            for strategy in STRATEGIES
            for column in METRIC_COLUMNS
        },
    )


def unpivot_metrics(results: DataFrame) -> DataFrame:
    """Unpivot per-strategy backtest results to `metric` and `metric_value` rows, keeping nulls."""
    metrics = results.unpivot(
        "strategy", list(METRIC_COLUMNS), "figure", "metric_value"
    )
    prefix = map_values(F.col("figure"), METRIC_PREFIXES)
    name = F.concat_ws("_", prefix, F.replace("strategy", F.lit("_")))
    return metrics.select(name.alias("metric"), "metric_value")


def get_latest_metrics(run_log: DataFrame) -> DataFrame:
    """Return each run's latest metrics, with one row for each of the four strategies.

    Metrics that were never logged are null. Ties on `logged_at` go to the greater value.
    """
    entries = run_log.withColumn(
        "entry",
        F.struct("logged_at", finite_or_null(F.col("metric_value")).alias("value")),
    )

    def build_metrics_sql(strategy: str) -> str:
        latest_exprs = (
            f"(max(entry) FILTER (WHERE metric = '{metric_name(name, strategy)}')).value AS {name}"
            for name in METRIC_COLUMNS
        )
        return f"struct('{strategy}' AS strategy, {', '.join(latest_exprs)})"

    strategy_metrics = F.array(
        *(F.expr(build_metrics_sql(strategy)) for strategy in STRATEGIES)
    )
    run_metrics = entries.groupBy("run_id").agg(strategy_metrics.alias("strategies"))
    return run_metrics.select("run_id", F.inline("strategies"))


def build_scorecard(metrics: DataFrame) -> DataFrame:
    """Add the model's `lift_pct` over the random baseline and its train-to-test `gap_pct`."""
    return metrics.withColumns(
        {
            "lift_pct": F.try_divide("p_model", "p_random") * 100 - 100,
            "gap_pct": F.try_divide("test_accuracy", "train_accuracy") * 100 - 100,
        }
    )


def format_scorecard(scorecard: DataFrame) -> DataFrame:
    """Replace the six scorecard metrics with percentage strings for display."""
    width = F.lit(TEXT_WIDTH)
    # The gap is one character wider for every strategy except the long call.
    gap_width = F.when(F.col("strategy") == "long_call", width).otherwise(width + 1)
    formatted_columns = {
        "random_text": percent_text(F.col("p_random") * 100, width),
        "model_text": percent_text(F.col("p_model") * 100, width),
        "lift_text": percent_text(F.col("lift_pct"), width),
        "train_text": percent_text(F.col("train_accuracy") * 100, width),
        "test_text": percent_text(F.col("test_accuracy") * 100, width),
        "gap_text": percent_text(F.col("gap_pct"), gap_width),
    }
    return scorecard.withColumns(formatted_columns).drop(
        *METRIC_COLUMNS, "lift_pct", "gap_pct"
    )
