"""Jobs that score and backtest the stored forests, and log and report run metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import DEFAULT_RULES, EXAMPLE_KEY, PROBABILITIES, TradingRules
from strikewise.functions.options import is_test
from strikewise.learning.node_tables import check_forest_integrity
from strikewise.operators import backtest, scorecard
from strikewise.operators.history import time_split
from strikewise.operators.slices import explode_by_strategy
from strikewise.plans import inputs
from strikewise.runtime import materialize, resolve_output_folder
from strikewise.sources.run_log import next_run_id, read_run_log, write_metrics
from strikewise.sources.storage import exists, write_table
from strikewise.sources.tables import read_input

BACKTEST_COLUMNS = (
    "strategy",
    *scorecard.METRIC_COLUMNS,
    "test_slices",
    "chosen_slices",
)


def random_profit_rate(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the baseline profit rate of a randomly selected option in the test period."""
    slices = time_split(inputs.load_slices_with_outcomes(spark, data_dir, rules), rules)
    test_slices = explode_by_strategy(slices.filter(is_test()))
    rates = test_slices.groupBy("strategy").agg(*backtest.random_profit_rate())
    return backtest.fill_missing_strategies(rates)


def stored_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each strategy's stored trees and nodes, and the trees whose traversal can fail."""
    return check_forest_integrity(inputs.load_active_forests(spark, data_dir))


def score_stored_models(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Predict each example's best bucket with the stored forests, and log any corrupt forests."""
    scored = _score_examples(spark, data_dir, rules).filter(F.col("votes") > 0)
    return scored.select(
        *EXAMPLE_KEY, "split", "label", "votes", *PROBABILITIES, "prediction"
    )


def chosen_buckets(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Look up the realised win rate of each predicted bucket in the test period."""
    return backtest.get_predicted_buckets(
        _score_examples(spark, data_dir, rules, test_only=True)
    )


def backtest_stored_models(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each stored forest's accuracy, and its profit rate versus the random baseline."""
    results = backtest.backtest(_score_examples(spark, data_dir, rules))
    return backtest.fill_missing_strategies(results).select(*BACKTEST_COLUMNS)


def backtest_settled_only(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Backtest only fully settled slices, so that missing prices do not count as losses."""
    results = backtest.backtest_settled_only(_score_examples(spark, data_dir, rules))
    return backtest.fill_missing_strategies(results).select(
        *BACKTEST_COLUMNS, "unsettled_slices"
    )


def backtest_breakdown(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each stored forest with the random baseline by underlying, month and tenor."""
    return backtest.backtest_breakdown(
        _score_examples(spark, data_dir, rules, test_only=True)
    ).select(
        *("strategy", "dimension", "segment"),
        *("test_slices", F.col("test_rows").alias("scored_slices"), "chosen_slices"),
        *("test_accuracy", "p_random", "p_model"),
    )


def backtest_by_confidence(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Backtest each stored forest by confidence, to show whether to skip uncertain predictions."""
    results = backtest.backtest_by_confidence(
        _score_examples(spark, data_dir, rules, test_only=True)
    )
    return results.select(
        *("strategy", "confidence", "test_slices", "chosen_slices"),
        *("test_accuracy", "p_random", "p_model"),
    )


def fixed_bucket_baselines(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each stored forest with naive baselines that always trade the same bucket."""
    return backtest.compute_fixed_bucket_baselines(
        _score_examples(spark, data_dir, rules, test_only=True)
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each stored forest's confusion matrix, since accuracy hides errors on rare labels."""
    return backtest.confusion_matrix(_score_examples(spark, data_dir, rules))


def roll_positions(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Simulate each stored forest's trades over history, with one open position per underlying."""
    return backtest.roll_positions(_score_examples(spark, data_dir, rules))


def log_run_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
    attempts: int = 2,
) -> DataFrame:
    """Append the stored forests' backtest metrics to the run log as a new run, and return its rows.

    The log is initialised from `run_metrics`. The write runs `attempts` times; each retry is
    idempotent and appends only missing rows. `log_rows` is the row count of the whole log.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/run_log"
    previous_runs = read_input(spark, data_dir, "run_metrics")
    if not exists(spark, f"{path}/_SUCCESS"):
        write_table(previous_runs, path)
    run_id = next_run_id(previous_runs)
    metrics = materialize(
        scorecard.unpivot_metrics(backtest_stored_models(spark, data_dir, rules))
    )
    for _ in range(attempts):
        write_metrics(metrics, path, run_id)
    run_log = read_run_log(spark, path)
    log_row_count = F.lit(run_log.count()).cast("long").alias("log_rows")
    new_run = run_log.filter(F.col("run_id") == run_id)
    return new_run.select("run_id", "metric", "metric_value", log_row_count)


def run_scorecard(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Return the metrics, lift over random and accuracy gap for each logged run and strategy."""
    run_log = read_input(spark, data_dir, "run_metrics", log_path)
    return scorecard.build_scorecard(scorecard.get_latest_metrics(run_log))


def scorecard_text(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Format each logged run's scorecard as percentage strings for display."""
    return scorecard.format_scorecard(run_scorecard(spark, data_dir, log_path))


def _score_examples(
    spark: SparkSession, data_dir: str, rules: TradingRules, test_only: bool = False
) -> DataFrame:
    examples, predict = inputs.build_while_loading_forests(
        inputs.examples, spark, data_dir, rules
    )
    return predict(examples.filter(is_test()) if test_only else examples)
