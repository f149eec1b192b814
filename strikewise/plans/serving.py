"""Jobs that recommend trades for batches of requests, including the intermediate steps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import (
    DEFAULT_RULES,
    FEATURES,
    SLICE_KEY,
    STRATEGIES,
    TradingRules,
)
from strikewise.functions.options import format_month
from strikewise.learning.forests import fit_on_train
from strikewise.learning.groves import saved_predictor
from strikewise.learning.settings import STANDARD_FOREST
from strikewise.operators import advice, requests
from strikewise.operators.features import assemble_features
from strikewise.operators.slices import slice_totals
from strikewise.plans import inputs
from strikewise.runtime import (
    join_lookup,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from strikewise.sources.advice_store import AdviceStore
from strikewise.sources.feature_files import read_feature_files, write_feature_files
from strikewise.sources.key_sets import get_symbol_keys
from strikewise.sources.model_store import save_models
from strikewise.sources.storage import write_table
from strikewise.sources.tables import read_input

SERVING_COLUMNS = tuple(dict.fromkeys(SLICE_KEY + FEATURES))


def validate_requests(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Validate each request against the advice form's rules and report the first invalid field."""
    validated = requests.validate_requests(
        read_input(spark, data_dir, "requests"), rules
    )
    return validated.select("request_id", "status", "reason")


def quote_calendar(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """List the dates with advice available for each underlying, with their call and put slices."""
    return requests.build_quote_calendar(
        slice_totals(inputs.legs(spark, data_dir, rules))
    )


def next_quote_date(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Roll each request forward to the first date on which its underlying has traded calls."""
    dated_requests = _load_dated_requests(
        spark, data_dir, quote_calendar(spark, data_dir, rules), rules
    )
    wait_days = F.datediff("quote_date", "request_date").alias("wait_days")
    return dated_requests.select("request_id", "status", "quote_date", wait_days)


def nearest_dte(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Match each request to the call and the put slice whose tenor is closest to its horizon."""
    slices = materialize(
        slice_totals(inputs.legs(spark, data_dir, rules)).select(*SLICE_KEY)
    )
    return _match_requests_to_slices(spark, data_dir, slices, rules).select(
        "request_id", "side", "symbol", "quote_date", "dte", "distance"
    )


def request_vectors(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Build feature vectors for each request's slices, applying the user's volatility view."""
    requests_df = read_input(spark, data_dir, "requests")
    slices = _build_serving_slices(
        inputs.MarketData(spark, data_dir, rules), requests_df
    )
    matched = join_lookup(
        _match_requests_to_slices(spark, data_dir, slices, rules),
        slices,
        SLICE_KEY,
        "inner",
    )
    with_iv_override = advice.override_iv(
        matched.withColumn("stored_iv_flag", F.col("iv_flag"))
    )
    return assemble_features(with_iv_override).select(
        "request_id", "side", "stored_iv_flag", "features"
    )


def recommend_from_stored_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
    requests_path: str | None = None,
    forests_path: str | None = None,
) -> DataFrame:
    """Recommend one of five trades for each request and write the `recommendations` table.

    Requests and forests are read from the data folder unless other paths are given. A request that
    cannot be served gets a `status` with the reason and never fails the job.
    """
    market = inputs.MarketData(spark, data_dir, rules)
    recommendations = _build_recommendations(
        spark, data_dir, market, rules, requests_path, forests_path
    )
    path = f"{resolve_output_folder(spark, out_dir)}/recommendations"
    return write_table(advice.as_answers(recommendations), path)


def store_advice(
    spark: SparkSession,
    data_dir: str,
    advice_path: str,
    rules: TradingRules = DEFAULT_RULES,
    forests_path: str | None = None,
) -> None:
    """Precompute and store the advice for every underlying, day, slice and volatility view."""
    build_slices = inputs.slices_with_features
    slices, predict = inputs.build_while_loading_forests(
        build_slices, spark, data_dir, rules, forests_path
    )
    AdviceStore(spark, advice_path).publish(advice.build_advice_lookup(slices, predict))


def look_up_advice(
    spark: SparkSession,
    data_dir: str,
    advice_path: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
    requests_path: str | None = None,
) -> DataFrame:
    """Serve requests from precomputed advice and write the `recommendations` table.

    No quotes, features or models are read, and a small batch scans only a fraction of the advice.
    """
    requests_df = read_input(spark, data_dir, "requests", requests_path)
    recommendations = advice.as_answers(
        AdviceStore(spark, advice_path).answer(requests_df, rules)
    )
    return write_table(
        recommendations, f"{resolve_output_folder(spark, out_dir)}/recommendations"
    )


def recommend_from_stored_advice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Precompute the `advice` lookup table, then serve all requests from it."""
    folder = resolve_output_folder(spark, out_dir)
    store_advice(spark, data_dir, f"{folder}/advice", rules)
    return look_up_advice(spark, data_dir, f"{folder}/advice", folder, rules)


def recommend_from_run(
    spark: SparkSession,
    data_dir: str,
    run_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
    requests_path: str | None = None,
) -> DataFrame:
    """Serve requests from the feature files and models that a training run saved in `run_dir`.

    No models are trained and no quotes are read. The output also includes the matched tenors and
    the prediction of each of the four models.
    """
    features = read_feature_files(spark, f"{run_dir}/feature_files").select(
        *SERVING_COLUMNS
    )
    slices, predict = run_concurrently(
        spark,
        [
            partial(materialize, features),
            partial(saved_predictor, spark, f"{run_dir}/models"),
        ],
    )
    requests_df = read_input(spark, data_dir, "requests", requests_path)
    recommendations = advice.recommend(requests_df, slices, predict, rules)
    output_df = recommendations.select(
        *("request_id", "quote_date", "call_dte", "put_dte"),
        *(f"{strategy}_code" for strategy in STRATEGIES),
        *("status", *advice.TRADE_COLUMNS, "message"),
    )
    return write_table(
        output_df, f"{resolve_output_folder(spark, out_dir)}/recommendations"
    )


def recommend_trades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Train the four models, save them with the features, then serve requests from those files."""
    folder = resolve_output_folder(spark, out_dir)
    examples = inputs.stored_examples(spark, data_dir, rules)
    run_concurrently(
        spark,
        [
            lambda: save_models(
                spark, fit_on_train(examples, STANDARD_FOREST), f"{folder}/models"
            ),
            lambda: write_feature_files(examples, f"{folder}/feature_files"),
        ],
    )
    return recommend_from_run(
        spark, data_dir, run_dir=folder, out_dir=folder, rules=rules
    )


def recommended_contracts(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the five most traded contracts in each request's recommended buy and sell buckets."""
    market = inputs.MarketData(spark, data_dir, rules)
    recommendations = _build_recommendations(spark, data_dir, market, rules)
    return advice.recommended_contracts(recommendations, market.legs())


def recommendation_outcomes(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Measure how often the advice would have profited, by trade, volatility view and period."""
    market = inputs.MarketData(spark, data_dir, rules)
    recommend = partial(_build_recommendations, spark, data_dir, market, rules)
    recommendations, legs = run_concurrently(
        spark, [recommend, market.legs_with_outcomes]
    )
    return advice.recommendation_outcomes(recommendations, legs, rules)


def daily_trade_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the advice for every day, tenor, outlook and volatility view to `trade_sheet`.

    The table is partitioned by month and sorted by symbol and date, so lookups skip most data.
    """
    slices, predict = inputs.build_while_loading_forests(
        inputs.slices_with_features, spark, data_dir, rules
    )
    trade_sheet = (
        advice.build_trade_sheet(advice.build_advice_lookup(slices, predict))
        .withColumn("month", format_month(F.col("quote_date")))
        .hint("rebalance", "month")
        .sortWithinPartitions("month", "symbol", "quote_date")
    )
    path = f"{resolve_output_folder(spark, out_dir)}/trade_sheet"
    return write_table(trade_sheet, path, partition_by=["month"]).drop("month")


def iv_view_sensitivity(
    spark: SparkSession, data_dir: str, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Report how often, and in which direction, the user's volatility view changes a prediction."""
    slices, predict = inputs.build_while_loading_forests(
        inputs.slices_with_features, spark, data_dir, rules
    )
    return advice.iv_view_sensitivity(slices, predict)


def _build_serving_slices(market: inputs.MarketData, asked: DataFrame) -> DataFrame:
    """Build slice features for the requested underlyings and materialize them for reuse."""
    return materialize(market.slices(get_symbol_keys(asked)).select(*SERVING_COLUMNS))


def _load_dated_requests(
    spark: SparkSession, data_dir: str, calendar: DataFrame, rules: TradingRules
) -> DataFrame:
    validated = requests.validate_requests(
        read_input(spark, data_dir, "requests"), rules
    )
    return requests.add_next_quote_date(
        validated, requests.build_next_quote_date_lookup(calendar, rules)
    )


def _match_requests_to_slices(
    spark: SparkSession, data_dir: str, slices: DataFrame, rules: TradingRules
) -> DataFrame:
    dated_requests = _load_dated_requests(
        spark, data_dir, requests.build_quote_calendar(slices), rules
    )
    return requests.match_nearest_dte(dated_requests, slices)


def _build_recommendations(
    spark: SparkSession,
    data_dir: str,
    market: inputs.MarketData,
    rules: TradingRules,
    requests_path: str | None = None,
    forests_path: str | None = None,
) -> DataFrame:
    requests_df = read_input(spark, data_dir, "requests", requests_path)
    load_forests = partial(inputs.stored_forests, spark, data_dir, forests_path)
    slices, predict = run_concurrently(
        spark, [partial(_build_serving_slices, market, requests_df), load_forests]
    )
    return advice.recommend(requests_df, slices, predict, rules)
