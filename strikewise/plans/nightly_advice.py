"""Jobs that incrementally refresh the advice each night, and report revisions to earlier advice.

These jobs share the store `<out_dir>/nightly_advice`, which is synced from `<out_dir>/nightly`.
"""

from pyspark.sql import DataFrame, SparkSession

from strikewise.domain import TradingRules
from strikewise.operators import advice
from strikewise.plans import inputs
from strikewise.plans.nightly import OPEN_ENDED
from strikewise.runtime import resolve_output_folder
from strikewise.sources.menu_store import NightlyAdviceStore
from strikewise.sources.storage import write_table
from strikewise.sources.tables import read_input


def refresh_advice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    rules: TradingRules = OPEN_ENDED,
    deliveries_path: str | None = None,
    forests_path: str | None = None,
) -> None:
    """Apply new deliveries and incrementally update the stored advice.

    The first call also stores a snapshot of the advice before the deliveries. After that, only days
    whose features changed are rescored, unless the models changed. Only changed menus are written.
    """
    market_store, scorer = inputs.load_store_and_scorer(
        spark, data_dir, out_dir, rules, forests_path
    )
    advice_store = NightlyAdviceStore(spark, out_dir)
    if advice_store.latest() == 0:
        advice_store.follow(scorer)
    files = read_input(spark, data_dir, "vendor_files", deliveries_path)
    while market_store.stage(files, scorer, rules):
        market_store.publish()
    advice_store.follow(scorer)


def look_up_nightly_advice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = OPEN_ENDED,
    store_dir: str | None = None,
    version: int | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Serve requests from the output of `refresh_advice`, and write the `recommendations` table.

    No quotes, features or models are read. The store is in `store_dir` (default: `data_dir`), and
    all requests are served from a single `version` of it (default: the latest).
    """
    requests = read_input(spark, data_dir, "requests", requests_path)
    responses = NightlyAdviceStore(spark, store_dir or data_dir).answer(
        requests, rules, version
    )
    path = f"{resolve_output_folder(spark, out_dir)}/recommendations"
    return write_table(advice.as_answers(responses), path)


def recommend_from_refreshed_advice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = OPEN_ENDED,
) -> DataFrame:
    """Refresh the stored advice with new deliveries, and serve all requests from it."""
    output_root = resolve_output_folder(spark, out_dir)
    refresh_advice(spark, data_dir, output_root, rules)
    return look_up_nightly_advice(spark, data_dir, output_root, rules, output_root)


def revised_advice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = OPEN_ENDED,
    requests_path: str | None = None,
) -> DataFrame:
    """Refresh the stored advice, and list requests whose response changed in the latest version.

    The result identifies the users to notify. Each row has the new response, and the old one in the
    `previous_` columns. Only requests that match a changed day are recomputed.
    """
    output_root = resolve_output_folder(spark, out_dir)
    refresh_advice(spark, data_dir, output_root, rules)
    requests = read_input(spark, data_dir, "requests", requests_path)
    return NightlyAdviceStore(spark, output_root).revisions(requests, rules)


def trade_sheet_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = OPEN_ENDED,
) -> DataFrame:
    """Refresh the stored advice, and return the resulting change feed for `daily_trade_sheet`.

    Apply the changes to keep a copy of the sheet in sync. `change` is `insert`, `update` or
    `delete`, and deletes contain only the key. Only the latest version's change rows are read.
    """
    output_root = resolve_output_folder(spark, out_dir)
    refresh_advice(spark, data_dir, output_root, rules)
    return advice.diff_trade_sheets(
        *NightlyAdviceStore(spark, output_root).changed_menus()
    )
