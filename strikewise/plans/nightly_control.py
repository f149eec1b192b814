"""Safeguards for nightly updates: validate deliveries, pin an earlier version, audit the store.

While a version is pinned, deliveries are still applied and published, so vendor corrections can
be ingested. Training, backtests and advice read the pinned version until it is unpinned.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import DEFAULT_RULES, TradingRules
from strikewise.plans import inputs, nightly
from strikewise.runtime import resolve_output_folder
from strikewise.sources import version_review
from strikewise.sources.market_store import MarketStore, MarketSnapshot
from strikewise.sources.menu_store import NightlyAdviceStore
from strikewise.sources.storage import write_table_once
from strikewise.sources.tables import read_input

logger = logging.getLogger(__name__)


def screen_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
    max_restated_share: float = 0.25,
    deliveries_path: str | None = None,
    forests_path: str | None = None,
) -> DataFrame:
    """Apply new deliveries, but do not activate them if they restate too much history.

    An underlying is flagged `is_suspect` if more than `max_restated_share` of its examples were
    deleted or relabelled. In that case the active version is pinned before the new one is
    published, so readers never see the suspect version. Returns the latest version's restatement
    counts per underlying. The counts are also stored with each screened version as `restatements`.
    """
    store, scorer = inputs.load_store_and_scorer(
        spark, data_dir, out_dir, rules, forests_path
    )
    vendor_files = read_input(spark, data_dir, "vendor_files", deliveries_path)

    def check_restatements(snapshot: MarketSnapshot) -> DataFrame:
        compute_counts = partial(version_review.restatements, snapshot)
        counts = write_table_once(
            spark, compute_counts, f"{store.path(snapshot.version)}/restatements"
        )
        is_suspect = (F.col("restated_share") > max_restated_share).eqNullSafe(True)
        return counts.withColumn("is_suspect", is_suspect)

    while store.stage(vendor_files, scorer, rules):
        if not check_restatements(store.staged()).filter("is_suspect").isEmpty():
            store.hold(store.in_service())
            logger.warning(
                "Suspect deliveries: version %d stays in service", store.in_service()
            )
        store.publish()
    return check_restatements(store.published(store.latest()))


def hold_version(
    spark: SparkSession, data_dir: str, version: int, forests_path: str | None = None
) -> None:
    """Pin the data folder's nightly store to `version` until `release_hold` is called.

    Stored advice is rolled back to match, rescoring only the days that differ between versions.
    """
    MarketStore(spark, data_dir).hold(version)
    _sync_stored_advice(spark, data_dir, forests_path)


def release_hold(
    spark: SparkSession, data_dir: str, forests_path: str | None = None
) -> None:
    """Unpin the store so that all jobs and the stored advice use the latest nightly version."""
    MarketStore(spark, data_dir).hold(None)
    _sync_stored_advice(spark, data_dir, forests_path)


def audit_published(
    spark: SparkSession,
    data_dir: str,
    rules: TradingRules = DEFAULT_RULES,
    store_dir: str | None = None,
    version: int | None = None,
    symbol: str | None = None,
    forests_path: str | None = None,
) -> DataFrame:
    """Recompute a nightly version's examples and count mismatches with the stored ones.

    The audit is read-only. `store_dir` defaults to the data folder, and `version` to the active
    version. An audit is as expensive as `build_features` unless it is restricted to a single
    `symbol`.
    """
    snapshot = MarketStore(spark, store_dir or data_dir).published(version)
    scorer = inputs.load_active_scorer(spark, data_dir, forests_path)
    return version_review.audit(snapshot, scorer, rules, symbol)


def audit_after_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply new deliveries and audit the resulting version."""
    folder = resolve_output_folder(spark, out_dir)
    nightly.apply_deliveries(spark, data_dir, folder, rules)
    return audit_published(
        spark, data_dir, rules, folder, MarketStore(spark, folder).latest()
    )


def _sync_stored_advice(
    spark: SparkSession, data_dir: str, forests_path: str | None
) -> None:
    advice_store = NightlyAdviceStore(spark, data_dir)
    if advice_store.latest() > 0:
        advice_store.follow(inputs.load_active_scorer(spark, data_dir, forests_path))
