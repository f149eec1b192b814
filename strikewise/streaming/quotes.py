"""Streaming jobs over raw quotes: ingestion, latest quote per contract, and volume features."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import (
    BUCKET_VOLUMES,
    CONTRACT_KEY,
    DEFAULT_RULES,
    SLICE_KEY,
    TradingRules,
)
from strikewise.operators.legs import traded_legs
from strikewise.operators.quotes import (
    SIDE_FIELDS,
    clean_quotes,
    filter_dated,
    has_min_dte,
    cast_chain_columns,
)
from strikewise.operators.slices import mean_volumes, slice_totals, volume_measures
from strikewise.runtime import resolve_output_folder, run_concurrently, union_all
from strikewise.sources.change_table import ChangeTable, add_up
from strikewise.sources.storage import append_batch, read_batches
from strikewise.sources.tables import empty_input
from strikewise.streaming.replay import Replay, backfill


class ChainIngest:
    """Cleans incoming quotes into the `quotes` table and routes undated rows to `quarantine`.

    The `receipts` table counts rows received and rows filtered out for being close to expiry.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: TradingRules = DEFAULT_RULES
    ):
        self._spark = spark
        self._folder = folder
        self._rules = rules

    def process(self, chain: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of raw quotes to the three output tables."""
        append_tasks = (
            partial(append_batch, df, f"{self._folder}/{table}", batch_id)
            for table, df in self._route(chain).items()
        )
        run_concurrently(self._spark, append_tasks)

    def read(self, table: str) -> DataFrame:
        """Read the `quotes`, `quarantine` or `receipts` table."""
        schema = self._route(empty_input(self._spark, "option_chain"))[table].schema
        return read_batches(self._spark, f"{self._folder}/{table}", schema)

    def accounting(self) -> DataFrame:
        """Return received and output row counts for reconciliation, by symbol and load date."""
        key = ["symbol", F.to_date("loaded_at").alias("load_date")]
        quarantined = self.read("quarantine").select(
            *key, F.lit(1).alias("quarantined")
        )
        is_late = F.to_date("loaded_at") > F.col("quote_date")
        stored = self.read("quotes").select(
            *key,
            F.lit(1).alias("stored"),
            is_late.cast("int").alias("late"),
            "overall_volume",
        )
        metric_cols = (
            "received",
            "filtered",
            "quarantined",
            "stored",
            "late",
            "overall_volume",
        )
        return (
            union_all([self.read("receipts"), quarantined, stored])
            .groupBy("symbol", "load_date")
            .agg(
                *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols)
            )
        )

    def _route(self, chain: DataFrame) -> dict[str, DataFrame]:
        quotes = clean_quotes(chain, self._rules)
        received_count = F.count("*")
        retained_count = F.count_if(has_min_dte(self._rules.min_dte))
        audit_counts = chain.groupBy(
            "symbol", F.to_date("loaded_at").alias("load_date")
        ).agg(
            received_count.alias("received"),
            (received_count - retained_count).alias("filtered"),
        )
        return {
            "quotes": filter_dated(quotes),
            "quarantine": quotes.filter(F.isnull("quote_date")),
            "receipts": audit_counts,
        }


class LatestQuotes:
    """Maintains one row per contract with its latest quote and the number of `versions` seen."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = self._changes(empty_input(spark, "option_chain")).schema
        self._table = ChangeTable(
            spark, f"{folder}/latest_quotes", schema, CONTRACT_KEY, _get_latest_quotes
        )

    def process(self, chain: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. A late quote for an earlier date only increments `versions`."""
        self._table.merge(f"batch-{batch_id}", self._changes(chain))

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._table.read()

    @staticmethod
    def _changes(chain: DataFrame) -> DataFrame:
        valid_quotes = cast_chain_columns(chain).dropna(
            subset=["quote_date", *CONTRACT_KEY]
        )
        return _get_latest_quotes(
            valid_quotes.withColumn("versions", F.lit(1)), CONTRACT_KEY
        )


def _get_latest_quotes(quotes: DataFrame, key: Sequence[str]) -> DataFrame:
    quote = F.struct("quote_id", "quote_date", "dte", "underlying_last", *SIDE_FIELDS)
    latest = F.max_by(quote, F.struct("quote_date", "quote_id"))
    return (
        quotes.groupBy(*key)
        .agg(latest.alias("latest"), F.sum("versions").alias("versions"))
        .select(*key, "latest.*", "versions")
    )


class SliceVolumes:
    """Incrementally maintains each slice's volume features using running sums."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: TradingRules = DEFAULT_RULES
    ):
        self._rules = rules
        schema = self._changes(empty_input(spark, "option_chain")).schema
        self._table = ChangeTable(
            spark, f"{folder}/slice_volumes", schema, SLICE_KEY, add_up
        )

    def process(self, chain: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of raw quotes into the running sums."""
        self._table.merge(f"batch-{batch_id}", self._changes(chain))

    def read(self) -> DataFrame:
        """Return the leg count and five volume features for each slice."""
        return mean_volumes(self._table.read()).select(
            *SLICE_KEY, "legs", "avg_volume", "avg_overall_volume", *BUCKET_VOLUMES
        )

    def _changes(self, chain: DataFrame) -> DataFrame:
        legs = traded_legs(clean_quotes(chain, self._rules), self._rules)
        return slice_totals(legs, *volume_measures())


def stream_chain_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Stream the option chain into a table of clean quotes and return reconciliation counts."""
    folder = f"{resolve_output_folder(spark, out_dir)}/chain_ingest"
    job = ChainIngest(spark, folder, rules)
    backfill([Replay(spark, data_dir, "option_chain", folder)], job.process, folder)
    return job.accounting()


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the option chain into a table of the latest quote per contract."""
    folder = f"{resolve_output_folder(spark, out_dir)}/latest_quotes"
    job = LatestQuotes(spark, folder)
    backfill([Replay(spark, data_dir, "option_chain", folder)], job.process, folder)
    return job.read()


def stream_bucket_volumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Stream the option chain into a table of volume features per slice."""
    folder = f"{resolve_output_folder(spark, out_dir)}/bucket_volumes"
    job = SliceVolumes(spark, folder, rules)
    backfill([Replay(spark, data_dir, "option_chain", folder)], job.process, folder)
    return job.read()
