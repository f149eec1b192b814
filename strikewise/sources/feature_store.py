"""Incrementally maintained feature table that handles new and late-arriving quotes and prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikewise.domain import DEFAULT_RULES, TradingRules
from strikewise.operators.features import FEATURE_TABLE_COLUMNS
from strikewise.operators.market import get_daily_closes, get_daily_indicators
from strikewise.operators.quotes import clean_quotes
from strikewise.runtime import join_lookup
from strikewise.sources.example_store import ExampleStore
from strikewise.sources.slice_store import MarketChange
from strikewise.sources.storage import append_batch, exists, fingerprint, read_batches
from strikewise.sources.versions import Versions


class FeatureStore:
    """Feature table stored under `path`, with a ledger that tracks the processed inputs.

    An update parses only the raw quotes at or after the `loaded_at` watermark, appends them to the
    `quotes` table, and passes them to an `ExampleStore`. It also counts the quotes before the
    watermark. A higher count than the ledger implies indicates a backfill, in which case all quote
    IDs are compared to find the missing rows. Quotes are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: TradingRules = DEFAULT_RULES
    ):
        self._spark = spark
        self._rules = rules
        self._quotes_path = f"{path}/quotes"
        self._store = ExampleStore(spark, path, rules)
        self._ledger = Versions(spark, f"{path}/ledger")

    def read(self) -> DataFrame:
        """Read the feature table as of the last completed update."""
        return self._store.examples.read(self.updates()).select(*FEATURE_TABLE_COLUMNS)

    def updates(self) -> int:
        """Return the number of completed updates."""
        return self._ledger.latest()

    def update(self, chain: DataFrame, prices: DataFrame, macro: DataFrame) -> None:
        """Update the table from `chain`, which must contain all raw quotes received so far."""
        if exists(self._spark, f"{self._quotes_path}/batch_id={self.updates() + 1}"):
            # An interrupted update may have used different inputs, so finish it, then run another.
            self._apply(self._unapplied(chain), prices, macro, lookups=None)
        new_quotes = self._unapplied(chain)
        lookups = [
            fingerprint(get_daily_closes(prices)),
            fingerprint(get_daily_indicators(macro)),
        ]
        if lookups != self._last_facts().get("lookups") or not new_quotes.isEmpty():
            self._apply(new_quotes, prices, macro, lookups)

    def _last_facts(self) -> dict:
        return self._ledger.facts(self.updates()) or {"through": None, "quotes": 0}

    def _unapplied(self, chain: DataFrame) -> DataFrame:
        quotes = clean_quotes(chain, self._rules)
        state = self._last_facts()
        if state["through"] is None:
            return quotes
        stored = read_batches(self._spark, self._quotes_path, quotes.schema)
        applied = stored.filter(F.col("batch_id") <= self.updates())
        is_recent = F.col("loaded_at") >= F.lit(state["through"]).cast("timestamp_ntz")
        if (
            quotes.filter(~is_recent).count() + applied.filter(is_recent).count()
            == state["quotes"]
        ):
            quotes = quotes.filter(is_recent)
            applied = applied.filter(is_recent)
        return join_lookup(quotes, applied.select("quote_id"), ["quote_id"], "anti")

    def _apply(
        self,
        new_quotes: DataFrame,
        prices: DataFrame,
        macro: DataFrame,
        lookups: list[str] | None,
    ) -> None:
        batch_id = self.updates() + 1
        state = self._last_facts()
        sorted_quotes = new_quotes.sortWithinPartitions("quote_date", "expire_date")
        batch = append_batch(sorted_quotes, self._quotes_path, batch_id)
        quotes = read_batches(self._spark, self._quotes_path, batch.schema)
        prev_quotes = quotes.filter(F.col("batch_id") < batch_id)
        change = MarketChange(
            quotes.transform, prev_quotes.transform, batch, prices.transform
        )
        self._store.update(batch_id, change, macro)
        max_loaded_at = F.greatest(
            F.max("loaded_at"), F.lit(state["through"]).cast("timestamp_ntz")
        )
        watermark, count = batch.select(
            max_loaded_at.cast("string"), F.count("*")
        ).first()
        new_state = {
            "through": watermark,
            "quotes": state["quotes"] + count,
            "lookups": lookups,
        }
        self._ledger.mark_published(batch_id, **new_state)
