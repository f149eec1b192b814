"""Precomputed advice, partitioned so that small request batches scan little data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strikewise.domain import DEFAULT_RULES, TradingRules
from strikewise.functions.options import symbol_shard
from strikewise.operators.advice import look_up_trades
from strikewise.operators.requests import (
    SYMBOL_DAY_KEY,
    is_ok,
    add_next_quote_date,
    build_next_quote_date_lookup,
    validate_requests,
)
from strikewise.runtime import Lookup, build_isin_filter, materialize
from strikewise.sources.storage import read_table, write_table
from strikewise.sources.versions import Versions


class AdviceStore(Versions):
    """Versioned advice lookup table, partitioned by symbol shard and sorted by quote date."""

    def publish(self, advice_df: DataFrame, num_shards: int = 64) -> None:
        """Write an advice lookup table and publish it as the next version."""
        has_calls = (F.size("call_tenors") > 0).alias("has_calls")
        sharded_df = advice_df.select("*", has_calls, symbol_shard(num_shards))
        sorted_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "quote_date"
        )
        version = self.latest() + 1
        stored_df = write_table(sorted_df, self.path(version), partition_by=["shard"])
        self.mark_published(
            version, shards=num_shards, schema=stored_df.schema.jsonValue()
        )

    def answer(
        self, requests: DataFrame, rules: TradingRules = DEFAULT_RULES
    ) -> DataFrame:
        """Serve requests from the latest version, reading only the requested shards and dates."""
        version = self.latest()
        metadata = self.facts(version)
        if metadata is None:
            raise FileNotFoundError(f"No advice has been stored in {self._folder}")
        validated = materialize(validate_requests(requests, rules))
        requested_symbols = (
            validated.filter(is_ok())
            .select("symbol", symbol_shard(metadata["shards"]))
            .distinct()
        )
        stored_df = read_table(
            self._spark, self.path(version), StructType.fromJson(metadata["schema"])
        )
        advice_df = stored_df.filter(build_isin_filter(requested_symbols, "shard"))

        calendar = advice_df.filter("has_calls").join(
            requested_symbols, "symbol", "semi"
        )
        dated_requests = materialize(
            add_next_quote_date(
                validated, build_next_quote_date_lookup(calendar, rules)
            )
        )
        request_keys = dated_requests.select(*SYMBOL_DAY_KEY).distinct()
        advice_for_dates = advice_df.filter(
            build_isin_filter(request_keys, "quote_date")
        )
        matched_advice = advice_for_dates.join(
            request_keys, list(SYMBOL_DAY_KEY), "semi"
        )
        return look_up_trades(dated_requests, Lookup(matched_advice, SYMBOL_DAY_KEY))
