"""Checks for a nightly version: a restatement report and reconciliation against a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikewise.domain import TradingRules
from strikewise.operators.features import build_examples
from strikewise.sources.example_store import differs_beyond_tolerance, unscored
from strikewise.sources.key_sets import KeySet
from strikewise.sources.market_store import MarketSnapshot, Scorer

IN_BOTH_VERSIONS = "before IS NOT NULL AND after IS NOT NULL"
CHANGE_CONDITIONS = {
    "inserted": "before IS NULL",
    "deleted": "after IS NULL",
    "relabelled": "before.label != after.label",
    "repredicted": f"{IN_BOTH_VERSIONS} AND before.prediction IS DISTINCT FROM after.prediction",
}


def restatements(market: MarketSnapshot) -> DataFrame:
    """Count the examples matching each of the `CHANGE_CONDITIONS`, per affected underlying.

    `restated_share` is the fraction of `previous_examples` that were deleted or relabelled, or null
    for a new underlying. It excludes prediction changes, which are expected with new models.
    Only the version's change rows and the affected underlyings' previous examples are read. The
    first version has no restatements and returns no rows.
    """
    table = market.example_table()
    changes = table.changes(market.version).filter(F.lit(market.version > 1))
    count_exprs = (
        F.count_if(F.expr(cond)).alias(name) for name, cond in CHANGE_CONDITIONS.items()
    )
    change_counts = changes.groupBy("symbol").agg(*count_exprs)
    affected = KeySet(
        change_counts.filter(F.greatest(*CHANGE_CONDITIONS) > 0), ["symbol"]
    )
    previous_counts = (
        table.read_some(market.version - 1, affected.pick).groupBy("symbol").count()
    )
    return affected.table.join(previous_counts, "symbol", "left").select(
        "symbol",
        F.coalesce("count", F.lit(0)).alias("previous_examples"),
        *CHANGE_CONDITIONS,
        F.try_divide(F.col("deleted") + F.col("relabelled"), "count").alias(
            "restated_share"
        ),
    )


def audit(
    market: MarketSnapshot,
    scorer: Scorer,
    rules: TradingRules,
    symbol: str | None = None,
) -> DataFrame:
    """Reconcile a version's examples with a full rebuild, per underlying or for one `symbol`.

    The rebuild uses the version's merged inputs and shares no indexes, totals or carried-forward
    values with the incremental updates. `examples` counts the rebuilt rows, `missing` those absent
    from the store, `differing` those that mismatch, and `surplus` rows found only in the store.
    `first_faulty_day` is the earliest date with a discrepancy.
    Predictions are compared only if the version was scored by the same models.
    """

    def filter_symbol(df: DataFrame) -> DataFrame:
        return df if symbol is None else df.filter(F.col("symbol") == symbol)

    if not market.follows(rules):
        raise ValueError(
            f"The version was made under other rules: {market.facts['rules']}"
        )
    quotes = filter_symbol(market.quotes(rules))
    prices = filter_symbol(market.table("underlying_prices"))
    rebuilt = build_examples(quotes, prices, market.table("macro_daily"), rules)
    table = market.example_table()
    if market.facts["models"] == scorer.fingerprint:
        paired = table.paired_with(
            market.version, scorer.predict(rebuilt), filter_symbol
        )
    else:
        paired = table.paired(
            unscored(filter_symbol(market.examples())), unscored(rebuilt)
        )
    flagged = paired.withColumn("is_faulty", differs_beyond_tolerance())
    return flagged.groupBy("symbol").agg(
        F.count("after").alias("examples"),
        F.count_if(F.isnull("before")).alias("missing"),
        F.count_if(F.expr(f"is_faulty AND {IN_BOTH_VERSIONS}")).alias("differing"),
        F.count_if(F.isnull("after")).alias("surplus"),
        F.min(F.when(F.col("is_faulty"), F.col("quote_date"))).alias(
            "first_faulty_day"
        ),
    )
