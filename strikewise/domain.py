"""Shared domain definitions: sides, strategies, buckets, features and business rules."""

from dataclasses import dataclass
from datetime import date

SIDES = ("call", "put")
POSITIONS = ("long", "short")
STRATEGIES = ("long_call", "short_call", "long_put", "short_put")

# Moneyness buckets (in, at and out of the money) and their class labels.
BUCKET_CODES = {"ITM": -1, "ATM": 0, "OTM": 1}
BUCKETS = tuple(BUCKET_CODES)
# When buckets have the same win rate, the one listed first takes priority.
TIE_BREAK_ORDER = ("ATM", "ITM", "OTM")
# Class probability columns for a single leaf and for a forest's prediction.
LEAF_PROBABILITIES = ("leaf_itm", "leaf_atm", "leaf_otm")
PROBABILITIES = ("p_itm", "p_atm", "p_otm")

# Allowed values on the advice form. The volatility view overrides a slice's `iv_flag`.
OUTLOOKS = ("Large positive", "Slight positive", "Slight negative", "Large negative")
VOLATILITY_FLAGS = {"High": 1, "Low": 0}

INDICATORS = (
    "unemployment_rate",
    "gdp",
    "m1",
    "m2",
    "fed_target_rate",
    "ccpi",
    "tb_yield_10y",
    "umich_inflation_expectation",
)
BUCKET_VOLUMES = ("itm_volume", "atm_volume", "otm_volume")
# Feature columns, in the order every model expects.
FEATURES = (
    "dte",
    "iv_flag",
    "avg_volume",
    "avg_overall_volume",
    "underlying_last",
    *INDICATORS,
    *BUCKET_VOLUMES,
)

# A slice groups traded legs by underlying, side, quote date and tenor (days to expiry).
SLICE_KEY = ("symbol", "side", "quote_date", "dte")
BUCKET_KEY = (*SLICE_KEY, "moneyness")
# An example is one model input row: a slice paired with a long or short position.
EXAMPLE_KEY = ("strategy", "symbol", "quote_date", "dte")
CONTRACT_KEY = ("symbol", "expire_date", "strike")

# Smaller differences are floating-point summation error and never affect a label or flag.
PRICE_TOLERANCE = 1e-7
IV_TOLERANCE = 1e-9


@dataclass(frozen=True)
class AtmBand:
    """At-the-money strike range, from `lower` to `upper` times the underlying's price."""

    lower: float = 0.94
    upper: float = 1.06


@dataclass(frozen=True)
class TradingRules:
    """Business rules that a trading desk can configure without changing job code."""

    min_dte: float = 30.0
    band: AtmBand = AtmBand()
    last_train_date: date = date(2021, 12, 31)
    first_request_date: date = date(2020, 1, 2)
    last_request_date: date = date(2022, 12, 30)


DEFAULT_RULES = TradingRules()
