"""Option-chain analytics on Spark: from end-of-day quotes to models, backtests and trade advice."""

__version__ = "0.1.0"
