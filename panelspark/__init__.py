"""panelspark: daily market-panel analytics on Apache Spark.

Plain functions from DataFrame to DataFrame that build per-symbol features from
landed vendor quotes, impute and scale them, split them by time, fit and apply
a regression model with MLlib, and evaluate scores as long and short portfolios
with equity curves, metrics and a seeded random baseline. A small Structured
Streaming layer scores feature rows as they arrive and records buy/sell
decisions in a ledger.
"""

__version__ = "0.1.0"
