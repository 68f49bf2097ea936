"""loanrisk: mortgage credit-risk analytics on Spark DataFrames.

The package turns a raw monthly loan-performance tape and macroeconomic
series into a typed loan panel, delinquency migration matrices, portfolio
reports, a probability-of-default model with expected-loss measures, and a
Structured Streaming job that scores newly originated loans.

Every function takes DataFrames (or a SparkSession plus paths) and returns
DataFrames; nothing starts a session or names a fixed path.
"""

__all__ = ["config", "session"]
