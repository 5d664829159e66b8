"""barwise: market time-series analytics on Spark.

Daily price bars, forecast logs and trading-agent logs are long DataFrames keyed
by symbol (or model, or run) and date.  Every job here is a composition of
DataFrame operators, so Catalyst prunes columns, pushes filters into the scan and
plans the shuffles; Python runs inside tasks only for the few sequential folds
and model fits that column expressions cannot state.
"""

__version__ = "0.1.0"
