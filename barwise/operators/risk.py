"""Per-symbol risk and return statistics.

Each report is one window pass (returns, wealth, peak) followed by one
``groupBy("symbol")`` whose input is already partitioned by symbol, so the
report adds one shuffle at most to that of the current bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import (ANNUAL_DAYS, annualise, fixed_text, percent_text,
                                       ratio)
from barwise.operators.returns import daily_returns, statistic_rows, wealth_and_peak, with_min_rows

MIN_RETURNS = 10  # symbols with fewer returns are left out of the summary

RISK_COLUMNS = ["total_return", "annual_return", "annual_volatility", "sharpe_ratio",
                "max_drawdown"]


def risk_summary(bars: DataFrame, min_returns: int = MIN_RETURNS,
                 annual_days: int = ANNUAL_DAYS) -> DataFrame:
    """Total and annual return, volatility, Sharpe ratio and maximum drawdown.

    The base of the total return is the first close *kept*: the first bar has
    no return and is dropped with the other incomplete rows, while ``n`` counts
    the returns.  The Sharpe ratio uses the annualised geometric return and a
    zero risk-free rate; it is NULL when the volatility is 0.  The total return is
    NULL when the first close kept is 0.  The drawdown's
    running peak starts at the first wealth value, not at 1.
    """
    rows = wealth_and_peak(with_min_rows(statistic_rows(bars), min_returns))
    stats = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        (ratio(F.max_by("close", "trade_date"), F.min_by("close", "trade_date"))
         - F.lit(1.0)).alias("total_return"),
        (F.stddev_samp("r") * F.sqrt(F.lit(float(annual_days)))).alias("annual_volatility"),
        F.min(ratio(F.col("wealth"), F.col("peak")) - F.lit(1.0)).alias("max_drawdown"))
    annual = annualise(F.col("total_return"), F.col("n"), annual_days)
    return (stats.withColumn("annual_return", annual)
            .withColumn("sharpe_ratio", ratio(F.col("annual_return"), F.col("annual_volatility")))
            .select("symbol", *RISK_COLUMNS))


def risk_profile(bars: DataFrame, annual_days: int = ANNUAL_DAYS) -> DataFrame:
    """Compounded return, annualised mean return, volatility, arithmetic Sharpe, drawdown.

    No minimum history: every symbol with one return or more has a row.
    """
    rows = wealth_and_peak(statistic_rows(bars))
    stats = rows.groupBy("symbol").agg(
        (F.product(F.lit(1.0) + F.col("r")) - F.lit(1.0)).alias("cumulative_return"),
        (F.avg("r") * F.lit(float(annual_days))).alias("annual_mean_return"),
        (F.stddev_samp("r") * F.sqrt(F.lit(float(annual_days)))).alias("annual_volatility"),
        F.min(ratio(F.col("wealth"), F.col("peak")) - F.lit(1.0)).alias("max_drawdown"))
    return stats.select(
        "symbol", "cumulative_return", "annual_mean_return", "annual_volatility",
        ratio(F.col("annual_mean_return"), F.col("annual_volatility")).alias("sharpe_ratio"),
        "max_drawdown")


def formatted_risk_report(summary: DataFrame) -> DataFrame:
    """The risk summary as text: percentages and a plain Sharpe, two decimals each."""
    return summary.select(
        "symbol",
        percent_text(F.col("total_return")).alias("total_return"),
        percent_text(F.col("annual_return")).alias("annual_return"),
        percent_text(F.col("annual_volatility")).alias("annual_volatility"),
        fixed_text(F.col("sharpe_ratio")).alias("sharpe"),
        percent_text(F.col("max_drawdown")).alias("max_drawdown"))


def risk_by_exchange(summary: DataFrame, listings: DataFrame) -> DataFrame:
    """Risk and return averaged per (exchange, asset kind).

    The summary has one row per symbol, and so has the listing side, so the
    join is on the small per-symbol tables; unlisted symbols keep a null group.
    """
    listed = listings.select("symbol", "exchange", "asset_kind")
    return (summary.join(listed, "symbol", "left")
            .groupBy("exchange", "asset_kind")
            .agg(F.count(F.lit(1)).alias("symbols"),
                 F.avg("annual_return").alias("mean_annual_return"),
                 F.avg("annual_volatility").alias("mean_annual_volatility"),
                 F.avg("sharpe_ratio").alias("mean_sharpe_ratio"),
                 F.min("max_drawdown").alias("worst_drawdown")))


def index_beta(bars: DataFrame, index: str) -> DataFrame:
    """Beta and correlation of each symbol's daily returns with those of ``index``.

    Only dates on which both have a return count; symbols need two of them.  Both
    figures are null when the index's return is constant, the correlation also when
    the symbol's is.
    """
    returns = daily_returns(bars).where(F.col("r").isNotNull()).select("symbol", "trade_date", "r")
    market = returns.where(F.col("symbol") == index).select("trade_date", F.col("r").alias("m"))
    # One symbol's returns: a row per trading day, however many symbols there are.
    pairs = returns.where(F.col("symbol") != index).join(F.broadcast(market), "trade_date")

    def varies(c: str) -> Column:
        return F.min(c) < F.max(c)

    # Not F.corr: it divides by zero for a constant return, whatever condition stands around it.
    correlation = ratio(F.covar_pop("r", "m"), F.stddev_pop("r") * F.stddev_pop("m"))

    return (pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.when(varies("m"), ratio(F.covar_pop("r", "m"), F.var_pop("m"))).alias("beta"),
        F.when(varies("m") & varies("r"), correlation).alias("correlation"))
        .where(F.col("days") >= 2))
