"""Daily returns, the rows kept for statistics, and the drawdown series.

All per-symbol work is a window partitioned by symbol and ordered by trade
date.  A symbol's daily bars are bounded by the trading calendar (about 260 a
year), so one symbol is never more than one small task's work, however many
symbols or deliveries there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import by_key, carried, change, ratio, running, whole
from barwise.operators.bars import PRICE_COLS


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return with missing closes carried forward.

    ``c`` is the last non-null close on or before the bar.  ``r = c[t]/c[t-1] - 1``
    is NULL on the first bar, before any known close, and after a zero close.  A
    bar with a null close after a known one therefore has ``r = 0``.
    """
    w = by_key()
    with_c = bars.withColumn("_c", carried("close", w))
    return with_c.withColumn("r", change(F.col("_c"), w)).drop("_c")


def statistic_rows(bars: DataFrame) -> DataFrame:
    """Returns of the bars that have every price field and a return."""
    return daily_returns(bars).dropna(how="any", subset=[*PRICE_COLS, "r"])


def with_min_rows(rows: DataFrame, min_rows: int) -> DataFrame:
    """Keep symbols with at least ``min_rows`` rows, by a partition-wide count.

    The count is a window over the partitioning the returns already have, so it
    adds no shuffle.
    """
    if min_rows <= 1:
        return rows
    return (rows.withColumn("_n", F.count(F.lit(1)).over(whole()))
            .where(F.col("_n") >= min_rows).drop("_n"))


def wealth_and_peak(rows: DataFrame) -> DataFrame:
    """Running product of 1 + r and its running maximum (start value 1 excluded)."""
    w = running(by_key())
    return (rows.withColumn("wealth", F.product(F.lit(1.0) + F.col("r")).over(w))
            .withColumn("peak", F.max("wealth").over(w)))


def drawdown_series(bars: DataFrame) -> DataFrame:
    """Wealth index, running peak and drawdown (wealth - peak) / peak per row kept.

    The drawdown is NULL while the peak is 0, after a first return of -100%.
    """
    rows = wealth_and_peak(statistic_rows(bars))
    return rows.select(
        "symbol", "trade_date", "r", "wealth", "peak",
        ratio(F.col("wealth") - F.col("peak"), F.col("peak")).alias("drawdown"))
