"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Division goes through ``try_divide`` because ANSI mode raises on a
zero divisor; a zero or missing divisor gives NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ANNUAL_DAYS = 252          # trading days a year in the risk statistics
BACKTEST_ANNUAL_DAYS = 250  # trading days a year in the backtest statistics


def by_key(key: str | list[str] = "symbol",
           order: str | Column | list[str | Column] = "trade_date") -> WindowSpec:
    """Rows of one key in time order (a ROWS frame over positions, not calendar)."""
    keys = [key] if isinstance(key, str) else key
    orders = order if isinstance(order, list) else [order]
    return Window.partitionBy(*keys).orderBy(*orders)


def running(w: WindowSpec) -> WindowSpec:
    """The frame from the first row of the key to the current row."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(key: str | list[str] = "symbol") -> WindowSpec:
    """All rows of a key, unordered (for partition-wide counts and extremes)."""
    keys = [key] if isinstance(key, str) else key
    return Window.partitionBy(*keys)


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, den)


def change(x: Column, w: WindowSpec) -> Column:
    """x[t] / x[t-1] - 1 within a window, NULL on the first row or a zero base."""
    return F.try_divide(x, F.lag(x).over(w)) - F.lit(1.0)


def carried(x: Column | str, w: WindowSpec) -> Column:
    """The last non-null value on or before the current row."""
    return F.last(x, ignorenulls=True).over(running(w))


def nonzero_span(lo: Column, hi: Column) -> Column:
    """hi - lo, or 1 when the range is empty, so a constant series scales to 0."""
    span = hi - lo
    return F.when(span == 0, F.lit(1.0)).otherwise(span)


def annualise(total: Column, periods: Column, days: int) -> Column:
    """(1 + total)^(days / periods) - 1, NULL for a negative base."""
    base = F.lit(1.0) + total
    return F.when(base >= 0, F.pow(base, F.lit(float(days)) / periods) - F.lit(1.0))


def percent_text(x: Column) -> Column:
    """A fraction as a percentage with two decimals, e.g. -0.2906 -> '-29.06%'.

    Exact halves round to the even digit, here and in ``fixed_text``.
    """
    return F.when(x.isNotNull(), F.format_string("%.2f%%", F.bround(x * F.lit(100.0), 2)))


def fixed_text(x: Column) -> Column:
    """A number with two decimals, e.g. -2.0637 -> '-2.06'."""
    return F.when(x.isNotNull(), F.format_string("%.2f", F.bround(x, 2)))


def iso_date_text(d: Column) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(d, "yyyy-MM-dd")


def normalised_action(action: Column) -> Column:
    """An action word trimmed of white space and lower-cased."""
    return F.lower(F.trim(action, F.lit(" \t\n\r\f\v")))


def seeded_unit(seed: int, *cols: Column | str) -> Column:
    """A reproducible pseudo-random number in [0, 1) from a seed and key columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / F.lit(float(1 << 52))
