"""Small invented inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barwise.sources.tables import SCHEMAS

START = dt.date(2021, 3, 1)


def trading_days(n: int, start: dt.date = START) -> list[dt.date]:
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def bars_frame(spark: SparkSession, series: dict[str, list[float | None]],
               volume: int = 1000) -> DataFrame:
    """Daily bars of invented symbols: open = high = low = close, one delivery each."""
    rows = []
    for symbol, closes in series.items():
        for day, c in zip(trading_days(len(closes)), closes):
            ts = dt.datetime.combine(day, dt.time(18))
            close = None if c is None else float(c)
            price = 1.0 if c is None else float(c)
            rows.append((symbol, day, price, price, price, close, volume, ts))
    return spark.createDataFrame(rows, SCHEMAS["daily_bars"])
