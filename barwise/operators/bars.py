"""The current bar table and views of the raw bar feed.

The feed delivers a (symbol, trade_date) more than once: unchanged repeats and
later corrections.  The *current* version of a key is the delivered row with
the greatest ``ingested_at``; rows equal in key and ``ingested_at`` are copies.
Keeping it is one hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import by_key, whole

BAR_KEY = ["symbol", "trade_date"]
PRICE_COLS = ["open", "high", "low", "close", "volume"]
BAR_COLS = [*BAR_KEY, *PRICE_COLS]
PARTS_PER_SPLIT = 8  # partitions by symbol for each part in which the feed is read


def latest_version(df: DataFrame, key: list[str], version: str,
                   values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``version``.

    ``max_by`` keeps the winner's values as they are, nulls included, and every
    buffer is fixed width, so this plans as a code-generated hash aggregate.  Unless
    the input is partitioned by part of the key, repeats collapse before the shuffle.
    """
    aggs = [F.max_by(c, version).alias(c) for c in values]
    return (df.groupBy(*key)
            .agg(*aggs, F.max(version).alias(version))
            .select(*key, *values, version))


def current_bars(daily_bars: DataFrame) -> DataFrame:
    """Per (symbol, trade_date) the latest delivered bar, values as delivered.

    Bars are partitioned by symbol first, which the aggregation and every window
    over a symbol's bars after it can use: the feed is shuffled once.  The number of
    partitions follows the size of the feed's files.  Left to itself, Spark merges
    partitions by their compressed size, and bars take many times that in memory.
    """
    parts = PARTS_PER_SPLIT * max(1, daily_bars.rdd.getNumPartitions())
    return latest_version(daily_bars.repartition(parts, "symbol"), BAR_KEY, "ingested_at", PRICE_COLS)


def bars_as_of(daily_bars: DataFrame, as_of: str | Column) -> DataFrame:
    """The bar table as known at ``as_of``: later deliveries are ignored.

    The filter sits below the aggregation, so it reaches the Parquet scan.
    """
    cutoff = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    return current_bars(daily_bars.where(F.col("ingested_at") <= cutoff))


def bar_positions(bars: DataFrame) -> DataFrame:
    """Number each symbol's bars by date from 0, with the symbol's bar count."""
    w = by_key()
    return bars.select(
        "symbol", "trade_date",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        F.count(F.lit(1)).over(whole()).cast("int").alias("bars"),
        "close")


def price_history(bars: DataFrame, symbols: list[str], start: str, end: str) -> DataFrame:
    """Bars of the chosen symbols with start <= trade_date < end."""
    return (bars.where(F.col("symbol").isin(symbols)
                       & (F.col("trade_date") >= F.lit(start).cast("date"))
                       & (F.col("trade_date") < F.lit(end).cast("date")))
            .select(*BAR_COLS))


def list_symbols(daily_bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Symbols that have bars, with their span and listing details.

    The span is aggregated before the join, so the join sees one row per symbol.
    """
    span = (daily_bars.groupBy("symbol")
            .agg(F.count_distinct("trade_date").alias("bars"),
                 F.min("trade_date").alias("first_date"),
                 F.max("trade_date").alias("last_date")))
    listed = listings.select("symbol", F.trim("name").alias("name"), "exchange", "asset_kind")
    return (span.join(listed, "symbol", "left")
            .select("symbol", "name", "exchange", "asset_kind", "bars",
                    "first_date", "last_date"))


def bar_quality_report(daily_bars: DataFrame) -> DataFrame:
    """Per symbol, counts of the feed's delivery faults over all delivered rows.

    Two aggregation levels: distinct rows per (symbol, trade_date) first, which
    also collapses repeats before they are counted again, then per symbol.
    """
    row = F.struct(*BAR_COLS, "ingested_at")
    late = F.col("ingested_at") >= F.timestamp_add(
        "DAY", F.lit(2), F.col("trade_date").cast("timestamp"))
    bad_range = ((F.col("high") < F.col("low"))
                 | (F.col("open").isNotNull() & ((F.col("open") < F.col("low"))
                                                  | (F.col("open") > F.col("high"))))
                 | (F.col("close").isNotNull() & ((F.col("close") < F.col("low"))
                                                   | (F.col("close") > F.col("high")))))
    per_date = (daily_bars.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(row).alias("distinct_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("open").isNull()).alias("null_open"),
        F.count_if(F.col("close").isNull()).alias("null_close"),
        F.count_if(F.col("volume").isNull()).alias("null_volume"),
        F.count_if(F.coalesce(bad_range, F.lit(False))).alias("bad_range"),
        F.count_if(F.col("close") <= 0).alias("non_positive_close")))
    def total(c: str) -> Column:
        return F.sum(c).cast("bigint").alias(c)

    return (per_date.groupBy("symbol").agg(
        total("rows"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("distinct_rows") >= 2).alias("corrected_dates"),
        total("late_rows"), total("null_open"), total("null_close"), total("null_volume"),
        total("bad_range"), total("non_positive_close"),
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")))


def reconcile_bars(export: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare the bars of an export with the current bars of its symbols, date by date.

    ``status`` is equal, different, missing_in_table or missing_in_export; ``differing``
    names the columns that differ.  Export bars have a null only where their file lacks
    the column, so nulls there are not compared.
    """
    known = bars.join(export.select("symbol").distinct(), "symbol", "left_semi")
    sides = [df.select(*BAR_KEY, F.struct(*PRICE_COLS).alias(name))
             for df, name in ((export, "ours"), (known, "stored"))]
    ours, stored = F.col("ours"), F.col("stored")
    names = F.array_compact(F.array(*[
        F.when(ours[c].isNotNull() & ~ours[c].eqNullSafe(stored[c]), F.lit(c)) for c in PRICE_COLS]))
    differing = F.when(ours.isNull() | stored.isNull(), F.array().cast("array<string>")).otherwise(names)
    status = (F.when(stored.isNull(), "missing_in_table").when(ours.isNull(), "missing_in_export")
              .when(F.size(differing) > 0, "different").otherwise("equal"))
    return sides[0].join(sides[1], BAR_KEY, "full").select(
        *BAR_KEY, status.alias("status"), differing.alias("differing"))
