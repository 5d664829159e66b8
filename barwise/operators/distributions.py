"""Distributions of daily returns and of volatility: histograms, density, quantiles.

Bin edges are lo + b * (hi - lo) / bins, the last bin closed at hi, and a
constant range widened by 0.5 on each side.  Counts are aggregated per
(symbol, bin) with a map-side partial step and then put onto the full grid of
bins, so empty bins appear with count 0.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import whole
from barwise.operators.returns import statistic_rows, with_min_rows
from barwise.session import ship_code

RETURN_BINS = 50
VOLATILITY_BINS = 20
DENSITY_POINTS = 200
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return (F.when(same, lo - F.lit(0.5)).otherwise(lo),
            F.when(same, hi + F.lit(0.5)).otherwise(hi))


def bin_of(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """The bin b in 1..bins with lo + (b-1)d <= x < lo + b d, the last bin holding hi.

    The floor estimate is corrected against the edges computed exactly as
    bin_low and bin_high are, so a value on an edge lands where the edges say.
    """
    d = (hi - lo) / F.lit(float(bins))
    b = F.floor((x - lo) / d).cast("int") + F.lit(1)
    b = F.when(x < lo + (b - 1) * d, b - 1).when(x >= lo + b * d, b + 1).otherwise(b)
    return F.least(F.greatest(b, F.lit(1)), F.lit(bins))


def bin_grid(ranges: DataFrame, key: list[str], bins: int) -> DataFrame:
    """All bins of each key with their edges."""
    d = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    g = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return g.select(*key, "bin", (F.col("lo") + (F.col("bin") - 1) * d).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * d).alias("bin_high"))


def return_histogram(bars: DataFrame, bins: int = RETURN_BINS, min_returns: int = 10) -> DataFrame:
    """Per symbol, counts of daily returns in ``bins`` equal bins over its own range.

    The returns arrive partitioned by symbol from their windows, so both the
    (symbol, bin) count and the per-symbol gathering of at most ``bins`` counts
    reuse that partitioning: the histogram adds no shuffle of its own.
    """
    rows = with_min_rows(statistic_rows(bars), min_returns)
    lo, hi = widened(F.min("r").over(whole()), F.max("r").over(whole()))
    binned = rows.select("symbol", lo.alias("lo"), hi.alias("hi"), "r")
    binned = binned.withColumn("bin", bin_of(F.col("r"), F.col("lo"), F.col("hi"), bins))
    counts = binned.groupBy("symbol", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    per_symbol = counts.groupBy("symbol").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_counts"))
    d = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = per_symbol.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.select(
        "symbol", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * d).alias("bin_low"),
        (F.col("lo") + F.col("bin") * d).alias("bin_high"),
        F.coalesce(F.try_element_at("_counts", F.col("bin")), F.lit(0)).cast("bigint")
        .alias("count"))


def volatility_histogram(summary: DataFrame, bins: int = VOLATILITY_BINS) -> DataFrame:
    """Counts of annual volatility across symbols in ``bins`` equal bins.

    The range is a global aggregate: exactly one row, joined to every symbol on
    a constant key as a broadcast, so no symbol data moves to one task.
    """
    vol = summary.select(F.col("annual_volatility").alias("v")).where(F.col("v").isNotNull())
    rng = vol.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi = widened(F.col("lo"), F.col("hi"))
    rng = rng.where(F.col("lo").isNotNull()).select(lo.alias("lo"), hi.alias("hi"),
                                                    F.lit(1).alias("_k"))
    binned = (vol.withColumn("_k", F.lit(1)).join(F.broadcast(rng), "_k")
              .withColumn("bin", bin_of(F.col("v"), F.col("lo"), F.col("hi"), bins)))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bin_grid(rng, [], bins)
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), "bin_low", "bin_high",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def _density(pdf: pd.DataFrame) -> pd.DataFrame:
    """Gaussian kernel density of one symbol's returns on a 200-point grid.

    Bandwidth s * n^(-1/5) (Scott's rule, s the sample deviation); the curve is
    multiplied by n * (hi - lo) / 50 so it overlays the 50-bin histogram counts.
    """
    r = pdf["r"].to_numpy(dtype="f8")
    n = r.size
    s = float(np.std(r, ddof=1))
    h = s * n ** (-1.0 / 5.0)
    lo, hi = float(r.min()), float(r.max())
    i = np.arange(DENSITY_POINTS)
    x = lo + i * (hi - lo) / (DENSITY_POINTS - 1)
    total = np.zeros(DENSITY_POINTS)
    for start in range(0, n, 4096):
        z = (x[:, None] - r[None, start:start + 4096]) / h
        total += np.exp(-0.5 * z * z).sum(axis=1)
    dens = total / (n * h * math.sqrt(2.0 * math.pi)) * (n * (hi - lo) / RETURN_BINS)
    return pd.DataFrame({"symbol": pdf["symbol"].iat[0], "point": i.astype("int32"),
                         "x": x, "density": dens})


def return_density(bars: DataFrame) -> DataFrame:
    """Smoothed density of each symbol's returns, scaled to its histogram.

    Symbols need two returns and a positive deviation.  Each symbol's returns
    (bounded by its trading calendar) go to one pandas call, which evaluates the
    kernel sum on the grid in vectorised chunks; the input is already
    partitioned by symbol from the return windows.
    """
    rows = statistic_rows(bars).select("symbol", "r")
    ok = rows.withColumn("_n", F.count(F.lit(1)).over(whole())) \
             .withColumn("_s", F.stddev_samp("r").over(whole()))
    ok = ok.where((F.col("_n") >= 2) & (F.col("_s") > 0)).select("symbol", "r")
    ship_code()
    return ok.groupBy("symbol").applyInPandas(
        _density, "symbol string, point int, x double, density double")


def return_quantiles_approx(bars: DataFrame, quantiles: list[float] | None = None,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each symbol's returns (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable sketch per group, so partial sketches
    are combined after the shuffle and a hot symbol never needs all its rows in
    one place.
    """
    qs = quantiles or QUANTILES
    rows = statistic_rows(bars)
    est = rows.groupBy("symbol").agg(
        F.percentile_approx("r", [float(q) for q in qs], accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                         F.col("_v").alias("value"))
    return est.select("symbol", F.inline(pairs)).select("symbol", "q", "value")
