"""Per-model input series: each model's symbol's scaled closes, in position order.

Models are trained one per group, so the plain series (not the L-times larger
window table) is what travels to the worker; windows are cut there.  The model
table holds one row per trained model, and the join attaches each model to its
symbol's series, so a symbol used by several models feeds each of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.samples import minmax_scale

PARTS_PER_SLOT = 8  # so that tasks of unequal length still end together

SERIES_COLS = ["model_id", "symbol", "idx", "trade_date", "close", "scaled", "lo", "hi"]


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` for long work on few bytes.

    The number of partitions is given, as Spark would merge partitions this small and leave
    most of the cluster without work.
    """
    return df.repartition(PARTS_PER_SLOT * df.sparkSession.sparkContext.defaultParallelism, *keys)


def model_series(bars: DataFrame, model_runs: DataFrame, kinds: list[str] | None,
                 extra: list[str] | None = None) -> DataFrame:
    """Scaled close series of every model of the given kinds (None: all), partitioned by model_id."""
    models = (model_runs if kinds is None else model_runs.where(F.col("kind").isin(kinds))).select(
        "model_id", "symbol", "lookback", *(extra or []))
    # Only the symbols that have models are prepared.
    wanted = bars.join(models.select("symbol").distinct(), "symbol", "left_semi")
    series = minmax_scale(wanted).select("symbol", "idx", "trade_date", "close", "scaled",
                                       "lo", "hi")
    return spread(series.join(models, "symbol"), "model_id")


def windows(values: np.ndarray, lookback: int) -> tuple[np.ndarray, np.ndarray]:
    """Sliding windows of ``lookback`` values (oldest first) and the value after each."""
    if values.size <= lookback:
        return np.empty((0, lookback)), np.empty(0)
    x = np.lib.stride_tricks.sliding_window_view(values, lookback)[:-1]
    return np.ascontiguousarray(x), values[lookback:]


def train_count(n_samples: int, ratio: float = 0.8) -> int:
    return int(np.floor(ratio * n_samples))
