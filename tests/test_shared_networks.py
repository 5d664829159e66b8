"""Networks trained across partitions: pooled over symbols, transferred, and valuing actions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from barwise.operators.samples import pooled_samples
from tests.helpers import bars_frame

RUNS_SCHEMA = ("model_id long, kind string, symbols array<string>, lookback int, hidden_size int, num_layers int, "
               "dropout double, epochs int, batch_size int, learning_rate double, seed long, test_start date")


# Invented prices: symbols that swing around their own level.
def waves(spark, symbols: str, days: int, phase: float = 0.0):
    return bars_frame(spark, {s: [50 + 10 * k + (10 + k) * math.sin(i / 5 + phase * k) for i in range(days)]
                              for k, s in enumerate(symbols)})


def test_pooled_forecasts_beat_the_mean_label(spark, medium_dir):
    """On stored tables: the error in scaled units against always forecasting the mean train label."""
    from barwise.operators.samples import minmax_scale
    from barwise.plans import market, models

    found = models.lstm_pooled_forecasts(spark, medium_dir)
    spans = minmax_scale(market.current_bars(spark, medium_dir)).select("symbol", "lo", "hi").distinct()
    samples = models.pooled_samples(spark, medium_dir)
    means = samples.where("split = 'train'").groupBy("model_id").agg(F.avg("label").alias("mean"))
    scaled = (found.join(spans, "symbol").join(means, "model_id").where("hi > lo")
              .withColumn("label", (F.col("actual") - F.col("lo")) / (F.col("hi") - F.col("lo")))
              .withColumn("forecast", (F.col("predicted") - F.col("lo")) / (F.col("hi") - F.col("lo"))))
    error, base, rows = scaled.agg(F.avg(F.pow(F.col("forecast") - F.col("label"), 2)),
                                   F.avg(F.pow(F.col("mean") - F.col("label"), 2)), F.count("*")).first()
    assert rows > 0 and error < 0.6 * base
    assert found.count() == samples.where("split = 'test'").join(means, "model_id", "left_semi").count()
