"""Linear autoregression on scaled closes, fitted exactly by least squares per model.

The autoregression predicts the next scaled close from the previous L scaled
closes plus an intercept.  Instead of approaching the minimum by many gradient
epochs, each model is solved exactly (SVD least squares, minimum norm among
several minimisers) inside one grouped task; a model's training data is one
symbol's history, bounded by its calendar.  Scoring, backtests and next-day
calls are then plain Spark operators over the fitted weight table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import iso_date_text, nonzero_span, ratio
from barwise.models.series import model_series, train_count, windows
from barwise.models.sums import total_of
from barwise.operators import backtest as BT
from barwise.operators.samples import minmax_scale, train_cut, with_windows
from barwise.session import ship_code

WEIGHTS_SCHEMA = "model_id long, symbol string, weights array<double>, intercept double, " \
                 "train_rows long, lo double, hi double"
PREDICTION_SCHEMA = "model_id long, symbol string, trade_date date, predicted double, " \
                    "actual double, lo double, hi double"
NEXT_SCHEMA = "model_id long, symbol string, last_date date, last_close double, forecast double"


def _ordered(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values("idx", kind="stable").reset_index(drop=True)


def solve_least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept minimising the squared error, minimum norm if not unique."""
    a = np.hstack([x, np.ones((x.shape[0], 1))])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    return coef[:-1], float(coef[-1])


def _fit(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = _ordered(pdf)
    lookback = int(pdf["lookback"].iat[0])
    x, y = windows(pdf["scaled"].to_numpy(dtype="f8"), lookback)
    k = train_count(len(y))
    if k == 0:
        return pd.DataFrame(columns=["model_id", "symbol", "weights", "intercept", "train_rows",
                                     "lo", "hi"])
    w, b = solve_least_squares(x[:k], y[:k])
    return pd.DataFrame({"model_id": [pdf["model_id"].iat[0]], "symbol": [pdf["symbol"].iat[0]],
                         "weights": [w.tolist()], "intercept": [b], "train_rows": [k],
                         "lo": [pdf["lo"].iat[0]], "hi": [pdf["hi"].iat[0]]})


def linear_fit(bars: DataFrame, model_runs: DataFrame, kind: str = "linear") -> DataFrame:
    """Least-squares weights (oldest lag first) and intercept of every linear model."""
    ship_code()
    s = model_series(bars, model_runs, [kind])
    return s.groupBy("model_id").applyInPandas(_fit, WEIGHTS_SCHEMA)


def _restore(z: np.ndarray, lo: float, hi: float) -> np.ndarray:
    return z * (hi - lo) + lo


def _score_test(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = _ordered(pdf)
    lookback = int(pdf["lookback"].iat[0])
    x, _ = windows(pdf["scaled"].to_numpy(dtype="f8"), lookback)
    k = train_count(len(x))
    w = np.asarray(pdf["weights"].iat[0], dtype="f8")
    b = float(pdf["intercept"].iat[0])
    lo, hi = float(pdf["lo"].iat[0]), float(pdf["hi"].iat[0])
    test = slice(lookback + k, None)
    z = x[k:] @ w + b
    return pd.DataFrame({"model_id": pdf["model_id"].iat[0], "symbol": pdf["symbol"].iat[0],
                         "trade_date": pdf["trade_date"].iloc[test].to_numpy(),
                         "predicted": _restore(z, lo, hi),
                         "actual": pdf["close"].iloc[test].to_numpy(dtype="f8"),
                         "lo": lo, "hi": hi})


def linear_predict(bars: DataFrame, model_runs: DataFrame, weights: DataFrame,
                   kind: str = "linear") -> DataFrame:
    """Forecasts of every linear model on its test windows, restored to prices."""
    ship_code()
    s = model_series(bars, model_runs, [kind]).join(
        weights.select("model_id", "weights", "intercept"), "model_id")
    return s.groupBy("model_id").applyInPandas(_score_test, PREDICTION_SCHEMA)


def linear_backtest(predictions: DataFrame) -> DataFrame:
    """Long/short backtest figures and scaled error of each model's test forecasts."""
    key = ["model_id"]
    daily = BT.backtest_daily(predictions.select("model_id", "trade_date", "actual", "predicted"),
                              key)
    metrics = BT.backtest_metrics(daily, key)
    span = nonzero_span(F.col("lo"), F.col("hi"))
    err = (F.col("predicted") - F.col("actual")) / span
    mse = predictions.groupBy("model_id").agg(F.avg(err * err).alias("mse"))
    return metrics.join(mse, "model_id").select(
        "model_id", "rows", "mse", "total_return", "annual_return", "market_return",
        "excess_return", "sharpe_ratio", "max_drawdown", "win_rate")


def _score_next(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = _ordered(pdf)
    lookback = int(pdf["lookback"].iat[0])
    if len(pdf) < lookback:
        return pd.DataFrame(columns=["model_id", "symbol", "last_date", "last_close", "forecast"])
    window = pdf["scaled"].to_numpy(dtype="f8")[-lookback:]
    w = np.asarray(pdf["weights"].iat[0], dtype="f8")
    z = float(window @ w + float(pdf["intercept"].iat[0]))
    lo, hi = float(pdf["lo"].iat[0]), float(pdf["hi"].iat[0])
    return pd.DataFrame({"model_id": [pdf["model_id"].iat[0]], "symbol": [pdf["symbol"].iat[0]],
                         "last_date": [pdf["trade_date"].iat[-1]],
                         "last_close": [float(pdf["close"].iat[-1])],
                         "forecast": [z * (hi - lo) + lo]})


def linear_next_day_signal(bars: DataFrame, model_runs: DataFrame, weights: DataFrame,
                           end: str | None = None, kind: str = "linear") -> DataFrame:
    """Next-close forecast from the latest window and the buy/sell call it implies.

    The call compares the forecast with the latest close (not with the previous
    forecast).  The forecast date is ``end`` (default: the symbol's last bar)
    plus one calendar day, weekends included.
    """
    ship_code()
    s = model_series(bars, model_runs, [kind]).join(
        weights.select("model_id", "weights", "intercept"), "model_id")
    # The last trade date counts bars without a close too, which the series leaves out.
    ends = bars.groupBy("symbol").agg(F.max("trade_date").alias("last_trade"))
    nxt = s.groupBy("model_id").applyInPandas(_score_next, NEXT_SCHEMA).join(ends, "symbol")
    end_date = F.lit(end).cast("date") if end else F.col("last_trade")
    change = ratio(F.col("forecast") - F.col("last_close"), F.col("last_close"))
    return nxt.select(
        "model_id", "symbol", iso_date_text(F.date_add(end_date, 1)).alias("forecast_date"),
        "last_close", "forecast", change.alias("change"),
        F.when(change > 0, "buy").otherwise("sell").alias("signal"))


def scaled_samples(bars: DataFrame, lookback: int) -> DataFrame:
    """Windows of every symbol's scaled closes; the earliest 80% of a symbol's samples train."""
    s = with_windows(minmax_scale(bars), lookback, "scaled").where(F.col("features").isNotNull())
    train = F.col("idx") - lookback < train_cut(F.col("n") - lookback)
    return s.select("symbol", "trade_date", "features", "scaled", "close", "lo", "hi",
                    F.when(train, "train").otherwise("test").alias("split"))


def fit_pooled(spark: SparkSession, samples: DataFrame, lookback: int) -> DataFrame:
    """(weights, intercept) of one autoregression for the training samples of all symbols.

    Partitions add up the products of the samples' numbers; the normal equations of that
    one small matrix are then solved, with the least norm among several solutions.  Without
    training samples there is no row.
    """
    def products(rows: pd.DataFrame) -> np.ndarray:
        x = np.vstack(rows["features"].to_numpy())
        both = np.hstack([x, np.ones((len(x), 1)), rows["scaled"].to_numpy(dtype="f8")[:, None]])
        return (both.T @ both).ravel()

    total = total_of(samples.where("split = 'train'").select("features", "scaled"), products)
    if total is None:
        return spark.createDataFrame([], "weights array<double>, intercept double")
    total = total.reshape(lookback + 2, lookback + 2)
    found = np.linalg.pinv(total[:-1, :-1], rcond=1e-12, hermitian=True) @ total[:-1, -1]
    return spark.createDataFrame([(found[:-1].tolist(), float(found[-1]))], "weights array<double>, intercept double")


def predict_pooled(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Forecasts of the test samples by the one pooled model, as prices."""
    # One row, so this side never grows.
    rows = samples.where("split = 'test'").join(F.broadcast(weights))
    scaled = F.aggregate(F.zip_with("features", "weights", lambda x, w: x * w), F.col("intercept"), lambda t, v: t + v)
    return rows.select("symbol", "trade_date", F.col("close").alias("actual"),
                       (scaled * nonzero_span(F.col("lo"), F.col("hi")) + F.col("lo")).alias("predicted"))
