"""Model properties on generated inputs (all data invented for the tests)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.models import direction as DIR
from barwise.models import linear as LIN
from barwise.models.series import windows
from barwise.operators import bars as B
from barwise.operators import ledger as L
from tests.helpers import bars_frame


def _model_runs(spark, rows):
    return spark.createDataFrame(rows, (
        "model_id long, kind string, symbol string, symbols array<string>, source_symbol string, "
        "lookback int, hidden_size int, num_layers int, dropout double, epochs int, "
        "batch_size int, learning_rate double, split_ratio double, test_start date, seed long, "
        "trained_at timestamp"))


def _run(mid, kind, sym, lookback, **kw):
    return (mid, kind, sym, [sym], kw.get("source"), lookback, kw.get("hidden"), kw.get("layers"),
            kw.get("dropout"), kw.get("epochs"), kw.get("batch"), kw.get("lr"), 0.8, None,
            kw.get("seed"), dt.datetime(2026, 1, 1))


def test_least_squares_matches_numpy_and_predicts(spark):
    rng = np.random.default_rng(3)
    x = [50.0]
    for _ in range(299):
        x.append(max(1.0, 0.6 * x[-1] + 0.4 * 50 + rng.normal(0, 1)))
    bars = B.current_bars(bars_frame(spark, {"AR": x}))
    runs = _model_runs(spark, [_run(1, "linear", "AR", 5)])
    w = LIN.linear_fit(bars, runs).collect()[0]
    arr = np.array(x)
    z = (arr - arr.min()) / (arr.max() - arr.min())
    xs, ys = windows(z, 5)
    k = int(np.floor(0.8 * len(ys)))
    a = np.hstack([xs[:k], np.ones((k, 1))])
    ref, *_ = np.linalg.lstsq(a, ys[:k], rcond=None)
    assert w.train_rows == k
    assert np.allclose(list(w.weights) + [w.intercept], ref, rtol=1e-9, atol=1e-12)
    pred = LIN.linear_predict(bars, runs, LIN.linear_fit(bars, runs)).orderBy("trade_date")
    p = np.array([r.predicted for r in pred.collect()])
    want = (np.hstack([xs[k:], np.ones((len(ys) - k, 1))]) @ ref) * (arr.max() - arr.min()) \
        + arr.min()
    assert np.allclose(p, want, rtol=1e-9)
    nxt = LIN.linear_next_day_signal(bars, runs, LIN.linear_fit(bars, runs)).collect()[0]
    assert nxt.signal in ("buy", "sell") and len(nxt.forecast_date) == 10


def test_rff_svm_separates_rings():
    rng = np.random.default_rng(0)
    n = 600
    radius = np.where(rng.random(n) < 0.5, 1.0, 3.0)
    angle = rng.uniform(0, 2 * np.pi, n)
    x = np.c_[radius * np.cos(angle), radius * np.sin(angle)] + rng.normal(0, 0.2, (n, 2))
    y = (radius > 2).astype("int32")
    k, pred = DIR.fit_and_predict(x, y, seed=1)
    assert np.mean(pred == y[k:]) > 0.95


def _report_by_hand(truth: list[int], guess: list[int]) -> dict[str, tuple]:
    """Per-class and averaged precision, recall, F1 and support, counted directly."""
    out = {}
    for label, c in (("Down", 0), ("Up", 1)):
        tp = sum(1 for t, g in zip(truth, guess) if t == c and g == c)
        pp = sum(1 for g in guess if g == c)
        sup = sum(1 for t in truth if t == c)
        p = tp / pp if pp else 0.0
        r = tp / sup if sup else 0.0
        f = 2 * p * r / (p + r) if p + r else 0.0
        out[label] = (p, r, f, sup)
    n = len(truth)
    down, up = out["Down"], out["Up"]
    out["macro avg"] = tuple((down[i] + up[i]) / 2 for i in range(3)) + (n,)
    out["weighted avg"] = tuple((down[i] * down[3] + up[i] * up[3]) / n if n else 0.0
                                for i in range(3)) + (n,)
    return out


def test_direction_report_matches_counts_of_its_predictions(spark, small_dir):
    from barwise.plans import models

    preds = models.direction_fit(spark, small_dir).collect()
    report = models.direction_report(spark, small_dir).collect()
    assert preds and report
    for mid in {p.model_id for p in preds}:
        mine = [p for p in preds if p.model_id == mid]
        want = _report_by_hand([p.target for p in mine], [p.predicted for p in mine])
        got = {r.label: (r.precision, r.recall, r.f1, r.support) for r in report
               if r.model_id == mid}
        assert set(got) == set(want)
        for label, row in want.items():
            assert got[label][3] == row[3]
            assert np.allclose(got[label][:3], row[:3])


def _series_by_hand(folder: str, symbol: str):
    """A symbol's current non-null closes in date order, computed with pandas."""
    import os

    import pandas as pd

    bars = pd.read_parquet(os.path.join(folder, "daily_bars.parquet"))
    bars = bars[bars["symbol"] == symbol].sort_values("ingested_at")
    cur = bars.groupby("trade_date", as_index=False).tail(1).sort_values("trade_date")
    cur = cur[cur["close"].notna()]
    return cur["trade_date"].tolist(), cur["close"].to_numpy(dtype="f8")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_linear_jobs_match_least_squares_by_hand(spark, small_dir, scale):
    import os

    from barwise.plans import models

    folder = os.path.join(os.path.dirname(small_dir), scale)
    fits = models.linear_fit(spark, folder).collect()
    preds = models.linear_predict(spark, folder).collect()
    calls = {r.model_id: r for r in models.linear_next_day_signal(spark, folder).collect()}
    runs = spark.read.parquet(os.path.join(folder, "model_runs.parquet")) \
        .where(F.col("kind") == "linear").collect()
    assert fits and len(fits) == len(runs)
    for run in runs:
        fit = next(f for f in fits if f.model_id == run.model_id)
        dates, close = _series_by_hand(folder, run.symbol)
        lo, hi = close.min(), close.max()
        span = hi - lo if hi > lo else 1.0
        z = (close - lo) / span
        L = run.lookback
        x = np.array([z[t - L:t] for t in range(L, len(z))])
        y = z[L:]
        k = int(np.floor(0.8 * len(y)))
        design = np.hstack([x[:k], np.ones((k, 1))])
        best, *_ = np.linalg.lstsq(design, y[:k], rcond=None)
        sse_best = float(np.sum((design @ best - y[:k]) ** 2))
        mine = np.append(np.array(fit.weights), fit.intercept)
        sse_mine = float(np.sum((design @ mine - y[:k]) ** 2))
        assert fit.train_rows == k
        assert sse_mine <= sse_best * (1 + 1e-6) + 1e-12
        got = {p.trade_date: p for p in preds if p.model_id == run.model_id}
        assert len(got) == len(y) - k
        for t in range(k, len(y)):
            want = (best[:-1] @ x[t] + best[-1]) * span + lo
            row = got[dates[L + t]]
            assert row.actual == close[L + t]
            assert abs(row.predicted - want) <= 1e-6 * max(1.0, abs(want))
        call = calls[run.model_id]
        forecast = (best[:-1] @ z[-L:] + best[-1]) * span + lo
        assert abs(call.forecast - forecast) <= 1e-6 * max(1.0, abs(forecast))
        assert call.last_close == close[-1]
        assert call.signal == ("buy" if (forecast - close[-1]) / close[-1] > 0 else "sell")


def _lstm_by_hand(params: dict, layers: int, hidden: int, window: list[float],
                  emb: list[float] | None = None) -> float:
    """One window through the stacked LSTM, scalar by scalar, with the textbook gates."""
    import math

    def sig(v):
        return 1.0 / (1.0 + math.exp(-v))

    seq = [[v] + (emb or []) for v in window]
    for layer in range(layers):
        wx, wh, b = params[f"wx{layer}"], params[f"wh{layer}"], params[f"b{layer}"]
        h, c, outs = [0.0] * hidden, [0.0] * hidden, []
        for xt in seq:
            a = [b[j] + sum(xt[k] * wx[k][j] for k in range(len(xt)))
                 + sum(h[k] * wh[k][j] for k in range(hidden)) for j in range(4 * hidden)]
            i = [sig(a[j]) for j in range(hidden)]
            f = [sig(a[hidden + j]) for j in range(hidden)]
            g = [math.tanh(a[2 * hidden + j]) for j in range(hidden)]
            o = [sig(a[3 * hidden + j]) for j in range(hidden)]
            c = [f[j] * c[j] + i[j] * g[j] for j in range(hidden)]
            h = [o[j] * math.tanh(c[j]) for j in range(hidden)]
            outs.append(h)
        seq = outs
    return params["by"][0] + sum(seq[-1][k] * params["wy"][k][0] for k in range(hidden))


def test_models_are_spread_however_few_their_bytes(spark):
    from barwise.models.series import model_series

    bars = B.current_bars(bars_frame(spark, {s: [10.0 + i for i in range(30)] for s in "ABCDEFGH"}))
    runs = _model_runs(spark, [_run(i, "lstm", s, 5, hidden=4, layers=2, dropout=0.0, epochs=1, lr=0.01)
                               for i, s in enumerate("ABCDEFGH")])
    parts = model_series(bars, runs, ["lstm"]).groupBy(F.spark_partition_id()).agg(F.count_distinct("model_id").alias("models"))
    assert parts.count() >= 4
