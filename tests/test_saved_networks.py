"""Saved networks replayed and scored by plain loops over the same tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from barwise.plans import agents, market, models
from barwise.sources.tables import read_table


def _bars(spark, folder) -> dict[str, pd.DataFrame]:
    frame = market.current_bars(spark, folder).toPandas().sort_values("trade_date")
    return dict(list(frame.groupby("symbol")))


def _layer(weights, bias, x):
    n = len(x)
    return [b + sum(w * v for w, v in zip(weights[i * n:(i + 1) * n], x)) for i, b in enumerate(bias)]


def test_runs_follow_their_networks(spark, small_dir):
    bars = _bars(spark, small_dir)
    saved = read_table(spark, small_dir, "value_networks").toPandas()
    layers = {(r.run_id, r.layer): (list(r.weights), list(r.bias)) for r in saved.itertuples()}
    want = {}
    for run in read_table(spark, small_dir, "agent_runs").toPandas().itertuples():
        if (run.run_id, 0) not in layers:
            continue
        series = bars[run.symbol]
        start = int((series["trade_date"] < run.first_date).sum())
        cash, shares, price = run.initial_cash, 0, math.nan
        for earlier in series["close"][:start]:
            price = earlier if earlier > 0 else price
        for step, bar in enumerate(series.iloc[start:start + run.n_bars - 1].itertuples()):
            price = bar.close if bar.close > 0 else price
            unit = run.env == "unit_share"
            x = [bar.open, bar.high, bar.low, bar.close, shares, cash] if unit else [bar.close, bar.volume]
            names = ["hold", "buy", "sell"] if unit else ["buy", "sell", "hold"]
            action = "hold"
            if not any(pd.isna(v) for v in x):
                for n in (0, 1):
                    x = [max(0.0, v) for v in _layer(*layers[run.run_id, n], x)]
                values = _layer(*layers[run.run_id, 2], x)
                action = names[values.index(max(values))]
            if price == price and action == "buy":
                count = int(cash > price) if unit else round((cash - cash % price) / price)
                cash, shares = cash - count * price, shares + count
            elif price == price and action == "sell":
                count = min(shares, 1) if unit else shares
                cash, shares = cash + count * price, shares - count
            want[run.run_id, step] = (bar.trade_date, action, shares, cash)
    got = {(r.run_id, r.step): r for r in agents.greedy_policy_ledger(spark, small_dir).collect()}
    assert want and set(got) == set(want)
    for key, (day, action, shares, cash) in want.items():
        row = got[key]
        assert (row.trade_date, row.action, row.shares) == (day, action, shares), key
        assert row.cash == pytest.approx(cash)
        if row.price is not None:
            assert row.asset == pytest.approx(cash + shares * row.price)


def _logistic(v):
    return 1 / (1 + math.exp(-v))


def test_saved_recurrent_networks_score_like_a_scalar_loop(spark, small_dir):
    bars = _bars(spark, small_dir)
    runs = read_table(spark, small_dir, "model_runs").toPandas().set_index("model_id")
    saved = read_table(spark, small_dir, "network_weights").toPandas()
    got = {(r.model_id, r.trade_date): r for r in models.lstm_score_fixed(spark, small_dir).collect()}
    rows = 0
    for model_id, tensors in saved.groupby("model_id"):
        w = {t.tensor: list(t.values_) for t in tensors.rename(columns={"values": "values_"}).itertuples()}
        series = bars[runs.symbol[model_id]].dropna(subset=["close"])
        closes, look = series["close"].tolist(), int(runs.lookback[model_id])
        low, span = min(closes), (max(closes) - min(closes)) or 1.0
        cut = len(closes) * 4 // 5
        if cut <= look:
            continue
        rows += len(closes) - cut
        units = len(w["bias_0"]) // 4
        for t in (cut, len(closes) - 1):
            h, c = [[0.0] * units, [0.0] * units], [[0.0] * units, [0.0] * units]
            for close in closes[t - look:t]:
                v = [(close - low) / span]
                for n in (0, 1):
                    from_input = _layer(w[f"input_{n}"], w[f"bias_{n}"], v)
                    z = _layer(w[f"hidden_{n}"], from_input, h[n])
                    i, f, g, o = (z[k * units:(k + 1) * units] for k in range(4))
                    c[n] = [_logistic(b) * old + _logistic(a) * math.tanh(d)
                            for a, b, d, old in zip(i, f, g, c[n])]
                    h[n] = [_logistic(a) * math.tanh(b) for a, b in zip(o, c[n])]
                    v = h[n]
            forecast = _layer(w["head"], w["head_bias"], h[1])[0] * span + low
            row = got[model_id, series["trade_date"].iloc[t]]
            assert row.predicted == pytest.approx(forecast, rel=1e-9)
            assert row.actual == closes[t]
    assert rows == len(got) > 0
