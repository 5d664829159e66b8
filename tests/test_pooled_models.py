"""One linear model and one kernel classifier for many symbols."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barwise.models import linear as LIN
from barwise.models.series import windows
from tests.helpers import bars_frame


def test_pooled_linear_equals_least_squares_by_hand(spark):
    rng = np.random.default_rng(1)
    # Invented walks of different lengths; one symbol never moves, one has too few bars.
    series = {f"S{i}": (100 + rng.normal(size=n).cumsum()).tolist() for i, n in enumerate((60, 45, 30))}
    series |= {"flat": [5.0] * 20, "short": [1.0, 2.0, 3.0]}
    samples = LIN.scaled_samples(bars_frame(spark, series), 5)
    weights = LIN.fit_pooled(spark, samples, 5)
    found = {(r.symbol, r.trade_date): r for r in LIN.predict_pooled(samples, weights).collect()}
    train, test = [], []
    for name, closes in series.items():
        closes = np.array(closes)
        low, span = closes.min(), (closes.max() - closes.min()) or 1.0
        x, y = windows((closes - low) / span, 5)
        cut = int(0.8 * len(y))
        train.append((x[:cut], y[:cut]))
        test += [(name, *row) for row in zip(x[cut:], closes[5 + cut:], [low] * len(y), [span] * len(y))]
    x, y = (np.concatenate(part) for part in zip(*train))
    best = np.linalg.lstsq(np.hstack([x, np.ones((len(x), 1))]), y, rcond=None)[0]
    fitted = weights.first()
    assert [*fitted.weights, fitted.intercept] == pytest.approx(best.tolist(), rel=1e-6)
    want = sorted((name, float(close), float((x @ best[:-1] + best[-1]) * span + low)) for name, x, close, low, span in test)
    got = sorted((k[0], r.actual, r.predicted) for k, r in found.items())
    assert [w[0] for w in want] == [g[0] for g in got]
    assert [v for w in want for v in w[1:]] == pytest.approx([v for g in got for v in g[1:]], rel=1e-6)
