"""Next-day direction classifier per model: an approximate RBF-kernel SVM.

Features are each symbol's five lagged daily returns, z-scored per lag with the
population deviation over all of the symbol's samples; the earliest 80% of
samples train and the rest are test rows.  The RBF kernel
exp(-gamma |x - x'|^2), with gamma = 1 / (features * variance of the training
features), is approximated by seeded random Fourier features (Rahimi and
Recht, 2007), and a soft-margin linear SVM (C = 1, hinge loss) is solved on
them by dual coordinate descent (Hsieh et al., 2008).  One model's samples are
one symbol's history, so each model trains inside one grouped task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.models.series import train_count
from barwise.operators.samples import direction_samples, standardize
from barwise.session import ship_code

FEATURES = 256      # random Fourier features approximating the kernel
PENALTY = 1.0       # soft-margin penalty C
SWEEPS = 1_000      # passes of dual coordinate descent at most
TOLERANCE = 1e-2    # stop when no dual variable violates its optimum by more

PREDICTION_SCHEMA = "model_id long, symbol string, trade_date date, target int, " \
                    "predicted int, accuracy double"


def fourier_map(x: np.ndarray, gamma: float, seed: int, features: int = FEATURES):
    """Random features z(x) with z(x).z(x') ~ exp(-gamma |x - x'|^2)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(x.shape[1], features))
    b = rng.uniform(0.0, 2.0 * np.pi, size=features)

    def transform(v: np.ndarray) -> np.ndarray:
        return np.sqrt(2.0 / features) * np.cos(v @ w + b)

    return transform


def fit_linear_svm(z: np.ndarray, y01: np.ndarray, c: float = PENALTY, sweeps: int = SWEEPS,
                   seed: int = 0) -> np.ndarray:
    """Hinge-loss soft-margin SVM weights (last entry the bias) by dual coordinate descent."""
    x = np.hstack([z, np.ones((z.shape[0], 1))])
    y = np.where(y01 > 0, 1.0, -1.0)
    alpha = np.zeros(len(y))
    w = np.zeros(x.shape[1])
    q = np.einsum("ij,ij->i", x, x)
    rng = np.random.default_rng(seed)
    for _ in range(sweeps):
        worst = 0.0
        for i in rng.permutation(len(y)):
            if q[i] == 0:
                continue
            g = y[i] * (x[i] @ w) - 1.0
            new = min(max(alpha[i] - g / q[i], 0.0), c)
            worst = max(worst, abs(new - alpha[i]) * q[i])
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
        if worst < TOLERANCE:
            break
    return w


def predict_linear_svm(z: np.ndarray, w: np.ndarray) -> np.ndarray:
    return ((z @ w[:-1] + w[-1]) > 0).astype("int32")


def fit_and_predict(x: np.ndarray, y: np.ndarray, seed: int) -> tuple[int, np.ndarray]:
    """Train on the earliest 80% of rows; return the cut and the test predictions."""
    k = train_count(len(y))
    if k == 0 or k == len(y):
        return k, np.empty(0, dtype="int32")
    var = float(np.var(x[:k]))
    gamma = 1.0 / (x.shape[1] * var) if var > 0 else 1.0
    phi = fourier_map(x, gamma, seed)
    if len(np.unique(y[:k])) < 2:
        return k, np.full(len(y) - k, int(y[0]), dtype="int32")
    w = fit_linear_svm(phi(x[:k]), y[:k], seed=seed)
    return k, predict_linear_svm(phi(x[k:]), w)


def _per_model(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("trade_date", kind="stable").reset_index(drop=True)
    x = np.vstack(pdf["features"].to_numpy()).astype("f8")
    y = pdf["target"].to_numpy(dtype="int32")
    seed = pdf["seed"].iat[0]
    k, pred = fit_and_predict(x, y, 0 if pd.isna(seed) else int(seed))
    test = pdf.iloc[k:]
    acc = float(np.mean(pred == test["target"].to_numpy())) if len(test) else np.nan
    return pd.DataFrame({"model_id": pdf["model_id"].iat[0], "symbol": pdf["symbol"].iat[0],
                         "trade_date": test["trade_date"].to_numpy(),
                         "target": test["target"].to_numpy(dtype="int32"),
                         "predicted": pred, "accuracy": acc})


def direction_fit(bars: DataFrame, model_runs: DataFrame, kind: str = "svm_rbf") -> DataFrame:
    """Test-row predictions of every direction model, with the model's accuracy."""
    ship_code()
    models = model_runs.where(F.col("kind") == kind).select("model_id", "symbol", "seed")
    wanted = bars.join(models.select("symbol").distinct(), "symbol", "left_semi")
    samples = standardize(direction_samples(wanted)).join(models, "symbol")
    return samples.groupBy("model_id").applyInPandas(_per_model, PREDICTION_SCHEMA)
