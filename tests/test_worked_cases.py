"""Hand-worked cases of the return, window, backtest and ledger rules (invented data)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barwise.operators import backtest as BT
from barwise.operators import bars as B
from barwise.operators import distributions as D
from barwise.operators import ledger as L
from barwise.operators import risk as R
from barwise.operators import samples as S
from barwise.operators.returns import daily_returns
from tests.helpers import bars_frame, trading_days


def _series_q1():
    mid = [0.991 + (0.703 - 0.991) * i / 99 for i in range(100)]
    return [0.989] + mid


def test_total_return_base_is_first_kept_close(spark):
    summary = R.risk_summary(bars_frame(spark, {"A": _series_q1()})).collect()[0]
    assert summary.total_return == pytest.approx(-0.290615540, abs=1e-9)
    assert summary.annual_return == pytest.approx(-0.579058437, abs=1e-9)
    profile = R.risk_profile(bars_frame(spark, {"A": _series_q1()})).collect()[0]
    assert profile.cumulative_return == pytest.approx(-0.289180991, abs=1e-9)


def test_minimum_history_and_constant_series(spark):
    bars = bars_frame(spark, {"TEN": [1.0 + i for i in range(10)],
                              "ELEVEN": [1.0 + i for i in range(11)],
                              "FLAT": [5.0] * 30})
    got = {r.symbol: r for r in R.risk_summary(bars).collect()}
    assert set(got) == {"ELEVEN", "FLAT"}
    assert got["FLAT"].annual_volatility == 0.0 and got["FLAT"].sharpe_ratio is None
    hist = D.return_histogram(bars).where(F.col("symbol") == "FLAT").collect()
    assert len(hist) == 50 and sum(1 for h in hist if h["count"] > 0) == 1
    assert sum(h["count"] for h in hist) == 29
    scaled = S.minmax_scale(bars).where(F.col("symbol") == "FLAT").select("scaled").collect()
    assert {r.scaled for r in scaled} == {0.0}


def test_missing_close_is_carried_forward(spark):
    bars = bars_frame(spark, {"A": [10.0, None, 11.0, 0.0, 12.0]})
    r = [x.r for x in daily_returns(bars).orderBy("trade_date").collect()]
    assert r[0] is None and r[1] == 0.0 and r[2] == pytest.approx(0.1)
    assert r[3] == pytest.approx(-1.0) and r[4] is None


def test_result_ignores_row_order_and_partitioning(spark):
    bars = bars_frame(spark, {f"S{i}": [10 + ((i * 7 + k * 3) % 11) / 10 for k in range(40)]
                              for i in range(6)})
    base = sorted(map(tuple, R.risk_summary(bars).collect()))
    shuffled = bars.orderBy(F.rand(7)).repartition(5)
    assert sorted(map(tuple, R.risk_summary(shuffled).collect())) == base


def _labels(df, split=None):
    if split:
        df = df.where(F.col("split") == split)
    return sorted(r.label for r in df.select("label").collect())


def test_windows_and_splits(spark):
    bars = bars_frame(spark, {"A": [float(v) for v in range(1, 11)]})
    days = trading_days(10)
    first = S.sliding_samples(bars, 3).orderBy("trade_date").first()
    assert list(first.features) == [1.0, 2.0, 3.0] and first.label == 4.0
    assert _labels(S.sliding_samples(bars, 3)) == [4, 5, 6, 7, 8, 9, 10]
    trimmed = S.sliding_samples_trimmed(bars, 3).orderBy("trade_date").collect()
    assert [r.label for r in trimmed] == [4, 5, 6, 7, 8, 9]
    assert [r.report_date for r in trimmed] == days[4:10]
    rows = S.split_rows(bars).where(F.col("split") == "train").count()
    assert rows == 8
    ss = S.split_samples(bars, 3)
    assert _labels(ss, "train") == [4, 5, 6, 7, 8] and _labels(ss, "test") == [9, 10]
    ov = S.split_with_overlap(bars, 3)
    assert _labels(ov, "train") == [4, 5, 6, 7, 8] and _labels(ov, "test") == [9, 10]
    test_first = ov.where(F.col("split") == "test").orderBy("trade_date").first()
    assert list(test_first.features) == [6.0, 7.0, 8.0]
    cut = S.split_by_cutoff(bars, 3, str(days[7]))
    assert _labels(cut, "train") == [4, 5, 6] and _labels(cut, "test") == [7, 8, 9]
    assert S.split_by_cutoff(bars, 3, "2030-01-01").where(F.col("split") == "test").count() == 0
    assert S.sliding_samples(bars_frame(spark, {"B": [1.0, 2.0, 3.0]}), 3).count() == 0


def test_backtest_worked_case(spark):
    days = trading_days(5)
    rows = spark.createDataFrame(
        [(1, "A", d, float(a), float(p)) for d, a, p in zip(days, [100, 110, 99, 99, 108.9],
                                                             [100, 105, 104, 106, 108])],
        "model_id long, symbol string, trade_date date, actual double, predicted double")
    daily = BT.backtest_daily(rows).orderBy("idx").collect()
    assert [r.signal for r in daily] == [-1, 1, -1, 1, 1]
    assert daily[0].cum_strategy_return is None
    assert [round(r.cum_strategy_return, 9) for r in daily[1:]] == [-0.1, -0.19, -0.19, -0.109]
    m = BT.backtest_metrics(BT.backtest_daily(rows)).collect()[0]
    assert m.market_return == pytest.approx(0.089)
    assert m.excess_return == pytest.approx(-0.198)
    assert m.sharpe_ratio == pytest.approx(-4.128614, abs=1e-6)
    assert m.max_drawdown == pytest.approx(-0.19)
    assert m.win_rate == pytest.approx(0.25)


def test_short_wiped_out_gives_null_annual_return(spark):
    days = trading_days(3)
    rows = spark.createDataFrame(
        [(1, "A", d, a, p) for d, a, p in zip(days, [10.0, 10.0, 40.0], [10.0, 9.0, 8.0])],
        "model_id long, symbol string, trade_date date, actual double, predicted double")
    m = BT.backtest_metrics(BT.backtest_daily(rows)).collect()[0]
    assert m.total_return < -1 and m.annual_return is None


def _ledger_inputs(spark, env):
    bars = bars_frame(spark, {"A": [10.0, 10.0, 12.0, 8.0, 9.0]})
    days = trading_days(5)
    actions = spark.createDataFrame(
        [("A", 1, i, days[i], a, dt.datetime(2026, 1, 1)) for i, a in
         enumerate([" Buy", "buy ", "SELL", "sell"])],
        "symbol string, run_id long, step int, trade_date date, action string, "
        "logged_at timestamp")
    runs = spark.createDataFrame(
        [(1, "A", env, "agent", 0, 20.0, days[0], 5, dt.datetime(2026, 1, 1))],
        "run_id long, symbol string, env string, agent string, episode int, "
        "initial_cash double, first_date date, n_bars int, started_at timestamp")
    return actions, runs, bars


@pytest.mark.parametrize("env,cash,shares,reward,total", [
    ("unit_share", [10, 10, 22, 22], [1, 1, 0, 0], [0, 0, 2, 2], 4),
    ("all_in", [0, 0, 24, 24], [2, 2, 0, 0], [0, 0, 4, 4], 8),
])
def test_ledger_rules(spark, env, cash, shares, reward, total):
    actions, runs, bars = _ledger_inputs(spark, env)
    rows = L.ledger(actions, runs, B.current_bars(bars))
    got = rows.orderBy("step").collect()
    assert [r.cash for r in got] == cash
    assert [r.shares for r in got] == shares
    assert [r.reward for r in got] == reward
    assert [r.done for r in got] == [False, False, False, True]
    s = L.run_summary(rows).collect()[0]
    assert s.total_reward == total and s.profit == total / 2
    st = L.account_statement(rows).orderBy("step").collect()
    assert [r.next_price for r in st] == [10.0, 12.0, 8.0, 9.0]


def test_missing_bar_uses_last_positive_close(spark):
    actions, runs, bars = _ledger_inputs(spark, "unit_share")
    holes = bars.where(F.col("trade_date") != trading_days(5)[1])
    zero = holes.withColumn("close", F.when(F.col("trade_date") == trading_days(5)[2],
                                            F.lit(0.0)).otherwise(F.col("close")))
    got = L.ledger(actions, runs, B.current_bars(zero)).orderBy("step").collect()
    assert [r.price for r in got] == [10.0, 10.0, 10.0, 8.0]
    assert not any(math.isnan(r.asset) for r in got)


def test_beta_of_a_constant_symbol(spark):
    bars = bars_frame(spark, {"INDEX": [10.0, 11.0, 10.0, 12.0], "SAME": [20.0, 22.0, 20.0, 24.0], "FLAT": [5.0] * 4})
    got = {r.symbol: r for r in R.index_beta(bars, "INDEX").collect()}
    assert (got["FLAT"].days, got["FLAT"].beta, got["FLAT"].correlation) == (3, 0.0, None)
    assert (got["SAME"].beta, got["SAME"].correlation) == (pytest.approx(1.0), pytest.approx(1.0))
    against_flat = R.index_beta(bars, "FLAT").collect()
    assert [(r.beta, r.correlation) for r in against_flat] == [(None, None)] * 2
