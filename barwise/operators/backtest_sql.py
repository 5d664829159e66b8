"""Reference SQL for the forecast reports (DuckDB, tables as views of their names)."""

from barwise.operators.risk_sql import CURRENT_BARS_SQL

LATEST_FORECASTS_SQL = """
SELECT model_id, symbol, target_date, predicted, scored_at FROM forecasts
QUALIFY row_number() OVER (PARTITION BY model_id, symbol, target_date ORDER BY scored_at DESC) = 1
"""

FORECAST_ROWS_SQL = f"""
SELECT f.model_id, f.symbol, f.target_date AS trade_date, b.close AS actual, f.predicted
FROM ({LATEST_FORECASTS_SQL}) f
JOIN ({CURRENT_BARS_SQL}) b ON b.symbol = f.symbol AND b.trade_date = f.target_date
WHERE f.predicted IS NOT NULL AND b.close IS NOT NULL
"""

BACKTEST_DAILY_SQL = f"""
WITH x AS (
  SELECT *, CAST(row_number() OVER w - 1 AS INTEGER) AS idx,
         actual / nullif(lag(actual) OVER w, 0) - 1 AS actual_change,
         predicted / nullif(lag(predicted) OVER w, 0) - 1 AS predicted_change
  FROM ({FORECAST_ROWS_SQL}) WINDOW w AS (PARTITION BY model_id, symbol ORDER BY trade_date)),
s AS (SELECT *, CAST(CASE WHEN predicted_change > 0 THEN 1 ELSE -1 END AS INTEGER) AS signal FROM x),
t AS (SELECT *, lag(signal) OVER (PARTITION BY model_id, symbol ORDER BY trade_date)
                * actual_change AS strategy_return FROM s)
SELECT model_id, symbol, trade_date, idx, actual, predicted, actual_change, predicted_change,
       signal, strategy_return,
       CASE WHEN actual_change IS NOT NULL THEN product(1 + actual_change) OVER c - 1 END
         AS cum_market_return,
       CASE WHEN strategy_return IS NOT NULL THEN product(1 + strategy_return) OVER c - 1 END
         AS cum_strategy_return
FROM t
WINDOW c AS (PARTITION BY model_id, symbol ORDER BY trade_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FORECAST_BACKTEST_SQL = BACKTEST_DAILY_SQL

BACKTEST_METRICS_SQL = f"""
WITH d AS ({BACKTEST_DAILY_SQL}),
w AS (SELECT *, product(1 + coalesce(strategy_return, 0)) OVER c AS wealth FROM d
      WINDOW c AS (PARTITION BY model_id, symbol ORDER BY trade_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT *, greatest(1, max(wealth) OVER c) AS peak FROM w
      WINDOW c AS (PARTITION BY model_id, symbol ORDER BY trade_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (
  SELECT model_id, symbol, count(*) AS rows,
         arg_max(cum_strategy_return, idx) AS total_return,
         arg_max(cum_market_return, idx) AS market_return,
         sqrt(250) * (avg(strategy_return) / nullif(stddev_samp(strategy_return), 0)) AS sharpe_ratio,
         min(wealth / peak - 1) AS max_drawdown,
         count(*) FILTER (WHERE strategy_return > 0)
           / nullif(count(*) FILTER (WHERE strategy_return IS NULL OR strategy_return <> 0), 0)
           AS win_rate
  FROM p GROUP BY model_id, symbol)
SELECT model_id, symbol, rows, total_return,
       CASE WHEN 1 + total_return >= 0 THEN pow(1 + total_return, 250.0 / rows) - 1 END
         AS annual_return,
       market_return,
       CASE WHEN 1 + market_return >= 0 THEN pow(1 + market_return, 250.0 / rows) - 1 END
         AS market_annual_return,
       total_return - market_return AS excess_return, sharpe_ratio, max_drawdown,
       CAST(win_rate AS DOUBLE) AS win_rate
FROM m
"""

FORMATTED_BACKTEST_REPORT_SQL = f"""
SELECT model_id, symbol,
       format('{{:.2f}}%', total_return * 100) AS total_return,
       format('{{:.2f}}%', annual_return * 100) AS annual_return,
       format('{{:.2f}}%', market_return * 100) AS market_return,
       format('{{:.2f}}%', market_annual_return * 100) AS market_annual_return,
       format('{{:.2f}}%', excess_return * 100) AS excess_return,
       format('{{:.2f}}', sharpe_ratio) AS sharpe_ratio,
       format('{{:.2f}}%', max_drawdown * 100) AS max_drawdown,
       format('{{:.2f}}%', win_rate * 100) AS win_rate
FROM ({BACKTEST_METRICS_SQL})
"""

SIGNAL_POINTS_SQL = f"""
SELECT model_id, symbol, trade_date, CASE WHEN signal = 1 THEN 'buy' ELSE 'sell' END AS side,
       actual AS price
FROM ({BACKTEST_DAILY_SQL})
"""

LAST_K_FORECASTS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY model_id, symbol ORDER BY trade_date DESC) AS rn
  FROM ({FORECAST_ROWS_SQL}))
SELECT model_id, symbol, trade_date,
       CAST(row_number() OVER (PARTITION BY model_id, symbol ORDER BY trade_date) AS INTEGER) AS pos,
       actual, predicted
FROM r WHERE rn <= 20
"""

FORECAST_MSE_SQL = f"""
WITH rng AS (SELECT symbol, CASE WHEN max(close) - min(close) = 0 THEN 1
                                 ELSE max(close) - min(close) END AS span
             FROM ({CURRENT_BARS_SQL}) GROUP BY symbol)
SELECT r.model_id, r.symbol, count(*) AS rows,
       avg(((r.predicted - r.actual) / g.span) * ((r.predicted - r.actual) / g.span)) AS mse
FROM ({FORECAST_ROWS_SQL}) r JOIN rng g USING (symbol)
GROUP BY r.model_id, r.symbol
"""

DIRECTION_CALLS_SQL = f"""
SELECT model_id, symbol, trade_date,
       CASE WHEN actual_change > 0 THEN 1 ELSE 0 END AS truth,
       CASE WHEN predicted_change > 0 THEN 1 ELSE 0 END AS guess
FROM ({BACKTEST_DAILY_SQL}) WHERE idx >= 1
"""

FORECAST_DIRECTION_ACCURACY_SQL = f"""
SELECT model_id, count(*) AS rows, avg(CASE WHEN truth = guess THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({DIRECTION_CALLS_SQL}) GROUP BY model_id
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (
  SELECT model_id,
         count(*) FILTER (WHERE truth = 1 AND guess = 1) AS tp1,
         count(*) FILTER (WHERE truth = 0 AND guess = 0) AS tp0,
         count(*) FILTER (WHERE guess = 1) AS pp1, count(*) FILTER (WHERE guess = 0) AS pp0,
         count(*) FILTER (WHERE truth = 1) AS s1, count(*) FILTER (WHERE truth = 0) AS s0
  FROM ({DIRECTION_CALLS_SQL}) GROUP BY model_id),
pr AS (
  SELECT model_id, s0, s1,
         coalesce(tp0 / nullif(pp0, 0), 0) AS p0, coalesce(tp1 / nullif(pp1, 0), 0) AS p1,
         coalesce(tp0 / nullif(s0, 0), 0) AS r0, coalesce(tp1 / nullif(s1, 0), 0) AS r1
  FROM c),
f AS (
  SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
            coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1
  FROM pr)
SELECT model_id, 'Down' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL
SELECT model_id, 'Up', p1, r1, f1, s1 FROM f
UNION ALL
SELECT model_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL
SELECT model_id, 'weighted avg',
       coalesce((p0 * s0 + p1 * s1) / nullif(s0 + s1, 0), 0),
       coalesce((r0 * s0 + r1 * s1) / nullif(s0 + s1, 0), 0),
       coalesce((f0 * s0 + f1 * s1) / nullif(s0 + s1, 0), 0), s0 + s1
FROM f
"""

MODEL_LEADERBOARD_SQL = f"""
WITH m AS ({FORECAST_MSE_SQL}), b AS ({BACKTEST_METRICS_SQL})
SELECT m.symbol, m.model_id, r.kind, m.mse, b.total_return,
       CAST(row_number() OVER (PARTITION BY m.symbol ORDER BY m.mse, m.model_id) AS INTEGER) AS rank
FROM m LEFT JOIN b USING (model_id, symbol) LEFT JOIN model_runs r USING (model_id)
"""

FORECAST_COVERAGE_SQL = """
WITH d AS (
  SELECT model_id, symbol, target_date, count(*) AS rows
  FROM forecasts GROUP BY model_id, symbol, target_date),
u AS (
  SELECT model_id, symbol, target_date, count(*) AS distinct_rows
  FROM (SELECT DISTINCT model_id, symbol, target_date, predicted, scored_at FROM forecasts)
  GROUP BY model_id, symbol, target_date),
l AS (
  SELECT model_id, symbol, target_date, predicted AS latest FROM forecasts
  QUALIFY row_number() OVER (PARTITION BY model_id, symbol, target_date ORDER BY scored_at DESC) = 1),
b AS (SELECT DISTINCT symbol, trade_date AS target_date FROM daily_bars),
j AS (
  SELECT d.model_id, d.symbol, d.target_date, d.rows, u.distinct_rows, l.latest,
         b.target_date IS NOT NULL AS matched
  FROM d JOIN u USING (model_id, symbol, target_date) JOIN l USING (model_id, symbol, target_date)
  LEFT JOIN b USING (symbol, target_date))
SELECT model_id, symbol, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS dates,
       CAST(sum(rows - distinct_rows) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE distinct_rows >= 2) AS rescored_dates,
       count(*) FILTER (WHERE latest IS NULL) AS null_latest,
       count(*) FILTER (WHERE NOT matched) AS unmatched_dates,
       min(target_date) AS first_date, max(target_date) AS last_date
FROM j GROUP BY model_id, symbol
"""

LOSS_HISTORY_SQL = """
SELECT model_id, split, epoch, count(*) AS batches, CAST(sum(batch_size) AS BIGINT) AS samples,
       sum(loss * batch_size) / sum(batch_size) AS weighted_loss, avg(loss) AS mean_loss
FROM batch_losses GROUP BY model_id, split, epoch
"""

PORTFOLIO_BACKTEST_SQL = f"""
WITH d AS (
  SELECT kind, trade_date, count(*) AS positions, avg(actual_change) AS market_return,
         avg(strategy_return) AS strategy_return
  FROM ({BACKTEST_DAILY_SQL}) JOIN model_runs USING (model_id)
  WHERE strategy_return IS NOT NULL GROUP BY kind, trade_date)
SELECT *, product(1 + market_return) OVER c - 1 AS cum_market_return,
       product(1 + strategy_return) OVER c - 1 AS cum_strategy_return
FROM d WINDOW c AS (PARTITION BY kind ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
