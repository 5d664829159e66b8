"""Reference SQL for the bar and risk operators, stated independently of Spark.

Each constant is a DuckDB query over the stored tables registered as views under
their own names, computing what the operator of the same name returns.  Tests
run both and compare.
"""

# Per (symbol, trade_date) the delivered row with the greatest ingested_at.
CURRENT_BARS_SQL = """
SELECT symbol, trade_date, open, high, low, close, volume, ingested_at
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
"""

# Daily returns with the close carried forward over nulls.
DAILY_RETURNS_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
c AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (
      PARTITION BY symbol ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM cur)
SELECT symbol, trade_date, open, high, low, close, volume,
       c / nullif(lag(c) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS r
FROM c
"""

# Rows kept for statistics: every price field and the return present.
STATISTIC_ROWS_SQL = f"""
SELECT * FROM ({DAILY_RETURNS_SQL})
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL AND r IS NOT NULL
"""

# Running wealth and peak of the rows kept, per symbol.
WEALTH_SQL = f"""
WITH k AS ({STATISTIC_ROWS_SQL}),
w AS (
  SELECT *, product(1 + r) OVER (PARTITION BY symbol ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
  FROM k)
SELECT *, max(wealth) OVER (PARTITION BY symbol ORDER BY trade_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
FROM w
"""

DAILY_RETURNS_OUT_SQL = f"""
SELECT symbol, trade_date, close, r FROM ({DAILY_RETURNS_SQL})
"""

DRAWDOWN_SERIES_SQL = f"""
SELECT symbol, trade_date, r, wealth, peak, (wealth - peak) / peak AS drawdown
FROM ({WEALTH_SQL})
"""

RISK_SUMMARY_SQL = f"""
WITH k AS (SELECT *, count(*) OVER (PARTITION BY symbol) AS n FROM ({STATISTIC_ROWS_SQL})),
w AS (
  SELECT *, product(1 + r) OVER (PARTITION BY symbol ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
  FROM k WHERE n >= 10),
p AS (
  SELECT *, max(wealth) OVER (PARTITION BY symbol ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM w),
s AS (
  SELECT symbol, count(*) AS n,
         arg_max(close, trade_date) / arg_min(close, trade_date) - 1 AS total_return,
         stddev_samp(r) * sqrt(252) AS annual_volatility,
         min(wealth / peak - 1) AS max_drawdown
  FROM p GROUP BY symbol),
a AS (
  SELECT *, CASE WHEN 1 + total_return >= 0
                 THEN pow(1 + total_return, 252.0 / n) - 1 END AS annual_return
  FROM s)
SELECT symbol, total_return, annual_return, annual_volatility,
       annual_return / nullif(annual_volatility, 0) AS sharpe_ratio, max_drawdown
FROM a
"""

RISK_PROFILE_SQL = f"""
WITH p AS ({WEALTH_SQL}),
s AS (
  SELECT symbol, product(1 + r) - 1 AS cumulative_return, avg(r) * 252 AS annual_mean_return,
         stddev_samp(r) * sqrt(252) AS annual_volatility, min(wealth / peak - 1) AS max_drawdown
  FROM p GROUP BY symbol)
SELECT symbol, cumulative_return, annual_mean_return, annual_volatility,
       annual_mean_return / nullif(annual_volatility, 0) AS sharpe_ratio, max_drawdown
FROM s
"""

FORMATTED_RISK_REPORT_SQL = f"""
SELECT symbol,
       CASE WHEN total_return IS NOT NULL THEN printf('%.2f%%', total_return * 100) END AS total_return,
       CASE WHEN annual_return IS NOT NULL THEN printf('%.2f%%', annual_return * 100) END AS annual_return,
       CASE WHEN annual_volatility IS NOT NULL
            THEN printf('%.2f%%', annual_volatility * 100) END AS annual_volatility,
       CASE WHEN sharpe_ratio IS NOT NULL THEN printf('%.2f', sharpe_ratio) END AS sharpe,
       CASE WHEN max_drawdown IS NOT NULL THEN printf('%.2f%%', max_drawdown * 100) END AS max_drawdown
FROM ({RISK_SUMMARY_SQL})
"""

RISK_BY_EXCHANGE_SQL = f"""
SELECT l.exchange, l.asset_kind, count(*) AS symbols,
       avg(s.annual_return) AS mean_annual_return,
       avg(s.annual_volatility) AS mean_annual_volatility,
       avg(s.sharpe_ratio) AS mean_sharpe_ratio, min(s.max_drawdown) AS worst_drawdown
FROM ({RISK_SUMMARY_SQL}) s LEFT JOIN listings l USING (symbol)
GROUP BY l.exchange, l.asset_kind
"""

RETURN_HISTOGRAM_SQL = f"""
WITH k AS (SELECT *, count(*) OVER (PARTITION BY symbol) AS n FROM ({STATISTIC_ROWS_SQL})),
kk AS (SELECT symbol, r FROM k WHERE n >= 10),
m AS (SELECT symbol, min(r) AS mn, max(r) AS mx FROM kk GROUP BY symbol),
rng AS (SELECT symbol, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
               CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM m),
grid AS (
  SELECT symbol, b AS bin, lo + (b - 1) * ((hi - lo) / 50) AS bin_low,
         lo + b * ((hi - lo) / 50) AS bin_high, hi
  FROM rng, range(1, 51) t(b))
SELECT g.symbol, CAST(g.bin AS INTEGER) AS bin, g.bin_low, g.bin_high, count(k.r) AS count
FROM grid g LEFT JOIN kk k
  ON k.symbol = g.symbol AND k.r >= g.bin_low AND (k.r < g.bin_high OR (g.bin = 50 AND k.r <= g.hi))
GROUP BY g.symbol, g.bin, g.bin_low, g.bin_high
"""

VOLATILITY_HISTOGRAM_SQL = f"""
WITH v AS (SELECT annual_volatility AS v FROM ({RISK_SUMMARY_SQL}) WHERE annual_volatility IS NOT NULL),
m AS (SELECT min(v) AS mn, max(v) AS mx FROM v),
rng AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
               CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM m WHERE mn IS NOT NULL),
grid AS (SELECT b AS bin, lo + (b - 1) * ((hi - lo) / 20) AS bin_low,
                lo + b * ((hi - lo) / 20) AS bin_high, hi FROM rng, range(1, 21) t(b))
SELECT CAST(g.bin AS INTEGER) AS bin, g.bin_low, g.bin_high, count(v.v) AS count
FROM grid g LEFT JOIN v
  ON v.v >= g.bin_low AND (v.v < g.bin_high OR (g.bin = 20 AND v.v <= g.hi))
GROUP BY g.bin, g.bin_low, g.bin_high
"""

RETURN_DENSITY_SQL = f"""
WITH k AS (SELECT symbol, r FROM ({STATISTIC_ROWS_SQL})),
s AS (SELECT symbol, count(*) AS n, stddev_samp(r) AS sd, min(r) AS lo, max(r) AS hi
      FROM k GROUP BY symbol HAVING count(*) >= 2 AND stddev_samp(r) > 0),
g AS (SELECT symbol, i AS point, lo + i * (hi - lo) / 199 AS x, n, sd * pow(n, -0.2) AS h, lo, hi
      FROM s, range(0, 200) t(i))
SELECT g.symbol, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * ((g.x - k.r) / g.h) * ((g.x - k.r) / g.h)))
         / (g.n * g.h * sqrt(2 * pi())) * (g.n * (g.hi - g.lo) / 50) AS density
FROM g JOIN k USING (symbol)
GROUP BY g.symbol, g.point, g.x, g.n, g.h, g.lo, g.hi
"""

# Beta and correlation with one index fund over the dates on which both have a return.
INDEX_BETA_SQL = f"""
WITH r AS (SELECT symbol, trade_date, r FROM ({DAILY_RETURNS_SQL}) WHERE r IS NOT NULL),
p AS (SELECT a.symbol, a.r, b.r AS m FROM r a JOIN r b USING (trade_date)
      WHERE b.symbol = '900301hsETF' AND a.symbol <> '900301hsETF')
SELECT symbol, count(*) AS days,
       CASE WHEN min(m) < max(m) THEN covar_pop(r, m) / var_pop(m) END AS beta,
       CASE WHEN min(m) < max(m) AND min(r) < max(r) THEN corr(r, m) END AS correlation
FROM p GROUP BY symbol HAVING count(*) >= 2
"""
