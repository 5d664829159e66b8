"""Reference SQL for scaling, windows and splits (DuckDB, tables as views of their names)."""

from barwise.operators.risk_sql import CURRENT_BARS_SQL

# Current bars with a non-null close, numbered per symbol, with the series length.
CLOSE_SERIES_SQL = f"""
SELECT symbol, trade_date, close,
       row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS idx,
       count(*) OVER (PARTITION BY symbol) AS n
FROM ({CURRENT_BARS_SQL}) WHERE close IS NOT NULL
"""

SCALED_SERIES_SQL = f"""
WITH s AS ({CLOSE_SERIES_SQL}),
m AS (SELECT *, min(close) OVER (PARTITION BY symbol) AS lo,
                max(close) OVER (PARTITION BY symbol) AS hi FROM s)
SELECT *, (close - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END AS scaled FROM m
"""

MINMAX_SCALE_SQL = f"""
SELECT symbol, trade_date, close, scaled, lo, hi FROM ({SCALED_SERIES_SQL})
"""


def windows_sql(lookback: int, value: str = "close", series: str = CLOSE_SERIES_SQL) -> str:
    """Rows of ``series`` with the ``lookback`` earlier values of ``value`` as features."""
    return f"""
SELECT *, CASE WHEN idx >= {lookback} THEN list({value}) OVER (
            PARTITION BY symbol ORDER BY idx
            ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING) END AS features,
       lead(trade_date) OVER (PARTITION BY symbol ORDER BY idx) AS report_date
FROM ({series})
"""


SLIDING_SAMPLES_SQL = f"""
SELECT symbol, trade_date, CAST(idx AS INTEGER) AS label_idx, features, close AS label
FROM ({windows_sql(60)}) WHERE idx >= 60
"""

SLIDING_SAMPLES_TRIMMED_SQL = f"""
SELECT symbol, trade_date, report_date, features, close AS label
FROM ({windows_sql(60)}) WHERE idx >= 60 AND report_date IS NOT NULL
"""

SPLIT_SAMPLES_SQL = f"""
SELECT symbol, trade_date, close AS label,
       CASE WHEN idx - 5 < floor(0.8 * (n - 5)) THEN 'train' ELSE 'test' END AS split
FROM ({CLOSE_SERIES_SQL}) WHERE idx >= 5
"""

SPLIT_WITH_OVERLAP_SQL = f"""
SELECT symbol, trade_date, features, close AS label,
       CASE WHEN idx < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM ({windows_sql(60)}) WHERE idx >= 60 AND floor(0.8 * n) > 60
"""

SPLIT_BY_CUTOFF_SQL = f"""
SELECT symbol, trade_date, report_date, close AS label,
       CASE WHEN report_date >= DATE '2024-01-01' THEN 'test' ELSE 'train' END AS split
FROM ({windows_sql(60)}) WHERE idx >= 60 AND report_date IS NOT NULL
"""

FIRST_BAR_FROM_SQL = f"""
SELECT symbol, min(trade_date) AS trade_date, CAST(min(idx) AS INTEGER) AS idx
FROM ({CLOSE_SERIES_SQL}) WHERE trade_date >= DATE '2024-01-01' GROUP BY symbol
"""

SPLIT_ROWS_SQL = f"""
SELECT symbol, trade_date, open, high, low, close, volume,
       CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1
                 < floor(0.8 * count(*) OVER (PARTITION BY symbol)) THEN 'train' ELSE 'test' END
         AS split
FROM ({CURRENT_BARS_SQL})
"""

WRITE_SPLITS_SQL = SPLIT_ROWS_SQL

SPLIT_COUNTS_SQL = f"""
SELECT symbol, split, count(*) AS rows FROM ({SPLIT_ROWS_SQL}) GROUP BY symbol, split
"""

DIRECTION_SAMPLES_SQL = f"""
WITH c AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM ({CURRENT_BARS_SQL})),
r AS (SELECT *, c / nullif(lag(c) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS r
      FROM c),
l AS (
  SELECT symbol, trade_date, r,
         lag(r, 1) OVER w AS return_lag_1, lag(r, 2) OVER w AS return_lag_2,
         lag(r, 3) OVER w AS return_lag_3, lag(r, 4) OVER w AS return_lag_4,
         lag(r, 5) OVER w AS return_lag_5,
         CASE WHEN lead(r) OVER w > 0 THEN 1 ELSE 0 END AS target
  FROM r WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, trade_date, return_lag_1, return_lag_2, return_lag_3, return_lag_4, return_lag_5,
       [return_lag_1, return_lag_2, return_lag_3, return_lag_4, return_lag_5] AS features,
       CAST(target AS INTEGER) AS target
FROM l
WHERE r IS NOT NULL AND return_lag_1 IS NOT NULL AND return_lag_2 IS NOT NULL
  AND return_lag_3 IS NOT NULL AND return_lag_4 IS NOT NULL AND return_lag_5 IS NOT NULL
"""


def _z(i: int) -> str:
    c = f"return_lag_{i}"
    sd = f"stddev_pop({c}) OVER (PARTITION BY symbol)"
    return f"({c} - avg({c}) OVER (PARTITION BY symbol)) / CASE WHEN {sd} = 0 THEN 1 ELSE {sd} END"


STANDARDIZE_SQL = f"""
SELECT symbol, trade_date, [{", ".join(_z(i) for i in range(1, 6))}] AS features, target
FROM ({DIRECTION_SAMPLES_SQL})
"""

LATEST_WINDOW_SQL = f"""
SELECT symbol, max(trade_date) AS last_date, arg_max(close, idx) AS last_close,
       list(scaled ORDER BY idx) AS features
FROM ({SCALED_SERIES_SQL}) WHERE n >= 60 AND idx >= n - 60 GROUP BY symbol
"""

# Trimmed scaled windows of every pooled model's symbols; the lookback is the
# model's own, so the features are a correlated list over the scaled series.
POOLED_SAMPLES_SQL = f"""
WITH sc AS ({SCALED_SERIES_SQL}),
s AS (SELECT *, lead(trade_date) OVER (PARTITION BY symbol ORDER BY idx) AS report_date FROM sc),
m AS (SELECT model_id, lookback, test_start, unnest(symbols) AS symbol,
             unnest(generate_series(0, len(symbols) - 1)) AS symbol_id
      FROM model_runs WHERE kind = 'lstm_pooled')
SELECT m.model_id, s.symbol, CAST(m.symbol_id AS INTEGER) AS symbol_id, s.trade_date,
       s.report_date,
       (SELECT list(p.scaled ORDER BY p.idx) FROM sc p
        WHERE p.symbol = s.symbol AND p.idx BETWEEN s.idx - m.lookback AND s.idx - 1) AS features,
       s.scaled AS label,
       CASE WHEN m.test_start IS NOT NULL AND s.report_date >= m.test_start
            THEN 'test' ELSE 'train' END AS split
FROM s JOIN m ON s.symbol = m.symbol
WHERE s.idx >= m.lookback AND s.report_date IS NOT NULL
"""

# Windows of 60 bars over close and volume, the next close as label.
MULTIVARIATE_SAMPLES_SQL = f"""
WITH s AS (
  SELECT symbol, trade_date, close, [close, CAST(volume AS DOUBLE)] AS bar,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS idx
  FROM ({CURRENT_BARS_SQL}) WHERE close IS NOT NULL AND volume IS NOT NULL)
SELECT * FROM (
  SELECT symbol, trade_date, CAST(idx AS INTEGER) AS label_idx,
         list(bar) OVER (PARTITION BY symbol ORDER BY idx ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS features,
         close AS label
  FROM s)
WHERE label_idx >= 60
"""
