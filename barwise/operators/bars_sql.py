"""Reference SQL for the bar-feed operators (DuckDB, tables as views of their names)."""

from barwise.operators.risk_sql import CURRENT_BARS_SQL

UPSERT_DAILY_BARS_SQL = CURRENT_BARS_SQL

BARS_AS_OF_SQL = """
SELECT symbol, trade_date, open, high, low, close, volume, ingested_at
FROM daily_bars
WHERE ingested_at <= TIMESTAMP '2025-06-30 00:00:00' AT TIME ZONE 'UTC'
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC) = 1
"""

BAR_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT symbol, trade_date, count(*) AS rows FROM daily_bars GROUP BY symbol, trade_date),
u AS (
  SELECT symbol, trade_date, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM daily_bars) GROUP BY symbol, trade_date),
per_date AS (SELECT d.*, u.distinct_rows FROM d JOIN u USING (symbol, trade_date)),
f AS (
  SELECT symbol, count(*) AS rows,
    count(*) FILTER (WHERE ingested_at >= (CAST(trade_date AS TIMESTAMP) + INTERVAL 2 DAY)
                                            AT TIME ZONE 'UTC') AS late_rows,
    count(*) FILTER (WHERE open IS NULL) AS null_open,
    count(*) FILTER (WHERE close IS NULL) AS null_close,
    count(*) FILTER (WHERE volume IS NULL) AS null_volume,
    count(*) FILTER (WHERE high < low OR (open IS NOT NULL AND (open < low OR open > high))
                     OR (close IS NOT NULL AND (close < low OR close > high))) AS bad_range,
    count(*) FILTER (WHERE close <= 0) AS non_positive_close,
    min(trade_date) AS first_date, max(trade_date) AS last_date
  FROM daily_bars GROUP BY symbol),
p AS (
  SELECT symbol, sum(rows - distinct_rows) AS repeated_rows,
         count(*) FILTER (WHERE distinct_rows >= 2) AS corrected_dates
  FROM per_date GROUP BY symbol)
SELECT f.symbol, f.rows, CAST(p.repeated_rows AS BIGINT) AS repeated_rows, p.corrected_dates,
       f.late_rows, f.null_open, f.null_close, f.null_volume, f.bad_range, f.non_positive_close,
       f.first_date, f.last_date
FROM f JOIN p USING (symbol)
"""

LIST_SYMBOLS_SQL = """
WITH s AS (SELECT symbol, count(DISTINCT trade_date) AS bars, min(trade_date) AS first_date,
                  max(trade_date) AS last_date FROM daily_bars GROUP BY symbol)
SELECT s.symbol, trim(l.name) AS name, l.exchange, l.asset_kind, s.bars, s.first_date, s.last_date
FROM s LEFT JOIN listings l USING (symbol)
"""

PRICE_HISTORY_SQL = f"""
SELECT symbol, trade_date, open, high, low, close, volume FROM ({CURRENT_BARS_SQL})
WHERE symbol IN ('900301hsETF', '900905zzETF', '901050kcETF')
  AND trade_date >= DATE '2020-01-01' AND trade_date < DATE '2025-04-07'
"""

BAR_POSITIONS_SQL = f"""
SELECT symbol, trade_date,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS INTEGER) AS idx,
       CAST(count(*) OVER (PARTITION BY symbol) AS INTEGER) AS bars, close
FROM ({CURRENT_BARS_SQL})
"""
