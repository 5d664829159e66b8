"""Reference SQL for the price export parser (DuckDB, the line table as a view of its name).

Bars only: quarantined lines and rejected files are left out, as they are of
the typed bar table the ingest job returns.
"""

from barwise.operators.risk_sql import CURRENT_BARS_SQL, RISK_SUMMARY_SQL

# Typed bars of the export's line table, by the parsing rules of the ingest job.
INGEST_PRICE_FILES_SQL = r"""
WITH lines AS (
  SELECT DISTINCT path, line_no, text FROM price_files
  WHERE path LIKE 'prices/%.csv' AND strpos(substr(path, 8), '/') = 0),
head AS (
  SELECT path, list_transform(string_split(regexp_replace(text, '\r$', ''), ','),
           lambda x: CASE WHEN lower(trim(x)) = 'volumn' THEN 'volume' ELSE lower(trim(x)) END) AS names
  FROM lines WHERE line_no = 1),
ok AS (SELECT * FROM head WHERE list_contains(names, 'date') AND list_contains(names, 'close')),
body AS (
  SELECT l.path, l.line_no, regexp_extract(l.path, '([^/]+)\.csv$', 1) AS symbol,
         trim(regexp_replace(l.text, '\r$', '')) AS line, o.names
  FROM lines l JOIN ok o USING (path) WHERE l.line_no > 1),
raw AS (
  SELECT *, string_split(line, ',') AS f FROM body WHERE line <> ''),
fld AS (
  SELECT path, line_no, symbol, line,
         CASE WHEN list_position(names, 'date') > 0 THEN trim(f[list_position(names, 'date')]) END AS d,
         CASE WHEN list_position(names, 'open') > 0 THEN trim(f[list_position(names, 'open')]) END AS o,
         CASE WHEN list_position(names, 'high') > 0 THEN trim(f[list_position(names, 'high')]) END AS h,
         CASE WHEN list_position(names, 'low') > 0 THEN trim(f[list_position(names, 'low')]) END AS lo,
         CASE WHEN list_position(names, 'close') > 0 THEN trim(f[list_position(names, 'close')]) END AS c,
         CASE WHEN list_position(names, 'volume') > 0 THEN trim(f[list_position(names, 'volume')]) END AS v,
         list_position(names, 'open') > 0 AS has_o, list_position(names, 'high') > 0 AS has_h,
         list_position(names, 'low') > 0 AS has_lo, list_position(names, 'volume') > 0 AS has_v
  FROM raw),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(d, '%Y/%m/%d')::DATE
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')::DATE END AS trade_date,
    CASE WHEN regexp_full_match(o, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(o AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(h AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(lo, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(lo AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS volume
  FROM fld),
good AS (
  SELECT * FROM typed
  WHERE trade_date IS NOT NULL AND close IS NOT NULL
    AND (NOT has_o OR open IS NOT NULL) AND (NOT has_h OR high IS NOT NULL)
    AND (NOT has_lo OR low IS NOT NULL) AND (NOT has_v OR volume IS NOT NULL)),
single AS (
  SELECT symbol, trade_date FROM good GROUP BY symbol, trade_date HAVING count(DISTINCT line) = 1)
SELECT DISTINCT g.symbol, g.trade_date, g.open, g.high, g.low, g.close, g.volume
FROM good g JOIN single USING (symbol, trade_date)
"""

# Bars of the export against the current bars of its symbols.  A null in an export bar
# stands for a column that its file lacks.
RECONCILE_PRICE_FILES_SQL = f"""
WITH e AS ({INGEST_PRICE_FILES_SQL}),
t AS (SELECT * FROM ({CURRENT_BARS_SQL}) WHERE symbol IN (SELECT symbol FROM e)),
j AS (
  SELECT coalesce(e.symbol, t.symbol) AS symbol, coalesce(e.trade_date, t.trade_date) AS trade_date,
         e.symbol IS NULL AS no_export, t.symbol IS NULL AS no_table,
         list_filter([
           CASE WHEN e.open IS NOT NULL AND e.open IS DISTINCT FROM t.open THEN 'open' END,
           CASE WHEN e.high IS NOT NULL AND e.high IS DISTINCT FROM t.high THEN 'high' END,
           CASE WHEN e.low IS NOT NULL AND e.low IS DISTINCT FROM t.low THEN 'low' END,
           CASE WHEN e.close IS NOT NULL AND e.close IS DISTINCT FROM t.close THEN 'close' END,
           CASE WHEN e.volume IS NOT NULL AND e.volume IS DISTINCT FROM t.volume THEN 'volume' END],
           lambda x: x IS NOT NULL) AS names
  FROM e FULL JOIN t ON e.symbol = t.symbol AND e.trade_date = t.trade_date)
SELECT symbol, trade_date,
       CASE WHEN no_table THEN 'missing_in_table' WHEN no_export THEN 'missing_in_export'
            WHEN len(names) > 0 THEN 'different' ELSE 'equal' END AS status,
       CASE WHEN no_table OR no_export THEN CAST([] AS VARCHAR[]) ELSE names END AS differing
FROM j
"""

# The current bars, with those of the export in place of the table's.
MERGED_BARS_SQL = f"""
WITH e AS ({INGEST_PRICE_FILES_SQL})
SELECT * FROM e UNION ALL BY NAME
SELECT * EXCLUDE (ingested_at) FROM ({CURRENT_BARS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.symbol = t.symbol AND e.trade_date = t.trade_date)
"""

NIGHTLY_RISK_REFRESH_SQL = RISK_SUMMARY_SQL.replace(CURRENT_BARS_SQL, MERGED_BARS_SQL)
