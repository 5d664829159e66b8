"""Reference SQL for the replayed ledgers (DuckDB, tables as views of their names).

The account fold is stated as a recursive CTE: each iteration applies one step
of every run to the account left by the previous step.
"""

from barwise.operators.risk_sql import CURRENT_BARS_SQL

# Current bars with the price rule: the last positive close on or before the bar.
PRICED_BARS_SQL = f"""
SELECT symbol, trade_date, open, high, low, close, volume,
       last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS) OVER (
         PARTITION BY symbol ORDER BY trade_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
FROM ({CURRENT_BARS_SQL})
"""

STEPS_SQL = f"""
SELECT a.symbol, a.run_id, a.step, a.trade_date,
       CASE WHEN lower(trim(a.action)) IN ('buy', 'sell', 'hold') THEN lower(trim(a.action))
            ELSE 'hold' END AS action,
       r.env, r.initial_cash, p.price
FROM (SELECT * FROM agent_actions
      QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at) = 1) a
JOIN agent_runs r USING (run_id)
ASOF LEFT JOIN ({PRICED_BARS_SQL}) p ON a.symbol = p.symbol AND a.trade_date >= p.trade_date
"""


def _cash_after(cb: str, sb: str) -> str:
    return f"""CASE WHEN o.price IS NULL THEN {cb}
     WHEN o.action = 'buy' AND o.env = 'unit_share' AND {cb} > o.price THEN {cb} - o.price
     WHEN o.action = 'buy' AND o.env = 'all_in'
       THEN {cb} - round(({cb} - {cb} % o.price) / o.price) * o.price
     WHEN o.action = 'sell' AND {sb} > 0 AND o.env = 'unit_share' THEN {cb} + o.price
     WHEN o.action = 'sell' AND {sb} > 0 AND o.env = 'all_in' THEN {cb} + {sb} * o.price
     ELSE {cb} END"""


def _shares_after(cb: str, sb: str) -> str:
    return f"""CASE WHEN o.price IS NULL THEN {sb}
     WHEN o.action = 'buy' AND o.env = 'unit_share' AND {cb} > o.price THEN {sb} + 1
     WHEN o.action = 'buy' AND o.env = 'all_in'
       THEN {sb} + CAST(round(({cb} - {cb} % o.price) / o.price) AS BIGINT)
     WHEN o.action = 'sell' AND {sb} > 0 AND o.env = 'unit_share' THEN {sb} - 1
     WHEN o.action = 'sell' AND {sb} > 0 AND o.env = 'all_in' THEN CAST(0 AS BIGINT)
     ELSE {sb} END"""


LEDGER_SQL = f"""
WITH RECURSIVE
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY step) - 1 AS k,
         count(*) OVER (PARTITION BY run_id) AS cnt
  FROM ({STEPS_SQL})),
rec AS (
  SELECT run_id, CAST(0 AS BIGINT) AS k, initial_cash AS cash_before,
         CAST(0 AS BIGINT) AS shares_before
  FROM ordered WHERE k = 0
  UNION ALL
  SELECT run_id, k + 1, cash, shares FROM (
    SELECT r.run_id, r.k, o.cnt,
           {_cash_after("r.cash_before", "r.shares_before")} AS cash,
           {_shares_after("r.cash_before", "r.shares_before")} AS shares
    FROM rec r JOIN ordered o ON o.run_id = r.run_id AND o.k = r.k) t
  WHERE k + 1 < cnt),
led AS (
  SELECT o.*, r.cash_before, r.shares_before,
         {_cash_after("r.cash_before", "r.shares_before")} AS cash,
         {_shares_after("r.cash_before", "r.shares_before")} AS shares
  FROM ordered o JOIN rec r ON o.run_id = r.run_id AND o.k = r.k)
SELECT *, cash + shares * price AS asset, cash + shares * price - initial_cash AS reward,
       k = cnt - 1 AS done
FROM led
"""

_LEDGER_OUT = ("symbol, run_id, step, trade_date, action, price, cash, shares, asset, reward, "
               "done")

LEDGER_UNIT_SQL = f"SELECT {_LEDGER_OUT} FROM ({LEDGER_SQL}) WHERE env = 'unit_share'"

LEDGER_ALL_IN_SQL = f"SELECT {_LEDGER_OUT} FROM ({LEDGER_SQL}) WHERE env = 'all_in'"

ACCOUNT_STATEMENT_SQL = f"""
SELECT l.run_id, l.step, l.cash, l.shares, n.price AS next_price,
       l.cash + l.shares * n.price AS statement_value
FROM ({LEDGER_SQL}) l
ASOF LEFT JOIN ({PRICED_BARS_SQL}) n ON l.symbol = n.symbol AND n.trade_date > l.trade_date
"""

RUN_SUMMARY_SQL = f"""
SELECT run_id, symbol, env, count(*) AS steps, arg_max(asset, step) AS final_asset,
       sum(reward) AS total_reward, arg_max(asset, step) - any_value(initial_cash) AS profit
FROM ({LEDGER_SQL}) GROUP BY run_id, symbol, env
"""

RUN_LEADERBOARD_SQL = f"""
SELECT symbol, env, run_id, final_asset, profit,
       CAST(row_number() OVER (PARTITION BY symbol, env ORDER BY final_asset DESC, run_id)
            AS INTEGER) AS rank
FROM ({RUN_SUMMARY_SQL})
"""

_WITH_BARS = f"""
SELECT l.*, b.open, b.high, b.low, b.close, b.volume,
       n.open AS next_open, n.high AS next_high, n.low AS next_low, n.close AS next_close,
       n.volume AS next_volume
FROM ({LEDGER_SQL}) l
LEFT JOIN ({CURRENT_BARS_SQL}) b ON b.symbol = l.symbol AND b.trade_date = l.trade_date
ASOF LEFT JOIN ({CURRENT_BARS_SQL}) n ON l.symbol = n.symbol AND n.trade_date > l.trade_date
"""


def _state(prefix: str, shares: str, cash: str) -> str:
    return f"""CASE WHEN env = 'unit_share'
  THEN [{prefix}open, {prefix}high, {prefix}low, {prefix}close, CAST({shares} AS DOUBLE), {cash}]
  ELSE [{prefix}close, CAST({prefix}volume AS DOUBLE)] END"""


STATE_FEATURES_SQL = f"""
SELECT run_id, step, {_state("", "shares_before", "cash_before")} AS state FROM ({_WITH_BARS})
"""

TRANSITIONS_SQL = f"""
SELECT symbol, run_id, step, {_state("", "shares_before", "cash_before")} AS state, action, reward,
       {_state("next_", "shares", "cash")} AS next_state, done
FROM ({_WITH_BARS})
"""

CLEAN_ACTION_LOG_SQL = """
SELECT symbol, run_id, step, trade_date, lower(trim(action)) AS action
FROM (SELECT * FROM agent_actions
      QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at) = 1)
WHERE lower(trim(action)) IN ('buy', 'sell', 'hold')
"""

SESSION_STEPS_SQL = """
SELECT DISTINCT a.run_id, a.step, r.symbol, r.env, r.agent, r.started_at
FROM agent_actions a JOIN agent_runs r USING (run_id)
"""

RECENT_TRANSITIONS_SQL = f"""
SELECT symbol, env, agent, run_id, step, CAST(recency AS INTEGER) AS recency FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, env, agent
                               ORDER BY started_at DESC, run_id DESC, step DESC) AS recency
  FROM ({SESSION_STEPS_SQL}))
WHERE recency <= 2000
"""

EXPLORATION_SCHEDULE_SQL = f"""
SELECT symbol, env, agent, run_id, step, i,
       pow(0.995, least(greatest(0, i - 31), 919)) AS epsilon
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, env, agent
                                   ORDER BY started_at, run_id, step) - 1 AS i
      FROM ({SESSION_STEPS_SQL}))
"""


def _outputs(layer: int, x: str) -> str:
    """weights x + bias of a layer, the weights stored row by row."""
    return (f"list_transform(b{layer}, lambda b, i: b + list_dot_product("
            f"w{layer}[(i - 1) * len({x}) + 1 : i * len({x})], {x}))")


def _values(state: str) -> str:
    """The action values of a state, null if the state misses a value."""
    return f"""CASE WHEN len(list_filter({state}, lambda v: v IS NULL)) = 0 THEN (
  SELECT {_outputs(2, "h1")} FROM (
    SELECT list_transform({_outputs(1, "h0")}, lambda v: greatest(0, v)) AS h1, h0 FROM (
      SELECT list_transform({_outputs(0, f"filled_{state}")}, lambda v: greatest(0, v)) AS h0))) END"""


# Temporal-difference errors of the logged steps by the network of each step's run.
TD_TARGETS_FIXED_SQL = f"""
WITH n AS (
  SELECT run_id, {", ".join(f"any_value(weights) FILTER (layer = {i}) AS w{i}, any_value(bias) FILTER (layer = {i}) AS b{i}" for i in range(3))}
  FROM value_networks GROUP BY run_id),
t AS (SELECT t.*, r.env, n.* EXCLUDE (run_id),
             list_transform(state, lambda v: coalesce(v, 0)) AS filled_state,
             list_transform(next_state, lambda v: coalesce(v, 0)) AS filled_next_state
      FROM ({TRANSITIONS_SQL}) t
      JOIN n ON n.run_id = t.run_id JOIN agent_runs r ON r.run_id = t.run_id),
v AS (SELECT *, {_values("state")} AS q, {_values("next_state")} AS q_next FROM t),
s AS (
  SELECT run_id, step,
         q[list_position(CASE WHEN env = 'unit_share' THEN ['hold', 'buy', 'sell']
                              ELSE ['buy', 'sell', 'hold'] END, action)] AS value,
         CASE WHEN done THEN reward ELSE reward + 0.99 * list_max(q_next) END AS target
  FROM v)
SELECT *, (target - value) ** 2 AS squared_error FROM s
"""
