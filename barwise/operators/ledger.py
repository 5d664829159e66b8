"""Account ledgers replayed from the agents' logged actions.

Whether a buy fills depends on the cash left by earlier fills, so the ledger is
a sequential fold and cannot be a running sum.  The parallelism is over runs:
steps are partitioned by ``run_id`` and sorted, and a small pandas function folds
many whole runs (each at most a few thousand steps, one per bar) at a time.
Everything around the fold (cleaning, price lookup, features, summaries) is
column expressions and windows.

Prices come from an as-of lookup: the close of the step's bar, or the last
positive close of an earlier bar when that close is null, zero or missing.  The
lookup is a window over each symbol's timeline of bars plus the distinct dates
the actions refer to, so it costs one sort of per-symbol calendar data however
many runs trade the symbol.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.columns import normalised_action, running
from barwise.operators.ranking import ranked
from barwise.session import ship_code

ACTIONS = ["buy", "sell", "hold"]
ACTIONS_BY_CODE = ["hold", "buy", "sell"]  # codes 0, 1, 2 of the one-share agent
UNIT_SHARE = "unit_share"  # buy or sell one share per step
ALL_IN = "all_in"          # buy with all cash, sell the whole holding


def split_action_log(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean log (one buy/sell/hold per run and step) and the quarantined rows.

    Rows logged twice are identical, so a distinct over the logged columns keeps
    one copy per (run_id, step); it is a hash aggregation whose map-side step
    collapses copies before the shuffle.
    """
    word = normalised_action(F.col("action"))
    once = actions.select("symbol", "run_id", "step", "trade_date", "action").distinct() \
        .withColumn("_word", word)
    known = F.coalesce(F.col("_word").isin(ACTIONS), F.lit(False))
    clean = once.where(known).select("symbol", "run_id", "step", "trade_date",
                                     F.col("_word").alias("action"))
    reason = F.when(F.col("action").isNull(), "null action") \
              .otherwise(F.concat(F.lit("unknown action: "), F.col("_word")))
    quarantine = once.where(~known).select("symbol", "run_id", "step", "trade_date",
                                           "action", reason.alias("reason"))
    return clean, quarantine


def logged_steps(actions: DataFrame) -> DataFrame:
    """Logged steps with their action trimmed and lower-cased, unknown words as hold.

    Rows logged twice are identical copies, so they are not removed here: the
    replay drops them inside each run's group, which saves a shuffle of the
    whole log for a distinct.
    """
    word = normalised_action(F.col("action"))
    return actions.select("symbol", "run_id", "step", "trade_date",
                          F.when(word.isin(ACTIONS), word).otherwise("hold").alias("action"))


def action_context(bars: DataFrame, keys: DataFrame) -> DataFrame:
    """Price, bar and next bar for each distinct (symbol, trade_date) of ``keys``.

    ``price`` is the last positive close on or before the date; ``next_*`` are
    the values of the symbol's first bar after the date, and ``next_price`` the
    price on that bar by the same rule.
    """
    vals = ["open", "high", "low", "close", "volume"]
    bar_rows = bars.select("symbol", "trade_date", F.lit(0).alias("_src"), *vals)
    key_rows = keys.select("symbol", "trade_date", F.lit(1).alias("_src"),
                           *[F.lit(None).cast(bars.schema[c].dataType).alias(c) for c in vals])
    t = bar_rows.unionByName(key_rows)
    asc = Window.partitionBy("symbol").orderBy("trade_date", "_src")
    desc = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc(), F.col("_src").desc())
    is_bar = F.col("_src") == 0
    t = t.withColumn("_price", F.last(F.when(is_bar & (F.col("close") > 0), F.col("close")),
                                      ignorenulls=True).over(running(asc)))
    bar = F.when(is_bar, F.struct(F.col("trade_date").alias("d"), *vals,
                                  F.col("_price").alias("price")))
    t = (t.withColumn("_same", F.lag(bar).over(asc))
         .withColumn("_next", F.last(bar, ignorenulls=True)
                     .over(desc.rowsBetween(Window.unboundedPreceding, -1))))
    same = F.when(F.col("_same.d") == F.col("trade_date"), F.col("_same"))
    return t.where(~is_bar).select(
        "symbol", "trade_date", F.col("_price").alias("price"),
        *[same[c].alias(c) for c in vals],
        F.col("_next.d").alias("next_date"),
        *[F.col("_next")[c].alias(f"next_{c}") for c in vals],
        F.col("_next.price").alias("next_price"))


PRICE_CONTEXT = ["price", "next_price"]
# Bar values of the step's date, and of the symbol's next date as well; only the
# requested ones travel through the replay.
CURRENT_BAR = ["open", "high", "low", "close", "volume"]
BAR_CONTEXT = [*CURRENT_BAR, "next_open", "next_high", "next_low", "next_close", "next_volume"]


def priced_steps(actions: DataFrame, runs: DataFrame, bars: DataFrame,
                 context: list[str] | None = None) -> DataFrame:
    """Ledger steps with their price and the requested bar context of their date.

    The as-of lookup needs only the distinct (symbol, trade_date) pairs of the
    log, taken from two columns of the raw log with a map-side distinct.  The
    steps meet their prices first and their runs last: the run join, when it
    shuffles, leaves the steps partitioned by run_id, which the replay's
    grouping reuses, so the log is shuffled at most twice.
    """
    keep = PRICE_CONTEXT + [c for c in (context or []) if c not in PRICE_CONTEXT]
    keys = actions.select("symbol", "trade_date").distinct()
    ctx = action_context(bars, keys).select("symbol", "trade_date", *keep)
    priced = logged_steps(actions).join(ctx, ["symbol", "trade_date"], "left")
    return priced.join(runs.select("run_id", "env", "initial_cash"), "run_id")


LEDGER_FIELDS = [
    T.StructField("cash_before", T.DoubleType()),
    T.StructField("shares_before", T.LongType()),
    T.StructField("cash", T.DoubleType()),
    T.StructField("shares", T.LongType()),
    T.StructField("asset", T.DoubleType()),
    T.StructField("reward", T.DoubleType()),
    T.StructField("done", T.BooleanType()),
]


def traded(action: str, price: float, cash: float, shares: int, unit: bool) -> tuple[float, int]:
    """Cash and shares after an action at a price.

    With ``unit``, one share is bought when cash > price (strictly) and one sold when
    any is held.  Otherwise round((cash - cash mod price) / price) shares are bought
    and the whole holding is sold.
    """
    if action == "buy":
        if unit:
            return (cash - price, shares + 1) if cash > price else (cash, shares)
        bought = int(round((cash - cash % price) / price))
        return cash - bought * price, shares + bought
    if action == "sell" and shares > 0:
        return (cash + price, shares - 1) if unit else (cash + shares * price, 0)
    return cash, shares


def fold_runs(steps: pd.DataFrame) -> pd.DataFrame:
    """Replay whole runs whose rows are in order of run and step.

    A step logged twice appears twice with identical values and is replayed once.  A
    step without a price trades nothing.  The loop runs on plain Python floats, which
    is several times faster than NumPy scalars for this sequential arithmetic.
    """
    run, step = steps["run_id"].to_numpy(), steps["step"].to_numpy()
    begins = np.ones(len(steps), dtype=bool)
    begins[1:] = run[1:] != run[:-1]
    kept = begins.copy()
    kept[1:] |= step[1:] != step[:-1]
    steps, begins = steps[kept], begins[kept]
    initial = steps["initial_cash"].to_numpy(dtype="f8")
    prices = steps["price"].to_numpy(dtype="f8", na_value=np.nan)
    cash_before, shares_before, cash_after, shares_after = [], [], [], []
    cash, shares = 0.0, 0
    for first, start, unit, act, price in zip(
            begins.tolist(), initial.tolist(), (steps["env"] == UNIT_SHARE).tolist(),
            steps["action"].tolist(), prices.tolist()):
        if first:
            cash, shares = start, 0
        cash_before.append(cash)
        shares_before.append(shares)
        if price == price and act != "hold":
            cash, shares = traded(act, price, cash, shares, unit)
        cash_after.append(cash)
        shares_after.append(shares)
    held = np.array(shares_after, dtype="i8")
    asset = np.array(cash_after, dtype="f8") + held * prices
    return steps.assign(
        cash_before=np.array(cash_before, dtype="f8"), shares_before=np.array(shares_before, dtype="i8"),
        cash=np.array(cash_after, dtype="f8"), shares=held, asset=asset, reward=asset - initial,
        done=np.append(begins[1:], True))


def in_run_order(rows: DataFrame) -> DataFrame:
    """Rows partitioned by run and sorted by run and step."""
    return rows.repartition("run_id").sortWithinPartitions("run_id", F.col("step").asc_nulls_last())


def over_whole_runs(fold: Callable[[pd.DataFrame], pd.DataFrame]
                    ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Apply ``fold`` to batches of rows in run order, keeping every run in one piece.

    Many short runs share a call.  The last run of a batch waits for the next one.
    """

    def folded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if rest is None else pd.concat((rest, batch), ignore_index=True)
            runs = rows["run_id"].to_numpy()
            cut = int(np.searchsorted(runs, runs[-1]))
            if cut:
                yield fold(rows.iloc[:cut])
            rest = rows.iloc[cut:]
        if rest is not None:
            yield fold(rest)

    return folded


def replay(steps: DataFrame) -> DataFrame:
    """Fold every run's priced steps into account rows.

    A run is bounded by its episode (one step per bar), so little is held at a time
    however many runs trade a hot symbol.
    """
    ship_code()
    schema = T.StructType([*steps.schema.fields, *LEDGER_FIELDS])
    return in_run_order(steps).mapInPandas(over_whole_runs(fold_runs), schema)


def ledger(actions: DataFrame, runs: DataFrame, bars: DataFrame,
           env: str | None = None, context: list[str] | None = None) -> DataFrame:
    """Replayed account rows of all runs, or of the runs of one env.

    Only the price columns and the requested ``context`` columns travel through
    the fold, which keeps the Arrow transfer to the Python workers narrow.
    """
    if env is not None:
        runs = runs.where(F.col("env") == env)
    return replay(priced_steps(actions, runs, bars, context))


LEDGER_COLUMNS = ["symbol", "run_id", "step", "trade_date", "action", "price", "cash",
                  "shares", "asset", "reward", "done"]


def account_statement(rows: DataFrame) -> DataFrame:
    """Cash and holdings after each step, valued at the next bar's price."""
    return rows.select("run_id", "step", "cash", "shares", "next_price",
                       (F.col("cash") + F.col("shares") * F.col("next_price"))
                       .alias("statement_value"))


def run_summary(rows: DataFrame) -> DataFrame:
    """Final asset, summed reward and profit per run.

    The summed reward is not the profit: each step's reward is the profit to
    date, so it is counted again on every later step.
    """
    return (rows.groupBy("run_id", "symbol", "env", "initial_cash")
            .agg(F.count(F.lit(1)).alias("steps"),
                 F.max_by("asset", "step").alias("final_asset"),
                 F.sum("reward").alias("total_reward"))
            .select("run_id", "symbol", "env", "steps", "final_asset", "total_reward",
                    (F.col("final_asset") - F.col("initial_cash")).alias("profit")))


SUMMARY_SCHEMA = ("run_id long, symbol string, env string, steps long, final_asset double, "
                  "total_reward double, profit double")


def summarised_runs(steps: pd.DataFrame) -> pd.DataFrame:
    """Replay whole runs and keep one row of each."""
    rows = fold_runs(steps)
    last, runs = rows[rows["done"]], rows.groupby("run_id", sort=False)
    return last[["run_id", "symbol", "env"]].assign(
        steps=runs.size().to_numpy(), final_asset=last["asset"],
        total_reward=runs["reward"].sum(min_count=1).to_numpy(), profit=last["reward"])


def ledger_summary(actions: DataFrame, runs: DataFrame, bars: DataFrame) -> DataFrame:
    """``run_summary`` of all runs, with one row per run leaving the replay."""
    ship_code()
    steps = priced_steps(actions, runs, bars).select(
        "run_id", "symbol", "env", "initial_cash", "step", "action", "price")
    return in_run_order(steps).mapInPandas(over_whole_runs(summarised_runs), SUMMARY_SCHEMA)


def run_leaderboard(summary: DataFrame) -> DataFrame:
    """Runs of each (symbol, env) ranked by final asset, ties by run_id."""
    rows = summary.select("symbol", "env", "run_id", "final_asset", "profit")
    return ranked(rows, ["symbol", "env"], [F.col("final_asset").desc(), F.col("run_id").asc()])


def _state(env: F.Column, prefix: str, shares: str, cash: str) -> F.Column:
    unit = F.array(*[F.col(f"{prefix}{c}") for c in ["open", "high", "low", "close"]],
                   F.col(shares).cast("double"), F.col(cash))
    both = F.array(F.col(f"{prefix}close"), F.col(f"{prefix}volume").cast("double"))
    return F.when(env == UNIT_SHARE, unit).otherwise(both)


def state_features(rows: DataFrame) -> DataFrame:
    """The observation before each step's trade.

    unit_share: [open, high, low, close, shares, cash] with the account before
    the trade; all_in: [close, volume].  A missing bar value is a null element.
    """
    return rows.select("run_id", "step",
                       _state(F.col("env"), "", "shares_before", "cash_before").alias("state"))


def transitions(rows: DataFrame, with_env: bool = False) -> DataFrame:
    """(state, action, reward, next_state, done) per step for offline learning.

    next_state is the observation of the symbol's next bar with the account
    after this step's trade.  ``with_env`` keeps the run's env, which decides
    the state layout.
    """
    return rows.select(
        "symbol", *(["env"] if with_env else []), "run_id", "step",
        _state(F.col("env"), "", "shares_before", "cash_before").alias("state"),
        "action", "reward",
        _state(F.col("env"), "next_", "shares", "cash").alias("next_state"),
        "done")
