"""Forecast evaluation: the long/short backtest and forecast error reports.

Forecast rows join each model's latest forecast per target date to the current
bar of that symbol and date.  The join is on (symbol, trade_date); the daily
backtest is then one window pass per (model_id, symbol) and every metric one
aggregation over that same partitioning, so the report shuffles twice: once
for the join and once into model/symbol groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import (BACKTEST_ANNUAL_DAYS, annualise, by_key, change, fixed_text,
                                       nonzero_span, percent_text, ratio, running)
from barwise.operators.bars import latest_version
from barwise.operators.ranking import ranked

MODEL_KEY = ["model_id", "symbol"]


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per (model_id, symbol, target_date) the forecast with the greatest scored_at."""
    return latest_version(forecasts, ["model_id", "symbol", "target_date"], "scored_at",
                          ["predicted"])


def forecast_rows(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Latest non-null forecasts beside the non-null current close of their date."""
    f = (latest_forecasts(forecasts).where(F.col("predicted").isNotNull())
         .select("model_id", "symbol", F.col("target_date").alias("trade_date"), "predicted"))
    actual = bars.where(F.col("close").isNotNull()).select(
        "symbol", "trade_date", F.col("close").alias("actual"))
    return f.join(actual, ["symbol", "trade_date"]).select(
        "model_id", "symbol", "trade_date", "actual", "predicted")


def backtest_daily(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The daily long/short backtest of forecast rows.

    signal is +1 when the forecast rises from the previous forecast, else -1 (so
    row 0 is short).  Today's strategy return is yesterday's signal times today's
    actual change.  The cumulative curves are running products of 1 + return,
    NULL where the return is NULL.
    """
    key = key or MODEL_KEY
    w = by_key(key)
    cum = running(w)
    s = (rows.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
         .withColumn("actual_change", change(F.col("actual"), w))
         .withColumn("predicted_change", change(F.col("predicted"), w))
         .withColumn("signal", F.when(F.col("predicted_change") > 0, 1).otherwise(-1)))
    s = s.withColumn("strategy_return", F.lag("signal").over(w) * F.col("actual_change"))

    def curve(x: str):
        return F.when(F.col(x).isNotNull(), F.product(F.lit(1.0) + F.col(x)).over(cum)
                      - F.lit(1.0))

    return s.select(*key, "trade_date", "idx", "actual", "predicted", "actual_change",
                    "predicted_change", "signal", "strategy_return",
                    curve("actual_change").alias("cum_market_return"),
                    curve("strategy_return").alias("cum_strategy_return"))


def portfolio_backtest(daily: DataFrame, kinds: DataFrame) -> DataFrame:
    """All positions of a model kind traded as one portfolio with equal weights, by day.

    ``daily`` are rows of ``backtest_daily``; ``kinds`` has model_id and kind.  Days are averaged
    before they meet in order, so the curves run over one row per kind and date.
    """
    held = daily.where(F.col("strategy_return").isNotNull()).join(kinds, "model_id")
    days = held.groupBy("kind", "trade_date").agg(
        F.count("*").alias("positions"), F.avg("actual_change").alias("market_return"),
        F.avg("strategy_return").alias("strategy_return"))
    w = running(by_key("kind"))
    return days.select("*", *[(F.product(F.lit(1.0) + F.col(c)).over(w) - F.lit(1.0)).alias(f"cum_{c}")
                              for c in ("market_return", "strategy_return")])


def backtest_metrics(daily: DataFrame, key: list[str] | None = None,
                     annual_days: int = BACKTEST_ANNUAL_DAYS) -> DataFrame:
    """The eight strategy figures per key from the daily backtest rows.

    The drawdown treats missing returns as 0 and counts the starting wealth 1
    as a peak; the win rate divides by the returns that are NULL or non-zero.
    """
    key = key or MODEL_KEY
    w = running(by_key(key))
    wealth = F.product(F.lit(1.0) + F.coalesce(F.col("strategy_return"), F.lit(0.0))).over(w)
    d = daily.withColumn("_wealth", wealth)
    d = d.withColumn("_peak", F.greatest(F.lit(1.0), F.max("_wealth").over(w)))
    sr = F.col("strategy_return")
    m = d.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by("cum_strategy_return", "idx").alias("total_return"),
        F.max_by("cum_market_return", "idx").alias("market_return"),
        (F.sqrt(F.lit(float(annual_days))) * ratio(F.avg(sr), F.stddev_samp(sr)))
        .alias("sharpe_ratio"),
        F.min(F.col("_wealth") / F.col("_peak") - F.lit(1.0)).alias("max_drawdown"),
        ratio(F.count_if(sr > 0).cast("double"),
              F.count_if(sr.isNull() | (sr != 0)).cast("double")).alias("win_rate"))
    return m.select(
        *key, "rows", "total_return",
        annualise(F.col("total_return"), F.col("rows"), annual_days).alias("annual_return"),
        "market_return",
        annualise(F.col("market_return"), F.col("rows"), annual_days)
        .alias("market_annual_return"),
        (F.col("total_return") - F.col("market_return")).alias("excess_return"),
        "sharpe_ratio", "max_drawdown", "win_rate")


def formatted_metrics(metrics: DataFrame) -> DataFrame:
    """The strategy figures as text: percentages and a plain Sharpe ratio, two decimals."""
    shares = ["total_return", "annual_return", "market_return", "market_annual_return", "excess_return"]
    return metrics.select(*MODEL_KEY, *[percent_text(F.col(c)).alias(c) for c in shares],
                          fixed_text(F.col("sharpe_ratio")).alias("sharpe_ratio"),
                          *[percent_text(F.col(c)).alias(c) for c in ["max_drawdown", "win_rate"]])


def signal_points(daily: DataFrame) -> DataFrame:
    """Buy and sell days of the backtest with the actual close as price."""
    return daily.select(*MODEL_KEY, "trade_date",
                        F.when(F.col("signal") == 1, "buy").otherwise("sell").alias("side"),
                        F.col("actual").alias("price"))


def last_k(rows: DataFrame, k: int = 20) -> DataFrame:
    """The k latest forecast rows per model and symbol, numbered 1 (oldest) to k.

    A rank-only window with a limit plans as a per-group top-k, so each group
    keeps at most k rows before the second, tiny ordering.
    """
    newest = by_key(MODEL_KEY, F.col("trade_date").desc())
    kept = rows.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= k)
    pos = F.row_number().over(by_key(MODEL_KEY, "trade_date")).cast("int")
    return kept.select(*MODEL_KEY, "trade_date", pos.alias("pos"), "actual", "predicted")


def close_ranges(bars: DataFrame) -> DataFrame:
    """Per symbol the smallest and largest non-null close and the scaling span."""
    return (bars.groupBy("symbol")
            .agg(F.min("close").alias("lo"), F.max("close").alias("hi"))
            .withColumn("span", nonzero_span(F.col("lo"), F.col("hi"))))


def forecast_mse(rows: DataFrame, bars: DataFrame) -> DataFrame:
    """Mean squared error in min-max scaled units per model and symbol.

    The per-symbol range table has one row per symbol; Spark broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    err = ((F.col("predicted") - F.col("actual")) / F.col("span"))
    return (rows.join(close_ranges(bars).select("symbol", "span"), "symbol")
            .groupBy(*MODEL_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse")))


def direction_calls(daily: DataFrame) -> DataFrame:
    """Truth and guess of each backtest row from the second on (flat counts as down)."""
    return (daily.where(F.col("idx") >= 1)
            .select(*MODEL_KEY, "trade_date",
                    F.when(F.col("actual_change") > 0, 1).otherwise(0).alias("truth"),
                    F.when(F.col("predicted_change") > 0, 1).otherwise(0).alias("guess")))


def direction_accuracy(calls: DataFrame) -> DataFrame:
    return (calls.groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg((F.col("truth") == F.col("guess")).cast("double")).alias("accuracy")))


def classification_report(calls: DataFrame, key: str = "model_id") -> DataFrame:
    """Precision, recall, F1 and support for Down and Up, with macro and weighted means.

    One aggregation gives the four confusion counts per key; the report rows are
    column arithmetic on that one row.  An empty denominator gives 0.
    """
    t, g = F.col("truth"), F.col("guess")
    c = calls.groupBy(key).agg(
        F.count_if((t == 1) & (g == 1)).alias("tp1"), F.count_if((t == 0) & (g == 0)).alias("tp0"),
        F.count_if(g == 1).alias("pp1"), F.count_if(g == 0).alias("pp0"),
        F.count_if(t == 1).alias("s1"), F.count_if(t == 0).alias("s0"))

    def safe(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    p0, p1 = safe(F.col("tp0"), F.col("pp0")), safe(F.col("tp1"), F.col("pp1"))
    r0, r1 = safe(F.col("tp0"), F.col("s0")), safe(F.col("tp1"), F.col("s1"))
    c = c.select(key, p0.alias("p0"), p1.alias("p1"), r0.alias("r0"), r1.alias("r1"),
                 F.col("s0"), F.col("s1"))
    for i in ("0", "1"):
        c = c.withColumn(f"f{i}", safe(F.lit(2.0) * F.col(f"p{i}") * F.col(f"r{i}"),
                                       F.col(f"p{i}") + F.col(f"r{i}")))
    total = F.col("s0") + F.col("s1")

    def wavg(a, b):
        return safe(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), total)

    def report_row(label, precision, recall, f1, support):
        return F.struct(F.lit(label).alias("label"), precision.alias("precision"),
                        recall.alias("recall"), f1.alias("f1"), support.alias("support"))

    rows = F.array(
        report_row("Down", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        report_row("Up", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        report_row("macro avg", (F.col("p0") + F.col("p1")) / 2,
                   (F.col("r0") + F.col("r1")) / 2, (F.col("f0") + F.col("f1")) / 2, total),
        report_row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"),
                   total))
    return c.select(key, F.inline(rows)).select(
        key, "label", "precision", "recall", "f1", F.col("support").cast("bigint"))


def model_leaderboard(mse: DataFrame, metrics: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Models of each symbol ranked by scaled error, with their strategy return."""
    kinds = model_runs.select("model_id", "kind")
    t = (mse.join(metrics.select(*MODEL_KEY, "total_return"), MODEL_KEY, "left")
         .join(kinds, "model_id", "left"))
    return ranked(t.select("symbol", "model_id", "kind", "mse", "total_return"), ["symbol"],
                  [F.col("mse").asc(), F.col("model_id").asc()])


def forecast_coverage(forecasts: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Per model and symbol: rows, re-scores, repeats, null latest values, unmatched dates.

    Aggregated per target date first (collapsing repeats map-side), then matched
    against the distinct bar dates, then aggregated per model and symbol.
    """
    fkey = ["model_id", "symbol", "target_date"]
    row = F.struct("predicted", "scored_at")
    per_date = forecasts.groupBy(*fkey).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(row).alias("distinct_rows"),
        F.max_by("predicted", "scored_at").alias("latest"))
    bar_dates = (daily_bars.select("symbol", F.col("trade_date").alias("target_date"))
                 .distinct().withColumn("_bar", F.lit(True)))
    per_date = per_date.join(bar_dates, ["symbol", "target_date"], "left")
    return per_date.groupBy(*MODEL_KEY).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("dates"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("distinct_rows") >= 2).alias("rescored_dates"),
        F.count_if(F.col("latest").isNull()).alias("null_latest"),
        F.count_if(F.col("_bar").isNull()).alias("unmatched_dates"),
        F.min("target_date").alias("first_date"), F.max("target_date").alias("last_date"))


def loss_history(batch_losses: DataFrame) -> DataFrame:
    """Per model, split and epoch: batches, samples, sample-weighted and plain mean loss.

    A NaN batch loss propagates to both means of its epoch; nothing is skipped.
    """
    return (batch_losses.groupBy("model_id", "split", "epoch")
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.sum("batch_size").cast("bigint").alias("samples"),
                 F.sum(F.col("loss") * F.col("batch_size")).alias("_wsum"),
                 F.avg("loss").alias("mean_loss"))
            .select("model_id", "split", "epoch", "batches", "samples",
                    (F.col("_wsum") / F.col("samples")).alias("weighted_loss"), "mean_loss"))
