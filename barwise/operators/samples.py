"""Close series, scaling, supervised windows and chronological splits.

Time is positional: a window of L bars is L rows of the symbol in date order,
whatever the calendar gaps.  Every operator is a window partitioned by symbol
(or by model and symbol), so a symbol's rows are sorted once and all window
expressions of one ordering share that sort.  Splits are cut by position and
never at random, so every train date precedes every test date of a symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import by_key, change, carried, nonzero_span, seeded_unit, whole

TRAIN_RATIO = 0.8


def close_series(bars: DataFrame, key: str | list[str] = "symbol") -> DataFrame:
    """Bars with a non-null close, numbered ``idx`` from 0 with the series length ``n``."""
    w = by_key(key)
    return (bars.where(F.col("close").isNotNull())
            .withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("n", F.count(F.lit(1)).over(whole(key)).cast("int")))


def train_cut(n: Column, ratio: float = TRAIN_RATIO) -> Column:
    """floor(ratio * n): the number of earliest rows that form the training set."""
    return F.floor(n * F.lit(ratio)).cast("int")


def minmax_scale(bars: DataFrame, fit_on: str = "all", ratio: float = TRAIN_RATIO,
                 key: str | list[str] = "symbol") -> DataFrame:
    """Scale each symbol's closes by its own range: (close - lo) / (hi - lo).

    ``fit_on="train"`` fits lo and hi on the floor(ratio * N) earliest bars only,
    so later bars may fall outside [0, 1].  A zero range divides by 1.  lo and hi
    are partition-wide window aggregates, so fitting adds no shuffle.
    """
    s = close_series(bars, key)
    if fit_on == "train":
        fit = F.when(F.col("idx") < train_cut(F.col("n"), ratio), F.col("close"))
    elif fit_on == "all":
        fit = F.col("close")
    else:
        raise ValueError("fit_on must be 'all' or 'train'")
    s = (s.withColumn("lo", F.min(fit).over(whole(key)))
         .withColumn("hi", F.max(fit).over(whole(key))))
    return s.withColumn("scaled", (F.col("close") - F.col("lo"))
                        / nonzero_span(F.col("lo"), F.col("hi")))


def restore(scaled: Column, lo: Column, hi: Column) -> Column:
    """Undo the scaling: scaled * (hi - lo) + lo."""
    return scaled * (hi - lo) + lo


def with_windows(series: DataFrame, lookback: int, value: str = "close",
                 key: str | list[str] = "symbol") -> DataFrame:
    """Add ``features``: the ``lookback`` values before each row, oldest first.

    Rows with fewer than ``lookback`` earlier values get NULL features.  The frame
    ends one row before the current row, so the label is never a feature.
    """
    w = by_key(key, "idx")
    feats = F.collect_list(value).over(w.rowsBetween(-lookback, -1))
    return series.withColumn(
        "features", F.when(F.col("idx") >= lookback, feats))


def sliding_samples(bars: DataFrame, lookback: int = 60) -> DataFrame:
    """One sample per bar from position L on: the L previous closes -> this close."""
    s = with_windows(close_series(bars), lookback)
    return s.where(F.col("features").isNotNull()).select(
        "symbol", "trade_date", F.col("idx").alias("label_idx"), "features",
        F.col("close").alias("label"))


def multivariate_samples(bars: DataFrame, lookback: int = 60,
                         columns: tuple[str, ...] = ("close", "volume")) -> DataFrame:
    """Windows over several bar columns; the label is the next value of the first one.

    Bars that miss any of the columns are left out before positions are counted.
    ``features`` holds one list per bar, oldest first, with its values in the order of
    ``columns``.
    """
    w = by_key()
    values = F.array(*[F.col(c).cast("double") for c in columns])
    s = bars.where(~F.exists(values, lambda v: v.isNull())).select(
        "symbol", "trade_date", (F.row_number().over(w) - 1).cast("int").alias("label_idx"),
        F.collect_list(values).over(w.rowsBetween(-lookback, -1)).alias("features"),
        F.col(columns[0]).cast("double").alias("label"))
    return s.where(F.col("label_idx") >= lookback)


def trimmed_samples(series: DataFrame, lookback: int, value: str = "close",
                    key: str | list[str] = "symbol") -> DataFrame:
    """Windows without the last one, each also reported on the next bar's date."""
    w = by_key(key, "idx")
    s = with_windows(series, lookback, value, key)
    s = s.withColumn("report_date", F.lead("trade_date").over(w))
    return s.where(F.col("features").isNotNull() & F.col("report_date").isNotNull())


def sliding_samples_trimmed(bars: DataFrame, lookback: int = 60) -> DataFrame:
    s = trimmed_samples(close_series(bars), lookback)
    return s.select("symbol", "trade_date", "report_date", "features",
                    F.col("close").alias("label"))


def split_samples(bars: DataFrame, lookback: int = 5, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Cut the windowed samples 80/20 by position after windowing.

    With n = N - L samples, sample p (0-based, p = idx - L) is train when
    p < floor(ratio * n).
    """
    s = close_series(bars)
    n_samples = F.col("n") - F.lit(lookback)
    p = F.col("idx") - F.lit(lookback)
    return (s.where(F.col("idx") >= lookback)
            .select("symbol", "trade_date", F.col("close").alias("label"),
                    F.when(p < train_cut(n_samples, ratio), "train").otherwise("test")
                    .alias("split")))


def split_with_overlap(bars: DataFrame, lookback: int = 60,
                       ratio: float = TRAIN_RATIO) -> DataFrame:
    """Cut the bars at k = floor(ratio * N); test windows may reach back before k.

    Every bar from k on is a test label.  Symbols with k <= L give no rows.
    """
    s = with_windows(close_series(bars), lookback)
    k = train_cut(F.col("n"), ratio)
    return (s.where(F.col("features").isNotNull() & (k > F.lit(lookback)))
            .select("symbol", "trade_date", "features", F.col("close").alias("label"),
                    F.when(F.col("idx") < k, "train").otherwise("test").alias("split")))


def split_by_cutoff(bars: DataFrame, lookback: int = 60,
                    cutoff: str | None = "2024-01-01") -> DataFrame:
    """Trimmed samples split at a calendar date: test when report_date >= cutoff."""
    s = trimmed_samples(close_series(bars), lookback)
    if cutoff is None:
        split = F.lit("train")
    else:
        split = F.when(F.col("report_date") >= F.lit(cutoff).cast("date"), "test") \
                 .otherwise("train")
    return s.select("symbol", "trade_date", "report_date", F.col("close").alias("label"),
                    split.alias("split"))


def first_bar_from(bars: DataFrame, cutoff: str = "2024-01-01") -> DataFrame:
    """Each symbol's first bar on or after ``cutoff``, with its position."""
    s = close_series(bars)
    return (s.where(F.col("trade_date") >= F.lit(cutoff).cast("date"))
            .groupBy("symbol")
            .agg(F.min("trade_date").alias("trade_date"), F.min("idx").alias("idx")))


def assign_batches(bars: DataFrame, lookback: int = 60, size: int = 64, epochs: int = 1,
                   seed: int = 0, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Mini-batch numbers for the overlap split: test in date order, train reshuffled.

    Each epoch orders a symbol's training samples by a seeded hash of
    (seed, epoch, symbol, date), which is a pseudo-random permutation that the
    same seed repeats; batch = floor(position / size).  Only positions are
    needed, so no feature arrays are built.
    """
    s = close_series(bars)
    k = train_cut(F.col("n"), ratio)
    samples = (s.where((F.col("idx") >= lookback) & (k > F.lit(lookback)))
               .select("symbol", "trade_date", "idx",
                       F.when(F.col("idx") < k, "train").otherwise("test").alias("split")))
    per_epoch = samples.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    order = F.when(F.col("split") == "train",
                   seeded_unit(seed, F.col("epoch"), F.col("symbol"), F.col("trade_date"))) \
             .otherwise(F.col("idx").cast("double"))
    w = by_key(["symbol", "split", "epoch"], [order.asc(), "trade_date"])
    pos = F.row_number().over(w) - 1
    return per_epoch.select("symbol", "split", F.col("epoch").cast("int").alias("epoch"),
                            "trade_date", F.floor(pos / F.lit(size)).cast("int").alias("batch"))


def split_rows(bars: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Tag every bar train or test: the floor(ratio * N) earliest are train."""
    w = by_key()
    pos = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(whole())
    return bars.withColumn("split", F.when(pos < train_cut(n, ratio), "train").otherwise("test"))


def split_counts(bars: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    return split_rows(bars, ratio).groupBy("symbol", "split").agg(F.count(F.lit(1)).alias("rows"))


LAGS = 5  # lagged returns per direction sample


def direction_samples(bars: DataFrame, lags: int = LAGS) -> DataFrame:
    """Lagged returns r[t-1..t-L] (newest first) and whether r[t+1] > 0.

    Flat, missing and unknown next returns count as down (0).  Rows with a null
    r[t] or a null lag are dropped.
    """
    w = by_key()
    r = change(carried("close", w), w)
    s = bars.withColumn("r", r)
    lag_cols = [F.lag("r", i).over(w).alias(f"return_lag_{i}") for i in range(1, lags + 1)]
    s = s.select("symbol", "trade_date", "r", *lag_cols,
                 F.when(F.lead("r").over(w) > 0, 1).otherwise(0).alias("target"))
    names = [f"return_lag_{i}" for i in range(1, lags + 1)]
    s = s.dropna(subset=["r", *names])
    return s.select("symbol", "trade_date", *names,
                    F.array(*names).alias("features"), F.col("target").cast("int"))


def standardize(samples: DataFrame, lags: int = LAGS) -> DataFrame:
    """Z-score each lag per symbol with the population deviation (zero divides by 1)."""
    names = [f"return_lag_{i}" for i in range(1, lags + 1)]
    z = []
    for c in names:
        m = F.avg(c).over(whole())
        sd = F.stddev_pop(c).over(whole())
        z.append((F.col(c) - m) / F.when(sd == 0, F.lit(1.0)).otherwise(sd))
    return samples.select("symbol", "trade_date", F.array(*z).alias("features"), "target")


def latest_window(bars: DataFrame, lookback: int = 60) -> DataFrame:
    """Each symbol's last L scaled closes (oldest first) and its latest close.

    The last L rows are picked by position and gathered per symbol, so each
    group holds exactly L values.
    """
    s = minmax_scale(bars)
    last = s.where((F.col("n") >= lookback) & (F.col("idx") >= F.col("n") - lookback))
    return (last.groupBy("symbol")
            .agg(F.max("trade_date").alias("last_date"),
                 F.max_by("close", "idx").alias("last_close"),
                 F.sort_array(F.collect_list(F.struct("idx", "scaled"))).alias("_w"))
            .select("symbol", "last_date", "last_close",
                    F.transform("_w", lambda e: e["scaled"]).alias("features")))


def pooled_samples(bars: DataFrame, model_runs: DataFrame, kind: str = "lstm_pooled",
                   lookbacks: list[int] | None = None) -> DataFrame:
    """Trimmed scaled windows of every symbol of every pooled model, with its list position.

    ``symbol_id`` is the symbol's 0-based position in the model's list.  A sample
    is test when its report date (the next bar) is on or after the model's
    ``test_start``; without one every sample is train.  Window frames must be
    literal, so the distinct lookbacks of the pooled models (a handful of
    integers) are read first unless given, and one window pass runs per
    lookback.
    """
    models = model_runs.where(F.col("kind") == kind).select(
        "model_id", "lookback", "test_start", F.posexplode("symbols").alias("symbol_id", "symbol"))
    if lookbacks is None:
        lookbacks = sorted(r[0] for r in models.select("lookback").distinct().collect())
    scaled = minmax_scale(bars).select("symbol", "trade_date", "idx", "scaled")
    key = ["model_id", "symbol_id"]
    parts = []
    for lb in lookbacks or [1]:  # without models, an empty table
        per = scaled.join(models.where(F.col("lookback") == lb), "symbol")
        s = trimmed_samples(per, lb, "scaled", key)
        split = F.when(F.col("test_start").isNotNull()
                       & (F.col("report_date") >= F.col("test_start")), "test").otherwise("train")
        parts.append(s.select("model_id", "symbol", F.col("symbol_id").cast("int"),
                              "trade_date", "report_date", "features",
                              F.col("scaled").alias("label"), split.alias("split")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
