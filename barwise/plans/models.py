"""Model jobs: fit, score, backtest and call, per trained model of the model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.models import linear as LIN
from barwise.models import pooled_direction as PD
from barwise.models import shared_networks as SN
from barwise.models.rounds import stored
from barwise.operators import bars as B
from barwise.operators.samples import direction_samples, minmax_scale, restore, standardize
from barwise.session import fresh_work_path, job_path
from barwise.sources.sinks import read_back, replace_table, table_exists
from barwise.sources.tables import Tables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, folder)
    return B.current_bars(t.daily_bars), t.model_runs


def linear_weights(spark: SparkSession, folder: str) -> DataFrame:
    bars, runs = _inputs(spark, folder)
    return LIN.linear_fit(bars, runs)


def linear_fit(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Fit every linear model and save the weights as a table keyed by model_id."""
    out = out_path or job_path(spark, "linear_weights", folder)
    replace_table(linear_weights(spark, folder), out)
    return read_back(spark, out).select("model_id", "symbol", "weights", "intercept",
                                        "train_rows")


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    bars, runs = _inputs(spark, folder)
    return LIN.linear_predict(bars, runs, LIN.linear_fit(bars, runs))


def linear_predict(spark: SparkSession, folder: str) -> DataFrame:
    return _predictions(spark, folder).select("model_id", "symbol", "trade_date", "predicted",
                                              "actual")


def linear_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return LIN.linear_backtest(_predictions(spark, folder))


def linear_next_day_signal(spark: SparkSession, folder: str, end: str | None = None) -> DataFrame:
    bars, runs = _inputs(spark, folder)
    return LIN.linear_next_day_signal(bars, runs, LIN.linear_fit(bars, runs), end)


def direction_fit(spark: SparkSession, folder: str) -> DataFrame:
    from barwise.models.direction import direction_fit as fit

    bars, runs = _inputs(spark, folder)
    return fit(bars, runs)


def direction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support of each direction model's test calls.

    Rows Down and Up per model, with macro and weighted means, from the same
    test predictions as ``direction_fit``; the report is one aggregation per
    model over its predictions.
    """
    from barwise.operators.backtest import classification_report

    calls = direction_fit(spark, folder).select(
        "model_id", F.col("target").alias("truth"), F.col("predicted").alias("guess"))
    return classification_report(calls)


def linear_pooled_forecasts(spark: SparkSession, folder: str, lookback: int = 5,
                            out_path: str | None = None) -> DataFrame:
    """Test forecasts of one autoregression fitted to all symbols together; its weights are saved."""
    samples = stored(LIN.scaled_samples(_inputs(spark, folder)[0], lookback), "samples")
    out = out_path or job_path(spark, "pooled_linear_weights", folder)
    replace_table(LIN.fit_pooled(spark, samples, lookback), out)
    return LIN.predict_pooled(samples, read_back(spark, out))


def direction_pooled_fit(spark: SparkSession, folder: str, symbols: list[str] | None = None,
                         out_path: str | None = None) -> DataFrame:
    """Up or down for the test rows of many symbols (default: all) by one kernel classifier, which is saved."""
    bars = _inputs(spark, folder)[0]
    chosen = bars if symbols is None else bars.where(F.col("symbol").isin(symbols))
    samples = stored(PD.split_by_symbol(standardize(direction_samples(chosen))), "samples")
    out = out_path or job_path(spark, "direction_classifier", folder)
    replace_table(PD.fit_classifier(spark, samples.where("split = 'train'")), out)
    return PD.classify(samples.where("split = 'test'"), read_back(spark, out)).select(
        "symbol", "trade_date", "target", "score", "predicted")


def market_scan(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """One saved recurrent network over every symbol: its error and a next-day call.

    By default the network trained last, the smaller id on ties.
    """
    from barwise.models import lstm_jobs as LJ

    bars, runs = _inputs(spark, folder)
    tensors = Tables(spark, folder).network_weights
    saved = runs.join(tensors.select("model_id").distinct(), "model_id", "left_semi")
    if model_id is not None:
        saved = saved.where(F.col("model_id") == model_id)
    model = saved.orderBy(F.desc("trained_at"), "model_id").select("model_id", "lookback").first()
    if model is None:
        raise ValueError(f"no saved network{'' if model_id is None else f' of model {model_id}'}")
    return LJ.market_scan(bars, tensors.where(F.col("model_id") == model.model_id), model.lookback)


def _weights_path(spark: SparkSession, folder: str) -> str:
    """Where the weights trained on the present models and bars are kept."""
    t = Tables(spark, folder)
    models = t.model_runs.where(F.col("kind") == "lstm")
    bars = t.daily_bars.join(models.select("symbol").distinct(), "symbol", "left_semi")
    seen = [df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()[0] for df in (models, bars)]
    return job_path(spark, "lstm_weights", f"{folder.rstrip('/')}?{seen}")


def lstm_fit(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Train every per-symbol network and save its weights as a table."""
    from barwise.models import lstm_jobs as LJ

    out = out_path or _weights_path(spark, folder)
    replace_table(LJ.lstm_fit(*_inputs(spark, folder)), out)
    return read_back(spark, out)


def lstm_predict(spark: SparkSession, folder: str, weights_path: str | None = None) -> DataFrame:
    """Score the test windows with saved weights.

    Without a path, those trained on the present models and bars are used, and trained
    first if there are none.
    """
    from barwise.models import lstm_jobs as LJ

    path = weights_path or _weights_path(spark, folder)
    weights = (read_back(spark, path) if table_exists(spark, path)
               else lstm_fit(spark, folder, path))
    bars, runs = _inputs(spark, folder)
    return LJ.lstm_predict(bars, runs, weights).select(
        "model_id", "symbol", "trade_date", "predicted", "actual")


def _validated(spark: SparkSession, folder: str) -> DataFrame:
    from barwise.models import lstm_jobs as LJ

    # Stored once: the losses, forecasts and calls below all read the same training.
    out = fresh_work_path(spark, "lstm_validated")
    replace_table(LJ.lstm_validated(*_inputs(spark, folder)), out)
    return read_back(spark, out)


def lstm_fit_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch train and test loss of every validated network."""
    return (_validated(spark, folder).where(F.col("row_type") == "loss")
            .select("model_id", "symbol", "epoch", "train_loss", "test_loss"))


def lstm_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Scale, split, train, score, backtest and call the next day, per validated network."""
    from barwise.models import lstm_jobs as LJ

    return LJ.validated_report(_validated(spark, folder))


def lstm_validated_backtest(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Train every validated network, save its weights, and backtest its test forecasts by day.

    The daily rows are also written as Parquet partitioned by symbol, with the row index.
    """
    from barwise.operators.backtest import MODEL_KEY, backtest_daily

    result = _validated(spark, folder)
    out = out_path or job_path(spark, "lstm_validated", folder)
    replace_table(result.where(F.col("row_type") == "weights").select("model_id", "name", "shape", "values"),
                  f"{out}/weights")
    daily = backtest_daily(result.where(F.col("row_type") == "test").select(
        *MODEL_KEY, "trade_date", "actual", "predicted"))
    replace_table(daily.sortWithinPartitions(*MODEL_KEY, "idx"), f"{out}/daily", partition_by=["symbol"])
    return spark.read.schema(daily.schema).parquet(f"{out}/daily").select(*daily.columns)


def lstm_score_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Score every test bar with the saved weights of the ``network_weights`` table."""
    from barwise.models import lstm_jobs as LJ

    return LJ.score_saved(*_inputs(spark, folder), Tables(spark, folder).network_weights)


def lstm_transfer_forecasts(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Test forecasts of networks trained on a source symbol first and then on their target.

    Saved below ``out_path``: the pre-trained networks with their optimisers' state, and the
    fine-tuned ones.
    """
    bars, runs = _inputs(spark, folder)
    bars, models, out = stored(bars, "bars"), SN.transfer_models(runs), out_path or job_path(spark, "transfer", folder)
    replace_table(SN.pretrain(bars, models), f"{out}/pretrained")
    samples = stored(SN.target_samples(bars, models), "samples")
    tuned = SN.fine_tune(read_back(spark, f"{out}/pretrained"), models, samples)
    replace_table(tuned, f"{out}/tuned")
    return _as_prices(SN.forecasts(samples.where("split = 'test'"), read_back(spark, f"{out}/tuned")), bars)


def lstm_transfer(spark: SparkSession, folder: str) -> DataFrame:
    return lstm_transfer_forecasts(spark, folder).drop("report_date")


def pooled_samples(spark: SparkSession, folder: str) -> DataFrame:
    from barwise.operators.samples import pooled_samples as pool

    bars, runs = _inputs(spark, folder)
    return pool(bars, runs)


def _as_prices(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Scaled forecasts as prices, beside the actual closes."""
    prices = minmax_scale(bars).select("symbol", "trade_date", "close", "lo", "hi")
    return forecasts.join(prices, ["symbol", "trade_date"]).select(
        "model_id", "symbol", "trade_date", "report_date", F.col("close").alias("actual"),
        restore(F.col("forecast"), F.col("lo"), F.col("hi")).alias("predicted"))


def _pooled(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Samples and state of every pooled network; weights and embeddings are saved below ``out``."""
    runs = Tables(spark, folder).model_runs
    samples = stored(pooled_samples(spark, folder), "samples")
    state = SN.train_pooled(samples, runs)
    replace_table(SN.network_tensors(state), f"{out}/weights")
    replace_table(SN.symbol_embeddings(read_back(spark, f"{out}/weights"), runs), f"{out}/embeddings")
    return samples, state


def lstm_fit_pooled(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Train every pooled network in data-parallel rounds; per-symbol test error."""
    samples, state = _pooled(spark, folder, out_path or job_path(spark, "pooled", folder))
    return SN.pooled_report(samples, SN.forecasts(samples.where("split = 'test'"), state))


def lstm_pooled_forecasts(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Test forecasts of every pooled network as prices, beside the actual closes."""
    samples, state = _pooled(spark, folder, out_path or job_path(spark, "pooled", folder))
    return _as_prices(SN.forecasts(samples.where("split = 'test'"), state), _inputs(spark, folder)[0])


def embedded_samples(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The pooled networks' input: windows with the symbol's learned embedding at every time step."""
    out = out_path or job_path(spark, "pooled", folder)
    samples, _ = _pooled(spark, folder, out)
    return SN.embedded_samples(samples, read_back(spark, f"{out}/embeddings"))
