"""Jobs over the bar feed: the current bar table and the reports built on it.

Each job takes the folder of stored tables (plus its own parameters) and returns
a DataFrame; jobs whose purpose is a stored result also write it below the
session's shared checkpoint folder (or to a path given by the caller).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import distributions as D
from barwise.operators import returns as RT
from barwise.operators import risk as R
from barwise.operators import samples as S
from barwise.session import job_path, prepare
from barwise.sources.price_files import file_headers, ingest_lines, read_export, typed_lines
from barwise.sources.sinks import read_back, replace_table
from barwise.sources.tables import SCHEMAS, Tables
from barwise.streaming.merge import add_batch, stored_bars

HOT_FUNDS = ["900301hsETF", "900905zzETF", "901050kcETF"]


def current_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.current_bars(Tables(spark, folder).daily_bars)


def upsert_daily_bars(spark: SparkSession, folder: str, table_path: str | None = None,
                      batch: int = 0) -> DataFrame:
    """Merge the delivered bars into the stored bar table and return its current bars.

    ``batch`` numbers the delivery: merging the same one again changes nothing.
    """
    path = table_path or job_path(spark, "current_bars", folder)
    add_batch(Tables(spark, folder).daily_bars, path, batch)
    return stored_bars(spark, path).select(*B.BAR_COLS, "ingested_at")


def bars_as_of(spark: SparkSession, folder: str,
               as_of: str = "2025-06-30 00:00:00") -> DataFrame:
    return B.bars_as_of(Tables(spark, folder).daily_bars, as_of)


def bar_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return B.bar_quality_report(Tables(spark, folder).daily_bars)


def list_symbols(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.list_symbols(t.daily_bars, t.listings)


def price_history(spark: SparkSession, folder: str, symbols: list[str] | None = None,
                  start: str = "2020-01-01", end: str = "2025-04-07") -> DataFrame:
    """Current bars of the chosen symbols over [start, end).

    The symbol and date filters are applied to the raw feed before the current
    version is chosen (both are key columns, so that is equivalent) and reach the
    Parquet scan as pushed filters.
    """
    syms = HOT_FUNDS if symbols is None else symbols
    raw = Tables(spark, folder).daily_bars.where(
        F.col("symbol").isin(syms) & (F.col("trade_date") >= F.lit(start).cast("date"))
        & (F.col("trade_date") < F.lit(end).cast("date")))
    return B.current_bars(raw).select(*B.BAR_COLS)


def bar_positions(spark: SparkSession, folder: str) -> DataFrame:
    return B.bar_positions(current_bars(spark, folder))


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return RT.daily_returns(current_bars(spark, folder)).select("symbol", "trade_date", "close", "r")


def drawdown_series(spark: SparkSession, folder: str) -> DataFrame:
    return RT.drawdown_series(current_bars(spark, folder))


def risk_summary_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The risk summary as a lazy DataFrame, without storing it."""
    return R.risk_summary(current_bars(spark, folder))


def risk_summary(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Risk summary of every symbol, written as a table that replaces the last one."""
    out = out_path or job_path(spark, "risk_summary", folder)
    replace_table(risk_summary_frame(spark, folder), out)
    return read_back(spark, out)


def risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.risk_profile(current_bars(spark, folder))


def formatted_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.formatted_risk_report(risk_summary_frame(spark, folder))


def risk_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    return R.risk_by_exchange(risk_summary_frame(spark, folder), Tables(spark, folder).listings)


def return_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return D.return_histogram(current_bars(spark, folder))


def volatility_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return D.volatility_histogram(risk_summary_frame(spark, folder))


def return_density(spark: SparkSession, folder: str) -> DataFrame:
    return D.return_density(current_bars(spark, folder))


def return_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return D.return_quantiles_approx(current_bars(spark, folder))


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.split_counts(current_bars(spark, folder))


def write_splits(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Chronological 80/20 split of every symbol's bars, written per split and symbol.

    The output is CSV with a header and no row index, partitioned by split and
    symbol, and replaces what an earlier run wrote.
    """
    out = out_path or job_path(spark, "splits", folder)
    rows = S.split_rows(current_bars(spark, folder)).select(*B.BAR_COLS, "split")
    replace_table(rows, out, partition_by=["split", "symbol"], fmt="csv")
    schema = (SCHEMAS["daily_bars"].replace(", ingested_at timestamp", "")
              .replace("symbol string, ", "") + ", split string, symbol string")
    back = spark.read.schema(schema).option("header", "true").csv(out)
    return back.select(*B.BAR_COLS, "split")


def minmax_scale(spark: SparkSession, folder: str, fit_on: str = "all") -> DataFrame:
    return S.minmax_scale(current_bars(spark, folder), fit_on).select(
        "symbol", "trade_date", "close", "scaled", "lo", "hi")


def sliding_samples(spark: SparkSession, folder: str, lookback: int = 60) -> DataFrame:
    return S.sliding_samples(current_bars(spark, folder), lookback)


def sliding_samples_trimmed(spark: SparkSession, folder: str, lookback: int = 60) -> DataFrame:
    return S.sliding_samples_trimmed(current_bars(spark, folder), lookback)


def split_samples(spark: SparkSession, folder: str, lookback: int = 5) -> DataFrame:
    return S.split_samples(current_bars(spark, folder), lookback)


def split_with_overlap(spark: SparkSession, folder: str, lookback: int = 60) -> DataFrame:
    return S.split_with_overlap(current_bars(spark, folder), lookback)


def split_by_cutoff(spark: SparkSession, folder: str, lookback: int = 60,
                    cutoff: str | None = "2024-01-01") -> DataFrame:
    return S.split_by_cutoff(current_bars(spark, folder), lookback, cutoff)


def first_bar_from(spark: SparkSession, folder: str, cutoff: str = "2024-01-01") -> DataFrame:
    return S.first_bar_from(current_bars(spark, folder), cutoff)


def assign_batches(spark: SparkSession, folder: str, lookback: int = 60, size: int = 64,
                   epochs: int = 1, seed: int = 0) -> DataFrame:
    return S.assign_batches(current_bars(spark, folder), lookback, size, epochs, seed)


def direction_samples(spark: SparkSession, folder: str) -> DataFrame:
    return S.direction_samples(current_bars(spark, folder))


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    return S.standardize(S.direction_samples(current_bars(spark, folder)))


def latest_window(spark: SparkSession, folder: str, lookback: int = 60) -> DataFrame:
    return S.latest_window(current_bars(spark, folder), lookback)


def ingest_price_files(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Typed bars from the raw export lines; quarantine and rejected files stored beside them."""
    result = ingest_lines(Tables(spark, folder).price_files)
    out = out_path or job_path(spark, "ingested_prices", folder)
    replace_table(result.bars, f"{out}/bars")
    replace_table(result.quarantine, f"{out}/quarantine")
    replace_table(result.rejected, f"{out}/rejected_files")
    return read_back(spark, f"{out}/bars")


def read_bars_csv(spark: SparkSession, folder: str, path: str | None = None,
                  out_path: str | None = None) -> DataFrame:
    """The lines of one exported price file, or of all ``.csv`` files, as typed bars.

    Unreadable lines have a column of their own.  Files without a date or close column are
    stored as a report.
    """
    lines = Tables(spark, folder).price_files
    lines = lines.where(F.col("path").endswith(".csv") if path is None else F.col("path") == path)
    rejected = file_headers(lines).where(F.size("missing") > 0).select("path", "missing")
    replace_table(rejected, out_path or job_path(spark, "unreadable_files", folder))
    return typed_lines(lines)


def read_bars_dir(spark: SparkSession, root: str, folder: str = "prices") -> DataFrame:
    """Typed bars read from the export's CSV files in ``root/<folder>``, one symbol per file.

    The same parsing rules as ``ingest_price_files``, applied to files on disk:
    only ``*.csv`` files directly in the folder count, and bad lines and
    rejected files are left out of the bars.
    """
    prepare(spark)
    return read_export(spark, root, folder).bars


def multivariate_samples(spark: SparkSession, folder: str, lookback: int = 60,
                         columns: tuple[str, ...] = ("close", "volume")) -> DataFrame:
    return S.multivariate_samples(current_bars(spark, folder), lookback, columns)


def index_beta(spark: SparkSession, folder: str, index: str = HOT_FUNDS[0]) -> DataFrame:
    return R.index_beta(current_bars(spark, folder), index)


def nightly_risk_refresh(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The nightly run: take in the CSV export, merge its bars and renew the risk summary.

    An exported bar replaces the one of the same symbol and date.  The merged bars, the
    quarantined lines, the rejected files and the summary are stored below ``out_path``.
    """
    out = out_path or job_path(spark, "nightly", folder)
    export = ingest_price_files(spark, folder, f"{out}/export")
    table = current_bars(spark, folder).select(*B.BAR_COLS)
    merged = B.latest_version(export.withColumn("source", F.lit(1)).unionByName(table.withColumn("source", F.lit(0))),
                              B.BAR_KEY, "source", B.PRICE_COLS).drop("source")
    replace_table(merged, f"{out}/bars")
    replace_table(R.risk_summary(read_back(spark, f"{out}/bars")), f"{out}/summary")
    return read_back(spark, f"{out}/summary")


def reconcile_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly export against the current bar table, bar by bar."""
    export = ingest_lines(Tables(spark, folder).price_files).bars
    return B.reconcile_bars(export, current_bars(spark, folder))
