"""The stored tables the jobs read, with their schemas.

Every table is one Parquet data set ``<folder>/<name>.parquet``.  Reads give the
schema explicitly so a job never depends on schema inference, and columns are
selected by the operators that use them, so the scan reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.session import prepare

SCHEMAS = {
    "listings": "symbol string, name string, exchange string, asset_kind string, "
                "currency string, listed_on date",
    "daily_bars": "symbol string, trade_date date, open double, high double, low double, "
                  "close double, volume bigint, ingested_at timestamp",
    "price_files": "path string, line_no int, text string",
    "agent_runs": "run_id bigint, symbol string, env string, agent string, episode int, "
                  "initial_cash double, first_date date, n_bars int, started_at timestamp",
    "agent_actions": "symbol string, run_id bigint, step int, trade_date date, action string, "
                     "logged_at timestamp",
    "model_runs": "model_id bigint, kind string, symbol string, symbols array<string>, "
                  "source_symbol string, lookback int, hidden_size int, num_layers int, "
                  "dropout double, epochs int, batch_size int, learning_rate double, "
                  "split_ratio double, test_start date, seed bigint, trained_at timestamp",
    "forecasts": "model_id bigint, symbol string, target_date date, predicted double, "
                 "scored_at timestamp",
    "value_networks": "run_id bigint, layer int, weights array<double>, bias array<double>",
    "network_weights": "model_id bigint, tensor string, shape array<int>, values array<double>",
    "batch_losses": "model_id bigint, epoch int, split string, batch int, batch_size int, "
                    "loss double",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).daily_bars``.

    Opening a folder prepares the session (UTC time zone, adaptive execution,
    checkpoint folder), so every job runs with the settings it assumes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
