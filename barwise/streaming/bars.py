"""Keep the current bar table and the risk summary current from the bar feed as a stream.

The feed is a folder that receives Parquet files of delivered bars.  Each
micro-batch is added to the stored feed, whose readers take the latest
``ingested_at`` per symbol and trade date (see ``barwise.streaming.merge``), so late
rows and corrections are applied whenever they arrive, and no row is dropped for
being late.  The stream's checkpoint records which files were consumed; a batch
replayed after a failure replaces its first try, so a restart neither loses nor
doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barwise.operators import risk as R
from barwise.sources.tables import SCHEMAS
from barwise.streaming.merge import add_batch, replace_groups, stored_bars

SUMMARY_SCHEMA = "symbol string, " + ", ".join(f"{c} double" for c in R.RISK_COLUMNS)


def bar_feed(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
             max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivered bars of ``source_dir`` as a stream, one or more files per batch."""
    reader = (spark.readStream.schema(SCHEMAS["daily_bars"])
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def keep_bars_current(spark: SparkSession, feed: DataFrame, table_path: str,
                      checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that adds every batch to the bar table at ``table_path``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, table_path, batch_id)

    writer = (feed.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def keep_risk_current(spark: SparkSession, feed: DataFrame, bars_path: str, summary_path: str,
                      checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the risk summary of every changed symbol current.

    Each batch is added to the bar table; then the summary rows of
    the symbols the batch touched are recomputed from their full stored history
    and replace the old rows (a symbol that falls below the minimum history
    disappears).
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            add_batch(batch, bars_path, batch_id)
            changed = batch.select("symbol").distinct()
            summary = R.risk_summary(stored_bars(spark, bars_path, changed))
            replace_groups(summary, changed, "symbol", summary_path, batch_id)
        finally:
            batch.unpersist()

    writer = (feed.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
