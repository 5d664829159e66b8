"""Session settings, stored intermediates and table access of the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.session import fresh_work_path, prepare, ship_code
from barwise.sources.tables import read_table

# Rows sent to a Python worker at once: texts can be very long, so the default of
# 10,000 rows could fill a worker's memory.
ROWS_PER_BATCH = "500"


def ready(spark: SparkSession) -> SparkSession:
    """Prepare the session for the text operators; safe to call repeatedly."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    ship_code()
    return spark


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(ready(spark), folder, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    The written files survive lost executors, and what follows starts from them.
    """
    path = fresh_work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_to(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]
