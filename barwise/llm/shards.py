"""Contiguous shards of nearly equal byte size from global prefix sums.

Rows are range-partitioned into one global order.  Each partition sums its own sizes;
the totals of the partitions before it, one small row each, turn these into global
offsets, and the whole length is cut at equal targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.common import ready, stored


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus 1 for the line end; a null text has no bytes of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def running_sums(rows: DataFrame, order: list[str], size_col: str) -> DataFrame:
    """``rows`` with the global offset in bytes (``start``) and row number (``nth``, from 0)
    in the given order.  Order columns should tell rows apart, so that large groups of
    equal values spread over partitions."""
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    columns = [f.name for f in rows.schema]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, start, nth = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            ends = batch[size_col].cumsum() + start
            yield batch.assign(part=part, part_start=ends - batch[size_col],
                               part_nth=range(nth, nth + len(batch)))
            if len(batch):
                start, nth = int(ends.iloc[-1]), nth + len(batch)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    summed = stored(spread.mapInPandas(sums, f"{fields}, part int, part_start long, part_nth long"),
                    "ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (summed.groupBy("part").agg(F.sum(size_col).alias("bytes"), F.count("*").alias("n"))
              .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before")))
    # One row per partition, so this side is small whatever the data.
    return summed.join(F.broadcast(totals), "part").select(
        *columns, (F.col("part_start") + F.col("bytes_before")).alias("start"),
        (F.col("part_nth") + F.col("n_before")).alias("nth"))


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row: shards of nearly equal bytes.

    Equal texts are neighbours in the global order and stay in one shard, unless such a
    group alone exceeds a shard's share; then it is cut like single rows.  slot numbers
    the rows of a shard from 0 without gaps.  A null text counts as empty; rows with
    null or repeated ids keep their own places.  An empty table gives an empty result.
    """
    ready(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).cast("long").cast("string").alias("id"), text_bytes(F.col(text_col)).alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        F.xxhash64(F.lit(3), id_col).alias("spread")), "sizes")
    sums = running_sums(rows, ["text_hash", "spread", "id", "size"], "size")
    whole = rows.agg(F.sum("size")).first()[0] or 1
    share = whole / shards
    groups = (sums.groupBy("text_hash").agg(F.min("start").alias("group_start"),
                                            F.sum("size").alias("group_size"), F.count("*").alias("n"))
              .filter((F.col("n") > 1) & (F.col("group_size") <= share)).drop("n"))
    middle = (F.coalesce("group_start", "start") + F.coalesce("group_size", "size") / 2) / share
    cut = sums.join(groups, "text_hash", "left").withColumn(
        "shard", F.least(F.floor(middle), F.lit(shards - 1)).cast("int"))
    cut = stored(cut.select(F.col("id").cast("long").alias("id"), "size", "text_crc32", "shard", "nth"),
                 "shards")
    first = cut.groupBy("shard").agg(F.min("nth").alias("first"))
    return cut.join(F.broadcast(first), "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).alias("slot"))
