"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import stored


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node.

    Alternates two contractions until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too.  The number of
    rounds grows with the logarithm of the graph.  Each step is a pre-aggregated
    minimum and a join that may be split, so a node with very many links never
    gathers them in one task.  Every round is written to the shared work folder.
    Links with a null end are ignored; an empty table gives an empty result.
    """
    edges = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"),
                          F.col(left).isNotNull().alias("l"), F.col(right).isNotNull().alias("r"))
             .filter("l and r and u > v").select("u", "v").distinct())
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        handed = (both.join(lowest, "u").filter("v > u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = handed.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(handed.join(lowest, "u")
                       .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
                               .alias("u"), F.col("m").alias("v")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
                         .distinct()))
