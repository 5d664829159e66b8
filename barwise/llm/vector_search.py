"""Exact top-k search by inner product over an impact-ordered index.

Vectors hold integers.  Each component is written as a sum of a few impacts: signed digits
times the worth of their place.  A segment of the index lists the vectors of a block that
have a given impact in a given component; components of zero are in no segment.  The index
is built and stored once.

A search adds segments to the scores in order of descending impact.  What a vector still
has to add is at most the length of its remaining part times the length of the query.  Once
this proves that few vectors can still be among the best, the search of the block stops, and
these few are scored exactly.  Nothing is ever left out without that proof.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.common import ready, stored

PLACE = 8               # worth of a digit's place over that of the next; digits are -4 to 3
CANDIDATES_PER_BLOCK = 4_096
QUERIES_PER_BLOCK = 4_096
QUERIES_AT_ONCE = 256   # whose scores are held together
ENOUGH = 4              # stop when at most ENOUGH * k candidates a query are left
SEGMENTS = "block int, worth long, component int, impact long, places array<int>, ids array<long>"


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector or any component is null
    or not finite, or the vector is empty."""
    wide = vector.cast("array<double>")
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad & (F.size(wide) > 0), F.transform(wide, lambda x: F.floor(x * scale)))


def as_matrix(vectors: pd.Series) -> np.ndarray:
    """One vector per row, shorter ones filled up with zeros."""
    matrix = np.zeros((len(vectors), vectors.str.len().max()), np.int64)
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = vector
    return matrix


def impact_segments(vectors: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(worth, component, impact, places) of every segment; a vector's impacts sum up to it.

    The impact is a digit times its ``worth``, and ``places`` are the rows that have it.
    """
    left, worth = vectors.copy(), 1
    while left.any():
        digits = (left + PLACE // 2) % PLACE - PLACE // 2
        left = (left - digits) // PLACE
        for component in range(vectors.shape[1]):
            column = digits[:, component]
            for digit in np.unique(column[column != 0]):
                yield worth, component, int(digit) * worth, np.flatnonzero(column == digit)
        worth *= PLACE


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, segments: pd.DataFrame,
                  k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, id, score) of the k best vectors of a block for each query; ties go to the
    smaller id, and a vector with the query's own id does not count.

    ``segments`` come in order of descending worth and impact.
    """
    listed = list(zip(segments["component"], segments["impact"], segments["places"]))
    left = np.zeros((len(ids), queries.shape[1]), np.int64)  # of each vector, not in its scores yet
    for component, impact, places in listed:
        left[places, component] += impact
    scores = np.zeros((len(ids), len(queries)), np.int64)
    possible = others = ids[:, None] != query_ids
    lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    ends = np.flatnonzero(np.diff(segments["worth"], append=0)) + 1
    for start, end in zip([0, *ends], ends):
        if possible.sum() <= ENOUGH * k * len(queries):
            break
        for component, impact, places in listed[start:end]:
            scores[places] += impact * queries[:, component]
            left[places, component] -= impact
        # One more than the bound, for the rounding of floats.
        slack = np.outer(np.sqrt((left.astype(float) ** 2).sum(axis=1)), lengths) + 1
        least = np.where(others, scores - slack, -np.inf)
        possible = others & (scores + slack >= np.partition(least, -k, axis=0)[-k])
    for i, query in enumerate(queries):
        rows = np.flatnonzero(possible[:, i])
        exact = scores[rows, i] + left[rows] @ query
        for j in np.lexsort((ids[rows], -exact))[:k]:
            yield int(query_ids[i]), int(ids[rows[j]]), int(exact[j])


def build_index(rows: DataFrame, blocks: int) -> DataFrame:
    """The segments of all (id, vector), stored.  One row a block, of worth 0, lists its ids."""

    def index(block: pd.DataFrame) -> pd.DataFrame:
        number = block["block"].iloc[0]
        found = [(number, 0, 0, 0, [], block["id"].to_numpy())]
        found.extend((number, *segment, []) for segment in impact_segments(as_matrix(block["vector"])))
        return pd.DataFrame(found, columns=["block", "worth", "component", "impact", "places", "ids"])

    return stored(rows.select("id", "vector", in_block(blocks).alias("block")).groupBy("block")
                  .applyInPandas(index, SEGMENTS), "segments")


def in_block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, id, score): the k best rows for each row where ``is_query`` holds.

    The score is the inner product of the components times ``scale``, rounded down.
    Vectors that are null, empty or hold null or non-finite components take no part, nor
    do null ids.  Of rows with the same id, the one with the smallest vector counts.
    Vectors of different length are compared over the components that both have.
    Queries and the index are cut into blocks, and every pair of blocks is one group.
    """
    ready(vectors.sparkSession)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"),
                           whole_components(F.col(vector_col), scale).alias("vector"))
            .filter("id is not null and vector is not null")
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")))
    count, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = max(1, -(-count // CANDIDATES_PER_BLOCK)), max(1, -(-asked // QUERIES_PER_BLOCK))

    def search(segments: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        if len(segments) and len(asks):
            segments = segments.sort_values(["worth", "impact"], ascending=False, key=abs)
            ids, segments = np.array(segments["ids"].iloc[-1]), segments.iloc[:-1]
            width = segments["component"].max() + 1 if len(segments) else 1
            queries = as_matrix(asks["vector"])
            queries = np.pad(queries, ((0, 0), (0, max(0, width - queries.shape[1]))))
            for i in range(0, len(asks), QUERIES_AT_ONCE):
                part = slice(i, i + QUERIES_AT_ONCE)
                found.extend(best_in_block(asks["id"].to_numpy()[part], queries[part], ids, segments, k))
        return pd.DataFrame(found, columns=["query_id", "id", "score"], dtype="int64")

    def for_each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = build_index(rows, blocks).withColumn("query_block", for_each(query_blocks))
    asks = rows.filter("is_query").select("id", "vector", in_block(query_blocks).alias("query_block"),
                                          for_each(blocks).alias("block"))
    best = (index.groupBy("query_block", "block").cogroup(asks.groupBy("query_block", "block"))
            .applyInPandas(search, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
