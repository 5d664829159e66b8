"""How quality filters overlap: what each removes alone, and in every order of application.

1. Every filter keeps the documents it fails as sorted posting lists, one per part of the
   collection and range of ids.  The lists are stored, so other questions about the same
   filters need no text again.
2. Within a range, lists are merged from the shorter into the longer one by galloping
   search, which gives the size of the union of every subset of filters.
3. Ranges do not overlap, so sizes add up.  What a filter removes after others is the
   difference of two unions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import ready, stored

RANGE_ROWS = 1 << 16  # documents in a range at most (about), which bounds a task's memory


def text_identity(text: Column) -> Column:
    """128 bits that tell texts apart; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(F.lit(1), text).alias("a"), F.xxhash64(F.lit(2), text).alias("b"))


def repeats_earlier(rows: DataFrame, identity_col: str, id_col: str = "doc_id") -> DataFrame:
    """``rows`` with the boolean ``repeats``: a row with a smaller id has the same identity.

    A row without an id neither repeats nor is repeated.  The first row of each identity is
    found by a pre-aggregated minimum and met again by its id, so a text with very many
    copies is never gathered in one task.
    """
    first = rows.groupBy(F.col(identity_col).alias("_same")).agg(F.min(id_col).alias("_first"))
    found = (F.col(id_col) == F.col("_first")) & (F.col(identity_col) == F.col("_same"))
    return (rows.join(first, found, "left")
            .withColumn("repeats", F.col(id_col).isNotNull() & F.col("_first").isNull()).drop("_same", "_first"))


def failing_ids(docs: DataFrame, fails: Mapping[str, Column], marks: Mapping[str, Column], part: Column,
                id_col: str = "doc_id") -> DataFrame:
    """Posting lists (part, ids, fails, marks) of every part and range of ids.

    ``ids`` holds the sorted ids of the range.  ``fails`` and ``marks`` hold one sorted list
    per filter and mark, in the given order, with the places of their documents in ``ids``.
    Every row is a document of its own, also where ids repeat or are null; a null
    condition counts as false and a null part as the empty string.
    """
    def flags(conditions: Mapping[str, Column]) -> Column:
        return F.array(*[F.coalesce(c, F.lit(False)) for c in conditions.values()]).cast("array<boolean>")

    rows = docs.select(F.coalesce(part, F.lit("")).alias("part"), F.col(id_col).cast("long").alias("id"),
                       flags(fails).alias("fails"), flags(marks).alias("marks"))
    ordered = rows.repartitionByRange("part", "id").sortWithinPartitions("part", "id")

    def lists(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for name, group in rows.groupby("part", sort=False):
            columns = [np.array(group[c].tolist(), dtype=bool).reshape(len(group), -1).T for c in ("fails", "marks")]
            yield pd.DataFrame({
                "part": [name], "ids": [[None if pd.isna(i) else int(i) for i in group["id"]]],
                "fails": [[np.flatnonzero(c) for c in columns[0]]],
                "marks": [[np.flatnonzero(c) for c in columns[1]]]})

    def postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= RANGE_ROWS:
                yield from lists(pd.concat(waiting))
                waiting, size = [], 0
        if size:
            yield from lists(pd.concat(waiting))

    return ordered.mapInPandas(postings, "part string, ids array<long>, fails array<array<int>>, "
                                         "marks array<array<int>>")


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The union of two sorted lists of distinct places.

    The shorter list gallops through the longer one: each search starts from the place
    where the one before it ended.
    """
    short, long = sorted((a, b), key=len)
    if not len(short):
        return long
    at = np.searchsorted(long, short)
    new = long[np.minimum(at, len(long) - 1)] != short
    return np.insert(long, at[new], short[new])


def union_sizes(lists: list[np.ndarray]) -> np.ndarray:
    """The size of the union of every subset of lists; bit i of the index stands for list i."""
    unions = [np.empty(0, np.int32)]
    for subset in range(1, 1 << len(lists)):
        last = subset.bit_length() - 1
        unions.append(merged(unions[subset ^ 1 << last], lists[last]))
    return np.array([len(u) for u in unions])


def overlap_sizes(postings: DataFrame, marks: list[str]) -> DataFrame:
    """(part, subset, size, one column per mark): union sizes of each subset of filters.

    ``subset`` has a bit per filter; -1 stands for all documents of the part.  A mark's
    column counts only the documents that carry it.
    """
    columns = ["size", *marks]

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, ids, fails, marked in batch[["part", "ids", "fails", "marks"]].itertuples(index=False):
                fails = [np.asarray(f, np.int32) for f in fails]
                families = [fails, *[[np.intersect1d(f, m, assume_unique=True) for f in fails] for m in marked]]
                found = np.stack([union_sizes(lists) for lists in families])
                whole = [len(ids), *map(len, marked)]
                yield pd.DataFrame({"part": part, "subset": np.arange(-1, found.shape[1])} | {
                    c: np.append(n, row) for c, n, row in zip(columns, whole, found)})

    fields = "".join(f", `{c}` long" for c in columns)
    return (postings.mapInPandas(sizes, f"part string, subset int{fields}").groupBy("part", "subset")
            .agg(*[F.sum(c).alias(c) for c in columns]))


def filter_orders(sizes: DataFrame, names: list[str], marks: list[str]) -> DataFrame:
    """One row per part, order of the filters and step, from the result of ``overlap_sizes``.

    ``kept`` documents are left after the step, ``removed`` go in it, ``redundant`` ones fail
    its filter but went before, ``unique_fails`` fail no other filter, ``<mark>_lost`` are those
    removed that carry the mark, and ``shapley`` is the sum of what the filter removes over
    all orders.  There are n! orders of n filters, so n should be small.
    """
    count, full = len(names), (1 << len(names)) - 1
    orders = list(permutations(range(count)))
    steps = np.array([[(sum(1 << f for f in order[:i]), f) for i, f in enumerate(order)] for order in orders])
    before, chosen = steps[..., 0].ravel(), steps[..., 1].ravel()
    after = before | 1 << chosen
    labels = np.repeat(["".join(names[f] for f in order) for order in orders], count)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, rows in batch[["part", "sizes"]].itertuples(index=False):
                table = np.array([[r[c] for c in ("size", *marks)] for r in rows]).T
                whole, (union, *marked) = table[0, 0], table[:, 1:]
                removed = union[after] - union[before]
                yield pd.DataFrame({
                    "part": part, "filter_order": labels, "step": np.tile(np.arange(1, count + 1), factorial(count)),
                    "kept": whole - union[after], "removed": removed, "redundant": union[1 << chosen] - removed,
                    "unique_fails": union[full] - union[full ^ 1 << chosen],
                    **{f"{m}_lost": u[after] - u[before] for m, u in zip(marks, marked)},
                    "shapley": np.bincount(chosen, removed, count).astype("i8")[chosen]})

    lost = "".join(f"`{m}_lost` long, " for m in marks)
    gathered = sizes.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", "size", *marks))).alias("sizes"))
    return gathered.mapInPandas(expand, "part string, filter_order string, step int, kept long, removed long, "
                                        f"redundant long, unique_fails long, {lost}shapley long")


def audit_filters(docs: DataFrame, fails: Mapping[str, Column], marks: Mapping[str, Column], part: Column,
                  id_col: str = "doc_id") -> DataFrame:
    """``filter_orders`` of the filters ``fails`` (name to condition) over all of ``docs``.

    An empty table gives no rows.
    """
    ready(docs.sparkSession)
    postings = stored(failing_ids(docs, fails, marks, part, id_col), "postings")
    return filter_orders(overlap_sizes(postings, list(marks)), list(fails), list(marks))


WHITE_SPACE = r"[\x20\x09-\x0D]+"


def quality_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails, by filter.

    A: fewer than 100 words.  B: fewer than four in five words are different.  C: more than
    a tenth of the characters are capitals (A-Z).  D: it holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 100, "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals > 10 * F.length(text), "D": text.rlike(r"[#$%&*|]")}
