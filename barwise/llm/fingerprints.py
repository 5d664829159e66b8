"""Fingerprints of texts: the smallest hashes of their word shingles.

A sketch keeps the SKETCH_SIZE smallest distinct hashes of a set of shingles.  The sketch
of a union is the smallest hashes of both sketches, so parts can be sketched apart and
merged, and the hashes that two sketches share estimate how alike the sets are.  Only
built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.common import bound_to, ready

SKETCH_SIZE = 64
SHINGLE_WORDS = 5
HASH_BITS = 48
HASH_DIGITS = HASH_BITS // 4
ROWS_PER_RANGE = 2_000
RANGES_MOST = 100_000


def shingle_sketch(text: Column, size: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """Ascending array of the smallest hashes of the distinct ``width``-word shingles.

    Words are lower-cased and separated by ASCII white space.  Fewer words make one
    shingle; a text without words, or null, has an empty sketch.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+",
                                            " ")), " ")

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0)))
        return F.transform(starts, lambda i: F.shiftrightunsigned(
            F.xxhash64(*(F.get(w, i + k) for k in range(width))), 64 - HASH_BITS))

    smallest = F.slice(F.sort_array(F.array_distinct(bound_to(words, hashes))), 1, size)
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]"), smallest).otherwise(
        F.array().cast("array<bigint>"))


def merged_sketch(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of the union of two sketched sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity: 1 for two empty sets, 0 if only one is empty."""
    shared = bound_to(merged_sketch(a, b, size), lambda both: F.size(
        F.array_intersect(F.array_intersect(both, a), b)) / F.size(both).cast("double"))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).when(
        (F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0)).otherwise(shared)


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    reach = F.element_at(sketch, size) / F.lit(float(1 << HASH_BITS))
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too; null if a is empty."""
    both = resemblance(a, b, size) * distinct_shingles(merged_sketch(a, b, size), size)
    return F.least(F.lit(1.0), F.try_divide(both, distinct_shingles(a, size)))


def fingerprint_text(sketch: Column) -> Column:
    """A sketch as text: its hashes in order, 12 hexadecimal digits each."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), HASH_DIGITS, "0")), "")


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, sketch, next_text, next_sketch) of every row, next by descending id.

    The row after the last is the first; null ids come last and a null text is empty.
    Rows with the same id follow each other by their text.  Ids are cut into ranges, and
    each range also gets the first row of the range after it, so no task sees more than
    about ROWS_PER_RANGE rows when ids are evenly spread.
    """
    ready(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    low, high, count = rows.agg(F.min("id"), F.max("id"), F.count("*")).first()
    low, span = (low or 0), float((high or 0) - (low or 0) + 1)
    ranges = min(max(1, count // ROWS_PER_RANGE), RANGES_MOST)
    where = F.coalesce(F.floor((F.col("id") - F.lit(low)) / F.lit(span) * ranges), F.lit(-1))
    rows = rows.withColumn("range", where).withColumn("copy", F.lit(0))

    tops = rows.groupBy("range").agg(F.max("id").alias("top"))
    order = Window.orderBy(F.desc("range"))       # one small row per range
    heads = tops.select("top", F.coalesce(F.lag("range").over(order),
                                          F.min("range").over(Window.partitionBy())).alias("before"))
    first = (rows.join(F.broadcast(heads), F.col("id").eqNullSafe(F.col("top")))
             .groupBy("top", "before").agg(F.min("text").alias("text"))
             .select(F.col("top").alias("id"), "text", F.col("before").alias("range"),
                     F.lit(1).alias("copy")))
    in_range = Window.partitionBy("range").orderBy("copy", F.desc("id"), "text")
    both = rows.unionByName(first).withColumn("sketch", shingle_sketch(F.col("text")))
    return (both.withColumn("next", F.lead(F.struct("text", "sketch")).over(in_range))
            .filter("copy = 0")
            .select("id", "text", "sketch", F.col("next.text").alias("next_text"),
                    F.col("next.sketch").alias("next_sketch")))
