"""Mix the texts of several sources so that each contributes a target number of words.

The words of a source form one stream, cut into blocks of fixed length.  A source that
is to give more words than it has is passed more than once.  In each pass the blocks
are visited in the order of a pseudorandom permutation of their indexes, and each slot
falls into an output shard at random, so the source counts of a shard follow a
multinomial draw while every source's total stays exact.  Slots and texts meet by the
index of their block.  Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.common import ready, stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A word with the white space after it, and before it at the start of the text.
SPACED_WORD = r"(\A[\x20\x09-\x0D]*[^\x20\x09-\x0D]+[\x20\x09-\x0D]*|[^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"
WEIGHTS = (1, 2, 3)     # of the sources in order, repeating
MOST = 3                # times a source's own size that it gives at most
BLOCK_WORDS = 64        # short, so that small sources meet their targets too
SHARDS = 64
SLOTS_PER_TASK_ROW = 4_096
ROUNDS = 12             # of the permutation


def word_count(text: Column) -> Column:
    """Words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_name(source: Column) -> Column:
    """A name that is never null, ordered by code point with the null source last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(">"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST) -> DataFrame:
    """``sizes`` (source, source_size; one row per source) with source_no and target.

    Sources in order of their names take the weights in turn and share the
    sum of all sizes.  Targets stop at ``most`` times the source's size; what is cut
    off is shared again by weight until no target is above.  With the sources ordered
    by size over weight, those cut off come first, so running sums give the answer.
    """
    order = Window.orderBy("source")
    numbered = sizes.withColumn("source_no", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.col("source_no"), F.lit(len(weights))) + 1).cast("int"))
    bounded = numbered.withColumn("weight", weight.cast("double")).withColumn(
        "bound", F.lit(float(most)) * F.col("source_size"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("bound") / F.col("weight"), "source_no").rowsBetween(
        Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))
             ) / (F.sum("weight").over(everything)
                  - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    reached = bounded.withColumn("level", level)
    # The first source that stays below its bound fixes the level for all after it.
    open_level = F.min_by("level", F.when(F.col("bound") > F.col("weight") * F.col("level"), F.struct(
        F.col("bound") / F.col("weight"), "source_no"))).over(everything)
    return reached.withColumn("open", open_level).select(
        "source", "source_no", "source_size",
        F.coalesce(F.least("bound", F.col("weight") * F.col("open")), "bound").alias("target"))


def permuted(index: Column, count: Column, *keys: Column) -> Column:
    """Place of ``index`` in a pseudorandom permutation of 0 .. count - 1 set by the keys.

    In every round an index and its mirror image around a random point change places
    or not, as a hash of the larger of both decides.
    """
    def swap(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.xxhash64(F.lit(17), turn, *keys) - x, count)
        bit = F.xxhash64(F.lit(29), turn, *keys, F.greatest(x, mirror)).bitwiseAND(F.lit(1))
        return F.when(bit == 1, mirror).otherwise(x)

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), index.cast("long"), swap)


def placed_rows(rows: DataFrame, weights: tuple[int, ...], most: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Each row's place in the word stream of its source, and the sources with their targets.

    ``rows`` has source (a name), size (words) and key; added are lot, nth (which tell
    repeated rows apart within a source), start, source_no, source_size and target.
    """
    # Neither the lots of a source nor the rows of a lot grow faster than the root of the table.
    lots = max(1, math.isqrt(rows.count()))
    rows = rows.withColumn("lot", F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(lots)).cast("int"))
    # Sums per lot first: a source may hold most rows, but never its lots.
    lots = rows.groupBy("source", "lot").agg(F.sum("size").alias("lot_size"))
    ahead = F.sum("lot_size").over(Window.partitionBy("source").orderBy("lot"))
    lots = lots.withColumn("lot_start", ahead - F.col("lot_size"))
    sources = source_targets(lots.groupBy("source").agg(F.sum("lot_size").alias("source_size")),
                             weights, most)
    plan = lots.join(F.broadcast(sources), "source").select(
        "source", "lot", "lot_start", "source_no", "source_size", "target")
    in_lot = Window.partitionBy("source", "lot").orderBy(
        F.xxhash64(F.lit(seed + 1), "key"), "key", "size")
    return (rows.withColumn("nth", F.row_number().over(in_lot))
            .withColumn("before", F.sum("size").over(in_lot.rowsBetween(Window.unboundedPreceding, 0))
                        - F.col("size"))
            .join(plan, ["source", "lot"])
            .withColumn("start", F.col("lot_start") + F.col("before"))), sources


def drawn_slots(sources: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """The slots of every source, as many passes over its blocks as its target needs.

    Returns source_no, source_size, wanted (the target in whole words), pass, turn (place of
    the slot in its pass), block (the index that the permutation of the pass puts there),
    shard and place (order within the shard).  The last pass may offer more than is wanted.
    """
    quotas = (sources.filter("source_size > 0")
              .withColumn("blocks", F.ceil(F.col("source_size") / F.lit(block_words)))
              .withColumn("wanted", F.round("target").cast("long"))
              .withColumn("slots", F.ceil(F.col("wanted") / F.col("source_size")) * F.col("blocks"))
              .filter("slots > 0"))
    chunk = F.lit(SLOTS_PER_TASK_ROW)
    # A stated number of partitions stays: few rows here become very many below.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (quotas.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / chunk))))
            .repartition(tasks, "source_no", "chunk")
            .withColumn("slot", F.explode(F.sequence(
                F.col("chunk") * chunk, F.least(F.col("slots"), (F.col("chunk") + 1) * chunk) - 1)))
            .withColumn("pass", F.floor(F.col("slot") / F.col("blocks")))
            .withColumn("turn", F.col("slot") - F.col("pass") * F.col("blocks"))
            .select("source_no", "source_size", "wanted", "pass", "turn",
                    permuted(F.col("turn"), F.col("blocks"), F.lit(seed), F.col("source_no"),
                             F.col("pass")).alias("block"),
                    F.pmod(F.xxhash64(F.lit(seed + 2), "source_no", "slot"), F.lit(shards))
                    .cast("int").alias("shard"),
                    F.xxhash64(F.lit(seed + 3), "source_no", "slot").alias("place")))


def mix_sources(docs: DataFrame, size_col: str, source_col: str, key_col: str,
                weights: tuple[int, ...] = WEIGHTS, most: int = MOST,
                block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """The runs of words that the mix takes from each row of ``docs``.

    Returns ``row`` (a struct of all columns of docs), ``row_key`` (tells repeated rows
    apart), source_size, target, and for every run: first (word offset in the text),
    words (its length), pass, shard and place (order within the shard).  A row of which
    nothing is taken appears once with null in these.  Null sources are one source;
    rows of size 0 or null are never taken.  The result depends on the rows and
    ``seed`` alone.
    """
    ready(docs.sparkSession)
    placed, sources = placed_rows(docs.select(
        F.struct(*docs.columns).alias("row"), source_name(F.col(source_col)).alias("source"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"),
        F.col(key_col).alias("key")), weights, most, seed)
    block = F.lit(block_words)
    blocks = F.sequence(F.floor(F.col("start") / block),
                        F.floor((F.col("start") + F.col("size") - 1) / block))
    pieces = (placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, blocks)))
              .select("row", "source_no", "lot", "nth", "size", "source_size", "target", "start", "block"))
    # Whole passes give every word once; in the last one the slots give what is left of the
    # target, and the last of them may take only a part of its block.
    left = F.col("wanted") - F.col("pass") * F.col("source_size")
    room = F.when(left >= F.col("source_size"), block).otherwise(F.least(block, left - F.col("turn") * block))
    slots = (drawn_slots(sources, block_words, shards, seed).withColumn("room", room).filter("room > 0")
             .select("source_no", "block", "room", "pass", "shard", "place"))
    # First word of the row in the block, and the one after its last.
    begin = F.greatest(F.col("start"), F.col("block") * block)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block + F.col("room"))
    taken = F.col("room").isNotNull() & (end > begin)
    return pieces.join(slots.hint("merge"), ["source_no", "block"], "left").select(
        "row", F.struct("source_no", "lot", "nth").alias("row_key"), "size", "source_size", "target",
        F.when(taken, begin - F.col("start")).alias("first"), F.when(taken, end - begin).alias("words"),
        F.when(taken, F.col("pass")).alias("pass"), F.when(taken, F.col("shard")).alias("shard"),
        F.when(taken, F.col("place")).alias("place"))


def _filled_slots(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """The slots whose blocks hold the start of a document, until the target is met.

    Added are head (start of the block's first document) and left (words that the target
    still wants when the slot's turn comes).
    """
    heads = placed.groupBy("source_no", "block").agg(F.min("start").alias("head"), F.sum("size").alias("words"))
    filled = stored(slots.join(heads, ["source_no", "block"]).withColumn(
        "chunk", F.floor(F.col("turn") / F.lit(SLOTS_PER_TASK_ROW))), "slots")
    # Running sums over chunks first, then within each: a source may have very many slots.
    earlier = Window.partitionBy("source_no", "pass").orderBy("chunk")
    chunks = filled.groupBy("source_no", "pass", "chunk").agg(F.sum("words").alias("sum")).select(
        "source_no", "pass", "chunk", (F.sum("sum").over(earlier) - F.col("sum")).alias("chunk_start"))
    in_chunk = Window.partitionBy("source_no", "pass", "chunk").orderBy("turn")
    given = F.col("chunk_start") + F.sum("words").over(in_chunk) - F.col("words")
    return (filled.join(chunks, ["source_no", "pass", "chunk"])
            .withColumn("left", F.col("wanted") - F.col("pass") * F.col("source_size") - given)
            .filter("left > 0").select("source_no", "block", "pass", "shard", "place", "head", "left"))


def mixed_texts(docs: DataFrame, text_col: str = "text", source_col: str = "source",
                key_col: str = "doc_id", weights: tuple[int, ...] = WEIGHTS, most: int = MOST,
                block_words: int = 1_024, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """The mix as whole texts, with the columns of ``docs``, in the order of the drawn shards.

    The slots are those of ``mix_sources``, but a slot gives the whole documents that start
    in its block.  Every pass over a source gives each of its documents once, so a document
    passed twice appears twice.  The last pass stops at the target: only the document that
    lies across it is cut, white space between words kept.  Rows are sorted by shard and by
    place in it.  Texts without words are left out; null sources are one source.
    """
    ready(docs.sparkSession)
    others = [c for c in docs.columns if c != text_col]
    placed, sources = placed_rows(docs.select(
        F.struct(*others).alias("row"), F.col(text_col).alias("text"),
        source_name(F.col(source_col)).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.col(key_col).alias("key")), weights, most, seed)
    placed = placed.filter("size > 0").withColumn("block", F.floor(F.col("start") / F.lit(block_words)))
    slots = _filled_slots(placed, drawn_slots(sources, block_words, shards, seed))
    ahead = F.col("left") - (F.col("start") - F.col("head"))
    taken = (placed.select("row", "text", "size", "source_no", "start", "block")
             .join(slots, ["source_no", "block"])
             .withColumn("words", F.least(F.col("size"), ahead)).filter("words > 0"))
    text = F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(
        F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(1)), F.lit(1), F.col("words").cast("int")), ""))
    return taken.orderBy("shard", "place", "source_no", "pass", "start").select(
        *(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
