"""SimHash fingerprints of texts, and the groups of texts whose fingerprints nearly agree.

1. Each text gets 64 bits: a bit is set if more than half of its shingle hashes have it.
   Texts with equal fingerprints count as one from then on.
2. The 64 bits are cut into parts.  Fingerprints that differ in at most ``radius`` bits
   agree in all but ``radius`` of the parts, so they share one of the keys made of the
   remaining ones.  No link can be missed.  More parts make more and longer keys.
3. Fingerprints with a common key are compared bit-sliced: bit i of 64 fingerprints lies in
   one word, and carry-save counters add up 64 distances at a time.  Words in which every
   distance is above the radius are given up early.

A key shared by very many fingerprints is cut into blocks that meet pair by pair, so no
task holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import ready, stored
from barwise.llm.components import connected_components

BITS = 64
SHINGLES_AT_ONCE = 1 << 16  # of a long text
BLOCK = 2048                # fingerprints of a key in one block; two blocks meet at a time
TOGETHER = 4096             # fingerprints compared in one go: small keys share it
PARTS = 5                   # of a fingerprint: ten keys of 25 or 26 bits at radius 3
QUERIES = 512               # rows of a comparison held at a time
EMPTY = np.uint64(0)
FULL = ~EMPTY


def simhash(text: str | None, width: int = 3, seed: int = 42) -> int:
    """The fingerprint of a text as a signed 64-bit number.

    A-Z count as lower case and words are separated by ASCII white space.  Shingles are
    ``width`` words joined by single spaces, repeats included; a text with fewer words is
    one shingle, and one without words has the fingerprint 0.  A bit is set if it is set in
    over half of the XXH64 hashes of the shingles.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    data, take = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - take + 1].tolist()
    ends, digest = ends[take - 1:].tolist(), xxhash.xxh64_intdigest
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(data[a:b], seed) for a, b in zip(starts[part], ends[part])], "<u8")
        set_in += bit_table(hashes).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(starts), bitorder="little").view("<i8")[0])


def bit_table(values: np.ndarray) -> np.ndarray:
    """One row per 64-bit value with its bits as 0 and 1, lowest first."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """(id, fingerprint) of every row."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "fingerprint": [simhash(t, width) for t in batch["text"]]})

    # As text, so that ids beside nulls stay exact in pandas.
    chosen = docs.select(F.col(id_col).cast("long").cast("string").alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInPandas(rows, "id string, fingerprint long").withColumn("id", F.col("id").cast("long"))


def close_pairs(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (i, j), i < j, of values that differ in at most ``radius`` bits.

    The counters start so far below their overflow that it marks a distance above the
    radius.  Work is kept per query and word of 64 values, and dropped with the word.
    """
    bits = bit_table(values)
    words = -(-len(values) // BITS)
    planes = np.zeros((BITS, 8 * words), np.uint8)
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    planes[:, :packed.shape[1]] = packed
    planes = planes.view("<u8")
    # Bits that split the values evenly tell most, so they come first.
    order = np.argsort(np.abs(bits.mean(axis=0) - 0.5), kind="stable")
    counters = radius.bit_length()
    ahead = (1 << counters) - 1 - radius
    beyond = len(values) % BITS
    for first in range(0, len(values), QUERIES):
        queries = np.arange(first, min(first + QUERIES, len(values)))
        query, word = np.divmod(np.arange(len(queries) * (words - first // BITS)), words - first // BITS)
        query, word = query + first, word + first // BITS
        # Only later values are of interest; the rest counts as too far.
        over = np.where(word > query // BITS, EMPTY, FULL)
        same = word == query // BITS
        over[same] = FULL >> (BITS - 1 - query[same] % BITS).astype(np.uint64)
        if beyond:
            over[word == words - 1] |= FULL << np.uint64(beyond)
        count = [np.full(len(over), FULL if ahead >> c & 1 else EMPTY) for c in range(counters)]
        for done, bit in enumerate(order):
            if done % 8 == 0:
                alive = np.flatnonzero(over != FULL)
                if len(alive) < len(over):
                    query, word, over = query[alive], word[alive], over[alive]
                    count = [c[alive] for c in count]
                if not len(over):
                    break
            carry = planes[bit][word] ^ np.where(bits[query, bit], FULL, EMPTY)
            for c in count:
                both = c & carry
                c ^= carry
                carry = both
            over |= carry
        at, lane = np.nonzero(bit_table(~over))
        yield query[at], word[at] * BITS + lane


def linking_pairs(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of places, enough to connect all values that are linked over close pairs."""
    group, links = np.arange(len(values)), []
    for left, right in close_pairs(values, radius):
        cuts = np.flatnonzero(np.diff(left)) + 1
        for i, others in zip(left[np.concatenate(([0], cuts))] if len(left) else [], np.split(right, cuts)):
            others = others[group[others] != group[i]]
            joined, place = np.unique(group[others], return_index=True)
            if len(joined):
                links += [(int(i), int(j)) for j in others[place]]
                group[np.isin(group, joined)] = group[i]
    return links


def key_masks(parts: int, radius: int) -> list[int]:
    """Masks of the key bits, as signed numbers: every choice of all but ``radius`` parts."""
    cuts = [BITS * i // parts for i in range(parts + 1)]
    pieces = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(pieces, parts - radius)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def similar_fingerprints(distinct: DataFrame, radius: int, parts: int = PARTS) -> DataFrame:
    """Links (a, b) between ids of ``distinct`` (id, fingerprint), enough to connect every pair
    of fingerprints that differ in at most ``radius`` bits.

    ``parts`` must be above ``radius``.  With the default, 10^11 evenly spread fingerprints
    still fill little more than one block a key.
    """
    masks = key_masks(parts, radius)
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(masks)])
    keyed = distinct.select("id", "fingerprint", F.explode(keys).alias("k")).select("id", "fingerprint", "k.*")
    blocks = (keyed.groupBy("table", "key").count().filter("count > 1")
              .select("table", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    # Blocks meet pair by pair; a key with one block is compared within it.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1),
                      lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    meetings = (keyed.join(blocks, ["table", "key"]).withColumn("block", block)
                .withColumn("other", F.explode(others))
                .select("table", "key", F.least("block", "other").alias("low"),
                        F.greatest("block", "other").alias("high"), "id", "fingerprint"))
    place = ["table", "key", "low", "high"]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        links = linking_pairs(rows["fingerprint"].to_numpy().view(np.uint64), radius)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole groups, compared together: a close pair of different groups is a link too."""
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= TOGETHER:
                rows = pd.concat(waiting, ignore_index=True)
                begins = np.flatnonzero((rows[place] != rows[place].shift()).any(axis=1))
                cut = begins[-1]
                if cut:
                    yield compare(rows[:cut])
                waiting, size = [rows[cut:]], len(rows) - cut
        if size:
            yield compare(pd.concat(waiting, ignore_index=True))

    return (meetings.repartition(*place).sortWithinPartitions(*place)
            .mapInPandas(links, "a long, b long").filter("a != b"))


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                       radius: int = 3, parts: int = PARTS) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    Two rows link when their fingerprints differ in at most ``radius`` bits, texts without
    words included.  component_id is the smallest id reachable over links, the row's own
    id included.  Rows with a null id link with nothing and have no component.  Repeated
    rows are repeated in the result; an empty table gives no rows.
    """
    ready(docs.sparkSession)
    rows = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    distinct = stored(rows.filter("id is not null").groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.count("*").alias("n")), "distinct")
    groups = connected_components(similar_fingerprints(distinct.select("id", "fingerprint"), radius, parts))
    # Only fingerprints that several rows or a link share need a component from elsewhere.
    named = (distinct.join(groups, distinct["id"] == groups["node"], "left").filter("n > 1 or component is not null")
             .select("fingerprint", F.coalesce("component", "id").alias("component")))
    return rows.join(named, "fingerprint", "left").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
