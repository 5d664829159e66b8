"""Exact Jaccard similarity join of word-shingle sets, and the groups it links.

1. Every text becomes a set of shingle hashes; equal sets count as one from then on.
2. Set sizes are cut into bands.  Two sets that link differ in at most k shingles,
   with k known from the band.  Cutting the hash range into more than k parts leaves
   at least one part in which both sets agree, so each set emits one signature per
   part and linked sets share one.  No link can be missed.
3. Sets that share a signature meet in the tile of the smallest of them.  Only their sizes
   and parity bitmaps travel there.  One bit count bounds the overlap of two sets from above
   and rules out nearly all that are not similar.
4. Pairs that pass get an exact intersection of their sorted hash arrays, which are made
   from the texts of these pairs alone.

Close copies share signatures with many sets and pass in nearly all pairs.  So the tiles are
visited three times.  First each set is looked at in one tile only, then in all tiles whose
members are not connected yet; both times only as many pairs are checked as it takes to
connect what passes.  The last visit checks every pair that passes between groups which are
still apart.  A large tile is cut into blocks that meet pair by pair, so no task holds it whole.

Texts without words, null texts and null ids link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.common import ready, stored
from barwise.llm.components import connected_components
from barwise.llm.shingles import mix, set_hash, shingle_set

BAND_GROWTH = 1.4     # upper end of a size band over its lower end
LEAST_BITS, MOST_BITS = 256, 1 << 20  # of a bitmap; in between, four to eight a shingle
BLOCK_SETS = 2048     # sets in a block of a tile at most (about, as for the next),
BLOCK_SHINGLES = 1 << 21  # and their shingles together, which bounds a task's memory


def size_bands(largest: int) -> np.ndarray:
    """Lower ends of the size bands up to a set size."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(int(ends[-1] * BAND_GROWTH) + 1)
    return np.array(ends)


BANDS = size_bands(1 << 40)


def part_signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set: two sets of at least ``percent`` similarity share one.

    Sets in a band whose upper end allows no difference give none: there only equal
    sets link.
    """
    size = len(hashes)
    first = np.searchsorted(BANDS, -(-size * percent // 100), "right") - 1
    last = np.searchsorted(BANDS, size, "right") - 1
    found = []
    for band in range(first, last + 1):
        differ = int(BANDS[band + 1] - 1) * (100 - percent) // percent
        if not differ:
            continue
        spare = 1 + differ // 10
        parts = differ + 1 + spare
        # Parts with few shingles say little.  They are left out unless the set has
        # so many that they could be all that two linked sets agree in.
        few = max(1, int(BANDS[band]) // parts // 2)
        place = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        cuts = np.searchsorted(place, np.arange(parts + 1, dtype=np.uint64))
        counts = np.diff(cuts)
        sums = np.zeros(parts, np.uint64)
        full = counts > 0
        sums[full] = np.add.reduceat(hashes, cuts[:-1][full])
        tags = mix(np.arange(parts, dtype=np.uint64) + np.uint64((band + 1) << 40))
        signatures = mix(sums + tags)
        strong = counts >= few
        found.append(signatures[strong] if parts - strong.sum() <= spare else signatures)
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingled(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, text_hash, n_shingles, set_id, bitmap) of every row; the last two are null without shingles."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "text_hash": batch["text_hash"], "n_shingles": [len(s) for s in sets],
                "set_id": pd.array([set_hash(s) if len(s) else None for s in sets], "Int64"),
                "bitmap": [parity_bitmap(s).tobytes() if len(s) else None for s in sets]})

    chosen = docs.select(F.col(id_col).cast("long").cast("string").alias("id"), F.col(text_col).alias("text"),
                         text_hash(text_col).alias("text_hash"))
    return (chosen.mapInPandas(rows, "id string, text_hash long, n_shingles long, set_id long, bitmap binary")
            .withColumn("id", F.col("id").cast("long")))


def text_hash(text_col: str) -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def _shared_signatures(docs: DataFrame, text_col: str, width: int, percent: int) -> DataFrame:
    """(center, set_id): the tiles in which sets that share a signature meet."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            owners, parts = [], []
            for text in batch["text"]:
                hashes = shingle_set(text, width)
                owner = set_hash(hashes) if len(hashes) else None
                if owner is not None and owner not in seen:
                    seen.add(owner)
                    owners.append(owner)
                    parts.append(part_signatures(hashes, percent))
            if owners:
                yield pd.DataFrame({
                    "signature": np.concatenate(parts).view(np.int64),
                    "set_id": np.repeat(np.array(owners, np.int64), [len(p) for p in parts])})

    signatures = docs.select(F.col(text_col).alias("text")).mapInPandas(
        rows, "signature long, set_id long")
    center = F.min("set_id").over(Window.partitionBy("signature"))
    pairs = signatures.withColumn("center", center).filter("center != set_id")
    return pairs.select("center", "set_id").distinct()


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays of distinct values."""
    both = np.sort(np.concatenate((a, b)), kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of the hashes fall on i.  Longer for larger sets."""
    bits = min(max(LEAST_BITS, 1 << (4 * len(hashes) - 1).bit_length()), MOST_BITS)
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def common_width(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps folded to the length of the shortest, one per row; parities simply add up."""
    words = min(map(len, bitmaps))
    return np.stack([np.bitwise_xor.reduce(b.reshape(-1, words), axis=0) for b in bitmaps])


def passing_pairs(tile: pd.DataFrame, percent: int, every: bool) -> Iterator[tuple[int, int]]:
    """Pairs of set ids in a tile that may be similar, by their sizes and bitmaps.

    Rows with equal ``known`` are connected already.  With two blocks, only pairs across them
    are compared.  Unless ``every`` pair is wanted, those that would connect what earlier
    pairs connect are left out.
    """
    tile = tile.sort_values(["size", "set_id"])
    ids, blocks, sizes = (tile[c].to_numpy() for c in ("set_id", "block", "size"))
    bitmaps = common_width([np.frombuffer(b, np.uint64) for b in tile["bitmap"]])
    across = blocks.min() != blocks.max()
    group = np.unique(tile["known"].to_numpy(), return_inverse=True)[1]
    for i in range(len(ids) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        others = np.arange(i + 1, end)
        others = others[group[i + 1:end] != group[i]]
        if across:
            others = others[blocks[others] != blocks[i]]
        if not len(others):
            continue
        apart = np.bitwise_count(bitmaps[others] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        total = sizes[others] + sizes[i]
        most = (total - apart) // 2
        for j in others[100 * most >= percent * (total - most)]:
            if every or group[j] != group[i]:
                yield int(ids[i]), int(ids[j])
                if not every:
                    group[group == group[j]] = group[i]


def candidate_pairs(tiles: DataFrame, sketches: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs (a, b) of set ids that may be similar, from every (center, low, high) of ``tiles``."""

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(passing_pairs(tile, percent, every), columns=["a", "b"], dtype="int64")

    return (tiles.join(sketches, "set_id").groupBy("center", "low", "high")
            .applyInPandas(compare, "a long, b long").distinct())


def similar_pairs(docs: DataFrame, pairs: DataFrame, sketches: DataFrame, id_col: str, text_col: str,
                  width: int, percent: int) -> DataFrame:
    """The ``pairs`` whose sets are similar, by an exact intersection of their hashes."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    # Stored, so that Spark knows how few ids these are before it plans to move any text.
    owners = stored(sketches.join(wanted, "set_id").select("id"), "owners")

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s for s in (shingle_set(text, width) for text in batch["text"]) if len(s)]
            if found:
                yield pd.DataFrame({"set_id": [set_hash(s) for s in found], "hashes": [s.tobytes() for s in found]})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = texts.join(owners, "id", "left_semi").select("text").mapInPandas(hashes, "set_id long, hashes binary")
    # An id may stand for several texts, so the sets are met by their own identity.
    sets = stored(sets.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = ([np.frombuffer(h, np.uint64) for h in batch[c]] for c in ("left", "right"))
            shared = np.array([overlap(a, b) for a, b in zip(left, right)], np.int64)
            total = np.array([len(a) + len(b) for a, b in zip(left, right)], np.int64)
            yield batch.loc[100 * shared >= percent * (total - shared), ["a", "b"]]

    return (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("hashes").alias("left")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("hashes").alias("right")), "b")
            .mapInPandas(exact, "a long, b long"))


def similar_links(docs: DataFrame, sets: DataFrame, id_col: str, text_col: str, width: int,
                  percent: int) -> DataFrame:
    """(node, component) of every set that is similar to another one, by set id.

    ``sets`` is the result of ``shingled``.
    """
    meets = stored(_shared_signatures(docs, text_col, width, percent), "tiles")
    members = meets.unionByName(meets.select("center", F.col("center").alias("set_id")).distinct())
    owned = sets.filter("set_id is not null and id is not null").select("set_id", "id", F.col("n_shingles").alias("size"), "bitmap")
    first = owned.groupBy("set_id").agg(F.min("id").alias("id")).join(members.select("set_id").distinct(), "set_id", "left_semi")
    sketches = stored(owned.join(first, ["set_id", "id"]).dropDuplicates(["set_id"]), "sketches")
    sizes, bitmaps = sketches.select("set_id", "size"), sketches.select("set_id", "size", "bitmap")

    def connected(tiles: DataFrame, before: DataFrame | None, every: bool) -> DataFrame:
        pairs = candidate_pairs(tiles, bitmaps, percent, every)
        links = similar_pairs(docs, pairs, sketches, id_col, text_col, width, percent)
        if before is not None:
            links = links.unionByName(before.select(F.col("node").alias("a"), F.col("component").alias("b")))
        return connected_components(links)

    def open_tiles(groups: DataFrame) -> DataFrame:
        known = sizes.join(groups, sizes["set_id"] == groups["node"], "left").select(
            "set_id", "size", F.coalesce("component", "set_id").alias("known"))
        return _open_tiles(members, known)

    groups = connected(_lowest_tiles(meets, sizes), None, every=False)
    groups = connected(open_tiles(groups), groups, every=False)
    return connected(open_tiles(groups), groups, every=True)


def _block_limit() -> Column:
    """Sets that fit in a block, given those of a tile (m) and their shingles (size)."""
    return F.greatest(F.lit(1.0), F.least(F.lit(BLOCK_SETS), F.col("m") * BLOCK_SHINGLES / F.col("size")))


def _lowest_tiles(meets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every set in the lowest of its tiles, in blocks that each hold the tile's center."""
    lowest = meets.groupBy("set_id").agg(F.min("center").alias("center"))
    blocks = (lowest.join(sizes, "set_id").groupBy("center")
              .agg(F.count("*").alias("m"), F.sum("size").alias("size"))
              .select("center", F.ceil(F.col("m") / _block_limit()).cast("int").alias("n")))
    others = lowest.join(blocks, "center").select(
        "center", "set_id", F.pmod(F.xxhash64("set_id"), F.col("n")).cast("int").alias("low"))
    centers = blocks.select("center", F.col("center").alias("set_id"),
                            F.explode(F.expr("sequence(0, n - 1)")).alias("low"))
    return others.unionByName(centers).select("center", "set_id", F.col("low").alias("block"), "low",
                                              F.col("low").alias("high"), F.col("set_id").alias("known"))


def _open_tiles(members: DataFrame, known: DataFrame) -> DataFrame:
    """The tiles whose members are not all connected, cut into pairs of blocks.

    The largest connected group of a tile fills the last blocks, which meet all others
    but not each other.  A tile that fits in one block stays whole.
    """
    placed = members.join(known, "set_id")
    tiles = (placed.groupBy("center", "known").agg(F.count("*").alias("m"), F.sum("size").alias("size"))
             .groupBy("center").agg(F.max(F.struct("m", "known")).alias("main"), F.sum("m").alias("m"),
                                    F.sum("size").alias("size"))
             .filter("m > main.m").withColumn("limit", _block_limit()))
    whole = F.col("m") <= F.col("limit")
    blocks = tiles.select(
        "center", F.col("main.known").alias("main"),
        F.when(whole, 1).otherwise(F.ceil((F.col("m") - F.col("main.m")) / F.col("limit")))
        .cast("int").alias("first"),
        F.when(whole, 0).otherwise(F.ceil(F.col("main.m") / F.col("limit"))).cast("int").alias("last"))
    in_main = (F.col("known") == F.col("main")) & (F.col("last") > 0)
    spread = F.xxhash64("set_id", "center")
    block = F.when(in_main, F.col("first") + F.pmod(spread, F.greatest("last", F.lit(1)))).otherwise(
        F.pmod(spread, F.col("first"))).cast("int")
    partners = F.when(in_main, F.col("first")).otherwise(F.col("first") + F.col("last"))
    return (placed.join(blocks, "center").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1)))
            .select("center", "set_id", "block", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high"), "known"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """(id, text_hash, n_shingles, component_id, first) of every row.

    ``first`` is the smallest (id, text_hash) of the rows that it is connected with; it is
    null for rows without a group.
    """
    ready(docs.sparkSession)
    sets = stored(shingled(docs, id_col, text_col, width), "shingled")
    groups = similar_links(docs, sets, id_col, text_col, width, percent)
    # A set's rows are counted before they meet its group, so many copies are one row here.
    copies = (sets.filter("set_id is not null and id is not null").groupBy("set_id")
              .agg(F.min(F.struct("id", "text_hash")).alias("first"), F.count("*").alias("n")))
    named = (copies.join(groups, F.col("set_id") == F.col("node"), "left").filter("n > 1 or component is not null")
             .withColumn("component", F.coalesce("component", "set_id")))
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    named = named.select("set_id", "component").join(firsts, "component").select("set_id", "first")
    return sets.drop("bitmap").join(named, "set_id", "left").select(
        "id", "text_hash", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("first.id", "id")).alias("component_id"),
        F.when(F.col("id").isNotNull(), F.col("first")).alias("first"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) of every row of ``docs``.

    Two rows link when 100 * |A and B| >= percent * |A or B| for their sets of
    distinct ``width``-word shingles.  component_id is the smallest id reachable over
    links, the row's own id included; null ids stay null.  Repeated rows are repeated
    in the result, and columns other than the two named ones are not looked at.
    """
    return _grouped(docs, id_col, text_col, width, percent).select("id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id.

    Rows with null ids, and texts without words, are kept.  An id may stand for several
    texts; each of them is kept or dropped by its own group.
    """
    grouped = stored(_grouped(docs, id_col, text_col, width, percent), "groups").filter("first is not null")
    own = F.struct("id", "text_hash")
    dropped = grouped.filter(own != F.col("first")).select("id", "text_hash").distinct()
    # Rows that are equal in id and text: one of them stays.
    repeated = grouped.filter(own == F.col("first")).groupBy("id", "text_hash").count().filter("count > 1")

    def matched(rows: DataFrame, by: DataFrame, how: str) -> DataFrame:
        return rows.join(by, (F.col(id_col).cast("long") == by["id"]) & (text_hash(text_col) == by["text_hash"]), how)

    kept = matched(docs, dropped, "left_anti")
    if repeated.isEmpty():
        return kept
    return matched(kept, repeated, "left_anti").unionByName(
        matched(kept, repeated, "left_semi").dropDuplicates([id_col, text_col]))
