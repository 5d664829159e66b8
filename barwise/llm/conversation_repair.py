"""Repair the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn.  Turns can be kept, given another role, deleted or inserted.
The cheapest edits are found in one pass over the turns in order:

* Four states tell what the repaired conversation ends with so far.  Each keeps the
  cheapest way to it (Viterbi), as a leaf of a tree of edits.  A state that can no longer
  be part of the cheapest repair is given up.
* A leaf that no longer has a way on is removed, with every ancestor that only it held.
* Once all remaining leaves share an ancestor, the edits up to it are final: they leave the
  tree as rows.  So memory holds only the turns whose edits are still open, however long
  the conversation is.
* Ways of equal cost are compared by all their open edits, and the first in ASCII order wins.

A conversation is read in order by one task, which streams it; its rows are sorted by Spark
and may spill.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.common import ready

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # of leaving a truncated turn in
# What a repaired conversation ends with: nothing yet, a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Turns to insert from one state before going on in another.
INSERTS = {NOTHING: {NOTHING: 0, USER: 1, ASSISTANT: 2}, SYSTEM: {SYSTEM: 0, USER: 1, ASSISTANT: 2},
           USER: {USER: 0, ASSISTANT: 1}, ASSISTANT: {ASSISTANT: 0, USER: 1}}
# Whatever follows the first state could follow the second for at most this much more.
DETOURS = {NOTHING: {SYSTEM: 4, USER: 5, ASSISTANT: 3}, SYSTEM: {NOTHING: 0, USER: 2, ASSISTANT: 0},
           USER: {NOTHING: 2, SYSTEM: 2, ASSISTANT: 2}, ASSISTANT: {NOTHING: 0, SYSTEM: 4, USER: 2}}
BLANK = r"^[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
ROWS_AT_ONCE = 500


def following(state: int) -> int:
    """The state after a user or assistant turn in its proper place."""
    return ASSISTANT if state == USER else USER


def ways(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(from, to, cost, edits) of everything that can be done about one turn."""
    best: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(start: int, end: int, cost: int, edits: str) -> None:
        best[start, end] = min(best.get((start, end), (cost, edits)), (cost, edits))

    for start, reach in INSERTS.items():
        offer(start, start, COSTS[DELETE], DELETE)
        if fault in ("blank", "duplicate"):
            continue
        for state, inserted in reach.items():
            cost = inserted * COSTS[INSERT] + (TRUNCATED_COST if fault == "truncated" else 0)
            fits = SYSTEM if initial == "s" and state == NOTHING else None
            if initial == "ua"[following(state) - USER]:
                fits = following(state)
            if fits is not None:
                offer(start, fits, cost + COSTS[KEEP], INSERT * inserted + KEEP)
            offer(start, following(state), cost + COSTS[REROLE], INSERT * inserted + REROLE)
    return [(start, end, *found) for (start, end), found in best.items()]


WAYS = {(initial, fault): ways(initial, fault)
        for initial in ("s", "u", "a", "") for fault in (None, "blank", "duplicate", "truncated")}


class Edits:
    """A node of the tree: the edits of one turn, after those of its parent."""

    __slots__ = ("edits", "parent", "references", "turn")

    def __init__(self, parent: Edits | None, edits: str, turn: tuple | None) -> None:
        self.parent, self.edits, self.turn, self.references = parent, edits, turn, []


def earlier(a: Edits, last_a: str, b: Edits, last_b: str) -> bool:
    """Whether the way over ``a`` comes before that over ``b`` in ASCII order.

    Both cover the same turns, so they are followed back in step to where they part.
    """
    left, right = [last_a], [last_b]
    while a is not b:
        left.append(a.edits)
        right.append(b.edits)
        a, b = a.parent, b.parent
    return "".join(reversed(left)) < "".join(reversed(right))


class Repair:
    """The open edits of one conversation; ``add`` and ``finish`` give those that are final."""

    def __init__(self) -> None:
        self.root = Edits(None, "", None)
        self.leaves = {NOTHING: (0, self.root)}
        self.state = NOTHING

    def _best(self, options: Iterator[tuple[int, int, str, int]]) -> dict[int, tuple[int, Edits, str]]:
        """The cheapest (cost, leaf, edits) to every state, ties by the order of all edits."""
        best: dict[int, tuple[int, Edits, str]] = {}
        for start, end, edits, cost in options:
            if start not in self.leaves:
                continue
            before, leaf = self.leaves[start]
            known = best.get(end)
            if known is None or before + cost < known[0] or (
                    before + cost == known[0] and earlier(leaf, edits, known[1], known[2])):
                best[end] = (before + cost, leaf, edits)
        return best

    def add(self, initial: str, fault: str | None, turn: tuple) -> Iterator[tuple]:
        options = WAYS[initial if initial in ("s", "u", "a") else "", fault]
        best = self._best((start, end, edits, cost) for start, end, cost, edits in options)
        old, self.leaves = self.leaves, {}
        for end, (cost, parent, edits) in best.items():
            if any(cost > best[other][0] + more for other, more in DETOURS[end].items() if other in best):
                continue
            leaf = Edits(parent, edits, turn)
            parent.references.append(leaf)
            self.leaves[end] = (cost, leaf)
        for _, leaf in old.values():
            while not leaf.references and leaf.parent is not None:
                leaf.parent.references.remove(leaf)
                leaf = leaf.parent
        yield from self._final()

    def _final(self) -> Iterator[tuple]:
        while len(self.root.references) == 1:
            self.root = self.root.references[0]
            self.root.parent = None
            yield from self._rows(self.root.edits, self.root.turn)

    def _rows(self, edits: str, turn: tuple | None) -> Iterator[tuple]:
        """(edit, turn, role, text, cost) of final edits; inserted turns have an empty text."""
        for edit in edits:
            number, role, text, fault = (None, None, "", None) if edit == INSERT else turn
            if edit != DELETE:
                if edit == KEEP and role[:1] == "s":
                    self.state = SYSTEM
                else:
                    self.state = following(self.state)
                    role = role if edit == KEEP else ROLES[self.state]
            late = TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
            yield edit, number, role, text, COSTS[edit] + late

    def finish(self) -> Iterator[tuple]:
        ends = [(NOTHING, 0), (SYSTEM, 2), (USER, 1), (ASSISTANT, 0)]
        _, leaf, inserted = self._best((state, NOTHING, INSERT * n, n * COSTS[INSERT]) for state, n in ends)[NOTHING]
        path = []
        while leaf is not self.root:
            path.append(leaf)
            leaf = leaf.parent
        for node in reversed(path):
            yield from self._rows(node.edits, node.turn)
        yield from self._rows(inserted, None)


def checked_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """(conv, turn, role, text, fault, illegal) of every row, partitioned by conversation.

    ``fault`` is the first of: ``blank``, no character but white space; ``duplicate``, an
    earlier turn has the same role and text; ``truncated``, the text ends in none of ``.!?``.
    ``illegal`` tells whether the turn may not follow the one before it.  Turns are in order
    of their number, nulls first, then of role and text.  Null roles and texts count as empty.
    """
    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = ["turn", "role", "text"]
    nth = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(Window.partitionBy("conv").orderBy(*order)), initial)
    fault = (F.when(F.col("text").rlike(BLANK), "blank").when(F.col("nth") > 1, "duplicate")
             .when(~F.col("text").rlike(FINISHED), "truncated"))
    return (rows.repartition("conv").withColumn("nth", nth).withColumn("fault", fault)
            .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))).drop("nth"))


def repaired_turns(checked: DataFrame) -> DataFrame:
    """(conv, edit, turn, role, text, cost) of the cheapest edits, from ``checked_turns``.

    ``edit`` is K (keep), R (another role), D (delete) or I (insert, with an empty text and no
    turn number).  Rows of a conversation follow each other in one partition, in order.
    """

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, repair, out = None, None, []
        for batch in batches:
            for of, *turn in batch[["conv", "turn", "role", "text", "fault"]].itertuples(index=False, name=None):
                if repair is None or of != conv:
                    if repair is not None:
                        out += [(conv, *row) for row in repair.finish()]
                    conv, repair = of, Repair()
                out += [(conv, *row) for row in repair.add(turn[1][:1], turn[3], tuple(turn))]
                if len(out) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
        if repair is not None:
            yield pd.DataFrame(out + [(conv, *row) for row in repair.finish()], columns=columns)

    columns = ["conv", "edit", "turn", "role", "text", "cost"]
    # As text, so that numbers beside nulls stay exact in pandas.
    ordered = checked.sortWithinPartitions("conv", "turn", "role", "text").select(
        F.col("conv").cast("string"), F.col("turn").cast("string"), "role", "text", "fault")
    return (ordered.mapInPandas(repaired, "conv string, edit string, turn string, role string, text string, cost long")
            .withColumns({"conv": F.col("conv").cast("long"), "turn": F.col("turn").cast("long")}))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """(conv, cost, audit, repaired_sha256) of every conversation, from ``repaired_turns``.

    ``audit`` joins the edits; the digest covers ``role:text`` of what is left, joined by newlines.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, edits, cost, left = None, [], 0, None

        def closed() -> pd.DataFrame:
            return pd.DataFrame({"conv": [conv], "cost": [cost], "audit": ["".join(edits)],
                                 "repaired_sha256": [(left or hashlib.sha256()).hexdigest()]})

        for batch in batches:
            for of, edit, role, text, price in batch[["conv", "edit", "role", "text", "cost"]].itertuples(
                    index=False, name=None):
                if of != conv or not edits:
                    if edits:
                        yield closed()
                    conv, edits, cost, left = of, [], 0, None
                edits.append(edit)
                cost += price
                if edit != DELETE:
                    line = f"{role}:{text}".encode("utf-8", "surrogatepass")
                    if left is None:
                        left = hashlib.sha256(line)
                    else:
                        left.update(b"\n" + line)
        if edits:
            yield closed()

    rows = repaired.withColumn("conv", F.col("conv").cast("string"))
    return rows.mapInPandas(digests, "conv string, cost long, audit string, repaired_sha256 string").withColumn(
        "conv", F.col("conv").cast("long"))


def repair_report(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """One row per conversation: missing turn numbers, faults by kind, illegal successions, and
    the cost, edits and digest of its repair.  An empty table gives no rows, and rows without
    a conversation id form one conversation."""
    ready(turns.sparkSession)
    checked = checked_turns(turns, conv_col, turn_col, role_col, text_col)

    def count(condition: Column) -> Column:
        return F.count_if(condition)

    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = checked.groupBy("conv").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"))
    repairs = repair_digests(repaired_turns(checked)).withColumnRenamed("conv", "_conv")
    return counts.join(repairs, F.col("conv").eqNullSafe(F.col("_conv"))).drop("_conv")
