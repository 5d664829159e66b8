"""Reply trees: enumerate their branches, rank them and format the best as conversations.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.common import ready, stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# Strings that chat templates give a meaning; inside texts they are escaped.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>",
                   "[INST]", "[/INST]")
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS)


def escaped(text: Column) -> Column:
    """The text with a backslash after the first character of every control string.

    One that already has backslashes there gets one more, so ``unescaped`` restores
    any text exactly.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_TAILS})", r"$1$2\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={_TAILS})", "$1")


def role_name(role: Column) -> Column:
    """A role on one line, reversibly; null is empty."""
    one_line = F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("%"), F.lit("%25")),
                         F.lit("\n"), F.lit("%0A"))
    return escaped(one_line)


def role_read(name: Column) -> Column:
    return F.replace(F.replace(unescaped(name), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def reply_paths(nodes: DataFrame) -> DataFrame:
    """(tree, leaf, node, distance) of every node on the path from each leaf to its root.

    ``nodes`` has tree, node and parent (null, or not in the tree, for a root).  The
    self-joins double the distance covered in each round, so a path of n nodes takes
    about log2(n) of them.  Nodes that only lead into a cycle belong to no path.
    """
    links = nodes.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    jumps = stored(links.join(known, ["tree", "parent"], "left_semi").select("tree", "node", "parent"),
                   "jumps")
    leaves = nodes.select("tree", "node").join(
        jumps.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("distance"))
    most = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < most:
        further = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("parent").alias("node"), (F.col("distance") + step).alias("distance"))
        paths = stored(paths.unionByName(further), "paths")
        step *= 2
        if step < most:
            ahead = jumps.select("tree", F.col("node").alias("parent"), F.col("parent").alias("far"))
            jumps = stored(jumps.join(ahead, ["tree", "parent"]).select(
                "tree", "node", F.col("far").alias("parent")), "jumps")
    return paths


def best_branches(nodes: DataFrame, paths: DataFrame, branches: int) -> DataFrame:
    """(tree, leaf, branch) of the branches with the highest mean score of their nodes.

    Null scores count as 0; ties go to the longer branch, then to the smaller leaf.
    """
    scores = nodes.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score"))
    ranked = (paths.join(scores, ["tree", "node"]).groupBy("tree", "leaf")
              .agg(F.avg("score").alias("score"), F.count("*").alias("n")))
    branch = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("n"), "leaf"))
    return ranked.withColumn("branch", branch).filter(F.col("branch") <= branches).select(
        "tree", "leaf", "branch")


def format_conversations(nodes: DataFrame, branches: int = 1, learn_role: str = "assistant") -> DataFrame:
    """(tree, branch, formatted, loss): the best branches of each tree, one per row.

    ``nodes`` has tree, node, parent, role, text and score; (tree, node) is unique.
    ``loss`` lists the start (from 0) and length, in characters of ``formatted``, of
    every text of ``learn_role``.  A null text is empty; an empty table gives no rows.
    Nodes with a null tree form one tree.
    """
    ready(nodes.sparkSession)
    # A struct is never null, so the null tree takes part in the joins.
    nodes = nodes.withColumn("tree", F.struct("tree"))
    paths = reply_paths(nodes)
    chosen = paths.join(best_branches(nodes, paths, branches), ["tree", "leaf"])
    head = F.concat(F.lit(TURN_START), role_name(F.col("role")), F.lit("\n"))
    turns = nodes.select("tree", "node", head.alias("head"),
                         escaped(F.coalesce("text", F.lit(""))).alias("text"),
                         F.coalesce(F.col("role") == learn_role, F.lit(False)).alias("learned"))
    turn = F.struct((-F.col("distance")).alias("place"), "head", "text", "learned")
    gathered = chosen.join(turns, ["tree", "node"]).groupBy("tree", "branch").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))

    def add(state: Column, t: Column) -> Column:
        start = state["length"] + F.length(t["head"])
        span = F.array(F.struct(start.alias("start"), F.length(t["text"]).alias("length")))
        return F.struct(
            (start + F.length(t["text"]) + len(TURN_END)).alias("length"),
            F.when(t["learned"], F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    nothing = F.struct(F.lit(0).alias("length"),
                       F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(TURN_END))), "")
    return gathered.select(F.col("tree.tree").alias("tree"), "branch", text.alias("formatted"),
                           F.aggregate("turns", nothing, add)["loss"].alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped."""
    parts = F.split(formatted, re.escape(TURN_END))
    parts = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(role_read(F.substr(role, F.lit(len(TURN_START) + 1))).alias("role"),
                        unescaped(F.substr(part, F.length(role) + 2)).alias("text"))

    return F.transform(parts, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda s: unescaped(
        F.substr(formatted, s["start"] + 1, s["length"]))), "")


def linear_threads(turns: DataFrame, tree_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Rows of plain conversations as reply trees without branches, in order of turn.

    Rows with the same turn follow each other by role and text, so none is lost.  Rows
    without a conversation id are one conversation with a null id.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    rows = turns.select(F.col(tree_col).alias("tree"), F.col(turn_col).alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    return rows.withColumn("node", F.row_number().over(order)).select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))
