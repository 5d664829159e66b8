"""Overlap of quality filters against plain sets, over every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import filter_audit
from barwise.llm.filter_audit import (audit_filters, merged, quality_filters, repeats_earlier, text_identity,
                                      union_sizes)


def test_merged_lists_equal_sets():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))).astype(np.int32) for _ in range(2))
        assert merged(a, b).tolist() == sorted({*a.tolist(), *b.tolist()})
    lists = [np.array(x, np.int32) for x in ([1, 2], [2, 3], [])]
    assert union_sizes(lists).tolist() == [0, 2, 2, 3, 0, 2, 2, 3]


# Made up for the test: each text breaks some of the rules.
def invented_rows() -> list[tuple]:
    rng = random.Random(2)
    texts = [None, "", " \n", "word " * 120, "Ab#", "É" * 50]
    for _ in range(150):
        n = rng.choice([20, 99, 100, 140])
        words = [f"w{rng.randrange(rng.choice([60, 1000]))}" for _ in range(n)]
        texts.append(" ".join(words).upper() if rng.random() < 0.2 else "\t".join(words) + rng.choice(["", "$", "|"]))
    texts += rng.choices(texts, k=60)
    return [(i, t, rng.choice(["en", "fr", None]), rng.random() < 0.3, rng.choice([True, False, None]))
            for i, t in enumerate(texts)]


def failures(rows: list[tuple]) -> dict[int, set[str]]:
    seen, out = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[i] = {name for name, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}.items() if bad}
        seen.add(text)
    return out


@pytest.mark.parametrize("range_rows", [7, 1 << 16])
def test_every_order_equals_sets(spark, monkeypatch, range_rows):
    monkeypatch.setattr(filter_audit, "RANGE_ROWS", range_rows)
    rows = invented_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, good boolean, toxic boolean")
    conditions = quality_filters(F.coalesce("text", F.lit("")))
    flagged = repeats_earlier(docs.withColumn("same", text_identity(F.col("text"))), "same")
    found = audit_filters(flagged, conditions | {"E": F.col("repeats")},
                          {"good": F.col("good"), "toxic": F.col("toxic")}, F.col("part")).collect()
    fails = failures(rows)
    want = {}
    for part in {r[2] or "" for r in rows}:
        members = [r for r in rows if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in fails[r[0]]]
                left = [r for r in left if name not in fails[r[0]]]
                total[name] += len(removed)
                want[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in fails[r[0]] for r in members) - len(removed),
                    sum(fails[r[0]] == {name} for r in members), sum(bool(r[3]) for r in removed),
                    sum(bool(r[4]) for r in removed)]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(total[order[step - 1]])
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == want
    assert found[0].asDict().keys() >= {"kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"}


def test_null_and_repeated_ids_count_as_rows(spark):
    docs = spark.createDataFrame([(None, "a", 1), (None, "a", 2), (5, "a", 3), (5, "a", 4), (6, "a", 5)],
                                 "doc_id long, text string, ids int")
    flagged = repeats_earlier(docs.withColumn("same", text_identity(F.col("text"))), "same")
    assert sorted(r.ids for r in flagged.filter("repeats").collect()) == [5]
    found = audit_filters(flagged, {"R": F.col("repeats"), "N": F.lit(None)}, {}, F.lit("all")).collect()
    assert {(r.filter_order, r.step, r.kept, r.removed) for r in found} == {
        ("RN", 1, 4, 1), ("RN", 2, 4, 0), ("NR", 1, 5, 0), ("NR", 2, 4, 1)}


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, {"A": F.lit(True)}, {}, F.col("lang")).count() == 0
