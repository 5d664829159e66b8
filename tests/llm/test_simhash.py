"""SimHash fingerprints and their groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from barwise.llm import simhash as S


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values: dict[int, int], radius: int = 3) -> dict[int, int]:
    """Smallest id reachable over fingerprints within the radius, by comparing all pairs."""
    group = {i: i for i in values}
    for i, a in values.items():
        for j, b in values.items():
            if j < i and (a ^ b).bit_count() <= radius:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


# Made up for the test: random words, copies with few changes, and odd texts.
def invented_texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "Two words", "ÉTÉ  Été\x0bx y"]
    for _ in range(8):
        base = [f"w{rng.randrange(10_000)}" for _ in range(400)]
        for _ in range(6):
            changed = list(base)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(400)] = "other"
            texts.append("\n".join(changed).upper() if rng.random() < 0.3 else " ".join(changed))
    return [*texts, " ".join(f"v{i % 977}" for i in range(70_000))]


def test_fingerprints_equal_the_definition():
    for text in invented_texts():
        assert S.simhash(text) % (1 << 64) == plain_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_close_pairs_equal_brute_force(radius):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 63, 700, dtype=np.uint64)
    for i in range(0, 690, 3):
        for bit in rng.integers(0, 64, rng.integers(0, 7)):
            values[i + 1] = values[i] if bit == 0 else values[i] ^ np.uint64(1 << int(bit))
        values[i + 2] = values[i + 1] ^ np.uint64(1 << int(rng.integers(0, 64)))
    found = {(int(i), int(j)) for a, b in S.close_pairs(values, radius) for i, j in zip(a, b)}
    apart = np.bitwise_count(values[:, None] ^ values[None])
    assert found == {(int(i), int(j)) for i, j in np.argwhere(apart <= radius) if i < j}


def test_groups_equal_brute_force(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string, id int")
    found = {r.id: (r.fingerprint % (1 << 64), r.component_id) for r in S.fingerprint_groups(docs).collect()}
    values = {i: plain_simhash(t) for i, t in enumerate(texts)}
    group = groups_of(values)
    assert found == {i: (v, group[i]) for i, v in values.items()}
    assert 1 < len(set(group.values())) < len(texts) - 5


def test_keys_with_many_fingerprints_lose_no_link(spark, monkeypatch):
    rng = random.Random(6)
    values = {}
    for i in range(300):  # half of them close to one another, all with equal high bits
        low = 0 if i % 2 else rng.getrandbits(40)
        for _ in range(3):
            low ^= 1 << rng.randrange(40)
        values[i] = low
    distinct = {v: i for i, v in sorted(values.items(), reverse=True)}
    rows = spark.createDataFrame([(i, v) for v, i in distinct.items()], "id long, fingerprint long")
    monkeypatch.setattr(S, "BLOCK", 20)
    monkeypatch.setattr(S, "TOGETHER", 64)
    links = [(r.a, r.b) for r in S.similar_fingerprints(rows, 3).collect()]
    group = {i: i for i in distinct.values()}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {k: low if g == high else g for k, g in group.items()}
    assert group == groups_of({i: v for v, i in distinct.items()})


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (3, "A b  c")],
                                 "doc_id long, text string")
    assert sorted((r.id is None, r.component_id) for r in S.fingerprint_groups(docs).collect()) == [
        (False, 3), (False, 3), (False, 3), (True, None)]
    assert S.fingerprint_groups(docs.limit(0)).count() == 0
