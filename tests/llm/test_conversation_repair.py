"""Repaired conversations against the cheapest of all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from barwise.llm.conversation_repair import Repair, repair_report


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str, str]:
    """(cost, edits, roles) of the best of all repairs with at most three inserts between turns."""

    def after(roles: str, new: str) -> str | None:
        """The last roles, which decide what may follow, or None where ``new`` may not."""
        roles += new
        return (roles if len(roles) < 4 else roles[:-2]) if re.fullmatch("s?(ua)*u?", roles) else None

    @cache
    def rest(i: int, roles: str, inserts: int = 3) -> tuple[int, str, str] | None:
        moves = [("I", new, i, inserts - 1, 2) for new in "ua" if inserts]
        options = []
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                options.append((0, "", ""))
        else:
            role, fault = turns[i]
            moves.append(("D", "", i + 1, 3, 3))
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                moves += [("K", role, i + 1, 3, late), *[("R", new, i + 1, 3, 2 + late) for new in "ua"]]
        for edit, new, nth, left, cost in moves:
            now = after(roles, new)
            tail = None if now is None else rest(nth, now, left)
            if tail:
                options.append((cost + tail[0], edit + tail[1], new + tail[2]))
        return min(options, default=None)

    return rest(0, "")


# Made up for the tests: turns with random roles and faults.
def random_turns(rng: random.Random, n: int) -> list[tuple[str, str | None]]:
    return [(rng.choice("suauaux"), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(n)]


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(7)
    for _ in range(1500):
        turns = random_turns(rng, rng.randint(0, 9))
        repair, rows = Repair(), []
        for i, (role, fault) in enumerate(turns):
            rows += repair.add(role, fault, (i, role, "t", fault))
        rows += repair.finish()
        cost, edits, roles = cheapest(turns)
        assert ("".join(r[0] for r in rows), sum(r[4] for r in rows)) == (edits, cost), turns
        assert "".join(r[2][0] for r in rows if r[0] != "D") == roles


def test_open_edits_stay_few_in_a_long_conversation():
    rng, repair, most = random.Random(8), Repair(), 0
    for i, (role, fault) in enumerate(random_turns(rng, 20_000)):
        list(repair.add(role, fault, (i, role, "t", fault)))
        leaf, size = next(iter(repair.leaves.values()))[1], 0
        while leaf is not repair.root:
            leaf, size = leaf.parent, size + 1
        most = max(most, size)
    assert most < 100


def test_report_of_whole_conversations(spark):
    # Made up for the test: each conversation shows one fault.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 4, "user", "More"), (1, 5, "assistant", "So. \n"),
            (2, None, "assistant", "Hm."), (3, 0, "user", None), (3, 1, "user", " \t"),
            (4, 0, "user", "Eh?"), (4, 1, "user", "Eh?"), (4, 2, "assistant", "A."), (None, 0, None, "x"), (5, 7, "user", "A.\n")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    found = {r.conv: r for r in repair_report(docs).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    def values(conv):
        return tuple(found[conv])[1:]

    assert values(1) == (2, 0, 0, 1, 0, 1, "KKKK", digest("user:Hi.", "assistant:Yes!", "user:More", "assistant:So. \n"))
    assert values(2) == (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Hm."))
    assert values(3) == (0, 2, 0, 0, 1, 6, "DD", digest())
    assert values(4) == (0, 0, 1, 0, 1, 3, "KDK", digest("user:Eh?", "assistant:A."))
    assert values(5) == (0, 0, 0, 0, 0, 2, "KI", digest("user:A.\n", "assistant:"))
    assert values(None)[:7] == (0, 0, 0, 1, 0, 3, "D")
    assert repair_report(docs.limit(0)).count() == 0
