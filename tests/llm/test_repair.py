"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import re
from itertools import product

import pytest

from rxpanel.llm.repair import KINDS, block_tables, number_rows, plan_repairs, repair_report, repaired_messages


def search(kinds: str) -> tuple[int, str]:
    """Cheapest edits by uniform-cost search over (cost, letters, roles so far), the first by letters on ties."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        # What may follow depends on the place, the last role and whether a pair is due.
        if (i, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", i, roles + role))
        if i < len(kinds):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, roles))
            if kinds[i] != "x":
                extra = 3 * kinds[i].isupper()
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + kinds[i].lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, roles + role))
    raise AssertionError


@pytest.mark.parametrize("length", range(6))
def test_plans_equal_search(length):
    # All strings of kinds up to three, then every 37th.
    for kinds in list(product(KINDS[:-1], repeat=length))[::1 if length < 4 else 37]:
        edits, cost = block_tables().repair("".join(kinds))
        assert (cost, edits[::2]) == search("".join(kinds)), kinds


# Made up for the test: chats with missing, repeated and cut rows, and ids and turns that are null.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 3, "user", "cut off"), (2, 4, "assistant", " \t"),
    (None, None, "tool", "What?"), (None, 5, None, None), (None, 6, "assistant", "Yes!"),
    (4, 1, "assistant", "Alone."),
]


def test_report_of_odd_chats(spark):
    rows = spark.createDataFrame(CHATS, "conv_id long, turn int, role string, text string").selectExpr("*", "'x' as kind", "1 as position")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(rows, ids).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi?", "assistant:Hello.")),
        2: (2, 1, 1, 1, 2, 14, "KDRD", digest("user:Hi?", "assistant:cut off")),
        3: (0, 0, 0, 0, 0, 0, "", digest()),
        4: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Alone.")),
        None: (0, 1, 0, 0, 2, 7, "RDK", digest("user:What?", "assistant:Yes!")),
    }


def test_messages_keep_their_order_and_empty_tables_work(spark):
    rows = spark.createDataFrame(CHATS, "conv_id long, turn int, role string, text string")
    numbered = number_rows(rows)
    messages = repaired_messages(numbered, plan_repairs(numbered)).where("conv_id = 4").orderBy("position", "part").collect()
    assert [(m.edit, m.role, m.text) for m in messages] == [("I", "user", ""), ("K", "assistant", "Alone.")]
    assert repair_report(rows.limit(0), rows.limit(0)).count() == 0
