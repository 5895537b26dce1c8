"""Conversation repair against all possible edits, and on odd rows. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from marketlens.llm.repair import Row, cheapest_edits, repair_conversations, repair_report

ROLES = ("system", "user", "user", "assistant", "assistant", "tool", "")
SCHEMA = "conv_id long, turn long, role string, text string, id int, step int"


def talk(said):
    seen, rows = set(), []
    for turn, role, text in said:
        rows.append(Row(turn, role, text, (role, text) in seen))
        seen.add((role, text))
    return rows


def by_trying_all(rows):
    """(cost, letters, result) of the cheapest of all edits, of equals the first in the alphabet."""
    best = (float("inf"), "", [])
    insertions = [added for n in range(3) for added in itertools.product(("user", "assistant"), repeat=n)]

    def go(at, cost, letters, result):
        nonlocal best
        if cost > best[0]:
            return
        for added in insertions:
            price, edits, turns = cost + 2 * len(added), letters + "I" * len(added), result + [(r, "") for r in added]
            if at == len(rows):
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in turns)):
                    best = min(best, (price, edits, turns), key=lambda b: b[:2])
                continue
            row, fault = rows[at], rows[at].fault()
            go(at + 1, price + 3, edits + "D", turns)
            if fault in (None, "truncated"):
                price += fault == "truncated"
                go(at + 1, price, edits + "K", turns + [(row.role, row.text)])
                for role in ("user", "assistant"):
                    go(at + 1, price + 2, edits + "R", turns + [(role, row.text)])

    go(0, 0, "", [])
    return best


def test_edits_are_the_cheapest_of_all():
    pick = random.Random(3)
    for _ in range(300):
        rows = talk([(k, pick.choice(ROLES), pick.choice(["Hi.", "Ok", "So?", " ", "Yes!"])) for k in range(pick.randint(0, 4))])
        _, letters, result = by_trying_all(rows)
        found = list(cheapest_edits(rows))
        assert "".join(e.edit for e in found) == letters
        assert [(e.role, e.text) for e in found if e.role is not None] == result


def test_edits_of_a_long_conversation_come_before_its_end():
    read = 0

    def rows():
        nonlocal read
        for k in range(50_000):
            read += 1
            yield Row(k, ("user", "assistant")[k % 2], f"Turn {k}.", False)

    edits = cheapest_edits(rows())
    assert next(edits).edit == "K" and read < 100
    assert sum(1 for _ in edits) == 49_999


def test_conversations_in_spark(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Bye"),
        (2, None, None, None), (3, 0, "user", " \n"), (None, 0, "system", "Be kind."), (None, 2, "assistant", "x" * 300_000 + "."),
    ]
    table = spark.createDataFrame([(*r, 5, 6) for r in rows], SCHEMA)
    edits = repair_conversations(table)
    found = {r.conv_id: r for r in repair_report(edits).collect()}
    assert set(found) == {None, 1, 2, 3}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 1)
    assert (one.audit, one.cost) == ("KKDD", 6)
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    for empty in (found[2], found[3]):
        assert (empty.blank, empty.audit, empty.repaired_sha256) == (1, "D", hashlib.sha256(b"").hexdigest())
    assert found[None].audit == "KIK"
    steps = edits.where("id is null").orderBy("step").collect()
    assert [(s.edit, s.role, len(s.text)) for s in steps] == [("K", "system", 8), ("I", "user", 0), ("K", "assistant", 300_001)]
    assert repair_report(repair_conversations(table.limit(0))).count() == 0


def test_order_of_rows_changes_nothing(spark):
    pick = random.Random(8)
    rows = [(c, pick.choice([None, 0, 1, 2]), pick.choice(ROLES), pick.choice(["a.", "b", ""]), 0, 0) for c in range(20) for _ in range(6)]
    table = spark.createDataFrame(rows, SCHEMA)
    one = repair_report(repair_conversations(table)).collect()
    other = repair_report(repair_conversations(table.orderBy(F.rand(3)))).collect()
    assert sorted(one) == sorted(other)
