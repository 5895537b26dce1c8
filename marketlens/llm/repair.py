"""Conversations with faults turned into ones to train on, by the cheapest edits.

A conversation to train on is an optional system turn followed by pairs of a
user's and an assistant's turn, or is empty. Every row is kept, given another
role or deleted, and empty turns are put in where one is missing. The Viterbi
algorithm reads the rows in order and keeps, for each state of that grammar,
only the cheapest way to it (a survivor).

The survivors' edits form a tree of back pointers that counts how many ways
lead on from each edit. Once all survivors share an ancestor, the edits up to
it are final and are given out, so memory holds only what is still open, not
the conversation. Of ways that cost the same, the one whose edits come first
in the alphabet wins; survivors are compared by all their open edits, whose
order is carried from row to row.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What an edit costs; a truncated row that isn't deleted costs ``TRUNCATED`` more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# States: nothing so far, after the system, the user's and the assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Empty turns that complete a conversation which ends in a state.
_MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
# By state, then other state: the most that going on from the first can cost
# more than from the other. A survivor dearer than this is never the cheapest.
_AT_MOST_MORE = (
    (0, 0, INSERT, 0),
    (2 * INSERT, 0, INSERT, 2 * INSERT),
    (INSERT + DELETE, INSERT, 0, INSERT),
    (DELETE, 0, INSERT, 0),
)

_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_SPACE = " \t\n\v\f\r"


class Row(NamedTuple):
    """A row of a conversation; ``repeated`` if an earlier one has its role and text."""

    turn: int | None
    role: str
    text: str
    repeated: bool

    def fault(self) -> str | None:
        """The first that applies of blank, duplicate and truncated."""
        if not _VISIBLE.search(self.text):
            return "blank"
        if self.repeated:
            return "duplicate"
        return None if self.text.rstrip(_SPACE)[-1] in ".!?" else "truncated"


class Edit(NamedTuple):
    """One edit: K(eep), R(erole), D(elete) or I(nsert), the row it is made to
    (none for an insertion) with its fault, and the role and text that result."""

    edit: str
    row: Row | None
    fault: str | None
    role: str | None
    text: str | None


class _Node:
    """The edits made at one row, after those of ``before``; ``uses`` counts the
    nodes and survivors that go on from here."""

    __slots__ = ("before", "edits", "row", "fault", "uses")

    def __init__(self, before: _Node | None, edits: str, row: Row | None, fault: str | None) -> None:
        self.before, self.edits, self.row, self.fault, self.uses = before, edits, row, fault, 0
        if before:
            before.uses += 1


@functools.cache
def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(state, next state, cost, edits) of every sensible way over a row whose role has this initial."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for state, inserted in itertools.product(range(4), range(3)):
        at = state
        for _ in range(inserted):
            at = _NEXT[at]
        ways = [(at, DELETE, "D")]
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED * (fault == "truncated")
            ways.append((_NEXT[at], REROLE + more, "R"))
            if initial == "s" and at == START:
                ways.append((SYSTEM, KEEP + more, "K"))
            if initial == _ROLES[_NEXT[at]][0]:
                ways.append((_NEXT[at], KEEP + more, "K"))
        for to, cost, edit in ways:
            way = (cost + inserted * INSERT, "I" * inserted + edit)
            found[state, to] = min(way, found.get((state, to), way))
    return [(state, to, *way) for (state, to), way in found.items()]


def _release(node: _Node) -> None:
    """Forgets a survivor's edits back to where others go on from."""
    while node.before and not node.uses:
        node = node.before
        node.uses -= 1


def _settled(root: _Node, node: _Node) -> tuple[_Node, list[_Node]]:
    """The last ancestor that all survivors share, and the nodes from ``root`` to it."""
    path = []
    while node is not root:
        path.append(node)
        node = node.before
    final = []
    while path and root.uses == 1:
        root = path.pop()
        final.append(root)
    root.before = None
    return root, final


def cheapest_edits(rows: Iterable[Row]) -> Iterator[Edit]:
    """The edits of one conversation, in order, each as soon as it is certain."""
    root = _Node(None, "", None, None)
    root.uses = 1
    # By state: cost, order among survivors, last node.
    alive: dict[int, tuple[int, int, _Node]] = {START: (0, 0, root)}
    last, open_rows, look_at = START, 0, 16

    def written(nodes: list[_Node]) -> Iterator[Edit]:
        nonlocal last
        for node in nodes:
            for edit in node.edits:
                row, fault = (None, None) if edit == "I" else (node.row, node.fault)
                if edit == "D":
                    yield Edit(edit, row, fault, None, None)
                elif edit == "K":
                    last = SYSTEM if row.role[0] == "s" else _NEXT[last]
                    yield Edit(edit, row, fault, row.role, row.text)
                else:
                    last = _NEXT[last]
                    yield Edit(edit, row, fault, _ROLES[last], row.text if row else "")

    for row in rows:
        fault = row.fault()
        best: dict[int, tuple[int, int, str, _Node]] = {}
        for state, to, cost, edits in _moves(row.role[:1], fault):
            if state in alive:
                total, order, node = alive[state]
                way = (total + cost, order, edits)
                if to not in best or way < best[to][:3]:
                    best[to] = (*way, node)
        kept = [s for s, b in best.items() if all(b[0] <= o[0] + _AT_MOST_MORE[q][s] for q, o in best.items())]
        kept.sort(key=lambda s: best[s][1:3])
        before = [node for _, _, node in alive.values()]
        alive = {s: (best[s][0], k, _Node(best[s][3], best[s][2], row, fault)) for k, s in enumerate(kept)}
        for node in before:
            node.uses -= 1
            _release(node)
        for _, _, node in alive.values():
            node.uses += 1
        open_rows += 1
        # Looked up each time that the open part has doubled, so the cost stays in proportion.
        if open_rows >= look_at:
            root, final = _settled(root, node)
            yield from written(final)
            open_rows -= len(final)
            look_at = 2 * open_rows + 16
    _, _, state = min((cost + INSERT * _MISSING[s], order, s) for s, (cost, order, _) in alive.items())
    path, node = [_Node(None, "I" * _MISSING[state], None, None)], alive[state][2]
    while node is not root:
        path.append(node)
        node = node.before
    yield from written(path[::-1])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """The rows of each id, one id after the other, as they come."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return itertools.groupby(rows, key=lambda row: row["id"])


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_pylist(part, schema)


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def repair_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per edit: id, step (from 0), edit, turn, old_role, fault, role, text.

    The repaired conversation is the rows with a role, by step. Rows are taken
    by turn, a null one first; those that share a turn by role, then text. Null
    roles and texts are empty, rows with a null id are one conversation, and an
    empty table gives an empty result. Other columns are ignored.

    The rows of a conversation come together and in order, from one task
    that reads them in a stream: neither a long conversation nor its set of
    texts is ever held in memory.
    """
    said = rows.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in (("role", role_col), ("text", text_col))],
    )
    seen = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    # One exchange by id serves the window, too.
    said = said.repartition("id").withColumn("repeated", seen > 1)
    said = said.sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text", "repeated")
    schema = T.StructType([said.schema["id"]]).add("step", "long").add("edit", "string").add("turn", "long")
    schema = schema.add("old_role", "string").add("fault", "string").add("role", "string").add("text", "string")
    arrow = _arrow(schema)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict]:
            for number, talk in _conversations(batches):
                talk = (Row(r["turn"], r["role"], r["text"], r["repeated"]) for r in talk)
                for step, e in enumerate(cheapest_edits(talk)):
                    turn, old_role = (e.row.turn, e.row.role) if e.row else (None, None)
                    yield dict(zip(arrow.names, (number, step, e.edit, turn, old_role, e.fault, e.role, e.text)))

        yield from _batches(found(), arrow)

    return said.mapInArrow(edits, schema)


def _report(number: object, edits: Iterator[dict]) -> dict:
    """Faults, cost, edits and digest of one conversation, read edit by edit."""
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    price = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
    audit, digest, written = [], hashlib.sha256(), False
    initial = first = turn = None
    for e in edits:
        audit.append(e["edit"])
        counts["cost"] += price[e["edit"]]
        if e["edit"] != "I":
            now = e["old_role"][:1]
            counts["illegal"] += initial is not None and initial + now not in ("su", "ua", "au")
            initial = now
            if e["turn"] is not None and e["turn"] != turn:
                counts["gaps"] += e["turn"] - turn - 1 if turn is not None else 0
                turn = e["turn"]
            if e["fault"]:
                counts[e["fault"]] += 1
                counts["cost"] += TRUNCATED * (e["fault"] == "truncated" and e["edit"] != "D")
        if e["role"] is not None:
            digest.update(("\n" * written + e["role"] + ":" + e["text"]).encode())
            written = True
    return {"id": number, **counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_report(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: ``id_col``; gaps
    (missing turn numbers); rows that are blank, duplicate and truncated; illegal
    (neighbouring roles that can't follow each other); cost; audit (the edits'
    letters) and repaired_sha256 (of the repaired role:text lines).

    ``edits`` must come straight from there, since it is read in its order.
    """
    schema = T.StructType([edits.schema["id"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")
    arrow = _arrow(schema)

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_report(number, talk) for number, talk in _conversations(batches)), arrow)

    return edits.mapInArrow(reports, schema).withColumnRenamed("id", id_col)
