"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has the roles ``(system)? (user assistant)+``, told by their first letters, or no turns at all.
Every turn is kept, given another role or deleted, and empty turns may be inserted; the cheapest edits win.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Extra cost of a turn that is cut off and stays.
CUT_OFF = 5
BATCH_ROWS = 1_000
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: What the first letters of the roles so far end in, and the letter that may follow with its new state.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The one role that can be given to a turn, or inserted, in each state.
GIVEN = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}


class Turn(NamedTuple):
    conv_id: int | None
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """What happens to a turn, and the role and text that come out; an inserted one has no ``turn``."""
    edit: str
    turn: Turn | None
    role: str | None
    text: str | None


@dataclass(eq=False)
class Node:
    """One edit in the tree of back pointers; it stays as long as a survivor or one of its ``children`` refers to it."""
    parent: Node | None = None
    made: Edit | None = None
    depth: int = 0
    children: set[Node] = field(default_factory=set)

    def then(self, made: Edit) -> Node:
        return Node(self, made, self.depth + 1)


def comes_first(a: Node, b: Node) -> bool:
    """Whether the letters of all edits that lead to ``a`` sort before those of ``b``; read back to where both part."""
    first, second = [], []
    while a is not b:
        if a.depth >= b.depth:
            first.append(a.made.edit)
            a = a.parent
        else:
            second.append(b.made.edit)
            b = b.parent
    return first[::-1] < second[::-1]


class Repairer:
    """Finds the cheapest edits of one conversation and hands them out as soon as they are certain.

    The cheapest path into each of the four states survives, and of equally cheap ones that with the least letters.  Edits
    that all survivors share are final and leave the tree, so it holds only the turns on which survivors still differ.
    """

    def __init__(self) -> None:
        self.root = Node()
        self.alive = {START: (0, self.root)}

    def add(self, turn: Turn) -> Iterator[Edit]:
        """Take the next turn; yields the edits that no later turn can change."""
        extra, best = CUT_OFF if turn.fault == TRUNCATED else 0, {}
        for state, (cost, node) in self._with_inserts().items():
            _offer(best, state, cost + COSTS[DELETE], node.then(Edit(DELETE, turn, None, None)))
            if turn.fault not in (BLANK, DUPLICATE):
                given, kept = GIVEN[state], NEXT[state].get(turn.role[:1])
                if kept is not None:
                    _offer(best, kept, cost + COSTS[KEEP] + extra, node.then(Edit(KEEP, turn, turn.role, turn.text)))
                _offer(best, NEXT[state][given[0]], cost + COSTS[REROLE] + extra, node.then(Edit(REROLE, turn, given, turn.text)))
        _drop_hopeless(best)
        return self._settled(best)

    def end(self) -> tuple[int, Iterator[Edit]]:
        """The total cost and the last edits."""
        best = {}
        for state, (cost, node) in self._with_inserts().items():
            if state in (START, ASSISTANT):
                _offer(best, START, cost, node)
        return best[START][0], self._settled(best)

    def _with_inserts(self) -> dict[int, tuple[int, Node]]:
        """The best paths into each state if a turn may be inserted now; a second one would only lead back, or cost more than deleting."""
        best = dict(self.alive)
        for state, (cost, node) in self.alive.items():
            given = GIVEN[state]
            _offer(best, NEXT[state][given[0]], cost + COSTS[INSERT], node.then(Edit(INSERT, None, given, "")))
        return best

    def _settled(self, best: dict[int, tuple[int, Node]]) -> Iterator[Edit]:
        """Make ``best`` the survivors, drop what they don't lead back to, and hand out what they share."""
        old, self.alive = self.alive, best
        ends = {node for _, node in best.values()}
        for node in ends:
            while node.parent is not None and node not in node.parent.children:
                node.parent.children.add(node)
                node = node.parent
        for _, node in old.values():
            while node.parent is not None and not node.children and node not in ends:
                node.parent.children.discard(node)
                node = node.parent
        while len(self.root.children) == 1 and self.root not in ends:
            self.root = self.root.children.pop()
            self.root.parent = None
            yield self.root.made


def _offer(best: dict[int, tuple[int, Node]], state: int, cost: int, node: Node) -> None:
    if state not in best or cost < best[state][0] or cost == best[state][0] and comes_first(node, best[state][1]):
        best[state] = cost, node


def _drop_hopeless(best: dict[int, tuple[int, Node]]) -> None:
    """Give up a conversation without any reply so far once one with replies can go on as well for less.

    All that the latter can't do is keep a system turn, which it can delete instead.
    """
    replied = min((best[s][0] + more for s, more in ((ASSISTANT, 0), (USER, COSTS[INSERT])) if s in best), default=None)
    for state, more in ((START, COSTS[DELETE]), (SYSTEM, 0)):
        if replied is not None and state in best and replied + more < best[state][0]:
            del best[state]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text, fault) with each conversation in one partition, in order.

    Null turns come first; equal ones are ordered by role and text.  Null roles and texts become a single space.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    body = F.btrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(body == "", BLANK).when(nth > 1, DUPLICATE).when(~F.right(body, F.lit(1)).isin(".", "!", "?"), TRUNCATED))
    return filled.withColumn("fault", fault).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[Turn]]:
    """The turns of one conversation after the other; each must be read to its end before the next."""
    rows = (Turn(**row) for batch in batches for row in batch.to_pylist())
    return (own for _, own in itertools.groupby(rows, key=lambda turn: turn.conv_id))


def in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(part, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, position, role, text, turn, edit), ``position`` from 1.

    ``turns`` has (conv_id, turn, role, text).  ``turn`` is the original one, null for inserted turns.  Conversations of which
    nothing is left, and empty tables, give no rows.  Memory grows with the turns that are undecided, not with a conversation.
    """
    schema = pa.schema({"conv_id": pa.int64(), "position": pa.int64(), "role": pa.string(), "text": pa.string(), "turn": pa.int64(), "edit": pa.string()})

    def edits(own: Iterator[Turn]) -> Iterator[dict]:
        repairer, position = Repairer(), 0
        first = next(own)
        for edit in all_edits(repairer, itertools.chain([first], own)):
            if edit.edit != DELETE:
                position += 1
                yield {"conv_id": first.conv_id, "position": position, "role": edit.role, "text": edit.text,
                       "turn": edit.turn and edit.turn.turn, "edit": edit.edit}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches((row for own in conversations(batches) for row in edits(own)), schema)

    return ordered_turns(turns).mapInArrow(run, "conv_id long, position long, role string, text string, turn long, edit string")


def all_edits(repairer: Repairer, turns: Iterator[Turn]) -> Iterator[Edit]:
    for turn in turns:
        yield from repairer.add(turn)
    yield from repairer.end()[1]


def repair_reports(turns: DataFrame) -> DataFrame:
    """Faults and repair of each conversation of ``turns`` (conv_id, turn, role, text), other columns ignored.

    - ``gaps``: turn numbers missing between the first and the last
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault; ``illegal``: neighbours whose roles may not follow each other
    - ``cost``, ``audit``: cost of the cheapest edits, and their letters in order
    - ``repaired_sha256``: SHA-256 of the repaired turns as lines ``role:text``

    An empty table gives an empty result.
    """
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    schema = pa.schema({"conv_id": pa.int64(), **dict.fromkeys(counts, pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(map(report, conversations(batches)), schema)

    return ordered_turns(turns).mapInArrow(run, f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")


def report(turns: Iterator[Turn]) -> dict:
    """Counts the faults of one conversation and digests its repaired turns while they are found."""
    faults, gaps, illegal, last = Counter(), 0, 0, None
    repairer, letters, digest, separator = Repairer(), [], hashlib.sha256(), ""

    def write(edits: Iterator[Edit]) -> None:
        nonlocal separator
        for edit in edits:
            letters.append(edit.edit)
            if edit.edit != DELETE:
                digest.update(f"{separator}{edit.role}:{edit.text}".encode())
                separator = "\n"

    for turn in turns:
        faults[turn.fault] += 1
        if last is not None:
            illegal += last.role[:1] + turn.role[:1] not in ("su", "ua", "au")
            gaps += max(0, turn.turn - last.turn - 1) if last.turn is not None else 0
        last = turn
        write(repairer.add(turn))
    cost, edits = repairer.end()
    write(edits)
    return {"conv_id": last.conv_id, "gaps": gaps, **{f: faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)}, "illegal": illegal,
            "cost": cost, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}
