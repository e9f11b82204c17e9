"""Repair of broken conversations: the cheapest edits that restore the order of speakers.

A good conversation is an optional system turn and then user and assistant turns
in alternation. Turns may be kept, given to the other speaker, deleted, or
inserted. A dynamic program walks through a conversation and holds, for each place
in that order, the cheapest edits so far, the first in alphabetical order on a tie.

Edits are kept as a persistent list: a node links to the node before it, so all
candidates share what they have in common. Nodes also know their ancestors at
distances of powers of two and a rolling hash of all edits up to them. Two tied
candidates are compared by searching for their longest common prefix with those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.llm.corpus import slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Places in the order of speakers, and where a speaker's initial leads from each.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
COMPLETE = (START, ASSISTANT)
#: The place, and its role, that a turn of a speaker of our choice leads to from each place.
CHOSEN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
COSTS = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}
#: Whatever follows, another place's edits can be carried on from the cheapest place for
#: this much more, so dearer ones are dropped.
SLACK = 5
LEGAL_PAIRS = {"su", "ua", "au"}
SPACES = " \t\n\v\f\r"
#: Turns after which the edits that all candidates share are handed on.
SETTLE_EVERY = 256
HASH_BASE, HASH_MODULUS = 1_000_003, (1 << 61) - 1
#: Rows of a batch that a task returns.
OUT_ROWS = 2_048


@dataclass(slots=True)
class Turn:
    turn: int | None
    role: str
    text: str
    fault: str | None = None


class Edits:
    """A forest of edits in which every node stands for all edits from the start up to it."""

    def __init__(self) -> None:
        self.first = 0  # nodes before this one are settled and gone
        self.kinds, self.turns, self.depths = [""], [None], [0]
        self.hashes, self.ups = [0], [()]

    def add(self, parent: int, kind: str, turn: Turn) -> int:
        at, ups = parent - self.first, [parent]
        while True:  # the ancestor at twice the distance is the ancestor's own one
            further = self.ups[ups[-1] - self.first]
            if len(further) < len(ups) or further[len(ups) - 1] < self.first:
                break
            ups.append(further[len(ups) - 1])
        self.kinds.append(kind)
        self.turns.append(turn)
        self.depths.append(self.depths[at] + 1)
        self.hashes.append((self.hashes[at] * HASH_BASE + ord(kind)) % HASH_MODULUS)
        self.ups.append(tuple(ups))
        return self.first + len(self.kinds) - 1

    def up(self, node: int, k: int) -> int | None:
        ups = self.ups[node - self.first]
        return ups[k] if k < len(ups) and ups[k] >= self.first else None

    def lift(self, node: int, depth: int) -> int:
        while (distance := self.depths[node - self.first] - depth) > 0:
            node = self.up(node, distance.bit_length() - 1)
        return node

    def part(self, a: int, b: int, same) -> tuple[int, int]:
        """The highest ancestors of two unlike nodes of one depth that ``same`` tells apart."""
        for k in range(len(self.ups[a - self.first]) - 1, -1, -1):
            up_a, up_b = self.up(a, k), self.up(b, k)
            if up_a is not None and up_b is not None and not same(up_a, up_b):
                a, b = up_a, up_b
        return a, b

    def spelled(self, node: int, stop: int | None = None) -> list[int]:
        """Nodes behind ``stop``, or the first one held, up to ``node``."""
        path, stop = [], self.first if stop is None else stop
        while node != stop:
            path.append(node)
            node = self.up(node, 0)
        return path[::-1]

    def text(self, node: int) -> str:
        return "".join(self.kinds[n - self.first] for n in self.spelled(node))

    def less(self, a: int, b: int) -> bool:
        """Whether the edits up to ``a`` come before those up to ``b`` in alphabetical order."""
        depth = min(self.depths[a - self.first], self.depths[b - self.first])
        low_a, low_b = self.lift(a, depth), self.lift(b, depth)

        def same(x: int, y: int) -> bool:
            return self.hashes[x - self.first] == self.hashes[y - self.first]

        if not same(low_a, low_b):
            low_a, low_b = self.part(low_a, low_b, same)
            kind_a, kind_b = self.kinds[low_a - self.first], self.kinds[low_b - self.first]
            if kind_a != kind_b and self.equal(self.up(low_a, 0), self.up(low_b, 0)):
                return kind_a < kind_b
        elif self.equal(low_a, low_b):
            return self.depths[a - self.first] < self.depths[b - self.first]
        return self.text(a) < self.text(b)  # equal hashes of unlike edits

    def equal(self, a: int, b: int) -> bool:
        """Whether equal hashes stand for equal edits: compares them up to where they are shared."""
        while a != b:
            if self.kinds[a - self.first] != self.kinds[b - self.first]:
                return False
            a, b = self.up(a, 0), self.up(b, 0)
        return True

    def shared(self, nodes: list[int]) -> int:
        """The last node that all given nodes have behind them, or are."""
        common = nodes[0]
        for node in nodes[1:]:
            depth = min(self.depths[common - self.first], self.depths[node - self.first])
            common, node = self.lift(common, depth), self.lift(node, depth)
            if common != node:
                common = self.up(self.part(common, node, int.__eq__)[0], 0)
        return common

    def settle(self, node: int) -> list[tuple[str, Turn]]:
        """Hand out the edits up to ``node`` and forget them and all others before it."""
        done = [(self.kinds[n - self.first], self.turns[n - self.first]) for n in self.spelled(node)]
        for column in (self.kinds, self.turns, self.depths, self.hashes, self.ups):
            del column[:node - self.first]
        self.first = node
        return done


def candidates(turn: Turn, place: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn at a place: (edit, cost, next place)."""
    yield DELETE, DELETE_COST, place
    if turn.fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if turn.fault == "truncated" else 0
        if turn.role[:1] in NEXT[place]:
            yield KEEP, extra, NEXT[place][turn.role[:1]]
        yield REROLE, extra + REROLE_COST, CHOSEN[place]


def repair(turns: Iterator[Turn]) -> Iterator[tuple[str, Turn]]:
    """The cheapest edits of one conversation, in order, as soon as they are certain.

    A turn that was given to the other speaker or inserted comes with its new role.
    """
    edits = Edits()
    best: dict[int, tuple[int, int]] = {}

    def offer(found: dict, place: int, cost: int, before: int, kind: str, turn: Turn | None) -> None:
        if place in found and cost > found[place][0]:
            return
        if kind in (REROLE, INSERT):
            turn = Turn(turn.turn, ROLES[place], turn.text, turn.fault) if turn else Turn(None, ROLES[place], "")
        node = edits.add(before, kind, turn)
        if place not in found or cost < found[place][0] or edits.less(node, found[place][1]):
            found[place] = (cost, node)

    def insert(found: dict) -> dict[int, tuple[int, int]]:
        """Add the places that inserted turns lead to; each costs, so cheaper places come first."""
        done: dict[int, tuple[int, int]] = {}
        while found:
            place = min(found, key=lambda p: found[p][0])
            cost, node = done[place] = found.pop(place)
            if CHOSEN[place] not in done:
                offer(found, CHOSEN[place], cost + INSERT_COST, node, INSERT, None)
        return done

    best = insert({START: (0, 0)})
    for n, turn in enumerate(turns, 1):
        found: dict[int, tuple[int, int]] = {}
        for place, (cost, node) in best.items():
            for kind, more, then in candidates(turn, place):
                offer(found, then, cost + more, node, kind, turn)
        best = insert(found)
        least = min(cost for cost, _ in best.values())
        best = {p: (cost - least, node) for p, (cost, node) in best.items() if cost <= least + SLACK}
        if n % SETTLE_EVERY == 0:
            yield from edits.settle(edits.shared([node for _, node in best.values()]))
    ends = [best[p] for p in COMPLETE if p in best]
    cost, node = ends[0]
    if len(ends) > 1 and (ends[1][0] < cost or ends[1][0] == cost and edits.less(ends[1][1], node)):
        node = ends[1][1]
    yield from edits.settle(node)


def with_faults(turns: Iterator[Turn]) -> Iterator[Turn]:
    """Name each turn's first fault: blank, duplicate (of an earlier turn) or truncated."""
    seen = set()
    for turn in turns:
        said = turn.text.rstrip(SPACES)
        key = blake2b(f"{len(turn.role)}:{turn.role}{turn.text}".encode(), digest_size=16).digest()
        if not said:
            turn.fault = "blank"
        elif key in seen:
            turn.fault = "duplicate"
        elif said[-1] not in ".!?":
            turn.fault = "truncated"
        seen.add(key)
        yield turn


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Cut ordered rows (id, turn, role, text) into conversations, without holding one whole."""
    rows = ((i, Turn(*rest)) for part in slices(batches) for i, *rest in zip(*(c.to_pylist() for c in part.columns)))
    row = next(rows, None)
    while row is not None:
        current = row[0]

        def own() -> Iterator[Turn]:
            nonlocal row
            while row is not None and row[0] == current:
                yield row[1]
                row = next(rows, None)

        turns = own()
        yield current, turns
        for _ in turns:  # whatever the caller left
            pass


def ordered(turns: DataFrame, id_col: str) -> DataFrame:
    """Each conversation's turns together and in order, as (id, turn, role, text)."""
    rows = turns.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, OUT_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def repaired_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Every edit of every conversation, with the turn that it keeps, changes, deletes or inserts.

    ``turns`` has an id, ``turn`` (a number), ``role`` and ``text``. Returns the id,
    ``step`` (from 1), ``edit`` (K, R, D or I), ``fault``, ``turn``, ``role`` and ``text``;
    the rows other than D, by step, are the repaired conversation. Turns are taken by number,
    nulls first, and those of one number by role and text. A null role or text counts as
    empty; rows whose id is null form one conversation. Further columns are left out.

    A conversation passes through one task as a stream: held are the edits not yet
    certain and 16 bytes for every turn, by which repeats are found.
    """
    rows = ordered(turns, id_col)
    out = StructType([rows.schema["id"]]).add("step", "long").add("edit", "string").add("fault", "string").add(
        "turn", "long").add("role", "string").add("text", "string")
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((i, step, kind, t.fault, t.turn, t.role, t.text) for i, own in conversations(batches)
                           for step, (kind, t) in enumerate(repair(with_faults(own)), 1)), schema)

    return rows.mapInArrow(run, out).withColumnRenamed("id", id_col)


class Tally:
    """What an audit tells of a conversation as it came."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.numbers = 0
        self.first = self.last = self.initial = None

    def watch(self, turns: Iterator[Turn]) -> Iterator[Turn]:
        for t in turns:
            if t.fault:
                self.faults[t.fault] += 1
            if self.initial is not None:
                self.illegal += self.initial + t.role[:1] not in LEGAL_PAIRS
            self.initial = t.role[:1]
            if t.turn is not None and t.turn != self.last:
                self.first = t.turn if self.first is None else self.first
                self.last, self.numbers = t.turn, self.numbers + 1
            yield t

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.numbers if self.numbers else 0


def audit_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a hash of the result.

    Returns the id, ``gaps`` (missing turn numbers between the first and the last), the
    number of ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours
    whose speakers may not follow each other), ``cost``, ``audit`` (the edits' letters) and
    ``repaired_sha256`` (of the repaired ``role:text`` lines). Input and odd rows are as in
    ``repaired_turns``.
    """
    rows = ordered(turns, id_col)
    out = StructType([rows.schema["id"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        out.add(name, "long")
    out.add("audit", "string").add("repaired_sha256", "string")
    schema = to_arrow_schema(out)

    def audit(conversation: object, own: Iterator[Turn]) -> tuple:
        tally, digest, between, cost, letters = Tally(), sha256(), b"", 0, []
        for kind, t in repair(tally.watch(with_faults(own))):
            letters.append(kind)
            cost += COSTS[kind]
            if kind != DELETE:
                cost += TRUNCATED_COST * (t.fault == "truncated")
                digest.update(between + f"{t.role}:{t.text}".encode())
                between = b"\n"
        return (conversation, tally.gaps, *tally.faults.values(), tally.illegal, cost, "".join(letters),
                digest.hexdigest())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches((audit(i, own) for i, own in conversations(batches)), schema)

    return rows.mapInArrow(run, out).withColumnRenamed("id", id_col)
