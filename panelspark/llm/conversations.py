"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn and then user and assistant turns in pairs; it may
also be empty. Turns can be kept, given the other role, deleted, or inserted without text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialize

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
SPACES = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}

#: What a conversation so far may end with, and which role's initial leads where from there.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (EMPTY, ASSISTANT)

_PRIME, _BASE = (1 << 61) - 1, 1_000_003

AUDIT = ("conv_id long, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "roles string, repaired_sha256 string")


class EditPrefixes:
    """Sequences of edit letters that share their beginnings.

    A sequence is a node: its last letter and a link to the sequence without it. Each node also
    knows its ancestors 1, 2, 4, ... letters back and a rolling hash of its letters, so that two
    sequences are compared in a logarithmic number of steps."""

    def __init__(self) -> None:
        self.letter, self.length, self.code, self.back = [""], [0], [0], [[]]
        self.equal: set[tuple[int, int]] = set()

    def add(self, node: int, letter: str) -> int:
        back = [node]
        while len(self.back[back[-1]]) >= len(back):
            back.append(self.back[back[-1]][len(back) - 1])
        self.letter.append(letter)
        self.length.append(self.length[node] + 1)
        self.code.append((self.code[node] * _BASE + ord(letter)) % _PRIME)
        self.back.append(back)
        return len(self.letter) - 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.back[node][0]
        return "".join(reversed(letters))

    def _cut(self, node: int, length: int) -> int:
        while self.length[node] > length:
            node = self.back[node][(self.length[node] - length).bit_length() - 1]
        return node

    def _verified(self, a: int, b: int) -> tuple[int, int] | None:
        """The first place where two sequences of equal length and hash differ after all."""
        walked, differs = [], None
        while a != b and (a, b) not in self.equal:
            walked.append((a, b))
            if self.letter[a] != self.letter[b]:
                differs = a, b
            a, b = self.back[a][0], self.back[b][0]
        if differs is None:
            self.equal.update(walked)
        return differs

    def less(self, a: int, b: int) -> bool:
        """Whether sequence `a` comes before `b` in the order of their letters."""
        shorter = self.length[a] < self.length[b]
        length = min(self.length[a], self.length[b])
        a, b = self._cut(a, length), self._cut(b, length)
        if self.code[a] == self.code[b]:
            found = self._verified(a, b)
        else:
            for k in reversed(range(len(self.back[a]))):
                if k < len(self.back[a]) and self.code[self.back[a][k]] != self.code[self.back[b][k]]:
                    a, b = self.back[a][k], self.back[b][k]
            found = self._verified(self.back[a][0], self.back[b][0]) or (a, b)
        return shorter if found is None else self.letter[found[0]] < self.letter[found[1]]


class _Conversation:
    """The cheapest edits of the turns so far, for each state that they may end in."""

    def __init__(self) -> None:
        self.edits, self.kept = EditPrefixes(), EditPrefixes()
        self.best = {EMPTY: (0, 0, 0, hashlib.sha256())}  # cost, edits, roles kept, digest of the repaired turns
        self.seen: set[bytes] = set()
        self.count = dict.fromkeys(("turns", "gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = self.role = None
        self._insert()

    def _offer(self, found: dict, state: int, cost: int, edits: int, rest: tuple) -> None:
        held = found.get(state)
        if held is None or cost < held[0] or (cost == held[0] and self.edits.less(edits, held[1])):
            found[state] = (cost, edits, *rest)

    def _settle(self, found: dict) -> None:
        """Hash the turn that each chosen path has added."""
        self.best = {}
        for state, (cost, edits, kept, digest, role, text) in found.items():
            if role is not None:
                digest = digest.copy()
                digest.update(("\n" if kept else "").encode() + role.encode("utf-8", "surrogatepass") + b":" + text)
                kept = self.kept.add(kept, role[:1])
            self.best[state] = (cost, edits, kept, digest)

    def _insert(self) -> None:
        for _ in NEXT:
            found = {s: (*held, None, b"") for s, held in self.best.items()}
            for state, (cost, edits, kept, digest) in self.best.items():
                for initial, after in NEXT[state].items():
                    if initial in ROLES and cost + INSERT <= found.get(after, (cost + INSERT,))[0]:
                        self._offer(found, after, cost + INSERT, self.edits.add(edits, "I"), (kept, digest, ROLES[initial], b""))
            if all(found[s][:2] == self.best.get(s, ())[:2] for s in found):
                return
            self._settle(found)

    def add(self, turn: int | None, role: str, text: str) -> None:
        self.count["turns"] += 1
        if turn is not None:
            self.count["gaps"] += 0 if self.last is None else max(turn - self.last - 1, 0)
            self.last = turn
        if self.role is not None and self.role + role[:1] not in SOUND_PAIRS:
            self.count["illegal"] += 1
        self.role = role[:1]
        raw, name = text.encode("utf-8", "surrogatepass"), role.encode("utf-8", "surrogatepass")
        mark = hashlib.sha256(b"%d:%b%b" % (len(name), name, raw)).digest()
        words = text.rstrip(SPACES)
        fault = "blank" if not words else "duplicate" if mark in self.seen else "truncated" if words[-1] not in ".!?" else None
        self.seen.add(mark)
        if fault:
            self.count[fault] += 1

        found: dict = {}
        extra = UNFINISHED if fault == "truncated" else 0
        for state, (cost, edits, kept, digest) in self.best.items():
            self._offer(found, state, cost + DELETE, self.edits.add(edits, "D"), (kept, digest, None, b""))
            if fault in ("blank", "duplicate"):
                continue
            for initial, after in NEXT[state].items():
                if role[:1] == initial:
                    self._offer(found, after, cost + extra, self.edits.add(edits, "K"), (kept, digest, role, raw))
                elif initial in ROLES:
                    self._offer(found, after, cost + extra + REROLE, self.edits.add(edits, "R"), (kept, digest, ROLES[initial], raw))
        self._settle(found)
        self._insert()

    def result(self) -> dict:
        found: dict = {}
        for state in COMPLETE:
            if state in self.best:
                cost, edits, kept, digest = self.best[state]
                self._offer(found, EMPTY, cost, edits, (kept, digest))
        cost, edits, kept, digest = found[EMPTY]
        return {**self.count, "cost": cost, "audit": self.edits.text(edits), "roles": self.kept.text(kept), "repaired_sha256": digest.hexdigest()}


def _audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in AUDIT.split(", "))])
    current, held, out = None, None, []
    for batch in batches:
        for conv_id, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True):
            if held is None or conv_id != current:
                if held:
                    out.append({"conv_id": current, **held.result()})
                current, held = conv_id, _Conversation()
            held.add(turn, role, text)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if held:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, **held.result()}], schema)


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    edits, roles, position, at = "", "", 0, 0
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["audit"] is not None:
                edits, roles, position, at = row["audit"], row["roles"], 0, 0
            elif edits[at] == "D":
                at += 1
                continue
            else:
                role = ROLES[roles[position]] if edits[at] == "R" else row["role"]
                out.append((row["conv_id"], position, edits[at], role, row["text"]))
                position, at = position + 1, at + 1
            while at < len(edits) and edits[at] == "I":
                out.append((row["conv_id"], position, "I", ROLES[roles[position]], ""))
                position, at = position + 1, at + 1
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], f.type) for k, f in enumerate(schema)], schema=schema)


def _turns(conversations: DataFrame) -> DataFrame:
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation (columns conv_id, turn, role and text; others are ignored).

    Returns one row for each conv_id: `turns`; `gaps`, the turn numbers missing between the first and
    the last; the numbers of `blank`, `duplicate` (role and text seen before) and `truncated` turns
    (no full stop, exclamation or question mark at the end), each counted by its first fault;
    `illegal` pairs of neighbours; the `cost`; `audit`, a letter for each edit in order (Keep, Rerole,
    Delete, Insert), the least in ASCII order among the cheapest; `roles`, the initials of the
    repaired turns; and the SHA-256 of these turns as lines of `role:text`.

    Turns are taken by number, null first, and by role and text where numbers repeat. A null role or
    text counts as one space; a role without an initial that fits has to be changed. A null conv_id is
    a conversation of its own. An empty table gives no rows.

    Spark sorts the turns and each conversation streams through one task, since its digest has to be
    computed in order. Texts aren't held: of each turn only a digest and a few letters stay in memory."""
    ordered = _turns(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_audit, AUDIT)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, `position` from 0, the `edit` that led to each (Keep, Rerole or
    Insert), role and text. Conversations of which nothing is left have no rows."""
    turns = _turns(conversations)
    audits = materialize(audit_conversations(conversations).select("conv_id", "audit", "roles"), "audits")
    both = turns.withColumn("header", F.lit(1)).unionByName(audits.withColumn("header", F.lit(0)), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "header", "turn", "role", "text").mapInArrow(
        _repair, "conv_id long, position long, edit string, role string, text string")
