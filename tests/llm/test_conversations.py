"""Conversation repair against trying every sequence of edits. All turns here are made up for the
tests, broken ones included."""

import hashlib
import random
import re

import pytest

from panelspark.llm import conversations as module

COLUMNS = "conv_id long, turn long, role string, text string, audit string"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Cost, audit and repaired turns, by trying all edits with at most two insertions."""
    found = []

    def go(i, cost, audit, kept, inserted):
        initials = "".join(role[:1] for role, _ in kept)
        if not SOUND.fullmatch(initials) and not SOUND.fullmatch(initials + "a") and initials != "s":
            return
        if i == len(turns) and SOUND.fullmatch(initials):
            found.append((cost, audit, kept))
        if inserted < 2:
            for role in ("user", "assistant"):
                go(i, cost + 5, audit + "I", [*kept, (role, "")], inserted + 1)
        if i == len(turns):
            return
        role, text = turns[i]
        go(i + 1, cost + 2, audit + "D", kept, inserted)
        words = text.strip(" \t\n\v\f\r")
        if words and (role, text) not in turns[:i]:
            extra = 0 if words[-1] in ".!?" else 5
            if role:
                go(i + 1, cost + extra, audit + "K", [*kept, (role, text)], inserted)
            for other in ("user", "assistant"):
                go(i + 1, cost + extra + 1, audit + "R", [*kept, (other, text)], inserted)

    go(0, 0, "", [], 0)
    return min(found)


def made_up(rng, conversations):
    rows = []
    for c in range(conversations):
        for turn in range(rng.randrange(1, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = rng.choice(["Yes.", "No!", "Why?", "and then", " ", "", None, f"Number {turn}.", f"Number {turn}"])
            rows.append((None if c == 0 else c, rng.choice([turn, turn, turn + 3, None]), role, text, "clashing name"))
    return rows


@pytest.mark.parametrize("prime", [module._PRIME, 5])  # with 5, most hashes collide
def test_cheapest_edits_against_all_edits(spark, monkeypatch, prime):
    monkeypatch.setattr(module, "_PRIME", prime)
    rows = made_up(random.Random(3), 150)
    by_id = {}
    for conv_id, turn, role, text, _ in rows:
        by_id.setdefault(conv_id, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv_id, turns in by_id.items():
        held = module._Conversation()
        turns = sorted(turns)
        for known, turn, role, text in turns:
            held.add(turn if known else None, role, text)
        found, (cost, audit, kept) = held.result(), cheapest([t[2:] for t in turns])
        lines = "\n".join(f"{role}:{text}" for role, text in kept)
        assert (found["cost"], found["audit"]) == (cost, audit), turns
        assert found["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        numbers = {t[1] for t in turns if t[0]}
        assert found["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repaired_turns_are_sound_and_match_their_digest(spark):
    rows = made_up(random.Random(4), 60) + [(900, k, "user", f"Turn {k}.", "") for k in range(3000)]
    table = spark.createDataFrame(rows, COLUMNS).repartition(5)
    audits = {r.conv_id: r for r in module.audit_conversations(table).collect()}
    assert set(audits) == {r[0] for r in rows}
    repaired = {c: [] for c in audits}
    for r in sorted(module.repair_conversations(table).collect(), key=lambda r: r.position):
        repaired[r.conv_id].append(r)
    for conv_id, audit in audits.items():
        turns = repaired[conv_id]
        assert [r.position for r in turns] == list(range(len(turns)))
        assert SOUND.fullmatch("".join(r.role[:1] for r in turns))
        assert [r.edit for r in turns] == [e for e in audit.audit if e != "D"]
        lines = "\n".join(f"{r.role}:{r.text}" for r in turns)
        assert audit.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert audits[900].turns == 3000 and audits[900].cost == 1500 and audits[900].illegal == 2999


def test_no_conversations(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert module.audit_conversations(empty).collect() == module.repair_conversations(empty).collect() == []


def test_order_of_edit_sequences():
    rng, edits = random.Random(5), module.EditPrefixes()
    nodes = [0]
    for _ in range(400):
        nodes.append(edits.add(rng.choice(nodes[-30:]), rng.choice("DK")))
    for _ in range(3000):
        a, b = rng.choice(nodes), rng.choice(nodes)
        assert edits.less(a, b) == (edits.text(a) < edits.text(b))
