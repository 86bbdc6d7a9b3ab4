"""Repaired conversations, against a search over all edits."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from rentwise.llm import conversations
from rentwise.llm.conversations import conversation_digests, repair_conversations


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    """Made-up chat turns with missing, repeated, cut-off and empty ones, and two long conversations."""
    rng = random.Random(3)
    texts = ["Hi.", "Why?", "so", "yes!  ", "", None, " \n", "no", "a.b", "Ok.\n", "…", "fine\x0b."]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, ""]
    found = [(i, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts))
             for i in range(300) for _ in range(rng.randint(1, 9))]
    long = [(900, i, "user" if i % 7 else "assistant", f"{i}." if i % 5 else f"{i}") for i in range(3000)]
    same = [(901, i, "user", f"{i}!") for i in range(1500)]
    return [*found, *long, *same, (None, 1, "user", "Is it made up?"), (None, 2, "assistant", "It is.")]


def cheapest(rows: list[tuple[str, int]]) -> tuple[int, str, str]:
    """Cost, audit letters and roles of the best repair of rows (role initial, fault)."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at: int, state: str, inserted: int) -> tuple[int, str, str]:
        options = [(0, "", "")] if at == len(rows) and state in ("", "a") else [(10**9, "", "")]

        def add(cost, letter, role, rest):
            options.append((cost + rest[0], letter + rest[1], role + rest[2]))

        if inserted < 3:
            role = "a" if state == "u" else "u"
            add(3, "I", role.upper(), best(at, role, inserted + 1))
        if at < len(rows):
            initial, fault = rows[at]
            add(4, "D", "-", best(at + 1, state, 0))
            if fault != 2:
                if initial in follow[state] and initial:
                    add(3 * fault, "K", initial, best(at + 1, initial, 0))
                role = "a" if state == "u" else "u"
                add(3 + 3 * fault, "R", role, best(at + 1, role, 0))
        return min(options)

    for at in range(len(rows), 0, -100):  # fills the cache from the end, so that the recursion stays shallow
        for state in follow:
            best(at, state, 0)
    return best(0, "", 0)


def plain_repair(turns) -> dict:
    groups = defaultdict(list)
    for conversation, turn, role, text in turns:
        role, text = role or "", text or ""
        key = hashlib.sha256(f"{'-' if conversation is None else conversation}:{len(role)}:{role}{text}".encode()).hexdigest()
        groups[conversation].append(((turn is not None, turn or 0), key, turn, role, text))
    found = {}
    for conversation, rows in groups.items():
        rows.sort()
        seen, counts, marked = set(), [0, 0, 0], []
        for _, _, _, role, text in rows:
            end = text.strip(" \t\n\x0b\x0c\r")[-1:]
            fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else 3
            seen.add((role, text))
            if fault < 3:
                counts[fault] += 1
            marked.append((role[:1] if role[:1] in "sua" else "-", (2, 2, 1, 0)[fault]))
        cost, audit, roles = cheapest(marked)
        names = {"u": "user", "a": "assistant"}
        lines, left = [], iter(rows)
        for letter, role in zip(audit, roles, strict=True):
            row = next(left) if letter != "I" else None
            if letter != "D":
                lines.append((row[3] if letter == "K" else names[role.lower()]) + ":" + (row[4] if row else ""))
        numbers = [x[2] for x in rows if x[2] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:], strict=False))
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
        found[conversation] = (gaps, *counts, illegal, cost, audit, digest)
    return found


def test_repairs_equal_search(spark, turns, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_BITS", 6)
    # The extra columns have names that the operator uses inside.
    table = spark.createDataFrame([(*x, 1, "y") for x in turns],
                                  "conv_id long, turn long, role string, text string, place int, key string")
    repaired, report = repair_conversations(table.repartition(4))
    digests = {x["conv_id"]: x["repaired_sha256"] for x in conversation_digests(repaired).collect()}
    got = {x["conv_id"]: (*x[1:], digests.get(x["conv_id"])) for x in report.collect()}
    want = plain_repair(turns)
    assert {k: (v, want[k]) for k, v in got.items() if v != want[k]} == {}
    assert len(got) == len(want)


def test_no_turns(spark):
    repaired, report = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repaired.collect() == report.collect() == conversation_digests(repaired).collect() == []
