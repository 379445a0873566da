from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest

from tablewright.llm import conversation_repair as repair
from tablewright.llm.conversation_repair import cheapest_edits, repair_conversations, text_digests

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def brute_force(turns: list[tuple[str, int]]) -> tuple[int, str, str]:
    """Cheapest edits by trying all of them, as (cost, edits, roles left), with up to two inserted turns at each place."""
    found = {(0, "", "")}
    for initial, fault in turns:
        found = {(cost + 5 * len(new), edits + "I" * len(new), roles + new) for cost, edits, roles in found for new in ("", "u", "a", "ua", "au")}
        options = [("D", "", 2)]
        if fault not in (1, 2):
            extra = 5 if fault == 3 else 0
            options += [("K", initial, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        found = {(cost + more, edits + letter, roles + role) for cost, edits, roles in found for letter, role, more in options}
        found = {x for x in found if re.fullmatch(r"(s?(ua)*u?)?", x[2])}
        best: dict[tuple[str, int], tuple] = {}
        for x in sorted(found):  # roles matter by how they begin and end only
            best.setdefault((x[2][:1], x[2][-1:], len(x[2]) % 2), x)
        found = set(best.values())
    found = {(cost + 5 * len(new), edits + "I" * len(new), roles + new) for cost, edits, roles in found for new in ("", "u", "a", "ua")}
    return min(x for x in found if WELL_FORMED.fullmatch(x[2]))


def test_edits_equal_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        turns = [(rng.choice("ssuuuaaa-"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(1, 9))]
        cost, edits, _ = brute_force(turns)
        found = "".join(cheapest_edits(turns))
        assert edits.startswith(found) and set(edits[len(found):]) <= {"I"}, (turns, edits, found)


def report_of(rows: list[tuple]) -> dict:
    """The report of one conversation, restated row by row."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns, counts = set(), [], [0, 0, 0, 0]
    for _, role, text in rows:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = 1 if not last else 2 if (role, text) in seen else 3 if last not in ".!?" else 0
        seen.add((role, text))
        counts[fault] += 1
        turns.append((role[:1] if role[:1] in ("s", "u", "a") else "-", fault))
    known = [t for t, _, _ in rows if t is not None]
    cost, edits, roles = brute_force(turns)
    left, at = [], 0
    texts = iter(rows)
    for letter in edits:
        row = None if letter == "I" else next(texts)
        if letter != "D":
            name = {"s": "system", "u": "user", "a": "assistant"}[roles[at]]
            left.append(f"{name if letter in 'IR' else row[1]}:{'' if row is None else row[2]}")
            at += 1
    return {
        "gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0,
        "blank": counts[1], "duplicate": counts[2], "truncated": counts[3],
        "illegal": sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:], strict=False)),
        "cost": cost, "audit": edits, "repaired_sha256": hashlib.sha256("\n".join(left).encode()).hexdigest(),
    }


@pytest.mark.parametrize("block_rows", [200_000, 7])
def test_report_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(repair, "BLOCK_ROWS", block_rows)  # 7: a conversation spans many blocks
    rng = random.Random(5)
    texts = ["Made up.", "An invented answer!", "cut off", "", " \t\n", "Why?\n ", None, "É: a text"]  # chat turns made up for this test
    rows = []
    for conv in [None, *range(1, 30)]:
        for _ in range(rng.randint(1, 8) if conv != 7 else 150):
            rows.append((conv, rng.choice([None, *range(8)]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None]), rng.choice(texts) if rng.random() < 0.6 else f"{rng.random()}."))
    table = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn long, role string, text string, place int")
    found = repair_conversations(table)
    digests = {row.conv_id: row.repaired_sha256 for row in text_digests(found.turns).collect()}
    got = {row.conv_id: row.asDict() for row in found.report.collect()}
    for conv, own in groupby(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), key=lambda r: r[0]):
        want = report_of(list(own))
        row = got.pop(conv)
        assert {**row, "repaired_sha256": digests.get(conv, hashlib.sha256(b"").hexdigest())} == {"conv_id": conv, **want}
    assert not got


def test_empty_table(spark):
    found = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.report.count() == 0 and text_digests(found.turns).count() == 0
