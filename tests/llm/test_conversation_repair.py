"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from churnlens.llm.conversation_repair import conversation_hashes, parse, repair_conversations, turn_cell

SCHEMA = "conv_id long, turn long, role string, text string, edits string"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest_edits(rows):
    """Cheapest edits by trying them in order of cost and letters; rows are (role, text, fault)."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if i == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, list(out)
        # what came before matters only by the last speaker
        if (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        options = [(2, "I", 0, name, "") for name in ("user", "assistant")]
        if i < len(rows):
            role, text, fault = rows[i]
            options.append((3, "D", 1, None, None))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                options += [(extra, "K", 1, role, text)] + [(2 + extra, "R", 1, name, text) for name in ("user", "assistant")]
        for price, letter, step, role, text in options:
            after = roles if role is None else roles + (role[:1] or " ")
            if SOUND.fullmatch(after) or SOUND.fullmatch(after + "a") or after == "s":
                heapq.heappush(queue, (cost + price, audit + letter, i + step, after, out if role is None else (*out, (role, text))))
    raise AssertionError("no repair")


def brute(turns):
    """Summary and repaired turns of one conversation of (turn, role, text)."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    seen, rows = set(), []
    for _, role, text in turns:
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    faults = [fault for _, _, fault in rows]
    known = {t for t, _, _ in turns if t is not None}
    cost, audit, out = cheapest_edits(rows)
    return {
        "blank": faults.count("blank"),
        "duplicate": faults.count("duplicate"),
        "truncated": faults.count("truncated"),
        "illegal": sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "cost": cost,
        "audit": audit,
    }, out


def check(spark, rows, partitions=None):
    """The operator's results for (conv_id, turn, role, text) equal the search's."""
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    repaired = repair_conversations(table.repartition(partitions) if partitions else table)
    found = {r.conv_id: r.asDict() for r in repaired.summary.collect()}
    turns = defaultdict(list)
    for r in sorted(repaired.turns.collect(), key=lambda r: (r.conv_id, r.position)):
        turns[r.conv_id].append((r.role, r.text))
    hashes = {r.conv_id: r.repaired_sha256 for r in conversation_hashes(repaired.turns, block=3).collect()}
    own = defaultdict(list)
    for conv_id, *turn in rows:
        if conv_id is not None:
            own[conv_id].append(turn)
    assert found.keys() == own.keys()
    for conv_id, given in own.items():
        want, out = brute(given)
        assert found[conv_id] == {"conv_id": conv_id, **want}
        assert turns[conv_id] == out
        if out:
            text = "\n".join(f"{role}:{text}" for role, text in out)
            assert hashes[conv_id] == hashlib.sha256(text.encode()).hexdigest()


def test_random_conversations(spark):
    draw = random.Random(3)
    # made-up turns: few roles and texts, so that all faults and ties occur
    rows = [
        (c, draw.choice([None, *range(9)]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), draw.choice(["Yes.", "No", " ", "Why?", "Good!\n", None, "Well. "]))
        for c in range(150)
        for _ in range(draw.randrange(1, 9))
    ]
    check(spark, rows)


def test_long_conversation_is_parsed_in_parts(spark):
    draw = random.Random(4)
    rows = [(1, t // 2, draw.choice(["user", "assistant"]), f"Made-up line {t % 900}{draw.choice(['.', ''])}") for t in range(1500)]
    check(spark, rows + [(2, 1, "user", "Hi."), (None, 1, "user", "Hi.")], 5)


def test_empty_table(spark):
    repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.summary.collect() == repaired.turns.collect() == conversation_hashes(repaired.turns).collect() == []


@pytest.mark.parametrize("cut", [1, 3, 6])
def test_any_cut_gives_the_same_cell(cut):
    cells = [turn_cell(role, fault) for role, fault in zip("suuaaxu", ["", "blank", "truncated", "", "", "", "duplicate"])]
    assert parse([parse(cells[:cut]), parse(cells[cut:])]) == parse(cells)
