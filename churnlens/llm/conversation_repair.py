"""Repair the order of speakers in conversations with the fewest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant in turn. Turns can be kept, given another speaker, deleted or
inserted. The grammar's symbols are pairs of states, "from after p to after q",
and its rules have two symbols on the right: p to q is p to r, then r to q. A
cell holds the cheapest edits of a span for each symbol, spans of one turn
first, then ever longer ones. As every way to cut a span in two gives the same
cell, each span is cut once, and parts of one long conversation can be parsed in
different tasks before their cells are combined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import small
from churnlens.sources.staging import stage

#: Costs of keeping a turn, changing its speaker, deleting and inserting one, and of keeping a truncated text.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

#: States: at the start, after the system's turn, after a user's, after an assistant's.
STATES = range(4)
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
SPEAKERS = {"u": "user", "a": "assistant"}
#: Neighbours that may follow each other, by the first letters of their roles.
LEGAL = {"su", "ua", "au"}

#: Cost and letters of the cheapest edits from one state to another, by both states.
Cell = dict[tuple[int, int], tuple[int, str]]

COUNTS = ["blank", "duplicate", "truncated", "illegal", "numbers"]
#: What is known about a part of a conversation: its faults, its outer roles and turn numbers, and its cell.
FACTS = pa.schema(
    [("part", pa.int64())]
    + [(name, pa.int64()) for name in [*COUNTS, "low", "high"]]
    + [("ends", pa.string()), ("cell", pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))]
)
FACTS_SQL = ", ".join(f"{name} long" for name in FACTS.names[:-2]) + ", ends string, cell array<struct<p:int,q:int,cost:long,edits:string>>"


class Repaired(NamedTuple):
    """``summary`` has one row per conversation, ``turns`` one per turn of the repaired ones."""

    summary: DataFrame
    turns: DataFrame


def expected(state: int) -> str:
    """Who can be made to speak after a state: the assistant after a user, else the user."""
    return "a" if state == 2 else "u"


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans; equal costs go by the letters."""
    found: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in STATES:
            if (r, q) in right:
                more, rest = right[r, q]
                both = cost + more, edits + rest
                if (p, q) not in found or both < found[p, q]:
                    found[p, q] = both
    return found


@cache
def insertions() -> Cell:
    """Reaching one state from another by inserted turns alone."""
    found: Cell = {}
    for p in STATES:
        state = p
        for count in range(3):
            found.setdefault((p, state), (INSERT * count, "I" * count))
            state = STEPS[state, expected(state)]
    return found


@cache
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn, by its role's first letter and its fault, with insertions around it."""
    found: Cell = {(p, p): (DELETE, "D") for p in STATES}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for p in STATES:
            options = [(STEPS[p, expected(p)], (REROLE + extra, "R"))]
            if (p, role) in STEPS:
                options.append((STEPS[p, role], (KEEP + extra, "K")))
            for q, edit in options:
                found[p, q] = min(edit, found.get((p, q), edit))
    return combine(combine(insertions(), found), insertions())


def parse(cells: list[Cell]) -> Cell:
    """The cell of a whole span from those of its turns, over spans that double in length."""
    while len(cells) > 1:
        paired = [combine(*cells[i : i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = paired + cells[len(paired) * 2 :]
    return cells[0]


def apply_edits(turns: list[dict], edits: str, state: int) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that is left, starting in ``state``."""
    rows = iter(turns)
    for edit in edits:
        turn = next(rows) if edit != "I" else {"role": "", "text": ""}
        if edit == "D":
            continue
        speaker = turn["role"][:1] if edit == "K" else expected(state)
        state = STEPS[state, speaker]
        yield edit, turn["role"] if edit == "K" else SPEAKERS[speaker], turn["text"]


def part_facts(part: int, numbers: list[int | None], initials: list[str], faults: list[str]) -> dict:
    """One row of ``FACTS`` for neighbouring turns of a conversation."""
    known = [n for n in numbers if n is not None]
    cell = parse([turn_cell(role, fault) for role, fault in zip(initials, faults)])
    return {
        "part": part,
        **{name: faults.count(name) for name in COUNTS[:3]},
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        "numbers": len(set(known)),
        "low": min(known, default=None),
        "high": max(known, default=None),
        "ends": initials[0] + initials[-1],
        "cell": [{"p": p, "q": q, "cost": cost, "edits": edits} for (p, q), (cost, edits) in cell.items()],
    }


def joined_facts(parts: list[dict]) -> dict:
    """Counts over all parts of a conversation, which are in order of turn number."""
    total = {name: sum(part[name] for part in parts) for name in COUNTS}
    total["illegal"] += sum(a["ends"][1] + b["ends"][0] not in LEGAL for a, b in zip(parts, parts[1:]))
    numbered = [part for part in parts if part["low"] is not None]
    distinct = total.pop("numbers") - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
    total["gaps"] = numbered[-1]["high"] - numbered[0]["low"] + 1 - distinct if numbered else 0
    return total


def cheapest(cells: list[Cell]) -> tuple[int, str, list[tuple[int, str]]]:
    """Cost and letters of the best edits of a conversation, and each part's first state and letters."""
    best, steps = {0: (0, "")}, []
    for cell in cells:
        arrive: dict = {}
        for (p, q), (cost, edits) in cell.items():
            if p in best:
                option = (best[p][0] + cost, best[p][1] + edits, p)
                arrive[q] = min(option, arrive.get(q, option))
        steps.append({q: p for q, (_, _, p) in arrive.items()})
        best = {q: option[:2] for q, option in arrive.items()}
    cost, edits, state = min((*best[q], q) for q in ENDS if q in best)
    chosen = []
    for cell, step in zip(reversed(cells), reversed(steps)):
        chosen.append((step[state], cell[step[state], state][1]))
        state = step[state]
    return cost, edits, chosen[::-1]


def _faulty_turns(turns: DataFrame) -> DataFrame:
    """Turns with what is wrong with them; copies with the same number are left to the next step."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text")
    )
    rows = rows.withColumn("same", F.md5(F.concat_ws("\n", "role", "text")))
    place = F.coalesce("turn", F.lit(-(1 << 63)))
    # written first, so that Spark can split the turns of a conversation of any size in the join
    repeated = stage(
        rows.groupBy("conv_id", "same").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "conversation_repeats",
    )
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(place > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("")
    )
    return rows.join(repeated, ["conv_id", "same"], "left").select("conv_id", "turn", "role", "text", "same", fault.alias("fault"))


def _parsed_parts(turns: DataFrame) -> DataFrame:
    """Parts of conversations of at most a few hundred turns, in order of ``part``, with their cells."""
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    rows = _faulty_turns(turns).repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
    rows = rows.select("conv_id", "turn", "same", "fault", F.struct("role", "text").alias("said"))
    shape = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turns array<struct<role:string,text:string>>, {FACTS_SQL}"

    def parse_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId() << 33, None
        for batch in small(batches):
            ids, numbers, same, faults = (batch.column(name).to_pylist() for name in ("conv_id", "turn", "same", "fault"))
            initials = [role[:1] or " " for role in batch.column("said").field("role").to_pylist()]
            for i, row in enumerate(zip(ids, numbers, same)):
                if row == before and faults[i] != "blank":
                    faults[i] = "duplicate"
                before = row
            starts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]]
            ends = [*starts[1:], len(ids)]
            facts = [part_facts(part + k, numbers[i:j], initials[i:j], faults[i:j]) for k, (i, j) in enumerate(zip(starts, ends))]
            part += len(starts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id").take(pa.array(starts, pa.int64())),
                    pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), batch.column("said")),
                    *[column.combine_chunks() for column in pa.Table.from_pylist(facts, FACTS).columns],
                ],
                ["conv_id", "turns", *FACTS.names],
            )

    return stage(rows.mapInArrow(parse_parts, shape), "conversation_parts")


def _id_field(turns: DataFrame) -> pa.Field:
    """``conv_id`` as Arrow has it."""
    return turns.select("conv_id").limit(0).toArrow().schema.field("conv_id")


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[dict]]]:
    """Conversation id and rows, from rows sorted by it."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return ((conv_id, list(own)) for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]))


def _batches_of(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(some, schema)


def repair_conversations(turns: DataFrame) -> Repaired:
    """Repair every conversation of ``turns``, a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken by number, null ones first, then by role and text. A turn's
    first fault counts: ``blank`` text, ``duplicate`` of an earlier turn's role
    and text, or ``truncated``, without a closing sign. Blank and duplicate
    turns are always deleted. Null roles and texts count as empty; turns
    without a ``conv_id`` belong to no conversation and are left out; other
    columns are ignored, and an empty table gives empty results.

    ``summary`` counts the faults, missing turn numbers (``gaps``) and
    neighbours that may not follow each other (``illegal``), and has the
    ``cost`` and the first letters of the edits (``audit``) of the cheapest
    repair. ``turns`` has what it leads to: ``conv_id``, ``position``, ``edit``
    (K kept, R other speaker, I inserted), ``role`` and ``text``.

    Texts stay where they are sorted. What one task sees of a conversation is
    a row for each few hundred of its turns.
    """
    parts = _parsed_parts(turns)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    results = ["blank", "duplicate", "truncated", "illegal", "gaps", "cost"]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, own in _by_conversation(batches):
            cells = [{(c["p"], c["q"]): (c["cost"], c["edits"]) for c in part["cell"]} for part in own]
            cost, audit, chosen = cheapest(cells)
            position, summary = 0, {"audit": audit, "cost": cost, **joined_facts(own)}
            for part, (state, edits) in zip(own, chosen):
                yield {"conv_id": conv_id, "part": part["part"], "state": state, "edits": edits, "position": position, **summary}
                position, summary = position + len(edits) - edits.count("D"), {}

    id_field = _id_field(turns)
    plan = [id_field, ("part", pa.int64()), ("state", pa.int64()), ("edits", pa.string()), ("position", pa.int64()), ("audit", pa.string())]
    plan += [(name, pa.int64()) for name in results]
    longs = ", ".join(f"{name} long" for name in results)
    plans = stage(
        parts.drop("turns")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(lambda batches: _batches_of(choose(batches), pa.schema(plan)), f"conv_id {id_type}, part long, state long, edits string, position long, audit string, {longs}"),
        "conversation_repairs",
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 50):
            rows = [
                {"conv_id": part["conv_id"], "position": part["position"] + i, "edit": edit, "role": role, "text": text}
                for part in batch.to_pylist()
                for i, (edit, role, text) in enumerate(apply_edits(part["turns"], part["edits"], part["state"]))
            ]
            fields = [id_field, ("position", pa.int64()), *[(name, pa.string()) for name in ("edit", "role", "text")]]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    repaired = parts.select("part", "turns").join(plans.select("conv_id", "part", "state", "edits", "position"), "part")
    return Repaired(
        plans.where("audit is not null").select("conv_id", *results, "audit"),
        repaired.mapInArrow(render, f"conv_id {id_type}, position long, edit string, role string, text string"),
    )


def conversation_hashes(turns: DataFrame, block: int = 500) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by newlines, as ``repaired_sha256``.

    ``turns`` has ``conv_id``, ``position`` from 0 without gaps, ``role`` and
    ``text``. Lines are joined in blocks first; the hash then reads a
    conversation's blocks one after the other and holds only one.
    """
    line = F.struct("position", F.concat_ws(":", "role", "text").alias("line"))
    blocks = (
        turns.groupBy("conv_id", F.floor(F.col("position") / block).alias("block"))
        .agg(F.array_sort(F.collect_list(line)).alias("lines"))
        .select("conv_id", "block", F.array_join(F.col("lines.line"), "\n").alias("text"))
    )

    schema = pa.schema([_id_field(turns), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in small(batches, 50) for row in batch.to_pylist())
        for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
            state = hashlib.sha256()
            for row in own:
                state.update(("\n" if row["block"] else "").encode() + row["text"].encode())
            yield {"conv_id": conv_id, "repaired_sha256": state.hexdigest()}

    id_type = turns.schema["conv_id"].dataType.simpleString()
    ordered = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return ordered.mapInArrow(lambda batches: _batches_of(digest(batches), schema), f"conv_id {id_type}, repaired_sha256 string")
