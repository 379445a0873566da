"""Repair of broken conversations with the fewest edits, in memory that grows with a block of turns only.

A conversation is well formed if its roles read: at most one system turn, then
pairs of user and assistant turns. The cheapest edits are a shortest path
through four states (nothing yet, after system, after user, after assistant).
It is found by divide and conquer: cost vectors from the front and from the
back meet in the middle, the best crossing state splits the work in two, and no
table of all turns and states is kept.

Turns are sorted over the cluster into blocks of bounded size. A long
conversation spans several of them: each block states its costs from every
state to every state, these few numbers are put together per conversation, and
then every block finds its own edits.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import Workspace

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Turns that one task holds at once (without their texts).
BLOCK_ROWS = 200_000
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: States by what was read last: 0 nothing, 1 system, 2 user, 3 assistant; where each role leads from there.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = {1: "system", 2: "user", 3: "assistant"}
#: Cost and turns to insert at the end of a conversation, by state.
ENDS = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
END_COSTS = tuple(cost for cost, _ in ENDS)
NEVER = math.inf


@lru_cache(None)
def steps(initial: str, fault: int) -> tuple[tuple[tuple[int, int, str], ...], ...]:
    """By state: each state that one turn can lead to, with the least cost and its edits.

    Edits are inserted turns (I), then what becomes of the turn: K (keep), R (new
    role) or D (delete). Faults: 1 blank and 2 duplicate must go, 3 truncated costs more.
    """
    table = []
    for start in range(4):
        best: dict[int, tuple[int, str]] = {}
        at, edits, cost = start, "", 0
        for _ in range(3):
            found = [(at, cost + DELETE, edits + "D")]
            if fault not in (1, 2):
                extra = TRUNCATED if fault == 3 else 0
                found += [(NEXT[at][initial], cost + extra, edits + "K")] if initial in NEXT[at] else []
                found += [(to, cost + extra + REROLE, edits + "R") for role, to in NEXT[at].items() if role != "s"]
            for to, total, text in found:
                best[to] = min(best.get(to, (NEVER, "")), (total, text))
            at, edits, cost = NEXT[at].get("u") or NEXT[at]["a"], edits + "I", cost + INSERT
        table.append(tuple((to, *best[to]) for to in sorted(best)))
    return tuple(table)


def forward(turns: list[tuple[str, int]], start: int) -> list[tuple[float, int]]:
    """For each state after the turns: least cost, and the place of its first edits among those of all states.

    Edits up to a turn end with that turn's letter, so none begins with another
    one, and comparing places is comparing texts.
    """
    reached = {start: (0, 0)}
    for turn in turns:
        table, best = steps(*turn), {}
        for state, (cost, place) in reached.items():
            for to, more, text in table[state]:
                found = (cost + more, place, text)
                if to not in best or found < best[to]:
                    best[to] = found
        order = sorted(best, key=lambda to: best[to][1:])
        reached = {to: (best[to][0], place) for place, to in enumerate(order)}
    return [reached.get(state, (NEVER, 0)) for state in range(4)]


def backward(turns: list[tuple[str, int]], ends: tuple[float, ...]) -> tuple[float, ...]:
    """For each state before the turns: the least cost to the end."""
    for turn in reversed(turns):
        ends = tuple(min(cost + ends[to] for to, cost, _ in row) for row in steps(*turn))
    return ends


def cheapest_edits(turns: list[tuple[str, int]], start: int = 0, ends: tuple[float, ...] = END_COSTS) -> list[str]:
    """Edits of each turn on the cheapest way from a state to the end; of equally cheap ones, the first by text."""
    if len(turns) == 1:
        return [min((cost + ends[to], text) for to, cost, text in steps(*turns[0])[start])[1]]
    middle = len(turns) // 2
    left, right = forward(turns[:middle], start), backward(turns[middle:], ends)
    crossing = min(range(4), key=lambda state: (left[state][0] + right[state], left[state][1]))
    return cheapest_edits(turns[:middle], start, only(crossing)) + cheapest_edits(turns[middle:], crossing, ends)


def only(state: int) -> tuple[float, ...]:
    """End costs that force one state."""
    return tuple(0 if other == state else NEVER for other in range(4))


def walk(edits: str, initial: str, state: int) -> tuple[list[str], str | None, int]:
    """Roles inserted before a turn, its own new role (None if it is kept or deleted), and the state after it."""
    inserted = []
    for letter in edits:
        if letter in "IR":
            state = NEXT[state].get("u") or NEXT[state]["a"]
        elif letter == "K":
            state = NEXT[state][initial]
        if letter == "I":
            inserted.append(ROLES[state])
    return inserted, ROLES[state] if edits[-1] == "R" else None, state


def join_segments(parts: list[tuple]) -> tuple:
    """One conversation's report and the states between its segments, from what each segment tells."""
    blocks, states, back = [], [(0, 0), *[(NEVER, 0)] * 3], []
    blank = duplicate = truncated = illegal = turns = 0
    first = last = before = None
    for _, block, costs, places, faults, legal, ends, initials in parts:
        blocks.append(block)
        best = [min((states[x][0] + costs[4 * x + y], states[x][1], places[4 * x + y], x) for x in range(4)) for y in range(4)]
        order = sorted(range(4), key=lambda y: best[y][1:3])
        states = [(best[y][0], order.index(y)) for y in range(4)]
        back.append([best[y][3] for y in range(4)])
        blank, duplicate, truncated = blank + faults[0], duplicate + faults[1], truncated + faults[2]
        illegal += legal + (before is not None and before + initials[0] not in ("su", "ua", "au"))
        before = initials[1]
        if ends[0] is not None:
            turns += ends[2] - (ends[0] == last)
            first, last = ends[0] if first is None else first, ends[1]
    state = min(range(4), key=lambda y: (states[y][0] + END_COSTS[y], states[y][1]))
    cost, path = states[state][0] + END_COSTS[state], [state]
    for pointers in reversed(back):
        path.append(pointers[path[-1]])
    gaps = 0 if first is None else last - first + 1 - turns
    return parts[0][0], gaps, blank, duplicate, truncated, illegal, int(cost), blocks, path[::-1]


def _by_group(size: int, schema: pa.Schema, work: Callable[[list[tuple]], Iterator[tuple] | list[tuple]]):
    """A function over sorted rows that hands `work` the rows alike in the first `size` columns, across batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        found: list[tuple] = []
        for _, group in groupby(rows, key=itemgetter(*range(size)) if size > 1 else itemgetter(0)):
            found.extend(work(list(group)))
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)

    return run


def _segment(rows: list[tuple]) -> list[tuple]:
    """What a block knows of one conversation: costs between all states, faults, and its first and last turn."""
    turns = [(initial, fault) for _, _, _, _, initial, fault in rows]
    found = [forward(turns, start) for start in range(4)]
    costs = [cost for row in found for cost, _ in row]
    faults = [sum(fault == kind for _, fault in turns) for kind in (1, 2, 3)]
    initials = [initial for initial, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    known = [turn for _, _, _, turn, _, _ in rows if turn is not None]
    ends = [known[0], known[-1], len(set(known))] if known else [None] * 3
    return [(rows[0][1], rows[0][0], costs, [place for row in found for _, place in row], faults, illegal, ends, [initials[0], initials[-1]])]


def _edits(rows: list[tuple]) -> list[tuple]:
    """The edits of one conversation's turns in one block, between the states given for it."""
    turns, (start, end, is_last) = [row[4:6] for row in rows], rows[0][6:]
    out, state = [], start
    for (block, conv, place, _, initial, *_), edits in zip(rows, cheapest_edits(turns, start, only(end)), strict=True):
        inserted, role, state = walk(edits, initial, state)
        out.append((conv, block, place, edits, inserted, role, []))
    if is_last and ENDS[end][1]:
        out[-1] = (*out[-1][:-1], [["user", "assistant"], ["assistant"]][end - 1])
    return out


@dataclass(frozen=True)
class Repair:
    """``report``: one row per conversation; ``turns``: the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(rows: DataFrame) -> Repair:
    """Find each conversation's faults and the cheapest edits that make it well formed.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns follow each other by ``turn`` (NULL first), then role and text. A NULL role
    or text is one space, and rows without a ``conv_id`` form one conversation. A
    turn is blank (white space only), else a duplicate (role and text occurred earlier in the conversation),
    else truncated (no ``.``, ``!`` or ``?`` at its end), else sound. An empty table gives two empty tables.

    ``report`` has ``gaps`` (numbers missing between the first and the last turn), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles can't follow each
    other), ``cost`` and ``audit``: the edits in order, as letters K (keep), R (new role), D (delete) and
    I (insert an empty turn). ``turns`` has the turns left, numbered by ``place`` and ``part``, with ``edit``.
    """
    work = Workspace(rows.sparkSession, label="conversations")
    text = [F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")]
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *text)
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / BLOCK_ROWS))
    order = [F.asc_nulls_first(name) for name in ("conv_id", "turn", "role", "text")]
    # Equal rows are dealt out too: which of them comes first doesn't matter.
    dealt = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(blocks, *order, "copy").sortWithinPartitions(*order, "copy")
    ordered = work.materialize(dealt.select("conv_id", "turn", "role", "text", F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("place")), "ordered")

    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    hashes = [F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit("second"), "role", "text").alias("h2")]
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    slim = ordered.select("block", "conv_id", "place", "turn", initial.alias("initial"), ending.alias("ending"), *hashes)
    first = slim.groupBy("conv_id", "h1", "h2").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written first, so that Spark can split the join on a text that is repeated very often.
    first = work.materialize(first.withColumnRenamed("conv_id", "repeated_in"), "repeated")
    same = F.col("conv_id").eqNullSafe(F.col("repeated_in"))
    fault = F.when(F.col("ending") == "", 1).when(F.col("place") > F.col("first"), 2).when(~F.col("ending").isin(".", "!", "?"), 3).otherwise(0)
    marked = slim.join(first.withColumnsRenamed({"h1": "r1", "h2": "r2"}), same & (F.col("h1") == F.col("r1")) & (F.col("h2") == F.col("r2")), "left")
    marked = work.materialize(marked.select("block", "conv_id", "place", "turn", "initial", fault.alias("fault")), "marked")

    conv_type, arrow = marked.schema["conv_id"].dataType.simpleString(), marked.limit(0).toArrow().schema.field("conv_id").type
    segment_schema = pa.schema([("conv_id", arrow), ("block", pa.int32()), ("costs", pa.list_(pa.float64())), ("places", pa.list_(pa.int32())), ("faults", pa.list_(pa.int64())), ("illegal", pa.int64()), ("ends", pa.list_(pa.int64())), ("initials", pa.list_(pa.string()))])
    segments = marked.repartition(blocks, "block").sortWithinPartitions("block", "place").mapInArrow(
        _by_group(2, segment_schema, _segment),
        f"conv_id {conv_type}, block int, costs array<double>, places array<int>, faults array<long>, illegal long, ends array<long>, initials array<string>",
    )
    report_schema = pa.schema([("conv_id", arrow), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("blocks", pa.list_(pa.int32())), ("states", pa.list_(pa.int32()))])
    joined = segments.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        _by_group(1, report_schema, lambda parts: [join_segments(parts)]),
        f"conv_id {conv_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, blocks array<int>, states array<int>",
    )
    joined = work.materialize(joined, "joined")

    spans = joined.select(F.col("conv_id").alias("of"), F.size("blocks").alias("n"), "states", F.posexplode("blocks").alias("i", "in_block"))
    spans = spans.select("of", "in_block", F.col("states")[F.col("i")].alias("start"), F.col("states")[F.col("i") + 1].alias("end"), (F.col("i") == F.col("n") - 1).alias("is_last"))
    led = marked.join(spans, (F.col("block") == F.col("in_block")) & F.col("conv_id").eqNullSafe(F.col("of")))
    led = led.select("block", "conv_id", "place", "turn", "initial", "fault", "start", "end", "is_last").repartition(blocks, "block").sortWithinPartitions("block", "place")
    edit_schema = pa.schema([("conv_id", arrow), ("block", pa.int32()), ("place", pa.int64()), ("edits", pa.string()), ("before", pa.list_(pa.string())), ("new_role", pa.string()), ("after", pa.list_(pa.string()))])
    edits = work.materialize(led.mapInArrow(_by_group(2, edit_schema, _edits), f"conv_id {conv_type}, block int, place long, edits string, before array<string>, new_role string, after array<string>"), "edits")

    letters = edits.select("conv_id", "block", "place", F.concat("edits", F.repeat(F.lit("I"), F.size("after"))).alias("edits"))
    pieces = letters.groupBy("conv_id", "block").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "edits"))), lambda x: x["edits"]), "").alias("edits"))
    audits = pieces.groupBy("conv_id").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "edits"))), lambda x: x["edits"]), "").alias("audit"))
    # Stacked and grouped rather than joined: rows without a conv_id stay together.
    stacked = joined.drop("blocks", "states").unionByName(audits, allowMissingColumns=True)
    report = stacked.groupBy("conv_id").agg(*[F.max(name).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")])

    def inserted(name: str) -> F.Column:
        return F.transform(name, lambda role: F.struct(role.alias("role"), F.lit("").alias("text"), F.lit("I").alias("edit")))

    edit = F.right("edits", F.lit(1))
    own = F.array(F.struct(F.coalesce("new_role", "role").alias("role"), F.col("text"), edit.alias("edit")))
    left = F.concat(inserted("before"), F.when(edit == "D", F.slice(own, 1, 0)).otherwise(own), inserted("after"))
    turns = ordered.join(edits.drop("conv_id", "block"), "place").select("conv_id", "place", F.posexplode(left).alias("part", "turn")).select("conv_id", "place", "part", "turn.*")
    return Repair(report, turns)


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as lines of ``role:text``, in ``repaired_sha256``.

    A digest is made in reading order, so one task reads a conversation to its
    end; it holds a single batch of turns at a time.
    """
    conv_type, arrow = turns.schema["conv_id"].dataType.simpleString(), turns.limit(0).toArrow().schema.field("conv_id").type
    schema = pa.schema([("conv_id", arrow), ("repaired_sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv, line) for batch in batches for conv, line in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for conv, lines in groupby(rows, key=itemgetter(0)):
            digest = hashlib.sha256(next(lines)[1].encode())
            for _, line in lines:
                digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([conv], arrow), pa.array([digest.hexdigest()])], schema=schema)

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    return lines.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")).mapInArrow(digests, f"conv_id {conv_type}, repaired_sha256 string")
