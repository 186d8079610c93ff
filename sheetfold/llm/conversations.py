"""Repairing conversations so that user and assistant take turns, with as few edits as possible."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetfold.llm.storage import stored

#: Turns whose edits are searched for at once; the routes through longer conversations are joined from such parts.
PART = 1000
# Rows that a task gives back at once.
ROWS = 1000
WHITE = " \t\n\x0b\f\r"
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
UNFINISHED = 3
# What was said last, which the initial of the next role changes: nothing, a system message, the user, the assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
    **{(state, ""): state for state in STATES},
}
COMPLETE = (START, ASSISTANT)

FOUND = (
    "conv_id {}, part long, blank long, duplicate long, truncated long, illegal long, low long, high long, turns long, first string, last string, "
    "cost long, audit string, repaired string, ways array<struct<entry: int, exit: int, cost: long, audit: string>>, "
    "said array<struct<role: string, text: string>>"
)
CHOSEN = "conv_id {}, part long, entry int, audit string, cost long, illegal long, gaps long"


def role_due(state: int) -> str:
    """Who has to speak next, where a system message is not kept."""
    return "assistant" if state == USER else "user"


def _steps(turns: str, at: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """The edits possible before or at turn ``at``: cost, initial, and the place and state that they lead to."""
    due = FOLLOWS[state, role_due(state)[0]]
    yield COSTS["I"], "I", at, due
    if 2 * at < len(turns):
        role, fault = turns[2 * at].strip("\0"), turns[2 * at + 1]
        yield COSTS["D"], "D", at + 1, state
        if fault != "x":
            more = UNFINISHED if fault == "t" else 0
            yield COSTS["R"] + more, "R", at + 1, due
            if (state, role) in FOLLOWS:
                yield COSTS["K"] + more, "K", at + 1, FOLLOWS[state, role]


def _steps_back(turns: str, at: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    for before in range(max(at - 1, 0), at + 1):
        for origin in STATES:
            for cost, edit, *target in _steps(turns, before, origin):
                if target == [at, state]:
                    yield cost, edit, before, origin


@lru_cache(1 << 14)
def cheapest_edits(turns: str, entry: int = START, exits: tuple[int, ...] = COMPLETE) -> tuple[float, str]:
    """The cost and the initials of the cheapest edits that lead from one state to another; of equally cheap ones, the least.

    ``turns`` has two characters for each turn: the initial of its role (``\\0`` for none), and ``x`` if it must be
    deleted, ``t`` if it is unfinished, else ``.``.

    Two searches meet, one from either end, each by cost.  Every cheapest route has a step from what one
    has settled to what the other has, so they go on until no further step can be as cheap as the best.
    Free steps only lead to later turns, so of equal costs the place nearer to a search's start comes first.
    """
    end = len(turns) // 2
    heaps: tuple[list, list] = ([(0, 0, "", entry)], [(0, 0, "", state) for state in exits])
    settled: tuple[dict, dict] = ({}, {})
    best = (inf, "")
    while any(heaps):
        forward, back = (heap[0][0] if heap else inf for heap in heaps)
        if forward + back > best[0]:
            break
        side = int(back < forward)
        cost, far, edits, state = heappop(heaps[side])
        at = end - far if side else far
        if (at, state) in settled[side]:
            continue
        settled[side][at, state] = cost, edits
        for more, edit, place, there in (_steps_back if side else _steps)(turns, at, state):
            route = edit + edits if side else edits + edit
            heappush(heaps[side], (cost + more, end - place if side else place, route, there))
            if (place, there) in settled[1 - side]:
                rest, others = settled[1 - side][place, there]
                best = min(best, (cost + more + rest, others + route if side else route + others))
    return best


def apply_edits(said: list[tuple[str, str]], edits: str, state: int = START) -> str:
    """The repaired turns as lines of ``role:text``."""
    lines, turns = [], iter(said)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = role_due(state)
        state = FOLLOWS[state, role[:1]]
        lines.append(f"{role}:{text}")
    return "\n".join(lines)


def _part(turns: list[dict], whole: bool) -> dict:
    """What is wrong with successive turns of one conversation, and how to repair them, from each state to each if not ``whole``."""
    roles = [t["role"][:1] for t in turns]
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    faults = [t["fault"] for t in turns]
    signs = "".join((role or "\0") + {"": ".", "truncated": "t"}.get(fault, "x") for role, fault in zip(roles, faults, strict=True))
    said = [(t["role"], t["text"]) for t in turns]
    found = {kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")} | {
        "conv_id": turns[0]["conv_id"], "part": turns[0]["place"],
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)),
        "low": min(numbers, default=None), "high": max(numbers, default=None), "turns": len(set(numbers)),
        "first": roles[0], "last": roles[-1],
    }
    if whole:
        cost, edits = cheapest_edits(signs)
        return found | {"cost": cost, "audit": edits, "repaired": apply_edits(said, edits)}
    ways = [(a, b, *cheapest_edits(signs, a, (b,))) for a in STATES for b in STATES]
    ways = [dict(zip(("entry", "exit", "cost", "audit"), way, strict=True)) for way in ways if way[2] < inf]
    return found | {"ways": ways, "said": [{"role": role, "text": text} for role, text in said]}


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The turns in order, with their first fault."""
    last = None
    for batch in batches:
        for turn in batch.to_pylist():
            words = (turn["conv_id"], turn["turn"], turn["role"], turn["text"])
            if not turn["fault"] or turn["fault"] == "truncated":
                # Equal turns follow each other; the first of them is none that was seen earlier.
                turn["fault"] = "duplicate" if turn["seen"] or words == last else turn["fault"]
            last = words
            yield turn


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema, longest: int) -> Iterator[pa.RecordBatch]:
    """One row for each conversation that lies between others, and parts of the first, the last and long ones."""
    rows, first, held = [], True, None
    for _, turns in groupby(_turns(batches), lambda t: t["conv_id"]):
        # Only now is it known that the one before was not the last.
        if held:
            rows.append(_part(held, whole=not first))
            first, held = False, None
        part = []
        for turn in turns:
            if len(part) == longest:
                rows.append(_part(part, whole=False))
                part, first = [], True
            part.append(turn)
            if len(rows) >= ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        held = part
    if held:
        rows.append(_part(held, whole=False))
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _choose(parts: pa.Table, schema: pa.Schema) -> pa.Table:
    """The cheapest way through all parts of one conversation, and the faults between parts."""
    parts = sorted(parts.to_pylist(), key=lambda p: p["part"])
    routes: dict[int, tuple] = {START: (0, "", None)}
    for part in parts:
        reached: dict[int, tuple] = {}
        for way in part["ways"]:
            if way["entry"] in routes:
                cost, edits, _ = before = routes[way["entry"]]
                route = (cost + way["cost"], edits + way["audit"], (before, way))
                reached[way["exit"]] = min(reached.get(way["exit"], (inf,)), route, key=lambda r: r[:2])
        routes = reached
    route, ways = min((routes[s] for s in COMPLETE if s in routes), key=lambda r: r[:2]), []
    while route[2]:
        route, way = route[2]
        ways.insert(0, way)
    rows, last, high = [], None, None
    for part, way in zip(parts, ways, strict=True):
        gaps = 0
        if part["turns"]:
            # The turns after the last one of the parts before, which may go on here.
            gaps = part["high"] - part["low"] + 1 - part["turns"] + (0 if high is None else max(part["low"] - high - 1, 0))
            high = part["high"]
        between = last is not None and last + part["first"] not in ("su", "ua", "au")
        last = part["last"]
        rows.append({k: part[k] for k in ("conv_id", "part")} | {k: way[k] for k in ("entry", "audit", "cost")} | {"illegal": part["illegal"] + between, "gaps": gaps})
    return pa.Table.from_pylist(rows, schema)


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        texts = [apply_edits([(s["role"], s["text"]) for s in r["said"]], r["audit"], r["entry"]) for r in rows]
        yield batch.drop_columns(["said"]).append_column("repaired", pa.array(texts, pa.string()))


def _arrow(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def repair_conversations(turns: DataFrame, longest: int = PART) -> DataFrame:
    """What is wrong with each conversation, and the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows are taken by turn (missing numbers first), then role
    and text.  Returns for each conversation ``gaps`` (missing turn numbers), the number of turns whose first fault is
    ``blank`` (no text), ``duplicate`` (role and text seen earlier) or ``truncated`` (no ``.``, ``!`` or ``?`` at
    the end), ``illegal`` (successive roles other than system-user, user-assistant, assistant-user), and
    ``cost``, ``audit`` and ``repaired`` of the repair: afterwards user and assistant alternate, from a user to an
    assistant, with at most a system message before them, or nothing is left.

    Edits are Keep (0), Rerole (3), Delete (4) and Insert of an empty turn (3); ``audit`` has their initials.  Blank and
    duplicate turns must go; a truncated one that stays costs 3 more.  Of equally cheap repairs the one with the
    least audit counts.  ``repaired`` has lines of ``role:text``.

    The turns are sorted over all tasks, so a long conversation is spread over many.  Its parts, of ``longest`` turns at
    most, are repaired from every possible state to every other, and the cheapest way through all is chosen.

    Missing roles and texts count as one space.  Turns without ``conv_id`` are one conversation.  Very long texts are
    kept whole; a repaired conversation has to fit in one value.  Repeated rows are duplicates, other columns
    are ignored, and an empty table gives an empty result.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    turns = turns.withColumn("words", F.struct(F.xxhash64("conv_id", "role", "text").alias("a"), F.xxhash64("text", "role", "conv_id").alias("b")))
    turns = turns.withColumn("order", F.coalesce("turn", F.lit(-1 << 63)))
    repeated = turns.groupBy("words").agg(F.min("order").alias("earliest"), F.max("order").alias("latest")).filter("earliest < latest")
    end = F.rtrim("text", F.lit(WHITE))
    fault = F.when(end == "", "blank").when(F.substring(end, -1, 1).isin(*".!?"), "").otherwise("truncated")
    turns = turns.join(repeated, "words", "left").select(
        "conv_id", "turn", "role", "text", "order", fault.alias("fault"), F.coalesce(F.col("order") > F.col("earliest"), F.lit(False)).alias("seen")
    )
    ordered = turns.repartitionByRange("conv_id", "order", "role", F.substring("text", 1, 100))
    ordered = ordered.sortWithinPartitions("conv_id", "order", "role", "text").drop("order").withColumn("place", F.monotonically_increasing_id())

    schema = _arrow(FOUND.format(kind))
    found = stored(ordered.mapInArrow(lambda batches: _repair(batches, schema, longest), FOUND.format(kind)), "conversations")

    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    whole = found.filter("ways is null").withColumn("gaps", F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)))
    parts = found.filter("ways is not null")
    chosen_schema = _arrow(CHOSEN.format(kind))
    chosen = parts.drop("said").groupBy("conv_id").applyInArrow(lambda table: _choose(table, chosen_schema), CHOSEN.format(kind))
    # The place of a part's first turn is unique.
    joined = parts.select("part", "blank", "duplicate", "truncated", "said").join(chosen, "part")
    joined = joined.select("conv_id", "part", "gaps", *counts, "audit", "entry", "said")
    columns = f"conv_id {kind}, part long, gaps long, {', '.join(f'{c} long' for c in counts)}, audit string, entry int, repaired string"
    rendered = joined.mapInArrow(_render, columns).groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("gaps", *counts)),
        F.array_sort(F.collect_list(F.struct("part", "audit", "repaired"))).alias("parts"),
    )
    rendered = rendered.withColumns({
        "audit": F.array_join("parts.audit", ""),
        "repaired": F.array_join(F.array_remove("parts.repaired", ""), "\n"),
    })
    result = ["conv_id", "gaps", *counts, "audit", "repaired"]
    return whole.select(*result).unionByName(rendered.select(*result))
