"""Repaired conversations against a plain search over all edits, also where they are cut into parts."""

import random
import re
from math import inf

import pytest

from sheetfold.llm.conversations import cheapest_edits, repair_conversations


def cheapest(roles: list[str], faults: list[str]) -> tuple[int, str, list[tuple[str, int | None]]]:
    """By trying everything, shortest prefixes first: cost, audit, and the roles left with the turns that they come from."""
    valid = re.compile(r"(s?(ua)*u?)?").fullmatch
    best = {(0, ""): (0, "", [])}
    done: dict[tuple[int, str], tuple] = {}
    while best:
        key = min(best, key=lambda k: best[k][:2])
        cost, audit, left = done[key] = best.pop(key)
        at, said = key
        found = [(3, "I", at, role, None) for role in ("user", "assistant")]
        if at < len(roles):
            found.append((4, "D", at + 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                found += [(more, "K", at + 1, roles[at], at)] + [(3 + more, "R", at + 1, role, at) for role in ("user", "assistant")]
        for more, edit, place, role, source in found:
            now = said + (role[:1] if role else "")
            # Only the last speaker matters for what may follow.
            now = now[-1:] if valid({"a": "ua"}.get(said, said) + (role[:1] if role else "")) else None
            if now is not None and (place, now) not in done:
                new = (cost + more, audit + edit, left + ([(role, source)] if role is not None else []))
                best[place, now] = min(best.get((place, now), (inf, "")), new, key=lambda r: r[:2])
    return min((done[len(roles), s] for s in ("", "a") if (len(roles), s) in done), key=lambda r: r[:2])


def plain(turns: list[tuple]) -> tuple:
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t))
    faults = []
    for k, (_, role, text) in enumerate(turns):
        end = text.rstrip(" \t\n\x0b\f\r")
        seen = (role, text) in [t[1:] for t in turns[:k]]
        faults.append("blank" if not end else "duplicate" if seen else "" if end[-1] in ".!?" else "truncated")
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[0] for _, r, _ in turns]
    cost, audit, left = cheapest([r for _, r, _ in turns], faults)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        cost, audit, "\n".join(f"{role}:{'' if k is None else turns[k][2]}" for role, k in left),
    )


@pytest.mark.parametrize("longest", [1000, 3])
def test_repair(spark, longest):
    rng = random.Random(longest)
    # Made-up chat turns, some empty, cut off, repeated, or without a number or role.
    texts = ["Hello.", "How are you?", "Well, and", "", " \n", None, "Fine!\n", "　"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    said = {k: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 14))] for k in range(60)}
    said[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    rows = [(k, *turn, "x") for k, turns in said.items() for turn in turns]
    rng.shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string"), longest)
    assert {r.conv_id: tuple(r[1:]) for r in found.collect()} == {k: plain(turns) for k, turns in said.items()}


def test_long_conversation():
    cost, edits = cheapest_edits("u.a." * 400 + "utax" + "u.a." * 400)
    assert (cost, edits) == (8, "K" * 800 + "DD" + "K" * 800)


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
