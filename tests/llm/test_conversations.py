"""Conversation repair against a plain search over all edits, on turns made up for these tests."""

from __future__ import annotations

import functools
import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from strata.llm.conversations import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place long, edit string, fault string, copies int"


def made_up_turns() -> list[tuple]:
    """Turns made up for these tests: odd roles, faults, repeated rows, nulls and one long conversation."""
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "so", "", " \n", None, "Fine. ", "cut off", "Yes.\x0b"]
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            number = rng.choice([turn, turn, turn, turn * 2, None])
            row = (conv, number, role, rng.choice(texts) if rng.random() < 0.6 else f"{rng.random()}.")
            rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    rows += [(None, 1, "assistant", "Hello."), (None, 2, "user", "Hello.")]
    return rows + [(777, t, "user" if t % 2 == (t % 37 > 30) else "assistant", f"{t}" + "." * (t % 9 > 0)) for t in range(400)]


def plain_repair(rows: list[tuple]) -> tuple:
    """The reported figures of one conversation, by trying every edit with at most two inserted turns in a row."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3]))
    seen, faults = set(), []
    for _, _, role, text in rows:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else
                      "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))

    @functools.cache
    def best(i: int, before: str, inserts: int) -> tuple[int, str, tuple]:
        """``before`` is the initial of the last turn that stays, ``^`` at the start."""
        follower = "assistant" if before == "u" else "user"
        options = [] if inserts == 2 else [(3, "I", (follower, ""), best(i, follower[0], inserts + 1))]
        if i == len(rows):
            options += [(0, "", None, (0, "", ()))] if before in "^a" else []
        else:
            _, _, role, text = rows[i]
            options.append((4, "D", None, best(i + 1, before, 0)))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 if faults[i] else 0
                if role[:1] == follower[0] or role[:1] == "s" and before == "^":
                    options.append((extra, "K", (role, text), best(i + 1, role[0], 0)))
                options.append((3 + extra, "R", (follower, text), best(i + 1, follower[0], 0)))
        return min(((cost + rest[0], edit + rest[1], ((turn,) if turn else ()) + rest[2]) for cost, edit, turn, rest in options),
                   key=lambda x: x[:2], default=(10**9, "", ()))

    for i, before in itertools.product(reversed(range(len(rows))), "^sua"):
        best(i, before, 0)  # from the end on, so that long conversations need no deep recursion
    cost, audit, turns = best(0, "^", 0)
    numbers = {r[1] for r in rows} - {None}
    pairs = [a[2][:1] + b[2][:1] for a, b in itertools.pairwise(rows)]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest())


@pytest.mark.parametrize("segment", [8192, 3])
def test_repairs_are_the_cheapest(spark, segment):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, 1, "x", "y", 2) for r in rows], SCHEMA).repartition(5)
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((conv, turn, role or "", text or ""))
    got = {r[0]: tuple(r)[1:] for r in report_repairs(repair_conversations(turns, segment)).collect()}
    assert got == {conv: plain_repair(own[conv]) for conv in own}


def test_repaired_turns_alternate(spark):
    turns = spark.createDataFrame([(*r, 1, "x", "y", 2) for r in made_up_turns()], SCHEMA)
    kept = repair_conversations(turns).where("edit != 'D'").orderBy("conv_id", "place", "step").collect()
    for _, rows in itertools.groupby(kept, key=lambda r: r.conv_id):
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in rows))


def test_no_turns(spark):
    assert report_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
