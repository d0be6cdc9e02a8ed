"""Repair the structure of conversations at the least cost.

A well-formed conversation is empty or has an optional system turn, then user
and assistant turns in alternation, ending with the assistant. Turns can be
kept, given another role or deleted, and empty turns can be inserted. The
cheapest edits are a shortest path through a lattice with one row per turn and
one node per kind of turn before it. An auction finds it: a path grows along
the best arc of its last node while that node's price allows it, else the
price rises and the path steps back. The final prices show which arcs lie on
cheapest paths, and of these the alphabetically first edits are taken.

A conversation of any length is cut into segments. Only the costs of crossing a
segment, a few numbers, are brought together by conversation.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.storage import stored

SEGMENT = 8192  # turns in a segment at most
SHORT = 16  # turns; such conversations repeat a limited number of patterns
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
FAR = 1 << 40  # the cost of what is not allowed
VISIBLE = r"[^\x20\x09-\x0D]"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
# Nodes by what stands before a turn; the last two follow an inserted turn, after which no other is inserted.
START, SYSTEM, USER, ASSISTANT, NEW_USER, NEW_ASSISTANT = range(6)
STATES = range(4)
ROLES = {"u": "user", "a": "assistant"}
END = "."

INTS = T.ArrayType(T.LongType())
EDITS = T.StructType([T.StructField("edits", T.StringType()), T.StructField("roles", T.StringType())])

Arc = tuple[str, str, int, int, int]  # edit, new role's initial or "-", cost, turns passed, next node


def _arcs(code: str, node: int) -> list[Arc]:
    """What can be done before or with a turn, in the alphabetical order of the edits.

    ``code`` is the initial of the turn's role, a capital if its text is cut off; ``x`` for a turn
    that must go, ``o`` for an unknown role and ``.`` for the end of the conversation.
    """
    state = {NEW_USER: USER, NEW_ASSISTANT: ASSISTANT}.get(node, node)
    follower, role = (ASSISTANT, "a") if state == USER else (USER, "u")
    inserted = [("I", role, INSERT, 0, NEW_ASSISTANT if state == USER else NEW_USER)] if node == state else []
    if code == END:
        return [("", "", 0 if state in (START, ASSISTANT) else FAR, 1, state), *inserted]
    arcs = [("D", "-", DELETE, 1, state), *inserted]
    if code != "x":
        unfinished = UNFINISHED if code.isupper() else 0
        if code.lower() == role or code.lower() == "s" and state == START:
            arcs.append(("K", "-", unfinished, 1, SYSTEM if code.lower() == "s" else follower))
        arcs.append(("R", role, REROLE + unfinished, 1, follower))
    return arcs


ARCS = {code: [_arcs(code, node) for node in range(6)] for code in "suaoSUAOx" + END}


def auction_prices(codes: str, after: Sequence[int]) -> list[list[int]]:
    """The least cost from every node to the end, for a segment behind which the four states cost ``after``.

    Paths start at the last turn first and share their prices, so a path ends as soon as it meets an earlier one.
    """
    prices = [[0] * 6 for _ in codes] + [list(after)]
    reached = [[False] * 6 for _ in codes] + [[True] * 4]
    for turn in reversed(range(len(codes))):
        for node in range(6):
            path = [(turn, node)]
            while not reached[path[-1][0]][path[-1][1]]:
                at, last = path[-1]
                cost, passed, following = min((cost + prices[at + passed][to], passed, to)
                                              for _, _, cost, passed, to in ARCS[codes[at]][last])
                if prices[at][last] == cost:
                    path.append((at + passed, following))
                else:
                    prices[at][last] = cost
                    if len(path) > 1:
                        path.pop()
            for at, last in path:
                reached[at][last] = True
    return prices


@functools.lru_cache(50_000)
def _short_prices(codes: str, after: tuple[int, ...]) -> list[list[int]]:
    return auction_prices(codes, after)


def _prices(codes: str, after: Iterable[int]) -> list[list[int]]:
    """:func:`auction_prices`, worked out once for short conversations of the same pattern. Not to be changed."""
    return (_short_prices if len(codes) <= SHORT else auction_prices)(codes, tuple(int(cost) for cost in after))


def trace_edits(codes: str, prices: list[list[int]], state: int) -> tuple[list[str], list[str], int]:
    """The alphabetically first of the cheapest edits from ``state`` on: edits and new roles by turn, and the last state."""
    edits, roles = [], []
    for turn, code in enumerate(codes):
        done, named, passed = "", "", 0
        while not passed:
            edit, role, _, passed, state = next(
                arc for arc in ARCS[code][state] if arc[2] + prices[turn + arc[3]][arc[4]] == prices[turn][state])
            done, named = done + edit, named + role
        edits.append(done)
        roles.append(named)
    return edits, roles, state


@F.udf(T.ArrayType(INTS), useArrow=True)
def _crossing_costs(codes):
    """From each state before a segment to each state behind it."""
    to_each = [_prices(codes, [0 if state == to else FAR for state in STATES])[0] for to in STATES]
    return [[min(FAR, prices[state]) for prices in to_each] for state in STATES]


@F.udf(T.ArrayType(INTS), useArrow=True)
def _costs_behind(crossings):
    """What each state costs behind each segment of a conversation, from the crossing costs of all."""
    behind = [[0] * 4]
    for costs in reversed(list(crossings)[1:]):
        behind.append([min(FAR, min(c + b for c, b in zip(row, behind[-1]))) for row in costs])
    return behind[::-1]


@F.udf(INTS, useArrow=True)
def _states_behind(codes, behind):
    """The state behind a segment for each state before it, on the chosen path."""
    prices = _prices(codes, behind)
    return [trace_edits(codes, prices, state)[2] if prices[0][state] < FAR else START for state in STATES]


@F.udf(INTS, useArrow=True)
def _states_before(changes):
    """The state before each segment of a conversation."""
    states = [START]
    for behind in list(changes)[:-1]:
        states.append(int(behind[states[-1]]))
    return states


@F.udf(T.ArrayType(EDITS), useArrow=True)
def _chosen_edits(codes, behind, state):
    edits, roles, _ = trace_edits(codes, _prices(codes, behind), state)
    return [{"edits": e, "roles": r} for e, r in zip(edits, roles)]


def _along(segments: DataFrame, value: str, scan: Callable[[Column], Column], name: str) -> DataFrame:
    """Add to every segment its part of what ``scan`` makes of the values of all segments of its conversation."""
    whole = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", value))).alias("all"))
    found = whole.select(F.col("all.first").alias("first"), scan(F.col(f"all.{value}")).alias(name))
    return segments.join(found.select(F.explode(F.arrays_zip("first", name)).alias("x")).select("x.*"), "first")


def _in_order(turns: DataFrame) -> DataFrame:
    """Different turns with their number of copies, fault and code, numbered by ``place`` in the order of conversations."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    # Copies are counted before anything is sorted, so that no task gets all copies of a turn.
    turn_order = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))
    counted = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    text_key = F.sha2("text", 256).alias("text_key")
    earliest = rows.select("conv_id", "role", text_key, turn_order.alias("at")).groupBy("conv_id", "role", "text_key").agg(
        F.min("at").alias("earliest"))
    c, e = counted.select("*", text_key, turn_order.alias("at")).alias("c"), earliest.alias("e")
    same = (F.col("c.conv_id").eqNullSafe(F.col("e.conv_id")) & (F.col("c.role") == F.col("e.role"))
            & (F.col("c.text_key") == F.col("e.text_key")))
    fault = (F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("at") != F.col("earliest"), "duplicate")
             .when(~F.col("text").rlike(FINISHED), "truncated"))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial))
            .otherwise(initial))
    judged = (c.join(e, same).select("c.conv_id", "c.turn", "c.role", "text", "copies", fault.alias("fault"))
              .select("*", code.alias("code"), F.lit(False).alias("ends")))
    ends = rows.select("conv_id").distinct().select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
        F.lit(1).cast("long").alias("copies"), F.lit(None).cast("string").alias("fault"), F.lit(END).alias("code"),
        F.lit(True).alias("ends"))
    order = ["conv_id", "ends", "turn", "role", "text"]
    return judged.unionByName(ends).repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id())


def repair_conversations(turns: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """One row per edit of the cheapest repair; those whose ``edit`` is not ``D`` are the repaired conversations.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by
    ``turn``, nulls first, ties by role and text. Null roles and texts are empty, and null ids form one conversation.
    A text without visible characters is ``blank``, a role and text seen earlier in the conversation a ``duplicate``
    (repeated rows too), and a text that does not end in ``.``, ``!`` or ``?`` ``truncated``; the first that fits is
    the row's ``fault``. Blank and duplicate turns are deleted.

    ``edit`` is ``K`` (kept), ``R`` (other role), ``D`` (deleted) or ``I`` (inserted). ``place`` and ``step`` order the
    rows of a conversation. ``role`` and ``text`` are the new ones, ``old_role`` is null for inserted turns.
    """
    rows = stored(_in_order(turns), "turns", compression="zstd")
    code = F.array_sort(F.collect_list(F.struct("place", "code")))
    segments = stored(rows.groupBy("conv_id", F.expr(f"place div {segment}").alias("part")).agg(
        F.min("place").alias("first"), F.array_join(F.transform(code, lambda x: x["code"]), "").alias("codes"))
        .drop("part").withColumn("crossing", _crossing_costs("codes")), "turn-segments")
    behind = _along(segments, "crossing", _costs_behind, "behind").drop("crossing")
    behind = stored(behind.withColumn("change", _states_behind("codes", "behind")), "turn-costs")
    chosen = _along(behind, "change", _states_before, "state").select(
        "first", F.posexplode(_chosen_edits("codes", "behind", "state")).alias("nth", "chosen"))
    edited = rows.join(chosen.select((F.col("first") + F.col("nth")).alias("place"), "chosen.*"), "place")
    # Further copies of a turn are deleted right behind it.
    edits = F.concat("edits", F.expr("repeat('D', cast(copies - 1 as int))"))
    steps = edited.withColumn("edits", edits).where("edits != ''").select(
        "*", F.posexplode(F.split("edits", "")).alias("step", "edit")).where("edit != ''")
    inserted, copied = F.col("edit") == "I", F.col("step") >= F.length("roles")
    named = F.substring("roles", F.col("step") + 1, F.lit(1))
    role = F.when(named == "u", ROLES["u"]).when(named == "a", ROLES["a"]).otherwise(F.col("role"))
    fault = F.when(copied & (F.col("fault").isNull() | (F.col("fault") != "blank")), "duplicate").otherwise(F.col("fault"))
    return steps.select(
        "conv_id", "place", "step", F.when(~inserted, F.col("turn")).alias("turn"), "edit", role.alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"), F.when(~inserted, F.col("role")).alias("old_role"),
        F.when(~inserted, fault).alias("fault"))


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: faults, cost, edits in order and a checksum of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles that must not follow each other. A checksum
    needs the whole text in order, so each conversation streams through one task, turn by turn.
    """
    ordered = repaired.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "place", "step")
    return ordered.mapInArrow(_reports, REPORT)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                        for name, kind in (column.split() for column in REPORT.split(", "))])
    open_report = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if open_report is None or open_report.conv_id != row["conv_id"]:
                done += [open_report.result()] if open_report else []
                open_report = _Report(row["conv_id"])
            open_report.add(row)
        yield pa.RecordBatch.from_pylist(done, schema)
    if open_report:
        yield pa.RecordBatch.from_pylist([open_report.result()], schema)


class _Report:
    """The figures of one conversation, added up turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.digest, self.audit = conv_id, hashlib.sha256(), []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.cost = self.illegal = self.different = 0
        self.lowest = self.latest = self.initial = None
        self.separator = b""

    def add(self, row: dict) -> None:
        edit, fault = row["edit"], row["fault"]
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "D":
            self.cost += UNFINISHED if fault == "truncated" else 0
            self.digest.update(self.separator + f"{row['role']}:{row['text']}".encode())
            self.separator = b"\n"
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        initial = row["old_role"][:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if row["turn"] is not None and row["turn"] != self.latest:
            self.different += 1
            self.lowest = row["turn"] if self.lowest is None else self.lowest
            self.latest = row["turn"]

    def result(self) -> dict:
        gaps = self.latest - self.lowest + 1 - self.different if self.different else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}
