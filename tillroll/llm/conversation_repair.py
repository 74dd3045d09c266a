"""Repairs the order of turns in conversations by error-correcting generalised LR parsing.

A conversation may open with a system turn; after it, user and assistant turns
alternate, user first. Each turn can be kept, deleted or given another role, and a
turn can be inserted, all at a price. The parser follows every way at once in a
graph-structured stack with one top for each state of the grammar, and merges equal tops
by the least (cost, audit), the audit being the actions' initials in order.

It reads from the last turn to the first. Ways that meet then share the rest of their
audits, and two that leave one state differ in their next action already, so a merge
compares one letter. The stack keeps four letters a turn.

Marks of the turns are parsed apart from their texts. A second pass streams the texts past
each conversation's audit, so no task ever holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.workspace import materialize

#: The state after a turn, by the state before it and the initial of the turn's role.
OPENING, SYSTEM, USER, ASSISTANT = range(4)
GRAMMAR = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, KEEP, REROLE = "DIKR"
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
#: Past the last turn a conversation may end in the opening or after an assistant; other states need turns inserted.
END_COSTS, END_ACTIONS = (0, 2 * INSERT_COST, INSERT_COST, 0), " II "
LEGAL_PAIRS = {"su", "ua", "au"}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


def _made(state: int) -> str:
    """Initial of the role that an inserted or reroled turn gets in this state."""
    return "a" if state == USER else "u"


@lru_cache(maxsize=4096)
def parse_turn(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[int, tuple[int, ...], str]:
    """Push one turn: from the tops' costs after it to those before it, and each top's next action.

    Costs are relative to the least of them, which comes first. So few of them occur, and
    nearly every turn finds its step in the cache.
    """
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    tops = []
    for state, follows in enumerate(GRAMMAR):
        ways = [(after[state] + DELETE_COST, DELETE)]
        if fault not in (BLANK, DUPLICATE):
            ways.append((after[follows[_made(state)]] + REROLE_COST + extra, REROLE))
            if initial in follows:
                ways.append((after[follows[initial]] + extra, KEEP))
        tops.append(min(ways))
    for _ in GRAMMAR:
        tops = [min(top, (tops[GRAMMAR[state][_made(state)]][0] + INSERT_COST, INSERT)) for state, top in enumerate(tops)]
    least = min(cost for cost, _ in tops)
    return least, tuple(cost - least for cost, _ in tops), "".join(action for _, action in tops)


class Parse:
    """The stack graph of one conversation, fed from its last turn to its first."""

    def __init__(self):
        self.base, self.costs, self.steps = 0, END_COSTS, bytearray()

    def push(self, initial: str, fault: str | None) -> None:
        least, self.costs, actions = parse_turn(self.costs, initial, fault)
        self.base += least
        self.steps += actions.encode() + initial.encode()

    def result(self) -> tuple[int, str]:
        """Cost and audit of the cheapest repair."""
        state, audit = OPENING, bytearray()
        width = len(GRAMMAR) + 1
        for at in range(len(self.steps) - width, -1, -width):
            step = self.steps[at : at + width].decode()
            while step[state] == INSERT:
                audit += INSERT.encode()
                state = GRAMMAR[state][_made(state)]
            audit += step[state].encode()
            if step[state] != DELETE:
                state = GRAMMAR[state][step[-1] if step[state] == KEEP else _made(state)]
        while END_ACTIONS[state] == INSERT:
            audit += INSERT.encode()
            state = GRAMMAR[state][_made(state)]
        return self.base + self.costs[OPENING], audit.decode()


def _ordered(turns: DataFrame, tie: str | None) -> DataFrame:
    """conv_id, place (what a conversation's turns are ordered by), turn, role and text."""
    tied = F.xxhash64("role", "text") if tie is None else F.col(tie)
    return turns.select("conv_id", F.struct(F.col("turn").alias("turn"), tied.alias("tie")).alias("place"), "turn", "role", "text")


def _own_fault() -> Column:
    """What is wrong with a text by itself; null if nothing is."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)


def plan_repairs(turns: DataFrame, tie: str | None = None) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    Turns are taken by turn number, missing ones first; equal numbers by the column ``tie``,
    or by a hash of role and text. gaps counts the numbers missing between the least and the
    largest. blank, duplicate and truncated count turns by their first fault: no visible
    character, role and text of an earlier turn, no full stop, question or exclamation mark
    at the end. illegal counts neighbours that the grammar never lets follow each other.
    A null text is blank and a turn without a role can't keep it. Turns without a
    conv_id make up one conversation. Further columns are ignored.
    """
    again = Window.partitionBy("conv_id", "role", "print").orderBy("place")
    marks = (_ordered(turns, tie).withColumn("print", F.xxhash64("text"))
             .select("conv_id", "place", "turn", "role", "print", _own_fault().alias("fault"))
             .withColumn("repeated", F.row_number().over(again) > 1)
             .select("conv_id", "place", "turn", F.rpad(F.coalesce("role", F.lit("")), 1, " ").alias("initial"),
                     F.when(F.col("repeated") & ~F.col("fault").eqNullSafe(BLANK), DUPLICATE).otherwise(F.col("fault")).alias("fault")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stack, counts, done = None, None, None, []

        def finished() -> dict:
            cost, audit = stack.result()
            gaps = counts["last"] - counts["turn"] + 1 - counts["turns"] if counts["turns"] else 0
            return {"conv_id": name, "gaps": gaps, **{k: counts[k] for k in (BLANK, DUPLICATE, TRUNCATED, "illegal")}, "cost": cost, "audit": audit}

        for batch in batches:
            for conv_id, turn, initial, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if stack is None or conv_id != name:
                    done += [finished()] if stack else []
                    name, stack = conv_id, Parse()
                    counts = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, "illegal": 0, "turns": 0, "turn": None, "last": turn, "next": None}
                initial = initial if initial in "sua" else " "
                stack.push(initial, fault)
                if fault:
                    counts[fault] += 1
                if turn is not None and turn != counts["turn"]:
                    counts["turn"] = turn
                    counts["turns"] += 1
                if counts["next"] is not None and initial + counts["next"] not in LEGAL_PAIRS:
                    counts["illegal"] += 1
                counts["next"] = initial
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done = []
        if stack:
            yield pa.RecordBatch.from_pylist([finished()], schema=schema)

    kind = turns.schema["conv_id"].dataType
    numbers = [pa.field(n, pa.int64()) for n in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")]
    schema = pa.schema([pa.field("conv_id", to_arrow_type(kind)), *numbers, pa.field("audit", pa.string())])
    backwards = marks.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("place")).select("conv_id", F.col("turn").cast("long"), "initial", "fault")
    return backwards.mapInArrow(parse, f"conv_id {kind.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame, tie: str | None = None) -> DataFrame:
    """The turns that the plans leave: conv_id, turn (from 0 on), role and text.

    A conversation's turns come one after the other, in order. Inserted ones have an empty text.
    """
    lines = _ordered(turns, tie).select("conv_id", F.lit(1).alias("part"), "place", "role", "text")
    audits = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast(lines.schema["place"].dataType).alias("place"),
                          F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, audit, at, before = None, "", 0, ""
        rows: list[tuple] = []
        placed = 0

        def put(role: str, text: str | None) -> None:
            nonlocal before, placed
            rows.append((name, placed, role, text))
            before, placed = role[:1], placed + 1

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == INSERT:
                put(ROLES["a" if before == "u" else "u"], "")
                at += 1

        def batch_of() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], field.type) for i, field in enumerate(schema)], schema=schema)

        for batch in batches:
            for conv_id, part, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if part == 0:
                    insert()
                    name, audit, at, before, placed = conv_id, text, 0, "", 0
                    continue
                insert()
                if audit[at] == KEEP:
                    put(role, text)
                elif audit[at] == REROLE:
                    put(ROLES["a" if before == "u" else "u"], text)
                at += 1
            yield batch_of()
            rows.clear()
        insert()
        if rows:
            yield batch_of()

    kind = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    stream = lines.union(audits).repartition("conv_id").sortWithinPartitions("conv_id", "part", "place").select("conv_id", "part", "role", "text")
    return stream.mapInArrow(follow, f"conv_id {kind.simpleString()}, turn long, role string, text string")


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines of role:text, joined by line feeds; takes turns as repaired_turns() gives them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, running, done = None, None, []
        for batch in batches:
            for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if turn == 0:
                    done += [(name, running.hexdigest())] if running else []
                    name, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
            yield batch_of(done)
            done = []
        if running:
            yield batch_of([(name, running.hexdigest())])

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], ["conv_id", "repaired_sha256"])

    kind = to_arrow_type(repaired.schema["conv_id"].dataType)
    return repaired.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame, tie: str | None = None) -> DataFrame:
    """plan_repairs() and a digest of the repaired transcript for every conv_id of ``conversations``, turns or not."""
    plans = materialize(plan_repairs(turns, tie), "repair-plans")
    found = plans.join(transcript_digests(repaired_turns(turns, plans, tie)).withColumnRenamed("conv_id", "_of"), F.col("conv_id").eqNullSafe(F.col("_of")), "left").drop("_of")
    names = conversations.select(F.col("conv_id").alias("_name")).distinct()
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    return names.join(found, F.col("_name").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_name").alias("conv_id"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
