"""Conversation repair against a plain version that tries every sequence of actions."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from tillroll.llm import conversation_repair

VISIBLE = re.compile("[^\x20\x09-\x0d]")
FULL = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, part int, place string"  # the last two clash with names used inside


def follows(roles):
    return re.fullmatch("(s?(ua)*u?|s)?", roles) is not None


def complete(roles):
    return re.fullmatch("(s?(ua)+)?", roles) is not None


def cheapest(turns):
    """Least (cost, audit, turns left) over all ways to act on (role, text, fault) that give a legal order."""
    ways = {("", ""): (0, ())}  # by audit and role initials

    def with_inserts(ways):
        for _ in range(2):
            for (audit, roles), (cost, left) in list(ways.items()):
                for r, role in FULL.items():
                    if follows(roles + r) and not audit.endswith("II"):
                        ways.setdefault((audit + "I", roles + r), (cost + 2, (*left, (role, ""))))
        return ways

    ways = with_inserts(ways)
    for role, text, fault in turns:
        after = {}
        for (audit, roles), (cost, left) in ways.items():
            moves = [("D", roles, cost + 3, left)]
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                moves += [("K", roles + (role or " ")[0], cost, (*left, (role, text)))]
                moves += [("R", roles + r, cost + 2, (*left, (full, text))) for r, full in FULL.items()]
            for action, now, price, rest in moves:
                if follows(now) and price < after.get((audit + action, now), (99,))[0]:
                    after[audit + action, now] = price, rest
        ways = with_inserts(after)
    return min((cost, audit, left) for (audit, roles), (cost, left) in ways.items() if complete(roles))


def expected(rows):
    found = {}
    for conv_id, turns in groupby(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0)), key=lambda r: r[0]):
        marked, seen = [], set()
        numbers = []
        for _, turn, role, text in turns:
            visible = VISIBLE.findall(text or "")
            fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((role, text, fault))
            numbers += [turn] if turn is not None else []
        faults = [m[2] for m in marked]
        initials = [(m[0] or " ")[0] for m in marked]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        cost, audit, left = cheapest(marked)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
        found[conv_id] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
    return found


@pytest.fixture(scope="module")
def rows():
    """Invented conversations of up to five turns with faults of every kind."""
    rng = random.Random(12)
    rows = []
    for conv_id in range(150):
        numbers = sorted(rng.sample(range(8), rng.randint(1, 5)))
        rows += [(conv_id, n, rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(["Tea?", "A mug.", "Yes! \n", "a lamp", " \t"])) for n in numbers]
    return [*rows, (200, None, "user", "Red?"), (200, 1, "assistant", "Blue."), (201, None, None, None), (202, 3, "", "Tea."), (None, 1, "user", "Mug?"), (None, 2, "assistant", "Lamp.")]


def report(spark, rows, names):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
    found = conversation_repair.repair_report(turns, spark.createDataFrame([(n,) for n in names], "conv_id long")).collect()
    assert len(found) == len({r.conv_id for r in found})
    return {r.conv_id: tuple(r)[1:] for r in found}


def test_repairs_are_the_cheapest_of_all(spark, rows):
    assert report(spark, rows, [r[0] for r in rows]) == expected(rows)


def test_conversations_without_turns(spark):
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert report(spark, [], [7, 7, None]) == {7: nothing, None: nothing}


def test_long_conversation_of_one_role(spark):
    rows = [(1, i, "user", f"Question {i}?") for i in range(30_001)]
    cost, audit = report(spark, rows, [1])[1][5:7]
    assert (cost, audit) == (2 * 15_001, "KI" + "KR" * 15_000)  # one turn in two becomes an answer, and one answer is inserted


def test_repaired_turns_come_in_order(spark):
    turns = spark.createDataFrame([(1, 2, "user", "Tea?"), (1, 1, "system", "Be kind."), (1, 5, "user", "Mug?"), (2, 1, "assistant", "")], "conv_id long, turn long, role string, text string")
    plans = conversation_repair.plan_repairs(turns)
    left = conversation_repair.repaired_turns(turns, plans).collect()
    assert [tuple(r) for r in left] == [(1, 0, "system", "Be kind."), (1, 1, "user", "Tea?"), (1, 2, "assistant", "Mug?")]
